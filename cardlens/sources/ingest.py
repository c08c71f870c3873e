"""Ingest jobs: raw text tables to typed tables.

Each job has a pure part (a lazy DataFrame transformation that types and
validates) and a write part that persists the result.  Transactions whose
money or time cannot be read are not silently dropped: they go, with their
raw text and a reason, to a quarantine table, so that typed ids plus
quarantined ids always equal the distinct input ids.

Transactions are shuffled once, by month and a slice of their ids, which
brings copies together and gives a month a few well-sized files instead of
one per upstream task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions.columns import event_time, money, yes_no
from cardlens.functions.sql import TX_CTE
from cardlens.operators.categories import category_codes
from cardlens.operators.evaluation import fraud_labels
from cardlens.operators.prepare import clean_transactions, declared_unique, one_per_id, zip_text
from cardlens.sources.schemas import TRANSACTIONS

TYPED_COLUMNS = (
    "id", "ts", "client_id", "card_id", "amount", "use_chip", "merchant_id", "merchant_city",
    "merchant_state", "zip", "mcc", "errors",
)
#: Months that share the shuffle partitions of a write; longer histories get fewer files a month.
MONTHS_AT_ONCE = 12
MONTH_YEAR = r"^[0-9]{2}/[0-9]{4}$"


@dataclass(frozen=True)
class IngestResult:
    """Locations written by ``write_transactions``."""

    typed: str
    quarantine: str


def _reason(amount_ok: Column, time_ok: Column) -> Column:
    return (
        F.when(~amount_ok & ~time_ok, F.lit("unreadable amount and date"))
        .when(~amount_ok, F.lit("unreadable amount"))
        .when(~time_ok, F.lit("unreadable date"))
    )


def validate_transactions(raw: DataFrame) -> DataFrame:
    """Raw transactions with their typed columns and a ``reason`` (null when the row is valid)."""
    amount = money("amount")
    ts = event_time("date")
    return raw.select(
        "*",
        amount.alias("amount_value"),
        ts.alias("ts"),
        _reason(amount.isNotNull(), ts.isNotNull()).alias("reason"),
    )


def valid_transactions(raw: DataFrame) -> DataFrame:
    """Typed rows of valid transactions, copies included."""
    checked = validate_transactions(raw).where(F.col("reason").isNull())
    return checked.select(
        "id",
        "ts",
        "client_id",
        "card_id",
        F.col("amount_value").alias("amount"),
        "use_chip",
        "merchant_id",
        "merchant_city",
        "merchant_state",
        zip_text("zip").alias("zip"),
        F.col("mcc").cast("int").alias("mcc"),
        "errors",
    )


def typed_transactions(raw: DataFrame) -> DataFrame:
    """One typed row per distinct valid transaction id (copies are identical, so kept once)."""
    return one_per_id(valid_transactions(raw))


def quarantined_transactions(raw: DataFrame) -> DataFrame:
    """Rows that failed validation: their raw text columns and the reason, each id once."""
    checked = validate_transactions(raw).where(F.col("reason").isNotNull())
    return one_per_id(checked.select(*raw.columns, "reason"))


def write_transactions(raw: DataFrame, out_dir: str) -> IngestResult:
    """Write the typed table (partitioned by month of ``ts``) and the quarantine table."""
    typed_path = f"{out_dir}/transactions"
    quarantine_path = f"{out_dir}/quarantine"
    # one shuffle by month and a slice of the ids both brings copies together and sizes the files
    slices = 1 + int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")) // MONTHS_AT_ONCE
    dealt = valid_transactions(raw).withColumns({"month": F.date_format("ts", "yyyy-MM"), "slice": F.pmod(F.xxhash64("id"), F.lit(slices))})
    typed = dealt.repartition("month", "slice").distinct().drop("slice")
    declared_unique(typed).write.mode("errorifexists").partitionBy("month").parquet(typed_path)
    quarantined_transactions(raw).write.mode("errorifexists").parquet(quarantine_path)
    return IngestResult(typed_path, quarantine_path)


def read_typed_transactions(spark, path: str) -> DataFrame:
    """The typed transaction table written by ``write_transactions`` (month partitions pruned by filters)."""
    return spark.read.schema(TRANSACTIONS).parquet(path).select(*TYPED_COLUMNS)


def ingested_transactions(spark, path: str) -> DataFrame:
    """The written table with the columns that the operators read; they don't look for copies in it again."""
    return clean_transactions(read_typed_transactions(spark, path))


def month_year(c: str) -> Column:
    """``MM/yyyy`` text as the first day of that month; other text or a month outside 01-12 gives null."""
    v = F.col(c)
    return F.when(v.rlike(MONTH_YEAR), F.try_to_date(F.concat(F.lit("01/"), v), "dd/MM/yyyy"))


def typed_cards(raw_cards: DataFrame) -> DataFrame:
    """The card table with money, month/year dates and yes/no flags typed; other columns unchanged."""
    typed = {
        "credit_limit": money("credit_limit", "bigint").cast("double"),
        "expires": month_year("expires"),
        "acct_open_date": month_year("acct_open_date"),
        "has_chip": yes_no("has_chip"),
        "card_on_dark_web": yes_no("card_on_dark_web"),
    }
    return raw_cards.select(*[typed[c].alias(c) if c in typed else F.col(c) for c in raw_cards.columns])


def typed_holders(raw_holders: DataFrame) -> DataFrame:
    """The holder table with its three money columns as doubles; other columns unchanged, same order."""
    money_cols = ("per_capita_income", "yearly_income", "total_debt")
    return raw_holders.select(
        *[money(c, "double").alias(c) if c in money_cols else F.col(c) for c in raw_holders.columns]
    )


def write_table(df: DataFrame, path: str) -> str:
    """Persist a typed dimension table as Parquet at ``path`` (which must not exist)."""
    df.write.mode("errorifexists").parquet(path)
    return path


def category_code_table(codes_raw: DataFrame) -> DataFrame:
    """``(mcc_code, merchant_category)``: one row per dictionary row, unreadable codes null."""
    return category_codes(codes_raw)


def label_table(raw_labels: DataFrame) -> DataFrame:
    """``(id, is_fraud)``: one row per labelled transaction."""
    return fraud_labels(raw_labels)


# ---------------------------------------------------------------- reference SQL

TRANSACTION_INGEST_SQL = f"""WITH {TX_CTE}
SELECT id, CAST(ts AS TIMESTAMP) AS ts, client_id, card_id, amount, use_chip, merchant_id, merchant_city,
       merchant_state, CASE WHEN zip IS NOT NULL THEN lpad(CAST(CAST(zip AS BIGINT) AS VARCHAR), 5, '0') END AS zip,
       mcc, errors
FROM tx WHERE amount IS NOT NULL AND ts IS NOT NULL"""

CARD_INGEST_SQL = """SELECT id, client_id, card_brand, card_type, card_number,
  CASE WHEN regexp_full_match(expires, '[0-9]{2}/[0-9]{4}') THEN
    TRY_CAST(try_strptime('01/' || expires, '%d/%m/%Y') AS DATE) END AS expires,
  cvv,
  CASE lower(trim(has_chip)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS has_chip,
  num_cards_issued,
  CAST(TRY_CAST(replace(credit_limit, '$', '') AS BIGINT) AS DOUBLE) AS credit_limit,
  CASE WHEN regexp_full_match(acct_open_date, '[0-9]{2}/[0-9]{4}') THEN
    TRY_CAST(try_strptime('01/' || acct_open_date, '%d/%m/%Y') AS DATE) END AS acct_open_date,
  year_pin_last_changed,
  CASE lower(trim(card_on_dark_web)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS card_on_dark_web
FROM card_accounts"""

HOLDER_INGEST_SQL = """SELECT id, current_age, retirement_age, birth_year, birth_month, gender, address, latitude, longitude,
  TRY_CAST(replace(per_capita_income, '$', '') AS DOUBLE) AS per_capita_income,
  TRY_CAST(replace(yearly_income, '$', '') AS DOUBLE) AS yearly_income,
  TRY_CAST(replace(total_debt, '$', '') AS DOUBLE) AS total_debt,
  credit_score, num_credit_cards
FROM card_holders"""

CATEGORY_CODE_INGEST_SQL = """SELECT TRY_CAST(code AS INTEGER) AS mcc_code, category AS merchant_category FROM merchant_codes"""

FRAUD_LABEL_INGEST_SQL = """SELECT DISTINCT transaction_id AS id,
  CASE lower(trim(target)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_fraud
FROM fraud_labels"""
