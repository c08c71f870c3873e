"""Data-quality and size profiles of the transaction table.

Each profile is a single aggregate over one scan: all the per-column
missing counts, all five quality checks, all entity counts are computed
together and only then reshaped into rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cardlens.functions.columns import pct, round_ratio
from cardlens.functions.sql import CATEGORY_CTE, TX_CTE, pct_sql, ratio_sql
from cardlens.operators.categories import category_lookup
from cardlens.operators.prepare import one_per_id, unique_rows


def _rows(entries: list[Column]) -> Column:
    """Turn a list of struct columns of one row into one output row each."""
    return F.explode(F.array(*entries))


def entity_counts(tx: DataFrame) -> DataFrame:
    """``(n_tx, n_clients, n_cards, n_merchants)``; a null key counts as one more value."""
    return tx.agg(
        F.count_distinct("id").alias("n_tx"),
        F.count_distinct(F.struct("client_id")).alias("n_clients"),
        F.count_distinct(F.struct("card_id")).alias("n_cards"),
        F.count_distinct(F.struct("merchant_id")).alias("n_merchants"),
    )


def approx_entity_counts(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of the distinct ids, clients, cards and merchants."""
    return tx.agg(
        *[
            F.approx_count_distinct(c, rsd).cast("double").alias(name)
            for c, name in (("id", "n_tx"), ("client_id", "n_clients"), ("card_id", "n_cards"), ("merchant_id", "n_merchants"))
        ]
    )


def entity_ratios(tx: DataFrame) -> DataFrame:
    """``(tx_per_client, tx_per_card, tx_per_merchant)``, half-up to two decimals."""
    c = entity_counts(tx)
    return c.select(
        round_ratio("n_tx", "n_clients").alias("tx_per_client"),
        round_ratio("n_tx", "n_cards").alias("tx_per_card"),
        round_ratio("n_tx", "n_merchants").alias("tx_per_merchant"),
    )


def cards_per_client(tx: DataFrame) -> DataFrame:
    """``(ratio)``: distinct cards over distinct clients, one decimal."""
    c = tx.agg(F.count_distinct("card_id").alias("cards"), F.count_distinct("client_id").alias("clients"))
    return c.select(round_ratio("cards", "clients", 1).alias("ratio"))


def missing_flags(raw: DataFrame) -> dict[str, Column]:
    """Per column, whether a value is missing: null, or exactly empty text for text columns."""
    flags = {}
    for field in raw.schema.fields:
        c = F.col(field.name)
        flags[field.name] = (c.isNull() | (c == "")) if isinstance(field.dataType, StringType) else c.isNull()
    return flags


def missing_profile_full(raw: DataFrame) -> DataFrame:
    """``(column_name, n_missing, pct)`` for every column, copies counted once.

    Each column is reduced to its missing flag before copies are removed, so
    the de-duplication shuffle moves one id and a few bits per row rather
    than every raw text value.
    """
    flags = missing_flags(raw)
    rows = one_per_id(raw.select("id", *[f.alias(f"m_{name}") for name, f in flags.items()]))
    counts = rows.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(f"m_{name}").alias(name) for name in flags])
    entries = [F.struct(F.lit(name).alias("column_name"), F.col(name).alias("n_missing")) for name in flags]
    return counts.select(_rows(entries).alias("e"), "__rows").select(
        "e.column_name", "e.n_missing", pct("e.n_missing", "__rows").alias("pct")
    )


def missing_profile(raw: DataFrame) -> DataFrame:
    """``missing_profile_full`` restricted to columns with at least one missing value."""
    return missing_profile_full(raw).where(F.col("n_missing") > 0)


def _share(rows: DataFrame, condition: Column) -> DataFrame:
    c = rows.agg(F.count_if(condition).alias("n"), F.count(F.lit(1)).alias("total"))
    return c.select("n", pct("n", "total").alias("pct"))


def non_positive_share(tx: DataFrame) -> DataFrame:
    """``(n, pct)`` of transactions with amount at or below 0 (an unreadable amount counts only in the total)."""
    flag = F.coalesce(F.col("amount") <= 0, F.lit(False)).alias("flag")
    return _share(one_per_id(tx.select("id", flag)), F.col("flag"))


def error_share(tx: DataFrame) -> DataFrame:
    """``(n, pct)`` of transactions carrying a payment error."""
    return _share(unique_rows(tx, "is_error"), F.col("is_error"))


def refund_examples(tx: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` lowest-id transactions with amount at or below 0."""
    rows = unique_rows(tx, "amount", "client_id", "merchant_id").where(F.col("amount") <= 0)
    return rows.orderBy("id").limit(k).select("id", "amount", "client_id", "merchant_id")


def missing_mcc_share(tx: DataFrame, codes_raw: DataFrame) -> DataFrame:
    """``(n, pct, n_unknown, pct_unknown)``: rows with no code, and with a code the dictionary lacks."""
    known = category_lookup(codes_raw).select(F.col("mcc_code").alias("mcc"), F.lit(True).alias("known"))
    rows = unique_rows(tx, "mcc").join(known, "mcc", "left")
    c = rows.agg(
        F.count_if(F.col("mcc").isNull()).alias("n"),
        F.count_if(F.col("mcc").isNotNull() & F.col("known").isNull()).alias("n_unknown"),
        F.count(F.lit(1)).alias("total"),
    )
    return c.select("n", pct("n", "total").alias("pct"), "n_unknown", pct("n_unknown", "total").alias("pct_unknown"))


QUALITY_CHECKS = ("non_positive_amount", "missing_mcc", "error", "missing_state", "missing_zip")


def quality_summary(tx: DataFrame) -> DataFrame:
    """``(issue, n, pct)``: five checks, always five rows; a row can have several issues."""
    checks = {
        "non_positive_amount": F.coalesce(F.col("amount") <= 0, F.lit(False)),
        "missing_mcc": F.col("mcc").isNull(),
        "error": F.col("is_error"),
        "missing_state": F.col("merchant_state").isNull(),
        "missing_zip": F.col("zip").isNull(),
    }
    rows = one_per_id(tx.select("id", *[v.alias(k) for k, v in checks.items()]))
    c = rows.agg(F.count(F.lit(1)).alias("total"), *[F.count_if(k).alias(k) for k in checks])
    entries = [F.struct(F.lit(k).alias("issue"), F.col(k).alias("n")) for k in QUALITY_CHECKS]
    return c.select(_rows(entries).alias("e"), "total").select("e.issue", "e.n", pct("e.n", "total").alias("pct"))


def missing_location_by_channel(tx: DataFrame) -> DataFrame:
    """``(is_online, n, n_no_state, n_no_zip)``: where missing state and zip come from."""
    rows = one_per_id(tx.select(
        "id",
        F.coalesce(F.col("merchant_city") == "ONLINE", F.lit(False)).alias("is_online"),
        F.col("merchant_state").isNull().alias("no_state"),
        F.col("zip").isNull().alias("no_zip"),
    ))
    return rows.groupBy("is_online").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("no_state").alias("n_no_state"),
        F.count_if("no_zip").alias("n_no_zip"),
    )


def schema_profile(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, position, column_name, data_type, n_columns)`` of each input as stored."""
    rows = []
    for name, df in tables.items():
        fields = df.schema.fields
        for i, f in enumerate(fields, start=1):
            rows.append((name, i, f.name, f.dataType.simpleString(), len(fields)))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, n_columns int"
    )


# Text patterns of the three typed kinds hidden in text columns.
MONEY_TEXT = r"^\$-?[0-9]+(\.[0-9]+)?$"
MONTH_YEAR_TEXT = r"^[0-9]{2}/[0-9]{4}$"


def type_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, suggested_type, n_matching, n_present)`` of text columns.

    Every string column of every table is tested against three kinds (money
    as ``decimal``, ``MM/yyyy`` as ``date``, yes/no as ``boolean``) in one
    aggregate per table; kinds matching more than half the present values
    are reported.
    """
    out = None
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        if not cols:
            continue
        aggs = []
        entries = []
        for c in cols:
            v = F.col(c)
            kinds = {
                "decimal": v.rlike(MONEY_TEXT),
                "date": v.rlike(MONTH_YEAR_TEXT),
                "boolean": F.lower(F.trim(v)).isin("yes", "no"),
            }
            aggs.append(F.count(v).alias(f"{c}__present"))
            for kind, test in kinds.items():
                aggs.append(F.count_if(test).alias(f"{c}__{kind}"))
                entries.append(
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(kind).alias("suggested_type"),
                        F.col(f"`{c}__{kind}`").alias("n_matching"),
                        F.col(f"`{c}__present`").alias("n_present"),
                    )
                )
        part = df.agg(*aggs).select(_rows(entries).alias("e")).select(F.lit(name).alias("table_name"), "e.*")
        out = part if out is None else out.unionByName(part)
    return out.where(F.col("n_matching") * 2 > F.col("n_present"))


# ---------------------------------------------------------------- reference SQL

ENTITY_COUNTS_SQL = """SELECT count(DISTINCT id) AS n_tx,
  count(DISTINCT client_id) + max(CASE WHEN client_id IS NULL THEN 1 ELSE 0 END) AS n_clients,
  count(DISTINCT card_id) + max(CASE WHEN card_id IS NULL THEN 1 ELSE 0 END) AS n_cards,
  count(DISTINCT merchant_id) + max(CASE WHEN merchant_id IS NULL THEN 1 ELSE 0 END) AS n_merchants
FROM card_txns"""

ENTITY_RATIOS_SQL = f"""WITH c AS (SELECT count(DISTINCT id) AS n, count(DISTINCT client_id) AS cl,
  count(DISTINCT card_id) AS ca, count(DISTINCT merchant_id) AS me FROM card_txns)
SELECT {ratio_sql('n', 'cl')} AS tx_per_client, {ratio_sql('n', 'ca')} AS tx_per_card,
       {ratio_sql('n', 'me')} AS tx_per_merchant FROM c"""

CARDS_PER_CLIENT_SQL = f"""WITH c AS (SELECT count(DISTINCT card_id) AS ca, count(DISTINCT client_id) AS cl FROM card_txns)
SELECT {ratio_sql('ca', 'cl', 1)} AS ratio FROM c"""

_MISSING_SQL = f"""WITH r AS (SELECT DISTINCT * FROM card_txns),
c AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE id IS NULL) AS id,
    count(*) FILTER (WHERE date IS NULL OR date = '') AS date,
    count(*) FILTER (WHERE client_id IS NULL) AS client_id,
    count(*) FILTER (WHERE card_id IS NULL) AS card_id,
    count(*) FILTER (WHERE amount IS NULL OR amount = '') AS amount,
    count(*) FILTER (WHERE use_chip IS NULL OR use_chip = '') AS use_chip,
    count(*) FILTER (WHERE merchant_id IS NULL) AS merchant_id,
    count(*) FILTER (WHERE merchant_city IS NULL OR merchant_city = '') AS merchant_city,
    count(*) FILTER (WHERE merchant_state IS NULL OR merchant_state = '') AS merchant_state,
    count(*) FILTER (WHERE zip IS NULL) AS zip,
    count(*) FILTER (WHERE mcc IS NULL) AS mcc,
    count(*) FILTER (WHERE errors IS NULL OR errors = '') AS errors
  FROM r
),
u AS (UNPIVOT c ON id, date, client_id, card_id, amount, use_chip, merchant_id, merchant_city,
      merchant_state, zip, mcc, errors INTO NAME column_name VALUE n_missing)
SELECT column_name, n_missing, {pct_sql('n_missing', 'total')} AS pct FROM u"""

MISSING_PROFILE_FULL_SQL = _MISSING_SQL

MISSING_PROFILE_SQL = _MISSING_SQL + " WHERE n_missing > 0"

NON_POSITIVE_SHARE_SQL = f"""WITH {TX_CTE}
SELECT count(*) FILTER (WHERE amount <= 0) AS n, {pct_sql('count(*) FILTER (WHERE amount <= 0)', 'count(*)')} AS pct FROM tx"""

ERROR_SHARE_SQL = f"""WITH {TX_CTE}
SELECT count(*) FILTER (WHERE is_error) AS n, {pct_sql('count(*) FILTER (WHERE is_error)', 'count(*)')} AS pct FROM tx"""

REFUND_EXAMPLES_SQL = f"""WITH {TX_CTE}
SELECT id, amount, client_id, merchant_id FROM tx WHERE amount <= 0 ORDER BY id LIMIT 5"""

MISSING_MCC_SHARE_SQL = f"""WITH {TX_CTE}, {CATEGORY_CTE},
c AS (SELECT count(*) FILTER (WHERE mcc IS NULL) AS n,
             count(*) FILTER (WHERE mcc IS NOT NULL AND mcc NOT IN (SELECT mcc_code FROM codes WHERE mcc_code IS NOT NULL)) AS u,
             count(*) AS total FROM tx)
SELECT n, {pct_sql('n', 'total')} AS pct, u AS n_unknown, {pct_sql('u', 'total')} AS pct_unknown FROM c"""

QUALITY_SUMMARY_SQL = f"""WITH {TX_CTE},
c AS (SELECT count(*) AS total,
  count(*) FILTER (WHERE amount <= 0) AS non_positive_amount,
  count(*) FILTER (WHERE mcc IS NULL) AS missing_mcc,
  count(*) FILTER (WHERE is_error) AS error,
  count(*) FILTER (WHERE merchant_state IS NULL) AS missing_state,
  count(*) FILTER (WHERE zip IS NULL) AS missing_zip FROM tx),
u AS (UNPIVOT c ON non_positive_amount, missing_mcc, error, missing_state, missing_zip INTO NAME issue VALUE n)
SELECT issue, n, {pct_sql('n', 'total')} AS pct FROM u"""

MISSING_LOCATION_BY_CHANNEL_SQL = f"""WITH {TX_CTE}
SELECT coalesce(merchant_city = 'ONLINE', false) AS is_online, count(*) AS n,
       count(*) FILTER (WHERE merchant_state IS NULL) AS n_no_state,
       count(*) FILTER (WHERE zip IS NULL) AS n_no_zip
FROM tx GROUP BY 1"""

_TYPE_AUDIT_PARTS = []
for _t, _cols in (
    ("card_txns", ("date", "amount", "use_chip", "merchant_city", "merchant_state", "errors")),
    ("card_accounts", ("card_brand", "card_type", "card_number", "expires", "has_chip", "credit_limit",
                       "acct_open_date", "card_on_dark_web")),
    ("card_holders", ("gender", "address", "per_capita_income", "yearly_income", "total_debt")),
):
    for _c in _cols:
        for _kind, _test in (
            ("decimal", f"regexp_full_match({_c}, '\\$-?[0-9]+(\\.[0-9]+)?')"),
            ("date", f"regexp_full_match({_c}, '[0-9]{{2}}/[0-9]{{4}}')"),
            ("boolean", f"lower(trim({_c})) IN ('yes', 'no')"),
        ):
            _TYPE_AUDIT_PARTS.append(
                f"SELECT '{_t}' AS table_name, '{_c}' AS column_name, '{_kind}' AS suggested_type, "
                f"count(*) FILTER (WHERE {_test}) AS n_matching, count({_c}) AS n_present FROM {_t}"
            )

TYPE_AUDIT_SQL = "SELECT * FROM (\n" + "\nUNION ALL ".join(_TYPE_AUDIT_PARTS) + "\n) WHERE n_matching * 2 > n_present"

SCHEMA_PROFILE_SQL = """SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
  CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                 WHEN 'INTEGER' THEN 'int' WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(data_type) END AS data_type,
  CAST(count(*) OVER (PARTITION BY table_name) AS INTEGER) AS n_columns
FROM information_schema.columns
WHERE table_name IN ('card_txns', 'card_accounts', 'card_holders', 'merchant_codes')"""
