"""A typed transaction table with a quarantine that can be repaired.

Both are parts of one kept table, so a batch or a repair changes them
together: a transaction lies in the typed part or in quarantine, never in
both.  Quarantined rows keep their raw text; once repaired, a row stays there
without a ``reason``, as a record of what was done.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.columns import MONEY_TYPE, event_time
from cardlens.operators.prepare import one_per_id, zip_text
from cardlens.sources.ingest import TYPED_COLUMNS
from cardlens.sources.kept import KeptTable, Part
from cardlens.sources.schemas import RAW_TRANSACTIONS, TRANSACTIONS
from cardlens.sources.upsert import columns_ddl, latest_per_id, month_of

AMOUNT = r"^-?[0-9]+(\.[0-9]{1,2})?$"
AMOUNT_IN_THOUSANDS = r"^-?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]{1,2})?$"
RAW_COLUMNS = [f.name for f in RAW_TRANSACTIONS.fields]

PARTS = {
    "typed": Part(", ".join(f"{c} {TRANSACTIONS[c].dataType.simpleString()}" for c in TYPED_COLUMNS), latest_per_id),
    "quarantine": Part(f"{columns_ddl(RAW_TRANSACTIONS)}, reason string", latest_per_id),
}


def exact_amount(c: str = "amount", repair: bool = False) -> Column:
    """Money text with at most two decimals as a number, else null; ``repair`` also reads commas between thousands."""
    digits = F.regexp_replace(c, r"\$", "")
    plain = F.when(digits.rlike(AMOUNT), digits.try_cast(MONEY_TYPE))
    return plain.when(digits.rlike(AMOUNT_IN_THOUSANDS), F.regexp_replace(digits, ",", "").try_cast(MONEY_TYPE)) if repair else plain


def unreadable(repair: bool = False) -> Column:
    """What of a raw row can't be read: ``amount``, ``date`` or ``amount,date``; null when all can."""
    parts = F.concat_ws(",", F.when(exact_amount(repair=repair).isNull(), F.lit("amount")), F.when(event_time("date").isNull(), F.lit("date")))
    return F.nullif(parts, F.lit(""))


def _typed(raw: DataFrame) -> DataFrame:
    values = {"ts": event_time("date"), "amount": exact_amount(repair=True), "zip": zip_text("zip"), "mcc": F.col("mcc").cast("int")}
    return raw.withColumns(values).select(*TYPED_COLUMNS, month_of("ts").alias("month"))


def _set_aside(rows: DataFrame) -> DataFrame:
    return rows.select(*RAW_COLUMNS, "reason", month_of(event_time("date")).alias("month"))


def merge_checked(spark: SparkSession, table: str, raw: DataFrame, n: int) -> bool:
    """Merge raw batch ``n``: readable rows to the typed part, others to quarantine; False when already merged.

    A row that was repaired before and is delivered again stays repaired.
    """
    kept = KeptTable(spark, table, PARTS)
    if kept.is_merged(n):
        return False
    checked = raw.select(*RAW_COLUMNS, unreadable().alias("reason"))
    repaired = latest_per_id(kept.rows("quarantine")).where("reason is null").select("id")
    aside = one_per_id(checked.where("reason is not null")).join(repaired, "id", "left_anti")
    kept.add(n, {"typed": _typed(one_per_id(checked.where("reason is null").drop("reason"))), "quarantine": _set_aside(aside)})
    return True


def repair_quarantine(spark: SparkSession, table: str, n: int) -> bool:
    """Move what can be repaired to the typed part, as batch ``n``; False when that batch is already merged.

    Rows that stay keep the reason that is left.  A second run finds nothing to change.
    """
    kept = KeptTable(spark, table, PARTS)
    if kept.is_merged(n):
        return False
    rows = latest_per_id(kept.rows("quarantine")).where("reason is not null").withColumn("left", unreadable(repair=True))
    changed = rows.where(~F.col("left").eqNullSafe(F.col("reason"))).withColumn("reason", F.col("left"))
    kept.add(n, {"typed": _typed(changed.where("reason is null")), "quarantine": _set_aside(changed)})
    return True


def typed_rows(spark: SparkSession, table: str) -> DataFrame:
    """The typed transactions, repaired ones included."""
    return latest_per_id(KeptTable(spark, table, PARTS).rows("typed")).select(*TYPED_COLUMNS)


def quarantined_rows(spark: SparkSession, table: str) -> DataFrame:
    """Raw text and reason of the rows that can't be read."""
    return latest_per_id(KeptTable(spark, table, PARTS).rows("quarantine")).where("reason is not null").select(*RAW_COLUMNS, "reason")


def repair_report(spark: SparkSession, table: str) -> DataFrame:
    """``(id, repaired, amount, ts, reason)`` of every row that was ever set aside, with the values that can be read by now."""
    return latest_per_id(KeptTable(spark, table, PARTS).rows("quarantine")).select(
        "id", F.col("reason").isNull().alias("repaired"), exact_amount(repair=True).alias("amount"), event_time("date").alias("ts"), "reason"
    )


# ---------------------------------------------------------------- reference SQL

QUARANTINE_REPAIR_SQL = r"""WITH t AS (SELECT DISTINCT id, replace(amount, '$', '') AS a, try_strptime(date, '%Y-%m-%d %H:%M:%S') AS ts FROM card_txns),
v AS (SELECT id, ts, coalesce(regexp_full_match(a, '-?[0-9]+(\.[0-9]{1,2})?'), false) AS plain,
             CASE WHEN regexp_full_match(a, '-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{1,2})?') THEN TRY_CAST(replace(a, ',', '') AS DECIMAL(18,2)) END AS amount FROM t)
SELECT id, amount IS NOT NULL AND ts IS NOT NULL AS repaired, amount, ts,
       nullif(concat_ws(',', CASE WHEN amount IS NULL THEN 'amount' END, CASE WHEN ts IS NULL THEN 'date' END), '') AS reason
FROM v WHERE NOT plain OR ts IS NULL"""
