"""Who was active in any period, from one small kept summary per day.

A day's summary holds three HyperLogLog sketches: of its clients, its cards
and its merchants.  Sketches of several days merge into one that counts an
entity once, however many days it was active on, so every period is answered
without reading transactions again.  Merging a sketch with itself changes
nothing, so copies of a transaction and late rows need no further care.

With ``2**14`` registers a sketch takes 16 KB and its standard error is 0.8%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.sources.kept import COMPACTED, KeptTable, Part

ENTITIES = {"clients": "client_id", "cards": "card_id", "merchants": "merchant_id"}
REGISTERS_LOG2 = 14
#: Length of the period that ends on every active day; at most 28, the shortest month.
ROLLING_DAYS = 28


def _merged_sketches() -> list:
    return [F.hll_union_agg(c).alias(c) for c in ENTITIES]


def _one_per_day(rows: DataFrame) -> DataFrame:
    """One summary per day: its latest replacement merged with what was added after it."""
    replaced = F.max(F.when(F.col("replaces"), F.col("batch"))).over(Window.partitionBy("day"))
    current = rows.withColumn("_from", F.coalesce(replaced, F.lit(COMPACTED))).where("batch >= _from")
    return current.groupBy("day", "month").agg(*_merged_sketches()).withColumn("replaces", F.lit(True))


PARTS = {"days": Part("day date, replaces boolean, clients binary, cards binary, merchants binary", _one_per_day)}


def summarise_days(spark: SparkSession, table: str, tx: DataFrame, n: int, replace: bool = False) -> bool:
    """Add the days of ``tx`` to the kept summaries as batch ``n``; False when that batch is already there.

    Rows are added to what is known of their day, or take its place with
    ``replace``.  Only ``tx`` is read.  Rows without a readable date are left out.
    """
    kept = KeptTable(spark, table, PARTS)
    if kept.is_merged(n):
        return False
    sketches = [F.hll_sketch_agg(entity, REGISTERS_LOG2).alias(name) for name, entity in ENTITIES.items()]
    days = tx.where(F.col("day").isNotNull()).groupBy("day").agg(*sketches)
    kept.add(n, {"days": days.withColumns({"replaces": F.lit(replace), "month": F.trunc("day", "month")})})
    return True


def compact_days(spark: SparkSession, table: str) -> bool:
    """Replace all summaries so far by one snapshot per month; False when there is nothing new."""
    return KeptTable(spark, table, PARTS).compact()


def kept_days(spark: SparkSession, table: str) -> DataFrame:
    """``(day, clients, cards, merchants)``: the current summary of every day."""
    return _one_per_day(KeptTable(spark, table, PARTS).rows("days")).select("day", *ENTITIES)


def _calendar_periods(days: DataFrame) -> DataFrame:
    def period(name: str, months: int):
        first = F.trunc("day", name)
        return F.struct(F.lit(name).alias("period"), first.alias("first_day"), F.date_sub(F.add_months(first, months), 1).alias("last_day"))

    spans = F.array(period("month", 1), period("quarter", 3), period("year", 12))
    return days.select(*ENTITIES, F.inline(spans)).groupBy("period", "first_day", "last_day").agg(*_merged_sketches())


def _rolling_periods(days: DataFrame) -> DataFrame:
    """The last ``ROLLING_DAYS`` days up to each active day.

    Every day is dealt to its own month and to the next one, so a window
    never holds more than two months.
    """
    month = F.trunc("day", "month")
    dealt = days.select("*", F.explode(F.array(month, F.add_months(month, 1))).alias("_month"))
    last_days = Window.partitionBy("_month").orderBy(F.unix_date("day")).rangeBetween(1 - ROLLING_DAYS, 0)
    merged = dealt.select("day", "_month", *[F.hll_union_agg(c).over(last_days).alias(c) for c in ENTITIES])
    return merged.where(F.col("_month") == month).select(
        F.lit(f"{ROLLING_DAYS}_days").alias("period"), F.date_sub("day", ROLLING_DAYS - 1).alias("first_day"), F.col("day").alias("last_day"), *ENTITIES
    )


def active_entities(days: DataFrame) -> DataFrame:
    """``(period, first_day, last_day, n_clients, n_cards, n_merchants)`` per month, quarter, year and rolling 28 days.

    ``days`` comes from ``kept_days``.  The counts are estimates; periods
    without an active day have no row.
    """
    counts = [F.hll_sketch_estimate(c).cast("double").alias(f"n_{c}") for c in ENTITIES]
    return _calendar_periods(days).unionByName(_rolling_periods(days)).select("period", "first_day", "last_day", *counts)
