"""Card-day indicators and daily alerts kept current from a transaction stream.

Transactions are read with Structured Streaming.  Two ways of keeping the
card-day table are offered:

* ``start_card_day_stream`` (the default) hands every micro-batch to the
  idempotent card-day merge of ``cardlens.sources.upsert`` through
  ``foreachBatch``.  The stream's checkpoint numbers the micro-batches and
  the merge commits each number once, so a restart resumes without double
  counting, a re-delivered copy is recognised by its id at any delay, and a
  row counts however late it arrives.  State lives in tables on shared
  storage, not in executor memory.
* ``start_windowed_card_day_stream`` keeps the counts in Spark's state store
  instead: a watermark admits rows up to ``lateness`` late, copies are
  dropped by id within it, and rows are counted per card and day window in
  update mode.  Memory stays bounded by the watermark, but a row later than
  the bound is dropped, so it suits feeds that honour the bound.

``start_alert_stream`` keeps the same table and also raises alerts: when a
card-day first passes a daily threshold, one row is appended to an alert
table, which restarts and repeated deliveries never change.

Each transaction's event instant is its wall-clock time read as UTC
seconds, so day windows line up with calendar days in any session zone.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardlens.functions.columns import epoch_seconds
from cardlens.operators.prepare import transactions
from cardlens.plans.storage import exists, read_marker
from cardlens.sources import upsert
from cardlens.sources.kept import KeptTable, Part
from cardlens.sources.schemas import RAW_TRANSACTIONS

LATENESS = "5 days"


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its progress and its output."""

    checkpoint: str
    table: str


def read_transaction_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Raw transactions arriving as Parquet files anywhere under ``source_dir``, oldest file first."""
    return (
        spark.readStream.schema(RAW_TRANSACTIONS)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .option("recursiveFileLookup", True)
        .parquet(source_dir)
    )


def card_day_updates(raw_stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming aggregate ``(card_id, day, n_tx, spend, n_errors)`` with de-duplication by id."""
    tx = transactions(raw_stream).where(F.col("ts").isNotNull())
    tx = tx.withColumn("event_time", F.timestamp_seconds(epoch_seconds("ts")))
    unique = tx.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["id"])
    grouped = unique.groupBy("card_id", "day", F.window("event_time", "1 day"))
    return grouped.agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("spend"),
        F.count_if("is_error").alias("n_errors"),
    ).select("card_id", "day", "n_tx", F.col("spend").cast("decimal(18,2)").alias("spend"), "n_errors")


def _write_batch(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    return write


def _merge_batch(paths: StreamPaths, then=None):
    """Merge a micro-batch under its number, then call ``then(spark, table, number)``.

    The table is tied to the stream that the checkpoint describes: a new
    checkpoint numbers its batches from 0 again, and its rows would be taken
    for merged ones.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stream = json.loads(read_marker(spark, f"{paths.checkpoint}/metadata"))["id"]
        upsert.card_day_table(spark, paths.table).claim(stream)
        upsert.merge_card_days(spark, paths.table, batch, batch_id)
        if then:
            then(spark, paths.table, batch_id)

    return merge


def _start(writer, checkpoint: str, interval: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)
    return writer.start()


def start_card_day_stream(raw_stream: DataFrame, paths: StreamPaths, interval: str | None = None) -> StreamingQuery:
    """Start the query that merges each micro-batch into the kept card-day table at ``paths.table``.

    With no ``interval`` the query processes what has arrived and stops
    (``availableNow``); otherwise it keeps running with that trigger interval.
    """
    return _start(raw_stream.writeStream.foreachBatch(_merge_batch(paths)), paths.checkpoint, interval)


def start_windowed_card_day_stream(
    raw_stream: DataFrame, paths: StreamPaths, interval: str | None = None, lateness: str = LATENESS
) -> StreamingQuery:
    """Start the watermark-bounded variant; read its table with ``kept_windowed_card_days``."""
    updates = card_day_updates(raw_stream, lateness).writeStream.outputMode("update")
    return _start(updates.foreachBatch(_write_batch(paths.table)), paths.checkpoint, interval)


def kept_card_days(spark: SparkSession, table: str) -> DataFrame:
    """``(card_id, day, n_tx, spend, n_errors)`` of the kept table of ``start_card_day_stream``."""
    return upsert.kept_card_days(spark, table).select("card_id", "day", "n_tx", "spend", "n_errors")


def kept_windowed_card_days(spark: SparkSession, table: str) -> DataFrame:
    """The windowed variant's table: per (card_id, day), the totals of the latest batch that updated it."""
    if not exists(spark, table):
        return spark.createDataFrame([], "card_id bigint, day date, n_tx bigint, spend decimal(18,2), n_errors bigint")
    rows = spark.read.parquet(table)
    latest = Window.partitionBy("card_id", "day").orderBy(F.desc("batch"))
    return (
        rows.withColumn("_k", F.row_number().over(latest))
        .where("_k = 1")
        .select("card_id", "day", "n_tx", "spend", "n_errors")
    )


def daily_alerts(card_days: DataFrame, max_count: int = 15, max_spend: float = 2000) -> DataFrame:
    """``(card_id, day, over_count, over_spend)`` for card-days past either daily threshold."""
    over_count = F.col("n_tx") > max_count
    over_spend = F.coalesce(F.col("spend") > max_spend, F.lit(False))
    return card_days.select("card_id", "day", over_count.alias("over_count"), over_spend.alias("over_spend")).where(
        F.col("over_count") | F.col("over_spend")
    )


def _alert_table(spark: SparkSession, table: str) -> KeptTable:
    return KeptTable(spark, f"{table}/alerts", {"alerts": Part("card_id long, day date", lambda rows: rows.drop("batch").distinct())})


def raise_alerts(spark: SparkSession, table: str, n: int, max_count: int = 15, max_spend: float = 2000) -> bool:
    """Append one alert per card-day that batch ``n`` brought past a threshold; False when already done.

    Only card-days of the batch are looked at, and only their months are
    read.  Counts and positive spend never fall, so an alert stays true.
    """
    alerts = _alert_table(spark, table)
    if alerts.is_merged(n):
        return False
    kept = upsert.card_day_table(spark, table)
    touched = kept.added("days", n).select("card_id", "day", "month")
    sums = kept.rows_of_months("days", touched).join(touched, ["card_id", "day"], "left_semi").groupBy("card_id", "day").agg(F.sum("n_tx").alias("n_tx"), F.sum("spend").alias("spend"))
    passed = daily_alerts(sums, max_count, max_spend).select("card_id", "day", upsert.month_of("day").alias("month"))
    alerts.add(n, {"alerts": passed.join(alerts.rows("alerts"), ["card_id", "day"], "left_anti")})
    return True


def start_alert_stream(
    raw_stream: DataFrame, paths: StreamPaths, interval: str | None = None, max_count: int = 15, max_spend: float = 2000
) -> StreamingQuery:
    """Start the query that keeps the card-day table and raises each alert once; read both with ``kept_daily_alerts``."""

    def alert(spark: SparkSession, table: str, n: int) -> None:
        raise_alerts(spark, table, n, max_count, max_spend)

    return _start(raw_stream.writeStream.foreachBatch(_merge_batch(paths, alert)), paths.checkpoint, interval)


def raised_alerts(spark: SparkSession, table: str) -> DataFrame:
    """``(card_id, day, batch)``: every alert with the micro-batch that raised it (-1 once compacted)."""
    return _alert_table(spark, table).rows("alerts").select("card_id", "day", "batch")


def kept_daily_alerts(spark: SparkSession, table: str, max_count: int = 15, max_spend: float = 2000) -> DataFrame:
    """Every raised alert with its card-day's current flags ``over_count`` and ``over_spend``."""
    flags = daily_alerts(kept_card_days(spark, table), max_count, max_spend)
    return flags.join(raised_alerts(spark, table).drop("batch"), ["card_id", "day"])
