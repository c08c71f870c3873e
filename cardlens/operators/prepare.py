"""The canonical transaction table every analysis starts from.

``transactions(raw)`` is a lazy projection of the raw table: money becomes
``decimal(18,2)``, the text time becomes wall-clock ``timestamp_ntz`` with its
calendar day and hour, the zip code becomes text and the category code an
int.  It does not remove re-delivered copies: that costs a shuffle, and many
measures (distinct cities, distinct clients) do not need it.  Operators that
count rows call ``unique_rows`` on just the columns they use, which keeps the
de-duplication shuffle as narrow as the query allows.  For tables declared
free of copies, such as the typed table that the ingest job writes, they skip
that shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions.columns import event_time, in_person_city, is_error, money
from cardlens.plans.storage import written_once

#: Mark on an id column that holds no value twice; Spark keeps it with the column, also in Parquet tables.
UNIQUE = "one_row_per_id"


def zip_text(c: Column | str) -> Column:
    """A zip code stored as a double, as five-character text (``1234.0`` gives ``01234``)."""
    z = F.col(c) if isinstance(c, str) else c
    return F.when(z.isNotNull(), F.lpad(z.cast("long").cast("string"), 5, "0"))


def transactions(raw: DataFrame) -> DataFrame:
    """Typed view of raw card transactions (copies kept).

    Columns: id, ts, day, hour, client_id, card_id, amount, use_chip,
    merchant_id, merchant_city, merchant_state, zip, mcc, errors, plus the
    flags ``is_error`` and ``city`` (the in-person city, else null).
    """
    ts = event_time("date")
    return raw.select(
        "id",
        ts.alias("ts"),
        F.to_date(ts).alias("day"),
        F.hour(ts).alias("hour"),
        "client_id",
        "card_id",
        money("amount").alias("amount"),
        "use_chip",
        "merchant_id",
        "merchant_city",
        "merchant_state",
        zip_text("zip").alias("zip"),
        F.col("mcc").cast("int").alias("mcc"),
        "errors",
        is_error("errors").alias("is_error"),
        in_person_city("merchant_city").alias("city"),
    )


def clean_transactions(typed: DataFrame) -> DataFrame:
    """The columns of ``transactions`` from a typed table without copies; nothing is de-duplicated again."""
    derived = {"day": F.to_date("ts"), "hour": F.hour("ts"), "is_error": is_error("errors"), "city": in_person_city("merchant_city")}
    return declared_unique(typed.withColumns(derived))


def declared_unique(rows: DataFrame) -> DataFrame:
    """``rows`` with the promise that no ``id`` repeats; joins that repeat rows break it."""
    return rows.withMetadata("id", {UNIQUE: True})


def is_unique(rows: DataFrame) -> bool:
    return bool(rows.schema["id"].metadata.get(UNIQUE))


def one_per_id(rows: DataFrame, id_col: str = "id") -> DataFrame:
    """Keep one of each set of identical rows, shuffling on the unique id.

    Re-delivered rows are exact copies, so a distinct over the projected
    columns keeps one row per id.  The rows are hash-partitioned on the id
    first: ids are unique, so this spreads even the busiest card evenly, and
    the de-duplication then runs after the shuffle instead of as a map-side
    partial aggregation that could not shrink near-unique keys anyway.
    """
    return distinct_by(rows, id_col)


def spread_by(rows: DataFrame, *keys: str, times: int = 1) -> DataFrame:
    """``rows`` shuffled by near-unique ``keys``, for steps that keep every key of a partition in memory.

    The number of partitions is given, so Spark does not merge them by their
    compressed size: ids compress well, and a merged partition would unpack to
    millions of rows in the memory of one task.  There are ``times`` as many as
    the session sets for shuffles.
    """
    return rows.repartition(times * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def distinct_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Distinct rows, shuffled by ``keys`` (see ``spread_by``)."""
    return spread_by(rows, *keys).distinct()


def unique_rows(tx: DataFrame, *columns: str) -> DataFrame:
    """One row per transaction id, projected to ``id`` and ``columns`` (see ``one_per_id``)."""
    rows = tx.select("id", *[c for c in columns if c != "id"])
    return rows if is_unique(rows) else one_per_id(rows)


def unique_once(tx: DataFrame, *columns: str) -> DataFrame:
    """``unique_rows`` for results that several steps read: de-duplicated and written once, unless ``tx`` has no copies."""
    rows = unique_rows(tx, *columns)
    return rows if is_unique(rows) else written_once(declared_unique(rows), "unique_transactions")


def positive(tx: DataFrame) -> DataFrame:
    """Transactions with an amount above 0 (refunds, zeros and unreadable amounts dropped)."""
    return tx.where(F.col("amount") > 0)


def failed(tx: DataFrame) -> DataFrame:
    """Transactions that carry a payment error."""
    return tx.where(F.col("is_error"))


def in_person(tx: DataFrame) -> DataFrame:
    """Transactions made in a named city (not online, city known)."""
    return tx.where(F.col("city").isNotNull())


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given (a distributed top-k), else any ``n``."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
