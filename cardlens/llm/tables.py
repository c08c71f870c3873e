"""Intermediate tables, bounded tiles and connected components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cardlens.plans.storage import run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The result has no lineage to recompute when an executor is lost, and
    Spark knows its size, so it joins small tables by broadcast and can
    split hot keys of large ones.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def nested(df: DataFrame) -> DataFrame:
    """All columns of ``df`` as the one struct column ``row``, so that no name can clash."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))


def with_tiles(rows: DataFrame, item: str, tile_rows: int) -> DataFrame:
    """Copy each row of a group to the tiles where it meets all others of the group.

    ``rows`` tells the size of its group in ``n_rows``; null stands for a
    group of one tile.  A group is dealt into slots of about ``tile_rows``
    rows by a hash of ``item``; a tile is a pair of slots, so any two rows
    meet in some tile and no task gets more than about two slots at once.
    Replaces ``n_rows`` by ``slot``, ``low`` and ``high``.
    """
    slots = F.coalesce(F.ceil(F.col("n_rows") / F.lit(tile_rows)), F.lit(1)).cast("int")
    return (
        rows.withColumn("slots", slots)
        .withColumn("slot", F.pmod(F.xxhash64(F.col(item), F.lit(11)), F.col("slots")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slots") - 1)))
        .withColumn("low", F.least("slot", "other"))
        .withColumn("high", F.greatest("slot", "other"))
        .drop("slots", "other", "n_rows")
    )


def in_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of equal ``keys`` in batches that are sorted by them."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        values = list(zip(*(table.column(k).to_pylist() for k in keys), strict=True))
        start = 0
        for i, value in enumerate(values):
            if value != last:
                if i > start:
                    held.append(table.slice(start, i - start))
                if held:
                    yield pa.concat_tables(held).combine_chunks()
                held, start, last = [], i, value
        if start < len(values):
            held.append(table.slice(start))
    if held:
        yield pa.concat_tables(held).combine_chunks()


def components(links: DataFrame, name: str) -> DataFrame:
    """Connected components of the undirected ``links`` (a, b): ``node`` and its smallest reachable ``component``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest one it knows, then its smaller ones.  Each
    step moves one row per link, and the number of rounds grows with the
    logarithm of the longest path.  Nodes without a link have no row.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges = written(edges, f"{name}_links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        edges = written(small, f"{name}_links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
