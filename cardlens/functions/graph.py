"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.plans.storage import written_once


def connected_groups(links: DataFrame) -> DataFrame:
    """``(node, group_id)``: for every node of the undirected ``links`` (a, b) the smallest node that it is connected to.

    Each round gives a node the smallest label among its own and its
    neighbours', then the label that this one has by now.  The second step
    covers ever longer ways at once, so chains need few rounds.  Labels are
    written after each round, so no lineage builds up.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = written_once(both.where("a != b").distinct(), "group_links")
    labels = written_once(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("label")), "group_labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, F.col("node") == F.col("a")).select("node", "label", F.least("label", "near").alias("lower"))
        own = lower.select(F.col("node").alias("lower"), F.col("lower").alias("further"))
        moved = lower.join(own, "lower").select("node", F.least("lower", "further").alias("new"), "label")
        moved = written_once(moved, "group_labels")
        labels = moved.select("node", F.col("new").alias("label"))
        if moved.where("new != label").isEmpty():
            return labels.withColumnRenamed("label", "group_id")
