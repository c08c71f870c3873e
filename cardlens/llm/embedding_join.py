"""Link vectors of equal label whose cosine reaches a threshold, by spherical-cap filters.

Filter directions are products of two small random codes, one for each half
of the rotated space.  A vector belongs to all directions that lie close
enough to it; sorting out which needs only its scores with the two small
codes.  Vectors meet where they share a direction, and their cosine decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cardlens.llm.tables import components, in_groups, with_tiles, written

#: Independent codes, and directions per half of one code (their square is the number of filters of a code).
CODES, HALF = 6, 64
#: Cosine between a vector and its filters, in standard deviations of a random direction; and its upper limit.
CAP, WIDEST = 2.96, 0.7
#: Rows of one tile slot.
TILE_ROWS = 1024


@lru_cache(maxsize=4)
def product_codes(size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each code, what turns a vector of ``size`` components into its scores with either half."""
    draw = np.random.default_rng(93)
    codes = []
    for _ in range(CODES):
        rotation = np.linalg.qr(draw.normal(size=(size, size)))[0]
        halves = []
        for part in np.array_split(rotation, 2, axis=1):
            directions = draw.normal(size=(part.shape[1], HALF))
            halves.append(part @ directions / (np.linalg.norm(directions, axis=0) * 2**0.5))
        codes.append(tuple(halves))
    return codes


def filters_of(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and filter number of every filter within reach of each unit vector, in order."""
    reach = min(CAP / unit.shape[1] ** 0.5, WIDEST)
    rows, numbers = [], []
    for code, (first, second) in enumerate(product_codes(unit.shape[1])):
        a, b = unit @ first, unit @ second
        row, i = np.nonzero(a + b.max(axis=1, keepdims=True) >= reach)  # the others reach no direction of the second half
        near, j = np.nonzero(a[row, i][:, None] + b[row] >= reach)
        rows.append(row[near])
        numbers.append(code * HALF**2 + i[near] * HALF + j)
    row, number = np.concatenate(rows), np.concatenate(numbers)
    order = np.lexsort((number, row))
    return row[order], number[order].astype(np.int32)


def _filtered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per vector and filter, with the unit vector and all its filters."""
    for batch in batches:
        vectors = batch.column("vector").to_pylist()
        for size in {len(v) for v in vectors}:
            own = np.array([i for i, v in enumerate(vectors) if len(v) == size])
            for part in np.array_split(own, len(own) // 1024 + 1):
                if not size or not len(part):
                    continue
                x = np.array([vectors[i] for i in part], np.float64)
                x /= np.abs(x).max(axis=1, keepdims=True)
                unit = x / np.linalg.norm(x, axis=1, keepdims=True)
                row, number = filters_of(np.pad(unit, ((0, 0), (0, max(0, 2 - size)))))
                edges = np.searchsorted(row, np.arange(len(part) + 1))
                sets = [number[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
                packed = [x.tobytes() for x in unit]
                yield pa.RecordBatch.from_arrays(
                    [
                        *batch.select(["label", "node", "copies"]).take(pa.array(part[row])).columns,
                        pa.array(number),
                        pa.array(packed, pa.binary()).take(pa.array(row)),
                        pa.array(sets, pa.binary()).take(pa.array(row)),
                    ],
                    ["label", "node", "copies", "filter", "unit", "filters"],
                )


def spanning(near: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that connect the rows which a symmetric matrix of links connects, one fewer than rows per component."""
    free, pairs = near.any(axis=1), []
    while free.any():
        root = int(np.argmax(free))
        free[root] = False
        frontier = np.array([root])
        while len(frontier):
            frontier = np.flatnonzero(near[frontier].any(axis=0) & free)
            free[frontier] = False
            pairs.extend((root, int(i)) for i in frontier)
    return pairs


def _links(threshold: float):
    """Per tile the links counted at each vector, and pairs that connect what is linked."""

    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in in_groups(batches, ["label", "filter", "low", "high"]):
            if len(tile) < 2:
                continue
            node, copies, slot = (tile.column(c).to_numpy() for c in ("node", "copies", "slot"))
            units = tile.column("unit").to_pylist()
            size = np.array([len(u) for u in units])
            for length in np.unique(size):
                own = np.flatnonzero(size == length)
                unit = np.frombuffer(b"".join(units[i] for i in own), np.float64).reshape(len(own), -1)
                near = unit @ unit.T >= threshold
                np.fill_diagonal(near, False)
                if tile.column("low")[0] != tile.column("high")[0]:
                    near &= slot[own][:, None] != slot[own]
                if not near.any():
                    continue
                # two vectors may share several filters; the first one counts their link
                sets = [np.frombuffer(tile.column("filters")[int(i)].as_py(), np.int32) for i in own]
                earlier = [s[s < tile.column("filter")[0].as_py()] for s in sets]
                known, place = np.unique(np.concatenate(earlier), return_inverse=True)
                member = np.zeros((len(own), len(known)), np.float32)
                member[np.repeat(np.arange(len(own)), [len(s) for s in earlier]), place] = 1
                counted = (near & (member @ member.T == 0)) @ copies[own]
                pairs = np.array(spanning(near)).reshape(-1, 2)
                a = np.concatenate((node[own], node[own[pairs[:, 0]]]))
                b = np.concatenate((node[own], node[own[pairs[:, 1]]]))
                n = np.concatenate((counted, np.zeros(len(pairs), np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(n)], ["a", "b", "n"])

    return links


def near_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", threshold: float = 0.93
) -> DataFrame:
    """How many vectors each vector is linked to, and the smallest id it reaches by links.

    Two vectors are linked when their labels are equal and their cosine, in
    double precision, is at least ``threshold``.  Returns ``vec_id``,
    ``n_links``, ``component_id`` and ``kept`` (whether the vector is the
    smallest of its component) for every row.  No link below the threshold
    is ever reported; two vectors exactly at 0.93 miss each other in about
    one of 200 cases, closer ones less often.

    Equal vectors are joined first and compared once.  All rows of a filter
    meet in tiles of bounded size; a link of two vectors that share several
    filters counts in the first one.

    Vectors that are null, empty, zero or hold null or non-finite components,
    and rows without a label or id, link with nothing.  Vectors of different
    lengths are never linked.  Repeated rows count as vectors of their own
    and share a component.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.select(
        "*", usable.alias("usable"), F.xxhash64("label", "vector").alias("h1"), F.xxhash64(F.lit(1), "vector", "label").alias("h2")
    )
    classes = rows.where("usable").groupBy("h1", "h2").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    classes = written(classes, "vector_classes")
    first = rows.where("usable").join(classes, ["h1", "h2"]).where("vec_id = node").dropDuplicates(["h1", "h2"])
    label_type = rows.schema["label"].dataType.simpleString()
    filtered = written(
        first.select("label", "node", "copies", "vector").mapInArrow(
            _filtered, f"label {label_type}, node long, copies long, filter int, unit binary, filters binary"
        ),
        "vector_filters",
    )
    large = filtered.groupBy("label", "filter").agg(F.count("*").alias("n_rows")).where(F.col("n_rows") > TILE_ROWS)
    tiles = with_tiles(filtered.join(written(large, "vector_large"), ["label", "filter"], "left"), "node", TILE_ROWS)
    keys = ["label", "filter", "low", "high"]
    tiles = tiles.repartition(*keys).sortWithinPartitions(*keys)
    links = written(tiles.mapInArrow(_links(threshold), "a long, b long, n long"), "vector_links")

    counted = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    reached = components(links.where("a != b").select("a", "b"), "vector_components")
    classes = classes.join(counted, "node", "left").join(reached, "node", "left")
    component = F.coalesce("component", "node", "vec_id")
    return (
        rows.join(classes, (rows["h1"] == classes["h1"]) & (rows["h2"] == classes["h2"]) & rows["usable"], "left")
        .select(
            "vec_id",
            F.coalesce(F.col("copies") - 1 + F.coalesce("others", F.lit(0)), F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
        )
    )
