"""Similarity join of documents on their word shingles (Jaccard similarity).

Comparing every tile of size bands with every neighbouring tile would grow
with the square of the corpus, so tiles are also keyed by agreement of
min-hashes.  Two sets at the threshold of 0.8 miss every one of the 40 keys
with a probability below 1e-9; inside a tile nothing is skipped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from cardlens.llm.tables import components, in_groups, with_tiles, written
from cardlens.llm.text import Remembered, chunks, lists, mixed, shingle_sets, utf8

#: Number of tile keys per set, and min-hashes that must agree for a key.
KEYS, AGREE = 40, 4
#: Rows of one tile slot; a task compares at most two slots at once.
TILE_ROWS = 2048
#: Ids (8 bytes each) that are sent to every task at most; more are joined by a shuffle of the texts.
BROADCAST_IDS = 1_000_000

_DRAWN = np.random.default_rng(20)
_FACTORS = (_DRAWN.integers(0, 2**31, KEYS * AGREE, dtype=np.uint32) << np.uint32(1)) | np.uint32(1)
_SHIFTS = _DRAWN.integers(0, 2**32, KEYS * AGREE, dtype=np.uint32)


def linked(common, total, percent: int):
    """Whether ``common`` elements of two sets of ``total`` together reach a Jaccard similarity of ``percent``."""
    return 100 * common >= percent * (total - common)


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """Parity of the shingles per hashed bit, in a bitmap of at least twice as many bits as shingles."""
    bits = 1 << max(6, int(2 * len(shingles) - 1).bit_length())
    counts = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").view(np.uint64)


def folded(bits: np.ndarray, words: int) -> np.ndarray:
    """Bitmaps (one per row) brought to ``words`` 64-bit words; parities of joined bits add up."""
    while bits.shape[-1] > words:
        half = bits.shape[-1] // 2
        bits = bits[..., :half] ^ bits[..., half:]
    return bits


def tile_keys(shingles: np.ndarray) -> np.ndarray:
    """``KEYS`` hashes, each of ``AGREE`` min-hashes of the set."""
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(KEYS * AGREE, 2**32 - 1, np.uint32)
    for start in range(0, len(high), 1024):
        block = high[start : start + 1024]
        least = np.minimum(least, (block[None, :] * _FACTORS[:, None] + _SHIFTS[:, None]).min(axis=1))
    keys = np.arange(1, KEYS + 1, dtype=np.uint64)
    for column in least.reshape(KEYS, AGREE).T.astype(np.uint64):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys


def _signatures(width: int):
    """Per document the size of its set, a 128-bit digest of it, its bitmap and its tile keys."""

    def signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column("text"))
            for start, end in chunks(texts):
                sets = shingle_sets(texts[start:end], width)
                digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(s.tobytes()) for s in sets), np.int64).reshape(-1, 2)
                keys = np.array([tile_keys(s) for s in sets])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc").slice(start, end - start),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(digests[:, 0]),
                        pa.array(digests[:, 1]),
                        pa.array([bitmap(s).tobytes() for s in sets], pa.binary()),
                        lists(keys.view(np.int64).ravel(), [KEYS] * len(sets)),
                    ],
                    ["doc", "n", "f1", "f2", "bits", "keys"],
                )

    return signatures


def _may_link(n_a: int, n_b: int, bits_a: bytes, bits_b: bytes, percent: int) -> bool:
    """Whether bit counts leave room for enough common shingles."""
    a, b = np.frombuffer(bits_a, np.uint64), np.frombuffer(bits_b, np.uint64)
    words = min(len(a), len(b))
    differ = int(np.bitwise_count(folded(a, words) ^ folded(b, words)).sum())
    return linked((n_a + n_b - differ) // 2, n_a + n_b, percent)


def _by_bitmap(percent: int):
    """Keep the pairs that their bitmaps can't rule out."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("n_a", "n_b", "bits_a", "bits_b")]
            open_ = [_may_link(*row, percent) for row in zip(*columns, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(open_, pa.bool_()))

    return keep


def _exact(width: int, percent: int):
    """Keep the pairs whose sorted shingle arrays share enough elements."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = Remembered(lambda text: shingle_sets([text], width)[0], 64)
        for batch in batches:
            found = []
            for one, other in zip(utf8(batch.column("text_a")), utf8(batch.column("text_b")), strict=True):
                a, b = sets[one], sets[other]
                common = len(np.intersect1d(a, b, assume_unique=True))
                found.append(bool(linked(common, len(a) + len(b), percent)))
            yield batch.select(["a", "b"]).filter(pa.array(found, pa.bool_()))

    return keep


def _tile_pairs(percent: int):
    """Pairs of a tile in different components that sizes and bitmaps can't rule out."""

    def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in in_groups(batches, ["key", "low", "high"]):
            order = np.argsort(tile.column("n").to_numpy(), kind="stable")
            tile = tile.take(pa.array(order))
            node, n, component, slot = (tile.column(c).to_numpy() for c in ("node", "n", "component", "slot"))
            bitmaps = [np.frombuffer(x, np.uint64) for x in tile.column("bits").to_pylist()]
            words = np.array([len(x) for x in bitmaps])
            across = tile.column("low")[0].as_py() != tile.column("high")[0].as_py()
            for i in range(len(node) - 1):
                end = np.searchsorted(n, n[i] * 100 // percent, side="right")
                rest = np.arange(i + 1, end)
                rest = rest[(component[rest] != component[i]) & ((slot[rest] != slot[i]) | (not across))]
                for size in np.unique(words[rest]):
                    band = rest[words[rest] == size]
                    stacked = folded(np.stack([bitmaps[j] for j in band]), words[i])
                    differ = np.bitwise_count(stacked ^ bitmaps[i]).sum(axis=1, dtype=np.int64)
                    total = n[band] + n[i]
                    band = band[linked((total - differ) // 2, total, percent)]
                    if len(band):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(band), node[i])), pa.array(node[band])], ["a", "b"]
                        )

    return pairs


def ngram_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Documents linked by a Jaccard similarity of at least ``percent`` per cent on ``width``-word shingles.

    Returns ``doc_id``, ``n_shingles`` (distinct shingles) and
    ``component_id``, the smallest id reachable by links, for every row of
    ``docs``.  ``id_col`` must hold integers.

    Equal sets are joined by a digest first and stand as one from there on.
    Each tile then links its members to the smallest one, which settles
    groups of near copies with one comparison per member; only tiles whose
    members still lie in different components compare them all, in slots of
    bounded size.  Size and bitmap tests come before the exact intersection.

    Texts that are null, empty or without words link with nothing.  Rows with
    the same id are versions of one document and share a component; rows
    without an id link with nothing and have a null component.  An empty
    table gives an empty table.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    signed = written(
        source.mapInArrow(_signatures(width), "doc long, n long, f1 long, f2 long, bits binary, keys array<long>"), "ngram_signatures"
    )
    usable = signed.where("n > 0 AND doc IS NOT NULL")
    classes = written(usable.groupBy("f1", "f2").agg(F.min("doc").alias("node")), "ngram_classes")
    nodes = written(
        usable.join(classes, ["f1", "f2"]).where("doc = node").select("node", "n", "bits", "keys"), "ngram_nodes"
    )

    keyed = nodes.select(F.explode("keys").alias("key"), "node")
    heads = keyed.groupBy("key").agg(F.min("node").alias("head"), F.max("node").alias("last")).where("head != last").drop("last")
    shared = written(keyed.join(written(heads, "ngram_heads"), "key"), "ngram_shared")

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = written(pairs, "ngram_pairs")
        wanted = written(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct(), "ngram_wanted")
        if wanted.count() <= BROADCAST_IDS:
            wanted = F.broadcast(wanted)
        texts = written(source.join(wanted, "doc").distinct(), "ngram_texts")
        sides = pairs.join(texts.select(F.col("doc").alias("b"), F.col("text").alias("text_b")), "b")
        sides = sides.join(texts.select(F.col("doc").alias("a"), F.col("text").alias("text_a")), "a")
        return written(sides.mapInArrow(_exact(width, percent), "a long, b long"), "ngram_links")

    def sized(side: str) -> DataFrame:
        return nodes.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("bits").alias(f"bits_{side}"))

    to_head = shared.where("node != head").select(F.col("head").alias("a"), F.col("node").alias("b")).distinct()
    to_head = to_head.join(sized("b"), "b").join(sized("a"), "a").mapInArrow(_by_bitmap(percent), "a long, b long")
    links = verified(to_head)
    first = components(links, "ngram_first")

    placed = shared.join(first, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    apart = (
        placed.groupBy("key")
        .agg(F.count("*").alias("n_rows"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low != high AND n_rows > 2")
        .select("key", "n_rows")
    )
    tiles = with_tiles(placed.join(written(apart, "ngram_apart"), "key"), "node", TILE_ROWS).join(nodes.drop("keys"), "node")
    tiles = tiles.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    missed = verified(tiles.mapInArrow(_tile_pairs(percent), "a long, b long").distinct())

    members = usable.join(classes, ["f1", "f2"]).select(F.col("doc").alias("a"), F.col("node").alias("b")).where("a != b")
    versions = first.select(F.col("node").alias("a"), F.col("component").alias("b"))
    whole = components(versions.unionByName(missed).unionByName(members), "ngram_all")
    return (
        signed.select("doc", F.col("n").alias("n_shingles"))
        .join(whole.withColumnRenamed("node", "doc"), "doc", "left")
        .select(F.col("doc").alias("doc_id"), "n_shingles", F.coalesce("component", "doc").alias("component_id"))
    )
