"""Find long passages that documents share, with a sparse suffix array over their words.

Only suffixes at positions chosen by their content are kept, so equal
passages keep equal suffixes.  Where suffixes that begin alike differ nearby,
all passages around them are compared at full length.  Matches are then
extended to both sides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, functions as F

from cardlens.llm.tables import written
from cardlens.llm.text import Remembered, chunks, mixed, utf8, word_hashes

#: Words whose hash ranks a position, and neighbouring positions of which the least is kept.
GRAM, WINDOW = 8, 20
#: Ids that are sent to every task at most; more are joined by a shuffle of the texts.
BROADCAST_IDS = 1_000_000


def _rolled(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each position on."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for i in range(width if n else 0):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    return mixed(out)


def _least(ranks: np.ndarray) -> np.ndarray:
    """For each run of ``WINDOW`` neighbouring positions the one of the least rank."""
    if len(ranks) < WINDOW:
        return np.zeros(0, np.int64)
    return sliding_window_view(ranks, WINDOW).argmin(axis=1) + np.arange(len(ranks) - WINDOW + 1)


def kept_suffixes(hashes: np.ndarray, key_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser positions of a text with ``key_words`` words after them, the hash of those words and that of all words around.

    The words around are those of every passage that has the position as its minimiser.
    """
    keys, reach = _rolled(hashes, key_words), WINDOW - 1
    kept = np.unique(_least(_rolled(hashes, GRAM)))
    kept = kept[kept < len(keys)]
    edge = np.zeros(reach, np.uint64)
    around = _rolled(np.concatenate((edge, hashes, edge)), key_words + 2 * reach)[kept]
    keys = keys[kept]
    # Of words repeated over and over, the first and last position of each stretch do
    fresh = (keys[1:] != keys[:-1]) | (around[1:] != around[:-1]) | (kept[1:] // WINDOW != kept[:-1] // WINDOW)
    ends = np.concatenate(([True], fresh))[: len(kept)] | np.concatenate((fresh, [True]))[: len(kept)]
    return kept[ends], keys[ends], around[ends]


def _suffixes(key_words: int):
    def suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column("text"))
            for start, end in chunks(texts):
                words = [text.lower().split() for text in texts[start:end]]
                edges = np.cumsum([0, *map(len, words)])
                flat = np.fromiter(map(word_hashes().__getitem__, chain.from_iterable(words)), np.uint64, int(edges[-1]))
                found = [kept_suffixes(flat[a:b], key_words) for a, b in zip(edges[:-1], edges[1:], strict=True)]
                kept, keys, around = (np.concatenate(x) for x in zip(*found, strict=True))
                doc = np.repeat(np.arange(start, end), [len(x) for x, _, _ in found])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(doc)), pa.array(kept.astype(np.int32)), pa.array(keys.view(np.int64)), pa.array(around.astype(np.uint32).view(np.int32))],
                    ["doc", "at", "key", "around"],
                )

    return suffixes


def _passages(min_words: int):
    """Start and hash of every passage of ``min_words`` words whose minimiser begins like a suffix in ``marks``."""

    def passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (text, marks) in enumerate(zip(utf8(batch.column("text")), batch.column("marks"), strict=True)):
                hashes = np.fromiter(map(word_hashes().__getitem__, text.lower().split()), np.uint64)
                whole, keys = _rolled(hashes, min_words), _rolled(hashes, min_words - WINDOW + 1)
                marks = marks.values.to_numpy()
                least = _least(_rolled(hashes, GRAM))[: len(whole)]
                at = np.flatnonzero(np.isin(keys[least], keys[marks[marks < len(keys)]]))
                doc = batch.column("doc").take(pa.array(np.full(len(at), i)))
                yield pa.RecordBatch.from_arrays([doc, pa.array(at.astype(np.int32)), pa.array(whole[at].view(np.int64))], ["doc", "at", "key"])

    return passages


def _extended(min_words: int):
    """Matches of at least ``min_words`` words along the alignments of two texts.

    An alignment is left out if earlier matches hold every passage it was found by.
    """

    def extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Remembered(lambda text: np.fromiter(map(word_hashes().__getitem__, text.lower().split()), np.uint64), 32)
        for batch in batches:
            rows = []
            texts = zip(utf8(batch.column("text")), utf8(batch.column("other_text")), strict=True)
            for i, ((one, other), found) in enumerate(zip(texts, batch.column("found").to_pylist(), strict=True)):
                a, b = hashes[one], hashes[other]
                since = reach = 0  # every passage between them lies in a match
                for first, last, shift in sorted((f["first"], f["last"], f["shift"]) for f in found):
                    if since <= max(0, first - WINDOW + 1) and min(last + min_words, len(a)) <= reach:
                        continue
                    low, high = max(0, shift), min(len(a), len(b) + shift)
                    same = np.concatenate(([0], a[low:high] == b[low - shift : high - shift], [0])).astype(np.int8)
                    edges = np.flatnonzero(np.diff(same)).reshape(-1, 2) + low
                    for s, e in edges[edges[:, 1] - edges[:, 0] >= min_words].tolist():
                        rows.append((i, s, e, s - shift))
                        if e > reach:
                            since, reach = min(since, s) if s + min_words <= reach + 1 else s, e
            i, start, end, other_start = (pa.array([r[k] for r in rows], pa.int64()) for k in range(4))
            ids = batch.select(["doc", "other"]).take(i)
            yield pa.RecordBatch.from_arrays([*ids.columns, start, end, other_start], ["doc_id", "other_doc_id", "start", "end", "other_start"])

    return extend


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """Passages of at least ``min_words`` words that two documents share.

    Words are split at ASCII white space and compared with A-Z in lower case.
    Returns ``doc_id``, ``start`` and ``end`` (word positions, end exclusive),
    ``other_doc_id`` and ``other_start``.  Every passage of ``min_words``
    words that a document shares with any other lies in one of its rows.

    Each such passage is aligned with the first document, by id, that holds
    it whole, and in that document with the last one, so a passage in many
    documents gives a few rows per document, not all pairs.  A longer match
    all of whose passages are in earlier documents too shows up as the
    matches with those, which overlap and cover it together.

    ``id_col`` must hold integers.  Texts that are null or shorter, and rows
    without an id, share nothing.  Rows with the same id are one document.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where("doc IS NOT NULL")
    key_words = min_words - WINDOW + 1
    suffixes = written(source.mapInArrow(_suffixes(key_words), "doc long, at int, key long, around int"), "passage_suffixes")
    groups = suffixes.groupBy("key").agg(
        F.min("doc").alias("first"), F.max("doc").alias("last"), (F.min("around") != F.max("around")).alias("mixed")
    )
    groups = written(groups.where("first != last").select("key", "mixed"), "passage_groups")
    shared = written(suffixes.drop("around").join(groups, "key"), "passage_shared")
    marks = written(shared.where("mixed").groupBy("doc").agg(F.collect_set("at").alias("marks")), "passage_marks")
    passages = source.join(marks, "doc").mapInArrow(_passages(min_words), "doc long, at int, key long")
    passages = written(shared.where("NOT mixed").select("doc", "at", "key").unionByName(passages), "passage_places")
    place = F.struct("doc", "at")
    holders = passages.groupBy("key").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first.doc != last.doc")
    other = F.when(F.col("doc") == F.col("first.doc"), F.col("last")).otherwise(F.col("first"))
    aligned = (
        passages.join(written(holders, "passage_holders"), "key")
        .select("doc", "at", other.alias("other"))
        .groupBy("doc", F.col("other.doc").alias("other"), (F.col("at") - F.col("other.at")).alias("shift"))
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .groupBy("doc", "other")
        .agg(F.collect_list(F.struct("first", "last", "shift")).alias("found"))
    )
    aligned = written(aligned, "passage_aligned")
    wanted = written(aligned.select(F.explode(F.array("doc", "other")).alias("doc")).distinct(), "passage_wanted")
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    texts = written(source.join(wanted, "doc"), "passage_texts")
    others = texts.select(F.col("doc").alias("other"), F.col("text").alias("other_text"))
    return aligned.join(texts, "doc").join(others, "other").mapInArrow(
        _extended(min_words), "doc_id long, other_doc_id long, start long, end long, other_start long"
    ).distinct()
