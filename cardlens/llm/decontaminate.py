"""Find passages of benchmark items in documents with a full-text index per shard of documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from cardlens.llm.tables import nested
from cardlens.llm.text import release_kept, utf8

#: Bytes of text of one index; a longer document gets an index of its own.
SHARD_BYTES = 8 << 20
#: Characters of items searched in one pass over the documents; more items take more passes.
PASS_CHARS = 20_000_000
#: Every so many positions of a shard keep their place in the suffix array.
SAMPLED = 16

#: Maps A-Z to a-z, keeps digits, a-z and all bytes of non-ASCII characters, and turns the rest into spaces.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text: runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(WORD_BYTES).split()


class Phrases:
    """The distinct windows of a set of items, as rows of word numbers from 1 on, and the items of each."""

    def __init__(self, items: Iterable[tuple[str, bytes]], width: int):
        self.vocabulary: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            for start in range(max(1, len(ids) - width + 1)) if ids else ():
                found.setdefault(tuple(ids[start : start + width]), set()).add(item)
        self.items = [sorted(x) for x in found.values()]
        self.lengths = np.array([len(x) for x in found], np.int64)
        self.windows = np.zeros((len(found), width), np.int64)
        for row, window in zip(self.windows, found, strict=True):
            row[: len(window)] = window


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Positions of ``symbols`` in the order of their suffixes; every 0 ends a suffix and differs from other 0s."""
    breaks = symbols == 0
    rank = np.where(breaks, np.cumsum(breaks) - 1, symbols + np.count_nonzero(breaks))
    step, n = 1, len(symbols)
    while True:
        after = np.zeros(n, np.int64)
        after[: n - step] = rank[step:] + 1
        after[breaks] = 0
        key = rank * (int(rank.max()) + 2) + after
        order = np.argsort(key)
        key = key[order]
        fresh = np.concatenate(([0], np.cumsum(key[1:] != key[:-1])))
        rank = np.empty(n, np.int64)
        rank[order] = fresh
        if fresh[-1] == n - 1:
            return order
        step *= 2


class WaveletTree:
    """Counts of a symbol before a position, one bit of the symbols per level."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        for bit in reversed(range(max(1, int(largest).bit_length()))):
            ones = (symbols >> bit) & 1
            before = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            zeros = len(symbols) - int(before[-1])
            self.levels.append((bit, before, zeros))
            symbols = np.concatenate((symbols[ones == 0], symbols[ones == 1]))

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before each ``position``."""
        start = np.zeros_like(position)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            start = np.where(one, zeros + before[start], start - before[start])
            position = np.where(one, zeros + before[position], position - before[position])
        return position - start


class ShardIndex:
    """A searchable index of one shard's word numbers."""

    def __init__(self, symbols: np.ndarray, largest: int):
        order = suffix_array(symbols)
        self.last = symbols[order - 1]  # the symbol before each suffix; before the first comes the closing 0
        self.tree = WaveletTree(self.last, largest)
        self.starts = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=largest + 1))))
        kept = (order % SAMPLED == 0) | (self.last == 0)
        self.kept_before = np.concatenate(([0], np.cumsum(kept)))
        self.kept = kept
        self.places = order[kept]

    def find(self, windows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search: number of the window and position of every occurrence."""
        low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(self.last), np.int64)
        for column in reversed(range(windows.shape[1])):
            live = np.flatnonzero((column < lengths) & (low < high))
            symbol = windows[live, column]
            low[live] = self.starts[symbol] + self.tree.rank(symbol, low[live])
            high[live] = self.starts[symbol] + self.tree.rank(symbol, high[live])
        counts = np.maximum(high - low, 0)
        window = np.repeat(np.arange(len(windows)), counts)
        row = np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts, counts) + low[window]
        return window, self.locate(row)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Positions of suffixes: step to the suffix before until one keeps its place."""
        row, steps = row.copy(), np.zeros(len(row), np.int64)
        while len(far := np.flatnonzero(~self.kept[row])):
            symbol = self.last[row[far]]
            row[far] = self.starts[symbol] + self.tree.rank(symbol, row[far])
            steps[far] += 1
        return self.places[self.kept_before[row]] + steps


def _shard(texts: list[bytes], phrases: Phrases) -> list[tuple[int, list[dict], set[str]]]:
    """For each text its number of words, the merged spans of words that windows cover, and the items found."""
    words = [words_of(text) for text in texts]
    counts = np.array([len(w) for w in words], np.int64)
    ends = np.cumsum(counts + 1)  # one break after each text
    symbols = np.zeros(int(ends[-1]), np.int64)
    known = map(phrases.vocabulary.get, chain.from_iterable(words), repeat(0))
    inside = np.ones(len(symbols), bool)
    inside[ends - 1] = False
    symbols[inside] = np.fromiter(known, np.int64, int(counts.sum()))
    kept = (symbols != 0) | np.concatenate(([True], symbols[:-1] != 0))  # one 0 for a run of unknown words
    kept[-1] = True
    place = np.flatnonzero(kept)
    window, at = ShardIndex(symbols[place], len(phrases.vocabulary)).find(phrases.windows, phrases.lengths)
    start = place[at]
    cover = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(cover, start, 1)
    np.add.at(cover, start + phrases.lengths[window], -1)
    hit = np.concatenate(([0], np.cumsum(cover[:-1]) > 0, [0])).astype(np.int8)
    edges = np.flatnonzero(np.diff(hit))
    out = [(int(n), [], set()) for n in counts]
    first = ends - counts - 1
    for begin, end in edges.reshape(-1, 2):
        doc = int(np.searchsorted(ends, begin, side="right"))
        out[doc][1].append({"start": int(begin - first[doc]), "end": int(end - first[doc])})
    for doc, w in set(zip(np.searchsorted(ends, start, side="right").tolist(), window.tolist(), strict=True)):
        out[doc][2].update(phrases.items[w])
    return out


def _search(phrases: Phrases):
    """Search one pass's phrases; spans and items of earlier passes are kept."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_kept()
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            lengths = pc.binary_length(batch.column("text").cast(pa.binary())).fill_null(0).to_numpy(zero_copy_only=False)
            start = 0
            for i, length in enumerate(lengths.tolist()):
                if size and size + length > SHARD_BYTES:
                    held.append(batch.slice(start, i - start))
                    yield from found(held)
                    held, start, size = [], i, 0
                size += length
            held.append(batch.slice(start))
        yield from found(held)

    def found(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter(_shard([t for b in held for t in utf8(b.column("text"))], phrases) if any(len(b) for b in held) else ())
        for batch in held:
            n_words, spans, items = [], [], []
            for old_spans, old_items in zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist(), strict=True):
                n, new_spans, new_items = next(results)
                n_words.append(n)
                spans.append(merged(old_spans + new_spans) if old_spans else new_spans)
                items.append(sorted(new_items.union(old_items)))
            arrays = [pa.array(n_words, pa.int64()), pa.array(spans, batch.schema.field("spans").type), pa.array(items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("text"), *arrays], ["row", "text", "n_words", "spans", "items"])

    return search


def merged(spans: list[dict]) -> list[dict]:
    """Spans in order, those that overlap or touch joined."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: s["start"]):
        if out and span["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], span["end"])
        else:
            out.append(dict(span))
    return out


def find_items(
    docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", width: int = 13
) -> DataFrame:
    """The words of each document that lie in a passage of ``width`` words of an item.

    A window is ``width`` consecutive words of an item; an item of fewer words
    is one window.  Returns one row per row of ``docs`` with ``row`` (all its
    columns), ``n_words``, ``spans`` (merged ranges of word positions, end
    exclusive, that occurring windows cover) and ``items`` (ids, as text, of
    the items with an occurring window, sorted).

    Documents are not shuffled: each task indexes shards of bounded size and
    searches all windows at once.  Items are sent to the tasks in passes of
    bounded size, so a large set of items takes several passes, not more
    memory.  Words of no item break the index like the end of a text.

    Null texts have no words; items without text, words or id are skipped.
    Empty tables are allowed on both sides.
    """
    wanted = items.select(F.col(item_id_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).dropna()
    chars = wanted.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + chars // PASS_CHARS
    found = nested(docs)
    found = found.select(
        "row",
        F.col("row")[text_col].alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    for number in range(passes):
        part = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number)
        phrases = Phrases([(r["item"], r["text"].encode()) for r in part.toLocalIterator()], width)
        found = found.mapInArrow(_search(phrases), found.schema)
    return found.drop("text")


def contamination(found: DataFrame, least_percent: int = 5) -> DataFrame:
    """Add ``n_hit`` (words in spans) and ``contaminated``: whether they are at least ``least_percent`` per cent of all."""
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= least_percent * F.col("n_words"))
    )
