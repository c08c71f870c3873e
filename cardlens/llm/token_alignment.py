"""Align the tokens that two tokenizers make of the same texts.

The places where tokens of both tokenizers end cut a text into groups, the
smallest stretches that both describe with whole tokens.  Very long texts are
aligned in ranges by several tasks.  A range doesn't know what lies beside
it: tokens up to its first common end stay open on the left, tokens after its
last one on the right, and the groups between are closed.  Joining two ranges
closes what was open between them, in whatever order ranges are joined.
"""

from __future__ import annotations

import json
import pickle
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from pyspark.sql import DataFrame, functions as F, types as T
from sentencepiece import SentencePieceProcessor

from cardlens.llm.tables import in_groups, nested, written
from cardlens.llm.text import chunks, kept

#: UTF-8 bytes of a text from which several tasks align it, and of the ranges that each one gets.
RANGE_BYTES = 1 << 16
#: Ranges that one task aligns, on average, and that are joined at once.
TASK_RANGES, JOINED_RANGES = 64, 32
#: Distinct words whose tokens a worker remembers; bounds its memory.
REMEMBERED = 150_000
#: Characters of texts that are aligned at once.
CHUNK_CHARS = 1 << 18
#: Pairs of tokens whose counts every task gets; the others are joined by a shuffle.
COMMON_PAIRS = 200_000

#: A space that no token reaches across: after anything but a space, before anything but white space.
_CUT = re.compile(r"(?<=[^ ]) (?=\S)")
_UNUSUAL = re.compile(r" (?:\s|\Z)")
#: How byte-level tokenizers write a byte: printable ones as themselves, the others from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTES = {chr(b): b for b in _PRINTABLE} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*_PRINTABLE}))}

#: How byte-level BPE splits texts before it joins bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LINK = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType()), T.StructField("n", T.IntegerType())])
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def words_of(text: str) -> list[str]:
    """Parts of ``text`` between single spaces, which both tokenizers treat alone."""
    return _CUT.split(text) if text[0].isspace() or _UNUSUAL.search(text) else text.split(" ")


@dataclass
class Tokens:
    """Consecutive tokens of both tokenizers and the bytes of the text up to the end of each."""

    a: np.ndarray
    a_end: np.ndarray
    b: np.ndarray
    b_end: np.ndarray

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(*(np.concatenate((getattr(self, f), getattr(other, f))) for f in ("a", "a_end", "b", "b_end")))

    def between(self, low: int, high: int) -> Tokens:
        """Tokens that end after ``low``, but not after ``high``."""
        i, j = np.searchsorted(self.a_end, (low, high), side="right")
        k, m = np.searchsorted(self.b_end, (low, high), side="right")
        return Tokens(self.a[i:j], self.a_end[i:j], self.b[k:m], self.b_end[k:m])


@dataclass
class Groups:
    """Closed groups: their tokens as text, the numbers named in ``COUNTS``, and the linked pairs with their numbers."""

    text: bytes
    counts: np.ndarray
    pairs: np.ndarray
    times: np.ndarray

    def __add__(self, other: Groups) -> Groups:
        pairs, times = np.concatenate((self.pairs, other.pairs)), np.concatenate((self.times, other.times))
        return Groups(self.text + other.text, self.counts + other.counts, pairs, times)


NOTHING = Groups(b"", np.zeros(4, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))


def closed_groups(tokens: Tokens, ends: Sequence[int]) -> list[Groups]:
    """The groups of each of several texts that follow each other and end at ``ends``.

    Two tokens are linked where they overlap.  An overlap ends where one of
    both tokens does, and no two overlaps end at the same place.
    """
    start = int(min(tokens.a_end[0], tokens.b_end[0])) - 1
    a_end, b_end, ends = tokens.a_end - start, tokens.b_end - start, np.asarray(ends) - start
    in_a, in_b = np.zeros(ends[-1] + 1, np.int8), np.zeros(ends[-1] + 1, np.int8)
    in_a[a_end] = 1
    in_b[b_end] = 1
    common = in_a & in_b
    n_a, n_b, n_common = (np.cumsum(x, dtype=np.int32) for x in (in_a, in_b, common))

    at = np.flatnonzero(in_a | in_b)
    pairs = (tokens.a[n_a[at] - in_a[at]] << 20) | tokens.b[n_b[at] - in_b[at]]
    text = np.searchsorted(ends, at)
    found, times = np.unique((text << 40) | pairs, return_counts=True)
    bounds = np.searchsorted(found, np.arange(len(ends) + 1) << 40)

    last = np.flatnonzero(common)
    order = np.empty(len(a_end) + len(b_end), np.int64)
    order[np.arange(len(a_end)) + np.concatenate(([0], n_b[last]))[n_common[a_end] - common[a_end]]] = 4 * tokens.a + common[a_end]
    order[np.arange(len(b_end)) + n_a[last][n_common[b_end] - common[b_end]]] = 4 * tokens.b + 2 + common[b_end]
    signs = (b",", b"|", b",", b";")
    written_as = {int(x): b"%d%s" % (x >> 2, signs[x & 3]) for x in np.unique(order)}
    order = list(map(written_as.__getitem__, order.tolist()))

    totals = np.stack([n_a[ends], n_b[ends], n_common[ends], np.searchsorted(at, ends, side="right")], axis=1).astype(np.int64)
    counts = np.diff(totals, axis=0, prepend=0)
    out, start = [], 0
    for i, (x, y, *_) in enumerate(totals.tolist()):
        part = slice(bounds[i], bounds[i + 1])
        out.append(Groups(b"".join(order[start : x + y]), counts[i], found[part] & ((1 << 40) - 1), times[part]))
        start = x + y
    return out


@dataclass
class Fragment:
    """The alignment of a range of a text; without a common end all its tokens are open on the left."""

    left: Tokens
    closed: Groups | None = None
    right: Tokens | None = None

    @classmethod
    def of(cls, tokens: Tokens) -> Fragment:
        common = np.intersect1d(tokens.a_end, tokens.b_end, assume_unique=True)
        if not len(common):
            return cls(tokens)
        first, last = int(common[0]), int(common[-1])
        inner = tokens.between(first, last)
        closed = closed_groups(inner, [last])[0] if len(inner.a) else NOTHING
        return cls(tokens.between(-1, first), closed, tokens.between(last, 1 << 62))

    def __add__(self, other: Fragment) -> Fragment:
        if self.closed is None:
            return Fragment(self.left + other.left, other.closed, other.right)
        if other.closed is None:
            return Fragment(self.left, self.closed, self.right + other.left)
        middle = self.right + other.left
        return Fragment(self.left, self.closed + closed_groups(middle, [int(middle.a_end[-1])])[0] + other.closed, other.right)

    def whole(self) -> Groups:
        """The groups of a whole text, where nothing is open."""
        total = closed_groups(self.left, [int(self.left.a_end[-1])])[0] + self.closed
        pairs, place = np.unique(total.pairs, return_inverse=True)
        return Groups(total.text, total.counts, pairs, np.bincount(place, total.times, len(pairs)).astype(np.int64))


def byte_ranks(definition: str) -> dict[bytes, int]:
    """The tokens of a byte-level BPE tokenizer file with their ids, which must follow the order of its merges."""
    model = json.loads(definition)["model"]
    merged = [pair.replace(" ", "") if isinstance(pair, str) else "".join(pair) for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged]
    if ids != sorted(ids):
        raise ValueError("token ids don't follow the order of merges")
    return {bytes(map(_BYTES.__getitem__, token)): model["vocab"][token] for token in {*_BYTES, *merged}}


class WordTokens:
    """Tokens of words under both tokenizers; each distinct word is tokenised once."""

    def __init__(self, definition: str, model: bytes):
        ranks = byte_ranks(definition)
        self.first = tiktoken.Encoding("first", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_proto=model)
        self.first_bytes = [b""] * (1 + max(ranks.values()))
        for token, i in ranks.items():
            self.first_bytes[i] = token
        self.second_bytes = [self._bytes(i) for i in range(self.second.get_piece_size())]
        self.widths = [np.array(list(map(len, x)), np.int64) for x in (self.first_bytes, self.second_bytes)]
        self.forget()

    def _bytes(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        if self.second.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return b"" if self.second.is_control(i) or self.second.is_unknown(i) else piece.replace("▁", " ").encode()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.agree = np.zeros(0, bool)
        self.ids = [np.zeros(0, np.int64)] * 2
        self.starts = [np.zeros(0, np.int64)] * 2
        self.lengths = [np.zeros(0, np.int64)] * 2

    def learn(self, words: set[str]) -> None:
        if len(self.number) + len(words) > REMEMBERED:
            self.forget()
        new = [w for w in words if w not in self.number]
        a = [self.first.encode_ordinary(" " + w) for w in new]
        b = self.second.encode(new, num_threads=1)
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new)), strict=True))
        self.agree = np.concatenate((self.agree, np.array([self._agree(*x) for x in zip(new, a, b, strict=True)], bool)))
        for side, found in enumerate((a, b)):
            lengths = np.array(list(map(len, found)), np.int64)
            self.starts[side] = np.concatenate((self.starts[side], len(self.ids[side]) + np.cumsum(lengths) - lengths))
            self.lengths[side] = np.concatenate((self.lengths[side], lengths))
            self.ids[side] = np.concatenate((self.ids[side], np.fromiter(chain.from_iterable(found), np.int64, int(lengths.sum()))))

    def _agree(self, word: str, a: list[int], b: list[int]) -> bool:
        """Whether both tokenizers keep every byte of a word and no token is without bytes."""
        text = b" " + word.encode()
        parts = [self.first_bytes[i] for i in a], [self.second_bytes[i] for i in b]
        return all(b"".join(p) == text and b"" not in p for p in parts)

    def encode(self, words: np.ndarray, start: int = 0) -> Tokens:
        """Tokens of words that follow each other from byte ``start`` on."""
        out = []
        for ids, starts, lengths, widths in zip(self.ids, self.starts, self.lengths, self.widths, strict=True):
            n = lengths[words]
            last = np.cumsum(n)
            tokens = ids[np.arange(int(n.sum())) + np.repeat(starts[words] - last + n, n)]
            out += [tokens, start + np.cumsum(widths[tokens])]
        return Tokens(*out)

    def numbers(self, texts: Sequence[str | None]) -> list[np.ndarray | None]:
        """The words of each text; None for a text that is null, empty or altered by a tokenizer."""
        words = [words_of(t) if t else [] for t in texts]
        self.learn(set(chain.from_iterable(words)))
        numbers = [np.fromiter(map(self.number.__getitem__, w), np.int64, len(w)) for w in words]
        return [n if len(n) and self.agree[n].all() else None for n in numbers]


def _word_tokens(definition: str, model: bytes) -> WordTokens:
    return kept(("aligned tokens", xxhash.xxh3_128_digest(definition), xxhash.xxh3_128_digest(model)), lambda: WordTokens(definition, model))


def _columns(found: list[Groups]) -> list[pa.Array]:
    """Counts, groups and links of texts as Arrow columns."""
    pairs = np.concatenate([g.pairs for g in found])
    offsets = np.concatenate(([0], np.cumsum([len(g.pairs) for g in found]))).astype(np.int32)
    times = np.concatenate([g.times for g in found])
    links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (pairs >> 20, pairs & 0xFFFFF, times)], ["a", "b", "n"])
    counts = np.stack([g.counts for g in found])
    groups = pa.array([g.text[:-1] for g in found], pa.binary()).cast(pa.string())
    return [*(pa.array(counts[:, i]) for i in range(4)), groups, pa.ListArray.from_arrays(pa.array(offsets), links)]


def _align(definition: str, model: bytes):
    """Align texts one after another."""

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _word_tokens(definition, model)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, end in chunks([t or "" for t in texts], CHUNK_CHARS):
                numbers = tokens.numbers(texts[start:end])
                found = [NOTHING] * len(numbers)
                whole = [i for i, n in enumerate(numbers) if n is not None]
                if whole:
                    ends = np.cumsum([len(texts[start + i].encode()) + 1 for i in whole])
                    aligned = closed_groups(tokens.encode(np.concatenate([numbers[i] for i in whole])), ends)
                    for i, groups in zip(whole, aligned, strict=True):
                        found[i] = groups
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(start, end - start), *_columns(found)], ["row", *COUNTS, "groups", "links"]
                )

    return align


def _ranges(range_bytes: int):
    """Cut long texts into numbered ranges; the first one keeps the row."""

    def ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc = 0
        for batch in batches:
            for i, text in enumerate(batch.column("text").to_pylist()):
                parts, starts, words, size, start = [], [], [], 0, 0
                for word in words_of(text):
                    words.append(word)
                    size += len(word.encode()) + 1
                    if size >= range_bytes:
                        parts.append(" ".join(words))
                        starts.append(start)
                        start, words, size = start + size, [], 0
                if words:
                    parts.append(" ".join(words))
                    starts.append(start)
                row = batch.column("row").take(pa.array([i] + [None] * (len(parts) - 1), pa.int32()))
                same = pa.array(np.full(len(parts), doc))
                yield pa.RecordBatch.from_arrays(
                    [row, same, pa.array(np.arange(len(parts))), pa.array(starts, pa.int64()), pa.array(parts, pa.string())],
                    ["row", "doc", "no", "start", "text"],
                )
                doc += 1

    return ranges


def _fragments(definition: str, model: bytes):
    """Align each range by itself; null where a tokenizer alters the text."""

    def fragments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _word_tokens(definition, model)
        for batch in batches:
            for i, start in enumerate(batch.column("start").to_pylist()):
                numbers = tokens.numbers([batch.column("text")[i].as_py()])[0]
                fragment = None if numbers is None else pickle.dumps(Fragment.of(tokens.encode(numbers, start)))
                one = batch.slice(i, 1)
                yield pa.RecordBatch.from_arrays(
                    [*(one.column(c) for c in ("row", "task", "doc", "no")), pa.array([fragment], pa.binary())],
                    ["row", "task", "doc", "no", "fragment"],
                )

    return fragments


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join neighbouring ranges of a text."""
    for group in in_groups(batches, ["task", "doc", "joined"]):
        parts = [x.as_py() for x in group.column("fragment")]
        whole = None if None in parts else pickle.dumps(reduce(Fragment.__add__, map(pickle.loads, parts)))
        first = group.slice(0, 1).combine_chunks()
        yield pa.RecordBatch.from_arrays(
            [*(first.column(c).chunk(0) for c in ("row", "task", "doc", "joined")), pa.array([whole], pa.binary())],
            ["row", "task", "doc", "no", "fragment"],
        )


def _whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, fragment in enumerate(batch.column("fragment")):
            found = pickle.loads(fragment.as_py()).whole() if fragment.is_valid else NOTHING
            yield pa.RecordBatch.from_arrays([batch.column("row").slice(i, 1), *_columns([found])], ["row", *COUNTS, "groups", "links"])


def align_tokens(
    docs: DataFrame, byte_bpe_file: str, piece_file: str, text_col: str = "text", range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Align the tokens of a byte-level BPE tokenizer (A) and a SentencePiece BPE model (B) for every text.

    Both encode the text after one space, without special tokens.  Returns
    one row per row of ``docs``: ``row`` (all its columns), ``n_a`` and
    ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of tokens that
    overlap), ``groups`` (ids in order, such as ``a1,a2|b1;a3|b2,b3``) and
    ``links``, the distinct linked id pairs of the text with their number
    ``n``.

    Several tasks share a text of more than ``range_bytes`` bytes.  Texts
    that are null or empty, or whose bytes a tokenizer alters, have no
    tokens: zeros, empty text and no links.  Both tokenizers are applied word
    by word, so no token of either may reach across a single space between
    other characters, as is usual.  Both files are read once, where the job
    starts.
    """
    with open(byte_bpe_file, encoding="utf-8") as file:
        definition = file.read()
    with open(piece_file, "rb") as file:
        model = file.read()
    rows = nested(docs).select("row", F.col("row")[text_col].alias("text"))
    row = T.StructField("row", rows.schema["row"].dataType)
    counts = [T.StructField(c, T.LongType()) for c in COUNTS]
    result = T.StructType([row, *counts, T.StructField("groups", T.StringType()), T.StructField("links", T.ArrayType(LINK))])
    is_long = F.coalesce(F.octet_length("text") > range_bytes, F.lit(False))
    short = rows.where(~is_long).mapInArrow(_align(definition, model), result)

    numbers = [T.StructField(c, T.LongType()) for c in ("doc", "no", "start")]
    ranges = rows.where(is_long).mapInArrow(_ranges(range_bytes), T.StructType([row, *numbers, T.StructField("text", T.StringType())]))
    ranges = written(ranges.withColumn("task", F.spark_partition_id()), "aligned_ranges")
    place = [T.StructField("task", T.IntegerType()), *numbers[:2]]
    fragment = T.StructType([row, *place, T.StructField("fragment", T.BinaryType())])
    n_ranges, last = ranges.agg(F.count("*"), F.coalesce(F.max("no"), F.lit(0))).first()
    joined = ranges.repartition(1 + n_ranges // TASK_RANGES, "task", "doc", "no").mapInArrow(_fragments(definition, model), fragment)
    while last:
        groups = joined.withColumn("joined", F.floor(F.col("no") / JOINED_RANGES)).repartition("task", "doc", "joined")
        joined = groups.sortWithinPartitions("task", "doc", "joined", "no").mapInArrow(_joined, fragment)
        last //= JOINED_RANGES
    return short.unionByName(joined.mapInArrow(_whole, result))


def link_support(aligned: DataFrame) -> DataFrame:
    """Judge the links of every text by how many texts hold the same pair of tokens.

    ``aligned`` has a column ``links`` as ``align_tokens`` gives it; it is
    written once, so drop columns that are not needed.  Adds ``n_best``, the
    links whose pair is found in at least as many texts as any other pair
    with the same token of A, and ``count_sum``, the texts of the pair summed
    over all links.

    The pairs that make up most links are few and their counts go to every
    task; only links of rarer pairs are shuffled, so no pair is a hot key.
    """
    held = written(aligned.withColumn("key", F.monotonically_increasing_id()), "aligned_tokens")
    links = held.select("key", F.inline("links"))
    counts = written(links.groupBy("a", "b").agg(F.count("*").alias("texts")), "aligned_pairs")
    most = counts.groupBy("a").agg(F.max("texts").alias("most"))
    counts = written(counts.join(most, "a").select("a", "b", "texts", (F.col("texts") == F.col("most")).alias("is_best")), "aligned_counts")
    # at most COMMON_PAIRS pairs can each hold more than this share of all
    common = F.col("texts") > (counts.agg(F.sum("texts")).first()[0] or 0) / COMMON_PAIRS
    known = links.join(F.broadcast(counts.where(common)), ["a", "b"], "left")

    def summed(rows: DataFrame) -> DataFrame:
        best = F.sum(F.when(F.col("is_best"), F.col("n")).otherwise(0))
        return rows.groupBy("key").agg(best.alias("n_best"), F.sum(F.col("n") * F.col("texts")).alias("count_sum"))

    rest = known.where("texts IS NULL").select("key", "a", "b", "n").join(counts.where(~common), ["a", "b"])
    sums = summed(known.where("texts IS NOT NULL")).unionByName(summed(rest))
    sums = sums.groupBy("key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    zero = F.lit(0).cast("long")
    return held.join(sums, "key", "left").select(
        *[F.col(f"`{c}`") for c in aligned.columns], F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum")
    )
