"""Group spelling variants of the words of a corpus.

Two words are near when one inserted, deleted or replaced character turns
one into the other.  Every word has a path of nodes in a trie of all words
and one in a trie of all reversed words.  Leaving out the character at
position i leaves a node of each: what comes before and what comes after.
Words that share such a pair of integers are near, so equal pairs are joined
and no two words are compared letter by letter.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cardlens.llm.tables import written
from cardlens.llm.text import chunks, lists, release_kept, utf8

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Distinct words that a task counts before it passes the counts on.
COUNTED_WORDS = 100_000
#: Bytes of text that are split into words at once.
SPLIT_BYTES = 1 << 19
#: Words of one sub-trie, on average, and how many drawn words decide where each one ends.
TRIE_WORDS, DRAWN_PER_TRIE = 200_000, 50
#: Characters of a drawn word that count; nodes below belong to one sub-trie anyway.
SPLIT_CHARS = 64
#: Nodes that a sub-trie may number.
TRIE_NODES = 1 << 40
#: How a word takes part in a pair of nodes: whole, without a character, or without the first of equal characters.
WHOLE, GAP, FIRST_GAP = 0, 1, 2


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and how often they occur; a word may come several times."""
    release_kept()
    counts: Counter[str] = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    for batch in batches:
        texts = utf8(batch.column("text"))
        for start, end in chunks(texts, SPLIT_BYTES):
            counts.update(LETTERS.findall(b" ".join(texts[start:end]).lower().decode()))
            if len(counts) > COUNTED_WORDS:
                yield rows()
                counts.clear()
    yield rows()


def frequent_words(docs: DataFrame, text_col: str = "text", min_chars: int = 5, min_count: int = 3) -> DataFrame:
    """Words (``word``) of at least ``min_chars`` characters with their number of occurrences (``n``), ``min_count`` or more.

    A word is a longest run of letters of ASCII and Latin-1, with A-Z in
    lower case.  Null and empty texts have none.
    """
    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(_counted, "word string, n long")
    counted = counted.where(F.length("word") >= min_chars)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _dealt(splits: list[str]):
    """Number the range between two ``splits`` in which each word lies."""

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trie = [bisect_right(splits, w) for w in batch.column("spelled").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(trie, pa.int64())], [*batch.schema.names, "trie"])

    return deal


class TrieNodes:
    """Numbers the trie nodes on the path of each word; words come in order, one sub-trie after another.

    Only nodes above a split can belong to several sub-tries.  They have
    negative numbers that every task derives from the splits.
    """

    def __init__(self, splits: list[str]):
        prefixes = dict.fromkeys(["", *(s[:i] for s in splits for i in range(1, len(s) + 1))])
        self.above = {prefix: -1 - i for i, prefix in enumerate(prefixes)}
        self.trie = None

    def path(self, trie: int, word: str) -> list[int]:
        if trie != self.trie:
            self.trie, self.next, self.word, self.nodes = trie, trie * TRIE_NODES, "", [self.above[""]]
        common = 0
        for a, b in zip(word, self.word, strict=False):
            if a != b:
                break
            common += 1
        del self.nodes[common + 1 :]
        for end in range(common + 1, len(word) + 1):
            node = self.above.get(word[:end]) if self.nodes[-1] < 0 else None
            if node is None:
                node, self.next = self.next, self.next + 1
            self.nodes.append(node)
        self.word = word
        return self.nodes


def _numbered(splits: list[str]):
    """Add each word's trie nodes, root first, and its place among all words in order."""

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries, row, last = TrieNodes(splits), 0, None
        for batch in batches:
            paths, places = [], []
            for trie, word in zip(batch.column("trie").to_pylist(), batch.column("spelled").to_pylist(), strict=True):
                row = row + 1 if trie == last else 0
                last = trie
                paths.append(np.array(tries.path(trie, word), np.int64))
                places.append(trie * TRIE_NODES + row)
            nodes = lists(np.concatenate([*paths, np.zeros(0, np.int64)]), [len(p) for p in paths])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, nodes, pa.array(places, pa.int64())], [*batch.schema.names, "nodes", "place"]
            )

    return number


def _with_nodes(words: DataFrame, spelled) -> DataFrame:
    """``words`` with the nodes of a trie over ``spelled`` and each word's place in its order."""
    words = words.withColumn("spelled", spelled)
    n_tries = 1 + words.count() // TRIE_WORDS
    splits: list[str] = []
    if n_tries > 1:
        share = max(1, TRIE_WORDS // DRAWN_PER_TRIE)
        drawn = words.where(F.pmod(F.xxhash64("spelled"), F.lit(share)) == 0).select(F.left("spelled", F.lit(SPLIT_CHARS)))
        splits = sorted({r[0] for r in drawn.toLocalIterator()})[DRAWN_PER_TRIE::DRAWN_PER_TRIE]
    columns = ", ".join(f"{c} {t}" for c, t in words.dtypes)
    dealt = words.mapInArrow(_dealt(splits), f"{columns}, trie long").repartition("trie").sortWithinPartitions("trie", "spelled")
    return dealt.mapInArrow(_numbered(splits), f"{columns}, trie long, nodes array<long>, place long").drop("trie", "spelled")


def _node_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All pairs of a word: the nodes before and after a position, with and without the character there."""
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.slice(start, 1000)
            before, after, kind, lengths = [], [], [], []
            for word, heads, tails in zip(*(part.column(c).to_pylist() for c in ("word", "heads", "tails")), strict=True):
                tails.reverse()
                before += [*heads, *heads[:-1]]
                after += [*tails, *tails[1:]]
                kind += [WHOLE] * len(heads)
                kind += [GAP if i and word[i - 1] == c else FIRST_GAP for i, c in enumerate(word)]
                lengths.append(2 * len(word) + 1)
            own = part.select(["place", "n"]).take(pa.array(np.repeat(np.arange(len(part)), lengths)))
            columns = [*own.columns, pa.array(before, pa.int64()), pa.array(after, pa.int64()), pa.array(kind, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["place", "n", "before", "after", "kind"])


def _near(words: DataFrame) -> DataFrame:
    """For each word with near ones their number and the most frequent of them (``best``).

    A pair of nodes holds at most one whole word and one word per letter of
    the alphabet, so its list is short.  Of equal neighbouring characters
    only the first one counts as left out, so no two words meet twice.
    """
    pairs = words.mapInArrow(_node_pairs, "place long, n long, before long, after long, kind int")
    member = F.struct((-F.col("n")).alias("less"), "place", "kind")
    groups = pairs.groupBy("before", "after").agg(F.collect_list(member).alias("members")).where(F.size("members") > 1)

    def meets(own, other):
        replaced = (own["kind"] != WHOLE) & (other["kind"] != WHOLE)
        return (own["place"] != other["place"]) & (replaced | (own["kind"] + other["kind"] == FIRST_GAP))

    met = groups.select("members", F.explode("members").alias("own")).select(
        F.col("own.place").alias("place"), F.filter("members", lambda other: meets(F.col("own"), other)).alias("others")
    )
    best = F.array_min("others")
    return (
        met.where(F.size("others") > 0)
        .select("place", F.size("others").alias("n_near"), F.struct(best["less"].alias("less"), best["place"].alias("place")).alias("best"))
        .groupBy("place")
        .agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``place`` to the last one (``root``); every step doubles the way covered so far."""
    roots = written(forms.select("place", F.col("form").alias("root")), "spelling_roots")
    while True:
        further = roots.select(F.col("place").alias("root"), F.col("root").alias("further"))
        stepped = roots.join(further, "root", "left").select("place", F.coalesce("further", "root").alias("root"), F.isnotnull("further").alias("moved"))
        stepped = written(stepped, "spelling_roots")
        roots = stepped.drop("moved")
        if stepped.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Point each word to the more frequent spelling that it most likely stands for.

    ``words`` holds distinct words (``word``) and their frequency (``n``).  A
    word's ``form`` is its near word with the largest ``n`` (of equal ones
    the first in code-point order), if that is at least ``ratio`` times its
    own, else null; ``ratio`` must exceed 1.  ``root`` is the last word
    reached by following forms, the word itself if it has none.  ``n_near``
    counts all near words and ``form_n`` is the form's frequency.

    Rows without a word are left out; an empty table gives an empty table.
    """
    words = written(words.select("word", "n").where("word IS NOT NULL"), "spelling_words")
    placed = written(_with_nodes(words, F.col("word")).withColumnRenamed("nodes", "heads"), "spelling_places")
    turned = _with_nodes(placed.withColumnRenamed("place", "own_place"), F.reverse("word"))
    turned = turned.select("word", "n", F.col("own_place").alias("place"), "heads", F.col("nodes").alias("tails"))
    near = written(_near(turned), "spelling_near")

    placed = placed.select("word", "n", "place")
    judged = placed.join(near, "place", "left").withColumn("form", F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best.place")))
    judged = written(judged.select("word", "n", "place", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form"), "spelling_forms")
    roots = _roots(judged.where("form IS NOT NULL"))

    def named(name: str) -> DataFrame:
        return placed.select(F.col("place").alias(name), F.col("word").alias(f"{name}_word"), F.col("n").alias(f"{name}_n"))

    return (
        judged.join(roots, "place", "left")
        .join(named("form"), "form", "left")
        .join(named("root"), "root", "left")
        .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
    )
