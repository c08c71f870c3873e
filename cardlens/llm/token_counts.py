"""Count the tokens that a unigram tokenizer would give each document, without tokenising it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain
from math import inf, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cardlens.llm.tables import nested
from cardlens.llm.text import chunks, kept, utf8

#: Nodes of a worker's trie at most; it then starts over, which bounds memory and not what is counted.
MOST_NODES = 1_000_000
#: Score of a character that no piece covers, and the mark that begins every word.
UNKNOWN, START = -30.0, "▁"


class PieceTrie:
    """Best token counts of words, with one step of dynamic programming per distinct prefix.

    A node stands for a prefix of some word and holds the best score of
    splitting that prefix into pieces and the number of pieces; words with a
    common beginning share the nodes, and so the scores, of that beginning.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.clear()

    def clear(self) -> None:
        self.counts: dict[bytes, int] = {}  # terminal counts of whole words
        self.edges: dict[int, int] = {}  # child by node and character
        self.best: list[float] = [0.0]
        self.pieces: list[int] = [0]

    def insert(self, word: str) -> int:
        """Walk ``word`` down the trie, score the prefixes that are new, and return its number of tokens."""
        word = START + word
        path, node = [0], 0
        for end, char in enumerate(word, 1):
            edge = node << 21 | ord(char)
            child = self.edges.get(edge)
            if child is None:
                score, count = -inf, 0
                for start in range(max(0, end - self.longest), end):
                    own = self.scores.get(word[start:end], UNKNOWN if start == end - 1 else None)
                    if own is not None:
                        total = self.best[path[start]] + own
                        if total > score:
                            score, count = total, self.pieces[path[start]] + 1
                child = len(self.best)
                self.edges[edge] = child
                self.best.append(score)
                self.pieces.append(count)
            path.append(child)
            node = child
        return self.pieces[node]

    def count(self, texts: list[bytes]) -> Iterator[int]:
        """Tokens of each text: its distinct words are inserted in order, then looked up."""
        words = [text.split() for text in texts]
        new = sorted(w for w in set(chain.from_iterable(words)) if w not in self.counts)
        if len(self.best) > MOST_NODES:
            self.clear()
            new = sorted(set(chain.from_iterable(words)))
        for word in new:
            self.counts[word] = self.insert(word.decode())
        for own in words:
            yield int(np.fromiter(map(self.counts.__getitem__, own), np.int64, len(own)).sum())


def rank_scores(pieces: Iterable[str]) -> dict[str, float]:
    """Log-probabilities of pieces listed from the most frequent on, by Zipf's law."""
    listed = list(dict.fromkeys(pieces))
    total = log(sum(1 / rank for rank in range(1, len(listed) + 1))) if listed else 0.0
    return {piece: -log(rank) - total for rank, piece in enumerate(listed, 1)}


def _counter(scores: dict[str, float]):
    key = "trie", hash(frozenset(scores.items()))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = kept(key, lambda: PieceTrie(scores))
        for batch in batches:
            texts = utf8(batch.column("text"))
            counts = [n for start, end in chunks(texts) for n in trie.count(texts[start:end])]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(counts, pa.int64())], ["row", "n_tokens"])

    return count


def count_tokens(docs: DataFrame, scores: dict[str, float], text_col: str = "text") -> DataFrame:
    """The number of tokens of each text under a unigram model with the given piece ``scores``.

    A text is split at ASCII white space; each word, with a mark before it,
    takes the pieces of the highest total score, and characters outside all
    pieces count one each.  Returns ``row`` (all columns of ``docs``) and
    ``n_tokens`` per row.  Documents are not shuffled.  Null and empty texts
    have no tokens.
    """
    rows = nested(docs).withColumn("text", F.col("row")[text_col])
    return rows.mapInArrow(_counter(scores), f"row {rows.schema['row'].dataType.simpleString()}, n_tokens long")
