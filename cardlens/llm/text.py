"""Words, shingles and Arrow columns shared by the text operations."""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable, Iterator, Sequence
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash

#: Distinct words that a worker remembers before it starts over; bounds its memory, not what it processes.
REMEMBERED_WORDS = 300_000
#: Bytes of text turned into words at once.
CHUNK_BYTES = 4 << 20


class Remembered(dict):
    """A dictionary that computes missing values with ``make`` and forgets everything when full."""

    def __init__(self, make, limit: int = REMEMBERED_WORDS):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.make(key)
        return value


_KEPT: dict[Hashable, Any] = {}


def release_kept() -> None:
    """Free what earlier tasks of this worker kept."""
    if _KEPT:
        _KEPT.clear()
        gc.collect()  # dictionaries that call methods of their owner are only freed by a collection
        pa.default_memory_pool().release_unused()


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """The result of ``make``, kept for the worker's next tasks until one asks for another ``key``.

    Workers serve one operation after another; keeping words for the last one only bounds their memory.
    """
    if key not in _KEPT:
        release_kept()
        _KEPT[key] = make()
    return _KEPT[key]


def word_hashes() -> Remembered:
    """64-bit hashes of words, remembered from task to task."""
    return kept("word hashes", lambda: Remembered(xxhash.xxh3_64_intdigest))


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8; null becomes empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def chunks(texts: Sequence[bytes], size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``size`` bytes together; a longer text is a range of its own."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > size:
            yield start, i
            start, held = i, 0
        held += len(text) + 64
    if start < len(texts):
        yield start, len(texts)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a finaliser of multiply and shift steps)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: Sequence[bytes], width: int = 5) -> list[np.ndarray]:
    """The sorted distinct 64-bit hashes of every text's word shingles.

    Words are split at ASCII white space after lower-casing A-Z.  A text of
    fewer than ``width`` words has one shingle, the whole sequence; a text
    without words has none.
    """
    words = [text.lower().split() for text in texts]
    counts = [len(w) for w in words]
    flat = np.fromiter(map(word_hashes().__getitem__, chain.from_iterable(words)), np.uint64, sum(counts))
    n = max(0, len(flat) - width + 1)
    rolled = np.zeros(n, np.uint64)
    for i in range(width):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + flat[i : i + n]
    rolled = mixed(rolled)
    sets, at = [], 0
    for own, count in zip(words, counts, strict=True):
        if count >= width:
            found = np.sort(rolled[at : at + count - width + 1])
            sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        else:
            sets.append(np.array([xxhash.xxh3_64_intdigest(b" ".join(own))] if own else [], np.uint64))
        at += count
    return sets


def lists(values: np.ndarray, lengths: Sequence[int]) -> pa.Array:
    """An Arrow list column whose rows take ``lengths`` values each."""
    offsets = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
