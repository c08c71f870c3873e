"""Pack tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from cardlens.llm.tables import in_groups
from cardlens.llm.text import Remembered, kept, utf8

#: Documents that are packed together, on average.
GROUP_DOCS = 2048
#: Distinct words whose tokens a worker remembers; bounds its memory.
REMEMBERED = 1_500_000


#: How byte-level tokenizers write a byte: printable ones as themselves, the others from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_CHARS = {b: b for b in _PRINTABLE} | {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


class WordTokens:
    """Tokenises texts word by word, and each distinct word once.

    Gives the tokens of the whole text for byte-level tokenizers that fold
    case, drop white space and take a run of letters as one unit.  Such runs
    go straight to the tokenizer's model; other words take the full way.
    Tokens are little-endian unsigned 32-bit ids.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.words = Remembered(self.one, REMEMBERED)

    def one(self, word: bytes) -> bytes:
        """Tokens of a word, with a closing comma or full stop taken apart from letters before it."""
        text = (word if b"<" in word else word.lower()).decode()  # special tokens are case-sensitive
        letters = text.rstrip(",.") if text[-2:-1].isalpha() else text
        if not (letters.isalpha() and letters.islower() and (letters.isascii() or is_normalized("NFC", letters))):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(letters) < len(text):
            return (self.words.get(letters.encode()) or self.run(letters)) + self.words[text[len(letters) :].encode()]
        return self.run(letters)

    def run(self, letters: str) -> bytes:
        """Tokens of a run of letters."""
        written = letters if letters.isascii() else letters.encode().decode("latin-1").translate(_BYTE_CHARS)
        return array("I", [token.id for token in self.model.tokenize(written)]).tobytes()

    def encode(self, text: bytes) -> bytes:
        """Tokens of a text."""
        folded = text if b"<" in text else text.lower()
        return b"".join(map(self.words.__getitem__, folded.split()))


def word_tokens(definition: str) -> WordTokens:
    """The tokenizer of ``definition`` with the words it has seen, kept from task to task."""
    return kept(("tokens", xxhash.xxh3_128_digest(definition)), lambda: WordTokens(definition))


class FirstFit:
    """Bins of equal capacity; a tournament tree over their free space finds the first one with room."""

    def __init__(self, capacity: int, bins: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.free = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Put an item of ``size`` into the first bin with room and return the bin's number."""
        free, node = self.free, 1
        while node < self.leaves:
            node *= 2
            if free[node] < size:
                node += 1
        free[node] -= size
        bin_ = node - self.leaves
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
        return bin_


def packed(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of documents of the given lengths.

    Documents over ``capacity`` first fill whole sequences; what remains of
    each goes, longest first, to the first sequence with room.  The
    sequences with most room left are then taken apart to fill the others.
    """
    pieces, number = [], 0
    for doc in np.flatnonzero(lengths >= capacity).tolist():
        for start in range(0, int(lengths[doc]) - capacity + 1, capacity):
            pieces.append((doc, start, capacity, number, 0))
            number += 1
    rest = lengths % capacity
    order = np.argsort(-rest, kind="stable")
    order = order[rest[order] > 0].tolist()
    bins: dict[int, list[tuple[int, int, int]]] = {}
    tree = FirstFit(capacity, len(order))
    for doc in order:
        size = int(rest[doc])
        bins.setdefault(tree.place(size), []).append((doc, int(lengths[doc]) - size, size))
    filled = sorted(bins.values(), key=lambda b: -sum(p[2] for p in b))
    free = [capacity - sum(p[2] for p in b) for b in filled]
    target = 0
    while filled:
        # the emptiest sequence is dissolved if all the others have room for it
        if sum(free[target:-1]) < capacity - free[-1]:
            break
        free.pop()
        for doc, start, size in filled.pop():
            while size:
                while not free[target]:
                    target += 1
                part = min(size, free[target])
                filled[target].append((doc, start, part))
                free[target] -= part
                start, size = start + part, size - part
    for own in filled:
        offset = 0
        for doc, start, size in own:
            pieces.append((doc, start, size, number, offset))
            offset += size
        number += 1
    return pieces


def _pack(definition: str, capacity: int, end_id: int):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(definition)
        for group in in_groups(batches, ["pack"]):
            end = array("I", [end_id]).tobytes()
            tokens = [encoder.encode(text) + end for text in utf8(group.column("text").combine_chunks())]
            pieces = packed(np.array([len(t) // 4 for t in tokens], np.int64), capacity)
            first = group.column("pack")[0].as_py() << 32
            for at in range(0, len(pieces), 1024):
                doc, start, length, sequence, offset = (np.array(c, np.int64) for c in zip(*pieces[at : at + 1024], strict=True))
                spans = zip(doc.tolist(), start.tolist(), length.tolist(), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        group.column("doc_id").take(pa.array(doc)).combine_chunks(),
                        pa.array(start),
                        pa.array(length),
                        pa.array([tokens[d][4 * s : 4 * (s + n)] for d, s, n in spans], pa.binary()),
                        pa.array([len(tokens[d]) // 4 for d in doc.tolist()], pa.int64()),
                        pa.array(first + sequence),
                        pa.array(offset),
                    ],
                    ["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"],
                )

    return pack


def pack_documents(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 4096, end_id: int = 2
) -> DataFrame:
    """Pieces of ``docs`` laid out in sequences of at most ``capacity`` tokens.

    A document is the tokens of its text and then ``end_id``.  Returns one
    row per piece: ``doc_id``, ``start`` (tokens of the document before it),
    ``length``, ``tokens`` (little-endian unsigned 32-bit ids),
    ``doc_tokens`` (tokens of the whole document), ``sequence_id`` and
    ``offset`` in that sequence, without gaps from 0.  Pad each sequence to
    ``capacity`` when training.

    Documents are dealt at random, by a hash, into groups of about 2,000 that
    are packed alone, so tasks need no common state and a group fits in
    memory.  ``tokenizer_file`` is read once, where the job starts; it must
    define a tokenizer that drops white space.

    A null or empty text is a document of ``end_id`` alone.  Repeated rows
    and rows without an id are documents of their own.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    groups = 1 + docs.count() // GROUP_DOCS
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("draw", F.xxhash64("doc_id", "text")).withColumn("pack", F.pmod("draw", F.lit(groups)))
    rows = rows.repartition("pack").sortWithinPartitions("pack", "draw").select("doc_id", "text", "pack")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        _pack(definition, capacity, end_id),
        f"doc_id {id_type}, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long",
    )
