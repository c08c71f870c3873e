"""Lay out conversations for training as prefix trees, so that shared first turns are trained once."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from cardlens.llm.tables import written

#: What opens a turn, parts its role from its text and ends it.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Conversations of one sequence at most; copies add no tokens, so this bounds its list of conversations.
MOST_CONVERSATIONS = 4096

SEQUENCE = (
    "sequence_id long, tokens binary, position_ids binary, "
    "segments array<struct<start: int, end: int, loss_start: int, loss_end: int, ancestors: array<struct<start: int, end: int>>>>, "
    "conversations array<struct<conv_id: {id}, segments: array<int>>>"
)


def escaped(text: str) -> str:
    """``text`` with a backslash more in everything that looks like ``<|``, so no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # their names inside texts are ordinary text
    return tokenizer


class Tree:
    """A sequence in the making: the turns of a prefix tree, depth first."""

    def __init__(self):
        self.tokens: list[np.ndarray] = []
        self.positions: list[np.ndarray] = []
        self.segments: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []  # turns of the last conversation and their segments
        self.length = 0

    def shared(self, turns: list[tuple[str, str]]) -> int:
        """How many first turns the last conversation has in common with ``turns``."""
        n = 0
        while n < min(len(turns), len(self.path)) and self.path[n][0] == turns[n]:
            n += 1
        return n

    def add(self, conv_id, turns: list[tuple[str, str]], encoded: list[list[list[int]]]) -> None:
        """Append the turns that are not shared; ``encoded`` holds the head, text and end of each of them."""
        del self.path[len(turns) - len(encoded) :]
        for turn, parts in zip(turns[len(self.path) :], encoded, strict=True):
            above = [self.segments[i] for _, i in self.path]
            intervals: list[dict] = []
            for s in above:
                if intervals and intervals[-1]["end"] == s["start"]:
                    intervals[-1] = {"start": intervals[-1]["start"], "end": s["end"]}
                else:
                    intervals.append({"start": s["start"], "end": s["end"]})
            head, text, end = map(len, parts)
            start, depth = self.length, sum(s["end"] - s["start"] for s in above)
            size = head + text + end
            loss = text if turn[0] == "assistant" else 0
            self.tokens.append(np.array([i for part in parts for i in part], np.uint32))
            self.positions.append(np.arange(depth, depth + size, dtype=np.uint32))
            self.path.append((turn, len(self.segments)))
            self.segments.append(
                {"start": start, "end": start + size, "loss_start": start + head, "loss_end": start + head + loss, "ancestors": intervals}
            )
            self.length += size
        self.conversations.append({"conv_id": conv_id, "segments": [i for _, i in self.path]})

    def row(self, number: int) -> dict:
        joined = [np.concatenate(x).tobytes() if x else b"" for x in (self.tokens, self.positions)]
        return dict(
            zip(("sequence_id", "tokens", "position_ids", "segments", "conversations"), (number, *joined, self.segments, self.conversations), strict=True)
        )


def _trees(definition: str, max_tokens: int):
    def trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        schema = None

        def encode(turns: list[tuple[str, str]]) -> list[list[list[int]]]:
            texts = [part for role, text in turns for part in (f"{TURN}{escaped(role)}{TEXT}", escaped(text), END)]
            ids = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            return [ids[i : i + 3] for i in range(0, len(ids), 3)]

        tree, first = Tree(), None
        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            schema = schema or _sequence_schema(id_type)
            for row in batch.to_pylist():
                first = row["draw"] if first is None else first
                turns = [(t["role"] or "", t["text"] or "") for t in row["turns"]]
                new = encode(turns[tree.shared(turns) :])
                size = sum(len(part) for parts in new for part in parts)
                if tree.conversations and (tree.length + size > max_tokens or len(tree.conversations) >= MOST_CONVERSATIONS):
                    yield pa.RecordBatch.from_pylist([tree.row(first)], schema)
                    tree, first = Tree(), row["draw"]
                    new = encode(turns)
                tree.add(row["conv_id"], turns, new)
        if tree.conversations:
            yield pa.RecordBatch.from_pylist([tree.row(first)], schema)

    return trees


def _sequence_schema(id_type: pa.DataType) -> pa.Schema:
    span = [("start", pa.int32()), ("end", pa.int32())]
    segment = pa.struct([*span, ("loss_start", pa.int32()), ("loss_end", pa.int32()), ("ancestors", pa.list_(pa.struct(span)))])
    conversation = pa.struct([("conv_id", id_type), ("segments", pa.list_(pa.int32()))])
    return pa.schema(
        [
            ("sequence_id", pa.int64()),
            ("tokens", pa.binary()),
            ("position_ids", pa.binary()),
            ("segments", pa.list_(segment)),
            ("conversations", pa.list_(conversation)),
        ]
    )


def conversation_trees(rows: DataFrame, tokenizer_file: str, max_tokens: int = 16_384) -> DataFrame:
    """Training sequences in which conversations with equal first turns share them.

    ``rows`` holds ``conv_id``, ``turn``, ``role`` and ``text``.  Each row of
    the result is one sequence: ``tokens`` and ``position_ids`` (little-endian
    unsigned 32-bit numbers), ``segments`` (one per turn: its range of
    tokens, the range that counts for the loss, empty unless an assistant
    speaks, and the ranges of earlier turns that it may attend to) and
    ``conversations`` (ids and the segments that make up each).  Positions
    count from the start of a conversation, not of the sequence.

    Conversations are sorted by their turns, which is the depth-first order
    of their prefix tree, and cut into sequences of up to ``max_tokens``; one
    conversation that is longer has a sequence of its own.  A first turn that
    many conversations share therefore spreads over many tasks and is
    repeated once per sequence.

    Null texts and roles are empty; turns without a number come first; equal
    rows are turns of their own.  Rows without a conversation id form one
    conversation.  ``tokenizer_file`` must define a tokenizer that can restore
    every text from its tokens, and is read where the job starts.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    whole = rows.groupBy("conv_id").agg(turns)
    whole = whole.select(
        "conv_id",
        F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"),
        F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])).alias("path"),
        F.xxhash64("conv_id").alias("draw"),
    )
    order = ["path", "draw"]
    sorted_ = written(whole, "chat_conversations").repartitionByRange(*order).sortWithinPartitions(*order).drop("path")
    id_type = rows.schema["conv_id"].dataType.simpleString()
    return sorted_.mapInArrow(_trees(definition, max_tokens), SEQUENCE.format(id=id_type))


def _restored(definition: str):
    def restored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string()), ("loss", pa.string())]))
        for batch in batches:
            for row in batch.to_pylist():
                tokens = np.frombuffer(row["tokens"], np.uint32)
                parts = []
                for s in row["segments"]:
                    whole, loss = (
                        tokenizer.decode(tokens[a:b].tolist(), skip_special_tokens=False)
                        for a, b in ((s["start"], s["end"]), (s["loss_start"], s["loss_end"]))
                    )
                    role, text = whole.removeprefix(TURN).removesuffix(END).split(TEXT)
                    parts.append((whole, {"role": unescaped(role), "text": unescaped(text), "loss": unescaped(loss)}))
                for start in range(0, len(row["conversations"]), 256):
                    some = row["conversations"][start : start + 256]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([c["conv_id"] for c in some], batch.schema.field("conversations").type.value_type.field("conv_id").type),
                            pa.array(["".join(parts[i][0] for i in c["segments"]) for c in some], pa.string()),
                            pa.array([[parts[i][1] for i in c["segments"]] for c in some], turn_type),
                        ],
                        ["conv_id", "formatted", "turns"],
                    )

    return restored


def read_conversations(sequences: DataFrame, tokenizer_file: str) -> DataFrame:
    """The conversations in ``sequences``: ``conv_id``, ``formatted`` text and ``turns`` (role, text, and text under the loss)."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    id_type = sequences.schema["conversations"].dataType.elementType["conv_id"].dataType.simpleString()
    return sequences.mapInArrow(
        _restored(definition), f"conv_id {id_type}, formatted string, turns array<struct<role: string, text: string, loss: string>>"
    )
