"""Drop lines that many documents repeat, such as menus and licence notices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from cardlens.llm.tables import nested, written
from cardlens.llm.text import release_kept, utf8

#: White space that a line's key loses at both ends.
EDGES = b" \t\n\r\x0b\x0c"
#: Rows without an id count as one last document.
NO_ID = 2**63 - 1


def _long_lines(min_chars: int):
    """One row per line whose key has ``min_chars`` code points: its text's place, position and 128-bit key hash."""

    def lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_kept()
        for batch in batches:
            row, position, digests = [], [], []
            for i, text in enumerate(utf8(batch.column("text"))):
                for j, line in enumerate(text.split(b"\n")):
                    key = line.strip(EDGES).lower()
                    if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                        row.append(i)
                        position.append(j)
                        digests.append(xxhash.xxh3_128_digest(key))
            own = batch.select(["owner", "k1", "k2"]).take(pa.array(row, pa.int32()))
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*own.columns, pa.array(position, pa.int32()), pa.array(halves[:, 0]), pa.array(halves[:, 1])],
                ["owner", "k1", "k2", "position", "h1", "h2"],
            )

    return lines


def _reassembled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the lines at its dropped positions."""
    for batch in batches:
        texts, n_lines, n_dropped = [], [], []
        for text, dropped in zip(utf8(batch.column("text")), batch.column("dropped").to_pylist(), strict=True):
            if dropped:
                lines, gone = text.split(b"\n"), set(dropped)
                n_lines.append(len(lines))
                text = b"\n".join(line for i, line in enumerate(lines) if i not in gone)
            else:
                n_lines.append(text.count(b"\n") + 1)
            n_dropped.append(len(dropped or ()))
            texts.append(text)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
            ["row", "text", "n_lines", "n_dropped"],
        )


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    r"""``docs`` without the lines that at least ``min_docs`` documents hold, except in the document with the smallest id.

    Texts are split at ``\n``.  Lines are equal when they agree after
    stripping ASCII white space at both ends and lower-casing A-Z; lines of
    fewer than ``min_chars`` code points always stay.  Returns every column
    of ``docs`` with the cleaned text, plus ``n_lines`` (before dropping) and
    ``n_dropped``; columns of ``docs`` with these two names are replaced.

    A null text is one empty line and comes back empty.  Rows with the same
    id are one document and do not repeat each other's lines; rows without
    an id count together as a document after all others.  An empty table
    gives an empty table.
    """
    rows = nested(docs).select(
        "row",
        F.col("row")[text_col].alias("text"),
        F.coalesce(F.col("row")[id_col].cast("long"), F.lit(NO_ID)).alias("owner"),
    )
    rows = rows.withColumns({"k1": F.xxhash64("owner", "text"), "k2": F.xxhash64(F.lit(1), "text", "owner")})
    long_lines = rows.select("owner", "k1", "k2", "text").mapInArrow(
        _long_lines(min_chars), "owner long, k1 long, k2 long, position int, h1 long, h2 long"
    )
    lines = written(long_lines, "line_dedup_lines")
    repeated = (
        lines.groupBy("h1", "h2", "owner").agg(F.lit(1).alias("one"))
        .groupBy("h1", "h2").agg(F.count("*").alias("n_docs"), F.min("owner").alias("first_owner"))
        .where(F.col("n_docs") >= min_docs)
        .drop("n_docs")
    )
    dropped = (
        lines.join(written(repeated, "line_dedup_repeated"), ["h1", "h2"])
        .where("owner != first_owner")
        .groupBy("k1", "k2")
        .agg(F.collect_set("position").alias("dropped"))
    )
    joined = rows.join(written(dropped, "line_dedup_dropped"), ["k1", "k2"], "left").select("row", "text", "dropped")
    row_type = joined.schema["row"].dataType.simpleString()
    cleaned = joined.mapInArrow(_reassembled, f"row {row_type}, text string, n_lines long, n_dropped long")
    added = {"n_lines", "n_dropped"}
    return cleaned.select(
        *[F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c not in added],
        "n_lines",
        "n_dropped",
    )
