"""Find licence phrases and notices in documents.

Runs of words of a document that a template holds too vote for an offset:
where the template would have to begin.  A notice copied word for word gives
all its votes to one offset; left out or added words shift the rest of them
to an offset nearby.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cardlens.llm.decontaminate import words_of
from cardlens.llm.tables import nested
from cardlens.llm.text import chunks, lists, mixed, release_kept, utf8, word_hashes


class Template(NamedTuple):
    """A text to look for; of a phrase every place counts, a notice may be altered a little."""

    label: str
    text: str
    is_phrase: bool = False


#: Phrases that name a licence.
PHRASES = (
    Template("gpl", "GNU General Public License", True),
    Template("apache", "Apache License", True),
    Template("cc-by", "CC BY", True),
    Template("mit", "MIT License", True),
)
#: Opening words of public licences and of the notices that they ask for.
NOTICES = (
    Template("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Template("cc-by-nc", "licensed under CC BY-NC"),
    Template("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial"),
    Template("cc-by-sa", "licensed under CC BY-SA"),
    Template("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    Template("lgpl", "redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
)
#: Words of a run; a phrase of fewer words is one run.
WIDTH = 4
#: Offsets of votes for the same place of a notice differ by as many words at most.
SHIFT = 3


def _runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` consecutive words."""
    n = max(0, len(hashes) - width + 1)
    rolled = np.full(n, width, np.uint64)
    for i in range(width):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    return mixed(rolled).view(np.int64)


def _word_numbers(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(word_hashes().__getitem__, words), np.uint64, len(words))


def _document_runs(widths: Sequence[int]):
    """For each document and width the hashes of its runs, in order."""

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column("text"))
            for start, end in chunks(texts):
                words = [words_of(text) for text in texts[start:end]]
                ends = np.cumsum([len(w) for w in words])
                parts = np.split(_word_numbers(list(chain.from_iterable(words))), ends[:-1])
                for width in widths:
                    found = [_runs(part, width) for part in parts]
                    keys = [batch.column(c).slice(start, end - start) for c in ("k1", "k2")]
                    yield pa.RecordBatch.from_arrays([*keys, lists(np.concatenate(found), [len(x) for x in found])], ["k1", "k2", "runs"])

    return runs


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release_kept()
    for batch in batches:
        counts = pa.array([len(words_of(text)) for text in utf8(batch.column("text"))], pa.int64())
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row", "k1", "k2")), counts], ["row", "k1", "k2", "n_words"])


def _template_runs(spark: SparkSession, templates: Sequence[Template]) -> tuple[DataFrame, list[int]]:
    """All runs of the templates with their positions, and the widths of the runs."""
    rows, widths = [], set()
    for number, template in enumerate(templates):
        words = words_of(template.text.encode())
        width = len(words) if template.is_phrase else min(WIDTH, len(words))
        widths.add(width)
        runs = _runs(_word_numbers(words), width).tolist()
        rows += [(run, number, template.label, template.is_phrase, i, width, len(runs)) for i, run in enumerate(runs)]
    schema = "run long, template int, label string, is_phrase boolean, position int, width int, n_runs int"
    return spark.createDataFrame(rows, schema), sorted(widths)


def find_licenses(
    docs: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES, id_col: str = "doc_id", text_col: str = "text", least_score: float = 0.6
) -> DataFrame:
    """Places in ``docs`` that hold a template, word for word or, for a notice, nearly so.

    Words are runs of ASCII letters and digits and of non-ASCII characters,
    with A-Z in lower case.  Returns one row per row of ``docs``: ``row`` (all
    its columns), ``n_words`` and ``licenses``, an array of ``start`` and
    ``end`` (word positions, end exclusive), ``label``, ``is_phrase`` and
    ``score``, ordered by start.  A place's score is the share of runs that
    document and template have in common there, of all runs of the longer of
    both; notices below ``least_score`` are left out.

    ``templates`` are few and short and go to every task.  Null and empty
    texts have no words.  ``id_col`` only spreads equal texts over tasks and
    may hold nulls and repeats.
    """
    runs, widths = _template_runs(docs.sparkSession, templates)
    rows = nested(docs).select("row", F.col("row")[id_col].alias("id"), F.col("row")[text_col].alias("text"))
    rows = rows.select("row", "text", F.xxhash64("id", "text").alias("k1"), F.xxhash64("text", "id").alias("k2"))

    found = rows.where("text IS NOT NULL").select("k1", "k2", "text").mapInArrow(_document_runs(widths), "k1 long, k2 long, runs array<long>")
    votes = found.select("k1", "k2", F.posexplode("runs").alias("at", "run")).join(F.broadcast(runs), "run")
    template = ["k1", "k2", "template", "label", "is_phrase", "width", "n_runs"]
    offsets = votes.groupBy(*template, (F.col("at") - F.col("position")).alias("offset")).agg(F.collect_set("at").alias("at"))

    in_order = Window.partitionBy("k1", "k2", "template").orderBy("offset")
    is_new = F.col("is_phrase") | F.coalesce(F.col("offset") - F.lag("offset").over(in_order) > SHIFT, F.lit(True))
    places = offsets.withColumn("is_new", is_new.cast("int")).withColumn("place", F.sum("is_new").over(in_order))
    pairs = F.flatten(F.collect_list(F.transform("at", lambda at: F.struct(at.alias("at"), (at - F.col("offset")).alias("position")))))
    places = places.groupBy(*template, "place").agg(pairs.alias("pairs"))
    at, position = (F.array_distinct(F.col(f"pairs.{side}")) for side in ("at", "position"))
    span = F.array_max(at) - F.array_min(at) + 1
    score = F.least(F.size(at), F.size(position)) / F.greatest("n_runs", span)
    places = places.select("k1", "k2", F.struct(F.array_min(at).alias("start"), (F.array_max(at) + F.col("width")).alias("end"), "label", "is_phrase", score.alias("score")).alias("license"))
    licenses = places.where(F.col("license.score") >= least_score).groupBy("k1", "k2").agg(F.array_sort(F.collect_list("license")).alias("licenses"))

    row_type = rows.schema["row"].dataType.simpleString()
    counted = rows.mapInArrow(_word_counts, f"row {row_type}, k1 long, k2 long, n_words long")
    none = F.array().cast(licenses.schema["licenses"].dataType)
    return counted.join(licenses, ["k1", "k2"], "left").select("row", "n_words", F.coalesce("licenses", none).alias("licenses"))
