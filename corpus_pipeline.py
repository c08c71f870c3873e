"""Prepare the documents of a folder for language-model training.

Each stage takes the documents that its predecessor kept and returns those
it keeps; the last one lays them out in training sequences.  Stages are
written before the next one reads them, so a lost executor costs at most the
work of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardlens.llm.decontaminate import contamination, find_items
from cardlens.llm.line_dedup import drop_repeated_lines
from cardlens.llm.ngram_join import ngram_components
from cardlens.llm.packing import pack_documents
from cardlens.llm.queries import training_documents
from cardlens.llm.tables import written
from cardlens.llm.toxicity import score_toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity."""
    return score_toxicity(docs, training_documents(spark, sf_dir)).where("score < 0.5").select("row.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that an earlier document holds; ``n_chars`` follows the new text."""
    cleaned = drop_repeated_lines(docs).select(docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; documents without an id all stay."""
    first = ngram_components(docs).where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id").select(docs.columns).dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id IS NULL"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth are passages of benchmark items."""
    found = find_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return contamination(found).where(~F.col("contaminated")).select("row.*")


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the remaining documents in sequences of 4,096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("near_copies", without_near_copies),
    ("decontamination", without_benchmarks),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
