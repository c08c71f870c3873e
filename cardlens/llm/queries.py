"""The corpus operations applied to the tables of one folder.

Each function takes a session and the folder and returns one row per
document, conversation or vector, with counts and digests that let two runs
be compared without moving texts.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F
from sentencepiece import SentencePieceProcessor

from cardlens.llm.chat import conversation_trees, read_conversations
from cardlens.llm.decontaminate import contamination, find_items
from cardlens.llm.embedding_join import near_vectors
from cardlens.llm.license_scan import find_licenses
from cardlens.llm.line_dedup import drop_repeated_lines
from cardlens.llm.ngram_join import ngram_components
from cardlens.llm.packing import pack_documents
from cardlens.llm.personal_data import KINDS, find_personal_data
from cardlens.llm.repeated_passages import repeated_passages
from cardlens.llm.token_alignment import COUNTS, align_tokens, link_support
from cardlens.llm.token_counts import count_tokens, rank_scores
from cardlens.llm.toxicity import score_toxicity


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    # Python workers on this machine find the package where this process found it
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines before and after dropping repeated ones, with a digest of each kept text."""
    cleaned = drop_repeated_lines(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def ngram_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The size of each document's shingle set and the smallest document it is linked to."""
    return ngram_components(_table(spark, sf_dir, "documents"))


def decontaminate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document inside passages of benchmark items, and whether they contaminate it."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    found = contamination(find_items(docs, _table(spark, sf_dir, "benchmark")))
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4,096 tokens, with a checksum of its tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(_table(spark, sf_dir, "documents"), tokenizer)
    return pieces.withColumn("ids_crc32", F.crc32("tokens")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


#: Labelled documents that may train the toxicity model, at most.
TRAINING_LABELS = 10_000


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score per document; a fifth of the documents, chosen by checksum, is held out of training."""
    scored = score_toxicity(_table(spark, sf_dir, "documents").select("doc_id", "text"), training_documents(spark, sf_dir))
    return scored.select(
        "row.doc_id",
        _held_out("row.doc_id").alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def _held_out(id_col: str):
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def training_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Texts and toxicity labels for training: a bounded draw of the labels that are not held out."""
    labels = _table(spark, sf_dir, "labels").where(F.col("toxic").isNotNull() & ~_held_out("doc_id"))
    drawn = labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(TRAINING_LABELS).select("doc_id", "toxic").distinct()
    return _table(spark, sf_dir, "documents").select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def embedding_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links of each vector to others of its label with a cosine of 0.93 or more."""
    return near_vectors(_table(spark, sf_dir, "embeddings"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations as training sequences, read them back and digest what each one holds."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    back = read_conversations(conversation_trees(conversations, tokenizer), tokenizer)
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform("turns", lambda t: t["loss"]), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = find_personal_data(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["by_pattern"])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("row.doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined("spans").alias("spans"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of each document under a unigram model over a public list of 32,000 pieces."""
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = sorted(range(model.get_piece_size()), key=model.get_score, reverse=True)
    pieces = [model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    counted = count_tokens(_table(spark, sf_dir, "documents").select("doc_id", "text"), rank_scores(pieces))
    return counted.select("row.doc_id", "n_tokens")


def suffix_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share with others."""
    return repeated_passages(_table(spark, sf_dir, "documents"))


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups and links between the tokens of two public tokenizers in each document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = align_tokens(_table(spark, sf_dir, "documents").select("doc_id", "text"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    judged = link_support(aligned.select(F.col("row.doc_id").alias("doc_id"), *COUNTS, digest, "links"))
    return judged.select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that each document names or quotes, and where the first and last phrase stands."""
    found = find_licenses(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    phrases = F.filter("licenses", lambda x: x["is_phrase"])

    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")

    starts = F.transform(phrases, lambda x: x["start"].cast("long"))
    return found.select(
        "row.doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels("licenses").alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda x: x["score"])), F.lit(0.0)).alias("score"),
    )
