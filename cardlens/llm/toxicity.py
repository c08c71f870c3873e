"""Score documents for toxicity from labels that mark whole documents only.

A document is toxic when at least one of its sentences is: the document's
score joins the scores of its sentences by a noisy-or.  Training on document
labels thereby learns which sentences, and in them which words, offend.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from cardlens.llm.tables import nested
from cardlens.llm.text import Remembered, chunks, kept, utf8

#: Hashed features of words; lengths of the word beginnings that count as features beside the word itself.
FEATURES, BEGINNINGS = 1 << 18, (4, 5, 6)
#: Passes over the training documents, documents per step and step size.
PASSES, STEP_DOCS, RATE = 12, 64, 0.15

#: Lower-cases A-Z, marks the ends of sentences by full stops and turns other ASCII punctuation into spaces.
_SENTENCE_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else 0x2E if b in b".!?\n" else b if b >= 0x80 or b == 0x27 or chr(b).isalnum() else 0x20
    for b in range(256)
)


def tokens(text: bytes) -> list[bytes]:
    """Words of a text in lower case, with ``.`` after each sentence."""
    return text.translate(_SENTENCE_BYTES).replace(b".", b" . ").split() + [b"."]


def word_features(word: bytes) -> list[int]:
    """Hashed features of a word: itself and its first characters; shorter words repeat themselves."""
    text = word.decode("utf-8", "ignore")
    return [xxhash.xxh3_64_intdigest(word) % FEATURES] + [xxhash.xxh3_64_intdigest("^" + text[:n]) % FEATURES for n in BEGINNINGS]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _first_of_runs(x: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before: a word repeated in a row counts once."""
    return np.concatenate(([True], x[1:] != x[:-1]))[: len(x)]


class Corpus:
    """Training documents as numbers of distinct words, sentence by sentence."""

    def __init__(self, texts: Iterable[bytes]):
        number: dict[bytes, int] = {b".": 0}
        self.docs = [
            np.fromiter((number.setdefault(w, len(number)) for w in tokens(text)), np.int32) for text in texts
        ]
        self.features = np.array([word_features(w) for w in number], np.int32)


def fit(texts: Iterable[bytes], labels: list[int]) -> tuple[np.ndarray, float]:
    """Feature weights and sentence bias that make the noisy-or of sentences match the document labels.

    With labels of one kind only, every document gets that label's side.
    """
    corpus, y = Corpus(texts), np.array(labels, np.float64)
    weights, bias = np.zeros(FEATURES), -6.0
    if not len(y) or y.min() == y.max():
        return weights, (50.0 if len(y) and y.min() else -50.0)
    past, past_bias = np.full(FEATURES, 1e-2), 1e-2
    draw = np.random.default_rng(4)
    for _ in range(PASSES):
        order = draw.permutation(len(y))
        for at in range(0, len(y), STEP_DOCS):
            chosen = order[at : at + STEP_DOCS]
            words = np.concatenate([corpus.docs[i] for i in chosen])
            ends = words == 0
            sentence = np.cumsum(ends) - ends
            doc = np.repeat(np.arange(len(chosen)), [np.count_nonzero(corpus.docs[i] == 0) for i in chosen])
            counted = _first_of_runs(words) & ~ends
            words, sentence = words[counted], sentence[counted]
            features = corpus.features[words]
            logit = bias + np.bincount(sentence, weights[features].sum(axis=1), minlength=len(doc))
            p = _sigmoid(logit)
            clean = np.bincount(doc, -np.logaddexp(0, np.clip(logit, -50, 50)), minlength=len(chosen))  # log of the product of 1 - p
            toxic = np.maximum(-np.expm1(clean), 1e-9)
            slope = np.where(y[chosen] == 1, -np.exp(clean) / toxic, 1.0)[doc] * p / len(chosen)
            gradient = np.bincount(features.ravel(), np.repeat(slope[sentence], features.shape[1]), minlength=FEATURES)
            past += gradient**2
            weights -= RATE * gradient / np.sqrt(past)
            past_bias += slope.sum() ** 2
            bias -= RATE * slope.sum() / np.sqrt(past_bias)
    return weights, float(bias)


def _sentences(text: bytes) -> Iterator[tuple[int, int]]:
    """Byte ranges of the sentences of a text."""
    start = 0
    for part in text.translate(_SENTENCE_BYTES).split(b"."):
        yield start, start + len(part)
        start += len(part) + 1


def _scorer(weights: np.ndarray, bias: float, threshold: float):
    key = "word weights", xxhash.xxh3_128_digest(weights.tobytes())

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worth = kept(key, lambda: Remembered(lambda word: np.inf if word == b"." else float(weights[word_features(word)].sum())))

        def logits(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            """Logit of each sentence and the number of sentences of each text."""
            words = [tokens(text) for text in texts]
            values = np.fromiter(map(worth.__getitem__, chain.from_iterable(words)), np.float64)
            ends = values == np.inf
            sentence = np.cumsum(ends) - ends
            counted = _first_of_runs(values) & ~ends
            sums = np.bincount(sentence[counted], values[counted], minlength=int(ends.sum()))
            return np.clip(bias + sums, -50, 50), np.array([w.count(b".") for w in words])

        for batch in batches:
            texts = utf8(batch.column("text"))
            for start, end in chunks(texts):
                part = texts[start:end]
                logit, counts = logits(part)
                clean = np.bincount(np.repeat(np.arange(len(part)), counts), -np.logaddexp(0, logit), minlength=len(part))
                scores = -np.expm1(clean)
                found = []
                for text, toxic in zip(part, scores, strict=True):
                    spans = []
                    for a, b in _sentences(text) if toxic >= threshold else ():
                        own = float(_sigmoid(logits([text[a:b]])[0])[0])
                        if own >= threshold / 2:
                            first = len(text[:a].decode())
                            spans.append({"start": first, "end": first + len(text[a:b].decode()), "score": own})
                    found.append(spans)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(start, end - start), pa.array(scores), pa.array(found, _SPANS)],
                    ["row", "score", "sentences"],
                )

    return score


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def score_toxicity(
    docs: DataFrame,
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    max_training_rows: int = 10_000,
    threshold: float = 0.5,
) -> DataFrame:
    """The probability that each document is toxic, and the sentences that make it so.

    ``labelled`` holds texts with a 0/1 label.  The model is fitted on at most
    ``max_training_rows`` of them, drawn by a hash of the text; every
    document is scored.  Only the text is used.  Returns one row per row of
    ``docs``: ``row`` (all its columns), ``score`` from 0 to 1 and
    ``sentences`` (code point range and score of the offending sentences of
    documents that reach ``threshold``).

    A null or empty text scores as one sentence without words.  Rows of
    ``labelled`` without text or label are skipped; without any labelled row
    every score is 0.
    """
    sample = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).where("text IS NOT NULL AND label IN (0, 1)")
    sample = sample.orderBy(F.xxhash64("text"), "label").limit(max_training_rows)
    labels: list[int] = []

    def texts() -> Iterator[bytes]:
        for row in sample.toLocalIterator():
            labels.append(row["label"])
            yield row["text"].encode()

    weights, bias = fit(list(texts()), labels)
    rows = nested(docs).withColumn("text", F.col("row")[text_col])
    row_type = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(
        _scorer(weights.astype(np.float32), bias, threshold),
        f"row {row_type}, score double, sentences array<struct<start: bigint, end: bigint, score: double>>",
    )
