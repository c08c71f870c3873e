"""The operations as they are run over a folder of tables, against plain versions; all texts are made up for the tests."""

import hashlib
import os
import random
import re
import tempfile
import zlib
from itertools import combinations

import pytest

import corpus_pipeline
from cardlens.llm import queries

DRAW = random.Random(11)
WORDS = [f"word{i}" for i in range(300)]
CALM = "the garden was quiet and the soup was warm"
RUDE = "you are a worthless idiot and everyone hates you"


def words(n):
    return [DRAW.choice(WORDS) for _ in range(n)]


def documents():
    """Near copies around the threshold, repeated lines, passages of benchmark items and odd rows."""
    base, item = words(150), words(30)
    rows = []
    for changes in (0, 1, 2, 3, 4, 5, 6):
        copy = list(base)
        for at in DRAW.sample(range(150), changes):
            copy[at] = "other"
        rows.append(" ".join(copy))
    rows += [" ".join(words(60) + item + words(60)), " ".join(words(2000) + item[:14]), " ".join(item[:12] + words(50))]
    footer = "All rights reserved by nobody"
    rows += [f"{' '.join(words(30))}\n{footer}\nshort", f"  {footer.upper()}\t\n{' '.join(words(30))}\nshort", footer]
    rows += ["", None, " \n ", "one two", "ONE\ttwo", "é" * 20_000]
    benchmark = [("b10", " ".join(item)), ("b9", " ".join(words(20))), ("b2", "one two"), ("b3", None), ("b4", "")]
    return list(enumerate(rows)), benchmark


@pytest.fixture(scope="module")
def tables():
    return documents()


@pytest.fixture(scope="module")
def folder(spark, tables):
    docs, benchmark = tables
    # ids from 1000 on teach what is toxic; both kinds of text are short or long, as the documents are
    examples = [(1000 + i, f"{' '.join(words(6 + 120 * (i % 4 > 1)))}. {RUDE if i % 2 else CALM}. {' '.join(words(6))}") for i in range(240)]
    path = tempfile.mkdtemp(prefix="cardlens-corpus-")
    rows = [(i, text, "en", "made up", len(text or "")) for i, text in docs + examples]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, 1, (i - 1000) % 2) for i, _ in examples]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def own(frame, docs):
    """Rows of the tested documents, by id."""
    return {r.doc_id: r for r in frame.where(f"doc_id < {len(docs)}").collect()}


def test_links_equal_a_comparison_of_all_pairs(spark, folder, tables):
    docs, _ = tables
    sets = {}
    for i, text in docs:
        found = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    smallest = {i: i for i in sets}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    got = own(queries.ngram_join(spark, folder), docs)
    assert len(links) > 5
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(s), smallest[i]) for i, s in sets.items()}


def test_benchmark_hits_equal_a_plain_search(spark, folder, tables):
    docs, benchmark = tables

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    windows = {}
    for item, text in benchmark:
        found = split(text)
        for k in range(max(1, len(found) - 12) if found else 0):
            windows.setdefault(tuple(found[k : k + 13]), set()).add(item)
    got = own(queries.decontaminate(spark, folder), docs)
    dirty = 0
    for i, text in docs:
        found, hit, items = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(found) - size + 1):
                held = windows.get(tuple(found[k : k + size]), ())
                items.update(held)
                hit.update(range(k, k + size) if held else ())
        contaminated = len(hit) > 0 and 20 * len(hit) >= len(found)
        dirty += contaminated
        row = got[i]
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == (
            len(found), len(hit), len(items), sha(",".join(sorted(items))), contaminated
        )
    assert dirty >= 3


def test_repeated_lines_equal_a_plain_pass(spark, folder, tables):
    docs, _ = tables
    keys = {i: [lower(line.strip(" \t\n\v\f\r")) for line in (text or "").split("\n")] for i, text in docs}
    holders = {}
    for i, lines in keys.items():
        for key in lines:
            holders.setdefault(key, set()).add(i)
    got = own(queries.line_dedup(spark, folder), docs)
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [line for line, key in zip(lines, keys[i], strict=True) if len(key) < 10 or i == min(holders[key])]
        assert (got[i].n_lines, got[i].n_dropped, got[i].kept_sha256) == (len(lines), len(lines) - len(kept), sha("\n".join(kept)))


def test_toxicity_learns_from_rows_that_are_not_held_out(spark, folder):
    scored = queries.toxicity(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in scored)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scored)
    unseen = [r for r in scored if r.held_out and r.doc_id >= 1000]
    assert len(unseen) > 10 and all(r.predicted == (r.doc_id - 1000) % 2 for r in unseen)
    training = {r.doc_id for r in queries.training_documents(spark, folder).select("doc_id").collect()}
    assert training and not training & {r.doc_id for r in scored if r.held_out}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="packing needs the tokenizer files")
def test_pipeline_stages_keep_clean_documents(spark, folder, tables):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.written(stage(spark, docs, folder), name)
        kept[name] = {r.doc_id for r in docs.select("doc_id").distinct().collect()}
        if name != "packing":
            assert docs.columns == before.columns
    clean = {i for i, _ in tables[0]} | {i for i in range(1000, 1240) if i % 2 == 0}
    assert kept["toxicity"] == clean
    assert kept["line_dedup"] == kept["toxicity"]
    assert 0 in kept["near_copies"] and not {1, 2} & kept["near_copies"]
    assert 7 in kept["near_copies"] and 7 not in kept["decontamination"] and 8 in kept["decontamination"]
    assert kept["packing"] == kept["decontamination"]
