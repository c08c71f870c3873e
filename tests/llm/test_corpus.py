"""The corpus operations against plain versions of themselves, on texts and vectors made up for the tests."""

import os
import random
import re
import weakref
from types import SimpleNamespace

import numpy as np
import pytest

from cardlens.llm.chat import conversation_trees, read_conversations
from cardlens.llm.decontaminate import contamination, find_items
from cardlens.llm.embedding_join import near_vectors
from cardlens.llm.line_dedup import drop_repeated_lines
from cardlens.llm.ngram_join import ngram_components
from cardlens.llm.packing import WordTokens, pack_documents
from cardlens.llm.personal_data import find_personal_data, pattern_spans
from cardlens.llm.repeated_passages import repeated_passages
from cardlens.llm.text import Remembered, kept, release_kept
from cardlens.llm.token_counts import PieceTrie
from cardlens.llm.toxicity import score_toxicity

DRAW = random.Random(5)
WORDS = [f"w{i}" for i in range(400)]
#: ``row`` and ``spans`` clash with names that the operations use themselves.
DOCS = "doc_id long, text string, row int, spans string"


def words(n):
    return [DRAW.choice(WORDS) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    base, passage = words(120), words(60)
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in (3, 60, 110)]
    long = " ".join(words(3000) + passage)
    rows = [" ".join(base), *near, long, " ".join(words(40) + passage + words(40)), " ".join(words(100)), "a b c", "A  b\tc", "", None, " \n ", "ü" * 50_000]
    return list(enumerate(rows)) + [(20, " ".join(base)), (20, " ".join(base)), (None, "a b c")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in texts], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_shingle_components(docs, empty):
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in ngram_components(docs).collect()}
    assert {(0, 116, 0), (1, 116, 0), (2, 116, 0), (3, 116, 0), (20, 116, 0)} <= got
    assert {(7, 1, 7), (8, 1, 7), (9, 0, 9), (10, 0, 10), (11, 0, 11), (None, 1, None)} <= got
    assert ngram_components(empty).count() == 0


def test_repeated_lines(spark, empty):
    rows = [(2, "Shared line here\nown\n shared LINE here \t"), (1, "Shared line here\nshared line here\nshort"), (3, "short"), (4, None), (None, "shared line here")]
    got = drop_repeated_lines(spark.createDataFrame([(i, t, 7, "x") for i, t in rows], DOCS))
    assert got.columns == ["doc_id", "text", "row", "spans", "n_lines", "n_dropped"]
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got.collect()} == {
        1: ("Shared line here\nshared line here\nshort", 3, 0), 2: ("own", 3, 2), 3: ("short", 1, 0), 4: ("", 1, 0), None: ("", 1, 1),
    }
    assert drop_repeated_lines(empty).count() == 0


def test_benchmark_passages(spark, docs, texts, empty):
    passage = dict(texts)[5].split()[40:100]
    items = spark.createDataFrame([("q1", " ".join(passage[:20])), ("q2", "a, B"), ("q3", None), (None, "x"), ("q4", "...")], "item_id string, text string")
    got = {r.row.doc_id: r for r in contamination(find_items(docs, items)).collect() if r.n_hit}
    assert {i: (r.items, r.n_hit, r.contaminated) for i, r in got.items()} == {
        4: (["q1"], 20, False), 5: (["q1"], 20, True), 7: (["q2"], 2, True), 8: (["q2"], 2, True), None: (["q2"], 2, True),
    }
    assert [tuple(s) for s in got[5].spans] == [(40, 60)]
    assert find_items(empty, items).count() == 0 and find_items(docs, items.limit(0)).count() == docs.count()


def test_packing_keeps_every_token_once(docs, texts, empty):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(docs, file, capacity=64).collect()
    whole, filled = {}, {}
    for p in sorted(pieces, key=lambda p: p.start):
        ids = np.frombuffer(p.tokens, "<u4").tolist()
        assert len(ids) == p.length
        whole[p.doc_id] = whole.get(p.doc_id, []) + ids
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    tokenizer = Tokenizer.from_file(file)
    for i, text in texts:
        if i != 20:
            assert whole[i] == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    for own in filled.values():
        ends = np.cumsum([0] + [n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= 64
    assert pack_documents(empty, file).count() == 0


def test_packing_tokenises_a_word_once_however_it_is_written():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = WordTokens(file.read())
    met, model = [], encoder.model
    encoder.model = SimpleNamespace(tokenize=lambda letters: met.append(letters) or model.tokenize(letters))
    ids = np.frombuffer(encoder.encode(b"payment Payment PAYMENT payment, Payment."), "<u4").tolist()
    assert ids == encoder.tokenizer.encode("payment payment payment payment, payment.", add_special_tokens=False).ids
    assert met == ["payment"]


def test_toxicity_finds_the_sentence(spark, docs, empty):
    rows = []
    for i in range(600):
        sentences = [" ".join(words(8)) for _ in range(6)]
        if i % 3 == 0:
            sentences[i % 6] += " vilebad"
        rows.append((i, ". ".join(sentences), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = score_toxicity(table.where("doc_id >= 400"), table.where("doc_id < 400")).collect()
    assert np.mean([(r.score >= 0.5) == (r.row.toxic == 1) for r in got]) > 0.95
    marked = next(r for r in got if r.score >= 0.5 and r.row.toxic)
    assert any("vilebad" in marked.row.text[s.start : s.end] for s in marked.sentences)
    assert score_toxicity(docs, table.limit(0)).where("score < 0.01").count() == docs.count()
    assert score_toxicity(empty, table).count() == 0


def test_conversations_survive_the_round_trip(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = r"<|turn|> <\|end|> <|endoftext|> é"  # made up to imitate control strings
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", f"{text}{0 if t == 0 else c % 3}") for c in range(40) for t in range(3)] + [(99, 0, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    trees = conversation_trees(table, file, max_tokens=500)
    back = {r.conv_id: [(t.role, t.text, t.loss) for t in r.turns] for r in read_conversations(trees, file).collect()}
    assert back == {c: [(r or "", x or "", x if r == "assistant" else "") for d, _, r, x in rows if d == c] for c in [*range(40), 99]}
    for tree in trees.collect():
        positions = np.frombuffer(tree.position_ids, "<u4")
        for s in tree.segments:
            assert positions[s.start] == sum(a.end - a.start for a in s.ancestors)
    assert conversation_trees(table.limit(0), file).count() == 0


def test_vector_links(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(30, 16))
    vectors = [(centres[i % 30] + 0.15 * draw.normal(size=16)).tolist() for i in range(300)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(300, vectors[0], 0), (301, None, 0), (302, [0.0] * 16, 0), (303, [float("nan")] * 16, 0), (304, vectors[0], None)]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    x = np.array([*vectors, vectors[0]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:301]])
    near = (x @ x.T >= 0.93) & (label[:, None] == label) & ~np.eye(301, dtype=bool)
    found = sum(got[i].n_links for i in range(301))
    assert 0.98 * near.sum() <= found <= near.sum()
    assert all(got[i].n_links <= near[i].sum() for i in range(301)) and got[300].component_id == got[0].component_id
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(301, 305))


def test_personal_data_patterns_equal_plain_search(docs, empty):
    # all of these are made up
    text = "é a.b@c.de, x@y 1.2.3.4 300.1.1.1, 4111 1111-1111 1111, +1 (555) 010-9999, 12+4 a@b.c.d@e.f 1.2.3.4.5.6.7.8"
    plain = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    assert [s for s in pattern_spans(text) if s[1] == 0] == plain
    assert [text[a:b] for a, k, b in pattern_spans(text) if k] == ["1.2.3.4", "4111 1111-1111 1111", "+1 (555) 010-9999", "1.2.3.4", "5.6.7.8"]
    assert find_personal_data(docs).count() == docs.count() and find_personal_data(empty).count() == 0


def test_shared_passages(docs, texts, empty):
    got = {(r.doc_id, r.other_doc_id): r for r in repeated_passages(docs).collect()}
    r = got.get((5, 4)) or got[4, 5]
    assert r.end - r.start >= 60
    assert not any(6 in pair or 7 in pair for pair in got)
    assert repeated_passages(empty).count() == 0


def test_every_shared_passage_is_covered(spark):
    draw = random.Random(8)
    rows = []
    for _ in range(12):  # two documents share 52 words, of which others hold the first 45 or the last 45 only
        passage = words(52)
        for part in (passage[:45], passage, passage, passage[7:], passage[:45]):
            rows.append(words(draw.randrange(30)) + part + words(draw.randrange(30)))
    rows += [["la"] * 400 + words(10), ["la"] * 70, words(5) + ["do", "re", "mi"] * 30, ["re", "mi", "do"] * 17]
    holders = {}
    for doc, row in enumerate(rows):
        for at in range(len(row) - 49):
            holders.setdefault(tuple(row[at : at + 50]), []).append((doc, at))
    shared = {place for places in holders.values() if len({doc for doc, _ in places}) > 1 for place in places}
    got = repeated_passages(spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], "doc_id long, text string")).collect()
    for r in got:
        assert rows[r.doc_id][r.start : r.end] == rows[r.other_doc_id][r.other_start : r.other_start + r.end - r.start]
    assert {(r.doc_id, at) for r in got for at in range(r.start, r.end - 49)} == shared


def test_trie_counts_equal_separate_splits():
    scores = {"▁ab": -2.0, "▁": -1.0, "a": -1.0, "b": -1.5, "abc": -2.0, "c": -3.0}
    trie = PieceTrie(scores)
    assert list(trie.count([b"ab abc", b"", b"abcz ab"])) == [3, 0, 4]


def test_words_of_an_operation_are_freed_when_the_next_one_starts():
    class Words:
        def __init__(self):
            self.lengths = Remembered(self.length)

        def length(self, word):
            return len(word)

    held = weakref.ref(kept("words", Words))
    assert held().lengths[b"ab"] == 2
    kept("other words", dict)
    assert held() is None
    release_kept()
