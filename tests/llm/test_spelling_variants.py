"""Spelling variants against a plain comparison of all words, on words made up for the tests."""

import random

import pytest

from cardlens.llm import spelling_variants as variants
from cardlens.llm.spelling_variants import TrieNodes, frequent_words, spelling_variants


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(counts, ratio=2):
    forms, n_near = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        n_near[word] = len(others)
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best is not None and counts[best] >= ratio * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root] is not None:
            root = forms[root]
        rows.add((word, forms[word], root, n, n_near[word], counts.get(forms[word])))
    return rows


@pytest.fixture(scope="module")
def counts():
    draw = random.Random(3)
    words = {"".join(draw.choices("abé", k=draw.randint(5, 8))) for _ in range(500)}
    words |= {"letters", "leters", "letterss", "lettters", "x" * 3000, "x" * 2999, "x" * 2998 + "y"}
    return {word: draw.choice((3, 3, 5, 6, 10, 40, 200)) for word in words}


@pytest.mark.parametrize("trie_words", [200_000, 60])
def test_near_words_forms_and_roots(spark, counts, monkeypatch, trie_words):
    monkeypatch.setattr(variants, "TRIE_WORDS", trie_words)
    monkeypatch.setattr(variants, "DRAWN_PER_TRIE", 10)
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)
    assert {tuple(r) for r in spelling_variants(words).collect()} == plain(counts)


def test_sub_tries_agree_on_shared_nodes():
    words = sorted(["abc", "abcd", "abd", "abe", "b", "ba"])
    splits = ["abd", "b"]
    ends = {}
    for trie, part in enumerate((["abc", "abcd"], ["abd", "abe"], ["b", "ba"])):
        nodes = TrieNodes(splits)
        for word in part:
            for i, node in enumerate(nodes.path(trie, word)):
                ends.setdefault(node, set()).add(word[:i])
    assert all(len(prefixes) == 1 for prefixes in ends.values())
    assert len(ends) == len({w[:i] for w in words for i in range(len(w) + 1)})


def test_frequent_words(spark):
    texts = ["Übung ÜBUNG übung-Übung", "short words SHORT, Short\nwords", "words abc abc abc", None, "", "123 ---"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    frequent = {("short", 3), ("words", 3), ("Übung", 3)}
    assert {tuple(r) for r in frequent_words(docs).collect()} == frequent
    assert {tuple(r) for r in frequent_words(docs, min_count=1).collect()} == frequent | {("übung", 1)}


def test_no_words(spark):
    none = spark.createDataFrame([], "text string")
    assert spelling_variants(frequent_words(none)).count() == 0
