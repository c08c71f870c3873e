"""Spans that the model adds to the fixed patterns; all names and numbers are made up for the test."""

import random
import time

import pytest

from cardlens.llm.personal_data import find_personal_data, fit, luhn, passages, pattern_spans

DRAW = random.Random(12)
WORDS = "the report says that we met on a bridge near old mill and left for town after noon".split()


def sentence(entity):
    before, after = (" ".join(DRAW.choices(WORDS, k=DRAW.randint(3, 9))) for _ in range(2))
    return f"{before} {entity} {after}."


def digits(n):
    return "".join(DRAW.choices("0123456789", k=n))


def card():
    start = "4" + digits(14)
    number = next(start + d for d in "0123456789" if luhn(start + d))
    return [number[i : i + 4] for i in range(0, 16, 4)]


FORMS = {
    "phone with dashes": lambda: "-".join(("8" + digits(2), digits(3), digits(4))),
    "phone with full stops": lambda: ".".join(("7" + digits(2), digits(3), digits(4))),
    "phone in five groups": lambda: " ".join(("0" + digits(1), *(digits(2) for _ in range(4)))),
    "mail with at": lambda: f"mira{digits(2)} at lowmeadow.org",
    "mail with [at] and dot": lambda: f"t.berg{digits(1)} [at] harrowfield dot net",
    "card with full stops": lambda: ".".join(card()),
    "address with [.]": lambda: "[.]".join(str(DRAW.randint(0, 255)) for _ in range(4)),
}
ORDINARY = ["in 1987", "2021-11-05", "$4,310.99", "12:45", "rooms 12 and 14", "version 3.1.4", "9,000,000 people", "at 7 in the evening", "page 118", "code 4556737586899850", "1914-1918"]


@pytest.fixture(scope="module")
def training():
    usual = [lambda: f"ann{digits(3)}@north.example.com", lambda: f"+1 {digits(3)} {digits(3)} {digits(4)}", lambda: DRAW.choice(ORDINARY), lambda: digits(4)]
    return [sentence(DRAW.choice(usual)()) for _ in range(600)]


def test_other_written_forms_are_found(spark, training):
    rows = [(name, form(), None) for name, form in FORMS.items() for _ in range(20)] + [(None, text, None) for text in ORDINARY * 5]
    texts = [sentence(entity) for _, entity, _ in rows]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts + training)], "doc_id long, text string, spans string").repartition(3)
    found = {r.row.doc_id: r.spans for r in find_personal_data(docs).collect()}
    right = {name: 0 for name in FORMS}
    for i, (name, entity, _) in enumerate(rows):
        spans = [texts[i][s.start : s.end] for s in found[i]]
        if name is None:
            assert spans == [], texts[i]
        else:
            right[name] += spans == [entity]
    assert sum(right.values()) >= 0.9 * 20 * len(FORMS), right


def test_pattern_finds_stay_and_long_texts_take_linear_time(training):
    model = fit(training)
    start = time.monotonic()
    for text in ("1" * 300_000, "a@" + "dot" * 50_000 + "!", "x at y.z " * 2_000, "1 . " * 5_000):
        for words in passages(text):
            model.best(text, words)
    assert time.monotonic() - start < 60
    assert [k for _, k, _ in pattern_spans("a@b.c 1.2.3.4")] == [0, 1]
