"""The licence scan on texts made up for the tests, against a plain search for phrases."""

import re

from cardlens.llm.license_scan import NOTICES, PHRASES, Template, find_licenses

MIT = next(t.text for t in NOTICES if t.label == "mit")
TEXTS = [
    "mit license MIT-License, see the gnu general\npublic license; GNU general public",
    "cc by cc by cc by",
    "x " * 20_000 + "Apache License" + " y" * 20_000,
    "Übermit license, mit licenses",
    f"Copyright of nobody. {MIT.upper()} and more.",
    MIT.replace("free of charge", "free of any charge").replace("any person", "a person"),
    "Permission is hereby granted, free of charge",
    "mit license mit-license, see the gnu general\npublic license",
    "",
    None,
    "Apache License",
    "Apache License",
]
DOCS = "doc_id long, text string, row int, licenses string, run string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text):
    own = words(text)
    return sorted((i, t.label) for t in PHRASES for i in range(len(own)) if own[i : i + len(words(t.text))] == words(t.text))


def scan(spark, texts, **options):
    rows = [(i if i < len(TEXTS) - 2 else None, t, i, "x", "y") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    found = find_licenses(docs, **options).orderBy("row.row").collect()
    assert [r.row.text for r in found] == texts
    return found


def test_phrases(spark):
    for text, found in zip(TEXTS, scan(spark, TEXTS), strict=True):
        assert found.n_words == len(words(text))
        assert sorted((x.start, x.label) for x in found.licenses if x.is_phrase) == plain(text)


def test_notices_may_be_altered(spark):
    notices = [[x for x in r.licenses if not x.is_phrase] for r in scan(spark, TEXTS)]
    length = len(words(MIT))
    (exact,), (altered,) = notices[4], notices[5]
    assert (exact.label, exact.start, exact.end, exact.score) == ("mit", 3, 3 + length, 1.0)
    assert (altered.label, altered.start, altered.end) == ("mit", 0, length + 1) and 0.6 <= altered.score < 1
    assert not any(notices[:4] + notices[6:])


def test_own_templates_and_no_documents(spark):
    own = [Template("house", "for internal use of the office only")]
    (found,) = scan(spark, ["Made for internal use of the office only."], templates=own)
    assert [(x.label, x.start, x.end) for x in found.licenses] == [("house", 1, 8)]
    assert find_licenses(spark.createDataFrame([], DOCS)).count() == 0
