"""Aligned tokens against a plain alignment of whole texts, on texts made up for the tests."""

import os
import random
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cardlens.llm import token_alignment as alignment
from cardlens.llm.token_alignment import Fragment, Tokens, WordTokens, align_tokens, link_support

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [
    "Plain words, with 1234 numbers and O'Neill's things.",
    "Über São Zoë naïve façade",
    "  two spaces  inside\n\n \t and \x85 other   white space \n",
    "ends with a space ",
    " ",
    "\n",
    "日本語のテキスト。中文文本 한국어 🙂🙂 x",
    "made up for the test: <|endoftext|> </s> <s> [INST] <0x41>",
    "a ▁ piece mark is altered",
    "ﬁ ligature, é combining ́ x",
    "x" * 5000,
    "word " * 3000,
    "Plain words, with 1234 numbers and O'Neill's things.",
    "",
    None,
]


def tokens_of(text):
    """Token ids and bytes of the whole text, tokenised at once."""
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    known = _known()
    return [(i, known.first_bytes[i]) for i in a], [(i, known.second_bytes[i]) for i in b]


@cache
def _known():
    return WordTokens(Path(FILES[0]).read_text(encoding="utf-8"), Path(FILES[1]).read_bytes())


def plain(texts):
    rows, held = [], Counter()
    for text in texts:
        a, b = tokens_of(text) if text else ([], [])
        if not text or any(b"".join(x for _, x in side) != b" " + text.encode() for side in (a, b)):
            rows.append(None)
            continue
        spans = []
        for side in (a, b):
            ends = np.cumsum([len(x) for _, x in side]).tolist()
            spans.append([(i, start, end) for (i, _), start, end in zip(side, [0, *ends], ends)])
        common = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = ";".join(
            "|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in spans) for low, high in zip([0, *common], common)
        )
        links = Counter()
        j = 0
        for i, start, end in spans[0]:
            while spans[1][j][2] <= start:
                j += 1
            k = j
            while k < len(spans[1]) and spans[1][k][1] < end:
                links[i, spans[1][k][0]] += 1
                k += 1
        held.update(links.keys())
        rows.append((len(a), len(b), len(common), links.total(), groups, links))
    most = Counter()
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    out = []
    for row in rows:
        if row is None:
            out.append((0, 0, 0, 0, "", 0, 0))
        else:
            *counts, links = row
            out.append((*counts, sum(n for (a, b), n in links.items() if held[a, b] == most[a]), sum(n * held[p] for p, n in links.items())))
    return out


@pytest.mark.parametrize(("range_bytes", "common_pairs"), [(1 << 16, 200_000), (100, 20)])
def test_groups_and_links(spark, monkeypatch, range_bytes, common_pairs):
    monkeypatch.setattr(alignment, "JOINED_RANGES", 3)
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common_pairs)
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string").repartition(3)
    got = link_support(align_tokens(docs, *FILES, range_bytes=range_bytes)).orderBy("row.doc_id").collect()
    assert [tuple(r)[1:6] + tuple(r)[7:] for r in got] == plain(TEXTS)
    assert all(r.row.links == "x" for r in got)
    assert align_tokens(docs.limit(0), *FILES).count() == 0


def test_ranges_join_in_any_order():
    draw = random.Random(8)
    for _ in range(200):
        size = draw.randint(2, 40)
        a_end, b_end = (np.array(sorted({*draw.sample(range(1, size), draw.randint(0, size - 1)), size})) for _ in range(2))
        tokens = Tokens(np.arange(len(a_end)), a_end, np.arange(len(b_end)), b_end)
        cuts = sorted({0, size, *draw.sample(range(size), draw.randint(0, min(size, 5)))})
        parts = [tokens.between(low, high) for low, high in zip(cuts, cuts[1:])]
        parts = [Fragment.of(p) for p in parts]
        while len(parts) > 1:
            i = draw.randrange(len(parts) - 1)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        got, want = parts[0].whole(), Fragment.of(tokens).whole()
        assert (got.text, got.counts.tolist()) == (want.text, want.counts.tolist())
        assert dict(zip(got.pairs, got.times)) == dict(zip(want.pairs, want.times))
        links = {(i, j) for i in range(len(a_end)) for j in range(len(b_end)) if max([0, *a_end][i], [0, *b_end][j]) < min(a_end[i], b_end[j])}
        assert {(p >> 20, p & 0xFFFFF) for p in got.pairs.tolist()} == links
