"""Find e-mail and IP addresses, card and phone numbers in texts.

Fixed patterns find what is written in the usual way.  A semi-Markov
conditional random field adds spans that the patterns miss, such as
``name at host dot org`` or phone numbers without a country code: it scores
whole candidate spans and chooses boundaries and kinds of a passage together.
It is fitted on passages of the corpus as the patterns mark them, and on the
same passages with invented personal data and ordinary numbers put in.  What
else holds digits there is left out: it may be personal data as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from random import Random

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from cardlens.llm.tables import nested

KINDS = ("email", "ip", "card", "phone")
#: Words and characters of an entity at most; no mail address may be longer.
LONGEST, LONGEST_CHARS = 10, 254
#: Added to the score of a kind that a span can't be.
IMPOSSIBLE = -50.0
#: Hashed features, passes over the training passages and step size.
FEATURES, PASSES, RATE = 1 << 14, 5, 0.2
#: Passages that train the model at most, words of each, and characters of context on each side of a trigger.
TRAINING_PASSAGES, TRAINING_WORDS, CONTEXT = 800, 100, 40

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match always ends with its run of digits, so none starts inside a run; this keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What an entity holds at least: a digit, ``@``, or a word for ``@`` before something like a host.
_TRIGGER = re.compile(r"[0-9@]|[\[({] ?at ?[\])}]|(?<=\w) at (?=[\w-]+(?:\.\w| (?:dot|\.) ))", re.IGNORECASE)
#: An address however its ``@`` and full stops are written.
_AT, _DOT = (rf"(?: ?[\[({{] ?(?:{sign}|{word}) ?[\])}}] ?| ?{sign} ?| {word} )" for sign, word in (("@", "at"), (r"\.", "dot")))
_ADDRESS = re.compile(rf"[\w.%+-]+{_AT}[\w-]+(?:{_DOT}[\w-]+)+", re.IGNORECASE)
_WORD = re.compile(r"\S+")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of everything the fixed patterns find, in order."""
    spans, last = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            last = domain.end()
            spans.append((start, 0, last))
        at = text.find("@", max(at + 1, last))
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


def passages(text: str) -> Iterator[list[tuple[int, int]]]:
    """The words (start, end) around each group of nearby triggers."""
    start = end = None
    done = 0
    for m in _TRIGGER.finditer(text):
        if end is None or m.start() > end + CONTEXT:
            if end is not None:
                done = _whole(text, end)
                yield _words(text, start, done)
            start = max(0, m.start() - CONTEXT, done)
            while start > done and not text[start - 1].isspace():
                start -= 1
        end = m.end() + CONTEXT
    if end is not None:
        yield _words(text, start, _whole(text, end))


def _whole(text: str, end: int) -> int:
    """``end``, or the end of the word there."""
    while end < len(text) and not text[end].isspace():
        end += 1
    return min(end, len(text))


def _words(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """The words in a range; punctuation and quotation marks at their ends don't belong to them."""
    words = []
    for m in _WORD.finditer(text, start, end):
        a = m.start() + len(m[0]) - len(m[0].lstrip("\"'<"))
        b = m.end() - len(m[0]) + len(m[0].rstrip(".,;:!?\"'>"))
        words.append((a, b) if a < b else m.span())
    return words


@lru_cache(maxsize=50_000)
def span_features(text: str, before: str) -> tuple[tuple[int, ...], tuple[float, ...]]:
    """Hashed features of a candidate span as a whole and of the word before it, and what speaks against each kind.

    Card numbers have a check digit and IP addresses four small numbers; other spans can't be either.
    """
    groups = re.findall(r"[0-9]+", text)
    digits, letters = "".join(groups), bool(re.search(r"[^\W\d_]", text))
    signs = "".join(sorted(set(re.sub(r"[\w]", "", text))))
    octets = len(groups) == 4 and not letters and all(len(g) < 4 and int(g) < 256 for g in groups)
    card = not letters and 14 <= len(digits) <= 19 and luhn(digits)
    edges = "".join("9" if c in "0123456789" else "a" if c.isalpha() else c for c in (text[0], text[-1]))
    form = f"{len(digits)} {letters} {octets} {card}"
    facts = (
        f"form {form}",
        f"form and signs {form} {signs}",
        f"groups {letters} {' '.join(str(len(g)) for g in groups[:8])}",
        f"signs {letters} {signs}",
        f"edges {letters} {edges}",
        f"address {bool(_ADDRESS.fullmatch(text))}",
        f"before {before.lower()[:12]}",
    )
    return tuple(xxhash.xxh3_64_intdigest(f) % FEATURES for f in facts), (0.0, 0.0 if octets else IMPOSSIBLE, 0.0 if card else IMPOSSIBLE, 0.0)


class SpanModel:
    """Weights per kind and feature; spans outside any entity are single words with a score of 0."""

    def __init__(self) -> None:
        self.weights = np.zeros((FEATURES, len(KINDS)))
        self.past = np.full((FEATURES, len(KINDS)), 1e-2)

    def scores(self, text: str, words: list[tuple[int, int]]) -> dict[tuple[int, int], tuple[np.ndarray, list[int]]]:
        """Score of each kind and features of every candidate: up to ``LONGEST`` words that hold a trigger."""
        found = {}
        for i in range(len(words)):
            before = text[words[i - 1][0] : words[i - 1][1]] if i else ""
            for j in range(i + 1, min(i + LONGEST, len(words)) + 1):
                if words[j - 1][1] - words[i][0] > LONGEST_CHARS:
                    break
                span = text[words[i][0] : words[j - 1][1]]
                if _TRIGGER.search(span):
                    hashed, against = span_features(span, before)
                    features = list(hashed)
                    found[i, j] = self.weights[features].sum(axis=0) - 2.0 + against, features
        return found

    def best(self, text: str, words: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
        """The entities (start, kind, end) of the segmentation with the highest total score."""
        scores = self.scores(text, words)
        total, came = [0.0] * (len(words) + 1), [None] * (len(words) + 1)
        for j in range(1, len(words) + 1):
            total[j] = total[j - 1]
            for i in range(max(0, j - LONGEST), j):
                if (i, j) in scores:
                    kind = int(np.argmax(scores[i, j][0]))
                    value = total[i] + float(scores[i, j][0][kind])
                    if value > total[j]:
                        total[j], came[j] = value, (i, kind)
        spans, j = [], len(words)
        while j:
            if came[j] is None:
                j -= 1
            else:
                i, kind = came[j]
                spans.append((words[i][0], kind, words[j - 1][1]))
                j = i
        return spans[::-1]

    def learn(self, text: str, words: list[tuple[int, int]], right: dict[tuple[int, int], int]) -> None:
        """One step towards a higher likelihood of the ``right`` entities among all segmentations."""
        scores, n = self.scores(text, words), len(words)
        forward, backward = np.zeros(n + 1), np.zeros(n + 1)
        whole = {span: float(np.logaddexp.reduce(s)) for span, (s, _) in scores.items()}
        for j in range(1, n + 1):
            ways = [forward[i] + whole[i, j] for i in range(max(0, j - LONGEST), j) if (i, j) in whole]
            forward[j] = np.logaddexp.reduce([forward[j - 1], *ways])
        for i in range(n - 1, -1, -1):
            ways = [backward[j] + whole[i, j] for j in range(i + 1, min(n, i + LONGEST) + 1) if (i, j) in whole]
            backward[i] = np.logaddexp.reduce([backward[i + 1], *ways])
        for (i, j), (score, features) in scores.items():
            slope = np.exp(forward[i] + score + backward[j] - forward[n])
            if (i, j) in right:
                slope[right[i, j]] -= 1
            if np.abs(slope).max() > 1e-3:
                self.past[features] += slope**2
                self.weights[features] -= RATE * slope / np.sqrt(self.past[features])


def _grouped(digits: str, sizes: Iterable[int], sign: str) -> str:
    """``digits`` in groups of the given sizes, the last one with all that is left."""
    parts = []
    for size in sizes:
        parts.append(digits[:size])
        digits = digits[size:]
    return sign.join([*parts, digits] if digits else parts)


def invented(draw: Random) -> tuple[str, int | None]:
    """Made-up personal data in one of the ways people write it, with its kind, or an ordinary number without one."""

    def digits(n: int) -> str:
        return "".join(draw.choices("0123456789", k=n))

    kind = draw.choice((0, 1, 2, 3, 3, None, None, None))
    sign = draw.choice(" -./")
    if kind == 0:
        name, host, end = ("".join(draw.choices("abcdeilmnorstu", k=draw.randint(2, 9))) for _ in range(3))
        at = draw.choice(("(@)", " @ ", " at ", "[at]", "(at)", " [at] ", " (at) ", "{at}"))
        return f"{name}{draw.choice(('', '.x', digits(2)))}{at}{host}{draw.choice(('.', '.', ' dot ', '[.]', '(dot)'))}{end[:3]}", kind
    if kind == 1:
        return draw.choice((" . ", "[.]", "(.)", " ", "-")).join(str(draw.randint(0, 255)) for _ in range(4)), kind
    if kind == 2:
        start = digits(draw.choice((14, 15, 15, 15, 18)))
        card = next(start + d for d in "0123456789" if luhn(start + d))
        return _grouped(card, draw.choice(((4, 4, 4), (4, 6), (5, 5))), draw.choice((".", "/", "_", " - ", "  "))), kind
    if kind == 3:
        if draw.random() < 0.4:
            return _grouped("0" + digits(9), (2, 2, 2, 2) if draw.random() < 0.7 else (4, 3), sign), kind
        number = str(draw.randint(2, 9)) + digits(9)
        return f"({number[:3]}) {_grouped(number[3:], (3,), sign)}" if draw.random() < 0.3 else _grouped(number, (3, 3), sign), kind
    long = digits(draw.randint(14, 19))
    long = long[:-1] + str((int(long[-1]) + luhn(long)) % 10)  # no card number
    year, month, day = draw.randint(1900, 2099), draw.randint(1, 12), draw.randint(1, 28)
    ordinary = (
        f"{year}", f"{year}-{month:02}-{day:02}", f"{day}/{month}/{year}", f"{year} {month} {day}", f"{month:02}:{day:02}:{digits(2)}",
        f"{year}-{month:02}-{day:02} {month:02}:{day:02}", f"${digits(3)}.{digits(2)}", f"{day},{digits(3)},{digits(3)}", f"{month}.{day}.{month}",
        f"{year}-{year + 1}", digits(draw.randint(1, 13)), long, _grouped(long, (4, 4, 4), " "), f"{digits(4)} {digits(3)} {digits(2)}", f"{day} at {month}", f"{month} {day} {digits(2)} {digits(2)}",
    )
    return draw.choice(ordinary), None


def _known_part(text: str) -> str:
    """``text`` without the words that hold a trigger outside what the patterns find."""
    spans = pattern_spans(text)
    words = ((m.start(), m.end()) for m in _WORD.finditer(text))
    return " ".join(text[a:b] for a, b in words if not re.search("[0-9@]", text[a:b]) or any(s < b and a < e for s, _, e in spans))


def fit(texts: Iterable[str]) -> SpanModel:
    """Fit the model on passages of ``texts`` as the patterns mark them, and on copies with invented entities and numbers."""
    draw = Random(3)
    examples: list[tuple[str, list[tuple[int, int]], dict[tuple[int, int], int]]] = []

    def add(text: str, spans: Iterable[tuple[int, int, int]]) -> None:
        words = _words(text, 0, len(text))
        starts, ends = {w[0]: i for i, w in enumerate(words)}, {w[1]: i + 1 for i, w in enumerate(words)}
        examples.append((text, words, {(starts[a], ends[b]): kind for a, kind, b in spans if a in starts and b in ends}))

    for text in texts:
        for words in passages(text):
            for first in range(0, len(words), TRAINING_WORDS):
                if len(examples) >= 3 * TRAINING_PASSAGES:
                    break
                own = words[first : first + TRAINING_WORDS]
                part = _known_part(text[own[0][0] : own[-1][1]])
                spans = pattern_spans(part)
                add(part, spans)
                places = [m.start() for m in _WORD.finditer(part) if not any(a < m.start() < b for a, _, b in spans)] or [0]
                for _ in range(2):
                    new, kind = invented(draw)
                    at = draw.choice(places)
                    moved = [(a + (len(new) + 1) * (a >= at), k, b + (len(new) + 1) * (a >= at)) for a, k, b in spans]
                    add(f"{part[:at]}{new} {part[at:]}", moved if kind is None else [*moved, (at, kind, at + len(new))])
    model = SpanModel()
    for _ in range(PASSES):
        for example in examples:
            model.learn(*example)
    return model


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]))


def _finder(model: SpanModel):
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                spans = []
                if text and _TRIGGER.search(text):
                    base = pattern_spans(text)
                    extra = [s for words in passages(text) for s in model.best(text, words)]
                    spans = sorted([(*s, True) for s in base] + [(*s, False) for s in _apart(extra, base)])
                found.append([{"kind": KINDS[k], "start": a, "end": b, "by_pattern": p} for a, k, b, p in spans])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, _SPANS)], ["row", "spans"])

    return find


def _apart(extra: list[tuple[int, int, int]], base: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """The spans of ``extra`` that touch none of ``base``; both are in order."""
    reach, at = 0, 0
    for start, kind, end in extra:
        while at < len(base) and base[at][0] < end:
            reach = max(reach, base[at][2])
            at += 1
        if start >= reach:
            yield start, kind, end


def find_personal_data(docs: DataFrame, text_col: str = "text", max_training_rows: int = 1000) -> DataFrame:
    """Personal data in the texts of ``docs``.

    Returns one row per row of ``docs``: ``row`` (all its columns) and
    ``spans`` in order of start and kind, each with ``kind`` (email, ip, card
    or phone), ``start`` and ``end`` in code points (end exclusive) and
    ``by_pattern``, false for those that only the model found.

    The model is fitted on at most ``max_training_rows`` texts that hold a
    digit or ``@``, drawn by a hash, and on ``TRAINING_PASSAGES`` passages of
    them at most; every text is searched whole.  Null and empty texts hold
    nothing.
    """
    sample = docs.select(F.col(text_col).alias("text")).where(F.col("text").rlike("[0-9@]"))
    # about twice the wanted rows pass the first draw, however many tasks there are
    share = max(1, sample.count() // (2 * max_training_rows))
    drawn = sample.where(F.pmod(F.xxhash64(F.lit(5), "text"), F.lit(share)) == 0).orderBy(F.xxhash64("text"), "text").limit(max_training_rows)
    model = fit(r["text"] for r in drawn.toLocalIterator())
    rows = nested(docs).withColumn("text", F.col("row")[text_col])
    row_type = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(
        _finder(model), f"row {row_type}, spans array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
    )
