"""Personal data and secrets: fixed formats, and candidates judged by boosted trees.

E-mail addresses, IP addresses, card numbers and international phone numbers have formats that
are checked directly.  Everything else goes through generators that propose too much rather
than too little, with overlaps; boosted trees weigh each candidate's form and the words before
it, and those above a threshold calibrated on held-out examples are kept, the most likely first.
"""

from __future__ import annotations

import functools
import math
import random
import re
import string
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import boosting
from tillhouse.llm import words as wd

FORMATS = ("email", "ip", "card", "phone")
PRECISION = 0.99  # wanted of each kind of candidate on held-out examples
EXAMPLES = 6000  # made-up labelled examples, half of them held out

_MAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]")
_MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Candidates: a long token that isn't made of plain words, a value after = or :, and grouped digits.
_WORD = "(?:[A-Z]?+[a-z]++|[A-Z]++)"
_WORDS = f"[_+/-]*+{_WORD}(?:[_+/-]++{_WORD})*+[_+/-]*+(?![A-Za-z0-9])"
_GENERATORS = (
    ("secret", re.compile(rf"(?<![A-Za-z0-9_+/=-])(?!{_WORDS})[A-Za-z0-9_+/-]{{12,}}+={{0,2}}")),
    ("secret", re.compile(r"(?<=[=:])[ \t]?[\"']?([^\s\"'=:,;<>()/]{6,}+)")),
    ("local_phone", re.compile(r"(?<![0-9+.-])\(?[0-9]{2,5}\)?(?:[ .-][0-9]{2,5}){1,4}(?![0-9]|[.-][0-9])")),
)
_CONTEXT = 28
_SECRET_WORDS = re.compile(r"(?i)pass|pwd|secret|token|key|auth|credential|bearer|login")
_PHONE_WORDS = re.compile(r"(?i)phone|tel|call|mobile|cell|fax|dial|contact")
_OTHER_WORDS = re.compile(r"(?i)commit|sha|md5|hash|checksum|version|isbn|date|page|file|image|model|order|size|price|id")


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def _luhn(digits: str) -> bool:
    own = [int(c) for c in reversed(digits)]
    return (sum(own[::2]) + sum(d * 2 - 9 * (d > 4) for d in own[1::2])) % 10 == 0


def fixed_formats(text: str) -> list[Span]:
    """Spans of the directly checked formats, leftmost and not overlapping within a kind."""
    found, after, at = [], 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > after and _MAIL_NAME.match(text, begin - 1):
            begin -= 1
        m = _MAIL_HOST.match(text, at) if begin < at else None
        if m:
            after = m.end()
            found.append(Span(begin, after, "email"))
        else:
            after = max(after, at + 1)  # a name holds no @
        at = text.find("@", max(after, at + 1))
    found += (Span(*m.span(), "ip") for m in _IP.finditer(text) if all(len(n := p.lstrip("0")) < 4 and int(n or 0) < 256 for p in m[0].split(".")))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() < 40 else ""
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append(Span(*m.span(), "card"))
    for m in _PHONE.finditer(text):
        if 10 <= sum(map(m[0].count, string.digits)) <= 15:
            found.append(Span(*m.span(), "phone"))
    return sorted(found, key=lambda s: (s.start, FORMATS.index(s.kind)))


def candidates(text: str) -> Iterator[tuple[int, Span]]:
    """(generator, span) of everything that may be private; spans may overlap."""
    for g, (kind, pattern) in enumerate(_GENERATORS):
        for m in pattern.finditer(text):
            yield g, Span(*m.span(m.lastindex or 0), kind)


def features(text: str, generator: int, span: Span) -> list[float]:
    """What the trees see of a candidate: its form, and words shortly before it."""
    own, before = text[span.start : span.end], text[max(0, span.start - _CONTEXT) : span.start]
    n = len(own)
    classes = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "o" for c in own]
    share = Counter(classes)
    return [
        generator, n, share["d"], share["d"] / n, share["u"] / n, share["l"] / n, share["o"] / n,
        -sum(k / n * math.log2(k / n) for k in Counter(own).values()), sum(a != b for a, b in zip(classes, classes[1:])) / n,
        all(c in "0123456789abcdefABCDEF" for c in own), len(re.findall("[0-9]+", own)), before.rstrip(" \"'")[-1:] in ("=", ":"),
        bool(_SECRET_WORDS.search(before)), bool(_PHONE_WORDS.search(before)), bool(_OTHER_WORDS.search(before)),
    ]


def _example(rng: random.Random) -> tuple[str, str, bool]:
    """A made-up (words before, value, whether it is private)."""

    def some(alphabet: str, n: int) -> str:
        return "".join(rng.choice(alphabet) for _ in range(n))

    word = lambda: some("etaoinshrdlu", rng.randrange(3, 9))
    digits, hexed, mixed, caps = string.digits, "0123456789abcdef", string.ascii_letters + string.digits, string.ascii_uppercase + "234567"
    named = rng.choice(["password", "api_token", "secret", "api_key", "auth", "pwd", "access_token"]) + rng.choice(["=", ": ", " = \"", ":"])
    plain, sep = rng.choice([word() + " ", word() + ", ", ""]), rng.choice(" .-")
    private = [
        (named, some(hexed, rng.choice([18, 20, 32, 40, 64]))),
        (named, some(mixed, rng.randrange(8, 40))),
        (plain, some(caps, 4) + some(caps, 16)),
        (plain, rng.choice(["ghx_", "sk-", "tok_", "key-"]) + some(mixed, rng.randrange(24, 48))),
        (plain, some(rng.choice([mixed, mixed, string.ascii_letters]), rng.randrange(32, 64))),
        (rng.choice([plain, "call ", "phone: ", "tel. "]), f"({some(digits, 3)}) {some(digits, 3)}{sep}{some(digits, 4)}"),
        (rng.choice([plain, "call ", "mobile "]), f"{some(digits, 3)}{sep}{some(digits, 3)}{sep}{some(digits, 4)}"),
    ]
    other = [
        (rng.choice(["commit ", "sha1: ", "checksum=", "md5 "]), some(hexed, rng.choice([32, 40]))),
        (plain, word() + rng.choice("-_") + word() + rng.choice("-_") + some(digits, rng.randrange(1, 5))),
        (plain, word() + word() + word() + some(digits, 2)),
        (plain, word() + "".join(word().title() for _ in range(rng.randrange(1, 5)))),
        (word() + rng.choice([": ", "=", " = "]), word() + word()),
        (rng.choice([plain, "date: "]), f"20{some('012', 1)}{some(digits, 1)}-0{rng.randrange(1, 10)}-{rng.randrange(10, 29)}"),
        (plain, f"{some(digits, 2)}{sep}{some(digits, 2)}"),
        (rng.choice(["isbn ", "order ", "page "]), f"{some(digits, 3)}-{some(digits, 2)}-{some(digits, 5)}"),
        (plain, " ".join(some("123456789", rng.randrange(2, 5)) for _ in range(rng.choice([2, 4, 5])))),
        (plain, some(digits, rng.randrange(12, 20))),
        (plain, f"{word()}/{word()}/{word()}-{some(digits, 2)}"),
    ]
    kept = rng.random() < 0.5
    return *rng.choice(private if kept else other), kept


class Judge(NamedTuple):
    """The trees and the least probability at which each generator's candidates are kept."""

    trees: boosting.Trees
    threshold: tuple[float, ...]


@functools.cache
def train(examples: int = EXAMPLES, precision: float = PRECISION, seed: int = 7) -> Judge:
    """Fit on half of the made-up examples; set thresholds on the other half."""
    rng, rows, labels = random.Random(seed), [], []
    for _ in range(examples):
        before, value, private = _example(rng)
        for g, span in candidates(text := f"{before}{value} "):
            if span.start <= len(before) + 1 and span.end >= len(text) - 2:
                rows.append(features(text, g, span))
                labels.append(private)
    x, y = np.array(rows, float), np.array(labels, float)
    half = len(y) // 2
    trees = boosting.fit(x[:half], y[:half])
    p, thresholds = trees.probability(x[half:]), []
    for g in range(len(_GENERATORS)):
        own = x[half:, 0] == g
        order = np.argsort(-p[own])
        right = np.cumsum(y[half:][own][order]) / np.arange(1, own.sum() + 1)
        good = np.flatnonzero(right >= precision)
        thresholds.append(max(0.5, float(p[own][order][good[-1]])) if len(good) else 1.1)
    return Judge(trees, tuple(thresholds))


def private_spans(judge: Judge, texts: list[str]) -> list[list[tuple[Span, bool]]]:
    """All spans of each text by start, with whether a fixed format found them.

    A judged span never overlaps a fixed format or a likelier judged span.
    """
    result, rows, places = [], [], []
    for i, text in enumerate(texts):
        result.append([(s, True) for s in fixed_formats(text)])
        for g, span in candidates(text):
            rows.append(features(text, g, span))
            places.append((i, g, span))
    if rows:
        p = judge.trees.probability(np.array(rows, float))
        chosen: dict[int, list[tuple[float, Span]]] = {}
        for (i, g, span), own in zip(places, p.tolist()):
            if own >= judge.threshold[g]:
                chosen.setdefault(i, []).append((-own, span))
        for i, spans in chosen.items():
            taken = bytearray(len(texts[i]))
            for s, _ in result[i]:
                taken[s.start : s.end] = b"\1" * (s.end - s.start)
            for _, s in sorted(spans):
                if not any(taken[s.start : s.end]):
                    taken[s.start : s.end] = b"\1" * (s.end - s.start)
                    result[i].append((s, False))
            result[i].sort(key=lambda x: (x[0].start, FORMATS.index(x[0].kind) if x[1] else 9))
    return result


SPANS = "array<struct<kind:string,start:long,end:long,fixed:boolean>>"


def find_private_spans(documents: DataFrame, judge: Judge | None = None) -> DataFrame:
    """Per row: doc_id and ``spans`` (kind, start, end, fixed) in order of start.

    Offsets are code points, the end exclusive; ``fixed`` marks spans of the checked formats.
    Null and empty texts have no spans.  Only doc_id and text are read; repeated rows are each searched,
    and an empty table gives no rows.
    """
    judge = judge or train()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("fixed", pa.bool_())]))

    def search(batches):
        for batch in wd.slices(batches):
            found = private_spans(judge, [t or "" for t in batch["text"].to_pylist()])
            rows = [[{"kind": s.kind, "start": s.start, "end": s.end, "fixed": fixed} for s, fixed in own] for own in found]
            yield pa.record_batch([batch["doc_id"], pa.array(rows, kind)], ["doc_id", "spans"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, f"doc_id long, spans {SPANS}")


def redact_text(text: str, spans: list[Span]) -> str:
    """The text with each span, or run of overlapping spans, replaced by its first kind, as in ``[EMAIL]``."""
    out, at = [], 0
    for s in spans:
        if s.start >= at:
            out += text[at : s.start], f"[{s.kind.upper()}]"
        at = max(at, s.end)
    return "".join(out) + text[at:]


def redact(documents: DataFrame, judge: Judge | None = None) -> DataFrame:
    """The documents, all columns and rows kept, with private spans replaced in ``text``."""
    judge = judge or train()

    def replace(batches):
        for batch in wd.slices(batches):
            texts = batch["text"].to_pylist()
            found = private_spans(judge, [t or "" for t in texts])
            new = [t and redact_text(t, [s for s, _ in own]) for t, own in zip(texts, found)]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(new, batch.schema.field(at).type))

    return documents.mapInArrow(replace, documents.schema)
