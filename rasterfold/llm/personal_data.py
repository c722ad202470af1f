"""Personal data in texts by weak supervision.

Four exact rules find e-mail addresses, IP addresses, payment cards and phone
numbers; what they find always stays. Looser patterns propose more spans. On
every span a set of labelers votes for or against, or abstains: the exact
rule, lists of known beginnings and endings, the words before the span, and
its shape. Spark counts how often each combination of votes occurs over all
documents; expectation-maximisation estimates from the counts how reliable
each labeler is and how likely each combination is personal data; and a
logistic classifier over votes and shape is trained on these likelihoods. It
decides on the proposed spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rasterfold.llm.common import stored

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
#: A match never starts inside a run of digits, so long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_AT = re.compile(r"[(\[]\s?at\s?[)\]]", re.I)

_LOOSE = (
    ("email", "@", re.compile(r"(?<![^\s<(\[,;:\"'])[^\s@<>()\[\],;:\"']{1,64}@[^\W_](?:[\w-]*\.)+[^\W\d_]{2,}")),
    ("email", "at", re.compile(r"\b[\w.+-]{1,64}\s?[(\[]\s?at\s?[)\]]\s?[\w-]{1,64}(?:\s?[(\[]\s?dot\s?[)\]]\s?|\.)[a-z]{2,}\b", re.I)),
    ("ip", ":", re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:])")),
    ("card", "", re.compile(r"(?<![\w.+-])[0-9]{4}(?:[ .-]?[0-9]{4}){2}[ .-]?[0-9]{1,7}(?![\w-])")),
    ("phone", "", re.compile(r"(?<![\w.+-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![\w-])")),
)
#: Words that speak for a kind when they stand before a span, and words that speak against any.
_HINTS = {
    "email": re.compile(r"\b(e-?mail|contact|write|reach|address)\b", re.I),
    "ip": re.compile(r"\b(ip|host|server|address|login|from)\b", re.I),
    "card": re.compile(r"\b(card|visa|mastercard|credit|debit|payment|account)\b", re.I),
    "phone": re.compile(r"\b(phone|tel|call|mobile|fax|cell|whatsapp|contact)\b", re.I),
}
_AGAINST = re.compile(r"(\b(version|order|invoice|isbn|issue|ref|serial|part|id|no|sku)\b\W*|[#$=\"])$", re.I)
_ENDINGS = frozenset("com org net edu gov io info de fr es uk eu us ca au in it nl ch at be pl se no".split())
_ISSUERS = re.compile(r"4|5[1-5]|2[2-7]|3[47]|6011|65")


def luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the exact rules find, leftmost first and without overlap within a kind."""
    out, done = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text[start - 1]):
            start -= 1
        m = _DOMAIN.match(text, at) if start < at else None
        done = m.end() if m else at + 1
        if m:
            out.append((start, 0, m.end()))
        at = text.find("@", done)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            out.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = re.sub(r"\D", "", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            out.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                out.append((m.start(), 3, m.end()))
    return sorted(out)


def votes(text: str, start: int, kind: int, end: int, exact: bool) -> str:
    """A letter per labeler (+ for, - against, 0 abstains) and two for the shape."""
    span, before = text[start:end], text[max(0, start - 30) : start]
    digits = re.sub(r"\D", "", span)
    known = {
        0: lambda: span.rpartition(".")[2].lower() in _ENDINGS,
        1: lambda: not digits.startswith(("0", "127", "255")),
        2: lambda: bool(_ISSUERS.match(digits)) and luhn(digits),
        3: lambda: "555" in digits or span[0] in "+(",
    }[kind]()
    hint = bool(_HINTS[KINDS[kind]].search(before))
    against = bool(_AGAINST.search(before.rstrip(" ")))
    shape = len(set(digits)) > 2 if kind else len(span) >= 6
    return "".join(
        (
            "+" if exact else "-" if kind == 2 else "0",
            "+" if known else "-",
            "+" if hint else "0",
            "-" if against else "0",
            "+" if shape else "-",
            "s" if re.search(r"[ ().-]", span) else "p",
            str(min(9, len(digits) // 2)),
        )
    )


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, exact spans, and all spans with their votes, each as kind:start:end[:votes]."""
    digit = re.compile("[0-9]").search
    for batch in batches:
        exact, voted = [], []
        for value in batch["text"]:
            text = value.as_py() or ""
            spans, more = [], []
            written_out = ("(" in text or "[" in text) and _AT.search(text)
            if "@" in text or written_out or digit(text):
                spans = exact_spans(text)
                taken = bytearray(len(text))  # 1 for each character inside a span
                for a, _, b in spans:
                    taken[a:b] = b"\1" * (b - a)
                more = [f"{KINDS[k]}:{a}:{b}:{votes(text, a, k, b, True)}" for a, k, b in spans]
                for name, sign, pattern in _LOOSE:
                    if written_out if sign == "at" else sign in text:
                        for m in pattern.finditer(text):
                            if taken.find(1, *m.span()) < 0:
                                taken[m.start() : m.end()] = b"\1" * (m.end() - m.start())
                                more.append(f"{name}:{m.start()}:{m.end()}:{votes(text, m.start(), KINDS.index(name), m.end(), False)}")
            exact.append([f"{KINDS[k]}:{a}:{b}" for a, k, b in spans])
            voted.append(more)
        kind = pa.list_(pa.string())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(exact, kind), pa.array(voted, kind)], ["doc_id", "exact", "voted"])


def reliabilities(patterns: list[str], counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Likelihood that a span with each vote pattern is personal data, by expectation-maximisation.

    A labeler has a probability of each vote for personal data and one for
    other spans; votes are independent given which of the two a span is.
    """
    signs = np.array([[("-0+".index(c)) for c in p] for p in patterns])
    likely = 1 / (1 + np.exp(-(signs - 1).sum(axis=1)))
    for _ in range(rounds):
        score = np.zeros((2, len(patterns)))
        for side, share in enumerate((1 - likely, likely)):
            mass = share * counts
            score[side] = np.log(mass.sum() + 1)
            for labeler in signs.T:
                seen = np.bincount(labeler, mass, 3) + 0.5
                score[side] += np.log(seen / seen.sum())[labeler]
        likely = 1 / (1 + np.exp(np.clip(score[0] - score[1], -30, 30)))
    return likely


def trained(counts: dict[tuple[str, str], int], steps: int = 2000) -> set[tuple[str, str]]:
    """The (kind, votes) that the final classifier takes for personal data."""
    accepted = set()
    for kind in KINDS:
        shapes = sorted(v for k, v in counts if k == kind)
        if not shapes:
            continue
        n = np.array([counts[kind, v] for v in shapes], float)
        patterns = sorted({v[:5] for v in shapes})
        by_pattern = np.array([sum(c for v, c in zip(shapes, n, strict=True) if v[:5] == p) for p in patterns])
        likely = dict(zip(patterns, reliabilities(patterns, by_pattern), strict=True))
        target = np.array([likely[v[:5]] for v in shapes])
        names = sorted({(i, c) for v in shapes for i, c in enumerate(v)})
        x = np.array([[v[i] == c for i, c in names] + [True] for v in shapes], float)
        w = np.zeros(x.shape[1])
        for _ in range(steps):
            p = 1 / (1 + np.exp(-x @ w))
            w -= 0.5 * (x.T @ ((p - target) * n) / n.sum() + 1e-4 * w)
        accepted |= {(kind, v) for v, z in zip(shapes, x @ w, strict=True) if z > 0}
    return accepted


def personal_data(docs: DataFrame) -> DataFrame:
    """exact and spans (arrays of kind:start:end, code points, end exclusive) for each row of `docs` (doc_id, text).

    `exact` has what the four exact rules find, `spans` also what the
    classifier adds, both by start, then kind. Null counts as empty; other
    columns are ignored.
    """
    found = stored(docs.select("doc_id", "text").mapInArrow(_found, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, exact array<string>, voted array<string>"))
    parts = F.split("v", ":")
    # Kinds and votes make a few thousand combinations at most.
    counts = found.select(F.explode("voted").alias("v")).groupBy(parts[0].alias("kind"), parts[3].alias("votes")).count().collect()
    accepted = trained({(r["kind"], r["votes"]): r["count"] for r in counts})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for exact, voted in zip(batch["exact"].to_pylist(), batch["voted"].to_pylist(), strict=True):
                cut = [v.split(":") for v in voted[len(exact) :]]
                every = [e.split(":") for e in exact] + [c[:3] for c in cut if (c[0], c[3]) in accepted]
                every.sort(key=lambda s: (int(s[1]), KINDS.index(s[0])))
                spans.append([":".join(s) for s in every])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["exact"], pa.array(spans, pa.list_(pa.string()))], ["doc_id", "exact", "spans"])

    return found.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, exact array<string>, spans array<string>")
