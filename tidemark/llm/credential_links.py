"""Secrets in text: certain patterns, and weak candidates that only count beside their complementary parts.

An access identifier, a secret and an endpoint together make a usable credential. Strings that look like one of them
are common in clean text, so a weak candidate is reported only if the interval around it meets both other parts.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tidemark.session import attach

#: Certain patterns by kind, with the group and the length that a match must reach.
BASE = [
    ("assign", re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
]
#: Faster forms of patterns whose matches can't be cut short by a failing one.
_SCAN = {"hex": re.compile(r"[0-9a-f]{32,}")}

#: Weak candidates by kind, with the part of a credential each may be.
WEAK = [
    ("user", "identifier", re.compile(r"\b(?:user(?:name)?|login|client_id|account)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9_.@-]{3,}", re.I | re.A)),
    ("key", "secret", re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}={0,2}", re.A)),
    ("endpoint", "endpoint", re.compile(r"\b(?:[a-z][a-z0-9+.-]{1,15}://[^\s\"'<>]{4,}|(?:\d{1,3}\.){3}\d{1,3}(?::\d+)?\b)", re.I | re.A)),
]
PART = {"assign": "secret", "access": "identifier", "hex": "secret", **{kind: part for kind, part, _ in WEAK}}
PARTS = ("identifier", "secret", "endpoint")
ORDER = {kind: i for i, kind in enumerate(PART)}

Span = tuple[int, int, str]


def base_spans(text: str) -> list[Span]:
    """Every certain match as (start, end, kind) in code points."""
    found = []
    for kind, pattern, group, least in BASE:
        if kind == "access" and "AKIA" not in text or kind == "assign" and ":" not in text and "=" not in text:
            continue
        for m in _SCAN.get(kind, pattern).finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), m.end(), kind))
    return found


def linked_spans(text: str, certain: list[Span], reach: int) -> list[Span]:
    """Weak candidates whose scope, ``reach`` code points to either side, meets both complementary parts.

    The complementary parts may be certain matches or weak candidates themselves. A candidate inside a certain match is that match, and so
    is a key that overlaps one. A key inside an address belongs to the address and is no part of its own. An address or a login that holds a certain match stays a part of its own.
    """
    covered = sorted(certain)
    begins, ends = [s for s, _, _ in covered], list(accumulate((e for _, e, _ in covered), max))

    def taken(start: int, end: int, kind: str) -> bool:
        at = bisect_left(begins, end) if kind == "key" else bisect_right(begins, start)
        return at > 0 and (ends[at - 1] > start if kind == "key" else ends[at - 1] >= end)

    # Interval join: per part, starts in order and the furthest end so far.
    weak: list[Span] = []
    starts, reached = {}, {}
    for part in ("endpoint", "identifier", "secret"):
        own = [(m.start(), m.end(), kind) for kind, of, pattern in WEAK if of == part for m in pattern.finditer(text)
               if not taken(*m.span(), kind)]
        if part == "secret":
            # Addresses don't overlap each other, so the last one that starts before a key is the one that may hold it.
            addresses = [span for span in weak if span[2] == "endpoint"]
            own = [key for key in own if not (at := bisect_right(addresses, key[0], key=lambda a: a[0])) or addresses[at - 1][1] < key[1]]
        spans = sorted(own + [c for c in certain if PART[c[2]] == part])
        if not spans:
            return []
        weak += own
        starts[part], reached[part] = [s for s, _, _ in spans], list(accumulate((e for _, e, _ in spans), max))

    def meets(part: str, low: int, high: int) -> bool:
        at = bisect_left(starts[part], high)
        return at > 0 and reached[part][at - 1] > low

    return [(start, end, kind) for start, end, kind in weak
            if all(meets(part, start - reach, end + reach) for part in PARTS if part != PART[kind])]


def written(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, by start, then kind, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in sorted(spans, key=lambda s: (s[0], ORDER[s[2]], s[1])))


def redact(text: str, spans: list[Span], mark: str = "[removed]") -> str:
    """The text with every span replaced; overlapping spans share one mark."""
    out, done = [], 0
    for start, end, _ in sorted(spans):
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join(out) + text[done:]


def find_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """The spans found in every whole text, one row per input row.

    Returns ``doc_id``, the certain matches per kind, ``base_sha256`` over them and ``spans`` with weak linked ones added. A null or
    empty text has none. Repeated rows give repeated results; other columns are ignored.
    """
    attach(docs.sparkSession)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                text = text if isinstance(text, str) else ""
                base = base_spans(text)
                kinds = [kind for _, _, kind in base]
                rows.append((doc_id, *(kinds.count(kind) for kind, *_ in BASE), hashlib.sha256(written(base).encode()).hexdigest(),
                             written(base + linked_spans(text, base, reach))))
            yield pd.DataFrame(rows, columns=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInPandas(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """The documents with every reported span replaced by a mark; all columns, rows and null texts stay."""
    attach(docs.sparkSession)
    has_length = "n_chars" in docs.columns

    def clean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at, text in enumerate(batch["text"]):
                if isinstance(text, str) and (spans := (base := base_spans(text)) + linked_spans(text, base, reach)):
                    text = redact(text, spans)
                    batch.iat[at, batch.columns.get_loc("text")] = text
                    if has_length:
                        batch.iat[at, batch.columns.get_loc("n_chars")] = len(text)
            yield batch

    return docs.mapInPandas(clean, docs.schema)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find secrets in every document."""
    return find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
