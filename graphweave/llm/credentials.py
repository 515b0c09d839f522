"""Secret scanning: known shapes of credentials, and random-looking strings by entropy.

Three patterns find assigned credentials, access keys and long hexadecimal
strings.  Beyond them, a window slides over each long unbroken string that mixes
letters and digits; the Shannon entropy of the window is kept up to date from the
counts of the character that enters and the one that leaves.  Strings whose
windows are more random than their character class allows are reported, unless
an allow-list explains them (checksums, identifiers, documentation samples).
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphweave.sources.tables import read_table

KINDS = ("assign", "access", "hex", "entropy")
#: Characters in the entropy window.
WINDOW = 20
#: Least entropy, in bits a character, of a window that counts as random.
ENTROPY_FLOOR = {"hex": 3.0, "alphanumeric": 3.5, "base64": 3.8}

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
_CLASSES = (("hex", re.compile(r"[0-9a-fA-F]+")), ("alphanumeric", re.compile(r"[A-Za-z0-9]+")))
#: Random-looking strings that are no secrets, by their own form or by what stands before them.
_ALLOWED = re.compile(
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|.*(example|sample|placeholder).*", re.I
)
_ALLOWED_BEFORE = re.compile(r"""(sha-?\d+|md5|checksum|etag|commit|revision|integrity)["']?[\x20:=-]*$""", re.I)

Span = tuple[str, int, int]


def known_spans(text: str) -> list[Span]:
    """Matches of the three patterns as (kind, start, end), by start and then by kind."""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def random_windows(run: str, floor: float) -> Iterator[int]:
    """Starts of the windows of ``run`` whose entropy is at least ``floor``."""
    counts: Counter = Counter()
    weight = 0.0  # sum of count * log2(count); the entropy is log2(WINDOW) - weight / WINDOW

    def change(char: str, by: int) -> float:
        before, after = counts[char], counts[char] + by
        counts[char] = after
        return (after * math.log2(after) if after else 0.0) - (before * math.log2(before) if before else 0.0)

    for i, char in enumerate(run):
        weight += change(char, 1)
        if i >= WINDOW:
            weight += change(run[i - WINDOW], -1)
        if i >= WINDOW - 1 and math.log2(WINDOW) - weight / WINDOW >= floor:
            yield i - WINDOW + 1


def entropy_spans(text: str, known: list[Span]) -> list[Span]:
    """Random-looking stretches that no known span covers and the allow-list does not explain."""
    found: list[Span] = []
    for m in _CANDIDATE.finditer(text):
        run = m[0]
        if run.isalpha() or run.isdigit() or not re.search("[0-9]", run) or not re.search("[A-Za-z]", run):
            continue
        if _ALLOWED.fullmatch(run) or _ALLOWED_BEFORE.search(text[max(0, m.start() - 24) : m.start()]):
            continue
        kind = next((name for name, shape in _CLASSES if shape.fullmatch(run)), "base64")
        merged: list[list[int]] = []
        for at in random_windows(run, ENTROPY_FLOOR[kind]):
            if merged and at <= merged[-1][1]:
                merged[-1][1] = at + WINDOW
            else:
                merged.append([at, at + WINDOW])
        for a, b in merged:
            start, end = a + m.start(), b + m.start()
            if not any(s <= start and end <= e for _, s, e in known):
                found.append(("entropy", start, end))
    return found


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, spans``: the secrets in each text as an array of (kind, start, end).

    Positions count code points; the end is exclusive.  Spans are ordered by
    start, then by kind as in ``KINDS``.  A null or empty text has no
    spans, repeated rows each get their own result, and an empty table gives an empty one.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                known = known_spans(text) if text else []
                every = known + (entropy_spans(text, known) if text else [])
                every.sort(key=lambda s: (s[1], KINDS.index(s[0])))
                rows.append([{"kind": k, "start": a, "end": b} for k, a, b in every])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": rows})

    narrow = docs.select("doc_id", "text")
    kind = dict(narrow.dtypes)["doc_id"]
    return narrow.mapInPandas(scan, f"doc_id {kind}, spans array<struct<kind string, start int, end int>>")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the known ones, and all spans as text."""
    found = find_secrets(read_table(spark, data_dir, "documents"))

    def of(*kinds: str):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def text(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(text(of(*KINDS[:3])), 256).alias("base_sha256"),
        text(F.col("spans")).alias("spans"),
        F.size(of("entropy")).cast("long").alias("n_entropy"),
    )
