"""Secrets in texts: known forms, and strings of high entropy.

Known forms are assignments to password-like names, access keys and long
hexadecimal strings. Beyond these, a window slides over every long unbroken
string; the Shannon entropy of the characters in it is kept up to date by
counting one character in and one out. Windows that look random are joined into
spans, unless the string has a harmless form such as a UUID or a path of words.
"""

from __future__ import annotations

import hashlib
import re
from math import log2

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.llm.texts import describe_texts
from shelfwatch.sources.tables import table_path

NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Per class of characters: its strings, the window's length, and the entropy in bits from which a window looks random.
CLASSES = {
    "entropy_hex": (re.compile(r"(?<![0-9A-Za-z])[0-9A-Fa-f]{24,}(?![0-9A-Za-z])"), 24, 3.0),
    "entropy_base64": (re.compile(r"[A-Za-z0-9+/_-]{20,}"), 20, 3.9),
}
HARMLESS = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|[\d/_+-]+|[/_+-]*([a-z]+|\d{1,4})([/_+-]+([a-z]+|\d{1,4}))*[/_+-]*", re.I)
KINDS = ("assign", "access", "hex", *CLASSES)
BITS = [0.0] + [n * log2(n) for n in range(1, 65)]


def random_stretches(string: str, window: int, least: float) -> list[tuple[int, int]]:
    """[start, end) of the joined windows of ``string`` whose entropy is at least ``least`` bits a character."""
    counts: dict[str, int] = {}
    spread, limit, found = 0.0, window * (log2(window) - least), []
    for at, new in enumerate(string):
        n = counts.get(new, 0)
        counts[new] = n + 1
        spread += BITS[n + 1] - BITS[n]
        if at >= window:
            old = string[at - window]
            counts[old] -= 1
            spread += BITS[counts[old]] - BITS[counts[old] + 1]
        if at >= window - 1 and spread <= limit + 1e-9:
            start = at - window + 1
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], at + 1)
            else:
                found.append((start, at + 1))
    return found


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all secrets in ``text``, by start, then kind as in ``KINDS``.

    An assignment's span holds name and value. Entropy spans are added only where no known form lies.
    """
    lowered = text.lower()
    spans = []
    if any(name in lowered for name in NAMES):
        spans += [(*m.span(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    known = list(spans)
    for kind, (strings, window, least) in CLASSES.items():
        for m in strings.finditer(text):
            if not HARMLESS.fullmatch(m[0]):
                for start, end in random_stretches(m[0], window, least):
                    start, end = start + m.start(), end + m.start()
                    if not any(start < other_end and other < end for other, other_end, _ in known):
                        spans.append((start, end, kind))
        known = list(spans)
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _report(text: str) -> tuple:
    spans = find_secrets(text)
    base = [s for s in spans if s[2] not in CLASSES]
    counts = [sum(kind == k for _, _, k in base) for kind in KINDS[:3]]
    return *counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, any other columns): the number of secrets of each known form, and all spans.

    Spans are ``kind:start:end`` in code points, comma-joined; ``base_sha256`` is the digest of those of known
    form. A null or empty text has none.
    """
    return describe_texts(docs.select("doc_id", "text"),
                          "n_assign long, n_access long, n_hex long, base_sha256 string, spans string", _report)


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    return scan_secrets(spark.read.parquet(table_path(tables_dir, "documents")))
