"""Find secrets in texts with a trigram index and regular expressions.

From every rule's pattern a Boolean query over trigrams is derived: strings of
three characters that any match must contain. For each block of texts an
inverted index maps those trigrams to the texts that hold them. A rule runs its
pattern only over the texts that satisfy its query; a rule without mandatory
trigrams runs over all texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from re import _constants as op
from re import _parser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.llm.shared import documents


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``at_least`` characters."""

    kind: str
    pattern: re.Pattern
    group: int = 0
    at_least: int = 1


class Span(NamedTuple):
    start: int
    rank: int
    end: int
    kind: str


# Settings such as password=..., cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII), 2, 6),
    Rule("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    Rule("hex", re.compile(r"[0-9a-f]{24,}")),
)
# A line break, also one written as \n inside a quoted string, with the marks of quoted mail.
BREAK = r"""[\x20\t]*(?:\r?\n|(?:\\+r)?\\+n)[\x20\t>]*"""
# Private keys with all that lies between their first and last line, and signed web tokens. Where the last line is
# missing, a key reaches as far as its lines of base64, or its long runs of base64 if line breaks became spaces.
MORE_RULES = (
    Rule("private_key", re.compile(
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
        r"(?:(?:[^-]|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
        rf"|(?:(?:{BREAK}(?:Proc-Type|DEK-Info):[^\n\\]*)+(?:{BREAK})?)?"
        rf"(?:(?:{BREAK}|[\x20\t]+)[A-Za-z0-9+/]{{40,}}={{0,2}}"
        rf"|{BREAK}[A-Za-z0-9+/]++={{0,2}}(?=[\x20\t]*(?:[\r\n\\\"'<,;]|\Z)))+|)")),
    Rule("signed_token", re.compile(r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")),
)
RULES = BASE_RULES + MORE_RULES
MOST_STRINGS = 64
REDACTED = "[redacted]"


def _strings(node, value) -> list[str] | None:
    """All strings that a piece of a pattern can match, lower-case, or None if they are many or unbounded."""
    if node is op.LITERAL:
        return [chr(value).lower()]
    if node is op.IN and all(kind is op.LITERAL for kind, _ in value):
        return [chr(c).lower() for _, c in value]
    if node is op.SUBPATTERN:
        return _sequence_strings(value[3])
    if node is op.BRANCH:
        parts = [_sequence_strings(x) for x in value[1]]
        return None if None in parts else [s for x in parts for s in x]
    if node is op.MAX_REPEAT and value[1] is not op.MAXREPEAT and value[1] <= 4:
        part = _sequence_strings(value[2])
        return None if part is None else _joined([_power(part, n) for n in range(value[0], value[1] + 1)])
    return None


def _joined(lists: list[list[str]]) -> list[str]:
    return [s for x in lists for s in x]


def _power(part: list[str], n: int) -> list[str]:
    out = [""]
    for _ in range(n):
        out = [a + b for a in out for b in part]
    return out


def _sequence_strings(nodes) -> list[str] | None:
    out = [""]
    for node, value in nodes:
        part = _strings(node, value)
        if part is None or len(out) * len(part) > MOST_STRINGS:
            return None
        out = [a + b for a in out for b in part]
    return out


def trigram_query(pattern: re.Pattern) -> list[list[frozenset[str]]]:
    """What a matching text must contain: for each list, all trigrams of at least one of its sets.

    An empty result means that the pattern has no mandatory trigrams. Case is folded, which only adds candidates.
    """
    query, run = [], [""]

    def close(strings: list[str]) -> None:
        sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
        if frozenset() not in sets:
            query.append(sorted(sets, key=sorted))

    for node, value in _parser.parse(pattern.pattern, pattern.flags):
        part = _strings(node, value)
        if part is not None and len(run) * len(part) <= MOST_STRINGS:
            run = [a + b for a in run for b in part]
        else:
            close(run)
            run = part if part is not None else [""]
    close(run)
    return query


def candidates(texts: list[str], rules: Iterable[Rule]) -> dict[str, np.ndarray]:
    """For each rule the positions of texts that can match it, by intersecting postings of this block of texts."""
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    folded = [t.lower() for t in texts]
    needed = {g for q in queries.values() for sets in q for grams in sets for g in grams}
    postings = {g: np.fromiter((g in t for t in folded), bool, len(folded)) for g in sorted(needed)}
    found = {}
    for kind, query in queries.items():
        hit = np.ones(len(texts), bool)
        for sets in query:
            hit &= np.logical_or.reduce([np.logical_and.reduce([postings[g] for g in grams]) for grams in sets])
        found[kind] = np.flatnonzero(hit)
    return found


def find_secrets(texts: list[str | None], rules: tuple[Rule, ...] = RULES) -> list[list[Span]]:
    """Spans of every text, in code points, by start and then by the order of ``rules``; none for null texts."""
    texts = [t or "" for t in texts]
    spans: list[list[Span]] = [[] for _ in texts]
    hits = candidates(texts, rules)
    for rank, rule in enumerate(rules):
        for i in hits[rule.kind]:
            spans[i] += (Span(m.start(), rank, m.end(), rule.kind) for m in rule.pattern.finditer(texts[i])
                         if m.end(rule.group) - m.start(rule.group) >= rule.at_least)
    return [sorted(s) for s in spans]


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of each row of ``docs``, read from ``doc_id`` and ``text``; other columns are ignored.

    Returns ``doc_id``, the number of spans of each base kind, the SHA-256 of the base spans and all spans as
    ``kind:start:end``. Null and empty texts have none; repeated rows are each scanned.
    """
    base = {r.kind for r in BASE_RULES}

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = find_secrets(batch["text"].tolist())
            own = [[s for s in spans if s.kind in base] for spans in found]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                **{f"n_{r.kind}": [sum(s.kind == r.kind for s in spans) for spans in own] for r in BASE_RULES},
                "base_sha256": [hashlib.sha256(_listed(spans).encode()).hexdigest() for spans in own],
                "spans": [_listed(spans) for spans in found],
            })

    counts = ", ".join(f"n_{r.kind} long" for r in BASE_RULES)
    return docs.select("doc_id", "text").mapInPandas(scan, f"doc_id long, {counts}, base_sha256 string, spans string")


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each run of overlapping or touching spans replaced by a mark."""
    out, at = [], 0
    for s in spans:
        if s.start > at or not out:
            out += [text[at:s.start], REDACTED]
        at = max(at, s.end)
    return "".join(out) + text[at:]


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with all secrets in ``text`` replaced by a mark and ``n_chars``, if there is one, brought in line."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        values = [None if pd.isna(t) else t for t in texts]
        return pd.Series([t if not s else redact(t, s) for t, s in zip(values, find_secrets(values))], dtype=object)

    out = docs.withColumn("text", clean("text"))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def scan_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every text of the documents table for secrets."""
    return scan_secrets(documents(spark, data_dir))
