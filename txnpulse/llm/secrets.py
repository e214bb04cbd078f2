"""Secrets in texts, found through a trigram index.

Each rule's pattern yields a Boolean query over trigrams that any match must
hold.  Every task indexes the trigrams of its own texts, answers the queries
from the postings, and runs a pattern only over the texts that answer it.  A
pattern without mandatory trigrams is run over all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnpulse.llm.words import text_slices

MOST_SPELLINGS = 64
"""Alternative spellings followed through a pattern before their trigrams are settled."""


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and how long a group of the match must be.

    Matches are sought from left to right without overlap, and those that are
    too short are then dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    any_case: bool = False
    query: list[list[frozenset[str]]] = field(init=False, compare=False)

    def __post_init__(self):
        object.__setattr__(self, "query", trigram_query(self.pattern))

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Trigrams (in lower case) that every match of a pattern holds.

    The query is a list of clauses, all of which must hold; a clause is a list
    of trigram sets, of which one must be present in full.  An empty list means
    that the pattern has no mandatory trigrams.
    """
    clauses: list[list[frozenset[str]]] = []

    def settle(spellings: set[str]) -> None:
        sets = {frozenset(s[i:i + 3].lower() for i in range(len(s) - 2)) for s in spellings}
        if frozenset() not in sets:
            clauses.append(sorted(sets, key=sorted))

    def spelled(items) -> set[str] | None:
        """All strings that a part of the pattern matches, if they are few."""
        found = {""}
        for name, value in items:
            name = str(name)
            if name == "LITERAL":
                options = {chr(value)}
            elif name == "IN" and all(str(kind) == "LITERAL" for kind, _ in value):
                options = {chr(code) for _, code in value}
            elif name == "SUBPATTERN":
                options = spelled(value[3])
            elif name == "BRANCH":
                parts = [spelled(part) for part in value[1]]
                options = None if None in parts else set().union(*parts)
            elif name == "MAX_REPEAT" and value[1] <= 4:
                once = spelled(value[2])
                options = once and {"".join(p) for n in range(value[0], value[1] + 1) for p in product(once, repeat=n)}
            else:
                options = None
            if options is None or len(found) * len(options) > MOST_SPELLINGS:
                return None
            found = {a + b for a in found for b in options}
        return found

    current = {""}
    for item in re._parser.parse(pattern):
        options = spelled([item])
        if options is None or len(current) * len(options) > MOST_SPELLINGS:
            settle(current)
            current = options or {""}
        else:
            current = {a + b for a in current for b in options}
    settle(current)
    return clauses


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=8, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]+", least=32),
)

# A match of an open-ended run starts only where the run does, so long runs are read once.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN (?:RSA |EC |DSA |OPENSSH |PGP )?PRIVATE KEY(?: BLOCK)?-----"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", least=40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", least=15),
    Rule("url_login", r"(?<![a-z])[a-z]+://[^\s:/@]+:[^\s:/@]+@", least=10),
)


class TrigramIndex:
    """Postings of chosen trigrams over some texts, read without regard to ASCII case."""

    def __init__(self, trigrams: set[str]):
        self.number = {t: n for n, t in enumerate(sorted(t for t in trigrams if t.isascii()), 1)}
        self.lower = np.arange(256, dtype=np.uint32)
        self.lower[65:91] += 32
        self.numbers = np.zeros(1 << 21, dtype=np.uint16)
        for trigram, n in self.number.items():
            a, b, c = trigram.encode()
            self.numbers[a << 14 | b << 7 | c] = n

    def postings(self, data: np.ndarray, offsets: np.ndarray) -> dict[str, set[int]]:
        """For each trigram, the texts that hold it."""
        codes = self.lower[data]
        wide = codes > 127
        codes[wide] = 0
        at = self.numbers[codes[:-2] << 14 | codes[1:-1] << 7 | codes[2:]] if len(data) > 2 else np.zeros(0, np.uint16)
        found = np.flatnonzero(at)
        text = np.searchsorted(offsets, found, side="right") - 1
        inside = found + 3 <= offsets[text + 1]
        pairs = np.unique(at[found[inside]].astype(np.int64) << 40 | text[inside])
        bounds = np.searchsorted(pairs >> 40, np.arange(len(self.number) + 2))
        texts = pairs & ((1 << 40) - 1)
        return {t: set(texts[bounds[n]:bounds[n + 1]].tolist()) for t, n in self.number.items()}


def candidates(query: list[list[frozenset[str]]], postings: dict[str, set[int]], n_texts: int) -> list[int]:
    """Texts that answer a trigram query."""
    left = set(range(n_texts))
    for clause in query:
        left &= set().union(*(set.intersection(*(postings.get(t, left) for t in trigrams)) for trigrams in clause))
    return sorted(left)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Add ``secrets``: kind, start and end (exclusive, in code points) of all secrets in ``text``.

    They are ordered by start, then by the rules' order.  Null and empty texts
    have none; repeated rows are each searched; a column of docs named
    ``secrets`` is replaced.
    """
    own = docs.drop("secrets")
    kept = own.columns
    schema = T.StructType([*own.schema.fields, *T.StructType.fromDDL("secrets array<struct<kind: string, start: long, end: long>>")])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TrigramIndex({t for rule in rules for clause in rule.query for trigrams in clause for t in trigrams})
        patterns = [rule.compiled() for rule in rules]
        for batch in batches:
            found: list[list[tuple]] = []
            column = batch.column("text")
            for first, stop, data, offsets in text_slices(column):
                texts = column[first:stop].fill_null("").to_pylist()
                spans: list[list[tuple]] = [[] for _ in texts]
                postings = index.postings(data, offsets)
                for order, (rule, pattern) in enumerate(zip(rules, patterns)):
                    for row in candidates(rule.query, postings, len(texts)):
                        for match in pattern.finditer(texts[row]):
                            if match.end(rule.group) - match.start(rule.group) >= rule.least:
                                spans[row].append((match.start(), order, match.end()))
                found += spans
            secrets = [[{"kind": rules[order].kind, "start": start, "end": end} for start, order, end in sorted(spans)] for spans in found]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(secrets, kind)], names=schema.names)

    return own.mapInArrow(search, schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many secrets of each base kind it holds and where all secrets stand."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def only(kinds):
        return F.filter("secrets", lambda s: s["kind"].isin(kinds))

    base = [rule.kind for rule in BASE_RULES]
    counts = [F.size(only([kind])).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(listed(only(base)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
