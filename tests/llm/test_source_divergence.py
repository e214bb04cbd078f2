"""The audit of sources against comparing all sources term by term."""

import random
import re
import string
from collections import Counter, defaultdict

from txnpulse.llm.source_divergence import audit_sources

from .corpus import SCHEMA, odd_documents, prose

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_audit(rows: list[tuple], min_documents: int, top_terms: int) -> set[tuple]:
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        found = [w.translate(LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
    out = set()
    for lang, own in documents.items():
        terms = [t for t, n in own.items() if n >= min_documents]
        shares = lambda count: [1 + 10**9 * (count[t] + 5) // (sum(count[u] for u in terms) + 5 * len(terms)) for t in terms]
        sources = {source: count for (l, source), count in counts.items() if l == lang}
        every, total = {source: shares(count) for source, count in sources.items()}, shares(sum(sources.values(), Counter()))
        for source, p in every.items():
            pairs = [(-sum(abs(a - b) for a, b in zip(p, q)), other.encode()) for other, q in every.items() if other != source]
            raised = [(b - a, t.encode()) for t, a, b in zip(terms, p, total) if sources[source][t] and a > b]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(raised)[:top_terms])):
                out |= {(lang, source, part, item.decode(), -value, n) for n, (value, item) in enumerate(ranked, 1)}
    return out


def test_audit_equals_comparing_term_by_term(spark):
    rng = random.Random(3)
    rows = odd_documents(5, 80)
    rows += [(1000 + n, prose(rng, 80), rng.choice(["en", "de", "é", None]), rng.choice(["a", "b", "ß", "", None, "\"quoted\\"]), 1) for n in range(200)]
    rows += [(2000, "rare words only", "xx", "a", 1), (2001, None, "xx", "b", 1), (2002, "123 !", "en", "no terms", 1)]
    docs = spark.createDataFrame([(*r, "x", 7) for r in rows], SCHEMA + ", term string, count int")
    for min_documents, top_terms in ((6, 10), (1, 1000)):
        found = [tuple(r) for r in audit_sources(docs, min_documents, top_terms).collect()]
        want = plain_audit(rows, min_documents, top_terms)
        assert len(found) == len(want) and set(found) == want
        assert {part for _, _, part, *_ in want} == {"pair", "term"}


def test_no_documents(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
