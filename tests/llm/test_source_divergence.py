"""The source audit against a dense comparison of all groups."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from vitrine.llm import source_divergence
from vitrine.llm.source_divergence import audit_sources

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def expected(rows, min_documents, top_terms):
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = []
    for lang in {lang for lang, _ in counts}:
        kept = [term for term, n in documents[lang].items() if n >= min_documents]

        def shares(count):
            total = sum(count[term] for term in kept)
            return [1 + 10 ** 9 * (count[term] + 5) // (total + 5 * len(kept)) for term in kept]

        groups = {source: counts[one, source] for one, source in counts if one == lang}
        of_lang = shares(sum(groups.values(), Counter()))
        of_source = {source: shares(count) for source, count in groups.items()}
        for source, p in of_source.items():
            pairs = [(-sum(abs(a - b) for a, b in zip(p, q)), other.encode())
                     for other, q in of_source.items() if other != source]
            terms = [(q - a, term.encode()) for a, q, term in zip(p, of_lang, kept)
                     if groups[source][term] and a > q]
            for part, found, limit in (("pair", pairs, None), ("term", terms, top_terms)):
                out += [(lang, source, part, item.decode(), -value, rank)
                        for rank, (value, item) in enumerate(sorted(found)[:limit], 1)]
    return sorted(out)


def made_up_rows():
    """Random texts with rare and common words, accents, digits and missing values."""
    pick = random.Random(5)
    words = ["Apfel", "apfel", "É", "é", "x1y", "日本", "don't"] + [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)]
    rows = [(" ".join(pick.choices(words, weights=[1 / (1 + i) for i in range(len(words))], k=pick.randrange(40))),
             pick.choice(["de", "en", None]), pick.choice(["a", "b", "c", None])) for _ in range(300)]
    return rows + [(None, "de", "silent"), ("", "en", "silent"), ("alone", "xx", "only"), ("1 2", "yy", "p"), ("", "yy", "q"),
                   ("apfel " * 50_000, "de", "long")]


def test_equals_dense_comparison(spark, monkeypatch):
    # Small blocks, so that a language is spread over many of them.
    monkeypatch.setattr(source_divergence, "BLOCK_POSTINGS", 20)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, 0) for row in rows], "text string, lang string, source string, count int")
    got = audit_sources(docs, min_documents=3, top_terms=10)
    assert sorted(map(tuple, got.collect())) == expected(rows, 3, 10)


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
