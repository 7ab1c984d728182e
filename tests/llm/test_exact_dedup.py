"""Exact deduplication against a plain grouping of the same rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from vitrine.llm.exact_dedup import exact_duplicates, without_exact_duplicates

BLANKS = str.maketrans("", "", " \t\n\x0b\x0c\r")


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        bare = (text or "").translate(BLANKS)
        groups[hashlib.sha256(bare.encode()).hexdigest()].append((-len(text or ""), doc_id))
    return {(doc_id, min(members)[1], len(members), doc_id == min(members)[1], digest)
            for digest, members in groups.items() for _, doc_id in members}


def test_copies_among_odd_texts(spark):
    # Made-up texts: one hot text, some pairs, other kinds of white space, missing and long ones.
    texts = (["same line"] * 400 + ["same\tline "] * 30 + [None, "", " \n"] + ["a b", "ab", "a b", "A b"]
             + ["é" * 100_000, "é " * 100_000] + [f"text {i // 2}" for i in range(300)])
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    assert {tuple(row) for row in exact_duplicates(docs).collect()} == expected(rows)


def test_one_of_each_group_stays_without_unique_ids(spark):
    rows = [(1, "x y", "a"), (1, "x y", "a"), (None, "xy", "b"), (None, "z", "c"), (None, "z", "c"), (2, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    kept = without_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[3], rows[5]], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_duplicates(docs).count() == 0
    assert without_exact_duplicates(docs).count() == 0
