"""Exact duplicates: texts that differ in white space only, found by digest.

A few digests can hold a large share of all rows (boilerplate, empty texts).
Grouping by digest would send each of them to a single task, so the work is
split. A Misra-Gries table of counters finds the digests that may be frequent;
their groups are then counted exactly, and the resulting winners, at most
``COUNTERS`` small rows, are broadcast to settle those documents where they
lie. Every other digest is rare by construction and takes an ordinary shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import stored

BLANK_CHARACTERS = " \t\n\x0b\x0c\r"

# Digests that may be settled by broadcast: a row of about 150 bytes each.
FREQUENT = 1_000
# Counters of the frequent-items table. A digest that holds more than about
# 3.5 / COUNTERS of all rows cannot escape it.
COUNTERS = 16_384


def without_blanks(text):
    """The text without space, tab, line feed, vertical tab, form feed and carriage return."""
    return reduce(lambda kept, blank: F.replace(kept, F.lit(blank), F.lit("")), BLANK_CHARACTERS,
                  F.coalesce(text, F.lit("")))


def frequent_winners(rows: DataFrame) -> DataFrame:
    """digest, group_size and winner of the digests that many rows share.

    The counters only propose digests; sizes and winners come from all rows.
    The result is stored, because counters merged in another order may propose
    other digests and each row must be settled exactly once.
    """
    proposed = rows.agg(F.expr(f"approx_top_k(digest, {FREQUENT}, {COUNTERS})").alias("top")).select(
        F.explode("top.item").alias("digest"))
    return stored(winners(rows.join(F.broadcast(proposed), "digest")).filter("group_size > 1"), "frequent")


def winners(rows: DataFrame) -> DataFrame:
    """digest, group_size and the row that stays: the longest text, then the least doc_id."""
    order = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row")
    return rows.groupBy("digest").agg(F.count("*").alias("group_size"), F.min(order).alias("winner"))


def exact_duplicates(docs: DataFrame, row: str | None = None) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): which row of equal texts stays.

    Texts are equal when nothing but white space differs. The text with the
    most characters stays, then the least doc_id; a missing doc_id comes last.
    Returns doc_id, keep_id, group_size, kept and text_sha256 (of the text
    without white space). A missing text counts as an empty one, and all empty
    texts are equal. Repeated rows are copies of each other: one of them is
    kept, also when they share or lack a doc_id. Other columns are ignored; an
    empty table gives an empty result. A text of any length is handled whole,
    within one row's memory. ``row`` names a column that numbers the rows and
    is to be returned as well.
    """
    number = F.col(row) if row else F.monotonically_increasing_id()
    rows = stored(docs.select("doc_id", number.alias("row"), F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
                              F.sha2(without_blanks(F.col("text")), 256).alias("digest")), "digests")
    frequent = frequent_winners(rows)
    rare = rows.join(F.broadcast(frequent.select("digest")), "digest", "left_anti")
    settled = rows.join(F.broadcast(frequent), "digest").unionByName(rare.join(winners(rare), "digest"))
    return settled.select("doc_id", F.col("winner.doc_id").alias("keep_id"), "group_size",
                          (F.col("winner.row") == F.col("row")).alias("kept"), F.col("digest").alias("text_sha256"),
                          *([F.col("row").alias(row)] if row else []))


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; see :func:`exact_duplicates`."""
    documents = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row_id")), "documents")
    kept = exact_duplicates(documents.select("doc.doc_id", "doc.text", "row_id"), "row_id").filter("kept")
    return documents.join(kept.select("row_id"), "row_id", "left_semi").select("doc.*")
