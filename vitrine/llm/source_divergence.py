"""How far the sources of a language differ in the words they use.

Each (lang, source) group is a sparse row of term probabilities. Comparing all
groups means multiplying that matrix with its transpose, done here row by row
(Gustavson's order): a group walks through its own terms, looks each one up in
the term-major index and adds to one dense accumulator with a place per peer.
Pairs of postings never become rows of a table. Terms that a group lacks have
a small probability as well, its baseline; the accumulators start from two
missing terms everywhere and are corrected where one or both are present.

The index is cut into blocks of whole terms, so that a very large source is
spread over all blocks and a task's memory does not depend on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.tables import stored
from vitrine.llm.text_arrays import blocks

SCALE = 1_000_000_000
SMOOTHING = 5
MIN_DOCUMENTS = 30
TOP_TERMS = 50
BLOCK_POSTINGS = 100_000
TEXT_BLOCK_BYTES = 8_000_000

# Everything in ASCII but letters separates terms.
NO_LETTER = np.ones(256, dtype=bool)
NO_LETTER[65:91] = NO_LETTER[97:123] = NO_LETTER[128:] = False

COUNT_FIELDS = ["lang", "source", "term", "count", "documents"]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = pd.DataFrame({name: batch[name].to_numpy(zero_copy_only=False) for name in ("lang", "source")})
        group, groups = pd.factorize(pd.MultiIndex.from_frame(labels))
        # One row without a term makes known every group, also one without terms.
        yield _counted(groups, np.arange(len(groups)), pa.nulls(len(groups), pa.string()), 0, 0)
        for block in blocks(batch["text"], TEXT_BLOCK_BYTES):
            block = block.lowered()
            starts, ends, bounds = block.words(NO_LETTER)
            if not len(starts):
                continue
            offsets = np.concatenate([[0], np.cumsum(ends - starts)])
            letters = np.ascontiguousarray(block.data[~NO_LETTER[block.data]])
            terms = pa.LargeStringArray.from_buffers(
                len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)).dictionary_encode()
            width = len(terms.dictionary)
            text = np.repeat(np.arange(block.rows), np.diff(bounds))
            in_text, count = np.unique(text * width + terms.indices.to_numpy(), return_counts=True)
            in_group, place = np.unique(group[block.first + in_text // width] * width + in_text % width, return_inverse=True)
            yield _counted(groups, in_group // width, terms.dictionary.take(pa.array(in_group % width)).cast(pa.string()),
                           np.bincount(place, weights=count).astype(np.int64), np.bincount(place))


def _counted(groups: pd.MultiIndex, group: np.ndarray, term: pa.Array, count, documents) -> pa.RecordBatch:
    lang, source = (pa.array(groups.get_level_values(level).to_numpy(dtype=object)[group], pa.string()) for level in (0, 1))
    full = [pa.array(np.broadcast_to(values, len(group)), pa.int64()) for values in (count, documents)]
    return pa.RecordBatch.from_arrays([lang, source, term, *full], COUNT_FIELDS)


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of every term in every (lang, source) group.

    A group also has one row without a term.
    """
    filled = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")))
    return (filled.mapInArrow(_count_terms, "lang string, source string, term string, count long, documents long")
            .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")))


def probability(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, rounded down, plus one; exact for any count."""
    scaled = (count + SMOOTHING).cast("decimal(28,0)") * F.lit(SCALE).cast("decimal(10,0)")
    divisor = (total + SMOOTHING * terms).cast("decimal(28,0)")
    return 1 + F.call_function("div", scaled, divisor)


def _compare_groups(key: tuple, postings: pa.Table) -> pa.Table:
    """Summed differences between all groups of a language over the terms of one block."""
    without_term = postings["term"].is_null()
    peers = postings.filter(without_term).sort_by("source")
    sources, absent = peers["source"].combine_chunks(), peers["p"].to_numpy()
    postings = postings.filter(pc.invert(without_term))
    group, p = pc.index_in(postings["source"], sources).to_numpy().astype(np.int64), postings["p"].to_numpy()
    coded = postings["term"].combine_chunks().dictionary_encode()
    term, terms = coded.indices.to_numpy().astype(np.int64), len(coded.dictionary)

    # The index by term: postings of term t lie from first[t] to first[t + 1].
    order = np.argsort(term, kind="stable")
    index_group, index_p = group[order], p[order]
    first = np.concatenate([[0], np.cumsum(np.bincount(term, minlength=terms))])
    # The matrix by row, each row in ascending order of p, with running sums.
    order = np.lexsort((p, group))
    row_term, row_p = term[order], p[order]
    rows = np.concatenate([[0], np.cumsum(np.bincount(group, minlength=len(sources)))])
    running = np.concatenate([[0], np.cumsum(row_p)])
    keys = group[order] * (2 * SCALE) + row_p

    def distance_to(value, begin, end, split):
        """Sum of |p - value| over sorted postings begin..end, of which those from split on are larger."""
        return (value * (2 * split - begin - end) + running[begin] + running[end] - 2 * running[split])

    out = []
    for i in range(len(sources)):
        begin, end = rows[i], rows[i + 1]
        both_absent = np.abs(absent - absent[i])
        total = both_absent * (terms - (end - begin) - np.diff(rows))
        total += distance_to(absent, begin, end, begin + np.searchsorted(row_p[begin:end], absent))
        total += distance_to(absent[i], rows[:-1], rows[1:],
                             np.searchsorted(keys, np.arange(len(sources)) * (2 * SCALE) + absent[i]))
        # Scatter the row's terms through the index, where both groups have a posting.
        start, length = first[row_term[begin:end]], np.diff(first)[row_term[begin:end]]
        at = np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())
        mine, peer, theirs = np.repeat(row_p[begin:end], length), index_group[at], index_p[at]
        change = (np.abs(mine - theirs) - np.abs(mine - absent[peer]) - np.abs(absent[i] - theirs) + both_absent[peer])
        # Sums stay far below 2 ** 53, so doubles hold them exactly.
        total += np.bincount(peer, weights=change, minlength=len(sources)).astype(np.int64)
        others = np.flatnonzero(np.arange(len(sources)) != i)
        out.append(pa.table({"lang": pa.array([key[0].as_py()] * len(others), pa.string()), "source": sources.take(pa.array([i] * len(others), pa.int64())),
                             "item": sources.take(pa.array(others)), "value": total[others]}))
    return pa.concat_tables(out)


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language of ``docs`` (text, lang, source) by their terms.

    A term is a run of letters (A-Z lower-cased) or non-ASCII characters; a
    language keeps those in at least ``min_documents`` of its documents. The
    result has, per (lang, source), part ``pair``: every other source of the
    language with the summed difference of term probabilities, and part
    ``term``: the ``top_terms`` terms that the source uses more than its
    language does. value is in billionths; rank goes by value descending, then
    item.

    Missing texts, languages and sources count as empty strings; groups
    without kept terms are compared too, with differences of 0 where the
    language keeps none. A repeated row counts each time. Other columns are
    ignored, an empty table gives an empty result, and a text of any length is
    counted whole in about 20 times its size of memory.
    """
    counts = stored(term_counts(docs), "terms")
    same_term = Window.partitionBy("lang", "term")
    kept = stored(counts.filter("term is not null")
                  .withColumn("in_documents", F.sum("documents").over(same_term))
                  .withColumn("lang_count", F.sum("count").over(same_term))
                  .filter(F.col("in_documents") >= min_documents)
                  .select("lang", "source", "term", "count", "lang_count"), "kept-terms")
    langs = kept.groupBy("lang").agg(F.countDistinct("term").alias("terms"), F.sum("count").alias("lang_total"),
                                     F.count("*").alias("postings"))
    # A block has at least as many postings as its language has pairs of groups.
    block_size = F.greatest(F.lit(BLOCK_POSTINGS), F.col("sources") * F.col("sources"))
    groups = (counts.filter("term is null").select("lang", "source")
              .join(kept.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
              .join(langs, "lang", "left").fillna(0, ["total", "terms", "postings"])
              .withColumn("sources", F.count("*").over(Window.partitionBy("lang")))
              .withColumn("blocks", F.greatest(F.ceil(F.col("postings") / block_size), F.lit(1))))

    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", probability(F.col("count"), F.col("total"), F.col("terms")).alias("p"),
        probability(F.col("lang_count"), F.col("lang_total"), F.col("terms")).alias("q"),
        F.pmod(F.xxhash64("term"), "blocks").alias("block"))
    by_term = shares.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                            (F.col("p") - F.col("q")).alias("value"))

    # Every block also gets one row without a term from each group of its language: the baseline.
    some_terms = F.when(F.col("terms") > 0, F.col("terms"))
    everywhere = groups.select(
        "lang", "source", F.lit(None).cast("string").alias("term"),
        F.coalesce(probability(F.lit(0), F.col("total"), some_terms), F.lit(0)).alias("p"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))

    by_source = (shares.drop("q").unionByName(everywhere).groupBy("lang", "block")
                 .applyInArrow(_compare_groups, "lang string, source string, item string, value long")
                 .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
                 .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))

    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(best)) for part in (by_source, by_term)]
    return ranked[0].unionByName(ranked[1].filter(F.col("rank") <= top_terms))
