"""Quality rules on repetition inside a text, from its suffix array.

The suffixes of each text (as word sequences) are sorted by prefix doubling.
Neighbours in that order share the longest prefixes, so the common-prefix
lengths give every repeated passage; their spans are united, and a text fails
when repeats cover too much of it or when one repeat is too long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.text_arrays import Block, blocks, mix, sums_between, texts_of

SYMBOLS = "#*$%&|<>"
SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "covered_words long, longest_repeat long, spans array<struct<start:long,end:long>>")


def longest_repeats(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each word, the longest run from it that starts elsewhere in the same text too.

    ``hashes`` are the words of several texts, ``bounds`` their first words and
    the total.
    """
    size = len(hashes)
    if not size:
        return np.zeros(0, dtype=np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    end = bounds[1:][text]
    keys = mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    # rank: place of the first suffix with the same first `step` words.
    rank = _ranks(order, keys[order], np.arange(size), size)
    levels, step = [rank], 1
    unsettled = _shared(order, rank)
    while len(unsettled):
        after = unsettled + step
        follow = np.where(after < end[unsettled], rank[np.minimum(after, size - 1)] + 1, 0)
        keys = rank[unsettled] * (size + 1) + follow
        moved = np.argsort(keys, kind="stable")
        # Suffixes that are still equal hold neighbouring places, from their old rank on.
        places = np.flatnonzero(_in(order, unsettled, size))
        order[places] = unsettled[moved]
        rank = rank.copy()
        rank[order[places]] = _first_places(keys[moved], places)
        levels.append(rank)
        step *= 2
        unsettled = _shared(order[places], rank)
    left, right = order[:-1], order[1:]
    common = np.zeros(size - 1, dtype=np.int64)
    for level in reversed(range(len(levels))):
        a, b = left + common, right + common
        fits = (a < end[left]) & (b < end[right])
        same = levels[level][np.minimum(a, size - 1)] == levels[level][np.minimum(b, size - 1)]
        common += (fits & same) * (1 << level)
    common[text[left] != text[right]] = 0
    out = np.zeros(size, dtype=np.int64)
    out[left] = common
    out[right] = np.maximum(out[right], common)
    return out


def _first_places(sorted_keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each sorted key, the place of the first equal one."""
    new = np.ones(len(sorted_keys), dtype=bool)
    new[1:] = sorted_keys[1:] != sorted_keys[:-1]
    return places[np.flatnonzero(new)][np.cumsum(new) - 1]


def _ranks(order: np.ndarray, sorted_keys: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    rank = np.empty(size, dtype=np.int64)
    rank[order] = _first_places(sorted_keys, places)
    return rank


def _shared(suffixes: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Those of some suffixes, in order, whose rank another one has as well."""
    ranks = rank[suffixes]
    same = ranks[1:] == ranks[:-1]
    return suffixes[np.append(same, False) | np.append(False, same)]


def _in(order: np.ndarray, chosen: np.ndarray, size: int) -> np.ndarray:
    marked = np.zeros(size, dtype=bool)
    marked[chosen] = True
    return marked[order]


def covered_by(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` words lie in any of the spans."""
    change = (np.bincount(starts, minlength=size + 1) - np.bincount(starts + lengths, minlength=size + 1))
    return np.cumsum(change[:size]) > 0


def measure_block(block: Block, least_words: int) -> dict[str, np.ndarray]:
    """Repetition figures of the texts of one block."""
    hashes, bounds = block.word_hashes()
    size = len(hashes)
    repeats = longest_repeats(hashes, bounds)
    thrice = np.flatnonzero(repeats >= 3)
    in_window = covered_by(thrice, np.full(len(thrice), 3), size)
    starts = np.flatnonzero(repeats >= least_words)
    covered = covered_by(starts, repeats[starts], size)
    longest = np.zeros(block.rows, dtype=np.int64)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        longest[filled] = np.maximum.reduceat(repeats, bounds[:-1][filled])
    # A span begins where coverage does, and at a text's first word.
    first = np.zeros(size + 1, dtype=bool)
    first[bounds] = True
    before = np.append(False, covered)[:size] & ~first[:size]
    after = np.append(covered[1:], False) & ~first[1:]
    span_starts, span_ends = np.flatnonzero(covered & ~before), np.flatnonzero(covered & ~after) + 1
    text = np.searchsorted(bounds, span_starts, side="right") - 1
    return {"n_words": np.diff(bounds), "n_repeat_words": sums_between(in_window, bounds),
            "covered_words": sums_between(covered, bounds), "longest_repeat": longest,
            "span_bounds": np.searchsorted(text, np.arange(block.rows + 1)),
            "span_starts": span_starts - bounds[text], "span_ends": span_ends - bounds[text]}


def count_characters(text: str) -> tuple[int, int, int]:
    """Characters in words, symbols, and lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return (len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)))


def measure_repetition(docs: DataFrame, least_words: int = 10) -> DataFrame:
    """Length, symbol and repetition figures of every whole text.

    Repeats of at least ``least_words`` words count for covered_words and for
    ``spans``, the united repeated passages as word positions. A missing or
    blank text has zeros and no spans; repeated rows are measured once each.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch["text"])
            for block in blocks(texts):
                found = measure_block(block, least_words)
                rows = slice(block.first, block.first + block.rows)
                counts = np.array([count_characters(text) for text in texts[rows].to_pylist()], dtype=np.int64)
                spans = pa.ListArray.from_arrays(
                    pa.array(found["span_bounds"], pa.int32()),
                    pa.StructArray.from_arrays([pa.array(found["span_starts"]), pa.array(found["span_ends"])],
                                               ["start", "end"]))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][rows], pa.array(found["n_words"]), *map(pa.array, counts.T),
                     pa.array(found["n_repeat_words"]), pa.array(found["covered_words"]),
                     pa.array(found["longest_repeat"]), spans], NAMES)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(measure, SCHEMA)


NAMES = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
         "covered_words", "longest_repeat", "spans"]


def judge_repetition(docs: DataFrame, least_words: int = 10, most_covered: float = 0.3,
                     longest_allowed: int = 100) -> DataFrame:
    """The figures of :func:`measure_repetition` with the verdicts.

    base_failed: fewer than 50 words, or more than half of them in three-word
    runs that occur twice. kept: neither that, nor repeats that cover more than
    ``most_covered`` of the words, nor a repeat of over ``longest_allowed`` words.
    """
    words = F.col("n_words")
    failed = (words < 50) | (100 * F.col("n_repeat_words") > 50 * words)
    repetitive = (F.col("covered_words") > most_covered * words) | (F.col("longest_repeat") > longest_allowed)
    return (measure_repetition(docs, least_words).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & ~repetitive))
