"""Packing documents into training sequences without mixing documents.

Each document's ids (with the end id) are cut into pieces whose lengths are
powers of two: full sequences first, then the binary digits of what remains.
Every piece is a sequence of its own, and sequences of equal length share a
bucket, so batches need no padding and attention never crosses documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.tables import stored
from vitrine.llm.tokens import encoder, with_end

PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "task int, place long, ids binary")
TEXTS_AT_ONCE = 256


def piece_lengths(total: int, longest: int) -> list[int]:
    """Full sequences, then the powers of two that add up to the rest, longest first."""
    full, rest = divmod(total, longest)
    return [longest] * full + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def cut_into_pieces(docs: DataFrame, vocabulary: str, longest: int = 1024,
                    with_ids: bool = True) -> DataFrame:
    """One row per piece of every document.

    ``longest`` must be a power of two. A missing or empty text has the end id
    as its only piece; repeated rows are cut once each. ``task`` and ``place``
    number the pieces of one length within the task that made them. ``ids``
    holds little-endian unsigned 32-bit ids, or null if ``with_ids`` is off.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, places = TaskContext.get().partitionId(), {}
        encode = encoder(vocabulary).encode
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                rows = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encode(part["text"].to_pylist()), strict=True):
                    ids = with_end(ids)
                    start = 0
                    for length in piece_lengths(len(ids), longest):
                        piece = ids[start:start + length].tobytes()
                        place = places[length] = places.get(length, -1) + 1
                        rows.append((doc_id, start, length, zlib.crc32(piece), len(ids), task, place,
                                     piece if with_ids else None))
                        start += length
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), PIECE_TYPES, strict=True)],
                    names=PIECE_NAMES)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECE_SCHEMA)


PIECE_NAMES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "place", "ids"]
PIECE_TYPES = [pa.int64()] * 5 + [pa.int32(), pa.int64(), pa.binary()]


def pack_documents(docs: DataFrame, vocabulary: str, longest: int = 1024,
                   with_ids: bool = True) -> DataFrame:
    """Sequences of one piece each, numbered bucket by bucket, longest first.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset
    (always 0) and ids. Sequence ids run from 0 without gaps, and those of one
    length are neighbours. The pieces are written to the shared folder first:
    numbering needs to know how many pieces of each length every task made.
    """
    pieces = stored(cut_into_pieces(docs, vocabulary, longest, with_ids), "pieces")
    made = pieces.groupBy("length", "task").agg(F.count("*").alias("made"))
    in_order = Window.orderBy(F.desc("length"), "task").rowsBetween(Window.unboundedPreceding, -1)
    before = made.select("length", "task", F.coalesce(F.sum("made").over(in_order), F.lit(0)).alias("before"))
    return (pieces.join(before, ["length", "task"])
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                    (F.col("before") + F.col("place")).alias("sequence_id"),
                    F.lit(0).cast("long").alias("offset"), "ids"))
