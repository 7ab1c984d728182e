"""Files of token ids: frequent ids in one byte, lengths in separate control bytes.

Ids are replaced by their frequency rank over all documents and stored in as
few whole bytes as the rank needs (1 to 4). The byte counts lie apart from the
data, four two-bit fields to a control byte, so a reader finds every id's
place from a small table instead of testing bits one by one.

A file is a Parquet file with one row per block of neighbouring documents, so
it can live in any store that Spark reaches. Shards follow each other in
ascending document order, and so do the blocks of a shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.tables import stored
from vitrine.llm.tokens import END_ID, encoder

TEXTS_AT_ONCE = 256
BLOCK_IDS = 500_000
# Byte counts of the four ids that a control byte describes, for each of its 256 values.
COUNTS_OF = np.array([[(control >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for control in range(256)],
                     dtype=np.uint8)

BLOCK_SCHEMA = ("shard int, block int, ids long, doc_ids array<long>, doc_lengths array<long>, "
                "control binary, data binary")
BLOCK_TYPES = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()),
               pa.binary(), pa.binary()]


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of some ranks (unsigned, below 2**32)."""
    ranks = ranks.astype("<u4")
    counts = 1 + (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    fields = np.zeros(-(-len(ranks) // 4) * 4, dtype=np.uint8)
    fields[:len(ranks)] = counts - 1
    fields = fields.reshape(-1, 4)
    control = fields[:, 0] | fields[:, 1] << 2 | fields[:, 2] << 4 | fields[:, 3] << 6
    used = np.arange(4, dtype=np.uint8) < counts[:, None]
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack_ranks(control: bytes, data: bytes, size: int) -> np.ndarray:
    """The ``size`` ranks that :func:`pack_ranks` stored."""
    counts = COUNTS_OF[np.frombuffer(control, np.uint8)].reshape(-1)[:size]
    used = np.arange(4, dtype=np.uint8) < counts[:, None]
    out = np.zeros((size, 4), dtype=np.uint8)
    out[used] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_ids and the ids of its whole text with the end id, in two bytes each where all of them fit.

    Every task adds a last row without ids. Its column seen has how often each
    id occurred in the task's texts, so no later step reads the ids to count them.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts, end = encoder(vocabulary).encode, np.uint32(END_ID).tobytes()
        total = np.zeros(1, dtype=np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                texts = [ids + end for ids in encode_texts(part["text"].to_pylist())]
                sizes = np.array([len(ids) // 4 for ids in texts])
                ids = np.frombuffer(b"".join(texts), "<u4")
                found = np.bincount(ids, minlength=len(total))
                found[:len(total)] += total
                total = found
                ids = ids.astype("<u2") if ids.max() < 1 << 16 else ids
                ends = np.concatenate([[0], np.cumsum(sizes)]) * ids.itemsize
                packed = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(sizes), packed.cast(pa.binary()), pa.nulls(len(texts), pa.binary())], ENCODED_NAMES)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([total.tobytes()])], ENCODED_NAMES)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, n_ids long, ids binary, seen binary")


ENCODED_NAMES = ["doc_id", "n_ids", "ids", "seen"]


def count_ids(encoded: DataFrame) -> DataFrame:
    """How often each id occurs over all documents: one row per id of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for counts in batch["seen"]:
                total = np.frombuffer(counts.as_buffer(), np.int64)
                seen = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "seen"])

    return (encoded.select("seen").filter("seen is not null").mapInArrow(count, "id long, seen long")
            .groupBy("id").agg(F.sum("seen").alias("seen")))


def ids_by_frequency(encoded: DataFrame) -> np.ndarray:
    """All ids that occur, most frequent first; at most one entry per vocabulary id."""
    rows = count_ids(encoded).orderBy(F.desc("seen"), "id").select("id").toPandas()
    return rows["id"].to_numpy(dtype=np.uint32)


def write_id_files(encoded: DataFrame, by_rank: np.ndarray, path: str) -> None:
    """Write encoded documents in ascending doc_id order, missing doc_ids first.

    Documents that share a doc_id are stored one after the other, in the order
    of their ids. ``by_rank`` must list every id that occurs.
    """
    rank_of = np.zeros(int(by_rank.max(initial=0)) + 1, dtype=np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank), dtype=np.uint32)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, block, doc_ids, held, size = TaskContext.get().partitionId(), 0, [], [], 0

        def full() -> pa.RecordBatch:
            control, data = pack_ranks(rank_of[np.concatenate(held)])
            row = (shard, block, size, doc_ids, [len(ids) for ids in held], control, data)
            return pa.RecordBatch.from_arrays(
                [pa.array([value], kind) for value, kind in zip(row, BLOCK_TYPES, strict=True)], BLOCK_NAMES)

        for batch in batches:
            for doc_id, size_of, ids in zip(batch["doc_id"].to_pylist(), batch["n_ids"].to_pylist(), batch["ids"], strict=True):
                ids = np.frombuffer(ids.as_buffer(), f"<u{len(ids.as_buffer()) // size_of}")
                doc_ids.append(doc_id)
                held.append(ids)
                size += len(ids)
                if size >= BLOCK_IDS:
                    yield full()
                    block, doc_ids, held, size = block + 1, [], [], 0
        if held:
            yield full()

    (encoded.filter("ids is not null").select("doc_id", "n_ids", "ids")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
     .mapInArrow(write, BLOCK_SCHEMA).write.option("compression", "none").parquet(path))


BLOCK_NAMES = ["shard", "block", "ids", "doc_ids", "doc_lengths", "control", "data"]


def read_id_files(spark: SparkSession, path: str, by_rank: np.ndarray) -> DataFrame:
    """Every document of the files: doc_id, start (ids of all documents before it), ids."""
    blocks = spark.read.parquet(path)
    in_order = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    in_shard = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("ids").alias("ids")).select(
        "shard", F.coalesce(F.sum("ids").over(in_order), F.lit(0)).alias("shard_start"))
    starts = blocks.select("shard", "block", F.coalesce(F.sum("ids").over(in_shard), F.lit(0)).alias("block_start"))
    starts = starts.join(shards, "shard").select(
        "shard", "block", (F.col("shard_start") + F.col("block_start")).alias("first"))
    by_rank = by_rank.astype("<u4")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first, size, doc_ids, lengths, control, data = (
                    batch[name][row].as_py() for name in ("first", "ids", "doc_ids", "doc_lengths", "control", "data"))
                ids = by_rank[unpack_ranks(control, data, size)]
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(first + ends - lengths, pa.int64()),
                     pa.array([ids[end - length:end].tobytes() for end, length in zip(ends, lengths, strict=True)],
                              pa.binary())], ["doc_id", "start", "ids"])

    return blocks.join(starts, ["shard", "block"]).mapInArrow(read, "doc_id long, start long, ids binary")


def digests(documents: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the crc32 of the ids of documents read back from files."""
    return documents.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                            F.crc32("ids").alias("ids_crc32"))


def round_trip(docs: DataFrame, vocabulary: str, path: str) -> DataFrame:
    """Encode all documents, write their id files to ``path`` and read them back."""
    encoded = stored(encode_documents(docs, vocabulary), "ids")
    by_rank = ids_by_frequency(encoded)
    write_id_files(encoded, by_rank, path)
    return read_id_files(docs.sparkSession, path, by_rank)
