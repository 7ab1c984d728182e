"""Centroid clustering of vectors, with zone maps to skip far centroids.

Vectors are sorted along a Hilbert curve, so that neighbours in the order are
close in space, and stored in blocks. A block knows the box that holds its
vectors. A centroid that is further from every point of that box than another
one is from any of them cannot be the nearest to a vector in it, so only the
remaining candidates are compared with the vectors. All arithmetic is on
integers and exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import stored

DIMENSIONS = 64
CLUSTERS = 8
ROUNDS = 10
STEPS_PER_UNIT = 1024
BLOCK_VECTORS = 256
CURVE_BITS = 2
# Squared distances of larger components would not fit 64 bits.
LARGEST_COMPONENT = 1 << 27


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along a Hilbert curve, one row of bytes for each row of grid cells.

    ``cells`` has a column per dimension, with values below ``2 ** bits``.
    Working from the coarsest bit, each dimension turns or mirrors the finer
    bits so that neighbouring cells stay neighbours; a Gray code over all
    dimensions then gives the place.
    """
    axes = np.ascontiguousarray(cells.T)
    first = axes[0]
    for bit in range(bits - 1, 0, -1):
        finer = (1 << bit) - 1
        for axis in axes:
            upper = (axis >> bit) & 1 == 1
            swapped = np.where(upper, 0, (first ^ axis) & finer)
            first ^= np.where(upper, finer, swapped)
            if axis is not first:
                axis ^= swapped
    np.bitwise_xor.accumulate(axes, axis=0, out=axes)
    turned = np.zeros_like(first)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    axes ^= turned
    levels = [(axes >> bit) & 1 for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(levels).T.astype(bool), axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lists(matrix: np.ndarray) -> pa.Array:
    width = matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(np.arange(len(matrix) + 1) * width, pa.int32()), pa.array(matrix.ravel()))


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """vec_id and integer components of the vectors that are complete and finite."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (vectors.filter((F.size("embedding") == dimensions) & finite)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS_PER_UNIT)).alias("vector")))


def zone_blocks(vectors: DataFrame) -> DataFrame:
    """Blocks of ``BLOCK_VECTORS`` neighbouring vectors with their boxes and sums, stored.

    The curve's grid has its lines at each dimension's mean and one deviation
    to either side, so that it is as fine as the data allow.
    """
    ids = vectors.schema["vec_id"].dataType.simpleString()
    spread = vectors.select(F.posexplode("vector")).groupBy("pos").agg(F.avg("col"), F.stddev_pop("col")).orderBy("pos").collect()
    mean, deviation = np.array([row[1:] for row in spread], dtype=float).reshape(-1, 2).T

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vector = _matrix(batch["vector"])
            if len(vector) and np.abs(vector).max() > LARGEST_COMPONENT:
                raise ValueError(f"vector components beyond {LARGEST_COMPONENT // STEPS_PER_UNIT} are not supported")
            cells = sum((vector >= mean + lines * deviation).astype(np.int64) for lines in (-1, 0, 1))
            keys = hilbert_keys(cells, CURVE_BITS) if len(vector) else np.zeros((0, 1), np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], pa.array([key.tobytes() for key in keys], pa.binary())],
                ["vec_id", "vector", "place"])

    def blocked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.slice(first, BLOCK_VECTORS)
                vector = _matrix(part["vector"])
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(vector)], pa.int32()), part["vec_id"]),
                     pa.array([vector.astype("<i4").tobytes()], pa.binary()),
                     *(_lists(row[None].astype(np.int64)) for row in (vector.min(0), vector.max(0), vector.sum(0)))],
                    ["ids", "vectors", "low", "high", "total"])

    # Equal vectors share a place; their ids spread them over several tasks.
    ordered = vectors.mapInArrow(keyed, f"vec_id {ids}, vector array<long>, place binary").orderBy("place", F.xxhash64("vec_id"))
    return stored(ordered.select("vec_id", "vector").mapInArrow(
        blocked, f"ids array<{ids}>, vectors binary, low array<long>, high array<long>, total array<long>"), "zones")


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids that can be nearest to some point of the box from low to high."""
    outside = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    furthest = np.maximum(np.abs(centroids - low), np.abs(high - centroids))
    return np.flatnonzero((outside ** 2).sum(1) <= (furthest ** 2).sum(1).min())


def nearest(vector: np.ndarray, centroids: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to each vector's nearest centroid; ties go to the smaller number."""
    distances = np.stack([np.einsum("ij,ij->i", gap, gap) for gap in (vector - centroids[c] for c in among)])
    best = distances.argmin(0)
    return among[best], distances[best, np.arange(len(vector))]


def _moved(zones: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of their vectors, rounded down; unused ones stay."""
    count, width = centroids.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts vectors.
        sums = np.zeros((count, width + 1), dtype=np.int64)
        for batch in batches:
            low, high, total = (_matrix(batch[name]) for name in ("low", "high", "total"))
            for row in range(batch.num_rows):
                among = candidates(low[row], high[row], centroids)
                vector = np.frombuffer(batch["vectors"][row].as_buffer(), "<i4").reshape(-1, width)
                if len(among) == 1:
                    sums[among[0]] += np.append(total[row], len(vector))
                    continue
                vector = vector.astype(np.int64)
                cluster, _ = nearest(vector, centroids, among)
                for c in among:
                    mine = vector[cluster == c]
                    sums[c] += np.append(mine.sum(0), len(mine))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(count)), _lists(sums)], ["cluster", "sums"])

    moved = centroids.copy()
    summed = np.zeros((count, width + 1), dtype=object)
    for cluster, place, value in (zones.mapInArrow(totals, "cluster long, sums array<long>")
                                  .select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("col")).collect()):
        summed[cluster, place] = value
    for cluster, (*sums, size) in enumerate(summed):
        if size:
            moved[cluster] = [value // size for value in sums]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 3,
                    dimensions: int = DIMENSIONS) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``vectors`` (vec_id, embedding) around ``clusters`` centroids.

    Components count in steps of 1/1024, rounded down. The first centroids are
    the vectors whose ``seed:vec_id`` has the smallest SHA-256. Each round
    moves every centroid to the mean of its vectors, rounded down. Returns
    vec_id, cluster and squared distance of every vector, and the centroids.

    Vectors that are missing, of another length or with a missing or
    non-finite component are left out. Equal vectors and repeated rows each
    count. With fewer vectors than clusters there are as many centroids as
    vectors; an empty table gives an empty result. Other columns are ignored.
    Components beyond 131,072 raise an error, as their distances would not fit
    64 bits.
    """
    whole = whole_vectors(vectors, dimensions)
    chosen = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(chosen.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = np.array([row.vector for row in first], dtype=np.int64).reshape(len(first), dimensions)
    zones = zone_blocks(whole)
    for _ in range(rounds if len(centroids) else 0):
        before, centroids = centroids, _moved(zones, centroids)
        if (before == centroids).all():
            break

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, high = _matrix(batch["low"]), _matrix(batch["high"])
            for row in range(batch.num_rows):
                vector = np.frombuffer(batch["vectors"][row].as_buffer(), "<i4").reshape(-1, dimensions).astype(np.int64)
                cluster, distance = nearest(vector, centroids, candidates(low[row], high[row], centroids))
                yield pa.RecordBatch.from_arrays(
                    [batch["ids"][row].values, pa.array(cluster.astype(np.int32)), pa.array(distance)],
                    ["vec_id", "cluster", "distance"])

    ids = whole.schema["vec_id"].dataType.simpleString()
    return stored(zones.mapInArrow(assigned, f"vec_id {ids}, cluster int, distance long"), "assigned"), centroids
