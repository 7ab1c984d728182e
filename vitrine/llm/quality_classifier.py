"""Quality scores from document statistics: a kernel ridge classifier, calibrated.

Each text is described by some twenty statistics. Random Fourier features turn
them into a space where a linear model acts like one with a Gaussian kernel.
The model's normal equations are sums over documents, so every partition adds
up its own and Spark adds the partitions. The same sums, kept per fold, give
scores for documents that a model has not seen, and isotonic regression on
those turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.text_arrays import Block, blocks, sums_between

BYTE_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "line_end": b"\n", "comma_or_stop": b",.",
    "exclaiming": b"!?", "symbol": b"#*$%&|<>", "bracket": b"()[]{}\"'", "mark": b"-_/\\:;@=+~^`",
}
CONTROL = bytes([*range(9), *range(14, 32), 127])
STATISTICS = ["log_words", "log_lines", "word_bytes", "long_words", "single_byte_words", *BYTE_CLASSES, "control",
              "non_ascii", "same_as_previous", "distinct_words", "repeated_pairs"]
FOLDS = 5
SCORE_STEPS = 2000


def _marks(members: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


CLASS_TABLES = [*(_marks(members) for members in BYTE_CLASSES.values()), _marks(CONTROL), np.arange(256) >= 128]


def _distinct(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of different keys from each bound to the next."""
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    # The text number in the upper bits keeps texts apart in one plain sort.
    width = np.uint64(max(1, int(len(bounds)).bit_length()))
    tagged = np.sort((text << (np.uint64(64) - width)) | (keys >> width))
    new = np.ones(len(tagged), dtype=bool)
    new[1:] = tagged[1:] != tagged[:-1]
    return sums_between(new, bounds)


def block_statistics(block: Block) -> np.ndarray:
    """One row of statistics per text; a text without words has zeros."""
    starts, ends, bounds = block.words()
    words = np.diff(bounds)
    hashes = block.hashes_of(starts, ends)
    lengths = ends - starts
    size, count = np.maximum(np.diff(block.offsets), 1), np.maximum(words, 1)
    inner = np.ones(len(hashes), dtype=bool)
    inner[bounds[:-1][bounds[:-1] < len(hashes)]] = False
    same = np.zeros(len(hashes), dtype=bool)
    same[1:] = hashes[1:] == hashes[:-1]
    pairs = hashes.copy()
    pairs[1:] += hashes[:-1] * np.uint64(3)
    classes = [block.per_text(table[block.data]) for table in CLASS_TABLES]
    columns = [np.log1p(words), np.log1p(classes[2]), sums_between(lengths, bounds) / count,
               sums_between(lengths > 20, bounds) / count, sums_between(lengths == 1, bounds) / count,
               *(one / size for one in classes), sums_between(same & inner, bounds) / count,
               _distinct(hashes, bounds) / count, 1 - _distinct(pairs, bounds) / count]
    return np.where(words[:, None] > 0, np.stack(columns, axis=1), 0).astype(np.float32)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of every whole text; a missing text counts as empty."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                found = block_statistics(block)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(block.rows + 1) * found.shape[1], pa.int32()), pa.array(found.reshape(-1)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][block.first:block.first + block.rows], lists], ["doc_id", "statistics"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        describe, "doc_id long, statistics array<float>")


@dataclass
class QualityModel:
    """Everything a score needs: scaling, random directions, weights, calibration."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray
    learned: bool = False

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant."""
        scaled = np.clip((statistics - self.mean) / self.scale, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(waves), 1))])

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Chance (0 to 1) that a text is of good quality."""
        return np.interp(self.features(statistics) @ self.weights, self.steps, self.chances)


def isotonic(steps: np.ndarray, good: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Rising chances for rising scores: neighbours out of order share their mean."""
    pools: list[list[float]] = []
    for one, total in zip(good, seen, strict=True):
        pools.append([one, total, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return np.concatenate([np.full(int(width), one / total) for one, total, width in pools])


def fit_quality(statistics: DataFrame, labels: DataFrame, features: int = 192, width: float = 3.0,
                ridge: float = 1e-3, seed: int = 11) -> QualityModel:
    """Fit on all rows of ``statistics`` whose doc_id has a label.

    ``labels`` has doc_id and label (0 or 1; others are left out). ``width`` is
    the kernel's width in standard deviations, ``ridge`` the penalty per
    document. Without any labelled row every score is 0.5 and ``learned`` stays false.
    """
    rows = (statistics.join(labels.filter(F.col("label").isin(0, 1)).select("doc_id", "label"), "doc_id")
            .select("statistics", F.col("label").cast("double").alias("label"),
                    F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int").alias("fold")).persist())
    size = len(STATISTICS)
    moments = rows.agg(*[f(F.col("statistics")[i]) for i in range(size) for f in (F.avg, F.stddev_pop)]).first()
    random = np.random.default_rng(seed)
    mean, scale = np.array([value or 0.0 for value in moments]).reshape(size, 2).T
    model = QualityModel(mean, np.maximum(scale, 1e-6), random.normal(size=(size, features)) / width,
                         random.uniform(0, 2 * np.pi, features), np.zeros(features + 1), np.array([0.0, 1.0]),
                         np.array([0.5, 0.5]))
    if moments[0] is None:
        rows.unpersist()
        return model

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, features + 1, features + 2))
        for batch in batches:
            x, y, fold = model.features(_matrix(batch["statistics"])), np.asarray(batch["label"]), np.asarray(batch["fold"])
            for one in range(FOLDS):
                own = x[fold == one]
                total[one] += own.T @ np.column_stack([own, y[fold == one]])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    sums = (rows.mapInArrow(add_up, "sums binary").rdd.map(lambda row: np.frombuffer(row.sums))
            .treeReduce(np.add).reshape(FOLDS, features + 1, features + 2))

    def solve(total: np.ndarray) -> np.ndarray:
        penalty = ridge * max(total[-1, -2], 1.0) * np.eye(features + 1)
        return np.linalg.solve(total[:, :-1] + penalty, total[:, -1])

    model.weights = solve(sums.sum(axis=0))
    unseen = np.stack([solve(sums.sum(axis=0) - sums[one]) for one in range(FOLDS)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = (model.features(_matrix(batch["statistics"])) * unseen[np.asarray(batch["fold"])]).sum(axis=1)
            steps = np.clip(np.round(raw * SCORE_STEPS / 2), -SCORE_STEPS, SCORE_STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(steps), batch["label"]], ["step", "label"])

    found = (rows.mapInArrow(score, "step long, label double").groupBy("step")
             .agg(F.sum("label").alias("good"), F.count("*").alias("seen")).toPandas().sort_values("step"))
    rows.unpersist()
    if len(found):
        model.steps = found["step"].to_numpy() * 2 / SCORE_STEPS
        model.learned = True
        model.chances = isotonic(model.steps, found["good"].to_numpy(), found["seen"].to_numpy())
    return model


def score_statistics(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score of every row of :func:`text_statistics`."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(model.scores(_matrix(batch["statistics"])))], ["doc_id", "score"])

    return statistics.mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores at least ``least``.

    A model that had no labels to learn from cannot reject anything: all rows stay.
    """
    if not model.learned:
        return docs

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                good = model.scores(block_statistics(block).astype(np.float64)) >= least
                yield batch.slice(block.first, block.rows).filter(pa.array(good))

    return docs.mapInArrow(keep, docs.schema)
