"""Latest-per-key, top-N per group, stable global positions and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], value: str,
                   order: Sequence[str], name: str | None = None) -> DataFrame:
    """The ``value`` of the row with the greatest ``order`` tuple per key.

    ``max_by`` over a struct of the ordering columns is one aggregate with a
    partial phase, so no group is sorted or gathered into one task.
    """
    ordering = F.struct(*[F.col(c) for c in order])
    return df.groupBy(*keys).agg(F.max_by(F.col(value), ordering).alias(name or value))


def latest_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       columns: Sequence[str]) -> DataFrame:
    """Several columns of the greatest row per key, taken together from one row."""
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in columns])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._v_{c}").alias(c) for c in columns])


def top_n_per_group(df: DataFrame, group: Sequence[str | Column], order: Sequence[Column],
                    n: int, rank_name: str = "ranking") -> DataFrame:
    """Keep the ``n`` best rows per group with their 1-based rank.

    ``row_number() <= n`` becomes a window group limit: every task keeps only
    its ``n`` best rows per group before the shuffle, so a group never sends
    more than ``n`` rows per task across the network.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w))
              .where(F.col(rank_name) <= n))


def sort_with_position(df: DataFrame, major: str, order: Sequence[Column],
                       name: str = "position") -> DataFrame:
    """A 1-based position over the order ``major`` ascending, then ``order``.

    Numbering is done per ``major`` value (a report day) in parallel, then
    shifted by the row counts of the earlier values. Only the small table of
    counts per ``major`` value is numbered globally, so no task receives the
    whole report.
    """
    w = Window.partitionBy(major).orderBy(*order)
    within = df.withColumn("_within", F.row_number().over(w))
    counts = within.groupBy(major).agg(F.max("_within").alias("_n"))
    offsets = counts.select(
        major,
        (F.sum("_n").over(Window.orderBy(F.col(major).asc_nulls_first())
                          .rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    return (within.join(offsets, major, "left")
                  .select((F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_within"))
                          .cast("int").alias(name), *df.columns))


def preview_rows(df: DataFrame, order: Sequence[Column], n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order``; planned as a bounded top-N, not a full sort."""
    return df.orderBy(*order).limit(n)
