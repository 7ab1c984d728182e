"""Deduplication with a fixed survivor, and distinct projections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the least row by ``order`` ascending, nulls first.

    ``row_number() == 1`` is planned as a window group limit, which keeps only the
    best row per key inside every map task before the shuffle, so exact repeats
    of a hot key are collapsed where they are read, and at most one row per key
    and task crosses the network.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return (df.withColumn("_survivor", F.row_number().over(w))
              .where(F.col("_survivor") == 1)
              .drop("_survivor"))


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct tuples of ``cols``; nulls compare equal. Planned as a partial then
    final aggregate, so each task removes its own repeats before shuffling."""
    return df.select(*cols).distinct()
