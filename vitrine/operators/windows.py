"""Event-time windows on epoch-millisecond event times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.times import event_timestamp


def duration_text(ms: int) -> str:
    """A window duration for ``F.window`` from milliseconds."""
    if ms % 1000:
        return f"{ms} milliseconds"
    return f"{ms // 1000} seconds"


def with_event_ts(df: DataFrame, ms: str = "event_time", name: str = "ts") -> DataFrame:
    """Add the event instant computed from epoch milliseconds."""
    return df.withColumn(name, event_timestamp(ms))


def hopping_window(ts: str | Column, size_ms: int, slide_ms: int) -> Column:
    """Epoch-aligned half-open windows ``[start, start + size)`` with start a multiple
    of the slide; each instant falls in ``size / slide`` windows."""
    return F.window(ts, duration_text(size_ms), duration_text(slide_ms))


def timed_and_present(ts: str, column: str) -> Column:
    """Whether an event with a time has a value in ``column``.

    Naming the time keeps Spark from moving the filter below a stream's
    watermark, which must follow every event, also those without the value.
    """
    return F.when(F.col(ts).isNotNull(), F.col(column).isNotNull())


def window_aggregate(df: DataFrame, ts: str, size_ms: int, slide_ms: int,
                     keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Keyed aggregate per hopping window, with ``window_start``/``window_end`` columns.

    Each row is expanded into its windows and aggregated partially within the
    task before the shuffle, so the expansion does not multiply shuffled data.
    """
    out = df.groupBy(hopping_window(ts, size_ms, slide_ms).alias("window"), *keys).agg(*aggs)
    rest = [c for c in out.columns if c != "window"]
    return out.select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), *rest)


def window_totals(df: DataFrame, ts: str, size_ms: int, slide_ms: int, keys: Sequence[str],
                  sums: dict[str, Column], greatest: Sequence[str] = ()) -> DataFrame:
    """Counts and sums per hopping window and key, and the greatest value of some columns.

    A table is first reduced to one row per pane (a stretch of one slide) and key; only
    those few rows are expanded into their windows and added up. A stream expands
    events instead: a pane would close before the last window that needs it.
    """
    if df.isStreaming:
        return window_aggregate(df, ts, size_ms, slide_ms, keys,
                                [value.alias(name) for name, value in sums.items()] + [F.max(c).alias(c) for c in greatest])
    panes = (df.groupBy(F.window(ts, duration_text(slide_ms)).alias("pane"), *keys, *greatest)
               .agg(*[value.alias(name) for name, value in sums.items()]))
    step = F.expr(f"INTERVAL '{slide_ms / 1000}' SECOND")
    last = F.col("pane.start") + F.expr(f"INTERVAL '{size_ms / 1000}' SECOND")
    return (panes.select(F.explode(F.sequence("pane.end", last, step)).alias("window_end"), *keys, *greatest, *sums)
                 .groupBy("window_end", *keys)
                 .agg(*[F.sum(name).alias(name) for name in sums], *[F.max(c).alias(c) for c in greatest])
                 .select((F.col("window_end") - F.expr(f"INTERVAL '{size_ms / 1000}' SECOND")).alias("window_start"),
                         "window_end", *keys, *sums, *greatest))
