"""Trending products: the most viewed products per sliding window.

The windowed counts are shared by the batch job and the continuous query; only
the ranking step differs (a window function here, per closed window in the
stream).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.keys import compose_row_key
from vitrine.functions.times import utc_compact_label
from vitrine.operators.aggregates import count_where, type_is
from vitrine.operators.ranking import top_n_per_group
from vitrine.operators.windows import timed_and_present, window_totals, with_event_ts
from vitrine.schema import ADD_TO_CART, VIEW

TRENDING_SIZE_MS = 120_000
TRENDING_SLIDE_MS = 30_000
TRENDING_TOP_N = 5
TRENDING_COLUMNS = ["rowkey", "window_start", "window_end", "ranking", "product_id",
                    "category", "views", "cart_adds"]


def trending_counts(events: DataFrame, size_ms: int = TRENDING_SIZE_MS,
                    slide_ms: int = TRENDING_SLIDE_MS, ts: str = "ts") -> DataFrame:
    """Views and cart additions per ``(window, product_id, category)``.

    Every event with a product counts toward its group, whatever its type, so
    a product with additions but no views still forms a group.
    """
    with_product = events.where(timed_and_present(ts, "product_id"))
    return window_totals(
        with_product, ts, size_ms, slide_ms, ["product_id", "category"],
        {"views": count_where(type_is(VIEW)), "cart_adds": count_where(type_is(ADD_TO_CART))})


def trending_order() -> list:
    """Views descending, then product and category ascending with nulls first."""
    return [F.col("views").desc(), F.col("product_id").asc_nulls_first(),
            F.col("category").asc_nulls_first()]


def with_trending_key(ranked: DataFrame) -> DataFrame:
    """Row key ``<window end as yyyyMMddHHmmss>#<rank>``; the rank is not padded."""
    return ranked.withColumn(
        "rowkey", compose_row_key(utc_compact_label(F.unix_millis("window_end")),
                                  F.col("ranking").cast("string")))


def rank_trending(counts: DataFrame, n: int = TRENDING_TOP_N) -> DataFrame:
    """Top ``n`` groups of every window, keyed."""
    ranked = top_n_per_group(counts, ["window_start", "window_end"], trending_order(), n)
    return with_trending_key(ranked).select(*TRENDING_COLUMNS)


def trending_products(events: DataFrame, size_ms: int = TRENDING_SIZE_MS,
                      slide_ms: int = TRENDING_SLIDE_MS, n: int = TRENDING_TOP_N) -> DataFrame:
    """Batch form over raw events (no deduplication or normalisation)."""
    timed = with_event_ts(events.where(F.col("event_time").isNotNull()))
    return rank_trending(trending_counts(timed, size_ms, slide_ms), n)


def top_n_per_window(events: DataFrame, size_ms: int = 3_600_000, slide_ms: int | None = None,
                     n: int = 5) -> DataFrame:
    """Top ``n`` products by views per window (tumbling when the slide equals the size)."""
    slide_ms = slide_ms or size_ms
    timed = with_event_ts(events.where(F.col("event_time").isNotNull()
                                       & F.col("product_id").isNotNull()))
    counts = window_totals(timed, "ts", size_ms, slide_ms, ["product_id"], {"views": count_where(type_is(VIEW))})
    ranked = top_n_per_group(counts, ["window_start", "window_end"],
                             [F.col("views").desc(), F.col("product_id").asc()], n)
    return ranked.select("window_start", "window_end", F.col("ranking").cast("int"),
                         "product_id", "views")
