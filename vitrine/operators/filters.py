"""Row filters. Each is a plain predicate, so Catalyst pushes it into the scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.schema import PURCHASE

REQUIRED_EVENT_FIELDS = ("event_id", "event_type", "event_time")


def filter_required_fields(df: DataFrame, cols: Sequence[str] = REQUIRED_EVENT_FIELDS) -> DataFrame:
    """Keep rows where every column in ``cols`` is non-null; other nulls pass."""
    predicate = F.lit(True)
    for c in cols:
        predicate = predicate & F.col(c).isNotNull()
    return df.where(predicate)


def filter_event_type(df: DataFrame, event_type: str) -> DataFrame:
    """Exact, case-sensitive type match; no trimming, and null never matches."""
    return df.where(F.col("event_type") == F.lit(event_type))


def valid_purchase() -> Column:
    """A purchase line that carries both a price and a quantity."""
    return ((F.col("event_type") == F.lit(PURCHASE))
            & F.col("price").isNotNull() & F.col("quantity").isNotNull())


def filter_valid_purchases(df: DataFrame) -> DataFrame:
    """Purchase lines with a price and a quantity; negative prices and null orders pass."""
    return df.where(valid_purchase())


def filter_present_dimension(df: DataFrame, column: str) -> DataFrame:
    """Drop rows without a value in ``column``; empty strings are values and pass."""
    return df.where(F.col(column).isNotNull())


def filter_after_aggregate(aggregated: DataFrame, predicate: Column) -> DataFrame:
    """A predicate on aggregated values (the HAVING of a grouped query)."""
    return aggregated.where(predicate)
