"""Cleaning of landed events and the audit of what cleaning kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import normalize_category, normalize_city
from vitrine.functions.times import event_hour
from vitrine.operators.dedup import dedup_by_key
from vitrine.operators.filters import REQUIRED_EVENT_FIELDS, filter_required_fields
from vitrine.schema import CLEAN_COLUMNS, EVENT_COLUMNS


def survivor_order(columns: list[str]) -> list[str]:
    """Tie-break among copies of one event: least event time, then the other
    columns in table order."""
    return ["event_time"] + [c for c in columns if c not in ("event_time", "event_id", "dt")]


def clean_events(landed: DataFrame) -> DataFrame:
    """Validate, deduplicate per arrival day, normalise text and add the UTC hour.

    Rows need an id, a type and a time; everything else may be null or odd.
    One row survives per ``(dt, event_id)``: the least event time, then the
    least remaining columns, nulls first, compared on the values as landed.
    Copies in different arrival days both stay. City and category are trimmed
    and re-cased; types and statuses are kept as sent.
    """
    order = survivor_order([c for c in landed.columns])
    # The arrival day is a partition value and always present; stating it lets
    # plans that read the cleaned events twice share one deduplication shuffle.
    valid = filter_required_fields(landed, REQUIRED_EVENT_FIELDS + ("dt",))
    unique = dedup_by_key(valid, ["dt", "event_id"], order)
    return unique.select(
        *[normalize_city("city").alias("city") if c == "city"
          else normalize_category("category").alias("category") if c == "category"
          else F.col(c) for c in EVENT_COLUMNS],
        event_hour("event_time").alias("hour"),
        F.col("dt"),
    ).select(*CLEAN_COLUMNS)


def etl_audit(landed: DataFrame) -> DataFrame:
    """Per arrival day: raw rows, rows kept by cleaning, rows discarded.

    Kept rows are the distinct ids among rows that have an id, a type and a
    time, which is exactly the row count of the cleaned day; computing it as a
    distinct count avoids running the deduplication a second time.
    """
    valid = F.col("event_id").isNotNull() & F.col("event_type").isNotNull() \
        & F.col("event_time").isNotNull()
    return (landed.groupBy("dt")
                  .agg(F.count(F.lit(1)).alias("raw"),
                       F.count_distinct(F.when(valid, F.col("event_id"))).alias("kept"))
                  .withColumn("discarded", F.col("raw") - F.col("kept"))
                  .select("dt", "raw", "kept", "discarded"))
