"""Data-quality views of the landed events, per arrival day.

They explain what cleaning removes and how late events land, so an operator can
see a broken producer or a stalled ingest before the reports drift, and how long
orders take to ship and arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.money import half_up_ratio
from vitrine.operators.aggregates import count_where
from vitrine.operators.filters import valid_purchase
from vitrine.schema import (
    ADD_TO_CART,
    DELAYED_STATUS,
    DELIVERED_STATUS,
    DELIVERY_UPDATE,
    PURCHASE,
    REMOVE_FROM_CART,
    SHIPPED_STATUS,
    VIEW,
)

KNOWN_TYPES = [VIEW, ADD_TO_CART, REMOVE_FROM_CART, PURCHASE, DELIVERY_UPDATE]
MS_PER_DAY = 86_400_000


def data_quality_by_day(landed: DataFrame) -> DataFrame:
    """Per arrival day: rows, rows missing an id, type or time, extra copies of
    an event id among complete rows, types outside the known five (exact
    match), negative prices and rows without a user.

    The copies are counted from per-id row counts, so one aggregate by
    ``(dt, event_id)`` with a partial phase, then one by ``dt``.
    """
    complete = (F.col("event_id").isNotNull() & F.col("event_type").isNotNull()
                & F.col("event_time").isNotNull())
    per_id = (landed.groupBy("dt", "event_id")
                    .agg(F.count(F.lit(1)).alias("_rows"),
                         count_where(~complete).alias("_missing"),
                         count_where(complete).alias("_complete"),
                         count_where(F.col("event_type").isNotNull()
                                     & ~F.col("event_type").isin(KNOWN_TYPES)).alias("_unknown"),
                         count_where(F.col("price") < 0).alias("_negative"),
                         count_where(F.col("user_id").isNull()).alias("_no_user")))
    return (per_id.groupBy("dt")
                  .agg(F.sum("_rows").cast("long").alias("rows"),
                       F.sum("_missing").cast("long").alias("missing_required"),
                       F.sum(F.greatest(F.col("_complete") - 1, F.lit(0))).cast("long")
                        .alias("duplicate_copies"),
                       F.sum("_unknown").cast("long").alias("unknown_type"),
                       F.sum("_negative").cast("long").alias("negative_price"),
                       F.sum("_no_user").cast("long").alias("no_user")))


def arrival_lateness_by_day(landed: DataFrame) -> DataFrame:
    """Per arrival day, over rows with an event time: how many landed more than
    30 s, more than an hour and on a later UTC day than their event, and the
    greatest lateness in whole seconds (arrival minus event time, truncated)."""
    timed = landed.where(F.col("event_time").isNotNull()).select(
        "dt", "event_time",
        (F.unix_millis("arrival_time") - F.col("event_time")).alias("_late_ms"))
    event_day = F.date_from_unix_date(F.floor(F.col("event_time") / MS_PER_DAY).cast("int"))
    return (timed.groupBy("dt")
                 .agg(F.count(F.lit(1)).alias("events"),
                      count_where(F.col("_late_ms") > 30_000).alias("late_over_30s"),
                      count_where(F.col("_late_ms") > 3_600_000).alias("late_over_1h"),
                      count_where(event_day.cast("string") < F.col("dt")).alias("from_earlier_day"),
                      F.max(F.floor(F.col("_late_ms") / 1000)).cast("long").alias("max_lateness_s")))



def delivery_lead_times(clean: DataFrame) -> DataFrame:
    """Per purchase day: how many orders were shipped, delivered and delayed, and
    the mean and longest hours from purchase to the first shipped and the first
    delivered update.

    Updates of an order usually land on later arrival days, so orders and updates
    are matched over all days by order id. Both sides are aggregated per order
    first, so the join moves one row per order and side; the purchase day is the
    UTC date of the order's earliest purchase line. Means are rounded half up to
    two decimals from exact millisecond sums.
    """
    purchases = clean.where(valid_purchase() & F.col("order_id").isNotNull())
    orders = purchases.groupBy("order_id").agg(F.min("event_time").alias("bought_ms"))
    updates = (clean.where((F.col("event_type") == F.lit(DELIVERY_UPDATE))
                           & F.col("order_id").isNotNull())
                    .groupBy("order_id")
                    .agg(F.min(F.when(F.col("delivery_status") == F.lit(SHIPPED_STATUS),
                                      F.col("event_time"))).alias("shipped_ms"),
                         F.min(F.when(F.col("delivery_status") == F.lit(DELIVERED_STATUS),
                                      F.col("event_time"))).alias("delivered_ms"),
                         F.max(F.col("delivery_status") == F.lit(DELAYED_STATUS)).alias("delayed")))
    matched = orders.join(updates, "order_id", "left").select(
        F.date_from_unix_date(F.floor(F.col("bought_ms") / MS_PER_DAY).cast("int"))
         .cast("string").alias("purchase_day"),
        (F.col("shipped_ms") - F.col("bought_ms")).alias("_ship_ms"),
        (F.col("delivered_ms") - F.col("bought_ms")).alias("_deliver_ms"),
        F.coalesce(F.col("delayed"), F.lit(False)).alias("_delayed"))
    per_day = matched.groupBy("purchase_day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("_ship_ms").alias("shipped"),
        F.count("_deliver_ms").alias("delivered"),
        count_where(F.col("_delayed")).alias("delayed"),
        F.sum("_ship_ms").alias("_ship_sum"), F.max("_ship_ms").alias("_ship_max"),
        F.sum("_deliver_ms").alias("_deliver_sum"), F.max("_deliver_ms").alias("_deliver_max"))
    hour = F.lit(3_600_000)
    return per_day.select(
        "purchase_day", "orders", "shipped", "delivered", "delayed",
        half_up_ratio("_ship_sum", F.col("shipped") * hour, 2).alias("avg_hours_to_ship"),
        half_up_ratio("_ship_max", hour, 2).alias("max_hours_to_ship"),
        half_up_ratio("_deliver_sum", F.col("delivered") * hour, 2).alias("avg_hours_to_deliver"),
        half_up_ratio("_deliver_max", hour, 2).alias("max_hours_to_deliver"))
