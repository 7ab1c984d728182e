"""The current state of every order, put together from events in any order.

A state holds minima and maxima only. Two states of one order therefore merge
into the same result whichever came first, however often an event is repeated
and however the events were cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.times import event_timestamp
from vitrine.operators.aggregates import type_is
from vitrine.schema import DELAYED_STATUS, DELIVERY_UPDATE, NO_UPDATE_STATUS, PURCHASE


def order_states(events: DataFrame) -> DataFrame:
    """State of every order (``rowkey`` is its id) as far as ``events`` tell.

    ``latest`` is the update with the greatest time, then event id, then status;
    updates without a status are ignored.
    """
    bought, updated = type_is(PURCHASE), type_is(DELIVERY_UPDATE) & F.col("delivery_status").isNotNull()
    update = F.struct("event_time", "event_id", F.col("delivery_status").alias("status"))
    return (events.where(F.col("order_id").isNotNull() & F.col("event_type").isin(PURCHASE, DELIVERY_UPDATE))
                  .groupBy(F.col("order_id").alias("rowkey"))
                  .agg(F.min(F.when(bought, F.col("event_time"))).alias("ordered_ms"),
                       F.max(F.when(bought, F.col("order_total"))).alias("order_total"),
                       F.max(F.when(updated, update)).alias("latest"),
                       F.max(F.when(updated & (F.col("delivery_status") == DELAYED_STATUS), 1).otherwise(0))
                       .alias("ever_delayed")))


def merge_order_states(states: DataFrame) -> DataFrame:
    """One state per order from any number of partial ones."""
    return states.groupBy("rowkey").agg(
        F.max("batch_id").alias("batch_id"), F.max("written_at").alias("written_at"),
        F.min("ordered_ms").alias("ordered_ms"), F.max("order_total").alias("order_total"),
        F.max("latest").alias("latest"), F.max("ever_delayed").alias("ever_delayed"))


def tracked_orders(states: DataFrame) -> DataFrame:
    """Readable columns of merged states. An order without a purchase has no time and total;
    one without updates has a status that says so."""
    return states.select(
        F.col("rowkey").alias("order_id"), event_timestamp("ordered_ms").alias("ordered_at"), "order_total",
        F.coalesce("latest.status", F.lit(NO_UPDATE_STATUS)).alias("current_status"),
        event_timestamp("latest.event_time").alias("status_time"), "ever_delayed")
