"""Continuous window queries over the event topic.

Events are decoded from topic records and watermarked at the greatest event time
seen minus a delay. Window aggregates run in append mode, so each window is
emitted exactly once, when the watermark passes its end, with its final values;
a late event still counts in the windows that are open when it arrives and is
dropped only from windows already closed.

Closed windows are handed to ``foreachBatch``. Ranking happens there with a
window function over the batch, which only ever holds windows that closed
together, instead of gathering every product of a window into one list in the
stream state. Results are written into keyed tables by micro-batch id, so a
batch replayed after a failure rewrites the same rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.keys import pack_alert_info, pack_trending_info
from vitrine.functions.times import event_timestamp, window_end_after
from vitrine.plans.alerts import ALERT_MIN_VALUE, ALERT_SIZE_MS, ALERT_SLIDE_MS, \
    alerts_from_totals, cart_window_totals
from vitrine.plans.cart_sessions import SESSION_GAP_MS, SESSION_VALUES, abandoned_carts, session_totals
from vitrine.plans.orders import merge_order_states, order_states, tracked_orders
from vitrine.plans.trending import TRENDING_SIZE_MS, TRENDING_SLIDE_MS, TRENDING_TOP_N, \
    rank_trending, trending_counts
from vitrine.operators.windows import timed_and_present, window_aggregate
from vitrine.sinks.keyed import KeyedTable
from vitrine.sources.topic import decode_json_events

WATERMARK_DELAY = "10 seconds"
# How late an event may be and still be deduplicated: a day covers retries and late flushes.
DEDUP_DELAY_MS = 86_400_000
CHECKPOINT_INTERVAL = "30 seconds"

TRENDING_VALUES = ["window_start", "window_end", "ranking", "product_id", "category", "views",
                   "cart_adds"]
ALERT_VALUES = ["user_id", "city", "window_start", "window_end", "cart_adds", "cart_value"]


@dataclass
class Trigger:
    """How often micro-batches run: every ``interval``, or once over what is available."""

    interval: str | None = CHECKPOINT_INTERVAL
    available_now: bool = False

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


def watermarked_events(records: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Decoded events with the event-time watermark on ``ts``."""
    return decode_json_events(records).withWatermark("ts", delay)


def trending_keyed_rows(closed_counts: DataFrame, n: int = TRENDING_TOP_N) -> DataFrame:
    """Ranked rows of closed windows, with typed values and the all-string payload."""
    ranked = rank_trending(closed_counts, n)
    return ranked.select("rowkey", *TRENDING_VALUES,
                         pack_trending_info(*TRENDING_VALUES).alias("info"))


def alert_keyed_rows(alerts: DataFrame) -> DataFrame:
    """Alert rows with typed values and the all-string payload."""
    return alerts.select("rowkey", *ALERT_VALUES, pack_alert_info(*ALERT_VALUES).alias("info"))


def start_keyed_query(frame: DataFrame, table: KeyedTable,
                      to_rows: Callable[[DataFrame], DataFrame], name: str,
                      trigger: Trigger) -> StreamingQuery:
    """Write closed windows into ``table`` by micro-batch id, checkpointed in the table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        table.put_batch(to_rows(batch), batch_id)

    writer = (frame.writeStream.queryName(name).outputMode("append")
                   .option("checkpointLocation", table.checkpoint_path)
                   .foreachBatch(write))
    return trigger.apply(writer).start()


def start_trending(records: DataFrame, table: KeyedTable, trigger: Trigger = Trigger(),
                   size_ms: int = TRENDING_SIZE_MS, slide_ms: int = TRENDING_SLIDE_MS,
                   n: int = TRENDING_TOP_N, delay: str = WATERMARK_DELAY,
                   name: str = "trending_products") -> StreamingQuery:
    """Top ``n`` viewed products per sliding window, kept in a keyed table."""
    counts = trending_counts(watermarked_events(records, delay), size_ms, slide_ms)
    return start_keyed_query(counts, table, lambda b: trending_keyed_rows(b, n), name, trigger)


def start_cart_alerts(records: DataFrame, table: KeyedTable, trigger: Trigger = Trigger(),
                      size_ms: int = ALERT_SIZE_MS, slide_ms: int = ALERT_SLIDE_MS,
                      min_value: float = ALERT_MIN_VALUE, delay: str = WATERMARK_DELAY,
                      name: str = "abandoned_cart_alerts") -> StreamingQuery:
    """Abandoned-cart alerts per user and sliding window, kept in a keyed table.

    Events without a user are dropped before the watermark, so the watermark
    follows the events that can raise an alert.
    """
    events = decode_json_events(records).where(F.col("user_id").isNotNull()) \
        .withWatermark("ts", delay)
    alerts = alerts_from_totals(cart_window_totals(events, size_ms, slide_ms), min_value)
    return start_keyed_query(alerts, table, alert_keyed_rows, name, trigger)


def trending_table(table: KeyedTable) -> DataFrame:
    """Current rows of a keyed trending table."""
    return table.resolved().select("rowkey", *TRENDING_VALUES)


def alerts_table(table: KeyedTable) -> DataFrame:
    """Current rows of a keyed alert table."""
    return table.resolved().select("rowkey", *ALERT_VALUES)


def session_alerts_table(table: KeyedTable) -> DataFrame:
    """Current rows of a keyed table of abandoned carts."""
    return table.resolved().select(*SESSION_VALUES)


def orders_table(table: KeyedTable) -> DataFrame:
    """Current state of every order in a table made by :func:`order_table`."""
    return tracked_orders(table.resolved())


def start_window_counts(records: DataFrame, sink: str, checkpoint: str,
                        trigger: Trigger = Trigger(), size_ms: int = TRENDING_SIZE_MS,
                        slide_ms: int = TRENDING_SLIDE_MS,
                        delay: str = WATERMARK_DELAY) -> StreamingQuery:
    """Events per ``(window, product_id)``, each window appended once when it closes
    to a Parquet file sink, whose commit log makes the output exactly once."""
    events = watermarked_events(records, delay).where(timed_and_present("ts", "product_id"))
    counts = window_aggregate(events, "ts", size_ms, slide_ms, ["product_id"],
                              [F.count(F.lit(1)).alias("events")])
    writer = (counts.writeStream.outputMode("append").format("parquet")
                    .option("path", sink).option("checkpointLocation", checkpoint))
    return trigger.apply(writer).start()


def start_max_event_time(records: DataFrame, sink: str, checkpoint: str,
                         trigger: Trigger = Trigger()) -> StreamingQuery:
    """Running greatest event time of the decoded stream, kept as a one-row table.

    A global streaming aggregate in complete mode; every micro-batch rewrites the
    row, so the value only grows and a replayed batch writes the same row.
    """
    latest = decode_json_events(records).agg(F.max("ts").alias("max_event_time"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(sink)

    writer = (latest.writeStream.outputMode("complete").foreachBatch(write)
                    .option("checkpointLocation", checkpoint))
    return trigger.apply(writer).start()


def watermark_of(spark: SparkSession, sink: str, delay_seconds: int = 10) -> DataFrame:
    """The watermark implied by the greatest event time seen."""
    return spark.read.parquet(sink).select(
        "max_event_time",
        (F.col("max_event_time") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS"))
        .alias("watermark"))


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query to finish. If one fails, the others are stopped (their
    checkpoints keep their progress) and the failure is raised."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(timeout=1)]
    except Exception:
        for query in queries:
            if query.isActive:
                query.stop()
        raise


def start_cart_session_alerts(records: DataFrame, table: KeyedTable, trigger: Trigger = Trigger(),
                              gap_ms: int = SESSION_GAP_MS, min_value: float = ALERT_MIN_VALUE,
                              delay: str = WATERMARK_DELAY,
                              name: str = "cart_session_alerts") -> StreamingQuery:
    """One alert per abandoned cart, raised when its shopper has been silent for the gap.

    Open sessions are the stream's state. An event that is later than the gap and the
    delay together may find its session closed and is then left out.
    """
    totals = session_totals(watermarked_events(records, delay), gap_ms)
    return start_keyed_query(abandoned_carts(totals, min_value), table, lambda rows: rows, name, trigger)


def order_table(spark: SparkSession, root: str) -> KeyedTable:
    """A keyed table whose puts are partial order states."""
    return KeyedTable(spark, root, merge_order_states)


def start_order_tracker(records: DataFrame, table: KeyedTable, trigger: Trigger = Trigger(),
                        name: str = "order_tracker") -> StreamingQuery:
    """Keep the state of every order in ``table`` (see :func:`order_table`).

    There is no watermark: an update counts however late it comes. The stream itself
    holds no state either. Each batch adds what it knows, and the table merges it.
    """
    return start_keyed_query(decode_json_events(records), table, order_states, name, trigger)


def start_deduplicated_events(records: DataFrame, sink: str, checkpoint: str, trigger: Trigger = Trigger(),
                              delay_ms: int = DEDUP_DELAY_MS) -> StreamingQuery:
    """Append each event once, by its id, to a Parquet file sink.

    Events may arrive up to ``delay_ms`` behind the greatest event time seen. Ids are
    remembered as long as a copy within that time of the first can still arrive, and
    then forgotten. Rows without an id or type are dropped, as cleaning does.
    """
    # Spark drops an event at the watermark itself; one more millisecond keeps it.
    events = watermarked_events(records, f"{delay_ms + 1} milliseconds")
    named = events.where(timed_and_present("ts", "event_id") & timed_and_present("ts", "event_type"))
    writer = (named.dropDuplicatesWithinWatermark(["event_id"]).writeStream.outputMode("append")
                   .format("parquet").option("path", sink).option("checkpointLocation", checkpoint))
    return trigger.apply(writer).start()


def start_late_event_counts(records: DataFrame, sink: str, checkpoint: str, trigger: Trigger = Trigger(),
                            size_ms: int = TRENDING_SIZE_MS, slide_ms: int = TRENDING_SLIDE_MS,
                            delay_ms: int = 10_000) -> StreamingQuery:
    """Count, per micro-batch, the events that came too late for windows already closed.

    Every event is compared with the watermark its batch started with: the greatest
    event time of all earlier batches minus the delay. ``late_events`` missed at least
    one of their windows, ``lost_events`` all of them. A batch writes one row to a folder
    of its own and finds the greatest time so far in that of the batch before it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = spark.read.parquet(f"{sink}/batch_id={batch_id - 1}").first().seen_ms if batch_id else None
        watermark = F.lit(None if before is None else before - delay_ms).cast("long")
        first_end = window_end_after("event_time", slide_ms)
        (batch.agg(F.count(F.lit(1)).alias("input_rows"),
                   F.count_if(first_end <= watermark).alias("late_events"),
                   F.count_if(first_end + (size_ms - slide_ms) <= watermark).alias("lost_events"),
                   event_timestamp(watermark).alias("watermark"),
                   F.greatest(F.max("event_time"), F.lit(before).cast("long")).alias("seen_ms"))
              .write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}"))

    writer = (decode_json_events(records).where(F.col("ts").isNotNull()).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    return trigger.apply(writer).start()


def late_event_report(spark: SparkSession, sink: str) -> DataFrame:
    """Per micro-batch: events, late and lost ones, and the watermark they met."""
    return spark.read.parquet(sink).select(F.col("batch_id").cast("long").alias("batch_id"), "input_rows",
                                           "late_events", "lost_events", "watermark")
