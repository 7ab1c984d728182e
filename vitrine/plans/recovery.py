"""What became of abandoned carts: every alert followed to the shopper's next purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.times import MS_PER_DAY, event_timestamp
from vitrine.operators.aggregates import type_is
from vitrine.schema import PURCHASE


def next_event_time(rows: DataFrame, events: DataFrame, key: str, at: str, name: str,
                    span_ms: int = MS_PER_DAY) -> DataFrame:
    """``rows`` with the least time in ``events`` (columns ``key`` and ``at``) at or after their own.

    Both sides are merged in time order and read backwards once, within spans of
    time, so no row meets more than its neighbours and a very busy key is spread
    over its spans. Where no event follows within the span, the first event of the
    key's next busy span counts; that needs one row per key and span only.
    """
    span = F.floor(F.col(at) / span_ms).alias("_span")
    both = (rows.select("*", span, F.lit(None).cast("long").alias("_event"))
            .unionByName(events.select(key, at, span, F.col(at).alias("_event")), allowMissingColumns=True))
    # Backwards in time; at the same time the event comes first.
    backwards = (Window.partitionBy(key, "_span").orderBy(F.desc(at), F.desc_nulls_last("_event"))
                 .rowsBetween(Window.unboundedPreceding, 0))
    within = both.withColumn("_within", F.min("_event").over(backwards)).where(F.col("_event").isNull())

    later = Window.partitionBy(key).orderBy(F.desc("_span")).rowsBetween(Window.unboundedPreceding, -1)
    spans = (rows.select(key, span).distinct().withColumn("_first", F.lit(None).cast("long"))
             .unionByName(events.groupBy(key, span).agg(F.min(at).alias("_first")))
             .groupBy(key, "_span").agg(F.min("_first").alias("_first"))
             .withColumn("_later", F.min("_first").over(later)).drop("_first"))
    return (within.join(spans, [key, "_span"], "left")
            .withColumn(name, F.coalesce("_within", "_later")).drop("_span", "_event", "_within", "_later"))


def cart_recovery(alerts: DataFrame, events: DataFrame) -> DataFrame:
    """One row per alerted cart: its alerts, its value and when it was bought after all.

    Alerts that lead to the same purchase belong to one cart, as do all of a shopper's
    alerts without a later purchase. A purchase counts whatever its price or arrival day.
    """
    alerts = alerts.select("user_id", "window_end", "cart_value", F.unix_millis("window_end").alias("ms"))
    bought = (events.where(type_is(PURCHASE) & F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
                    .select("user_id", F.col("event_time").alias("ms")))
    return (next_event_time(alerts, bought, "user_id", "ms", "bought_ms")
            .groupBy("user_id", "bought_ms")
            .agg(F.min("window_end").alias("first_alert"), F.max("window_end").alias("last_alert"),
                 F.count(F.lit(1)).alias("alerts"), F.max("cart_value").alias("cart_value"))
            .select("user_id", "first_alert", "last_alert", "alerts", "cart_value",
                    event_timestamp("bought_ms").alias("bought_at")))
