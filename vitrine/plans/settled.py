"""Reports over settled events: each event once, whatever days its copies arrived on.

The daily reports look at one arrival day at a time, so an event that lands on two
days counts in both. These reports look back over all days and go by the time of
the event instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.money import half_up_ratio, line_amount, money_double, to_cents
from vitrine.functions.times import MS_PER_DAY, event_timestamp
from vitrine.operators.aggregates import type_is
from vitrine.operators.dedup import dedup_by_key
from vitrine.operators.filters import REQUIRED_EVENT_FIELDS, filter_required_fields, filter_valid_purchases
from vitrine.plans.cleaning import clean_events, survivor_order
from vitrine.plans.reports import revenue_by_category
from vitrine.schema import ADD_TO_CART, PURCHASE, REMOVE_FROM_CART, VIEW

# What a shopper does; a delivery update comes from the carrier.
VISIT_TYPES = (VIEW, ADD_TO_CART, REMOVE_FROM_CART, PURCHASE)


def event_day() -> Column:
    """The UTC date of event_time."""
    return F.date_from_unix_date(F.floor(F.col("event_time") / MS_PER_DAY).cast("int"))


def settled_events(landed: DataFrame) -> DataFrame:
    """Cleaned events with one row per event id over all arrival days.

    The copy with the least event time stays, then the one of the earliest arrival
    day. Copies go before cleaning, whose own deduplication then finds the rows
    already dealt by event id and needs no second shuffle.
    """
    valid = filter_required_fields(landed, REQUIRED_EVENT_FIELDS + ("dt",))
    first, *others = survivor_order(landed.columns)
    return clean_events(dedup_by_key(valid, ["event_id"], [first, "dt", *others]))


def settled_revenue(landed: DataFrame) -> DataFrame:
    """Revenue, units and orders by day of purchase, beside what the daily reports showed for that day."""
    purchases = filter_valid_purchases(settled_events(landed)).withColumn("day", event_day().cast("string"))
    settled = purchases.groupBy("day").agg(
        F.sum(line_amount("price", "quantity")).alias("revenue"), F.sum("quantity").alias("items_sold"),
        F.count_distinct("order_id").alias("orders"))
    reported = (revenue_by_category(clean_events(landed)).groupBy(F.col("dt").alias("day"))
                .agg(F.sum(to_cents("revenue")).alias("reported_revenue")))
    zero = F.lit(0)
    return settled.join(reported, "day", "full").select(
        "day", money_double(F.coalesce("revenue", zero)).alias("revenue"),
        F.coalesce("items_sold", zero).cast("long").alias("items_sold"),
        F.coalesce("orders", zero).cast("long").alias("orders"),
        money_double(F.coalesce("reported_revenue", zero)).alias("reported_revenue"))


def open_carts(settled: DataFrame) -> DataFrame:
    """Products that each shopper has put into the cart since the last purchase and not taken out again.

    Units added and removed are netted whatever their order. The price is that of the
    latest addition that has one. A shopper's last purchase is one small row, so the
    join leaves a very busy shopper's events spread over tasks.
    """
    known = settled.where(F.col("user_id").isNotNull())
    last = known.where(type_is(PURCHASE)).groupBy("user_id").agg(F.max("event_time").alias("bought"))
    added = type_is(ADD_TO_CART)
    changes = (known.where((added | type_is(REMOVE_FROM_CART)) & F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
               .join(last, "user_id", "left")
               .where(F.col("bought").isNull() | (F.col("event_time") > F.col("bought"))))
    carts = changes.groupBy("user_id", "product_id").agg(
        F.sum(F.when(added, F.col("quantity")).otherwise(-F.col("quantity"))).cast("long").alias("quantity"),
        F.max(F.when(added, F.col("event_time"))).alias("last_added"),
        to_cents(F.max_by("price", F.when(added & F.col("price").isNotNull(), F.struct("event_time", "event_id")))).alias("price"))
    return carts.where("quantity > 0").select(
        "user_id", "product_id", "quantity", event_timestamp("last_added").alias("last_added"),
        F.col("price").cast("double").alias("unit_price"), money_double(F.col("price") * F.col("quantity")).alias("value"))


def shopper_retention(settled: DataFrame) -> DataFrame:
    """For the new shoppers of each day, how many come back so many days later and how many of those buy."""
    visits = (settled.where(F.col("user_id").isNotNull() & F.col("event_type").isin(*VISIT_TYPES))
              .groupBy("user_id", event_day().alias("day")).agg(F.max(type_is(PURCHASE)).alias("bought")))
    # One row per shopper and day by now.
    since = visits.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    counted = (since.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later"))
               .agg(F.count(F.lit(1)).alias("shoppers"), F.count_if("bought").alias("buyers")))
    everyone = F.max("shoppers").over(Window.partitionBy("first_day"))  # all are there on their first day
    return counted.select(F.col("first_day").cast("string").alias("first_day"), "days_later", "shoppers", "buyers",
                          half_up_ratio("shoppers", everyone, 4).alias("retention"))
