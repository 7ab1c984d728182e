"""The four daily reports over cleaned events.

Every grouping and join key starts with ``dt``, so one arrival day gives that
day's report and a backfill of many days is still a single job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.money import half_up_ratio, line_amount, money_double
from vitrine.operators.aggregates import count_where, funnel_counts, type_is
from vitrine.operators.filters import filter_event_type, filter_valid_purchases, valid_purchase
from vitrine.schema import ADD_TO_CART, DELAYED_STATUS, DELIVERY_UPDATE, NO_UPDATE_STATUS

REVENUE_COLUMNS = ["dt", "category", "revenue", "items_sold", "orders", "avg_item_price"]
DELIVERY_COLUMNS = ["dt", "city", "current_status", "orders", "total_value", "delayed_orders"]


def revenue_by_category(clean: DataFrame) -> DataFrame:
    """Revenue, units, distinct orders and mean unit price per day and category.

    One aggregate over valid purchases: revenue is the exact sum of cent-rounded
    prices times quantities, so a null category keeps its own orders count; the
    mean unit price is the rounded revenue over units, rounded half up.
    """
    purchases = filter_valid_purchases(clean)
    summed = (purchases.groupBy("dt", "category")
                       .agg(F.sum(line_amount("price", "quantity")).alias("_revenue"),
                            F.sum("quantity").cast("long").alias("items_sold"),
                            F.count_distinct("order_id").alias("orders")))
    revenue_cents = (F.round(F.col("_revenue"), 2) * 100).cast("long")
    return summed.select(
        "dt", "category",
        money_double("_revenue").alias("revenue"),
        "items_sold", "orders",
        half_up_ratio(revenue_cents, F.col("items_sold"), 0).alias("_avg_cents"),
    ).withColumn("avg_item_price", F.col("_avg_cents") / 100.0).select(*REVENUE_COLUMNS)


def conversion_funnel(clean: DataFrame) -> DataFrame:
    """Event counts per step and the two step rates per day and category.

    Events, not users, are counted and no step order is imposed, so rates may
    exceed 1; a zero divisor gives a null rate.
    """
    counted = (clean.where(F.col("category").isNotNull())
                    .groupBy("dt", "category")
                    .agg(*[count_where(p).alias(name) for name, p in funnel_counts().items()]))
    return counted.select(
        "dt", "category", "views", "cart_adds", "purchases",
        half_up_ratio("cart_adds", "views", 4).alias("view_to_cart_rate"),
        half_up_ratio("purchases", "cart_adds", 4).alias("cart_to_purchase_rate"))


def hourly_city_funnel(clean: DataFrame) -> DataFrame:
    """Views, cart additions and purchases per day, city and event hour (UTC), with
    the two step rates, to show when each city's shoppers convert. One aggregate;
    events, not users, are counted."""
    counted = (clean.groupBy("dt", "city", "hour")
                    .agg(*[count_where(p).alias(name) for name, p in funnel_counts().items()]))
    return counted.select(
        "dt", "city", "hour", "views", "cart_adds", "purchases",
        half_up_ratio("cart_adds", "views", 4).alias("view_to_cart_rate"),
        half_up_ratio("purchases", "cart_adds", 4).alias("cart_to_purchase_rate"))


def cart_abandonment_by_city(clean: DataFrame) -> DataFrame:
    """Share of cart holders per day and city who made no valid purchase that day.

    A cart holder is a distinct ``(user_id, city)`` with an addition. One
    aggregate per ``(dt, user_id, city)`` records whether the pair added and
    whether it bought; a window over each ``(dt, user_id)`` then spreads "bought
    anywhere that day" to all of the user's cities. The window only sees the
    few pairs of one shopper, and no join against a buyer list is needed.
    """
    pairs = (clean.where(type_is(ADD_TO_CART) | valid_purchase())
                  .groupBy("dt", "user_id", "city")
                  .agg(F.max(type_is(ADD_TO_CART)).alias("_added"),
                       F.max(valid_purchase()).alias("_bought")))
    user_day = Window.partitionBy("dt", "user_id")
    flagged = (pairs.withColumn("_buyer", F.col("user_id").isNotNull()
                                & F.max("_bought").over(user_day))
                    .where(F.col("_added")))
    counted = (flagged.groupBy("dt", "city")
                      .agg(F.count(F.lit(1)).alias("users_with_cart"),
                           count_where(~F.col("_buyer")).alias("users_abandoned")))
    return counted.select(
        "dt", "city", "users_with_cart", "users_abandoned",
        half_up_ratio("users_abandoned", "users_with_cart", 4).alias("abandonment_rate"))


def order_updates(clean: DataFrame) -> DataFrame:
    """One row per ``(dt, order_id)`` with updates: latest status by
    ``(event_time, event_id)`` and the ever-delayed flag, from one aggregate."""
    updates = filter_event_type(clean, DELIVERY_UPDATE).where(F.col("order_id").isNotNull())
    return (updates.groupBy("dt", "order_id")
                   .agg(F.max_by("delivery_status", F.struct("event_time", "event_id"))
                         .alias("current_status"),
                        F.max(F.when(F.col("delivery_status") == F.lit(DELAYED_STATUS), 1)
                               .otherwise(0)).alias("delayed")))


def day_orders(clean: DataFrame) -> DataFrame:
    """The day's orders from valid purchases: least city and greatest total.

    All purchases without an order id form one pseudo-order per day.
    """
    return (filter_valid_purchases(clean)
            .groupBy("dt", "order_id")
            .agg(F.min("city").alias("city"), F.max("order_total").alias("order_value")))


def order_summary(clean: DataFrame) -> DataFrame:
    """Each day's orders with their latest status and delayed flag, in one aggregate.

    Purchase lines and delivery updates of an order meet in the same
    ``(dt, order_id)`` group, so one shuffle of the cleaned events yields the
    order's city (least) and value (greatest total) from its valid purchase
    lines, the status of its update with the greatest ``(event_time, event_id)``
    and whether any update was exactly the delayed label. Purchases without an
    order id form one pseudo-order per day, which never has updates. Groups
    without a valid purchase are not orders and are dropped.
    """
    purchase = valid_purchase()
    update = (F.col("event_type") == F.lit(DELIVERY_UPDATE)) & F.col("order_id").isNotNull()
    relevant = clean.where(purchase | update)
    grouped = relevant.groupBy("dt", "order_id").agg(
        F.max(purchase).alias("_is_order"),
        F.min(F.when(purchase, F.col("city"))).alias("city"),
        F.max(F.when(purchase, F.col("order_total"))).alias("order_value"),
        F.max(update).alias("_has_update"),
        F.max_by(F.col("delivery_status"), F.when(update, F.struct("event_time", "event_id")))
         .alias("_latest"),
        F.max(F.when(update & (F.col("delivery_status") == F.lit(DELAYED_STATUS)), 1)
               .otherwise(0)).alias("delayed"))
    return (grouped.where(F.col("_is_order"))
                   .select("dt", "order_id", "city", "order_value",
                           F.when(F.col("_has_update"), F.col("_latest"))
                            .otherwise(F.lit(NO_UPDATE_STATUS)).alias("current_status"),
                           "delayed"))


def delivery_status_by_city(clean: DataFrame) -> DataFrame:
    """Orders, value and delayed orders per day, city and latest delivery status.

    Updates of orders bought on other days are ignored; orders without updates
    are reported under the no-update label.
    """
    return (order_summary(clean).groupBy("dt", "city", "current_status")
                    .agg(F.count(F.lit(1)).alias("orders"),
                         money_double(F.sum(F.col("order_value").cast("decimal(24,8)")))
                          .alias("total_value"),
                         F.sum("delayed").cast("long").alias("delayed_orders"))
                    .select(*DELIVERY_COLUMNS))
