"""Grouped aggregates over events.

All of them are hash or sort aggregates with a partial (map-side) phase, so a
hot key such as the most viewed product is reduced to one row per task before
the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.money import exact_amount, line_amount, money_double
from vitrine.schema import ADD_TO_CART, DELAYED_STATUS, PURCHASE, VIEW


def count_where(predicate: Column) -> Column:
    """Rows satisfying ``predicate`` (a ``COUNT(*) FILTER``); a null predicate counts as false."""
    return F.count_if(F.coalesce(predicate, F.lit(False)))


def type_is(event_type: str) -> Column:
    return F.col("event_type") == F.lit(event_type)


def sum_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Revenue (prices rounded to cents, summed exactly) and units per key."""
    return (df.groupBy(*keys)
              .agg(money_double(F.sum(line_amount("price", "quantity"))).alias("revenue"),
                   F.sum("quantity").cast("long").alias("items_sold")))


def count_distinct_orders(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exact number of distinct non-null order ids per key (0 when all are null)."""
    return df.groupBy(*keys).agg(F.count_distinct("order_id").alias("orders"))


def pivot_event_counts(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One count column per listed event type. The value list is given, so no pass
    over the data is needed to discover it; a zero count is an empty (null) cell."""
    return df.groupBy(*keys).pivot("event_type", list(values)).count()


def count_by_key(df: DataFrame, keys: Sequence[str], name: str = "events") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def collapse_order_lines(purchases: DataFrame, keys: Sequence[str] = ("dt", "order_id")) -> DataFrame:
    """Purchase lines to orders: least non-null city, greatest order total, line count.

    The order total is repeated on every line, so it is taken once (max), never summed.
    """
    return (purchases.groupBy(*keys)
                     .agg(F.min("city").alias("city"),
                          F.max("order_total").alias("order_value"),
                          F.count(F.lit(1)).alias("lines")))


def ever_flag(df: DataFrame, keys: Sequence[str], predicate: Column, name: str) -> DataFrame:
    """1 when any row of the group satisfies ``predicate``, else 0."""
    return df.groupBy(*keys).agg(
        F.max(F.when(F.coalesce(predicate, F.lit(False)), 1).otherwise(0)).alias(name))


def ever_delayed(updates: DataFrame, keys: Sequence[str] = ("dt", "order_id")) -> DataFrame:
    """Orders ever reported with the exact delayed status."""
    return ever_flag(updates, keys, F.col("delivery_status") == F.lit(DELAYED_STATUS), "delayed")


def multi_key_summary(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Row count, units and exact value per key; sums over no values are null."""
    return (df.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("events"),
                   F.sum("quantity").cast("long").alias("units"),
                   money_double(F.sum(line_amount("price", "quantity"))).alias("value")))


def filtered_counts(df: DataFrame, keys: Sequence[str],
                    counts: Mapping[str, Column]) -> DataFrame:
    """Several filtered counts in one pass over the input."""
    return df.groupBy(*keys).agg(*[count_where(p).alias(name) for name, p in counts.items()])


def funnel_counts() -> dict[str, Column]:
    """Views, cart additions and purchases, matched exactly on the event type."""
    return {"views": type_is(VIEW), "cart_adds": type_is(ADD_TO_CART),
            "purchases": type_is(PURCHASE)}


def conditional_sum(df: DataFrame, keys: Sequence[str], predicate: Column, amount: Column,
                    name: str) -> DataFrame:
    """Sum of ``amount`` over rows satisfying ``predicate``; other rows add 0."""
    return df.groupBy(*keys).agg(
        F.sum(F.when(F.coalesce(predicate, F.lit(False)) & amount.isNotNull(), amount)
              .otherwise(F.lit(0))).alias(name))


def cart_added_value(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exact value of cart additions per key (unrounded prices), rounded to cents at the end."""
    amount = exact_amount("price") * F.col("quantity").cast("decimal(10,0)")
    summed = conditional_sum(df, keys, type_is(ADD_TO_CART), amount, "added_value")
    return summed.withColumn("added_value", money_double("added_value"))


def max_string(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Greatest non-null value per key by UTF-8 byte order; null when all are null."""
    return df.groupBy(*keys).agg(F.max(column).alias(column))


def cart_value_per_group(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cart additions and their exact unrounded value per key (null when no priced add)."""
    adds = type_is(ADD_TO_CART)
    return df.groupBy(*keys).agg(
        count_where(adds).alias("cart_adds"),
        F.sum(F.when(adds, exact_amount("price") * F.col("quantity").cast("decimal(10,0)")))
         .alias("cart_value_exact"))


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each named table, as ``(table_name, rows)``.

    Each count is a global aggregate that Parquet answers from footers.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
