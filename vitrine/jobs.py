"""Runnable jobs over a folder of landed tables.

Each function takes a session and the folder that holds the landed tables
(``shop_events.parquet``, ``log_lines.parquet``, ``topic_records.parquet``,
``alert_puts.parquet``) and returns the job's result as a DataFrame. They are
thin compositions of the plans and operators, so the same building blocks serve
the daily batch, ad-hoc inspection and the continuous queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.keys import compose_row_key
from vitrine.functions.money import line_amount as line_amount_expr
from vitrine.functions.money import money_double, round_half_up, safe_ratio as safe_ratio_expr
from vitrine.functions.text import normalize_category as normalize_category_expr
from vitrine.functions.text import normalize_city as normalize_city_expr
from vitrine.functions.times import (
    event_hour as event_hour_expr,
    event_timestamp as event_timestamp_expr,
    utc_compact_label,
    window_end_after,
)
from vitrine.operators import aggregates, dedup, filters, joins, projections, ranking
from vitrine.plans import (
    alerts,
    baskets,
    cleaning,
    daily_batch,
    quality,
    recommend,
    recovery,
    reports,
    scorecard,
    settled,
    trending,
)
from vitrine.schema import (
    ADD_TO_CART,
    DELIVERY_UPDATE,
    LANDED_COLUMNS,
    NO_UPDATE_STATUS,
    PURCHASE,
    VIEW,
)
from vitrine.sinks.keyed import KeyedTable, scan_reversed
from vitrine.sinks import warehouse
from vitrine.sinks.day_versions import DayVersions
from vitrine.session import scratch_path
from vitrine.sources.quarantine import faulty_lines
from vitrine.sources.topic import decode_json_events as decode_records
from vitrine.tables import ALERT_PUTS, LOG_LINES, SHOP_EVENTS, TOPIC_RECORDS, read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SHOP_EVENTS)


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_events(_events(spark, tables_dir))


# --- cleaning and the daily reports -------------------------------------------------

def _stored_by_day(report: DataFrame, name: str) -> DataFrame:
    """Write a daily table to a new folder, partitioned by dt, and return what was stored."""
    path = scratch_path(report.sparkSession, name)
    report.hint("rebalance", "dt").write.partitionBy("dt").parquet(path)
    return report.sparkSession.read.schema(report.schema).parquet(path).select(*report.columns)


def clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned events of every arrival day."""
    return _stored_by_day(_clean(spark, tables_dir), "clean_events")


def etl_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw, kept and discarded rows per arrival day."""
    return cleaning.etl_audit(_events(spark, tables_dir))


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_by_day(reports.revenue_by_category(_clean(spark, tables_dir)), "revenue_by_category")


def conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_by_day(reports.conversion_funnel(_clean(spark, tables_dir)), "conversion_funnel")


def cart_abandonment_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_by_day(reports.cart_abandonment_by_city(_clean(spark, tables_dir)), "cart_abandonment_by_city")


def delivery_status_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_by_day(reports.delivery_status_by_city(_clean(spark, tables_dir)), "delivery_status_by_city")


def hourly_city_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel counts and rates per day, city and event hour."""
    return reports.hourly_city_funnel(_clean(spark, tables_dir))


def data_quality_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Faults per arrival day: missing fields, copies, unknown types, negative prices."""
    return quality.data_quality_by_day(_events(spark, tables_dir))


def arrival_lateness_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late events land per arrival day."""
    return quality.arrival_lateness_by_day(_events(spark, tables_dir))


def delivery_lead_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from purchase to shipping and delivery, per purchase day."""
    return quality.delivery_lead_times(_clean(spark, tables_dir))


# --- looking back over all days --------------------------------------------------------

def settled_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by day of purchase beside what the daily reports showed."""
    return settled.settled_revenue(_events(spark, tables_dir))


def open_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products still in each shopper's cart, with their latest price."""
    return settled.open_carts(settled.settled_events(_events(spark, tables_dir)))


def shopper_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each day's new shoppers who come back on later days."""
    return settled.shopper_retention(settled.settled_events(_events(spark, tables_dir)))


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for every shopper that the shopper has not bought yet."""
    return recommend.recommend_products(_clean(spark, tables_dir))


# --- sliding windows over raw events --------------------------------------------------

def trending_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five products by views per 2-minute window sliding by 30 s."""
    return trending.trending_products(_events(spark, tables_dir))


def abandoned_cart_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carts worth 200 or more with no purchase per 3-minute window sliding by 30 s."""
    return alerts.abandoned_cart_alerts(_events(spark, tables_dir))


def top_n_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five products by views per hour (tumbling windows)."""
    return trending.top_n_per_window(_events(spark, tables_dir), 3_600_000, None, 5)


# --- filters and projections ----------------------------------------------------------

def filter_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.filter_required_fields(_events(spark, tables_dir)).select(*LANDED_COLUMNS)


def filter_event_type(spark: SparkSession, tables_dir: str,
                      event_type: str = DELIVERY_UPDATE) -> DataFrame:
    return filters.filter_event_type(_events(spark, tables_dir), event_type).select(
        "event_id", "event_type", "user_id", "order_id", "delivery_status", "event_time", "dt")


def filter_valid_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.filter_valid_purchases(_clean(spark, tables_dir))


def filter_present_dimension(spark: SparkSession, tables_dir: str,
                             column: str = "category") -> DataFrame:
    return filters.filter_present_dimension(_events(spark, tables_dir), column).select(
        "event_id", "event_type", "product_id", "category", "dt")


def filter_after_aggregate(spark: SparkSession, tables_dir: str,
                           min_value: float = 200) -> DataFrame:
    """User-days whose cart additions are worth at least ``min_value``."""
    grouped = aggregates.cart_value_per_group(_clean(spark, tables_dir), ["dt", "user_id"])
    kept = filters.filter_after_aggregate(
        grouped, (F.col("cart_adds") > 0)
        & (F.col("cart_value_exact") >= F.lit(min_value).cast("decimal(24,8)")))
    return kept.select("dt", "user_id", F.col("cart_adds").cast("long"),
                       money_double("cart_value_exact").alias("cart_value"))


def project_rename(spark: SparkSession, tables_dir: str, day: str = "2025-11-28") -> DataFrame:
    return projections.project_rename(_events(spark, tables_dir), ["event_id", "event_type", "price"],
                                      {"event_type": "type", "price": "amount"}, {"run_day": day})


def fill_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir).select("event_id", "quantity", "price", "delivery_status")
    return projections.fill_nulls(events, {"quantity": 0, "price": 0.0,
                                           "delivery_status": NO_UPDATE_STATUS})


def case_when(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _events(spark, tables_dir).select(
        "event_id", projections.delayed_flag().alias("delayed"),
        projections.added_value().cast("double").alias("added_value"))


def safe_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _events(spark, tables_dir).select(
        "event_id", safe_ratio_expr("price", "order_total").alias("share"))


def round_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _events(spark, tables_dir).select(
        "event_id", round_half_up("price", 2).alias("price_2"),
        round_half_up(safe_ratio_expr("price", "order_total"), 4).alias("share_4"))


def line_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir).where(F.col("price").isNotNull()
                                              & F.col("quantity").isNotNull())
    return events.select("event_id",
                         line_amount_expr("price", "quantity").cast("double").alias("amount"))


# --- joins ----------------------------------------------------------------------------

def left_join_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-category revenue with distinct orders attached by a left equi-join."""
    purchases = filters.filter_valid_purchases(_clean(spark, tables_dir))
    sums = aggregates.sum_by_key(purchases, ["dt", "category"])
    orders = aggregates.count_distinct_orders(
        purchases.where(F.col("category").isNotNull()), ["dt", "category"])
    return joins.left_join_aggregates(sums, orders, ["dt", "category"]).select(
        "dt", "category", "revenue", "items_sold", "orders")


def anti_join_non_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = _clean(spark, tables_dir)
    holders = dedup.distinct_rows(filters.filter_event_type(clean, ADD_TO_CART),
                                  ["dt", "user_id", "city"])
    buyers = dedup.distinct_rows(filters.filter_valid_purchases(clean), ["dt", "user_id"])
    return joins.anti_join_non_buyers(holders, buyers)


def enrich_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = _clean(spark, tables_dir)
    enriched = joins.enrich_orders(reports.day_orders(clean), reports.order_updates(clean))
    return enriched.select("dt", "order_id", "city", "order_value", "current_status",
                           F.col("delayed").cast("int"))


# --- deduplication and aggregates -------------------------------------------------------

def dedup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir)
    return dedup.dedup_by_key(events, ["dt", "event_id"],
                              cleaning.survivor_order(events.columns)).select(*LANDED_COLUMNS)


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    adds = filters.filter_event_type(_clean(spark, tables_dir), ADD_TO_CART)
    return dedup.distinct_rows(adds, ["dt", "user_id", "city"])


def sum_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.sum_by_key(filters.filter_valid_purchases(_clean(spark, tables_dir)),
                                 ["dt", "category"])


def count_distinct_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.count_distinct_orders(
        filters.filter_valid_purchases(_clean(spark, tables_dir)), ["dt", "category"])


def pivot_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = _clean(spark, tables_dir).where(F.col("category").isNotNull())
    return aggregates.pivot_event_counts(clean, ["dt", "category"], [VIEW, ADD_TO_CART, PURCHASE])


def count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.count_by_key(_clean(spark, tables_dir), ["dt", "city"])


def collapse_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.collapse_order_lines(
        filters.filter_valid_purchases(_clean(spark, tables_dir)))


def ever_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    updates = filters.filter_event_type(_clean(spark, tables_dir), DELIVERY_UPDATE).where(
        F.col("order_id").isNotNull())
    return aggregates.ever_delayed(updates).select("dt", "order_id", F.col("delayed").cast("int"))


def multi_key_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.multi_key_summary(_clean(spark, tables_dir), ["dt", "city", "event_type"])


def filtered_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir).where(F.col("product_id").isNotNull())
    return aggregates.filtered_counts(events, ["dt", "product_id"], aggregates.funnel_counts())


def conditional_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir).where(F.col("user_id").isNotNull())
    return aggregates.cart_added_value(events, ["dt", "user_id"])


def max_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir).where(F.col("user_id").isNotNull())
    return aggregates.max_string(events, ["dt", "user_id"], "city")


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    updates = filters.filter_event_type(_clean(spark, tables_dir), DELIVERY_UPDATE).where(
        F.col("order_id").isNotNull())
    return ranking.latest_row_per_key(updates, ["dt", "order_id"], ["event_time", "event_id"],
                                      ["delivery_status", "event_time"])


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the four landed tables."""
    return aggregates.count_rows({name: read_table(spark, tables_dir, name)
                                  for name in (SHOP_EVENTS, LOG_LINES, TOPIC_RECORDS, ALERT_PUTS)})


# --- ordering -------------------------------------------------------------------------------

def sort_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The abandonment report numbered by day, then rate descending, then city."""
    report = reports.cart_abandonment_by_city(_clean(spark, tables_dir))
    return ranking.sort_with_position(
        report, "dt", [F.col("abandonment_rate").desc(), F.col("city").asc_nulls_first()])


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    report = reports.delivery_status_by_city(_clean(spark, tables_dir))
    return ranking.preview_rows(report, [F.col("dt").asc_nulls_first(),
                                         F.col("city").asc_nulls_first(),
                                         F.col("current_status").asc_nulls_first()], n)


# --- scalar functions over distinct values --------------------------------------------------

def normalize_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    cities = _events(spark, tables_dir).select("city").distinct()
    return cities.select("city", normalize_city_expr("city").alias("city_clean"))


def normalize_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    cats = _events(spark, tables_dir).select("category").distinct()
    return cats.select("category", normalize_category_expr("category").alias("category_clean"))


def _event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _events(spark, tables_dir).where(F.col("event_time").isNotNull()).select(
        "event_time").distinct()


def event_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _event_times(spark, tables_dir).select("event_time",
                                                  event_hour_expr("event_time").alias("hour"))


def event_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _event_times(spark, tables_dir).select(
        "event_time", event_timestamp_expr("event_time").alias("ts"))


def format_window_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    ends = window_end_after("event_time", 30_000)
    return _event_times(spark, tables_dir).select(
        "event_time", event_timestamp_expr(ends).alias("window_end"),
        utc_compact_label(ends).alias("label"))


def event_row_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir).where(F.col("event_time").isNotNull())
    return events.select("event_id",
                         compose_row_key("user_id", utc_compact_label("event_time")).alias("rowkey"))


def stringify_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.alert_text_values(abandoned_cart_alerts(spark, tables_dir))


def pack_struct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.alert_keyed_layout(abandoned_cart_alerts(spark, tables_dir))


# --- shoppers and baskets ---------------------------------------------------------------------

def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products bought in the same order, with their lift over chance."""
    return baskets.products_bought_together(filters.filter_valid_purchases(_clean(spark, tables_dir)))


def cart_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When alerted carts were bought after all."""
    return recovery.cart_recovery(abandoned_cart_alerts(spark, tables_dir), _events(spark, tables_dir))


# --- topic records ---------------------------------------------------------------------------

def decode_json_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_records(read_table(spark, tables_dir, TOPIC_RECORDS))


# --- keyed tables ------------------------------------------------------------------------------

def _imported_alert_puts(spark: SparkSession, tables_dir: str) -> KeyedTable:
    table = KeyedTable(spark, scratch_path(spark, "keyed-alerts"))
    table.put_batches(read_table(spark, tables_dir, ALERT_PUTS))
    return table


def upsert_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve keyed alert writes after merging them into sorted runs."""
    table = _imported_alert_puts(spark, tables_dir)
    table.compact()
    return table.resolved()


def lookup_by_key_prefix(spark: SparkSession, tables_dir: str,
                         user: str = "U999000001") -> DataFrame:
    return _imported_alert_puts(spark, tables_dir).lookup_prefix(user + "#")


def scan_keys_forward(spark: SparkSession, tables_dir: str, limit: int = 3) -> DataFrame:
    return _imported_alert_puts(spark, tables_dir).scan_forward(limit)


def count_keyed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = _imported_alert_puts(spark, tables_dir)
    return table.count_keys()


def scan_keys_reversed(spark: SparkSession, tables_dir: str, limit: int = 5) -> DataFrame:
    """The last keys of the trending table: newest window, worst rank first."""
    return scan_reversed(trending_products(spark, tables_dir), limit)


# --- warehouse -------------------------------------------------------------------------------

def _publish_shop_events(spark: SparkSession, tables_dir: str, database: str) -> list[str]:
    """Publish the five daily tables for every arrival day of the landed events.

    A database created here lives below the checkpoint root, the shared folder.
    """
    warehouse.ensure_database(spark, database, scratch_path(spark, "warehouse") + f"/{database}.db")
    events = _events(spark, tables_dir)
    days = sorted(r.dt for r in events.select("dt").distinct().collect())
    daily_batch.publish_daily_tables(spark, events, database, days)
    return days


def warehouse_catalog(spark: SparkSession, tables_dir: str,
                      database: str = warehouse.DEFAULT_DATABASE) -> DataFrame:
    """Publish the five daily tables from the landed events, then list the database."""
    _publish_shop_events(spark, tables_dir, database)
    return warehouse.list_tables(spark, database)


def query_warehouse(spark: SparkSession, tables_dir: str,
                    database: str = warehouse.DEFAULT_DATABASE) -> DataFrame:
    """Revenue across all published days, largest first."""
    days = _publish_shop_events(spark, tables_dir, database)
    return warehouse.query_warehouse(
        spark, f"SELECT dt, category, revenue, orders FROM `{database}`.revenue_by_category "
               f"WHERE dt IN ({', '.join(repr(d) for d in days)}) ORDER BY revenue DESC")


def quarantine_log_lines(spark: SparkSession, tables_dir: str, database: str = "log_quarantine") -> DataFrame:
    """Set aside the faulty lines of every arrival day; a rerun replaces its days only."""
    lines = read_table(spark, tables_dir, LOG_LINES)
    days = sorted(row.dt for row in lines.select("dt").distinct().collect())
    faulty = faulty_lines(lines)
    warehouse.ensure_database(spark, database, scratch_path(spark, "quarantine") + f"/{database}.db")
    warehouse.replace_days(spark, faulty, database, "faulty_lines", days)
    return spark.table(f"{database}.faulty_lines").where(F.col("dt").isin(days)).select(*faulty.columns)


def warehouse_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every arrival day in a session of its own, then read the days back in another."""
    root = scratch_path(spark, "day-versions")
    for row in _events(spark, tables_dir).select("dt").distinct().collect():
        run = spark.newSession()
        scorecard.publish_day(DayVersions(run, root), _events(run, tables_dir), row.dt)
    return scorecard.scorecard(DayVersions(spark, root))
