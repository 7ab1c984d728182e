"""Every batch query equals its DuckDB statement, on the regular and on the odd tables."""

from __future__ import annotations

import pytest

from tests.comparing import assert_same_rows
from vitrine import jobs
from vitrine.functions import equivalent_sql as function_sql
from vitrine.operators import equivalent_sql as operator_sql
from vitrine.plans import equivalent_sql as plan_sql
from vitrine.sinks import equivalent_sql as sink_sql
from vitrine.sources import equivalent_sql as source_sql

CASES = [
    ("clean_events", jobs.clean_events, plan_sql.CLEAN_EVENTS_SQL),
    ("revenue_by_category", jobs.revenue_by_category, plan_sql.REVENUE_BY_CATEGORY_SQL),
    ("conversion_funnel", jobs.conversion_funnel, plan_sql.CONVERSION_FUNNEL_SQL),
    ("cart_abandonment_by_city", jobs.cart_abandonment_by_city,
     plan_sql.CART_ABANDONMENT_BY_CITY_SQL),
    ("delivery_status_by_city", jobs.delivery_status_by_city, plan_sql.DELIVERY_STATUS_BY_CITY_SQL),
    ("etl_audit", jobs.etl_audit, plan_sql.ETL_AUDIT_SQL),
    ("trending_products", jobs.trending_products, plan_sql.TRENDING_PRODUCTS_SQL),
    ("abandoned_cart_alerts", jobs.abandoned_cart_alerts, plan_sql.ABANDONED_CART_ALERTS_SQL),
    ("top_n_per_window", jobs.top_n_per_window, plan_sql.TOP_N_PER_WINDOW_SQL),
    ("data_quality_by_day", jobs.data_quality_by_day, plan_sql.DATA_QUALITY_BY_DAY_SQL),
    ("arrival_lateness_by_day", jobs.arrival_lateness_by_day, plan_sql.ARRIVAL_LATENESS_BY_DAY_SQL),
    ("decode_json_events", jobs.decode_json_events, source_sql.DECODE_JSON_EVENTS_SQL),
    ("delivery_lead_times", jobs.delivery_lead_times, plan_sql.DELIVERY_LEAD_TIMES_SQL),
    ("hourly_city_funnel", jobs.hourly_city_funnel, plan_sql.HOURLY_CITY_FUNNEL_SQL),
    ("filter_required_fields", jobs.filter_required_fields, operator_sql.FILTER_REQUIRED_FIELDS_SQL),
    ("filter_event_type", jobs.filter_event_type, operator_sql.FILTER_EVENT_TYPE_SQL),
    ("filter_valid_purchases", jobs.filter_valid_purchases, operator_sql.FILTER_VALID_PURCHASES_SQL),
    ("filter_present_dimension", jobs.filter_present_dimension,
     operator_sql.FILTER_PRESENT_DIMENSION_SQL),
    ("filter_after_aggregate", jobs.filter_after_aggregate, operator_sql.FILTER_AFTER_AGGREGATE_SQL),
    ("project_rename", jobs.project_rename, operator_sql.PROJECT_RENAME_SQL),
    ("fill_nulls", jobs.fill_nulls, operator_sql.FILL_NULLS_SQL),
    ("case_when", jobs.case_when, operator_sql.CASE_WHEN_SQL),
    ("safe_ratio", jobs.safe_ratio, operator_sql.SAFE_RATIO_SQL),
    ("round_measures", jobs.round_measures, operator_sql.ROUND_MEASURES_SQL),
    ("line_amount", jobs.line_amount, operator_sql.LINE_AMOUNT_SQL),
    ("left_join_aggregates", jobs.left_join_aggregates, operator_sql.LEFT_JOIN_AGGREGATES_SQL),
    ("anti_join_non_buyers", jobs.anti_join_non_buyers, operator_sql.ANTI_JOIN_NON_BUYERS_SQL),
    ("enrich_orders", jobs.enrich_orders, operator_sql.ENRICH_ORDERS_JOB_SQL),
    ("dedup_by_key", jobs.dedup_by_key, operator_sql.DEDUP_BY_KEY_SQL),
    ("distinct_rows", jobs.distinct_rows, operator_sql.DISTINCT_ROWS_SQL),
    ("sum_by_key", jobs.sum_by_key, operator_sql.SUM_BY_KEY_SQL),
    ("count_distinct_orders", jobs.count_distinct_orders, operator_sql.COUNT_DISTINCT_ORDERS_SQL),
    ("pivot_event_counts", jobs.pivot_event_counts, operator_sql.PIVOT_EVENT_COUNTS_SQL),
    ("count_by_key", jobs.count_by_key, operator_sql.COUNT_BY_KEY_SQL),
    ("collapse_order_lines", jobs.collapse_order_lines, operator_sql.COLLAPSE_ORDER_LINES_SQL),
    ("ever_flag", jobs.ever_flag, operator_sql.EVER_FLAG_SQL),
    ("multi_key_summary", jobs.multi_key_summary, operator_sql.MULTI_KEY_SUMMARY_SQL),
    ("filtered_counts", jobs.filtered_counts, operator_sql.FILTERED_COUNTS_SQL),
    ("conditional_sum", jobs.conditional_sum, operator_sql.CONDITIONAL_SUM_SQL),
    ("max_string", jobs.max_string, operator_sql.MAX_STRING_SQL),
    ("latest_per_key", jobs.latest_per_key, operator_sql.LATEST_PER_KEY_SQL),
    ("count_rows", jobs.count_rows, operator_sql.COUNT_ROWS_SQL),
    ("normalize_city", jobs.normalize_city, function_sql.NORMALIZE_CITY_SQL),
    ("normalize_category", jobs.normalize_category, function_sql.NORMALIZE_CATEGORY_SQL),
    ("event_hour", jobs.event_hour, function_sql.EVENT_HOUR_SQL),
    ("event_timestamp", jobs.event_timestamp, function_sql.EVENT_TIMESTAMP_SQL),
    ("format_window_end", jobs.format_window_end, function_sql.FORMAT_WINDOW_END_SQL),
    ("compose_row_key", jobs.event_row_keys, function_sql.COMPOSE_ROW_KEY_SQL),
    ("stringify_values", jobs.stringify_values, function_sql.STRINGIFY_VALUES_SQL),
    ("pack_struct", jobs.pack_struct, function_sql.PACK_STRUCT_SQL),
    ("upsert_by_key", jobs.upsert_by_key, sink_sql.UPSERT_BY_KEY_SQL),
    ("lookup_by_key_prefix", jobs.lookup_by_key_prefix, sink_sql.LOOKUP_BY_KEY_PREFIX_SQL),
    ("count_keyed_rows", jobs.count_keyed_rows, sink_sql.COUNT_KEYED_ROWS_SQL),
    ("query_warehouse", jobs.query_warehouse, sink_sql.QUERY_WAREHOUSE_SQL),
    ("products_bought_together", jobs.products_bought_together, plan_sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ("cart_recovery", jobs.cart_recovery, plan_sql.CART_RECOVERY_SQL),
    ("settled_revenue", jobs.settled_revenue, plan_sql.SETTLED_REVENUE_SQL),
    ("open_carts", jobs.open_carts, plan_sql.OPEN_CARTS_SQL),
    ("shopper_retention", jobs.shopper_retention, plan_sql.SHOPPER_RETENTION_SQL),
    ("quarantine_log_lines", jobs.quarantine_log_lines, source_sql.FAULTY_LINES_SQL),
    ("warehouse_scorecard", jobs.warehouse_scorecard, plan_sql.WAREHOUSE_SCORECARD_SQL),
    ("warehouse_catalog", jobs.warehouse_catalog, sink_sql.WAREHOUSE_CATALOG_SQL),
]

ORDERED = [
    ("sort_report", jobs.sort_report,
     operator_sql.sort_report_sql(plan_sql.CART_ABANDONMENT_BY_CITY_SQL)),
    ("preview_rows", jobs.preview_rows,
     operator_sql.preview_rows_sql(plan_sql.DELIVERY_STATUS_BY_CITY_SQL)),
    ("scan_keys_forward", jobs.scan_keys_forward, sink_sql.SCAN_KEYS_FORWARD_SQL),
    ("scan_keys_reversed", jobs.scan_keys_reversed, sink_sql.SCAN_KEYS_REVERSED_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd, name, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


@pytest.mark.parametrize("name,job,sql", ORDERED, ids=[c[0] for c in ORDERED])
def test_ordered_matches_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql, ordered=True)
