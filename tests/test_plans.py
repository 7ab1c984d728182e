"""Plan properties that keep the jobs fast at scale, and results that do not
depend on partitioning or row order."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from tests.comparing import norm, sort_key
from vitrine import jobs
from vitrine.plans import cleaning, reports
from vitrine.session import session_conf
from vitrine.tables import SHOP_EVENTS, read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")
CHEAP_JOBS = [name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if fn.__module__ == jobs.__name__ and not name.startswith("_")
              and name not in ("warehouse_catalog", "query_warehouse", "upsert_by_key",
                               "lookup_by_key_prefix", "scan_keys_forward", "count_keyed_rows")]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CHEAP_JOBS)
def test_no_python_evaluation(spark, sf0001, name):
    plan = physical(getattr(jobs, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_cleaning_limits_copies_before_the_shuffle(spark, sf0001):
    with session_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = physical(cleaning.clean_events(read_table(spark, sf0001, SHOP_EVENTS)))
    below_shuffle = plan.split("Exchange hashpartitioning(dt", 1)[1]
    assert "WindowGroupLimit" in below_shuffle
    assert "PushedFilters: [IsNotNull(event_id), IsNotNull(event_type), IsNotNull(event_time)" \
        in below_shuffle


def test_window_jobs_read_only_their_columns(spark, sf0001):
    plan = physical(jobs.trending_products(spark, sf0001))
    assert "ReadSchema: struct<event_type:string,product_id:string,category:string," \
           "event_time:bigint>" in plan
    plan = physical(jobs.abandoned_cart_alerts(spark, sf0001))
    assert "session_id" not in plan.split("ReadSchema:")[1].split(">")[0]


def test_only_cart_events_are_expanded_into_windows(spark, sf0001):
    plan = physical(jobs.abandoned_cart_alerts(spark, sf0001))
    expanded = [part for part in plan.split("FileScan")[1:] if "price" in part.split("ReadSchema:")[1]]
    pushed = [part.split("PushedFilters:")[1].split("ReadSchema:")[0] for part in expanded]
    assert pushed and all("event_type" in filters for filters in pushed)


def rows(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=sort_key)


@pytest.mark.parametrize("report", [reports.revenue_by_category, reports.conversion_funnel,
                                    reports.cart_abandonment_by_city,
                                    reports.delivery_status_by_city])
def test_reports_ignore_partitioning_and_order(spark, odd, report):
    events = read_table(spark, odd, SHOP_EVENTS)
    expected = rows(report(cleaning.clean_events(events)))
    shuffled = events.orderBy(F.xxhash64("event_id", "arrival_time", "city")).repartition(7)
    with session_conf(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert rows(report(cleaning.clean_events(shuffled))) == expected


def test_count_laws(spark, odd):
    events = read_table(spark, odd, SHOP_EVENTS)
    for r in reports.cart_abandonment_by_city(cleaning.clean_events(events)).collect():
        assert 0 <= r.users_abandoned <= r.users_with_cart
    for r in cleaning.etl_audit(events).collect():
        assert 0 <= r.kept <= r.raw and r.discarded == r.raw - r.kept


@pytest.mark.parametrize("name", ["anti_join_non_buyers", "left_join_aggregates", "enrich_orders"])
def test_two_branch_jobs_share_the_cleaning_shuffle(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    df.collect()
    assert "ReusedExchange" in physical(df)
