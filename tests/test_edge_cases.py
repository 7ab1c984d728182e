"""Hand-built days with exact expected rows.

All rows below are made up for the tests. Times are seconds after
2024-01-01 10:00:00 UTC unless stated otherwise.
"""

from __future__ import annotations

import json
import os

import pytest

from vitrine.plans import cleaning, reports
from vitrine.plans.daily_batch import days_present, run_daily_batch
from vitrine.plans.trending import trending_products
from vitrine.sources.raw_files import scan_json_day

BASE_MS = 1704103200000  # 2024-01-01 10:00:00 UTC
DAY = "2024-01-01"
FIELDS = ["event_id", "event_type", "user_id", "city", "product_id", "category", "price",
          "quantity", "order_id", "order_total", "delivery_status"]

# id, type, user, city, product, category, price, qty, order, total, status, t
DAY_ROWS = [
    ("e01", "view", "U1", " recife ", "sku1", " Livros", 10.00, None, None, None, None, 0),
    ("e02", "view", "U2", "SÃO PAULO", "sku1", "livros", 10.00, None, None, None, None, 5),
    ("e03", "add_to_cart", "U1", "Recife", "sku1", "livros", 10.00, 2, None, None, None, 10),
    ("e03", "add_to_cart", "U1", "Recife", "sku1", "livros", 10.00, 2, None, None, None, 10),
    ("e04", "add_to_cart", "U2", "São Paulo", "sku2", "casa", 150.00, 2, None, None, None, 15),
    ("e05", "add_to_cart", "U3", "Recife", "sku1", "livros", 10.00, 1, None, None, None, 20),
    ("e06", "purchase", "U1", "Recife", "sku1", "livros", 10.00, 2, "ord1", 45.50, None, 25),
    ("e07", "purchase", "U1", "Recife", "sku3", "moda", 25.50, 1, "ord1", 45.50, None, 25),
    ("e08", "purchase", "U3", "Recife", "sku1", "livros", None, 1, "ord2", 10.00, None, 30),
    ("e09", "purchase", "U4", "Manaus", "sku4", None, 5.00, 3, "ord3", 15.00, None, 35),
    ("e10", "delivery_update", "U1", "Recife", None, None, None, None, "ord1", None, "enviado", 60),
    ("e11", "delivery_update", "U1", "Recife", None, None, None, None, "ord1", None, "atrasado", 50),
    ("e12", "delivery_update", "U5", "Manaus", None, None, None, None, "ord9", None, "entregue", 70),
    ("e13", "remove_from_cart", "U2", "São Paulo", "sku5", "beleza", 20.00, 1, None, None, None, 40),
    (None, "view", "U1", "Recife", "sku1", "livros", 10.00, None, None, None, None, 45),
    ("e14", "view", "U1", "Recife", "sku1", "livros", 10.00, None, None, None, None, None),
]


def line(row) -> str:
    *values, t = row
    event = dict(zip(FIELDS, values))
    event["event_time"] = None if t is None else BASE_MS + t * 1000
    return json.dumps(event, ensure_ascii=False)


@pytest.fixture()
def raw_root(tmp_path):
    """One arrival day of landed logs: the rows above, a malformed line, blank
    lines and an unfinished file that must be skipped."""
    day = tmp_path / "raw" / f"dt={DAY}"
    day.mkdir(parents=True)
    lines = [line(r) for r in DAY_ROWS] + ["{broken", "", "   "]
    (day / "events-1.json").write_text("\n".join(lines) + "\n", encoding="utf-8")
    (day / "_events-2.json.tmp").write_text(line(DAY_ROWS[0]).replace("e01", "zz") + "\n")
    return str(tmp_path / "raw")


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda t: tuple((v is None, str(v)) for v in t))


def test_scan_skips_unfinished_and_blank(spark, raw_root):
    raw = scan_json_day(spark, raw_root, DAY)
    assert raw.count() == 17
    assert raw.where("event_id = 'zz'").count() == 0
    assert days_present(spark, raw_root) == [DAY]


def test_missing_day_fails(spark, raw_root):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        scan_json_day(spark, raw_root, "2024-01-02").count()


def test_cleaning_and_audit(spark, raw_root):
    raw = scan_json_day(spark, raw_root, DAY)
    clean = cleaning.clean_events(raw)
    assert clean.count() == 13
    assert {r.hour for r in clean.collect()} == {10}
    assert rows(cleaning.etl_audit(raw), "dt", "raw", "kept", "discarded") == [(DAY, 17, 13, 4)]
    cities = {r.city for r in clean.select("city").collect()}
    assert cities == {"Recife", "São Paulo", "Manaus"}


def test_reports(spark, raw_root):
    clean = cleaning.clean_events(scan_json_day(spark, raw_root, DAY))
    revenue = reports.revenue_by_category(clean)
    assert rows(revenue, "category", "revenue", "items_sold", "orders", "avg_item_price") == [
        ("livros", 20.0, 2, 1, 10.0), ("moda", 25.5, 1, 1, 25.5), (None, 15.0, 3, 1, 5.0)]
    funnel = reports.conversion_funnel(clean)
    assert rows(funnel, "category", "views", "cart_adds", "purchases", "view_to_cart_rate",
                "cart_to_purchase_rate") == [
        ("beleza", 0, 0, 0, None, None), ("casa", 0, 1, 0, None, 0.0),
        ("livros", 2, 2, 2, 1.0, 1.0), ("moda", 0, 0, 1, None, None)]
    abandonment = reports.cart_abandonment_by_city(clean)
    assert rows(abandonment, "city", "users_with_cart", "users_abandoned", "abandonment_rate") == [
        ("Recife", 2, 1, 0.5), ("São Paulo", 1, 1, 1.0)]
    delivery = reports.delivery_status_by_city(clean)
    assert rows(delivery, "city", "current_status", "orders", "total_value", "delayed_orders") == [
        ("Manaus", "sem_atualizacao", 1, 15.0, 0), ("Recife", "enviado", 1, 45.5, 1)]


SCHEMA = ("event_id string, event_type string, user_id string, city string, product_id string, "
          "category string, price double, quantity int, event_time bigint")
MIDNIGHT_MS = 1704067200000  # 2024-01-01 00:00:00 UTC


def events(spark, specs):
    data = [(f"x{i}", t, u, "Recife", p, "cat" if p else None, price, q, MIDNIGHT_MS + s * 1000)
            for i, (t, u, p, price, q, s) in enumerate(specs)]
    return spark.createDataFrame(data, SCHEMA)


def test_trending_ranks_and_keys(spark):
    specs = ([("view", "U1", "sku1", 1.0, None, 10)] * 3 + [("view", "U1", "sku2", 1.0, None, 10)] * 2
             + [("view", "U1", "sku3", 1.0, None, 10)] * 2 + [("view", "U1", "sku4", 1.0, None, 10)]
             + [("add_to_cart", "U1", "sku5", 1.0, 1, 10), ("add_to_cart", "U1", "sku6", 1.0, 1, 10),
                ("delivery_update", "U1", None, None, None, 10)])
    result = trending_products(events(spark, specs)).orderBy("rowkey").collect()
    assert len(result) == 20
    assert result[0].rowkey == "20240101000030#1"
    by_end = {}
    for r in result:
        by_end.setdefault(r.rowkey.split("#")[0], []).append((r.ranking, r.product_id))
    assert sorted(by_end) == ["20240101000030", "20240101000100", "20240101000130",
                              "20240101000200"]
    for ranked in by_end.values():
        assert [p for _, p in sorted(ranked)] == ["sku1", "sku2", "sku3", "sku4", "sku5"]


def test_scan_types_fields_strictly_where_spark_can(spark, tmp_path):
    """Made-up lines with numbers sent as text, escapes, extra fields and junk."""
    day = tmp_path / "raw" / "dt=2024-01-03"
    day.mkdir(parents=True)
    lines = [
        '{"event_id": "q1", "price": "49,90", "quantity": "2", "event_time": "123"}',
        '{"event_id": "q2", "city": "S\\u00e3o Paulo", "price": 49, "quantity": 2, '
        '"event_time": 1704103200000, "app_version": "9.1", "referrer": "' + "x" * 5000 + '"}',
        '{"event_id": "q3", "event_time": 1.5}',
        "[1, 2]",
        "\t",
    ]
    (day / "a.json").write_text("\n".join(lines) + "\n", encoding="utf-8")
    got = {r.event_id: r for r in scan_json_day(spark, str(tmp_path / "raw"), "2024-01-03")
           .collect()}
    assert len(got) == 4 and None in got
    assert (got["q1"].price, got["q1"].quantity, got["q1"].event_time) == (None, None, None)
    assert (got["q2"].city, got["q2"].price, got["q2"].quantity) == ("São Paulo", 49.0, 2)
    assert got["q2"].event_time == 1704103200000 and got["q3"].event_time is None
    junk = got[None].asDict()
    assert junk.pop("dt") == "2024-01-03" and all(v is None for v in junk.values())
