"""Jobs against plain-Python versions on generated rows with many ties and nulls.

All rows are generated for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from vitrine.operators.dedup import dedup_by_key
from vitrine.plans.cleaning import survivor_order
from vitrine.plans.trending import trending_products

MIDNIGHT_MS = 1704067200000
EPOCH = dt.datetime(1970, 1, 1)
SCHEMA = ("event_id string, event_type string, user_id string, city string, "
          "product_id string, category string, price double, quantity int, event_time bigint, "
          "dt string")
COLUMNS = [c.split()[0] for c in SCHEMA.split(", ")]
ID, TYPE, USER, CITY, PRODUCT, CATEGORY, PRICE, QTY, TIME, DAY = range(10)

small_text = st.one_of(st.none(), st.sampled_from(["a", "b", "B", " a", ""]))
event_rows = st.lists(st.tuples(
    st.one_of(st.none(), st.sampled_from(["e1", "e2", "e3"])),
    st.one_of(st.none(), st.sampled_from(["view", "add_to_cart", "purchase", "VIEW"])),
    st.one_of(st.none(), st.sampled_from(["U1", "U2"])),
    small_text,
    st.one_of(st.none(), st.sampled_from(["p1", "p2", "p3"])),
    small_text,
    st.one_of(st.none(), st.sampled_from([0.5, 60.0, 99.99, 150.0, -1.0])),
    st.one_of(st.none(), st.integers(1, 3)),
    st.one_of(st.none(), st.integers(0, 400).map(lambda s: MIDNIGHT_MS + s * 1000)),
    st.sampled_from(["2024-01-01", "2024-01-02"]),
), min_size=1, max_size=40)


def null_first(value):
    """Ascending order with nulls before every value."""
    return (value is not None, value if value is not None else 0)


def row_order(row):
    return tuple(null_first(v) for v in row)


def epoch_ms(moment: dt.datetime) -> int:
    return int((moment - EPOCH).total_seconds() * 1000)


def window_ends(event_ms, size_ms, slide_ms=30_000):
    first = event_ms // slide_ms + 1
    return [(first + i) * slide_ms for i in range(size_ms // slide_ms)]


@settings(max_examples=20, deadline=None)
@given(event_rows)
def test_dedup_keeps_the_least_row(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    order = [COLUMNS.index(c) for c in survivor_order(COLUMNS)]
    result = dedup_by_key(df, ["dt", "event_id"], survivor_order(COLUMNS)).select(*COLUMNS)
    groups = defaultdict(list)
    for row in rows:
        groups[(row[DAY], row[ID])].append(row)
    want = [min(g, key=lambda r: tuple(null_first(r[i]) for i in order)) for g in groups.values()]
    got = [tuple(r) for r in result.collect()]
    assert sorted(got, key=row_order) == sorted(want, key=row_order)


@settings(max_examples=20, deadline=None)
@given(event_rows)
def test_trending_ranks_match_a_direct_computation(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(epoch_ms(r.window_end), r.ranking, r.product_id, r.category, r.views)
           for r in trending_products(df).collect()}
    views = defaultdict(int)
    for row in rows:
        if row[PRODUCT] is None or row[TIME] is None:
            continue
        for end in window_ends(row[TIME], 120_000):
            views[(end, row[PRODUCT], row[CATEGORY])] += row[TYPE] == "view"
    by_window = defaultdict(list)
    for (end, product, category), count in views.items():
        by_window[end].append((-count, product, null_first(category), category))
    want = set()
    for end, members in by_window.items():
        for rank, (negative, product, _, category) in enumerate(sorted(members)[:5], start=1):
            want.add((end, rank, product, category, -negative))
    assert got == want
