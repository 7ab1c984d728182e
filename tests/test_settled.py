"""Settled events, faulty lines and recommendations on made-up rows."""

from __future__ import annotations

import random
from vitrine.plans.settled import open_carts, settled_events
from vitrine.schema import LANDED_COLUMNS


def landed(spark, rows):
    """Made-up landed events from (event_id, type, user, product, price, quantity, event_time, dt)."""
    names = ("event_id", "event_type", "user_id", "product_id", "price", "quantity", "event_time", "dt")
    made = spark.createDataFrame(rows, "event_id string, event_type string, user_id string, product_id string, "
                                       "price double, quantity int, event_time long, dt string")
    return made.selectExpr(*[name if name in names else "CAST(NULL AS timestamp) AS arrival_time" if name == "arrival_time"
                             else f"CAST(NULL AS {'double' if name == 'order_total' else 'string'}) AS {name}"
                             for name in LANDED_COLUMNS])


def test_one_copy_of_an_event_settles_and_a_purchase_empties_the_cart(spark):
    one, two = "2024-01-01", "2024-01-02"
    events = settled_events(landed(spark, [
        ("a", "add_to_cart", "u", "p", 9.995, 2, 1000, two), ("a", "add_to_cart", "u", "p", 5.0, 1, 1000, one),
        ("b", "add_to_cart", "u", "p", None, 3, 2000, one), ("c", "remove_from_cart", "u", "p", 1.0, 1, 500, one),
        ("d", "add_to_cart", "v", "p", 1.0, 1, 1000, one), ("e", "purchase", "v", None, None, None, 1000, two),
        ("f", "add_to_cart", "w", "p", 1.0, 1, 1000, one), ("g", "remove_from_cart", "w", "p", 1.0, 1, 3000, two),
        (None, "add_to_cart", "x", "p", 1.0, 1, 1000, one)])).cache()
    assert sorted((row.event_id, row.dt) for row in events.collect() if row.event_id == "a") == [("a", one)]
    assert [(r.user_id, r.product_id, r.quantity, r.unit_price, r.value) for r in open_carts(events).collect()] == [("u", "p", 3, 5.0, 15.0)]
