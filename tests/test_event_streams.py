"""Cart sessions, the order tracker and deduplication over streams cut in many ways.

All events are made up for the tests. Event times are seconds after 2024-01-01 00:00:00 UTC.
"""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from tests.test_streaming import MIDNIGHT_MS, ONCE, write_mirror_file
from vitrine.sources.topic import read_topic
from vitrine.streaming import continuous


def event(seconds, **fields):
    return {"event_id": f"e{seconds}", "event_type": "view", "user_id": "U1", "event_time": MIDNIGHT_MS + int(seconds * 1000)} | fields


def feed(spark, mirror, batches, start):
    """Run a stream once after each batch, as if it was stopped and restarted in between."""
    for index, events in enumerate(batches):
        write_mirror_file(mirror, index, [json.dumps(one) for one in events])
        continuous.await_all([start(read_topic(spark, mirror=mirror, start="earliest"))])


def abandoned(events, gap=180.0, delay=10.0):
    """Abandoned sessions of one pass, by sorting each shopper's events."""
    seconds = {id(one): (one["event_time"] - MIDNIGHT_MS) / 1000 for one in events}
    seen = max(seconds.values())
    out = set()
    for user in {one["user_id"] for one in events if one["user_id"]}:
        own = sorted((one for one in events if one["user_id"] == user and one["event_type"] != "delivery_update"),
                     key=lambda one: seconds[id(one)])
        sessions = []
        for one in own:
            if not sessions or seconds[id(one)] - seconds[id(sessions[-1][-1])] > gap:
                sessions.append([])
            sessions[-1].append(one)
        for session in sessions:
            adds = [one for one in session if one["event_type"] == "add_to_cart"]
            value = sum(one.get("price", 0) * one.get("quantity", 0) for one in adds)
            first, last = seconds[id(session[0])], seconds[id(session[-1])]
            if adds and value >= 200 and last + gap <= seen - delay and all(one["event_type"] != "purchase" for one in session):
                out.add((user, first, last, len(adds), float(value)))
    return out


def found_sessions(table):
    return {(r.user_id, r.first / 1000, r.last / 1000, r.cart_adds, r.cart_value) for r in
            continuous.session_alerts_table(table).select(
                "*", (F.unix_millis("session_start") - MIDNIGHT_MS).alias("first"),
                (F.unix_millis("session_end") - MIDNIGHT_MS).alias("last")).collect()}


def test_order_state_does_not_depend_on_order_or_cut(spark, tmp_path):
    bought = {"event_type": "purchase", "order_id": "O1", "order_total": 50.0}
    update = {"event_type": "delivery_update", "order_id": "O1"}
    events = [event(5, **bought), event(3, **bought), event(9, delivery_status="enviado", **update),
              event(90_000, delivery_status="atrasado", **update), event(200_000, event_id="b", delivery_status="entregue", **update),
              event(200_000, event_id="a", delivery_status="em_transito", **update), event(300_000, delivery_status=None, **update),
              event(1, event_type="delivery_update", order_id="O2", delivery_status="aprovado"),
              event(2, event_type="purchase", order_id="O3", order_total=1.5), event(2, event_type="view", order_id="O4"), event(3)]
    results = []
    for turn in range(3):
        mixed = events * (turn + 1)
        random.Random(turn).shuffle(mixed)
        table = continuous.order_table(spark, str(tmp_path / f"table{turn}"))
        feed(spark, str(tmp_path / f"mirror{turn}"), [mixed[i::turn + 1] for i in range(turn + 1)],
             lambda records: continuous.start_order_tracker(records, table, ONCE))
        table.compact()
        results.append({r.order_id: (r.at, r.order_total, r.current_status, r.status_at, r.ever_delayed) for r in
                        continuous.orders_table(table).select(
                            "*", (F.unix_millis("ordered_at") - MIDNIGHT_MS).alias("at"),
                            (F.unix_millis("status_time") - MIDNIGHT_MS).alias("status_at")).collect()})
    assert results[0] == results[1] == results[2] == {
        "O1": (3000, 50.0, "entregue", 200_000_000, 1), "O2": (None, None, "aprovado", 1000, 0),
        "O3": (2000, 1.5, "sem_atualizacao", None, 0)}


def test_each_event_id_once_and_forgotten_in_time(spark, tmp_path):
    """Copies within the delay go, also after a restart; the ids kept do not pile up."""
    batches = [[event(t, event_id=f"id{t}") for t in range(start, start + 100, 5)]
               + [event(t, event_id=f"id{t}") for t in range(max(start - 50, 0), start + 50, 10)]
               + [event(start, event_id=None), event(start, event_id="untyped", event_type=None)] for start in range(0, 600, 100)]
    # Exactly as late as allowed.
    batches[-1].append(event(595 - 60, event_id="just in time"))
    sink, checkpoint, kept = str(tmp_path / "out"), str(tmp_path / "ck"), []

    def start(records):
        query = continuous.start_deduplicated_events(records, sink, checkpoint, ONCE, delay_ms=60_000)
        query.awaitTermination()
        kept.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
        return query

    feed(spark, str(tmp_path / "mirror"), batches, start)
    ids = [r.event_id for r in spark.read.parquet(sink).collect()]
    assert sorted(ids) == sorted([f"id{t}" for t in range(0, 600, 5)] + ["just in time"])
    assert max(kept[2:]) <= 30
