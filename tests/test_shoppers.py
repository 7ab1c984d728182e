"""Baskets, next purchases and day versions against plain computations on made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from vitrine.plans.recovery import next_event_time
from vitrine.sinks.day_versions import DayVersions


def test_next_event_at_or_after_each_row(spark):
    pick = random.Random(2)
    rows = [(pick.choice("abc"), pick.randrange(1000), i) for i in range(300)] + [("quiet", 5, 300)]
    events = [(pick.choice("ab"), pick.randrange(0, 900)) for _ in range(60)] + [("c", 100), ("c", 100)]
    got = next_event_time(spark.createDataFrame(rows, "user string, at long, n int"),
                          spark.createDataFrame(events, "user string, at long"), "user", "at", "next", span_ms=50)
    assert got.columns == ["user", "at", "n", "next"]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[2]) == [
        (user, at, n, min((t for other, t in events if other == user and t >= at), default=None)) for user, at, n in rows]


def test_a_run_that_fails_between_tables_leaves_the_day_whole(spark, tmp_path):
    day = "2024-01-01"
    warehouse = DayVersions(spark, str(tmp_path / "warehouse"))

    def rows(value):
        return lambda *_: spark.range(3).select(F.lit(value).alias("value"), F.lit(day).alias("dt"))

    def fails(*_):
        raise RuntimeError("stopped halfway")

    warehouse.publish(day, [("one", rows(1)), ("two", rows(1))])
    warehouse.publish("2024-01-02", [("one", rows(7)), ("two", rows(7))])
    with pytest.raises(RuntimeError):
        warehouse.publish(day, [("one", rows(2)), ("two", fails)])
    fresh = DayVersions(spark.newSession(), warehouse.root)
    assert [{(r.dt, r.value) for r in fresh.read(name).collect()} for name in ("one", "two")] == [{(day, 1), ("2024-01-02", 7)}] * 2
    fresh.publish(day, [("one", rows(3)), ("two", rows(3))])
    assert {(r.dt, r.value) for r in warehouse.read("two").collect()} == {(day, 3), ("2024-01-02", 7)}
    assert warehouse.read("two").count() == 6
