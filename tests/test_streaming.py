"""Streams over hand-built topic mirrors and log spools.

All records and lines are made up for the tests. Event times are seconds after
2024-01-01 00:00:00 UTC.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pyarrow as pa
import pytest
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from vitrine.sources.topic import read_topic
from vitrine.streaming import continuous
from vitrine.streaming.continuous import Trigger

MIDNIGHT_MS = 1704067200000
ONCE = Trigger(available_now=True)


def view(product, seconds, **extra):
    event = {"event_id": f"{product}{seconds}", "event_type": "view", "user_id": "U1",
             "product_id": product, "category": "c", "event_time": MIDNIGHT_MS + seconds * 1000}
    event.update(extra)
    return json.dumps(event)


def write_mirror_file(folder, index, values):
    """One record file of the topic mirror; later files get later modification times."""
    os.makedirs(folder, exist_ok=True)
    now = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    table = pa.table({
        "topic": pa.array(["shop.events"] * len(values)),
        "partition": pa.array([0] * len(values), pa.int32()),
        "offset": pa.array(list(range(index * 100, index * 100 + len(values))), pa.int64()),
        "timestamp": pa.array([now] * len(values), pa.timestamp("us", tz="UTC")),
        "value": pa.array([None if v is None else v.encode() for v in values], pa.binary()),
    })
    path = os.path.join(folder, f"records-{index:03d}.parquet")
    pq.write_table(table, path)
    stamp = time.time() - 1000 + index
    os.utime(path, (stamp, stamp))


def test_late_events_only_miss_closed_windows(spark, tmp_path):
    mirror = str(tmp_path / "mirror")
    files = [[view("a", 5), view("b", 6), view("b", 7)], [view("a", 45)], [view("a", 46)],
             [view("late", 20)], [view("a", 400)], [view("a", 401)], [view("dead", 21)],
             [view("z", 2000)]]
    for i, values in enumerate(files):
        write_mirror_file(mirror, i, values)
    sink, checkpoint = str(tmp_path / "counts"), str(tmp_path / "ck")
    records = read_topic(spark, mirror=mirror, start="earliest", max_per_trigger=1)
    query = continuous.start_window_counts(records, sink, checkpoint, ONCE)
    continuous.await_all([query])
    late, late_checkpoint = str(tmp_path / "late"), str(tmp_path / "late-ck")
    continuous.await_all([continuous.start_late_event_counts(records, late, late_checkpoint, ONCE)])
    report = continuous.late_event_report(spark, late).orderBy("batch_id").collect()
    assert [r.input_rows for r in report] == [3, 1, 1, 1, 1, 1, 1, 1]
    assert [r.late_events for r in report] == [0, 0, 0, 1, 0, 0, 1, 0]
    assert [r.lost_events for r in report] == [0, 0, 0, 0, 0, 0, 1, 0]
    counts = spark.read.parquet(sink).where(F.unix_millis("window_end") <= MIDNIGHT_MS + 150000)
    got = {}
    for r in counts.collect():
        end = (r.window_end.replace(tzinfo=dt.timezone.utc).timestamp() * 1000 - MIDNIGHT_MS) / 1000
        got.setdefault(int(end), {})[r.product_id] = r.events
    assert got == {30: {"b": 2, "a": 1}, 60: {"a": 3, "b": 2, "late": 1},
                   90: {"a": 3, "b": 2, "late": 1}, 120: {"a": 3, "b": 2, "late": 1},
                   150: {"a": 2}}


def test_latest_start_skips_present_records(spark, tmp_path):
    mirror = str(tmp_path / "mirror")
    write_mirror_file(mirror, 0, [view("a", 5), view("a", 6)])
    sink, checkpoint = str(tmp_path / "out"), str(tmp_path / "ck")
    records = read_topic(spark, mirror=mirror, start="latest")
    query = (records.writeStream.format("parquet").option("path", sink)
                    .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    continuous.await_all([query])
    assert spark.read.parquet(sink).count() == 0
    given = read_topic(spark, mirror=mirror, start=json.dumps({"shop.events": {"0": 1}}))
    sink2, checkpoint2 = str(tmp_path / "out2"), str(tmp_path / "ck2")
    query = (given.writeStream.format("parquet").option("path", sink2)
                  .option("checkpointLocation", checkpoint2).trigger(availableNow=True).start())
    continuous.await_all([query])
    assert [r.offset for r in spark.read.parquet(sink2).collect()] == [1]


def test_latest_start_reads_what_arrived_during_a_stop(spark, tmp_path):
    mirror, sink = str(tmp_path / "mirror"), str(tmp_path / "out")

    def run() -> list[int]:
        records = read_topic(spark, mirror=mirror, start="latest", positions=str(tmp_path / "ck-start"))
        continuous.await_all([records.writeStream.format("parquet").option("path", sink)
                              .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start()])
        return sorted(r.offset for r in spark.read.parquet(sink).collect())

    write_mirror_file(mirror, 0, [view("a", 5), view("a", 6)])
    assert run() == []
    write_mirror_file(mirror, 2, [view("a", 7), view("a", 8)])
    assert run() == [200, 201]


def test_latest_start_on_a_published_mirror(spark, tmp_path):
    """Records published to a mirror carry no offsets; ``latest`` then starts after
    the newest append time present at subscription."""
    from vitrine.sources.topic import lines_as_records, publish_to_mirror
    mirror = str(tmp_path / "mirror")
    old = spark.createDataFrame([(view("a", 5), dt.datetime(2024, 1, 1))],
                                "line string, arrival_time timestamp")
    publish_to_mirror(lines_as_records(old, timestamp="arrival_time"), mirror, 0)
    records = read_topic(spark, mirror=mirror, start="latest")
    sink, checkpoint = str(tmp_path / "out"), str(tmp_path / "ck")
    query = (records.writeStream.format("parquet").option("path", sink)
                    .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    continuous.await_all([query])
    assert spark.read.parquet(sink).count() == 0
