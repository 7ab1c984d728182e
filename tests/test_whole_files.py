"""Small files read whole give the same lines as Spark's text source. All contents are made up for the tests."""

from __future__ import annotations

import gzip

import pytest

from vitrine.plans import daily_batch
from vitrine.sources import raw_files
from vitrine.streaming import continuous

CONTENTS = {"empty": b"", "blank": b"\n", "two-blank": b"\n\n", "open-end": b"a\nb", "returns": b"a\r\nx\ry\n",
            "marked": b"\xef\xbb\xbffirst\nsecond\n", "bytes": b"\xff\xfe\x00\n\xc3\xa9\xc3\n", "text": "três\n\n x\n".encode()}


def as_bytes(lines):
    return sorted(r[0] for r in lines.selectExpr("hex(CAST(value AS BINARY))").collect())


@pytest.fixture
def raw(tmp_path):
    for name, content in CONTENTS.items():
        (tmp_path / "dt=2024-01-01").mkdir(exist_ok=True)
        (tmp_path / "dt=2024-01-01" / name).write_bytes(content)
    (tmp_path / "dt=2024-01-01" / "packed.gz").write_bytes(gzip.compress(b"packed\n"))
    (tmp_path / "dt=2024-01-01" / "_open").write_bytes(b"unfinished\n")
    return str(tmp_path)


@pytest.mark.parametrize("most", [0, 5, 1 << 20])
def test_lines_do_not_depend_on_how_a_file_is_read(spark, raw, monkeypatch, most):
    monkeypatch.setattr(raw_files, "WHOLE_FILE_BYTES", most)
    lines = raw_files.text_lines(spark, raw, raw)
    assert as_bytes(lines) == as_bytes(spark.read.option("lineSep", "\n").text(raw))
    assert {r.dt for r in lines.collect()} == {"2024-01-01"}


def test_small_files_are_read_without_the_text_source(spark, tmp_path):
    (tmp_path / "dt=2024-01-01").mkdir()
    (tmp_path / "dt=2024-01-01" / "a.log").write_text("one\n")
    plan = raw_files.day_lines(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "binaryFile" in plan and "Format: Text" not in plan


def test_the_daily_batch_lists_its_files_once_and_reads_many_in_a_task(spark, tmp_path, monkeypatch):
    day = tmp_path / "raw" / "dt=2024-01-01"
    day.mkdir(parents=True)
    for i in range(400):
        (day / f"{i}.log").write_text("not an event\n")
    tasks = []

    def publish(spark, landed, database, days):
        tasks.append(landed.rdd.getNumPartitions())
        return daily_batch.Published({"clean_events": dict.fromkeys(days, 0)})

    def lines_of(*args, read=raw_files.day_lines):
        tasks.append("listed")
        return read(*args)

    monkeypatch.setattr(daily_batch, "publish_daily_tables", publish)
    for module in (daily_batch, raw_files):
        monkeypatch.setattr(module, "day_lines", lines_of)
    result = daily_batch.run_daily_batch(spark, str(tmp_path / "raw"), all_days=True)
    assert [tuple(row) for row in result.audit.collect()] == [("2024-01-01", 400, 0, 400)]
    # 32 files to a task would make 13 tasks.
    assert tasks[0] == "listed" and tasks[1] <= spark.sparkContext.defaultParallelism + 1 < 13 and len(tasks) == 2


def test_a_stream_of_whole_files_continues_one_of_split_files(spark, tmp_path):
    spool, found = tmp_path / "spool", []
    spool.mkdir()
    for whole, name in ((False, "returns"), (True, "bytes"), (False, "text")):
        (spool / name).write_bytes(CONTENTS[name])
        lines = raw_files.finished_lines_stream(spark, str(spool), whole_files=whole)
        query = (lines.selectExpr("file_name", "hex(CAST(line AS BINARY)) AS line").writeStream
                      .option("checkpointLocation", str(tmp_path / "ck"))
                      .foreachBatch(lambda batch, _: found.extend(batch.collect())).trigger(availableNow=True).start())
        continuous.await_all([query])
    assert sorted((r.file_name, bytes.fromhex(r.line)) for r in found) == sorted(
        (name, line) for name in ("returns", "bytes", "text") for line in CONTENTS[name].split(b"\n")[:-1])


def test_the_audit_lists_files_once_and_reads_only_the_fields_that_decide(spark, tmp_path, monkeypatch):
    event = '{"event_id":"%s","event_type":"view","event_time":%s,"city":%s}'
    days = {"2024-01-01": [event % ("a", "1", '"x"'), event % ("a", "2", "3"), event % ("b", '"1"', "null"), " ", "{broken"],
            "2024-01-02": ["", "\t"]}
    for day, lines in days.items():
        (tmp_path / f"dt={day}").mkdir()
        (tmp_path / f"dt={day}" / "one.log").write_text("\n".join(lines))
    (tmp_path / "dt=2024-01-03").mkdir()
    (tmp_path / "dt=2024-01-03" / "_open.log").write_text(event % ("c", "1", "null"))
    listed, fields = [], []

    def files(*args, read=raw_files.finished_files):
        listed.append(args)
        return read(*args)

    def parse(rows, text, schema, read=raw_files.with_json_fields):
        fields.append(schema.fieldNames())
        return read(rows, text, schema)

    for module in (daily_batch, raw_files):
        monkeypatch.setattr(module, "finished_files", files)
    monkeypatch.setattr(raw_files, "with_json_fields", parse)
    audit = daily_batch.audit_raw_days(spark, str(tmp_path))
    assert [tuple(row) for row in audit.collect()] == [("2024-01-01", 4, 1, 3), ("2024-01-02", 0, 0, 0)]
    assert len(listed) == 1 and fields == [["event_id", "event_type", "event_time"]]


def test_fewer_fields_do_not_change_which_lines_are_events(spark):
    lines = spark.createDataFrame([(text, "2024-01-01") for text in (
        '{"event_id":"a","event_type":"v","event_time":1,"city":{"k":1,"k":2}}', '{"event_id":"b","event_type":"v","event_time":1,"price":1e999}',
        '{"event_id":"c","event_id":"d","event_type":"v","event_time":1}', '{"event_id":"e","city":"x","city":"y","event_time":2}',
        '{"event_id":"f","event_time":3} {}', '{"event_id":"g","event_time":4,"city":"\\q"}')], "value string, dt string")
    few = [f for f in raw_files.EVENT_SCHEMA if f.name in ("event_id", "event_type", "event_time")]
    some = raw_files.events_of_lines(lines, type(raw_files.EVENT_SCHEMA)(few))
    assert some.collect() == raw_files.events_of_lines(lines).select(*some.columns).collect()
