"""JSON typing of raw lines and topic records. All lines are made up for the tests."""

from __future__ import annotations

from vitrine.schema import EVENT_COLUMNS
from vitrine.sources.raw_files import scan_json_day
from vitrine.sources.topic import decode_json_events

WHOLE = '{"event_id": "a", "event_time": 5, "price": 1.5, "quantity": 2, "extra": [1]}'
LINES = {
    WHOLE: {"event_id": "a", "event_time": 5, "price": 1.5, "quantity": 2},
    '{"event_id": 5, "event_time": 1}': {"event_time": 1},
    '{"event_type": {"x": 1}, "event_time": 2}': {"event_time": 2},
    '{"price": "NaN", "event_time": 3}': {"event_time": 3},
    '{"price": 3, "quantity": "2", "order_total": "49,90", "event_time": 4}': {"price": 3.0, "event_time": 4},
    '{"quantity": 2.5, "price": 1e2, "city": "S\\u00e3o  ", "event_time": 6}': {"price": 100.0, "city": "São  ", "event_time": 6},
    '{"quantity": 3000000000, "event_id": null, "event_time": 7}': {"event_time": 7},
    WHOLE + " tail": {},
    WHOLE + WHOLE: {},
    WHOLE + "," + WHOLE: {},
    WHOLE + "], [" + WHOLE: {},
    WHOLE.replace('"', "'"): {},
    f"[{WHOLE}, {WHOLE}]": {},
    WHOLE[:30]: {},
    '"text"': {},
}


def in_order(rows):
    return sorted((sorted(row.items()) for row in rows), key=str)


def test_lines_of_files(spark, tmp_path):
    folder = tmp_path / "dt=2024-01-01"
    folder.mkdir()
    (folder / "a.log").write_text("\n".join([*LINES, "", " \t "]) + "\n", encoding="utf-8")
    got = [{name: value for name, value in row.asDict().items() if value is not None and name != "dt"}
           for row in scan_json_day(spark, str(tmp_path), "2024-01-01").collect()]
    assert in_order(got) == in_order(LINES.values())
    assert scan_json_day(spark, str(tmp_path)).columns == [*EVENT_COLUMNS, "dt"]


def test_topic_records(spark):
    records = spark.createDataFrame([(bytearray(line.encode()),) for line in LINES] + [(None,)], "value binary")
    got = [{name: value for name, value in row.asDict().items() if value is not None and name != "ts"}
           for row in decode_json_events(records).collect()]
    assert in_order(got) == in_order(fields for fields in LINES.values() if fields)
