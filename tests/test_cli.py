"""The command-line entry point on hand-built input (made up for the tests)."""

from __future__ import annotations

import json

from vitrine.__main__ import main

BASE_MS = 1704103200000


def test_daily_command_publishes_a_day(spark, tmp_path, capsys):
    day = tmp_path / "raw" / "dt=2024-01-01"
    day.mkdir(parents=True)
    events = [{"event_id": f"e{i}", "event_type": kind, "user_id": "U1", "city": "recife",
               "product_id": "p1", "category": "Livros", "price": 10.0, "quantity": 1,
               "order_id": "o1" if kind == "purchase" else None,
               "order_total": 10.0 if kind == "purchase" else None,
               "event_time": BASE_MS + i * 1000}
              for i, kind in enumerate(["view", "add_to_cart", "purchase"])]
    (day / "a.json").write_text("\n".join(json.dumps(e) for e in events) + "\n")
    assert main(["daily", "--raw-root", str(tmp_path / "raw"), "--day", "2024-01-01",
                 "--database", "cli_daily",
                 "--database-location", str(tmp_path / "wh" / "cli_daily.db")]) == 0
    out = capsys.readouterr().out
    assert "clean_events" in out and "revenue_by_category" in out
    assert spark.table("cli_daily.revenue_by_category").first().revenue == 10.0


def test_run_command_shows_a_job(spark, sf0001, capsys):
    assert main(["run", "etl_audit", "--tables", sf0001]) == 0
    assert "discarded" in capsys.readouterr().out
