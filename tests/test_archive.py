"""Compaction of a small raw archive. All lines are made up for the tests."""

from __future__ import annotations

from collections import Counter

from vitrine.sinks.archive import CompactedArchive


def test_lines_stay_the_same_through_compactions(spark, tmp_path):
    written = Counter()

    def land(day, name, lines):
        folder = tmp_path / "raw" / f"dt={day}"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8", newline="\n")
        if not name.startswith("_"):
            written.update((day, line) for line in lines)

    archive = CompactedArchive(spark, str(tmp_path / "raw"), str(tmp_path / "merged"))

    def read():
        return Counter((r.dt, r.line) for r in archive.lines().collect())

    for minute in range(5):
        land("2024-01-01", f"a{minute}.log", ['{"x": 1}', "", "broken {", "twice", "twice", "é\r", str(minute)])
    land("2024-01-02", "b.log", ["one"])
    land("2024-01-02", "_open.log.tmp", ["unfinished"])
    assert read() == written
    report = {r.dt: tuple(r)[1:] for r in archive.compact().collect()}
    assert report["2024-01-01"][:3] == (5, 1, 35) and report["2024-01-02"] == (1, 1, 1, 3)
    assert read() == written
    # Late files are read beside the merged ones until the next compaction takes them in.
    land("2024-01-01", "late.log", ["late", "twice"])
    land("2024-01-03", "c.log", ["new day"])
    assert read() == written
    for _ in range(2):
        report = {r.dt: tuple(r)[1:4] for r in archive.compact().collect()}
        assert report == {"2024-01-01": (6, 1, 37), "2024-01-02": (1, 1, 1), "2024-01-03": (1, 1, 1)}
        assert read() == written
