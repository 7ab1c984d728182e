"""The daily batch: clean each arrival day of raw logs and publish five tables.

A run reads one arrival day (by default yesterday in UTC) or every day present
under the raw root, publishes the cleaned events, then computes the four
reports from the published cleaned partitions and publishes them. Reruns replace
exactly the processed days, and a day whose result is empty is cleared.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.operators.filters import REQUIRED_EVENT_FIELDS
from vitrine.plans import cleaning, reports
from vitrine.schema import EVENT_SCHEMA
from vitrine.sinks import warehouse
from vitrine.sources.raw_files import (
    day_lines,
    events_of_lines,
    finished_files,
    has_text,
    many_files_to_a_task,
    text_lines,
)

REPORTS = (
    ("revenue_by_category", reports.revenue_by_category),
    ("conversion_funnel", reports.conversion_funnel),
    ("cart_abandonment_by_city", reports.cart_abandonment_by_city),
    ("delivery_status_by_city", reports.delivery_status_by_city),
)


@dataclass
class DailyBatchResult:
    """What a run published: rows per (dt, table_name), and the cleaning audit."""

    days: list[str]
    published: DataFrame
    audit: DataFrame


def yesterday_utc() -> str:
    return (dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)).isoformat()


@dataclass
class Published:
    """Rows written per day to each table (None where a long backfill was not
    counted during the writes)."""

    tables: dict[str, dict[str, int] | None]


def publish_daily_tables(spark: SparkSession, landed: DataFrame, database: str,
                         days: list[str]) -> Published:
    """Clean ``landed`` and publish the five daily tables for ``days``.

    The cleaned table is written first; each report then reads the published
    partitions, pruned to the days and to the columns it needs, so no cached
    blocks are relied on and a lost executor costs only its tasks. Rows written
    are counted in the final stage of each write, where Spark applies each
    task's counts once even when tasks are retried.
    """
    warehouse.ensure_database(spark, database)
    written = {"clean_events": warehouse.replace_days(
        spark, cleaning.clean_events(landed), database, "clean_events", days)}
    published = (spark.table(warehouse.qualified(database, "clean_events"))
                      .where(F.col("dt").isin(days)))
    for table, build in REPORTS:
        written[table] = warehouse.replace_days(spark, build(published), database, table, days)
    return Published(written)


def days_present(spark: SparkSession, raw_root: str) -> list[str]:
    """Arrival days with at least one finished file under ``raw_root``.

    Only the file listing is used: the binary-file source reads no content when
    just the partition column is selected, so no log line is opened or parsed.
    """
    listed = (spark.read.format("binaryFile").load(raw_root)
                   .select(F.col("dt").cast("string").alias("dt")).distinct())
    return sorted(warehouse.check_day(r.dt) for r in listed.collect())


def audit_raw_days(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw rows, rows that cleaning keeps and discarded rows of every day with a finished file.

    Nothing is published. The files are listed once, and only the fields that decide
    whether cleaning keeps a row are read from the lines.
    """
    root = raw_root.rstrip("/")
    required = StructType([EVENT_SCHEMA[name] for name in REQUIRED_EVENT_FIELDS])
    with many_files_to_a_task(spark):
        files = finished_files(spark, root, root)
        days = sorted(warehouse.check_day(r.dt) for r in files.select("dt").distinct().collect())
        lines = text_lines(spark, root, root, files).where(has_text("value"))
        # One row a day, counted here because the setting holds for jobs inside the block only.
        counted = {r.dt: (r.raw, r.kept, r.discarded)
                   for r in cleaning.etl_audit(events_of_lines(lines, required)).collect()}
    return spark.createDataFrame([(day, *counted.get(day, (0, 0, 0))) for day in days],
                                 "dt string, raw long, kept long, discarded long")


def run_daily_batch(spark: SparkSession, raw_root: str, database: str = warehouse.DEFAULT_DATABASE,
                    day: str | None = None, all_days: bool = False) -> DailyBatchResult:
    """Publish the daily tables for one day (default yesterday, UTC) or every day.

    A requested day without a raw folder fails the run rather than clearing
    the day. The returned frames are checkpointed, so they keep the counts of
    this run even if the tables change afterwards.
    """
    with many_files_to_a_task(spark):
        days = days_present(spark, raw_root) if all_days else [warehouse.check_day(day or yesterday_utc())]
        # The files are listed once for the events and for the count of lines.
        lines = day_lines(spark, raw_root, None if all_days else days[0]).where(F.col("dt").isin(days))
        outcome = publish_daily_tables(spark, events_of_lines(lines), database, days)
        # Every line is one raw row, so lines are counted without being parsed again.
        raw_rows = {r.dt: r["count"] for r in lines.groupBy("dt").count().collect()}
    published = spark.createDataFrame(
        [(d, t, counts[d]) for t, counts in outcome.tables.items() for d in days],
        "dt string, table_name string, rows long")
    kept = outcome.tables["clean_events"]
    audit = spark.createDataFrame(
        [(d, raw_rows.get(d, 0), kept[d], raw_rows.get(d, 0) - kept[d]) for d in days],
        "dt string, raw long, kept long, discarded long")
    return DailyBatchResult(days, published, audit)
