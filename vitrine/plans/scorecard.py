"""Key figures of each day, read back from the five published daily tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.plans import cleaning
from vitrine.plans.daily_batch import REPORTS
from vitrine.sinks.day_versions import DayVersions

# Columns of each report that are summed over a day.
FIGURES = [
    ("revenue_by_category", ["revenue"]),
    ("conversion_funnel", ["views"]),
    ("cart_abandonment_by_city", ["users_abandoned"]),
    ("delivery_status_by_city", ["orders", "delayed_orders"]),
]


def publish_day(warehouse: DayVersions, landed: DataFrame, day: str) -> str:
    """Clean one arrival day of ``landed`` and publish it with its four reports."""
    tables = [("clean_events", lambda *_: cleaning.clean_events(landed.where(F.col("dt") == day)))]
    for name, report in REPORTS:
        tables.append((name, lambda stored, version, report=report: report(stored.read("clean_events", [version]))))
    return warehouse.publish(day, tables)


def scorecard(warehouse: DayVersions) -> DataFrame:
    """One row per day with cleaned events; a report without rows for the day gives 0."""
    card = warehouse.read("clean_events").groupBy("dt").agg(F.count(F.lit(1)).alias("events"))
    for table, figures in FIGURES:
        # Money is summed in cents, exactly.
        totals = [F.sum(F.col(name).cast("decimal(24,2)")).cast("double" if name == "revenue" else "long").alias(name)
                  for name in figures]
        daily = warehouse.read(table).groupBy("dt").agg(*totals)
        card = card.join(daily, "dt", "left")
    return card.fillna(0, [name for _, figures in FIGURES for name in figures])
