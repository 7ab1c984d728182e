"""Access to landed tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHOP_EVENTS = "shop_events"
LOG_LINES = "log_lines"
TOPIC_RECORDS = "topic_records"
ALERT_PUTS = "alert_puts"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table; Parquet carries its schema, so nothing is inferred."""
    return spark.read.parquet(table_path(tables_dir, name))
