"""Several tables published together, one day at a time, as plain folders.

Layout below the root: ``<table>/version=<id>/dt=<day>/`` holds one run's rows and
``published/run=<id>/`` one row that names the day and its version. A run writes
all its tables first and that row last, so readers switch to the whole day at
once, and a run that dies halfway changes nothing. Nothing but the folders is
shared: every process that reads them sees the same warehouse.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.sinks.warehouse import check_day

PUBLISHED_SCHEMA = "dt string, version string, published_at timestamp"


class DayVersions:
    """Tables below ``root`` whose days are replaced all together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def publish(self, day: str, tables: Iterable[tuple[str, Callable[[DayVersions, str], DataFrame]]]) -> str:
        """Replace one day of every table. Each table is built by a function of this
        warehouse and the new version, so that later tables can read earlier ones."""
        check_day(day)
        version = uuid.uuid4().hex
        for name, build in tables:
            rows = build(self, version)
            rows.select(*(c for c in rows.columns if c != "dt")).write.parquet(f"{self.root}/{name}/version={version}/dt={day}")
        (self.spark.range(1).select(F.lit(day).alias("dt"), F.lit(version).alias("version"),
                                    F.current_timestamp().alias("published_at"))
             .write.parquet(f"{self.root}/published/run={version}"))
        return version

    def days(self) -> dict[str, str]:
        """The current version of every published day: one short row per run is read."""
        newest = Window.partitionBy("dt").orderBy(F.desc("published_at"), "version")
        runs = self.spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{self.root}/published")
        return {r.dt: r.version for r in runs.withColumn("n", F.row_number().over(newest)).where("n = 1").collect()}

    def read(self, table: str, versions: Iterable[str] | None = None) -> DataFrame:
        """The published days of a table, or the rows of given versions. Only their folders are read."""
        wanted = list(self.days().values() if versions is None else versions)
        rows = self.spark.read.option("basePath", f"{self.root}/{table}").parquet(
            *[f"{self.root}/{table}/version={version}" for version in wanted])
        return rows.withColumn("dt", F.col("dt").cast("string")).drop("version")
