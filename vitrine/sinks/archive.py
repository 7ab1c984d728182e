"""Compaction of the raw archive: many small text files become few large ones.

The archive's files stay as they are. Merged lines go to a second folder, with a
manifest that says which files of a day they replace. Readers that go through
:func:`archive_lines` switch to the merged files when the manifest is complete;
until then, and for files that arrive later, they read the originals. So every
line is seen once at any time, and the originals can be removed whenever no
older reader is left.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.sources.raw_files import text_lines

MANIFEST_SCHEMA = "dt string, run long, files array<string>"


@dataclass
class CompactedArchive:
    """The raw archive below ``root`` (folders ``dt=<day>``) and its merged files below ``merged``."""

    spark: SparkSession
    root: str
    merged: str

    def files(self) -> DataFrame:
        """dt, name and path of the archive's finished files. Only the listing is read."""
        return (self.spark.read.format("binaryFile").load(self.root)
                    .select(F.col("dt").cast("string").alias("dt"), F.element_at(F.split("path", "/"), -1).alias("name"), "path"))

    def manifest(self) -> DataFrame:
        """The latest merge of each day: its run and the names of the files it replaces."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.merged}/manifests")
        if not folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(folder):
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        latest = Window.partitionBy("dt").orderBy(F.desc("run"))
        return (self.spark.read.schema(MANIFEST_SCHEMA).parquet(str(folder))
                    .withColumn("n", F.row_number().over(latest)).where("n = 1").drop("n"))

    def _text(self, paths: list[str], base: str) -> DataFrame:
        """Lines of some files or folders below ``base``, split at line feeds only."""
        return text_lines(self.spark, paths, base).select(F.col("value").alias("line"), "dt")

    def lines(self) -> DataFrame:
        """Every line of the archive once, with its day."""
        merged = self.manifest().collect()
        lines = self._text([self.root], self.root).where(~F.col("dt").isin([r.dt for r in merged]))
        if not merged:
            return lines
        lines = lines.unionByName(self._text([f"{self.merged}/lines/run={r.run}/dt={r.dt}" for r in merged], f"{self.merged}/lines"))
        late = self.late_files().select("path").collect()
        return lines.unionByName(self._text([r.path for r in late], self.root)) if late else lines

    def late_files(self) -> DataFrame:
        """Files that arrived after their day was merged."""
        return self.files().join(self.manifest(), "dt").where(~F.array_contains("files", F.col("name")))

    def compact(self) -> DataFrame:
        """Merge the days that have files outside the last merge; returns a report per day.

        The number of files follows from a day's size (``spark.sql.adaptive.advisoryPartitionSizeInBytes``),
        not from the number that came in. A day is published only if its merged lines,
        read back, are the same as before, equally often.
        """
        before = self.manifest()
        files = self.files().groupBy("dt").agg(F.collect_list("name").alias("files"))
        due = (files.join(before.select("dt", F.size("files").alias("merged")), "dt", "left")
                    .where(F.coalesce("merged", F.lit(0)) < F.size("files")).drop("merged"))
        days = [r.dt for r in due.select("dt").collect()]
        run = (before.agg(F.max("run")).first()[0] or 0) + 1
        target = f"{self.merged}/lines/run={run}"
        lines = self.lines().where(F.col("dt").isin(days))
        lines.hint("rebalance", "dt").write.partitionBy("dt").option("lineSep", "\n").text(target)
        if days:
            stored = self._text([target], target)
            if fingerprints(lines).exceptAll(fingerprints(stored)).count():
                raise RuntimeError("the merged files do not hold the same lines; nothing was published")
            due.select("dt", F.lit(run).cast("long").alias("run"), "files").write.parquet(f"{self.merged}/manifests/part={run}")
        return self.report()

    def report(self) -> DataFrame:
        """Per merged day: files that came in, files now, lines and their bytes."""
        merged = self.manifest()
        now = (self.spark.read.format("binaryFile").load(f"{self.merged}/lines")
                   .select(F.col("dt").cast("string").alias("dt"), F.col("run").cast("long").alias("run"))
                   .groupBy("dt", "run").agg(F.count(F.lit(1)).alias("files_after")))
        read = self.lines().groupBy("dt").agg(F.count(F.lit(1)).alias("lines"),
                                              F.sum(F.octet_length("line")).cast("long").alias("text_bytes"))
        return (merged.join(now, ["dt", "run"]).join(read, "dt")
                .select("dt", F.size("files").cast("long").alias("files_before"), "files_after", "lines", "text_bytes"))


def fingerprints(lines: DataFrame) -> DataFrame:
    """Per day, the number of lines and the sums of two halves of their digests.

    Equal sums mean the same lines, equally often, in any order; nothing is shuffled
    but one row per task and day.
    """
    digest = F.sha2("line", 256)
    halves = [F.sum(F.conv(F.substring(digest, start, 15), 16, 10).cast("decimal(38,0)")) for start in (1, 16)]
    return lines.groupBy("dt").agg(F.count(F.lit(1)), *halves)
