"""Landed JSON-lines logs, one folder ``dt=YYYY-MM-DD`` per arrival day.

Files whose names start with ``_`` (or ``.``) are still being written; Spark's
file listing skips them, so only finished files are read.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.schema import EVENT_SCHEMA
from vitrine.session import session_conf
from vitrine.sinks.warehouse import check_day
from vitrine.sources.json_fields import with_json_fields

# Spark's text source prepares Hadoop's settings anew for every file, which takes far
# longer than reading a small one. Plain files up to this size are read whole instead;
# larger ones are split among tasks, and compressed ones unpacked, by the text source.
WHOLE_FILE_BYTES = 4 << 20
COMPRESSED = r"\.(bz2|deflate|gz|lz4|snappy|zst)$"
FILE_COLUMNS = "path string, modificationTime timestamp, length long, content binary"


def many_files_to_a_task(spark: SparkSession) -> AbstractContextManager[None]:
    """While this holds, a task reads up to 2,000 small files instead of 32.

    Spark deals files out when a job starts, so the job has to run inside the block.
    """
    return session_conf(spark, {"spark.sql.files.openCostInBytes": "64k"})


def split_whole_files(files: DataFrame, *kept: Column) -> DataFrame:
    """The lines (``value``) of binary files, with the columns ``kept``, as the text source gives them.

    Only line feeds end a line, the last one may lack it, and a byte order mark is left out.
    """
    # Latin-1 gives every byte a character of its own, so bytes that are no UTF-8 stay as they are.
    text = F.decode("content", "ISO-8859-1")
    marked = F.startswith(text, F.lit("\u00ef\u00bb\u00bf"))
    parts = files.select(F.split(F.when(marked, F.substr(text, F.lit(4))).otherwise(text), "\n", -1).alias("parts"), *kept)
    names = parts.columns[1:]
    ended = F.when(F.element_at("parts", -1) == "", 1).otherwise(0)
    return (parts.select(F.explode(F.slice("parts", 1, F.size("parts") - ended)).alias("part"), *names)
                 .select(F.encode("part", "ISO-8859-1").cast("string").alias("value"), *names))


def finished_files(spark: SparkSession, paths: str | list[str], base: str) -> DataFrame:
    """The finished files below ``paths``, and the ``dt`` of each one's folder below ``base``.

    They are listed here, once for all that is made of the result, and opened only for their ``content``.
    """
    return (spark.read.schema(f"{FILE_COLUMNS}, dt string").format("binaryFile")
                 .option("basePath", base).load(paths))


def text_lines(spark: SparkSession, paths: str | list[str], base: str, files: DataFrame | None = None) -> DataFrame:
    """Every line (``value``) of the files below ``paths``, and the ``dt`` of its folder below ``base``.

    ``files`` may give the same files as :func:`finished_files` has listed them before."""
    files = finished_files(spark, paths, base) if files is None else files
    # Both conditions are decided on the file listing, before any task starts.
    whole = (F.col("_metadata.file_size") <= WHOLE_FILE_BYTES) & ~F.col("_metadata.file_name").rlike(COMPRESSED)
    lines = split_whole_files(files.where(whole), F.col("dt"))
    if files.where(~whole).select("path").isEmpty():
        return lines
    others = spark.read.schema("value string, dt string").option("lineSep", "\n").option("basePath", base).text(paths)
    return lines.unionByName(others.where(~whole).select("value", "dt"))


def has_text(line: str) -> Column:
    """Whether a line holds more than spaces and control characters."""
    return F.col(line).rlike(r"[^\x00-\x20]")


def day_lines(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """The lines (``value``) of one raw day or of every day, without blank ones, and their ``dt``.

    ``dt`` is declared as a string, so partition discovery never turns it into a date.
    With ``day`` only that folder is listed, and a missing folder raises
    ``PATH_NOT_FOUND`` instead of silently yielding an empty day.
    """
    # One line per "\n": a stray carriage return stays inside its line, so such a
    # line is one malformed row rather than two.
    root = root.rstrip("/")
    lines = text_lines(spark, root if day is None else f"{root}/dt={check_day(day)}", root)
    return lines.where(has_text("value"))


def events_of_lines(lines: DataFrame, fields: StructType = EVENT_SCHEMA) -> DataFrame:
    """The event fields in the lines of :func:`day_lines`, all or only ``fields``, and their ``dt``.

    Every line gives one row: a malformed line becomes a row of nulls, a field of the
    wrong JSON type is null while the rest of its row stays, and unknown fields are ignored.
    """
    return with_json_fields(lines, "value", fields).select(*fields.fieldNames(), "dt")


def scan_json_day(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Read raw days with the declared event schema (never inferred), see :func:`events_of_lines`."""
    return events_of_lines(day_lines(spark, root, day))


# A file stream ignores files much older than the newest file it has seen (7 days
# by default). Finished logs can be flushed late, so nothing is ignored for age.
MAX_FILE_AGE = "365000d"


def finished_lines_stream(spark: SparkSession, spool: str, max_files_per_trigger: int | None = None,
                          whole_files: bool = False) -> DataFrame:
    """New finished log files of a spool folder as a stream of raw lines.

    Every line is kept unchanged, blank ones included, with the modification
    time of its file. The files read are recorded in the query's checkpoint, so
    after a restart only new files are read; lines appended to a file already
    read are not read again, which is why producers publish finished files.

    ``whole_files`` reads each file in one piece, which is much faster for many small
    ones. It suits uncompressed files that fit into a task's memory several times. A
    query may change it between restarts.
    """
    # Lines end at "\n" only, so a carriage return inside a line is kept as sent.
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    origin = [F.col("_metadata.file_name").alias("file_name"),
              F.col("_metadata.file_modification_time").alias("file_time")]
    if whole_files:
        lines = split_whole_files(reader.schema(FILE_COLUMNS).format("binaryFile").load(spool), *origin)
    else:
        lines = reader.format("text").option("lineSep", "\n").load(spool).select("value", *origin)
    return lines.withColumnRenamed("value", "line")
