"""Reading text tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.session import scratch_path

DOCUMENTS = "documents"
LABELS = "labels"
EMBEDDINGS = "embeddings"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Later steps then start from files that every machine can read, so a lost
    executor costs its own tasks only and nothing before them runs twice.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with column row_number: 1, 2, ... over all of them in ascending order.

    The rows are sorted in parallel and stored with their place in their sorted
    part; only the sizes of the parts are added up in one place.
    """
    parts = stored(rows.orderBy(*order).withColumn("__place", F.monotonically_increasing_id()), "ordered")
    part, place = F.shiftright("__place", 33), F.col("__place").bitwiseAND((1 << 33) - 1)
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy(part.alias("__part")).agg(F.count("*").alias("__size")).select(
        "__part", F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__before"))
    return (parts.withColumn("__part", part).join(sizes, "__part")
            .withColumn("row_number", F.col("__before") + place + 1).drop("__part", "__place", "__before"))
