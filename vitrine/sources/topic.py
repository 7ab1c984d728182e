"""The event topic: subscribing, decoding and publishing records.

Two transports share one record layout ``(topic, partition, offset, timestamp,
value)``:

* a Kafka cluster, through Spark's ``kafka`` source and sink (the connector
  package must be on the classpath);
* a topic mirror: a folder of Parquet record files, for replaying a captured
  topic and for environments without a broker. New files are new records.

Decoding depends only on the record values, never on the transport.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.times import event_timestamp
from vitrine.sources.json_fields import with_json_fields
from vitrine.sources.raw_files import MAX_FILE_AGE
from vitrine.schema import STREAM_EVENT_SCHEMA, TOPIC_COLUMNS, TOPIC_SCHEMA

DEFAULT_TOPIC = "shop.events"


def kafka_stream(spark: SparkSession, servers: str, topic: str = DEFAULT_TOPIC,
                 start: str = "latest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a Kafka topic; ``start`` is ``latest``, ``earliest`` or a JSON
    object of offsets per partition. Offsets are kept in the query's checkpoint.
    Spark's default of failing when offsets have been deleted by the broker is
    kept, so records are never skipped silently."""
    reader = (spark.readStream.format("kafka")
                   .option("kafka.bootstrap.servers", servers)
                   .option("subscribe", topic)
                   .option("startingOffsets", start))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*TOPIC_COLUMNS)


def start_positions(spark: SparkSession, mirror: str, start: str) -> DataFrame | None:
    """Per-partition first offset to read from a mirror, or None to read everything.

    ``latest`` starts after the records present now: by offset, or by append
    time for records published to a mirror without offsets. A JSON object maps
    topic to ``{partition: offset}``, with -2 meaning earliest and -1 latest, as
    Kafka does. The result has one row per topic partition.
    """
    if start == "earliest":
        return None
    present = (spark.read.schema(TOPIC_SCHEMA).parquet(mirror)
                    .groupBy("topic", "partition")
                    .agg((F.max("offset") + 1).alias("_end"), F.max("timestamp").alias("_after")))
    if start == "latest":
        return present.select("topic", "partition", F.col("_end").alias("_start"), "_after")
    wanted = [(t, int(p), int(o)) for t, parts in json.loads(start).items()
              for p, o in parts.items()]
    given = spark.createDataFrame(wanted, "topic string, partition int, _given long")
    return (present.join(given, ["topic", "partition"], "left")
                   .select("topic", "partition",
                           F.when(F.col("_given") == -1, F.col("_end"))
                            .when(F.col("_given") >= 0, F.col("_given"))
                            .otherwise(F.lit(0)).alias("_start"),
                           F.when(F.col("_given") == -1, F.col("_after")).alias("_after")))


def mirror_stream(spark: SparkSession, mirror: str, start: str = "latest",
                  max_files_per_trigger: int | None = None,
                  positions: str | None = None) -> DataFrame:
    """Subscribe to a topic mirror folder; files already read are remembered in the
    query's checkpoint, so a restart continues where it stopped.

    ``positions`` names a folder beside that checkpoint. The first start keeps its
    start positions there and later starts use them again, so records that arrive
    while the query is stopped are not taken for old ones. Without it, ``latest``
    means the moment of each start.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    records = reader.parquet(mirror).select(*TOPIC_COLUMNS)
    starts = start_positions(spark, mirror, start)
    if starts is None:
        return records
    if positions:
        starts.coalesce(1).write.mode("ignore").parquet(positions)
        starts = spark.read.schema(starts.schema).parquet(positions)
    # One row per topic partition: a stream-static join with a bounded side.
    by_offset = F.col("offset").isNotNull() & F.col("_start").isNotNull()
    kept = (F.when(by_offset, F.col("offset") >= F.col("_start"))
             .when(F.col("_after").isNotNull(), F.col("timestamp") > F.col("_after"))
             .otherwise(F.lit(True)))
    return (records.join(F.broadcast(starts), ["topic", "partition"], "left")
                   .where(kept).select(*TOPIC_COLUMNS))


def read_topic(spark: SparkSession, *, servers: str | None = None, mirror: str | None = None,
               topic: str = DEFAULT_TOPIC, start: str = "latest",
               max_per_trigger: int | None = None, positions: str | None = None) -> DataFrame:
    """The topic's records as a stream, from Kafka when ``servers`` is given,
    otherwise from the mirror folder. Kafka's start offsets are kept in the query's
    checkpoint, a mirror's in the folder ``positions``."""
    if servers:
        return kafka_stream(spark, servers, topic, start, max_per_trigger)
    if not mirror:
        raise ValueError("either servers or mirror is required")
    return mirror_stream(spark, mirror, start, max_per_trigger, positions)


def decode_json_events(records: DataFrame) -> DataFrame:
    """Typed events from record values, without failing on bad input.

    A value is read as UTF-8 JSON with the declared stream schema: absent or
    wrongly typed fields are null (a quoted number stays null), extra fields
    are ignored and a malformed value gives all nulls. Null values and events
    without a time are dropped. No deduplication or text normalisation, so a
    retried value gives two events. Works on a stream or a table.
    """
    texts = records.where(F.col("value").isNotNull()).select(F.col("value").cast("string").alias("value"))
    return (with_json_fields(texts, "value", STREAM_EVENT_SCHEMA).drop("value")
            .where(F.col("event_time").isNotNull())
            .withColumn("ts", event_timestamp("event_time")))


def lines_as_records(lines: DataFrame, topic: str = DEFAULT_TOPIC,
                     timestamp: str | None = None) -> DataFrame:
    """Raw lines as topic records with no key: the value is the line's UTF-8 bytes."""
    ts = F.col(timestamp) if timestamp else F.current_timestamp()
    return lines.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                        F.encode(F.col("line"), "UTF-8").alias("value"), ts.alias("timestamp"))


def publish_to_kafka(records: DataFrame, servers: str, topic: str = DEFAULT_TOPIC) -> None:
    """Send records to Kafka (at least once; a replayed batch may send again)."""
    (records.select("key", "value").write.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def publish_to_mirror(records: DataFrame, mirror: str, batch_id: int) -> None:
    """Append one batch of records to a mirror folder, idempotently per batch id.

    Partitions and offsets are assigned by the broker in Kafka; in a mirror the
    records of a batch go to partition 0 with offsets left null.
    """
    (records.select("topic", F.lit(0).alias("partition"), F.lit(None).cast("long").alias("offset"),
                    "timestamp", "value", F.lit(batch_id).cast("long").alias("batch_id"))
            .hint("rebalance")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(mirror))
