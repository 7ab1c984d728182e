"""Declared schemas. Nothing in this library infers a schema from data."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 fields of one shop event as sent by the storefront, all nullable.
EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("event_id", T.StringType()),
    ("event_type", T.StringType()),
    ("user_id", T.StringType()),
    ("session_id", T.StringType()),
    ("city", T.StringType()),
    ("product_id", T.StringType()),
    ("category", T.StringType()),
    ("price", T.DoubleType()),
    ("quantity", T.IntegerType()),
    ("order_id", T.StringType()),
    ("order_total", T.DoubleType()),
    ("delivery_status", T.StringType()),
    ("event_time", T.LongType()),
    ("event_time_iso", T.StringType()),
]
EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]

EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])

# A raw day as read from the landed JSON logs: the event fields plus the
# arrival-day partition column, declared as a string so it is never read as a date.
RAW_DAY_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("dt", T.StringType(), True)])

# Events decoded from the topic carry no ISO time text.
STREAM_EVENT_SCHEMA = T.StructType(
    [f for f in EVENT_SCHEMA.fields if f.name != "event_time_iso"])
STREAM_EVENT_COLUMNS = [f.name for f in STREAM_EVENT_SCHEMA.fields]

# Landed events: event fields, the arrival day and the landing instant.
LANDED_COLUMNS = EVENT_COLUMNS + ["dt", "arrival_time"]

# The cleaned table, in stored order; dt is the partition column.
CLEAN_COLUMNS = EVENT_COLUMNS + ["hour", "dt"]

# Records of the event topic, as a Kafka source returns them (key omitted).
TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("value", T.BinaryType(), True),
])
TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]

# Payload of a keyed alert row: all strings, for readability in key-value stores.
ALERT_INFO_FIELDS = ["user_id", "city", "window_start", "window_end", "cart_adds", "cart_value"]
ALERT_INFO_TYPE = T.StructType([T.StructField(n, T.StringType(), True) for n in ALERT_INFO_FIELDS])

# Event type and delivery status labels used by the reports.
VIEW = "view"
ADD_TO_CART = "add_to_cart"
REMOVE_FROM_CART = "remove_from_cart"
PURCHASE = "purchase"
DELIVERY_UPDATE = "delivery_update"
SHIPPED_STATUS = "enviado"
DELIVERED_STATUS = "entregue"
DELAYED_STATUS = "atrasado"
NO_UPDATE_STATUS = "sem_atualizacao"
