"""Schemas of every table pinglake reads or writes.

Sources are always read with an explicit schema: inference costs a full pass
over the data and changes its answer when the data changes.
"""

from pyspark.sql import types as T

# The six fields of a location ping as a phone sends it.
PING_FIELDS = ["order_id", "deliverer_id", "delivery_state", "timestamp", "latitude", "longitude"]

WIRE_PING = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("deliverer_id", T.LongType()),
    T.StructField("delivery_state", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

# The ping store: one row per stored message, partitioned by event_date.
PING_LOG = T.StructType(
    [T.StructField("ingest_seq", T.LongType(), False)]
    + list(WIRE_PING.fields)
    + [T.StructField("payload", T.StringType()), T.StructField("event_date", T.DateType())]
)
PING_LOG_COLUMNS = [f.name for f in PING_LOG.fields]

LOCATION_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("received_at", T.TimestampNTZType(), False),
    T.StructField("body", T.StringType()),
])

LOCATION_MESSAGES = T.StructType([
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType(), False),
    T.StructField("published_at", T.TimestampNTZType(), False),
])

LOOKUP_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("requested_at", T.TimestampNTZType(), False),
    T.StructField("key", T.StringType()),
])

COURIERS = T.StructType([
    T.StructField("deliverer_id", T.LongType(), False),
    T.StructField("display_name", T.StringType()),
    T.StructField("vehicle", T.StringType()),
    T.StructField("home_city", T.StringType()),
    T.StructField("hired_on", T.DateType()),
    T.StructField("is_active", T.BooleanType(), False),
    T.StructField("updated_at", T.TimestampNTZType(), False),
])

EXPORT_LINES = T.StructType([
    T.StructField("run", T.DateType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("line", T.StringType(), False),
])

EXPORT_SPECS = T.StructType([
    T.StructField("spec_id", T.IntegerType(), False),
    T.StructField("source_host", T.StringType(), False),
    T.StructField("source_port", T.IntegerType(), False),
    T.StructField("schema_name", T.StringType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("incremental_field", T.StringType()),
    T.StructField("rows_per_file", T.IntegerType(), False),
    T.StructField("bucket", T.StringType(), False),
])

# How raw export records are declared in the lake: the ping fields plus the
# arrival key, typed as the lake exposes them. The raw files hold text that
# older exporters wrote with ids as strings and zone-suffixed timestamps, so
# the table stores the fields as text and a view gives them these types.
RAW_RECORD = T.StructType([T.StructField("ingest_seq", T.LongType())] + list(WIRE_PING.fields))

TREATED = T.StructType(list(WIRE_PING.fields) + [T.StructField("run", T.DateType())])

DAILY_STATE_SUMMARY = T.StructType([
    T.StructField("date_deliver", T.DateType()),
    T.StructField("delivery_state", T.StringType()),
    T.StructField("count_orders", T.LongType(), False),
    T.StructField("count_distinct_deliverers", T.LongType(), False),
])

TABLE_SCHEMAS = {
    "ping_log": PING_LOG,
    "location_requests": LOCATION_REQUESTS,
    "location_messages": LOCATION_MESSAGES,
    "lookup_requests": LOOKUP_REQUESTS,
    "couriers": COURIERS,
    "export_lines": EXPORT_LINES,
    "export_specs": EXPORT_SPECS,
}


def with_fields(schema: T.StructType, *fields: tuple[str, T.DataType]) -> T.StructType:
    """A copy of ``schema`` with extra nullable fields (``StructType.add``
    would change the shared schema in place)."""
    return T.StructType(list(schema.fields) + [T.StructField(n, t) for n, t in fields])
