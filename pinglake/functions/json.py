"""JSON in and out: request bodies, message payloads and export records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T
from pyspark.sql import functions as F

from pinglake.functions.numbers import json_double, whole_number
from pinglake.functions.time import parse_iso_timestamp

# White space allowed around a JSON body.
JSON_PADDING = " \t\r\n"

# Writer options for export records: keep null fields, ISO dates and
# microsecond timestamps. Spark's JSON writer emits UTF-8 as is, so non-ASCII
# text is never escaped.
EXPORT_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}

# The lookup endpoint's timestamp format: a space, and microseconds only when
# they are not zero.
LOOKUP_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Fields read from a location message. delivery_state is read as a variant so
# that a JSON string can be told apart from a number; _corrupt_record marks
# text that is not a JSON object.
MESSAGE_FIELDS_DDL = (
    "order_id STRING, deliverer_id STRING, delivery_state VARIANT, timestamp STRING, "
    "latitude STRING, longitude STRING, _corrupt_record STRING"
)
MESSAGE_PARSE_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt_record", "mode": "PERMISSIVE", "allowSingleQuotes": "false"}


#: Stands behind a text while it is parsed, to see where the parser stopped.
END_MARK = "end of text 5b1c9e0d7a42"


def finite_or_null(c: Column) -> Column:
    """A double with NaN and infinities turned into null: JSON has no token
    for them, and Spark would otherwise write them as the strings "NaN" and
    "Infinity"."""
    return F.when(F.isnan(c) | c.isin(float("inf"), float("-inf")), F.lit(None).cast("double")).otherwise(c)


def json_ready(df: DataFrame) -> DataFrame:
    """``df`` with every double and float column passed through
    :func:`finite_or_null`, ready to be written as JSON."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(finite_or_null(F.col(f.name)).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def with_parsed(df: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Add an expensive column (a JSON parse) that is evaluated once per row.

    The value is produced by exploding a one-element array. Spark cannot push
    a filter below that step, so a later filter on the parsed fields reads
    this column instead of repeating the parse inside the filter.
    """
    return df.select("*", F.explode(F.array(parsed)).alias(name))


def is_whole_json(text: Column) -> Column:
    """Whether the text is one JSON value and nothing else.

    Spark's parsers stop at the end of the first value, so the text is read as
    the first element of an array whose second one must still be there. A text
    that holds that mark itself, and so could supply it, isn't taken for whole.
    """
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')), "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce((F.size(pair) == 2) & (F.get(pair, F.lit(1)) == END_MARK) & ~F.contains(text, F.lit(END_MARK)), F.lit(False))


def strip_padding(text: Column) -> Column:
    """Text without surrounding spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(JSON_PADDING))


def unwrap_body(body: Column) -> Column:
    """The JSON text a request body carries.

    A body that is a JSON string gives that string's content (the phone app
    encodes its payload twice); a body that is a JSON object gives the body
    without surrounding white space; anything else gives null.
    """
    trimmed = strip_padding(body)
    parsed = F.try_parse_json(trimmed)
    return (F.when(parsed.isNull(), F.lit(None))
            .when(trimmed.startswith("{"), trimmed)
            .when(trimmed.startswith('"'), F.try_variant_get(parsed, "$", "string")))


def with_request_object(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_obj`` (the request's JSON object as a variant) and ``_text``
    (its JSON text) to ``df``, both null when the body is not an object.

    The body is parsed once, and once more only when it holds a JSON string
    (the app encodes payloads twice). Spark's parser rejects NaN and repeated
    keys and ignores text after a complete object. ``_text`` is the object as
    sent, or its normalised form when text followed it. Each step is its own
    column, so Spark evaluates every parse once per row.
    """
    trimmed = df.withColumn("_t", strip_padding(F.col(body)))
    first = trimmed.withColumn("_v", F.try_parse_json(F.col("_t")))
    t, v = F.col("_t"), F.col("_v")
    inner = first.withColumn(
        "_inner",
        F.when(v.isNull(), F.lit(None).cast("string"))
         .when(t.startswith("{"), t)
         .when(t.startswith('"'), strip_padding(F.try_variant_get(v, "$", "string"))))
    i = F.col("_inner")
    obj = inner.withColumn(
        "_obj",
        F.when(t.startswith("{"), v).when(i.startswith("{"), F.try_parse_json(i)))
    o = F.col("_obj")
    text = F.when(o.isNotNull(), F.when(is_whole_json(i), i).otherwise(F.to_json(o)))
    return obj.withColumn("_text", text).drop("_t", "_v", "_inner")


def has_top_level_key(obj: Column, key: str) -> Column:
    """True when a parsed JSON object has ``key`` at the top level, exact case,
    whatever its value (JSON null included)."""
    return F.try_variant_get(obj, f"$['{key}']", "variant").isNotNull()


def message_json(text: Column) -> Column:
    """Message text parsed once into the raw ping fields (see
    :data:`MESSAGE_FIELDS_DDL`). Derive typed fields from this column with
    :func:`message_fields` so the text is parsed a single time per row. Null
    when the text isn't JSON or goes on behind the first value."""
    return F.from_json(F.when(is_whole_json(text), text), MESSAGE_FIELDS_DDL, MESSAGE_PARSE_OPTIONS)


def message_fields(parsed: Column) -> Column:
    """Typed ping fields from a :func:`message_json` column.

    The struct holds ``is_object`` (the text is a JSON object; bare NaN counts
    as a number), ids from whole numbers or numeric strings, the state when it
    is a JSON string, coordinates from numbers or numeric strings, and the raw
    ``timestamp_text``.
    """
    p = parsed
    is_object = p.isNotNull() & p["_corrupt_record"].isNull()
    state = p["delivery_state"]
    return F.struct(
        is_object.alias("is_object"),
        F.when(is_object, whole_number(p["order_id"])).alias("order_id"),
        F.when(is_object, whole_number(p["deliverer_id"])).alias("deliverer_id"),
        F.when(is_object & (F.schema_of_variant(state) == "STRING"),
               F.variant_get(state, "$", "string")).alias("delivery_state"),
        F.when(is_object, p["timestamp"]).alias("timestamp_text"),
        F.when(is_object, json_double(p["latitude"])).alias("latitude"),
        F.when(is_object, json_double(p["longitude"])).alias("longitude"),
    )


def ping_timestamp(timestamp_text: Column) -> Column:
    """The ping time from its text; numbers and other text give null."""
    return parse_iso_timestamp(timestamp_text)


def to_export_json(df: DataFrame) -> Column:
    """A whole row as one export record (all columns, nulls written out,
    NaN and infinite numbers as null)."""
    cols = [finite_or_null(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
            for f in df.schema.fields]
    return F.to_json(F.struct(*cols), EXPORT_JSON_OPTIONS)


def encode_ping(order_id: Column, deliverer_id: Column, delivery_state: Column,
                timestamp: Column, latitude: Column, longitude: Column) -> Column:
    """A wire message: the six ping fields as a JSON object, ISO timestamp."""
    return F.to_json(
        F.struct(order_id.alias("order_id"), deliverer_id.alias("deliverer_id"),
                 delivery_state.alias("delivery_state"), timestamp.alias("timestamp"),
                 finite_or_null(latitude).alias("latitude"), finite_or_null(longitude).alias("longitude")),
        EXPORT_JSON_OPTIONS,
    )


def lookup_timestamp_text(ts: Column) -> Column:
    """``YYYY-MM-DD hh:mm:ss`` plus ``.ffffff`` when the microseconds are not zero."""
    base = F.date_format(ts, LOOKUP_TIMESTAMP_FORMAT)
    micros = F.date_format(ts, "SSSSSS")
    return F.when(micros == "000000", base).otherwise(F.concat(base, F.lit("."), micros))
