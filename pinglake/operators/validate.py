"""Validation of landed ingest requests and lookup requests.

The ingest endpoint answered each request with a code; here every request
gets a verdict row instead, and only code 200 goes on to be published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.functions.json import has_top_level_key, with_request_object
from pinglake.functions.numbers import order_key

REQUIRED_KEY = "order_id"

# Verdict texts of the ingest endpoint.
INVALID_JSON_MESSAGE = "Invalid JSON"
MISSING_KEY_MESSAGE = "order_id not found."
# Error text of the lookup endpoint, trailing space included.
LOOKUP_ERROR_MESSAGE = "Missing required parameter : order_id "

# The order id of every lookup key, in DuckDB's dialect.
PARSE_ORDER_ID_SQL = r"""
SELECT request_id, key,
       CASE WHEN regexp_full_match(trim(key, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(key, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS order_id
FROM lookup_requests
"""

# The lookup endpoint's verdict on every key, in DuckDB's dialect.
VALIDATE_LOOKUPS_SQL = r"""
WITH k AS (
  SELECT request_id,
         CASE WHEN regexp_full_match(trim(key, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(key, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS order_id
  FROM lookup_requests
)
SELECT request_id,
       CAST(CASE WHEN order_id IS NULL THEN 422 ELSE 200 END AS INTEGER) AS code,
       CASE WHEN order_id IS NULL THEN 'ERROR' ELSE 'OK' END AS status,
       CASE WHEN order_id IS NULL THEN 'Missing required parameter : order_id ' END AS message
FROM k
"""


def is_valid_json(requests: DataFrame) -> DataFrame:
    """``request_id, valid``: the body is a JSON object, directly or as the
    content of a JSON string."""
    return with_request_object(requests).select("request_id", F.col("_obj").isNotNull().alias("valid"))


def has_required_key(requests: DataFrame, key: str = REQUIRED_KEY) -> DataFrame:
    """``request_id, has_key`` for the requests whose body is a JSON object.

    The key must be at the top level with exact case; a null value counts.
    """
    return (with_request_object(requests)
            .where(F.col("_obj").isNotNull())
            .select("request_id", has_top_level_key(F.col("_obj"), key).alias("has_key")))


def validate_requests(requests: DataFrame, key: str = REQUIRED_KEY) -> DataFrame:
    """One verdict per request: ``request_id, code, status, message, payload``.

    400 ``Invalid JSON`` when the body is not a JSON object (checked first),
    422 ``order_id not found.`` when the object lacks the key, else 200 with
    the object as ``payload``. Rejected rows have a null payload.
    """
    checked = with_request_object(requests).select("request_id", "_obj", "_text")
    code = (F.when(F.col("_obj").isNull(), F.lit(400))
            .when(~has_top_level_key(F.col("_obj"), key), F.lit(422))
            .otherwise(F.lit(200)))
    checked = checked.withColumn("code", code.cast("int"))
    return checked.select(
        "request_id",
        "code",
        F.when(F.col("code") == 200, F.lit("OK")).otherwise(F.lit("ERROR")).alias("status"),
        F.when(F.col("code") == 400, F.lit(INVALID_JSON_MESSAGE))
         .when(F.col("code") == 422, F.lit(MISSING_KEY_MESSAGE))
         .otherwise(F.lit(None).cast("string")).alias("message"),
        F.when(F.col("code") == 200, F.col("_text")).alias("payload"),
    )


def accepted(verdicts: DataFrame) -> DataFrame:
    """The verdicts that go on to be published."""
    return verdicts.where(F.col("code") == 200)


def parse_order_id(lookups: DataFrame) -> DataFrame:
    """``request_id, key, order_id``: the key cast to an order id, or null."""
    return lookups.select("request_id", "key", order_key(F.col("key")).alias("order_id"))


def validate_lookups(lookups: DataFrame) -> DataFrame:
    """``request_id, code, status, message``: 422 for keys that are empty or
    not an order id, else 200."""
    valid = order_key(F.col("key")).isNotNull()
    return lookups.select(
        "request_id",
        F.when(valid, F.lit(200)).otherwise(F.lit(422)).cast("int").alias("code"),
        F.when(valid, F.lit("OK")).otherwise(F.lit("ERROR")).alias("status"),
        F.when(valid, F.lit(None).cast("string")).otherwise(F.lit(LOOKUP_ERROR_MESSAGE)).alias("message"),
    )
