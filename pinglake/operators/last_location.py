"""Last known location of orders.

"Last" means last to arrive (greatest ``ingest_seq``), not greatest event
time: a late ping stored after ``arrived`` becomes the order's location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pinglake.functions.json import finite_or_null, lookup_timestamp_text
from pinglake.functions.numbers import order_key
from pinglake.operators.joins import BROADCAST_MAX_ROWS

# Requested orders up to this many are pushed into the scan as a literal list.
PUSHDOWN_MAX_KEYS = 1000
from pinglake.operators.validate import LOOKUP_ERROR_MESSAGE

LOCATION_COLUMNS = ["ingest_seq", "deliverer_id", "delivery_state", "timestamp", "latitude", "longitude"]

# Every order's last-arrived location, in DuckDB's dialect.
LAST_LOCATIONS_SQL = """
SELECT order_id, ingest_seq, deliverer_id, delivery_state, "timestamp", latitude, longitude
FROM ping_log WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq DESC) = 1
"""

# The last-arrived ping of every order, in DuckDB's dialect.
LAST_LOCATION_PER_ORDER_SQL = """
SELECT * FROM ping_log
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq DESC) = 1
"""

# Every lookup answered with its order's last-arrived ping, in DuckDB's dialect.
LOOKUP_LAST_LOCATIONS_SQL = r"""
WITH keys AS (
  SELECT request_id,
         CASE WHEN regexp_full_match(trim(key, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(key, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS order_id
  FROM lookup_requests
), latest AS (
  SELECT order_id, ingest_seq, deliverer_id, delivery_state, "timestamp", latitude, longitude
  FROM ping_log WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq DESC) = 1
)
SELECT k.request_id,
       CAST(CASE WHEN k.order_id IS NULL THEN 422 ELSE 200 END AS INTEGER) AS code,
       k.order_id, l.ingest_seq, l.deliverer_id, l.delivery_state, l."timestamp", l.latitude, l.longitude
FROM keys k LEFT JOIN latest l ON k.order_id = l.order_id
"""


def latest_by_arrival(pings: DataFrame, key: str = "order_id", columns: list[str] | None = None) -> DataFrame:
    """One row per non-null ``key``: the chosen columns of its greatest-``ingest_seq`` row.

    Planned as an aggregate with a partial step before the shuffle, so a hot
    order contributes one row per task, never its whole history, to the
    shuffle.
    """
    cols = columns if columns is not None else [c for c in pings.columns if c != key]
    if "ingest_seq" not in cols:
        cols = ["ingest_seq"] + cols
    latest = F.max_by(F.struct(*cols), F.col("ingest_seq")).alias("_last")
    return (pings.where(F.col(key).isNotNull())
            .groupBy(key).agg(latest)
            .select(key, *[F.col("_last")[c].alias(c) for c in cols]))


def last_location_per_order(pings: DataFrame) -> DataFrame:
    """The complete last-arrived ping row of every non-null order, columns in
    the log's order."""
    return latest_by_arrival(pings).select(*pings.columns)


def last_location(pings: DataFrame, order_id: int) -> DataFrame:
    """The last-arrived ping of one order: zero rows or one, all fields.

    A filter pushed into the scan, then a top-1 by arrival.
    """
    return (pings.where(F.col("order_id") == F.lit(order_id).cast("bigint"))
            .orderBy(F.col("ingest_seq").desc())
            .limit(1))


def lookup_last_locations(lookups: DataFrame, pings: DataFrame,
                          max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Answer every lookup request at once, one row per request.

    ``request_id, code, order_id`` and the location columns of the order's
    last-arrived ping. Invalid keys get 422; unknown orders get 200 with null
    location columns. When a count proves there are at most
    ``max_broadcast_rows`` distinct requested orders, the log is filtered to
    them inside each scan task (as a literal list pushed into the Parquet
    scan when there are at most ``PUSHDOWN_MAX_KEYS``) and both joins
    broadcast; otherwise every
    order's latest ping is aggregated first (one partial row per order and
    task reaches the shuffle) and joined to the requests, where adaptive
    execution splits the partition of a much-requested order.
    """
    keyed = lookups.select("request_id", order_key(F.col("key")).alias("order_id"))
    wanted = keyed.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    # One count, capped, proves how many orders are asked for.
    n = wanted.limit(max_broadcast_rows + 1).count() if max_broadcast_rows > 0 else None
    small = n is not None and n <= max_broadcast_rows
    few = small and n <= PUSHDOWN_MAX_KEYS
    if few:
        # A handful of orders: hand them to the Parquet scan as a literal list,
        # which skips row groups whose order range holds none of them.
        keys = [r["order_id"] for r in wanted.collect()]
        relevant = pings.where(F.col("order_id").isin(keys))
    elif small:
        # Filter the log to the requested orders inside each scan task.
        relevant = pings.join(F.broadcast(wanted), "order_id", "left_semi")
    if small:
        # The result has at most one row per requested order.
        latest = latest_by_arrival(relevant, columns=LOCATION_COLUMNS)
        answered = keyed.join(F.broadcast(latest), "order_id", "left")
    else:
        # Too many orders to broadcast: aggregate first, so every order (a hot
        # one included) reaches the shuffle as one partial row per task.
        latest = latest_by_arrival(pings, columns=LOCATION_COLUMNS)
        answered = keyed.join(latest, "order_id", "left")
    return answered.select(
        "request_id",
        F.when(F.col("order_id").isNull(), F.lit(422)).otherwise(F.lit(200)).cast("int").alias("code"),
        "order_id",
        *LOCATION_COLUMNS,
    )


def _lookup_record() -> Column:
    return F.struct(
        F.col("ingest_seq"), F.col("order_id"), F.col("deliverer_id"), F.col("delivery_state"),
        lookup_timestamp_text(F.col("timestamp")).alias("timestamp"),
        finite_or_null(F.col("latitude")).alias("latitude"), finite_or_null(F.col("longitude")).alias("longitude"),
    )


def lookup_response(answers: DataFrame) -> DataFrame:
    """Wrap lookup answers in the endpoint's JSON reply.

    ``{"data": [ping]}`` on a hit, ``{"data": []}`` on a miss, and
    ``{"status": "ERROR", "message": ...}`` for invalid keys. The answers
    carry the columns of :func:`lookup_last_locations`.
    """
    options = {"ignoreNullFields": "false"}
    hit = F.to_json(F.struct(F.array(_lookup_record()).alias("data")), options)
    miss = F.lit('{"data": []}')
    error = F.to_json(F.struct(F.lit("ERROR").alias("status"), F.lit(LOOKUP_ERROR_MESSAGE).alias("message")))
    response = (F.when(F.col("code") == 422, error)
                .when(F.col("ingest_seq").isNull(), miss)
                .otherwise(hit))
    keep = ["request_id"] if "request_id" in answers.columns else []
    return answers.select(*keep, "code", response.alias("response"))


def single_lookup(spark: SparkSession, pings: DataFrame, key: str) -> DataFrame:
    """One lookup as the endpoint answers it: one row of ``code, response``.

    The key is resolved first, so a valid key becomes a literal predicate that
    Spark pushes into the Parquet scan before the top-1 by arrival.
    """
    one = spark.range(1).select(F.lit(0).cast("bigint").alias("request_id"),
                                F.lit(key).cast("string").alias("key"))
    order_id = one.select(order_key(F.col("key"))).first()[0]
    keyed = one.select("request_id", F.lit(order_id).cast("bigint").alias("order_id"))
    if order_id is None:
        hit = pings.select(F.col("order_id"), *LOCATION_COLUMNS).limit(0)
    else:
        hit = last_location(pings, order_id).select("order_id", *LOCATION_COLUMNS)
    answers = keyed.join(hit, "order_id", "left").select(
        F.when(F.col("order_id").isNull(), F.lit(422)).otherwise(F.lit(200)).cast("int").alias("code"),
        "order_id", *LOCATION_COLUMNS)
    return lookup_response(answers)


# The ten most requested valid orders of each request day, in DuckDB's dialect.
LOOKUP_HOT_ORDERS_SQL = r"""
WITH k AS (
  SELECT CAST(requested_at AS DATE) AS day,
         CASE WHEN regexp_full_match(trim(key, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(key, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS order_id
  FROM lookup_requests
), counted AS (
  SELECT day, order_id, COUNT(*) AS n_requests FROM k WHERE order_id IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_requests DESC, order_id) AS rank FROM counted
), latest AS (
  SELECT order_id, ingest_seq, delivery_state, "timestamp" FROM ping_log WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq DESC) = 1
)
SELECT r.day, CAST(r.rank AS INTEGER) AS rank, r.order_id, r.n_requests, l.ingest_seq, l.delivery_state, l."timestamp"
FROM ranked r LEFT JOIN latest l ON r.order_id = l.order_id
WHERE r.rank <= 10
"""


def lookup_hot_orders(lookups: DataFrame, pings: DataFrame, top: int = 10) -> DataFrame:
    """``day, rank, order_id, n_requests, ingest_seq, delivery_state, timestamp``:
    the ``top`` most requested valid orders of each request day (ties broken
    by order id) with their last-arrived ping.

    Requests are counted per (day, order) with a partial step first, so a
    popular order costs one row per task; ranking then sorts only those
    counts within a day, and only the chosen orders are looked up in the log.
    """
    keyed = lookups.select(F.to_date("requested_at").alias("day"), order_key(F.col("key")).alias("order_id"))
    counted = (keyed.where(F.col("order_id").isNotNull())
               .groupBy("day", "order_id").agg(F.count(F.lit(1)).alias("n_requests")))
    order = Window.partitionBy("day").orderBy(F.col("n_requests").desc(), F.col("order_id"))
    ranked = counted.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= top)
    # At most ``top`` orders per day: a bound that holds by construction, so
    # both small sides are broadcast.
    wanted = ranked.select("order_id").distinct()
    latest = latest_by_arrival(pings.join(F.broadcast(wanted), "order_id", "left_semi"),
                               columns=["ingest_seq", "delivery_state", "timestamp"])
    return (ranked.join(F.broadcast(latest), "order_id", "left")
            .select("day", "rank", "order_id", "n_requests", "ingest_seq", "delivery_state", "timestamp"))
