"""What was known at a given moment: each question gets its key's latest fact
that is not later than the question.

A key can hold a large share of all facts (an order whose phone was left on),
so facts and questions meet within (key, time bucket). A question with nothing
before it in its bucket takes the last fact of the key's earlier buckets, from a
table with one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pinglake.functions.numbers import order_key
from pinglake.functions.time import seconds_between, wall_clock_bucket
from pinglake.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small

KNOWN_COLUMNS = ["ingest_seq", "delivery_state", "timestamp", "latitude", "longitude"]

# Each request with its order's latest ping not after it, in DuckDB's dialect.
LOOKUP_FRESHNESS_SQL = r"""
WITH asked AS (
  SELECT request_id, requested_at,
         CASE WHEN regexp_matches(trim(key, E' \t\r\n'), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(key, E' \t\r\n') AS BIGINT) END AS order_id
  FROM lookup_requests
), pings AS (
  SELECT * FROM ping_log WHERE order_id IS NOT NULL AND "timestamp" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, "timestamp" ORDER BY ingest_seq DESC) = 1
)
SELECT a.request_id, a.order_id, p.ingest_seq, p.delivery_state, p."timestamp", p.latitude, p.longitude,
       (epoch_us(a.requested_at) - epoch_us(p."timestamp")) / 1e6 AS age_seconds
FROM asked a ASOF LEFT JOIN pings p ON a.order_id = p.order_id AND a.requested_at >= p."timestamp"
"""


def latest_before(questions: DataFrame, facts: DataFrame, key: str, asked_at: str, known_at: str, tie: str,
                  carry: Sequence[str], bucket: str = "hour", max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``questions`` plus the ``carry`` columns of their key's latest fact by
    ``known_at`` (then the greatest ``tie``) that is not after ``asked_at``.
    Questions without a key or such a fact get nulls."""
    wanted = questions.where(F.col(key).isNotNull()).select(key).distinct()
    relevant = facts.where(F.col(known_at).isNotNull()).join(broadcast_if_small(wanted, max_broadcast_rows), key, "left_semi")
    timeline = (relevant.select(key, F.col(known_at).alias("_at"), F.lit(False).alias("_asks"), F.col(tie).alias("_tie"),
                                F.struct(*carry).alias("_fact"))
                .unionByName(questions.select(key, F.col(asked_at).alias("_at"), F.lit(True).alias("_asks"),
                                              F.struct("*").alias("_question")), allowMissingColumns=True)
                .withColumn("_bucket", wall_clock_bucket(F.col("_at"), bucket)))
    so_far = Window.partitionBy(key, "_bucket").orderBy("_at", "_asks", "_tie").rowsBetween(Window.unboundedPreceding, 0)
    asked = timeline.withColumn("_here", F.last("_fact", ignorenulls=True).over(so_far)).where("_asks")
    last = timeline.groupBy(key, "_bucket").agg(
        F.max_by("_fact", F.when(~F.col("_asks"), F.struct("_at", "_tie"))).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = last.select(key, "_bucket", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    answered = asked.join(before, [key, "_bucket"], "left").withColumn("_fact", F.coalesce("_here", "_before"))
    return answered.select("_question.*", *[F.col("_fact")[c].alias(c) for c in carry])


def lookup_freshness(lookups: DataFrame, pings: DataFrame, bucket: str = "hour") -> DataFrame:
    """``request_id, order_id``, the ping that was the order's latest when the
    request came, and its ``age_seconds``: how old the position was that a
    customer could see. Event time decides, as arrival times aren't stored.
    Invalid keys and orders without such a ping have nulls."""
    asked = lookups.select("request_id", "requested_at", order_key(F.col("key")).alias("order_id"))
    known = latest_before(asked, pings, "order_id", "requested_at", "timestamp", "ingest_seq", KNOWN_COLUMNS, bucket)
    return known.select("request_id", "order_id", *KNOWN_COLUMNS,
                        seconds_between(F.col("timestamp"), F.col("requested_at")).alias("age_seconds"))
