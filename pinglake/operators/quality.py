"""Testing stored pings against the rules that they should keep."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.operators.arrivals import MOVING_STATES
from pinglake.operators.deliveries import ARRIVED
from pinglake.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small
from pinglake.operators.tracks import usable_position
from pinglake.schemas import PING_FIELDS

# Rows per day and rule, and how many break it, in DuckDB's dialect.
PING_QUALITY_SQL = """
WITH rows AS (
  SELECT CAST(p."timestamp" AS DATE) AS day,
         CAST(order_id IS NULL AS INT) AS order_id, CAST(p.deliverer_id IS NULL AS INT) AS deliverer_id,
         CAST(p."timestamp" IS NULL AS INT) AS "timestamp",
         CAST(COALESCE(delivery_state NOT IN ('start', 'on_the_way', 'arrived'), TRUE) AS INT) AS delivery_state,
         CAST(COALESCE(isnan(latitude) OR isnan(longitude) OR abs(latitude) > 90 OR abs(longitude) > 180
                       OR (latitude = 0 AND longitude = 0), TRUE) AS INT) AS position,
         CAST(p.deliverer_id IS NOT NULL AND p.deliverer_id NOT IN (SELECT deliverer_id FROM couriers) AS INT) AS courier,
         CAST(row_number() OVER (PARTITION BY order_id, p.deliverer_id, delivery_state, p."timestamp", latitude, longitude
                                 ORDER BY ingest_seq) > 1 AS INT) AS resent
  FROM ping_log p
)
SELECT day, rule, COUNT(*) AS n_rows, CAST(SUM(failed) AS BIGINT) AS n_failed
FROM (UNPIVOT rows ON order_id, deliverer_id, "timestamp", delivery_state, position, courier, resent INTO NAME rule VALUE failed)
GROUP BY ALL
"""


def ping_quality_report(pings: DataFrame, couriers: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``day, rule, n_rows, n_failed``: per event date (null for pings without
    a time) and rule, how many of the day's pings break it; zeros included.

    Pings with the same content are counted together first. All but one of
    them were resent, and every other rule treats them alike, so the rules run
    once for each content. Grouping takes nulls, and NaN values, for equal.
    """
    known = couriers.select("deliverer_id", F.lit(True).alias("_known")).where("deliverer_id IS NOT NULL").distinct()
    contents = (pings.groupBy(*PING_FIELDS).agg(F.count(F.lit(1)).alias("n"))
                .join(broadcast_if_small(known, max_broadcast_rows), "deliverer_id", "left"))
    state = F.col("delivery_state")
    broken = {
        "order_id": F.col("order_id").isNull(),
        "deliverer_id": F.col("deliverer_id").isNull(),
        "timestamp": F.col("timestamp").isNull(),
        "delivery_state": state.isNull() | ~state.isin(*MOVING_STATES, ARRIVED),
        "position": ~usable_position(F.col("latitude"), F.col("longitude")),
        "courier": F.col("deliverer_id").isNotNull() & F.col("_known").isNull(),
    }
    failed = {rule: F.when(fails, F.col("n")).otherwise(0) for rule, fails in broken.items()} | {"resent": F.col("n") - 1}
    days = contents.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.sum("n").alias("n_rows"), *[F.sum(count).alias(f"failed_{rule}") for rule, count in failed.items()])
    rules = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(f"failed_{rule}").alias("n_failed")) for rule in failed]))
    return days.select("day", "n_rows", rules.alias("r")).select("day", "r.rule", "n_rows", "r.n_failed")
