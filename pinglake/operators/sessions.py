"""Couriers' working sessions: stretches of pings without a long break.

All pings of a courier in one slot of the clock as long as the break belong to
one session. They are counted per slot and order first, an ordinary aggregation
whose results add up over any split of the pings, in any order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pinglake.functions.time import seconds_between, wall_clock_micros

SESSION_BREAK = dt.timedelta(minutes=30)

# Sessions end where the next ping is over 30 minutes away, in DuckDB's dialect.
COURIER_SESSIONS_SQL = """
WITH marked AS (
  SELECT deliverer_id, order_id, "timestamp", ingest_seq,
         COALESCE("timestamp" - lag("timestamp") OVER timeline > INTERVAL 30 MINUTE, true) AS is_first
  FROM ping_log WHERE deliverer_id IS NOT NULL AND "timestamp" IS NOT NULL
  WINDOW timeline AS (PARTITION BY deliverer_id ORDER BY "timestamp", ingest_seq)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE is_first) OVER (PARTITION BY deliverer_id ORDER BY "timestamp", ingest_seq) AS session
  FROM marked
)
SELECT deliverer_id, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS n_pings,
       count(DISTINCT order_id) AS n_orders
FROM numbered GROUP BY deliverer_id, session
"""


def session_slots(pings: DataFrame, longest_break: dt.timedelta = SESSION_BREAK) -> DataFrame:
    """``deliverer_id, slot, order_id, first_ping, last_ping, n_pings`` of the
    pings that have a courier and a time."""
    length = longest_break // dt.timedelta(microseconds=1)
    return (pings.where(F.col("deliverer_id").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy("deliverer_id", F.floor(wall_clock_micros(F.col("timestamp")) / length).alias("slot"), "order_id")
            .agg(F.min("timestamp").alias("first_ping"), F.max("timestamp").alias("last_ping"), F.count(F.lit(1)).alias("n_pings")))


def merged_slots(slots: DataFrame) -> DataFrame:
    """Slots from several batches of pings, added up."""
    return slots.groupBy("deliverer_id", "slot", "order_id").agg(
        F.min("first_ping").alias("first_ping"), F.max("last_ping").alias("last_ping"), F.sum("n_pings").alias("n_pings"))


def courier_sessions(slots: DataFrame, longest_break: dt.timedelta = SESSION_BREAK) -> DataFrame:
    """``deliverer_id, session_start, session_end, n_pings, n_orders``: one row
    per session. Two neighbouring pings of a courier are in one session unless
    more than ``longest_break`` lies between them. A window holds one row for
    each of a courier's slots, so its size depends on the time covered, not on
    the number of pings."""
    timeline = Window.partitionBy("deliverer_id").orderBy("slot")
    gap = seconds_between(F.lag("last_ping").over(timeline), F.col("first_ping"))
    starts = F.when(F.coalesce(gap > longest_break.total_seconds(), F.lit(True)), F.col("first_ping"))
    sessions = (slots.groupBy("deliverer_id", "slot").agg(F.min("first_ping").alias("first_ping"), F.max("last_ping").alias("last_ping"))
                .withColumn("opened", starts)
                .select("deliverer_id", "slot", F.last("opened", ignorenulls=True).over(timeline).alias("session_start")))
    return slots.join(sessions, ["deliverer_id", "slot"]).groupBy("deliverer_id", "session_start").agg(
        F.max("last_ping").alias("session_end"), F.sum("n_pings").alias("n_pings"), F.count_distinct("order_id").alias("n_orders"))
