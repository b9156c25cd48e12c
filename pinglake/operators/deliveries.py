"""Delivery reports over the ping log: how long deliveries took, pings that
reached the store after their order had arrived, orders whose phones went
silent, state changes along each order, orders under way per hour, courier
activity and silent gaps, and a daily coverage grid.

States are matched exactly as stored (``start``, ``arrived``); other spellings
are not guessed at.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.functions.time import ntz_literal, seconds_between, start_of_hour, wall_clock_bucket
from pinglake.operators.joins import broadcast_if_small
from pinglake.operators.sequences import with_previous
from pinglake.operators.tracks import usable_position

START, ARRIVED = "start", "arrived"
# Accuracy of the approximate percentiles of daily delivery times (relative
# rank error about 1 / accuracy).
PERCENTILE_ACCURACY = 10000

# Per order: first start and first arrived event time, in DuckDB's dialect.
DELIVERY_DURATIONS_SQL = """
SELECT order_id,
       CAST(MIN("timestamp") FILTER (WHERE delivery_state = 'start') AS DATE) AS day,
       MIN("timestamp") FILTER (WHERE delivery_state = 'start') AS started_at,
       MIN("timestamp") FILTER (WHERE delivery_state = 'arrived') AS arrived_at,
       (epoch_us(MIN("timestamp") FILTER (WHERE delivery_state = 'arrived'))
         - epoch_us(MIN("timestamp") FILTER (WHERE delivery_state = 'start'))) / 1e6 AS duration_seconds,
       COUNT(*) AS n_pings
FROM ping_log
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING MIN("timestamp") FILTER (WHERE delivery_state = 'start') IS NOT NULL
   AND MIN("timestamp") FILTER (WHERE delivery_state = 'arrived') IS NOT NULL
"""

# Pings stored after their order's first arrived ping, per event date, in DuckDB's dialect.
LATE_PINGS_SQL = """
WITH arrived AS (
  SELECT order_id, MIN(ingest_seq) AS arrived_seq FROM ping_log
  WHERE order_id IS NOT NULL AND delivery_state = 'arrived' GROUP BY order_id
)
SELECT CAST(p."timestamp" AS DATE) AS day, COUNT(*) AS n_late_pings, COUNT(DISTINCT p.order_id) AS n_orders
FROM ping_log p JOIN arrived a ON p.order_id = a.order_id AND p.ingest_seq > a.arrived_seq
GROUP BY 1
"""


def delivery_durations(pings: DataFrame) -> DataFrame:
    """``order_id, day, started_at, arrived_at, duration_seconds, n_pings``
    for every order with a timed ``start`` and a timed ``arrived`` ping.

    ``started_at`` and ``arrived_at`` are the earliest event times of those
    states (resent pings repeat them); ``day`` is the start date. A negative
    duration means a phone clock was wrong and is kept, not hidden. One
    aggregation per order with a partial step before the shuffle.
    """
    state = F.col("delivery_state")
    ts = F.col("timestamp")
    per_order = (pings.where(F.col("order_id").isNotNull())
                 .groupBy("order_id")
                 .agg(F.min(F.when(state == START, ts)).alias("started_at"),
                      F.min(F.when(state == ARRIVED, ts)).alias("arrived_at"),
                      F.count(F.lit(1)).alias("n_pings")))
    done = per_order.where(F.col("started_at").isNotNull() & F.col("arrived_at").isNotNull())
    return done.select("order_id", F.to_date("started_at").alias("day"), "started_at", "arrived_at",
                       seconds_between(F.col("started_at"), F.col("arrived_at")).alias("duration_seconds"),
                       "n_pings")


def daily_delivery_times(durations: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per start day: ``n_deliveries``, mean, minimum and maximum duration in
    seconds, and approximate median and 90th percentile (bounded sketches,
    never a sort of a whole day)."""
    d = F.col("duration_seconds")
    return durations.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.avg(d).alias("mean_seconds"),
        F.min(d).alias("min_seconds"),
        F.max(d).alias("max_seconds"),
        F.percentile_approx(d, 0.5, accuracy).alias("p50_seconds"),
        F.percentile_approx(d, 0.9, accuracy).alias("p90_seconds"),
    )


def late_pings(pings: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """``day, n_late_pings, n_orders``: pings stored after their order's first
    ``arrived`` ping (greater ``ingest_seq``), per event date of the late ping.

    The first arrival per order is an aggregate with a partial step; joining
    it back broadcasts it when a count proves it small, and otherwise adaptive
    execution splits the partition of an order that holds many pings.
    """
    arrived = (pings.where(F.col("order_id").isNotNull() & (F.col("delivery_state") == ARRIVED))
               .groupBy("order_id").agg(F.min("ingest_seq").alias("arrived_seq")))
    late = (pings.select("order_id", "ingest_seq", "timestamp")
            .join(broadcast_if_small(arrived, max_broadcast_rows), "order_id")
            .where(F.col("ingest_seq") > F.col("arrived_seq")))
    return late.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_late_pings"), F.count_distinct("order_id").alias("n_orders"))


# Per courier and event date: pings, distinct orders and first/last ping, in DuckDB's dialect.
COURIER_DAILY_ACTIVITY_SQL = """
WITH a AS (
  SELECT deliverer_id, CAST("timestamp" AS DATE) AS day, COUNT(*) AS n_pings,
         COUNT(DISTINCT order_id) AS n_orders, MIN("timestamp") AS first_ping, MAX("timestamp") AS last_ping
  FROM ping_log WHERE deliverer_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2
)
SELECT a.deliverer_id, a.day, a.n_pings, a.n_orders, a.first_ping, a.last_ping,
       (epoch_us(a.last_ping) - epoch_us(a.first_ping)) / 1e6 AS active_seconds, c.vehicle, c.home_city
FROM a LEFT JOIN couriers c ON a.deliverer_id = c.deliverer_id
"""


def courier_daily_activity(pings: DataFrame, couriers: DataFrame, max_broadcast_rows: int = 1_000_000
                           ) -> DataFrame:
    """``deliverer_id, day, n_pings, n_orders, first_ping, last_ping,
    active_seconds, vehicle, home_city`` per courier and event date.

    Pings without a courier or a time are left out. The per-(courier, day)
    aggregate is small next to the pings, and the courier dimension joins to
    it (broadcast when a count proves it small), so the join never touches the
    raw pings.
    """
    ts = F.col("timestamp")
    daily = (pings.where(F.col("deliverer_id").isNotNull() & ts.isNotNull())
             .groupBy("deliverer_id", F.to_date(ts).alias("day"))
             .agg(F.count(F.lit(1)).alias("n_pings"), F.count_distinct("order_id").alias("n_orders"),
                  F.min(ts).alias("first_ping"), F.max(ts).alias("last_ping")))
    dim = broadcast_if_small(couriers.select("deliverer_id", "vehicle", "home_city"), max_broadcast_rows)
    return (daily.withColumn("active_seconds", seconds_between(F.col("first_ping"), F.col("last_ping")))
            .join(dim, "deliverer_id", "left")
            .select("deliverer_id", "day", "n_pings", "n_orders", "first_ping", "last_ping", "active_seconds",
                    "vehicle", "home_city"))


# Orders not arrived and silent for over two hours as of 2026-03-28 12:00, in DuckDB's dialect.
STALE_ORDERS_SQL = """
SELECT order_id, MAX("timestamp") AS last_seen, COUNT("timestamp") AS n_pings,
       (epoch_us(TIMESTAMP '2026-03-28 12:00:00') - epoch_us(MAX("timestamp"))) / 1e6 AS silent_seconds
FROM ping_log
WHERE order_id IS NOT NULL AND ("timestamp" <= TIMESTAMP '2026-03-28 12:00:00' OR "timestamp" IS NULL)
GROUP BY order_id
HAVING COUNT(*) FILTER (WHERE delivery_state = 'arrived') = 0
   AND MAX("timestamp") < TIMESTAMP '2026-03-28 10:00:00'
"""


def stale_orders(pings: DataFrame, as_of: dt.datetime, max_silence: dt.timedelta) -> DataFrame:
    """``order_id, last_seen, n_pings, silent_seconds``: orders with no
    ``arrived`` ping whose latest event time up to ``as_of`` is more than
    ``max_silence`` before it; phones that went quiet mid-delivery.

    Only pings timed at or before ``as_of`` count, so a clock running ahead
    does not hide a silent phone. An ``arrived`` ping without a time ends an
    order all the same. One aggregation per order with a partial
    step before the shuffle.
    """
    cutoff = ntz_literal(as_of)
    ts = F.col("timestamp")
    per_order = (pings.where(F.col("order_id").isNotNull() & (ts.isNull() | (ts <= cutoff)))
                 .groupBy("order_id")
                 .agg(F.max(ts).alias("last_seen"), F.count(ts).alias("n_pings"),
                      F.count(F.when(F.col("delivery_state") == ARRIVED, F.lit(1))).alias("_arrived")))
    silent = per_order.where((F.col("_arrived") == 0) & (F.col("last_seen") < ntz_literal(as_of - max_silence)))
    return silent.select("order_id", "last_seen", "n_pings",
                         seconds_between(F.col("last_seen"), cutoff).alias("silent_seconds"))


# Orders with a ping in each hour that had not arrived before it, in DuckDB's dialect.
HOURLY_ACTIVE_ORDERS_SQL = """
WITH p AS (
  SELECT DISTINCT order_id, date_trunc('hour', "timestamp") AS hour FROM ping_log
  WHERE order_id IS NOT NULL AND "timestamp" IS NOT NULL
), a AS (
  SELECT order_id, MIN("timestamp") AS arrived_at FROM ping_log
  WHERE order_id IS NOT NULL AND delivery_state = 'arrived' GROUP BY order_id
)
SELECT p.hour, COUNT(*) AS active_orders
FROM p LEFT JOIN a ON p.order_id = a.order_id
WHERE a.arrived_at IS NULL OR a.arrived_at >= p.hour
GROUP BY p.hour
"""


def hourly_active_orders(pings: DataFrame) -> DataFrame:
    """``hour, active_orders``: per wall-clock hour, the orders with a ping in
    that hour that had not arrived before it began (no ``arrived`` ping timed
    earlier). Both sides are aggregates (one row per order and hour, one row
    per arrived order) before they meet, so a hot order costs a row per hour.
    """
    timed = pings.where(F.col("order_id").isNotNull() & F.col("timestamp").isNotNull())
    per_hour = timed.select("order_id", start_of_hour(F.col("timestamp")).alias("hour")).distinct()
    arrived = (pings.where(F.col("order_id").isNotNull() & (F.col("delivery_state") == ARRIVED))
               .groupBy("order_id").agg(F.min("timestamp").alias("arrived_at")))
    active = per_hour.join(arrived, "order_id", "left").where(
        F.col("arrived_at").isNull() | (F.col("arrived_at") >= F.col("hour")))
    return active.groupBy("hour").agg(F.count(F.lit(1)).alias("active_orders"))


def courier_shift_gaps(pings: DataFrame, min_gap: dt.timedelta, bucket: str = "hour") -> DataFrame:
    """``deliverer_id, day, gap_start, gap_end, gap_seconds``: every stretch
    longer than ``min_gap`` in which a courier's phone sent nothing, between
    two consecutive timed pings of that courier (any order), dated by its
    start. Pairing runs per (courier, hour), so a busy courier's pings are
    never all sorted on one task."""
    timed = pings.where(F.col("deliverer_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "deliverer_id", "ingest_seq", "timestamp")
    paired = with_previous(timed, "deliverer_id", wall_clock_bucket(F.col("timestamp"), bucket),
                           ["timestamp", "ingest_seq"], ["timestamp"])
    gap = seconds_between(F.col("prev_timestamp"), F.col("timestamp"))
    return (paired.where(F.col("prev_timestamp").isNotNull())
            .select("deliverer_id", F.to_date("prev_timestamp").alias("day"),
                    F.col("prev_timestamp").alias("gap_start"), F.col("timestamp").alias("gap_end"),
                    gap.alias("gap_seconds"))
            .where(F.col("gap_seconds") > F.lit(min_gap.total_seconds())))


def order_state_transitions(pings: DataFrame, bucket: str = "hour") -> DataFrame:
    """``order_id, ingest_seq, timestamp, from_state, to_state, seconds_in_from``:
    every change of delivery state along an order's timed pings in event-time
    order (ties by arrival), starting with the first ping (from null), and the
    time since the previous change. States compare as stored, null included.

    Both steps pair rows with their predecessor per (order, hour) bucket, the
    second over the changes only, so no window holds a whole order.
    """
    timed = pings.where(F.col("order_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "order_id", "ingest_seq", "timestamp", "delivery_state")
    hour = wall_clock_bucket(F.col("timestamp"), bucket)
    order = ["timestamp", "ingest_seq"]
    stepped = with_previous(timed, "order_id", hour, order, ["delivery_state", "ingest_seq"])
    changes = stepped.where(F.col("prev_ingest_seq").isNull()
                            | ~F.col("prev_delivery_state").eqNullSafe(F.col("delivery_state")))
    changes = changes.select("order_id", "ingest_seq", "timestamp",
                             F.col("prev_delivery_state").alias("from_state"),
                             F.col("delivery_state").alias("to_state"))
    timed_changes = with_previous(changes, "order_id", hour, order, ["timestamp"])
    return timed_changes.select(
        "order_id", "ingest_seq", "timestamp", "from_state", "to_state",
        seconds_between(F.col("prev_timestamp"), F.col("timestamp")).alias("seconds_in_from"))


# Pings and distinct couriers per day and 0.01-degree cell, in DuckDB's dialect.
ZONE_HEATMAP_SQL = """
SELECT CAST("timestamp" AS DATE) AS day,
       CAST(floor(latitude * 100) AS BIGINT) AS cell_lat, CAST(floor(longitude * 100) AS BIGINT) AS cell_lon,
       COUNT(*) AS n_pings, COUNT(DISTINCT deliverer_id) AS n_couriers
FROM ping_log
WHERE "timestamp" IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  AND NOT (latitude = 0 AND longitude = 0) AND isfinite(latitude) AND isfinite(longitude)
GROUP BY 1, 2, 3
"""


def zone_heatmap(pings: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """``day, cell_lat, cell_lon, n_pings, n_couriers``: pings and distinct
    couriers per event date and grid cell, with the cells of
    :func:`~pinglake.operators.tracks.zone_dwell_times`. Pings without a time or
    a usable position are left out. One aggregation with partial steps; a
    courier standing still adds one row per task."""
    cell = lambda degrees: F.floor(F.col(degrees) * F.lit(float(cells_per_degree))).cast("bigint")
    placed = pings.where(F.col("timestamp").isNotNull() & usable_position(F.col("latitude"), F.col("longitude")))
    return (placed.groupBy(F.to_date("timestamp").alias("day"), cell("latitude").alias("cell_lat"), cell("longitude").alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("n_pings"), F.count_distinct("deliverer_id").alias("n_couriers")))
