"""The couriers who were nearest when an order started."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pinglake.functions.space import cube, cubes_around, distance_m
from pinglake.functions.time import wall_clock_micros
from pinglake.operators.sequences import with_previous
from pinglake.operators.tracks import usable_position
from pinglake.session import stored

HOUR, MINUTE = 3_600_000_000, 60_000_000

# Every start against all couriers seen in the 15 minutes before it, in DuckDB's dialect.
NEAREST_COURIERS_SQL = """
WITH points AS (
  SELECT * FROM ping_log
  WHERE "timestamp" IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT (latitude = 0 AND longitude = 0) AND isfinite(latitude) AND isfinite(longitude)
), starts AS (
  SELECT * FROM points WHERE order_id IS NOT NULL AND delivery_state = 'start'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) = 1
), candidates AS (
  SELECT s.order_id, p.deliverer_id, s.latitude AS lat1, s.longitude AS lon1, p.latitude AS lat2, p.longitude AS lon2
  FROM starts s JOIN points p ON p."timestamp" BETWEEN s."timestamp" - INTERVAL 15 MINUTE AND s."timestamp"
    AND p.deliverer_id IS NOT NULL AND p.deliverer_id IS DISTINCT FROM s.deliverer_id
  QUALIFY row_number() OVER (PARTITION BY s.order_id, p.deliverer_id ORDER BY p."timestamp" DESC, p.ingest_seq) = 1
), measured AS (
  SELECT order_id, deliverer_id, 2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(lat2 - lat1) / 2), 2)
         + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2)))) AS distance_m
  FROM candidates
)
SELECT order_id, CAST(row_number() OVER nearest AS INTEGER) AS rank, deliverer_id, distance_m
FROM measured WINDOW nearest AS (PARTITION BY order_id ORDER BY distance_m, deliverer_id) QUALIFY rank <= 3
"""


def courier_positions(pings: DataFrame, valid_for: dt.timedelta) -> DataFrame:
    """``courier, since, until, latitude, longitude``: where each courier was
    last seen, from one usable ping up to just before the next, but for no
    longer than ``valid_for``. Both times are wall-clock microseconds. At any
    moment a courier has one position at most; of pings with the same time the
    first stored counts."""
    seen = pings.where(F.col("deliverer_id").isNotNull() & F.col("timestamp").isNotNull()
                       & usable_position(F.col("latitude"), F.col("longitude")))
    points = (seen.groupBy(F.col("deliverer_id").alias("courier"), wall_clock_micros(F.col("timestamp")).alias("since"))
              .agg(F.min_by(F.struct("latitude", "longitude"), "ingest_seq").alias("place"))
              .select("courier", "since", "place.*", (-F.col("since")).alias("back")))
    # Walking back in time, the previous row is the next ping.
    paired = with_previous(points, "courier", F.floor(F.col("back") / HOUR), ["back"], ["since"])
    until = F.least(F.col("prev_since") - 1, F.col("since") + valid_for // dt.timedelta(microseconds=1))
    return paired.select("courier", "since", until.alias("until"), "latitude", "longitude")


def order_starts(pings: DataFrame) -> DataFrame:
    """``order_id, own, at, latitude, longitude``: each order's first stored
    ``start`` ping with a time and a usable position, and its own courier."""
    starts = pings.where(F.col("order_id").isNotNull() & (F.col("delivery_state") == "start") & F.col("timestamp").isNotNull()
                         & usable_position(F.col("latitude"), F.col("longitude")))
    first = starts.groupBy("order_id").agg(F.min_by(F.struct(
        F.col("deliverer_id").alias("own"), wall_clock_micros(F.col("timestamp")).alias("at"), "latitude", "longitude"),
        "ingest_seq").alias("start"))
    return first.select("order_id", "start.*")


def nearest_couriers(pings: DataFrame, count: int = 3, seen_within: dt.timedelta = dt.timedelta(minutes=15),
                     ranges_m: Sequence[float] = (2_000.0, 50_000.0)) -> DataFrame:
    """``order_id, rank, deliverer_id, distance_m``: the ``count`` other
    couriers who were nearest when each order started, at any distance.

    A courier stands where it was last seen, if that was in the time
    ``seen_within`` before the start. Ties go to the smaller id. Orders
    without other couriers have no row.

    Starts meet the couriers of the same minute in the cubes around them, first
    within ``ranges_m[0]``. Only starts that don't find enough couriers within
    that distance, where few couriers are, look further, and only the
    remote ones among those at all couriers of their minute.
    """
    positions = courier_positions(pings, seen_within)
    minutes = F.explode(F.sequence(F.floor(F.col("since") / MINUTE), F.floor(F.col("until") / MINUTE)))
    live = stored(positions.select("courier", "since", "until", F.struct("latitude", "longitude").alias("there"),
                                   minutes.alias("minute")), "courier-positions")
    waiting = stored(order_starts(pings).withColumn("minute", F.floor(F.col("at") / MINUTE)), "order-starts")
    nearest = Window.partitionBy("order_id").orderBy("distance_m", "courier")
    answers = []
    for limit in [*ranges_m, None]:
        if limit is None:
            met = waiting.join(live, "minute")
        else:
            around = waiting.withColumn("cube", F.explode(cubes_around(cube(F.col("latitude"), F.col("longitude"), limit))))
            met = around.join(live.withColumn("cube", cube(F.col("there.latitude"), F.col("there.longitude"), limit)), ["minute", "cube"])
        others = met.where(F.col("at").between(F.col("since"), F.col("until")) & ~F.col("courier").eqNullSafe(F.col("own")))
        far = distance_m(F.col("latitude"), F.col("longitude"), F.col("there.latitude"), F.col("there.longitude"))
        ranked = (others.select("order_id", "courier", far.alias("distance_m"))
                  .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count))
        if limit is None:
            answers.append(ranked)
            break
        found = stored(ranked, "nearest-couriers")
        # Everyone outside the cubes is further away than the limit.
        settled = found.where((F.col("rank") == count) & (F.col("distance_m") < limit * 0.999)).select("order_id")
        answers.append(found.join(settled, "order_id", "left_semi"))
        waiting = waiting.join(settled, "order_id", "left_anti")
    return reduce(DataFrame.unionByName, answers).select("order_id", "rank", F.col("courier").alias("deliverer_id"), "distance_m")
