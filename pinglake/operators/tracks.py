"""Distances travelled and time spent along each order's track of pings.

A track is an order's pings with a time and a usable position, in event-time
order (ties by arrival). Steps between consecutive pings are measured along
the Earth's surface. A step that no courier could travel (swapped coordinates,
a wrong clock) is a jump: it adds no distance but is counted. One order can hold a large share of all pings (a phone
left on), so consecutive pings are paired per (order, hour) bucket with
:func:`~pinglake.operators.sequences.with_previous`: no window ever holds a
whole order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinglake.functions.time import seconds_between, wall_clock_bucket, wall_clock_micros
from pinglake.operators.sequences import with_previous

# Mean Earth radius in kilometres, for great-circle distances.
EARTH_RADIUS_KM = 6371.0088
# A step is a jump if it is longer than this speed allows, plus the error of two positions.
MAX_SPEED_KMH = 150.0
POSITION_ERROR_KM = 0.2

# Seconds per order and 0.01-degree cell between consecutive points, in DuckDB's dialect.
ZONE_DWELL_TIMES_SQL = """
WITH points AS (
  SELECT order_id, "timestamp", latitude, longitude FROM ping_log
  WHERE order_id IS NOT NULL AND "timestamp" IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT (latitude = 0 AND longitude = 0) AND isfinite(latitude) AND isfinite(longitude)
  QUALIFY row_number() OVER (PARTITION BY order_id, "timestamp" ORDER BY ingest_seq) = 1
), stays AS (
  SELECT *, (epoch_us(lead("timestamp") OVER (PARTITION BY order_id ORDER BY "timestamp")) - epoch_us("timestamp")) / 1e6 AS seconds
  FROM points
)
SELECT order_id, CAST(floor(latitude * 100) AS INTEGER) AS cell_lat, CAST(floor(longitude * 100) AS INTEGER) AS cell_lon,
       COALESCE(SUM(seconds) FILTER (WHERE seconds <= 1800), 0.0) AS dwell_seconds
FROM stays GROUP BY ALL
"""

# Positions on ten-second marks between neighbouring points, in DuckDB's dialect.
RESAMPLE_TRACKS_SQL = """
WITH points AS (
  SELECT order_id, epoch_us("timestamp") AS us, latitude, longitude FROM ping_log
  WHERE order_id IS NOT NULL AND "timestamp" IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT (latitude = 0 AND longitude = 0) AND isfinite(latitude) AND isfinite(longitude)
  QUALIFY row_number() OVER (PARTITION BY order_id, "timestamp" ORDER BY ingest_seq) = 1
), steps AS (
  SELECT *, lead(us) OVER track AS next_us, lead(latitude) OVER track AS next_latitude, lead(longitude) OVER track AS next_longitude
  FROM points WINDOW track AS (PARTITION BY order_id ORDER BY us)
), marks AS (
  SELECT *, unnest(range(us // 10000000 * 10000000, CASE WHEN next_us - us <= 1800000000 THEN next_us ELSE us + 1 END, 10000000)) AS mark
  FROM steps
)
SELECT order_id, make_timestamp(mark) AS "timestamp",
       CASE WHEN mark = us THEN latitude ELSE latitude + (next_latitude - latitude) * ((mark - us) / (next_us - us)) END AS latitude,
       CASE WHEN mark = us THEN longitude ELSE longitude + (next_longitude - longitude) * ((mark - us) / (next_us - us)) END AS longitude
FROM marks WHERE mark >= us
"""


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in kilometres between two points in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    root = F.sqrt(a)
    # Rounding can push the root just past 1; least() would also turn a null into 1.
    clamped = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(2 * radius_km) * F.asin(clamped)


def usable_position(latitude: Column, longitude: Column) -> Column:
    """Whether a position is on the globe; 0/0 is what phones send without a fix."""
    on_globe = latitude.between(-90.0, 90.0) & longitude.between(-180.0, 180.0)
    return F.coalesce(on_globe & ~((latitude == 0) & (longitude == 0)), F.lit(False))


def track_points(pings: DataFrame) -> DataFrame:
    """The pings that belong on a track."""
    ok = (F.col("order_id").isNotNull() & F.col("timestamp").isNotNull()
          & usable_position(F.col("latitude"), F.col("longitude")))
    return pings.where(ok).select("order_id", "ingest_seq", "deliverer_id", "timestamp", "latitude", "longitude")


def distinct_points(pings: DataFrame) -> DataFrame:
    """Track points with one row per order and time: of pings with the same
    time only the first stored counts, so a resent ping changes nothing."""
    return (track_points(pings).groupBy("order_id", "timestamp")
            .agg(F.min_by(F.struct("ingest_seq", "latitude", "longitude"), "ingest_seq").alias("point"))
            .select("order_id", "timestamp", "point.*"))


def track_steps(pings: DataFrame, bucket: str = "hour") -> DataFrame:
    """``order_id, ingest_seq, deliverer_id, timestamp, latitude, longitude,
    step_km, is_jump``: each track point with the distance from the order's
    previous point. ``step_km`` is null for the first point and for jumps."""
    paired = with_previous(track_points(pings), "order_id", wall_clock_bucket(F.col("timestamp"), bucket),
                           ["timestamp", "ingest_seq"], ["latitude", "longitude", "timestamp"])
    step = haversine_km(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    hours = seconds_between(F.col("prev_timestamp"), F.col("timestamp")) / 3600
    measured = paired.withColumn("_km", step)
    is_jump = F.coalesce(F.col("_km") > POSITION_ERROR_KM + MAX_SPEED_KMH * hours, F.lit(False))
    return measured.select("order_id", "ingest_seq", "deliverer_id", "timestamp", "latitude", "longitude",
                           F.when(~is_jump, F.col("_km")).alias("step_km"), is_jump.alias("is_jump"))


def order_distances(pings: DataFrame, bucket: str = "hour") -> DataFrame:
    """``order_id, n_points, first_ping, last_ping, distance_km, n_jumps`` per
    order with a track: the sum of its steps, and how many jumps were left out."""
    steps = track_steps(pings, bucket)
    return steps.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_points"), F.min("timestamp").alias("first_ping"),
        F.max("timestamp").alias("last_ping"), F.coalesce(F.sum("step_km"), F.lit(0.0)).alias("distance_km"),
        F.count_if("is_jump").alias("n_jumps"))


def courier_daily_distance(pings: DataFrame, bucket: str = "hour") -> DataFrame:
    """``deliverer_id, day, n_points, distance_km, n_jumps``: per courier and
    event date, the track points its phone sent and the distance of the steps
    that end at them (a step belongs to the ping that ends it). Points without a
    courier are left out."""
    steps = track_steps(pings, bucket).where(F.col("deliverer_id").isNotNull())
    return steps.groupBy("deliverer_id", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_points"), F.coalesce(F.sum("step_km"), F.lit(0.0)).alias("distance_km"),
        F.count_if("is_jump").alias("n_jumps"))


def zone_dwell_times(pings: DataFrame, cells_per_degree: int = 100, longest: dt.timedelta = dt.timedelta(minutes=30),
                     bucket: str = "hour") -> DataFrame:
    """``order_id, cell_lat, cell_lon, dwell_seconds``: how long each order's
    courier was in each grid cell, to find waits at pickup points.

    The time from a point to the order's next one belongs to the first point's
    cell, or to none if it is over ``longest`` (lost signal, wrong clock). Of
    pings with one order and time only the first stored counts, so a resent
    ping changes nothing.
    """
    cell = lambda degrees: F.floor(F.col(degrees) * F.lit(float(cells_per_degree))).cast("int")
    points = (track_points(pings).select("order_id", "timestamp", "ingest_seq", F.struct(
        cell("latitude").alias("cell_lat"), cell("longitude").alias("cell_lon")).alias("cell"))
        .groupBy("order_id", "timestamp").agg(F.min_by("cell", "ingest_seq").alias("cell")))
    paired = with_previous(points, "order_id", wall_clock_bucket(F.col("timestamp"), bucket), ["timestamp"], ["timestamp", "cell"])
    seconds = seconds_between(F.col("prev_timestamp"), F.col("timestamp"))
    stay = F.when(seconds <= longest.total_seconds(), seconds).otherwise(0.0)
    # Each point ends the stay before it, and has a row of its own even if nothing follows.
    visits = paired.select("order_id", F.explode(F.array(
        F.struct(F.col("cell"), F.lit(0.0).alias("seconds")),
        F.struct(F.coalesce("prev_cell", "cell").alias("cell"), stay.alias("seconds")))).alias("visit"))
    return (visits.groupBy("order_id", "visit.cell.cell_lat", "visit.cell.cell_lon")
            .agg(F.sum("visit.seconds").alias("dwell_seconds")))


def resample_tracks(pings: DataFrame, every: dt.timedelta = dt.timedelta(seconds=10),
                    longest: dt.timedelta = dt.timedelta(minutes=30), bucket: str = "hour") -> DataFrame:
    """``order_id, timestamp, latitude, longitude``: where each order was at
    every mark of a common clock that ticks ``every`` so often, so that a map
    can show the whole fleet at one moment.

    A point on a mark gives its own position. Between two neighbouring points
    the position moves evenly, unless they are over ``longest`` apart (lost
    signal, wrong clock), which leaves the marks between them out. No pair of
    points gives more rows than marks fit into ``longest``.
    """
    tick, limit = every // dt.timedelta(microseconds=1), longest // dt.timedelta(microseconds=1)
    points = distinct_points(pings).withColumn("at", wall_clock_micros(F.col("timestamp")))
    paired = with_previous(points, "order_id", wall_clock_bucket(F.col("timestamp"), bucket), ["timestamp"],
                           ["at", "latitude", "longitude"])
    last = F.col("at") - F.pmod("at", F.lit(tick))
    after_previous = F.col("prev_at") - F.pmod("prev_at", F.lit(tick)) + tick
    first = F.when(F.col("at") - F.col("prev_at") <= limit, after_previous).otherwise(F.col("at"))
    marks = paired.withColumn("first", first).withColumn("last", last).where("first <= last").withColumn(
        "mark", F.explode(F.sequence("first", "last", F.lit(tick))))
    share = (F.col("mark") - F.col("prev_at")) / (F.col("at") - F.col("prev_at"))
    between = lambda c: F.when(F.col("mark") == F.col("at"), F.col(c)).otherwise(
        F.col(f"prev_{c}") + (F.col(c) - F.col(f"prev_{c}")) * share).alias(c)
    back = F.make_dt_interval(secs=((F.col("mark") - F.col("at")) / 1e6).cast("decimal(18,6)"))
    return marks.select("order_id", (F.col("timestamp") + back).alias("timestamp"), between("latitude"), between("longitude"))
