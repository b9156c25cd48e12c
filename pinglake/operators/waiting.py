"""Places where couriers stand and wait: clusters of any shape by density.

Points are dealt into cubes so small that all points of one are near each
other. A cube with enough points is therefore one dense group, however many it
holds, and its points are never compared with each other. Only points of
thinly filled cubes count their neighbours. Groups of neighbouring cubes are
then linked if any two of their points are near.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinglake.functions.space import cube, cubes_around, distance_m
from pinglake.functions.time import wall_clock_bucket
from pinglake.operators.components import connected_components
from pinglake.operators.sequences import with_previous
from pinglake.operators.tracks import distinct_points
from pinglake.session import stored

# Two cubes further apart than this many have no near points: two sides are longer than one diagonal.
REACH = 2
# Each cube is cut into so many parts along each axis to look for near points.
PARTS = 4


def waiting_points(pings: DataFrame, step_m: float = 20.0, bucket: str = "hour") -> DataFrame:
    """``order_id, ingest_seq, latitude, longitude`` of the track points whose
    order's next point is at most ``step_m`` away."""
    carried = ["ingest_seq", "latitude", "longitude"]
    paired = with_previous(distinct_points(pings), "order_id", wall_clock_bucket(F.col("timestamp"), bucket), ["timestamp"], carried)
    moved = distance_m(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    return paired.where(moved <= step_m).select("order_id", *[F.col(f"prev_{c}").alias(c) for c in carried])


def _apart(left: str, right: str) -> Column:
    return distance_m(*[F.col(f"{side}.{c}") for side in (left, right) for c in ("latitude", "longitude")])


def _dense_spots(spots: DataFrame, near_m: float, min_points: int) -> DataFrame:
    """The spots (distinct positions) with ``min_points`` points within ``near_m``."""
    filled = spots.groupBy("cube").agg((F.sum("n") >= min_points).alias("crowded"))
    marked = stored(spots.join(filled, "cube"), "waiting-spots")
    lone = marked.where("not crowded").select("spot", "place", F.explode(cubes_around(F.col("cube"), REACH)).alias("cube"))
    others = marked.select("cube", F.col("place").alias("other"), "n")
    counted = (lone.join(others, "cube").where(_apart("place", "other") <= near_m)
               .groupBy("spot").agg(F.sum("n").alias("around")).where(F.col("around") >= min_points))
    return marked.where("crowded").unionByName(marked.join(counted.select("spot"), "spot", "left_semi"), allowMissingColumns=True)


def _places(dense: DataFrame, near_m: float, side_m: float) -> DataFrame:
    """``node, component`` for the groups of dense spots that share a place with another cube's group."""
    groups = dense.select("cube", "node").distinct()
    beside = (groups.select(F.explode(cubes_around(F.col("cube"), REACH)).alias("other_cube"), "cube", "node")
              .join(groups.toDF("other_cube", "other_node"), "other_cube").where("node < other_node"))
    # One spot stands for each part of a cube; all others of the part are within the part's diagonal.
    parts = dense.groupBy("cube", "part").agg(F.min_by("place", "spot").alias("place"))
    slack = 2 * math.sqrt(3) * side_m / PARTS
    met = (beside.join(parts, "cube").join(parts.toDF("other_cube", "other_part", "other"), "other_cube")
           .withColumn("apart", _apart("place", "other")).where(F.col("apart") <= near_m + slack * 1.001))
    pairs = stored(met.select("node", "other_node", "part", "other_part", "apart"), "waiting-pairs")
    links = pairs.where(F.col("apart") <= near_m).select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct()
    components = connected_components(links)
    # Parts that may or may not have near spots matter only between groups that aren't connected yet.
    root = lambda node, name: components.select(F.col("node").alias(node), F.col("component").alias(name))
    open_pairs = (pairs.where(F.col("apart") > near_m).join(root("node", "root"), "node", "left")
                  .join(root("other_node", "other_root"), "other_node", "left")
                  .where(F.coalesce("root", "node") != F.coalesce("other_root", "other_node")))
    members = dense.select("node", "part", "place")
    late = stored(open_pairs.join(members, ["node", "part"]).join(members.toDF("other_node", "other_part", "other"), ["other_node", "other_part"])
                  .where(_apart("place", "other") <= near_m)
                  .select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct(), "waiting-links")
    return components if late.isEmpty() else connected_components(links.unionByName(late))


def waiting_places(pings: DataFrame, near_m: float = 50.0, min_points: int = 10, step_m: float = 20.0,
                   bucket: str = "hour") -> DataFrame:
    """``place_id, n_points, n_orders, latitude, longitude`` per waiting place.

    A waiting point (see :func:`waiting_points`) is dense if ``min_points`` of
    them, itself included, are within ``near_m``. Dense points within
    ``near_m`` of each other share a place, also through chains of dense
    points; all other points have none. ``place_id`` is a place's least
    ``ingest_seq``; its position is the plain mean.
    """
    side = near_m / math.sqrt(3) * 0.999
    # Phones at rest often repeat a position; such points are handled as one spot.
    visits = stored(waiting_points(pings, step_m, bucket).groupBy("order_id", "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("n"), F.min("ingest_seq").alias("first_seq")), "waiting-visits")
    spots = visits.groupBy("latitude", "longitude").agg(F.sum("n").alias("n"), F.min("first_seq").alias("spot")).select(
        "spot", "n", F.struct("latitude", "longitude").alias("place"), cube(F.col("latitude"), F.col("longitude"), side).alias("cube"),
        cube(F.col("latitude"), F.col("longitude"), side / PARTS).alias("part"))
    found = stored(_dense_spots(spots, near_m, min_points), "dense-spots")
    dense = stored(found.join(found.groupBy("cube").agg(F.min("spot").alias("node")), "cube"), "dense-groups")
    placed = (dense.join(_places(dense, near_m, side), "node", "left")
              .select("place.*", F.coalesce("component", "node").alias("place_id")))
    mean = lambda c: (F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c)
    return visits.join(placed, ["latitude", "longitude"]).groupBy("place_id").agg(
        F.sum("n").alias("n_points"), F.count_distinct("order_id").alias("n_orders"), mean("latitude"), mean("longitude"))
