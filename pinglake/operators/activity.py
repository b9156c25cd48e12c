"""Active couriers and orders over any range of days, from one small summary
per day. Distinct counts of single days don't add up, but their sketches merge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.operators.summary import APPROX_LG_K


def write_daily_sketches(pings: DataFrame, path: str) -> None:
    """Store a sketch of each day's couriers and orders: a few kilobytes,
    however many pings the day has. Only days with pings in ``pings`` are
    replaced. Pings without a time belong to no day."""
    days = pings.where(F.col("timestamp").isNotNull()).groupBy(F.to_date("timestamp").alias("day")).agg(
        F.hll_sketch_agg("deliverer_id", APPROX_LG_K).alias("couriers"), F.hll_sketch_agg("order_id", APPROX_LG_K).alias("orders"))
    (days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def active_counts_by_range(sketches: DataFrame, lengths: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """``last_day, n_days, couriers, orders``: estimates for the range of each
    length that ends with each stored day, within about one percent."""
    n_days = F.explode(F.array(*map(F.lit, lengths))).alias("n_days")
    ranges = sketches.select("*", n_days).select(
        "couriers", "orders", "n_days", F.explode(F.sequence(F.col("day"), F.date_add("day", F.col("n_days") - 1))).alias("last_day"))
    estimate = lambda c: F.hll_sketch_estimate(F.hll_union_agg(c)).cast("double").alias(c)
    return (ranges.join(sketches.select(F.col("day").alias("last_day")), "last_day", "left_semi")
            .groupBy("last_day", "n_days").agg(estimate("couriers"), estimate("orders")))
