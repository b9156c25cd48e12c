"""The data warehouse's star schema: one fact per delivery, with courier and
date dimensions, for reporting tools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinglake.functions.numbers import KEY_PADDING
from pinglake.operators.deliveries import ARRIVED, START
from pinglake.sources.lake import DEFAULT_DATABASE, write_final

FACTS, COURIER_DIMENSION, DATE_DIMENSION = "fact_deliveries", "dim_couriers", "dim_dates"

# Deliveries with their courier's attributes, in DuckDB's dialect.
DELIVERY_STAR_SQL = r"""
WITH facts AS (
  SELECT order_id, arg_max(deliverer_id, ingest_seq) FILTER (WHERE deliverer_id IS NOT NULL) AS deliverer_id,
         arg_min("timestamp", ingest_seq) FILTER (WHERE delivery_state = 'start' AND "timestamp" IS NOT NULL) AS started_at,
         arg_min("timestamp", ingest_seq) FILTER (WHERE delivery_state = 'arrived' AND "timestamp" IS NOT NULL) AS arrived_at,
         COUNT(*) AS n_pings
  FROM ping_log WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT f.order_id, f.deliverer_id, CAST(f.started_at AS DATE) AS date_deliver, f.started_at, f.arrived_at, f.n_pings,
       lower(trim(c.vehicle, E' \t\r\n')) AS vehicle, lower(trim(c.home_city, E' \t\r\n')) AS home_city
FROM facts f LEFT JOIN couriers c ON f.deliverer_id = c.deliverer_id
"""


def delivery_facts(pings: DataFrame) -> DataFrame:
    """One row per order: its last courier, the date and time of its first
    stored start, the time of its first stored arrival, and its pings. A resent
    ping is stored later, so it never changes a time."""
    def first_time(state: str) -> Column:
        return F.min(F.when((F.col("delivery_state") == state) & F.col("timestamp").isNotNull(), F.struct("ingest_seq", "timestamp")))["timestamp"]

    courier = F.max(F.when(F.col("deliverer_id").isNotNull(), F.struct("ingest_seq", "deliverer_id")))["deliverer_id"]
    facts = pings.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        courier.alias("deliverer_id"), first_time(START).alias("started_at"), first_time(ARRIVED).alias("arrived_at"),
        F.count(F.lit(1)).alias("n_pings"))
    return facts.select("order_id", "deliverer_id", F.to_date("started_at").alias("date_deliver"), "started_at", "arrived_at", "n_pings")


def courier_dimension(pings: DataFrame, couriers: DataFrame) -> DataFrame:
    """All couriers, vehicles and cities in one spelling, and those known only
    from their pings, without attributes."""
    spelling = lambda c: F.lower(F.btrim(F.col(c), F.lit(KEY_PADDING))).alias(c)
    known = couriers.select("deliverer_id", "display_name", spelling("vehicle"), spelling("home_city"), "hired_on", "is_active")
    others = pings.where(F.col("deliverer_id").isNotNull()).select("deliverer_id").distinct().join(known, "deliverer_id", "left_anti")
    return known.unionByName(others, allowMissingColumns=True)


def date_dimension(facts: DataFrame) -> DataFrame:
    """Every date on which a delivery started, with its calendar fields."""
    day = F.col("date_deliver")
    return facts.where(day.isNotNull()).select("date_deliver").distinct().select(
        "date_deliver", F.year(day).alias("year"), F.month(day).alias("month"), F.weekofyear(day).alias("iso_week"),
        (F.weekday(day) + 1).alias("iso_weekday"))


def build_delivery_star(spark: SparkSession, pings: DataFrame, couriers: DataFrame, root: str,
                        database: str = DEFAULT_DATABASE) -> tuple[str, str, str]:
    """Replace the fact table and both dimensions; returns their names. The
    dimensions hold every key of the facts, so no report loses a delivery."""
    facts = write_final(spark, delivery_facts(pings), root, FACTS, database)
    couriers = write_final(spark, courier_dimension(pings, couriers), root, COURIER_DIMENSION, database)
    dates = write_final(spark, date_dimension(spark.table(facts)), root, DATE_DIMENSION, database)
    return facts, couriers, dates
