"""Predicting when a courier will arrive.

How long a delivery still takes depends most on how long it has been under way.
The model is the median remaining time of past deliveries for every minute
since their first ping: a few dozen numbers, learned from pings before a cutoff
and looked up for every later ping.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.functions.time import ntz_literal, seconds_between
from pinglake.operators.deliveries import ARRIVED, START
from pinglake.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small

MOVING_STATES = [START, "on_the_way"]
#: Longer remaining times come from wrong clocks and phones left on.
LONGEST = dt.timedelta(hours=2)
#: Phones without a clock report times before this one.
CLOCK_EPOCH = dt.datetime(2000, 1, 1)


def moving_pings(pings: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Pings of couriers under way, with ``minutes``, the whole minutes since
    the order's first ping (null beyond ``LONGEST``)."""
    timed = pings.where(F.col("order_id").isNotNull() & F.col("timestamp").isNotNull())
    first = (timed.where(F.col("timestamp") >= ntz_literal(CLOCK_EPOCH))
             .groupBy("order_id").agg(F.min("timestamp").alias("first_at")))
    elapsed = seconds_between(F.col("first_at"), F.col("timestamp"))
    return (timed.where(F.col("delivery_state").isin(MOVING_STATES))
            .join(broadcast_if_small(first, max_broadcast_rows), "order_id", "left")
            .withColumn("minutes", F.when(elapsed.between(0, LONGEST.total_seconds()), F.floor(elapsed / 60))))


def learn_remaining_times(pings: DataFrame, cutoff: dt.datetime, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``minutes, remaining``: the median seconds to the arrival, by whole
    minutes under way; the row with null ``minutes`` is the median of all.

    Only pings timed before the cutoff count, arrivals included. Seconds are
    rounded, so a median needs no more than a counter for each second.
    """
    past = pings.where(F.col("timestamp") < ntz_literal(cutoff))
    arrivals = (past.where((F.col("delivery_state") == ARRIVED) & F.col("order_id").isNotNull())
                .groupBy("order_id").agg(F.min_by("timestamp", "ingest_seq").alias("arrived_at")))
    remaining = F.round(seconds_between(F.col("timestamp"), F.col("arrived_at")))
    finished = (moving_pings(past, max_broadcast_rows).join(broadcast_if_small(arrivals, max_broadcast_rows), "order_id")
                .select("minutes", remaining.alias("remaining")).where(F.col("remaining").between(0, LONGEST.total_seconds())))
    return finished.rollup("minutes").agg(F.percentile("remaining", 0.5).alias("remaining"), F.grouping("minutes").alias("all")).where(
        F.col("minutes").isNotNull() | (F.col("all") == 1)).drop("all")


def predict_arrival_times(pings: DataFrame, cutoff: dt.datetime, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``ingest_seq, order_id, timestamp, predicted_arrival`` for every moving
    ping from the cutoff on.

    Besides the model, a prediction uses the time of the order's first ping
    only, so nothing that happens later can change it. Pings further under way
    than any past delivery get the median of all; without past deliveries, the
    courier is taken to arrive at once.
    """
    learned = learn_remaining_times(pings, cutoff, max_broadcast_rows).collect()  # a row for each minute of LONGEST at most
    overall = next((row["remaining"] for row in learned if row["minutes"] is None), 0.0)
    by_minute = pings.sparkSession.createDataFrame([row for row in learned if row["minutes"] is not None], "minutes long, remaining double")
    later = moving_pings(pings, max_broadcast_rows).where(F.col("timestamp") >= ntz_literal(cutoff))
    seconds = F.coalesce("remaining", F.lit(overall)).cast("int")
    return later.join(F.broadcast(by_minute), "minutes", "left").select(
        "ingest_seq", "order_id", "timestamp", F.timestamp_add("SECOND", seconds, F.col("timestamp")).alias("predicted_arrival"))
