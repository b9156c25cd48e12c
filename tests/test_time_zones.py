"""Results do not depend on the session time zone: everything is wall-clock
time, including days with a daylight-saving change."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pinglake import jobs
from pinglake.functions.time import parse_iso_timestamp, seconds_between
from pinglake.operators.deliveries import COURIER_DAILY_ACTIVITY_SQL, DELIVERY_DURATIONS_SQL, HOURLY_ACTIVE_ORDERS_SQL
from pinglake.operators.filters import FILTER_DAY_SQL, FILTER_RUN_WINDOW_SQL
from tests.oracle import assert_same, duck


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_wall_clock_arithmetic_across_daylight_saving(new_york):
    df = new_york.createDataFrame([("2026-03-08 00:30:00", "2026-03-08 03:30:00")], "a string, b string")
    a, b = F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz")
    assert df.select(seconds_between(a, b)).first()[0] == 3 * 3600
    got = df.select(parse_iso_timestamp(F.lit("2026-03-08T03:30:00+02:00"))).first()[0]
    assert got == dt.datetime(2026, 3, 8, 1, 30)


def test_queries_match_sql_in_another_zone(new_york, sf001):
    con = duck(sf001)
    assert_same(jobs.courier_daily_activity(new_york, sf001), con, COURIER_DAILY_ACTIVITY_SQL)
    assert_same(jobs.delivery_durations(new_york, sf001), con, DELIVERY_DURATIONS_SQL)
    assert_same(jobs.filter_day(new_york, sf001), con, FILTER_DAY_SQL)
    assert_same(jobs.filter_run_window(new_york, sf001), con, FILTER_RUN_WINDOW_SQL)
    assert_same(jobs.hourly_active_orders(new_york, sf001), con, HOURLY_ACTIVE_ORDERS_SQL)


def test_tracks_in_another_zone(new_york, sf001):
    from pinglake.operators.tracks import order_distances
    from tests.oracle import spark_rows
    new_york.conf.set("spark.sql.session.timeZone", "UTC")
    want = spark_rows(order_distances(jobs._ping_log(new_york, sf001)))
    new_york.conf.set("spark.sql.session.timeZone", "America/New_York")
    assert spark_rows(order_distances(jobs._ping_log(new_york, sf001))) == want
