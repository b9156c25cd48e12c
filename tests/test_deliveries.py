import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pinglake import jobs
from pinglake.operators import deliveries
from pinglake.operators.deliveries import (
    COURIER_DAILY_ACTIVITY_SQL,
    DELIVERY_DURATIONS_SQL,
    HOURLY_ACTIVE_ORDERS_SQL,
    LATE_PINGS_SQL,
    STALE_ORDERS_SQL,
    ZONE_HEATMAP_SQL,
)
from pinglake.operators.last_location import LOOKUP_HOT_ORDERS_SQL
from tests.fixtures import edge_log
from tests.oracle import assert_same, duck, duck_rows, spark_rows


def test_edge_durations_and_late_pings(spark):
    got = {r.order_id: r for r in deliveries.delivery_durations(edge_log(spark)).collect()}
    assert set(got) == {43}
    assert got[43].duration_seconds == 24 * 3600 and got[43].n_pings == 4
    late = {r.day: (r.n_late_pings, r.n_orders) for r in deliveries.late_pings(edge_log(spark)).collect()}
    assert late == {dt.date(2024, 1, 1): (1, 1)}
    stale = deliveries.stale_orders(edge_log(spark), dt.datetime(2024, 1, 2, 12), dt.timedelta(hours=2)).collect()
    assert {r.order_id: r.silent_seconds for r in stale} == {86: 12 * 3600 - 0.001, 129: 3 * 3600}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_reports_match_sql(spark, request, tables):
    d = request.getfixturevalue(tables)
    con = duck(d)
    assert_same(jobs.delivery_durations(spark, d), con, DELIVERY_DURATIONS_SQL)
    assert_same(jobs.late_pings(spark, d), con, LATE_PINGS_SQL)
    assert_same(jobs.courier_daily_activity(spark, d), con, COURIER_DAILY_ACTIVITY_SQL)
    assert_same(jobs.lookup_hot_orders(spark, d), con, LOOKUP_HOT_ORDERS_SQL)
    assert_same(jobs.stale_orders(spark, d), con, STALE_ORDERS_SQL)
    assert_same(jobs.hourly_active_orders(spark, d), con, HOURLY_ACTIVE_ORDERS_SQL)
    assert_same(jobs.zone_heatmap(spark, d), con, ZONE_HEATMAP_SQL)


def _rank_percentile(values, p):
    """The smallest value with at least a share p of the values at or below it."""
    ordered = sorted(values)
    return ordered[max(0, math.ceil(p * len(ordered)) - 1)]


def test_daily_times(spark, sf001):
    per_day = {}
    for r in duck_rows(duck(sf001), DELIVERY_DURATIONS_SQL):
        per_day.setdefault(r[1], []).append(r[4])
    got = {r.day: r for r in jobs.daily_delivery_times(spark, sf001).collect()}
    assert got.keys() == per_day.keys()
    for day, values in per_day.items():
        r = got[day]
        assert r.n_deliveries == len(values) and abs(r.mean_seconds - sum(values) / len(values)) < 1e-3
        assert abs(r.min_seconds - min(values)) < 1e-3 and abs(r.max_seconds - max(values)) < 1e-3
        assert abs(r.p50_seconds - _rank_percentile(values, 0.5)) < 1e-3
        assert abs(r.p90_seconds - _rank_percentile(values, 0.9)) < 1e-3


def test_late_pings_join_without_broadcast(spark, odd):
    small = deliveries.late_pings(jobs._ping_log(spark, odd))
    big = deliveries.late_pings(jobs._ping_log(spark, odd), max_broadcast_rows=0)
    assert spark_rows(small) == spark_rows(big)
    assert big.where(F.col("n_late_pings") > 0).count() == big.count()


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_courier_gaps_equal_walking_each_courier(spark, request, tables):
    pings = jobs._ping_log(spark, request.getfixturevalue(tables))
    by_courier = {}
    for r in pings.collect():
        if r.deliverer_id is not None and r.timestamp is not None:
            by_courier.setdefault(r.deliverer_id, []).append((r.timestamp, r.ingest_seq))
    want = set()
    for cid, pts in by_courier.items():
        pts.sort()
        for (a, _), (b, _) in zip(pts, pts[1:]):
            if (b - a).total_seconds() > 1800:
                want.add((cid, a.date(), a, b, round((b - a).total_seconds(), 6)))
    got = {(r.deliverer_id, r.day, r.gap_start, r.gap_end, round(r.gap_seconds, 6))
           for r in deliveries.courier_shift_gaps(pings, dt.timedelta(minutes=30), "hour").collect()}
    assert want and got == want


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_state_transitions_equal_walking_each_order(spark, request, tables):
    pings = jobs._ping_log(spark, request.getfixturevalue(tables))
    by_order = {}
    for r in pings.collect():
        if r.order_id is not None and r.timestamp is not None:
            by_order.setdefault(r.order_id, []).append((r.timestamp, r.ingest_seq, r.delivery_state))
    want = set()
    for oid, pts in by_order.items():
        pts.sort(key=lambda p: (p[0], p[1]))
        last_state, last_change = None, None
        for i, (ts, seq, state) in enumerate(pts):
            if i == 0 or state != last_state:
                secs = None if last_change is None else round((ts - last_change).total_seconds(), 6)
                want.add((oid, seq, ts, None if i == 0 else last_state, state, secs))
                last_change = ts
            last_state = state
    got = {(r.order_id, r.ingest_seq, r.timestamp, r.from_state, r.to_state,
            None if r.seconds_in_from is None else round(r.seconds_in_from, 6))
           for r in deliveries.order_state_transitions(pings).collect()}
    assert want and got == want


def test_an_untimed_arrival_ends_an_order(spark):
    from pinglake.schemas import PING_LOG
    rows = [(1, 1, 7, "start", dt.datetime(2024, 1, 1), 1.0, 1.0, None, None), (2, 1, 7, "arrived", None, 1.0, 1.0, None, None),
            (3, 2, 7, "start", dt.datetime(2024, 1, 1), 1.0, 1.0, None, None), (4, 3, 7, "start", None, 1.0, 1.0, None, None)]
    stale = deliveries.stale_orders(spark.createDataFrame(rows, PING_LOG), dt.datetime(2024, 1, 2), dt.timedelta(hours=2))
    assert [(r.order_id, r.n_pings) for r in stale.collect()] == [(2, 1)]
