import datetime as dt
import math

import pytest

from pinglake import jobs
from pinglake.operators.tracks import (
    EARTH_RADIUS_KM,
    MAX_SPEED_KMH,
    POSITION_ERROR_KM,
    ZONE_DWELL_TIMES_SQL,
    courier_daily_distance,
    order_distances,
    track_steps,
    zone_dwell_times,
)
from pinglake.schemas import PING_LOG
from tests.oracle import assert_same, duck


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dlat, dlon = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dlat / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dlon / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


def brute_force(rows):
    """Tracks walked one order at a time in plain Python."""
    tracks = {}
    for r in rows:
        ok = all(v is not None for v in (r.order_id, r.timestamp, r.latitude, r.longitude))
        if ok and abs(r.latitude) <= 90 and abs(r.longitude) <= 180 and (r.latitude or r.longitude):
            tracks.setdefault(r.order_id, []).append(r)
    steps, totals = {}, {}
    for oid, pts in tracks.items():
        pts.sort(key=lambda r: (r.timestamp, r.ingest_seq))
        total = 0.0
        for i, r in enumerate(pts):
            step = None if i == 0 else _haversine((pts[i - 1].latitude, pts[i - 1].longitude),
                                                   (r.latitude, r.longitude))
            if i and step > POSITION_ERROR_KM + MAX_SPEED_KMH * (r.timestamp - pts[i - 1].timestamp).total_seconds() / 3600:
                step = None
            steps[r.ingest_seq] = step
            total += step or 0.0
        totals[oid] = (len(pts), pts[0].timestamp, pts[-1].timestamp, total)
    return steps, totals


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("bucket", ["hour", "minute", "year"])
def test_tracks_equal_walking_each_order(spark, request, tables, bucket):
    pings = jobs._ping_log(spark, request.getfixturevalue(tables))
    want_steps, want_totals = brute_force(pings.collect())
    got_steps = {r.ingest_seq: r.step_km for r in track_steps(pings, bucket).collect()}
    assert got_steps.keys() == want_steps.keys()
    for k, v in want_steps.items():
        assert (v is None and got_steps[k] is None) or abs(got_steps[k] - v) < 1e-6, k
    got = {r.order_id: r for r in order_distances(pings, bucket).collect()}
    assert got.keys() == want_totals.keys()
    for oid, (n, first, last, total) in want_totals.items():
        r = got[oid]
        assert (r.n_points, r.first_ping, r.last_ping) == (n, first, last)
        assert abs(r.distance_km - total) < 1e-6 * max(1.0, total)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_courier_daily_distance_sums_steps(spark, request, tables):
    pings = jobs._ping_log(spark, request.getfixturevalue(tables))
    rows = pings.collect()
    steps, _ = brute_force(rows)
    want = {}
    for r in rows:
        if r.ingest_seq in steps and r.deliverer_id is not None:
            key = (r.deliverer_id, r.timestamp.date())
            n, total = want.get(key, (0, 0.0))
            want[key] = (n + 1, total + (steps[r.ingest_seq] or 0.0))
    got = {(r.deliverer_id, r.day): (r.n_points, r.distance_km) for r in courier_daily_distance(pings).collect()}
    assert got.keys() == want.keys()
    for k, (n, total) in want.items():
        assert got[k][0] == n and abs(got[k][1] - total) < 1e-6 * max(1.0, total)


def _pings(spark, points):
    """Made-up pings of order 1: minute, latitude, longitude."""
    rows = [(i, 1, 7, "on_the_way", dt.datetime(2024, 1, 1, 10) + dt.timedelta(minutes=minute), lat, lon, None, None)
            for i, (minute, lat, lon) in enumerate(points)]
    return spark.createDataFrame(rows, PING_LOG)


def test_bad_positions_add_no_distance(spark):
    good = [(0, 52.0, 4.0), (10, 52.01, 4.0), (20, 52.02, 4.0)]
    bad = [(5, 0.0, 0.0), (6, 91.0, 4.0), (7, float("nan"), 4.0), (15, 4.0, 52.0)]
    clean, dirty = order_distances(_pings(spark, good)).first(), order_distances(_pings(spark, good + bad)).first()
    assert abs(clean.distance_km - 2.224) < 0.01 and clean.n_jumps == 0
    assert dirty.n_jumps == 2 and dirty.n_points == 4 and dirty.distance_km <= clean.distance_km


def test_dwell_times(spark):
    stays = [(0, 52.001, 4.001), (4, 52.002, 4.002), (4, 10.0, 10.0), (10, 52.011, -0.001), (50, 52.001, 4.001)]
    got = {(r.cell_lat, r.cell_lon): r.dwell_seconds for r in zone_dwell_times(_pings(spark, stays)).collect()}
    assert got == {(5200, 400): 600.0, (5201, -1): 0.0}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_dwell_times_match_sql(spark, request, tables):
    d = request.getfixturevalue(tables)
    assert_same(jobs.zone_dwell_times(spark, d), duck(d), ZONE_DWELL_TIMES_SQL)
