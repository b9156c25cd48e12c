"""Resampled tracks, nearest couriers and waiting places. All pings built here are made up."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from pinglake import jobs
from pinglake.operators.nearest import NEAREST_COURIERS_SQL, nearest_couriers
from pinglake.operators.tracks import RESAMPLE_TRACKS_SQL, resample_tracks
from pinglake.operators.waiting import waiting_places
from pinglake.schemas import PING_LOG
from tests.oracle import assert_same, duck

NOON = dt.datetime(2024, 1, 1, 12)


def _log(spark, rows):
    """order, courier, state, seconds after noon, latitude, longitude."""
    return spark.createDataFrame([(i, o, c, state, NOON + dt.timedelta(seconds=s), lat, lon, None, None)
                                  for i, (o, c, state, s, lat, lon) in enumerate(rows)], PING_LOG)


def _metres(lat1, lon1, lat2, lon2):
    lat1, lon1, lat2, lon2 = (np.radians(v) for v in (lat1, lon1, lat2, lon2))
    a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371000 * np.arcsin(np.sqrt(np.minimum(a, 1)))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [(jobs.resample_tracks, RESAMPLE_TRACKS_SQL), (jobs.nearest_couriers, NEAREST_COURIERS_SQL)])
def test_matches_sql(spark, request, tables, job, sql):
    d = request.getfixturevalue(tables)
    assert_same(job(spark, d), duck(d), sql)


def test_resampled_marks(spark):
    pings = _log(spark, [(1, 7, "start", 5, 10.0, 20.0), (1, 7, "on_the_way", 25, 12.0, 20.0), (1, 7, "on_the_way", 25, 50.0, 50.0),
                         (1, 7, "on_the_way", 30.5, 12.0, 31.0), (1, 7, "arrived", 1831, 13.0, 31.0), (2, 7, "start", 40, 1.0, 1.0)])
    got = {(r.order_id, (r.timestamp - NOON).total_seconds()): (round(r.latitude, 6), round(r.longitude, 6))
           for r in resample_tracks(pings).collect()}
    assert got == {(1, 10): (10.5, 20.0), (1, 20): (11.5, 20.0), (1, 30): (12.0, 30.0), (2, 40): (1.0, 1.0)}


def test_nearest_couriers_at_every_distance(spark):
    """Crowded and empty regions, both sides of the 180th meridian and a pole."""
    rng = random.Random(5)
    rows = []
    for lat, lon, spread, n in [(52.0, 5.0, 0.02, 60), (0.0, 180.0, 0.02, 30), (89.99, 0.0, 0.005, 12), (-40.0, -60.0, 5.0, 12)]:
        for _ in range(n):
            courier, x = len(rows) // 3, lon + rng.uniform(-spread, spread) * (100 if lat > 80 else 1)
            for second in sorted(rng.sample(range(3600), 3)):
                state = rng.choice(["start", "on_the_way"])
                rows.append((1000 + len(rows), courier, state, second, lat + rng.uniform(-spread, spread), (x + 180) % 360 - 180))
    want = {}
    for i, (order, own, state, at, lat, lon) in enumerate(rows):
        if state == "start":
            last = {}
            for r in rows:
                if r[1] != own and at - 900 <= r[3] <= at and (r[1] not in last or r[3] > last[r[1]][3]):
                    last[r[1]] = r
            near = sorted((float(_metres(lat, lon, r[4], r[5])), c) for c, r in last.items())[:3]
            want |= {(order, k + 1): (c, round(d, 3)) for k, (d, c) in enumerate(near)}
    got = {(r.order_id, r.rank): (r.deliverer_id, round(r.distance_m, 3)) for r in nearest_couriers(_log(spark, rows)).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and math.isclose(got[k][1], want[k][1], abs_tol=0.01) for k in want)


def _clusters(pings):
    """Waiting places found by comparing all points with each other."""
    orders = {}
    for r in sorted(pings, key=lambda r: r.ingest_seq):
        ok = None not in (r.order_id, r.timestamp, r.latitude, r.longitude) and abs(r.latitude) <= 90 and abs(r.longitude) <= 180
        if ok and (r.latitude or r.longitude):
            orders.setdefault(r.order_id, {}).setdefault(r.timestamp, r)
    still = []
    for track in orders.values():
        points = [track[t] for t in sorted(track)]
        still += [p for p, q in zip(points, points[1:]) if _metres(p.latitude, p.longitude, q.latitude, q.longitude) <= 20]
    lat, lon = (np.array([getattr(p, c) for p in still]) for c in ("latitude", "longitude"))
    near = _metres(lat[:, None], lon[:, None], lat, lon) <= 50
    dense, places = near.sum(axis=1) >= 10, []
    todo = set(np.flatnonzero(dense))
    while todo:
        place, edge = set(), {min(todo)}
        while edge:
            place |= edge
            edge = {j for i in edge for j in np.flatnonzero(near[i] & dense)} - place
        todo -= place
        members = [still[i] for i in place]
        places.append((min(p.ingest_seq for p in members), len(place), len({p.order_id for p in members}),
                       round(float(np.mean([p.latitude for p in members])), 6), round(float(np.mean([p.longitude for p in members])), 6)))
    return sorted(places)


def _found(pings):
    return sorted((r.place_id, r.n_points, r.n_orders, round(r.latitude, 6), round(r.longitude, 6)) for r in waiting_places(pings).collect())


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_waiting_places_of_the_log(spark, request, tables):
    pings = jobs._ping_log(spark, request.getfixturevalue(tables))
    assert _found(pings) == _clusters(pings.collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_waiting_places_of_any_shape(spark, seed):
    """Groups of waiting couriers at random distances: apart, touching, in chains, and lone ones."""
    rng, rows = random.Random(seed), []
    for order in range(110):
        lat, lon = 60 + rng.uniform(0, 0.006), 10 + rng.uniform(0, 0.012)
        rows += [(order, order, "on_the_way", 10 * k, lat + rng.gauss(0, 3e-5), lon + rng.gauss(0, 6e-5))
                 for k in range(rng.choice([3, 6, 14, 25]))]
    pings = _log(spark, rows)
    want = _clusters(pings.collect())
    assert len(want) > 5 and _found(pings) == want


def test_no_pings_give_no_places(spark):
    empty = spark.createDataFrame([], PING_LOG)
    assert not resample_tracks(empty).collect() and not nearest_couriers(empty).collect() and not waiting_places(empty).collect()
