"""The complete history, late archiving, the star schema, ping quality, lookup
freshness and arrival predictions."""

from __future__ import annotations

import datetime as dt
import json
import math
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pinglake import jobs
from pinglake.functions.json import EXPORT_JSON_OPTIONS
from pinglake.operators.arrivals import predict_arrival_times
from pinglake.operators.freshness import LOOKUP_FRESHNESS_SQL, lookup_freshness
from pinglake.operators.quality import PING_QUALITY_SQL
from pinglake.plans.star import COURIER_DIMENSION, DATE_DIMENSION, DELIVERY_STAR_SQL, FACTS, build_delivery_star
from pinglake.schemas import LOOKUP_REQUESTS, PING_FIELDS, PING_LOG
from pinglake.sources.lake import raw_table_path, read_raw
from pinglake.sources.tables import read_table
from tests.fixtures import edge_log
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("job, sql", [(jobs.lookup_freshness, LOOKUP_FRESHNESS_SQL), (jobs.ping_quality_report, PING_QUALITY_SQL),
                                      (jobs.build_delivery_star, DELIVERY_STAR_SQL)])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_jobs_match_sql(spark, request, job, sql, tables):
    folder = request.getfixturevalue(tables)
    assert_same(job(spark, folder), duck(folder), sql)


def test_freshness_equals_a_plain_walk(spark):
    """Made-up pings around bucket borders, with ties, gaps of days and requests at a ping's very time."""
    start = dt.datetime(2026, 3, 1, 9, 59)
    pings = [(i, i % 3, 1, "start", start + dt.timedelta(minutes=[0, 1, 1, 61, 3000][i % 5]), float(i), 1.0, "{}", None) for i in range(30)]
    lookups = [(i, start + dt.timedelta(minutes=i * 97 % 4000 - 10), str(i % 4)) for i in range(120)] + [(500, start, "x"), (501, start + dt.timedelta(minutes=1), "+01")]
    found = {r.request_id: (r.ingest_seq, r.age_seconds) for r in lookup_freshness(
        spark.createDataFrame(lookups, LOOKUP_REQUESTS), spark.createDataFrame(pings, PING_LOG)).collect()}
    for request_id, at, key in lookups:
        order = int(key) if key != "x" else None
        known = max(((p[4], p[0]) for p in pings if p[1] == order and p[4] <= at), default=None)
        assert found[request_id] == ((known[1], (at - known[0]).total_seconds()) if known else (None, None))
    assert len(found) == len(lookups)


def test_predictions_beat_the_median_and_ignore_the_future(spark, sf001):
    cutoff = dt.datetime(2026, 3, 22)
    log = read_table(spark, sf001, "ping_log")
    rows = log.where("order_id is not null and timestamp is not null").select(*PING_FIELDS, "ingest_seq").collect()
    arrived = {}
    for r in sorted(rows, key=lambda r: r.ingest_seq):
        if r.delivery_state == "arrived":
            arrived.setdefault(r.order_id, r.timestamp)
    moving = [r for r in rows if r.delivery_state in ("start", "on_the_way")]
    left = lambda r: (arrived[r.order_id] - r.timestamp).total_seconds() if r.order_id in arrived else -1
    median = statistics.median(left(r) for r in moving if 0 <= left(r) <= 7200 and arrived[r.order_id] < cutoff)
    predicted = {r.ingest_seq: r for r in predict_arrival_times(log, cutoff).collect()}
    later = {r.ingest_seq: r for r in moving if r.timestamp >= cutoff}
    assert set(predicted) == set(later) and all(p.predicted_arrival >= p.timestamp for p in predicted.values())
    counted = [r for r in later.values() if 0 <= left(r) <= 7200]
    error = sum(abs((predicted[r.ingest_seq].predicted_arrival - arrived[r.order_id]).total_seconds()) for r in counted)
    assert error < 0.95 * sum(abs(left(r) - median) for r in counted)

    noon = dt.datetime(2026, 3, 25, 12)
    changed = log.where(F.col("timestamp") < F.lit(noon.isoformat()).cast("timestamp_ntz")).unionByName(
        log.where("timestamp >= '2026-03-25 12:00:00'").withColumns({"delivery_state": F.lit("arrived"), "latitude": F.lit(0.0)}))
    again = {r.ingest_seq: r for r in predict_arrival_times(changed, cutoff).collect()}
    assert again == {i: r for i, r in predicted.items() if r.timestamp < noon}
    assert predict_arrival_times(log.where("false"), cutoff).count() == 0


def test_star_rerun_replaces_all_tables_and_keys_match(spark, workdir):
    log = edge_log(spark)
    couriers = spark.createDataFrame([(1, "A", " Bike", "Lisford\r\n", None, True), (9, None, None, None, None, False)],
                                     "deliverer_id long, display_name string, vehicle string, home_city string, hired_on date, is_active boolean")
    for pings in (log, log.where("order_id is null or order_id <> 43")):
        names = build_delivery_star(spark, pings, couriers, workdir, "star_test")
        assert names == tuple(f"star_test.{name}" for name in (FACTS, COURIER_DIMENSION, DATE_DIMENSION))
        facts, people, dates = (spark.table(name) for name in names)
        assert facts.count() == pings.where("order_id is not null").select("order_id").distinct().count()
        assert facts.where("deliverer_id is not null").join(people, "deliverer_id", "left_anti").count() == 0
        assert {r.date_deliver for r in dates.collect()} == {r.date_deliver for r in facts.collect()} - {None}
    assert {(r.deliverer_id, r.vehicle, r.home_city) for r in people.collect()} == {(1, "bike", "lisford"), (9, None, None), (2, None, None), (3, None, None)}


def plain_history(log, lines):
    """The history by plain dictionaries."""
    def whole(value):
        try:
            number = float(value) if not isinstance(value, bool) and isinstance(value, (int, float, str)) else math.nan
            return int(value) if isinstance(value, int) else int(number) if number == int(number) else None
        except (ValueError, OverflowError):
            return None

    def moment(value):
        try:
            return dt.datetime.fromisoformat(value.removesuffix("Z")) if isinstance(value, str) else None
        except ValueError:
            return None

    number = lambda value: float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None
    best, rejected = {}, set()
    for line in lines:
        try:
            record = json.loads(line.line)
        except ValueError:
            record = None
        key = whole(record.get("ingest_seq")) if isinstance(record, dict) and not isinstance(record.get("ingest_seq"), str) else None
        if key is None:
            rejected |= {(line.file_name, line.line_no)} if line.line else set()
            continue
        state = record.get("delivery_state")
        ping = (whole(record.get("order_id")), whole(record.get("deliverer_id")), state if isinstance(state, str) else None,
                moment(record.get("timestamp")), number(record.get("latitude")), number(record.get("longitude")))
        rank = (-ping.count(None), line.run, line.file_name, line.line_no)
        if key not in best or rank > best[key][0]:
            best[key] = rank, (*ping, "lake")
    history = {key: ping for key, (_, ping) in best.items()}
    return history | {r.ingest_seq: (*(r[f] for f in PING_FIELDS), "log") for r in log}, rejected


def comparable(ping):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in ping)
