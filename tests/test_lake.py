import datetime as dt
import glob
import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from pinglake import jobs
from pinglake.functions import json as jsonf
from pinglake.operators.archive import RECONCILE_EXPORT_COUNTS_SQL
from pinglake.operators.filters import AS_LAKE_TYPES_SQL, DERIVE_EVENT_DATE_SQL, PROJECT_PINGS_SQL
from pinglake.operators.joins import ENRICH_PINGS_SQL
from pinglake.schemas import PING_LOG_COLUMNS
from pinglake.sources import lake
from tests.oracle import assert_same, duck, plan_text, spark_rows

DAY = dt.date(2026, 3, 15)


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


# Five raw lines made up for the test: a good old-format record, a truncated
# line, a blank line, a mistyped latitude and a record with only its key.
DAMAGED = [
    '{"_id":"0123456789abcdef01234567","order_id":43,"deliverer_id":1,"delivery_state":"start",'
    '"timestamp":"2024-01-01T10:00:00.123","latitude":52.336,"longitude":4.889}',
    '{"order_id":',
    "",
    '{"order_id":86,"latitude":"north"}',
    '{"order_id":129}',
]


# Raw lines made up for the test, with the fields they should give.
ODD_LINES = {
    '[{"order_id":1},{"order_id":2}]': (None,) * 7, "[]": (None,) * 7, "null": (None,) * 7, "   ": (None,) * 7, "{'order_id':1}": (None,) * 7,
    '{"ingest_seq":"77","order_id":43.0,"deliverer_id":1.5,"delivery_state":5,"timestamp":"2024-01-01T10:00:00Z","latitude":"1","longitude":4}':
        (77, 43, None, None, dt.datetime(2024, 1, 1, 10), None, 4.0),
    '{"ingest_seq":78,"order_id":true,"delivery_state":"start","latitude":-1.5e1,"battery":{"x":[1]}}': (78, None, None, "start", None, -15.0, None),
}


def test_every_raw_line_gives_one_row(spark, workdir):
    path = _damaged_lake(workdir, ODD_LINES)
    got = sorted((tuple(r)[1:] for r in lake.read_raw(spark, path).collect()), key=repr)
    assert got == sorted(ODD_LINES.values(), key=repr)
    assert lake.read_raw_tolerant(spark, path, "drop").count() == 2


def _damaged_lake(root, lines=DAMAGED):
    folder = os.path.join(_local(lake.raw_table_path(root, "courier_ops", "ping_log")), "run=2024-01-01")
    os.makedirs(folder)
    with gzip.open(os.path.join(folder, "part.jsonl.gz"), "wt", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return lake.raw_table_path(root, "courier_ops", "ping_log")


def test_raw_damage_null_and_drop(spark, workdir):
    path = _damaged_lake(workdir)
    kept = lake.read_raw_tolerant(spark, path, "null").collect()
    assert len(kept) == 4
    assert sorted((r.order_id is None, r.order_id) for r in kept)[0][1] == 43
    dropped = {r.order_id: r for r in lake.read_raw_tolerant(spark, path, "drop").collect()}
    assert set(dropped) == {43, 86, 129}
    assert dropped[86].latitude is None and dropped[43].timestamp == dt.datetime(2024, 1, 1, 10, 0, 0, 123000)
    assert all(r.run == dt.date(2024, 1, 1) for r in kept)


def test_register_recover_add(spark, workdir):
    _damaged_lake(workdir)
    name = lake.register_raw_table(spark, workdir, "courier_ops", "ping_log", "lake_reg_test")
    assert lake.raw_table(spark, name).count() == 0
    assert [f.name for f in lake.raw_table(spark, name).schema.fields] == [
        "run", "ingest_seq", "order_id", "deliverer_id", "delivery_state", "timestamp", "latitude", "longitude"]
    lake.add_partition(spark, name, "2024-01-01")
    lake.add_partition(spark, name, "2024-01-01")
    assert lake.raw_table(spark, name).count() == 4
    name = lake.register_raw_table(spark, workdir, "courier_ops", "ping_log", "lake_reg_test")
    assert lake.raw_table(spark, name).count() == 0
    lake.recover_partitions(spark, name)
    assert lake.raw_table(spark, name).count() == 4
    assert spark.sql("SELECT order_id FROM raw_ping_log WHERE order_id = 86").count() == 1


def test_lake_round_trip_loses_nothing(spark, odd):
    back = jobs.lake_round_trip(spark, odd)
    log = jobs._ping_log(spark, odd).where(F.col("timestamp").isNotNull())
    want = log.select(F.to_date("timestamp").alias("run"), *PING_LOG_COLUMNS)
    assert spark_rows(back) == spark_rows(jsonf.json_ready(want))


def test_snapshot_and_scan(spark, sf001):
    couriers = jobs.tables.read_table(spark, sf001, "couriers")
    assert spark_rows(jobs.export_snapshot(spark, sf001).drop("run")) == spark_rows(couriers)
    assert spark_rows(jobs.scan_table(spark, sf001)) == spark_rows(couriers)


def test_backfill_counts_each_day(spark, sf0001):
    got = {r.run: r.n_records for r in jobs.backfill_exports(spark, sf0001).collect()}
    log = jobs._ping_log(spark, sf0001)
    counts = {r.d: r.n for r in log.groupBy(F.to_date("timestamp").alias("d")).agg(F.count("*").alias("n"))
              .collect()}
    assert len(got) == 28 and all(got[d] == counts.get(d, 0) for d in got)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_log_queries_match_sql(spark, request, tables):
    d = request.getfixturevalue(tables)
    con = duck(d)
    assert_same(jobs.reconcile_export_counts(spark, d), con, RECONCILE_EXPORT_COUNTS_SQL)
    assert_same(jobs.enrich_pings(spark, d), con, ENRICH_PINGS_SQL)
    assert_same(jobs.as_lake_types(spark, d), con, AS_LAKE_TYPES_SQL)
    assert_same(jobs.derive_event_date(spark, d), con, DERIVE_EVENT_DATE_SQL)
    assert_same(jobs.project_pings(spark, d), con, PROJECT_PINGS_SQL)


def test_export_records_and_wire_messages(spark, odd):
    log = {r.ingest_seq: r for r in jobs._ping_log(spark, odd).collect()}
    for r in jobs.to_export_json(spark, odd).collect():
        rec = json.loads(r.record)
        src = log[r.ingest_seq]
        assert "NaN" not in json.dumps({k: rec[k] for k in ("latitude", "longitude")})
        assert set(rec) == set(PING_LOG_COLUMNS) and rec["payload"] == src.payload
        assert rec["timestamp"] == (src.timestamp.strftime("%Y-%m-%dT%H:%M:%S.%f") if src.timestamp else None)
    for r in jobs.replay_log_to_topic(spark, odd).collect():
        msg = json.loads(r.value)
        src = log[r.ingest_seq]
        assert list(msg) == ["order_id", "deliverer_id", "delivery_state", "timestamp", "latitude", "longitude"]
        assert msg["order_id"] == src.order_id and r.key == (str(src.order_id) if src.order_id is not None else None)


def test_enrich_broadcasts_small_dimension(spark, sf001):
    from pinglake.operators.joins import enrich_pings
    df = enrich_pings(jobs._ping_log(spark, sf001), jobs.tables.read_table(spark, sf001, "couriers"))
    assert "BroadcastHashJoin" in plan_text(df)
    big = enrich_pings(jobs._ping_log(spark, sf001), jobs.tables.read_table(spark, sf001, "couriers"),
                       max_broadcast_rows=10)
    assert big.count() == jobs._ping_log(spark, sf001).count()
