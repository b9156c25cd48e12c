"""Streams equal their batch counterparts however the input is split into
micro-batches, including across a stop and restart from the checkpoint."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pinglake import jobs
from pinglake.operators import last_location, sessions, validate
from pinglake.schemas import LOCATION_REQUESTS, PING_LOG
from pinglake.sources import log
from pinglake.streaming import queries as streams
from tests.oracle import assert_same, duck, spark_rows

MAX_FILES = {"maxFilesPerTrigger": 1}


def _land_in_two_halves(df, src):
    """Land ``df`` as many small files in two steps: returns a function that
    lands the second half."""
    first = df.where(F.col(df.columns[0]) % 2 == 0)
    second = df.where(F.col(df.columns[0]) % 2 == 1)
    first.repartition(4).write.mode("append").parquet(src)
    return lambda: second.repartition(3).write.mode("append").parquet(src)


def _stream(spark, schema, src):
    return spark.readStream.schema(schema).options(**MAX_FILES).parquet(src)


def test_last_location_stream_equals_batch_across_restart(spark, sf001, workdir):
    pings = jobs._ping_log(spark, sf001)
    land_rest = _land_in_two_halves(pings, f"{workdir}/src")
    streams.stream_last_location(_stream(spark, PING_LOG, f"{workdir}/src"), f"{workdir}/out",
                                 f"{workdir}/ck").awaitTermination()
    land_rest()
    streams.stream_last_location(_stream(spark, PING_LOG, f"{workdir}/src"), f"{workdir}/out",
                                 f"{workdir}/ck").awaitTermination()
    got = streams.current_last_locations(spark, f"{workdir}/out")
    want = last_location.latest_by_arrival(pings, columns=last_location.LOCATION_COLUMNS)
    assert spark_rows(got) == spark_rows(want.select(*got.columns))


def test_request_stream_equals_batch(spark, sf001, workdir):
    reqs = jobs._requests(spark, sf001)
    land_rest = _land_in_two_halves(reqs, f"{workdir}/src")

    def run():
        for q in streams.stream_ingest_requests(_stream(spark, LOCATION_REQUESTS, f"{workdir}/src"),
                                                f"{workdir}/verdicts", f"{workdir}/messages", f"{workdir}/ck"):
            q.awaitTermination()

    run()
    land_rest()
    run()
    verdicts = validate.validate_requests(reqs)
    assert spark_rows(spark.read.parquet(f"{workdir}/verdicts")) == spark_rows(verdicts)
    assert spark_rows(spark.read.parquet(f"{workdir}/messages")) == spark_rows(streams.accepted_messages(verdicts))


def test_lookup_stream_equals_batch(spark, sf001):
    assert spark_rows(jobs.stream_lookup_last_locations(spark, sf001)) == spark_rows(
        jobs.lookup_last_locations(spark, sf001))


def test_read_messages_keeps_every_row(spark, sf0001):
    assert spark_rows(jobs.read_messages(spark, sf0001)) == spark_rows(jobs._messages(spark, sf0001))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_courier_sessions_match_sql(spark, request, tables):
    d = request.getfixturevalue(tables)
    assert_same(jobs.stream_courier_sessions(spark, d), duck(d), sessions.COURIER_SESSIONS_SQL)


def test_a_late_ping_joins_two_sessions(spark, workdir):
    """Made-up pings: breaks of exactly 30 minutes and just over, then one ping between."""
    at = lambda minute, second=0: dt.datetime(2024, 1, 1, 9, minute % 60, second) + dt.timedelta(hours=minute // 60)
    def land(rows):
        spark.createDataFrame([(i, order, 7, "on_the_way", t, None, None, None, None) for i, order, t in rows], PING_LOG
                              ).write.mode("append").parquet(f"{workdir}/src")
        streams.stream_courier_sessions(_stream(spark, PING_LOG, f"{workdir}/src"), f"{workdir}/out", f"{workdir}/ck").awaitTermination()
        rows = streams.current_courier_sessions(spark, f"{workdir}/out").orderBy("session_start").collect()
        return [(r.session_start, r.session_end, r.n_pings, r.n_orders) for r in rows]
    assert land([(1, 1, at(0)), (2, None, at(30)), (3, 2, at(60, 1))]) == [(at(0), at(30), 2, 1), (at(60, 1), at(60, 1), 1, 1)]
    assert land([(4, 2, at(45))]) == [(at(0), at(60, 1), 4, 2)]


def test_a_stream_reads_tables_of_one_file_and_of_many(spark, sf0001, workdir):
    messages_table = jobs._messages(spark, sf0001)
    messages_table.repartition(3).write.parquet(f"{workdir}/tables/location_messages.parquet")
    for job in (jobs.read_messages, jobs.stream_ingest_messages):
        assert spark_rows(job(spark, f"{workdir}/tables")) == spark_rows(job(spark, sf0001)) != []


def test_batches_and_streams_share_a_log(spark, sf0001, workdir):
    pings = jobs._ping_log(spark, sf0001)
    log.append_pings(pings, f"{workdir}/log")
    pings.write.parquet(f"{workdir}/src")
    log.append_pings(_stream(spark, PING_LOG, f"{workdir}/src"), f"{workdir}/log", f"{workdir}/ck").awaitTermination()
    log.append_pings(pings, f"{workdir}/log")
    assert log.read_log(spark, f"{workdir}/log").count() == 3 * pings.count()
