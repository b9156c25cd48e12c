import datetime as dt

import pytest
from pyspark.sql import functions as F

from pinglake import jobs
from pinglake.operators import filters, parts
from pinglake.operators.parts import (
    ASSIGN_PARTS_SQL,
    COUNT_ALL_SQL,
    COUNT_DAY_SQL,
    COUNT_PARTS_SQL,
    EXPORT_MANIFEST_SQL,
    EXPORT_PAGE_SQL,
)
from pinglake.operators.filters import FILTER_DAY_SQL, FILTER_RUN_WINDOW_SQL
from tests.fixtures import edge_log
from tests.oracle import plan_text, assert_same, duck

D = dt.date


def _seqs(df):
    return sorted(r.ingest_seq for r in df.collect())


def test_day_range_is_half_open_and_run_window_closed(spark):
    log = edge_log(spark)
    assert _seqs(filters.filter_day(log, "timestamp", "2024-01-01")) == [1, 2, 3, 5]
    assert _seqs(filters.filter_run_window(log, "2024-01-02")) == [1, 2, 3, 4, 5]


def test_counts_and_parts_edge(spark):
    log = edge_log(spark)
    assert parts.count_day(log, "timestamp", "2024-01-01").first().n_rows == 4
    assert parts.count_all(log).first().n_rows == 10
    got = {r.day: (r.n_rows, r.n_parts) for r in parts.count_parts(log, size=3).collect()}
    assert got[D(2024, 1, 1)] == (4, 2)


def test_pages_newest_first_and_cover_once(spark):
    log = edge_log(spark)
    p0 = [r.ingest_seq for r in parts.export_page(log, "timestamp", "2024-01-01", 0, 3).collect()]
    p1 = [r.ingest_seq for r in parts.export_page(log, "timestamp", "2024-01-01", 1, 3).collect()]
    assert p0 == [5, 3, 2] and p1 == [1]
    assigned = {r.ingest_seq: r.part for r in parts.assign_parts(log, size=3).collect()
                if r.day == D(2024, 1, 1)}
    assert assigned == {5: 0, 3: 0, 2: 0, 1: 1}
    with pytest.raises(ValueError):
        parts.export_page(log, "timestamp", "2024-01-01", -1, 3)


@pytest.mark.parametrize("rows_per_bucket", [2, 7, 1000])
def test_pages_are_the_same_however_small_the_buckets(spark, rows_per_bucket):
    """One number lies far off, as after a restart of the log."""
    log = edge_log(spark).where("timestamp < '2024-01-02'").withColumn(
        "ingest_seq", F.when(F.col("ingest_seq") == 5, 2**63 - 1).otherwise(F.col("ingest_seq")))
    pages = [[r.ingest_seq for r in parts.export_page(log, "timestamp", "2024-01-01", p, 3, rows_per_bucket).collect()] for p in range(3)]
    assert pages == [[2**63 - 1, 3, 2], [1], []]


@pytest.mark.parametrize("rows_per_bucket", [7, 50, 10_000_000])
def test_assign_parts_bucketed_equals_whole_day_ranking(spark, odd, rows_per_bucket):
    """Numbering by arrival buckets gives exactly the whole-day ranking,
    however small the buckets."""
    log = jobs._ping_log(spark, odd)
    got = parts.assign_parts(log, size=37, rows_per_bucket=rows_per_bucket)
    sql = ASSIGN_PARTS_SQL.replace("// 10000", "// 37")
    assert_same(got, duck(odd), sql)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_paging_queries_match_sql(spark, request, tables):
    d = request.getfixturevalue(tables)
    con = duck(d)
    assert_same(jobs.count_day(spark, d), con, COUNT_DAY_SQL)
    assert_same(jobs.count_all(spark, d), con, COUNT_ALL_SQL)
    assert_same(jobs.count_parts(spark, d), con, COUNT_PARTS_SQL)
    assert_same(jobs.export_page(spark, d), con, EXPORT_PAGE_SQL)
    assert_same(jobs.export_manifest(spark, d), con, EXPORT_MANIFEST_SQL)
    assert_same(jobs.filter_day(spark, d), con, FILTER_DAY_SQL)
    assert_same(jobs.filter_run_window(spark, d), con, FILTER_RUN_WINDOW_SQL)


def test_manifest_small_parts_cover_day(spark, sf001):
    log = jobs._ping_log(spark, sf001)
    counts = {r.day: r.n_rows for r in parts.count_parts(log).collect()}
    manifest = parts.export_manifest(log, "courier_ops", "ping_log", size=25).collect()
    per_day = {}
    for r in manifest:
        per_day.setdefault(r.day, []).append((r.part, r.n_rows))
        assert r.file_name == f"courier_ops-ping_log-{r.day.isoformat()}-part_{r.part:06d}.jsonl.gz"
        assert r.path == f"raw/internal/courier_ops/ping_log/run={r.day.isoformat()}/{r.file_name}"
    for day, ps in per_day.items():
        ps.sort()
        assert [p for p, _ in ps] == list(range(len(ps)))
        assert sum(n for _, n in ps) == counts[day]
        assert all(n == 25 for _, n in ps[:-1])


def test_pushdown_of_day_filter(spark, sf001):
    plan = plan_text(jobs.filter_day(spark, sf001))
    assert "GreaterThanOrEqual(timestamp,2026-03-15T00:00)" in plan and "LessThan(timestamp,2026-03-16T00:00)" in plan


def test_day_bounds(spark, sf001):
    from pinglake.functions.time import day_bounds
    rows = jobs.day_bounds(spark, sf001).collect()
    assert rows
    for r in rows:
        lo, hi = day_bounds(r.day)
        assert (r.lo, r.hi) == (lo, hi)
    with pytest.raises(ValueError):
        day_bounds("2024-02-30")


def test_run_bounds():
    from pinglake.functions.time import run_bounds
    assert run_bounds("2026-03-16") == (D(2026, 3, 16), D(2026, 3, 15))
    today = dt.date.today()
    assert run_bounds() == (today, today - dt.timedelta(days=1))
