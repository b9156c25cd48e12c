"""Counts over ranges of days against exact sets."""

import datetime as dt

import pytest

from pinglake import jobs
from pinglake.operators.activity import active_counts_by_range, write_daily_sketches
from pinglake.sources.tables import read_table


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_estimates_are_close_to_exact_counts(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = [r for r in read_table(spark, folder, "ping_log").select("timestamp", "deliverer_id", "order_id").collect() if r.timestamp]
    days = {r.timestamp.date() for r in rows}
    found = {(r.last_day, r.n_days): (r.couriers, r.orders) for r in jobs.active_counts_by_range(spark, folder).collect()}
    assert set(found) == {(day, n) for day in days for n in (1, 7, 28)}
    for (day, n), estimates in found.items():
        held = [r for r in rows if day - dt.timedelta(days=n) < r.timestamp.date() <= day]
        exact = [len({r[i] for r in held} - {None}) for i in (1, 2)]
        assert all(abs(a - b) <= 0.05 * b for a, b in zip(estimates, exact))


def test_rewriting_a_day_replaces_only_that_day(spark, workdir):
    pings = lambda *rows: spark.createDataFrame([(dt.datetime(2026, 3, day), courier, None) for day, courier in rows],
                                                "timestamp timestamp_ntz, deliverer_id long, order_id long")
    write_daily_sketches(pings((1, 5), (1, 6), (2, 7)), workdir)
    write_daily_sketches(pings((1, 5)), workdir)
    found = {(r.last_day.day, r.n_days): (r.couriers, r.orders) for r in active_counts_by_range(spark.read.parquet(workdir), [1, 2]).collect()}
    assert found == {(1, 1): (1, 0), (1, 2): (1, 0), (2, 1): (1, 0), (2, 2): (2, 0)}
