"""Row filters and projections over pings. Each predicate is a plain
comparison on a column, so Catalyst pushes it into the Parquet scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.functions.time import day_bounds, ntz_literal, parse_day
from pinglake.schemas import PING_FIELDS

# The pings of the stuck-phone order, in DuckDB's dialect.
FILTER_ORDER_SQL = "SELECT * FROM ping_log WHERE order_id = 9900000043"

# The half-open day 2026-03-15 on timestamp, in DuckDB's dialect.
FILTER_DAY_SQL = """
SELECT * FROM ping_log
WHERE "timestamp" >= TIMESTAMP '2026-03-15 00:00:00' AND "timestamp" < TIMESTAMP '2026-03-16 00:00:00'
"""

# The closed window of run 2026-03-16, in DuckDB's dialect.
FILTER_RUN_WINDOW_SQL = """
SELECT * FROM ping_log
WHERE "timestamp" BETWEEN TIMESTAMP '2026-03-15 00:00:00' AND TIMESTAMP '2026-03-16 00:00:00'
"""

# The six ping fields, in DuckDB's dialect.
PROJECT_PINGS_SQL = 'SELECT order_id, deliverer_id, delivery_state, "timestamp", latitude, longitude FROM ping_log'

# The calendar date of every ping, in DuckDB's dialect.
DERIVE_EVENT_DATE_SQL = 'SELECT ingest_seq, CAST("timestamp" AS DATE) AS event_date FROM ping_log'

# Pings in the raw table's declared types, in DuckDB's dialect.
AS_LAKE_TYPES_SQL = """
SELECT ingest_seq, CAST(order_id AS VARCHAR) AS order_id, CAST(deliverer_id AS VARCHAR) AS deliverer_id,
       delivery_state, "timestamp", CAST(latitude AS FLOAT) AS latitude, CAST(longitude AS FLOAT) AS longitude
FROM ping_log
"""


def filter_order(pings: DataFrame, order_id: int) -> DataFrame:
    """The pings of one order; null order ids never match."""
    return pings.where(F.col("order_id") == F.lit(order_id).cast("bigint"))


def _with_date_pruning(pings: DataFrame, field: str, lo_day: dt.date, hi_day: dt.date,
                       enabled: bool) -> DataFrame:
    """Optionally add an ``event_date`` range when filtering on ``timestamp``.

    On a log that pinglake wrote, ``event_date`` is the date of ``timestamp``
    by construction, so the extra predicate never changes the rows but lets
    Spark skip every other day's partition folder. Other logs carry no such
    guarantee, so the predicate is only added when asked for.
    """
    if enabled and field == "timestamp" and "event_date" in pings.columns:
        return pings.where(F.col("event_date").between(F.lit(lo_day), F.lit(hi_day)))
    return pings


def filter_day(pings: DataFrame, field: str, day: str | dt.date, prune_event_date: bool = False) -> DataFrame:
    """Rows with ``day <= field < day + 1``: a half-open day range.

    ``prune_event_date`` adds partition pruning on logs whose ``event_date``
    is derived from ``timestamp`` (see :func:`_with_date_pruning`).
    """
    lo, hi = day_bounds(day)
    c = F.col(field)
    out = pings.where((c >= ntz_literal(lo)) & (c < ntz_literal(hi)))
    return _with_date_pruning(out, field, lo.date(), lo.date(), prune_event_date)


def filter_run_window(pings: DataFrame, run: str | dt.date, prune_event_date: bool = False) -> DataFrame:
    """Rows from midnight before ``run`` to midnight of ``run``, both included:
    of the run day only the instant 00:00:00 itself qualifies."""
    r = parse_day(run)
    hi = dt.datetime.combine(r, dt.time())
    lo = hi - dt.timedelta(days=1)
    c = F.col("timestamp")
    out = pings.where(c.between(ntz_literal(lo), ntz_literal(hi)))
    return _with_date_pruning(out, "timestamp", lo.date(), r, prune_event_date)


def treatment_window(pings: DataFrame, run: str | dt.date, closed: bool = False,
                     prune_event_date: bool = False) -> DataFrame:
    """The rows a treated run holds: the data day before ``run``, half-open by
    default, or the closed window when ``closed`` is set."""
    r = parse_day(run)
    if closed:
        return filter_run_window(pings, r, prune_event_date)
    return filter_day(pings, "timestamp", r - dt.timedelta(days=1), prune_event_date)


def project_pings(df: DataFrame) -> DataFrame:
    """The six ping fields, nothing else."""
    return df.select(*PING_FIELDS)


def derive_event_date(pings: DataFrame) -> DataFrame:
    """``ingest_seq, event_date``: the calendar date of each ping's timestamp."""
    return pings.select("ingest_seq", F.to_date("timestamp").alias("event_date"))


def as_lake_types(pings: DataFrame) -> DataFrame:
    """Ping rows cast to the raw table's declared types: ids as text,
    coordinates as single precision. Opt-in; pinglake itself keeps doubles."""
    return pings.select(
        "ingest_seq",
        F.col("order_id").cast("string").alias("order_id"),
        F.col("deliverer_id").cast("string").alias("deliverer_id"),
        "delivery_state",
        "timestamp",
        F.col("latitude").cast("float").alias("latitude"),
        F.col("longitude").cast("float").alias("longitude"),
    )
