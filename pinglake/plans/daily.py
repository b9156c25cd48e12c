"""The whole daily batch and archive maintenance, in one session."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from pinglake.functions.time import parse_day
from pinglake.operators.archive import archived_keys_from_lines, purge_archived
from pinglake.plans.export import TableSpec, export_day, record_purge_cutoff
from pinglake.plans.lake import refresh_lake
from pinglake.sources.lake import DEFAULT_DATABASE, raw_table_path, read_raw_lines
from pinglake.sources.log import append_pings


def daily_batch(spark: SparkSession, log: DataFrame, spec: TableSpec, day: str | dt.date, root: str,
                database: str = DEFAULT_DATABASE, prune_event_date: bool = False) -> str:
    """Export ``day`` of the log to ``run=<day>``, then refresh the lake with
    run ``day + 1``: the raw table over all runs, the treated run holding
    ``day``, and the final summary rebuilt from raw. ``prune_event_date`` lets a log
    partitioned by event date skip other days. Returns the final table."""
    d = parse_day(day)
    export_day(spark, log, spec, d, root, prune_event_date)
    return refresh_lake(spark, root, d + dt.timedelta(days=1), spec.schema_name, spec.table_name,
                        database=database)


def purge_log(spark: SparkSession, log: DataFrame, root: str, spec: TableSpec, before: str | dt.date,
              out_path: str) -> str:
    """Write the log without the rows already archived in raw runs before
    ``before`` to a new folder in ``out_path`` and return that folder, which
    then replaces the log. Each run writes a whole log of its own, so nothing of
    an earlier purge can come back. The cutoff is recorded, so that later exports of
    purged days are refused. Only an ``ingest_seq`` that is a JSON number confirms a row."""
    lines = read_raw_lines(spark, raw_table_path(root, spec.schema_name, spec.table_name))
    archived = archived_keys_from_lines(lines.withColumnRenamed("value", "line"))
    out = f"{out_path.rstrip('/')}/purged-{parse_day(before)}-{uuid.uuid4().hex[:12]}"
    append_pings(purge_archived(log, archived, before), out)
    record_purge_cutoff(spark, root, spec.schema_name, spec.table_name, before)
    return out
