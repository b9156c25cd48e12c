"""Counting and paging a day's rows for export.

An export day is cut into parts of a fixed number of rows, newest arrival
first. Part numbers come from counts wherever possible; numbering individual
rows is done per arrival-range bucket, never by sorting a whole day on one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinglake.functions.time import parse_day
from pinglake.operators.filters import filter_day

DEFAULT_PART_SIZE = 10000
# Arrival numbers per bucket when numbering rows; a bucket is sorted on one task.
ROWS_PER_BUCKET = 2_000_000

# Rows of 2026-03-15, in DuckDB's dialect.
COUNT_DAY_SQL = """
SELECT DATE '2026-03-15' AS day, COUNT(*) AS n_rows FROM ping_log
WHERE "timestamp" >= TIMESTAMP '2026-03-15 00:00:00' AND "timestamp" < TIMESTAMP '2026-03-16 00:00:00'
"""

# Every row of the log, in DuckDB's dialect.
COUNT_ALL_SQL = "SELECT COUNT(*) AS n_rows FROM ping_log"

# Rows per calendar day and the parts they need, in DuckDB's dialect.
COUNT_PARTS_SQL = """
SELECT CAST("timestamp" AS DATE) AS day, COUNT(*) AS n_rows,
       CAST(CEIL(COUNT(*) / 10000.0) AS BIGINT) AS n_parts
FROM ping_log WHERE "timestamp" IS NOT NULL GROUP BY 1
"""

# Zero-based part of every row within its day, newest arrival first, in DuckDB's dialect.
ASSIGN_PARTS_SQL = """
SELECT ingest_seq, CAST("timestamp" AS DATE) AS day,
       CAST((row_number() OVER (PARTITION BY CAST("timestamp" AS DATE) ORDER BY ingest_seq DESC) - 1) // 10000 AS INTEGER) AS part
FROM ping_log WHERE "timestamp" IS NOT NULL
"""

# Ranks 21 to 30 of 2026-03-15 by arrival, newest first, in DuckDB's dialect.
EXPORT_PAGE_SQL = """
SELECT * FROM ping_log
WHERE "timestamp" >= TIMESTAMP '2026-03-15 00:00:00' AND "timestamp" < TIMESTAMP '2026-03-16 00:00:00'
ORDER BY ingest_seq DESC LIMIT 10 OFFSET 20
"""

# Logical parts of every day with their file names, in DuckDB's dialect.
EXPORT_MANIFEST_SQL = """
WITH days AS (
  SELECT CAST("timestamp" AS DATE) AS day, COUNT(*) AS n FROM ping_log
  WHERE "timestamp" IS NOT NULL GROUP BY 1
), parts AS (
  SELECT day, n, CAST(unnest(range(0, CAST(CEIL(n / 10000.0) AS BIGINT))) AS INTEGER) AS part FROM days
)
SELECT day, part, CAST(LEAST(10000, n - part * 10000) AS BIGINT) AS n_rows,
       'courier_ops-ping_log-' || strftime(day, '%Y-%m-%d') || '-part_' || lpad(CAST(part AS VARCHAR), 6, '0') || '.jsonl.gz' AS file_name,
       'raw/internal/courier_ops/ping_log/run=' || strftime(day, '%Y-%m-%d') || '/courier_ops-ping_log-'
         || strftime(day, '%Y-%m-%d') || '-part_' || lpad(CAST(part AS VARCHAR), 6, '0') || '.jsonl.gz' AS path
FROM parts
"""


def count_day(df: DataFrame, field: str, day: str | dt.date) -> DataFrame:
    """One row: ``day, n_rows`` in the half-open day range on ``field``."""
    d = parse_day(day)
    return filter_day(df, field, d).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(d).alias("day"), "n_rows")


def count_all(df: DataFrame) -> DataFrame:
    """One row: ``n_rows``, every row counted."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def count_parts(df: DataFrame, field: str = "timestamp", size: int = DEFAULT_PART_SIZE) -> DataFrame:
    """``day, n_rows, n_parts`` for every calendar day of ``field`` that has rows."""
    if size <= 0:
        raise ValueError("part size must be positive")
    return (df.where(F.col(field).isNotNull())
            .groupBy(F.to_date(field).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("n_parts", F.ceil(F.col("n_rows") / F.lit(size)).cast("bigint")))


def arrival_bucket(width: int) -> Column:
    """The first number of the row's bucket of ``width`` arrival numbers. They
    are unique, so no bucket has more rows, wherever the numbers lie."""
    return F.col("ingest_seq") - F.pmod("ingest_seq", F.lit(width).cast("bigint"))


def assign_parts(df: DataFrame, field: str = "timestamp", size: int = DEFAULT_PART_SIZE,
                 rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """``ingest_seq, day, part``: each row's zero-based part within its day,
    newest arrival first (rank r gives part ``(r - 1) div size``).

    Rows are cut into buckets of neighbouring ``ingest_seq`` values. A row's
    rank is the number of rows of its day in newer buckets plus its rank
    within its own bucket, so each window sorts one bucket, not one day.
    """
    if size <= 0:
        raise ValueError("part size must be positive")
    bucketed = (df.where(F.col(field).isNotNull())
                .select("ingest_seq", F.to_date(field).alias("day"), arrival_bucket(rows_per_bucket).alias("bucket")))
    newer_first = Window.partitionBy("day").orderBy(F.col("bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (bucketed.groupBy("day", "bucket").agg(F.count(F.lit(1)).alias("n"))
               .select("day", "bucket", F.coalesce(F.sum("n").over(newer_first), F.lit(0)).alias("before")))
    in_bucket = Window.partitionBy("day", "bucket").orderBy(F.col("ingest_seq").desc())
    ranked = bucketed.withColumn("r", F.row_number().over(in_bucket))
    return (ranked.join(offsets, ["day", "bucket"])
            .select("ingest_seq", "day",
                    ((F.col("before") + F.col("r") - 1) / F.lit(size)).cast("int").alias("part")))


def export_page(df: DataFrame, field: str, day: str | dt.date, part: int,
                size: int = DEFAULT_PART_SIZE, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """One page of a day's rows, newest arrival first: ranks
    ``part * size + 1`` to ``(part + 1) * size``. Pages never overlap.

    Counts per arrival bucket tell which buckets hold the page; only their
    rows are read and sorted, however deep the page lies.
    """
    if part < 0:
        raise ValueError("part must not be negative")
    if size <= 0:
        raise ValueError("page size must be positive")
    rows = filter_day(df, field, day)
    newer = F.sum("n").over(Window.orderBy(F.col("bucket").desc())) - F.col("n")
    counts = (rows.groupBy(arrival_bucket(rows_per_bucket).alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("newer", newer))
    held = (counts.where((F.col("newer") < (part + 1) * size) & (F.col("newer") + F.col("n") > part * size))
            .agg(F.min("bucket").alias("first"), F.max("bucket").alias("last"), F.min("newer").alias("newer")).first())
    if held["first"] is None:
        return rows.limit(0)
    return (rows.where(F.col("ingest_seq").between(held["first"], min(held["last"] + rows_per_bucket, 1 << 63) - 1))
            .orderBy(F.col("ingest_seq").desc())
            .offset(part * size - held["newer"])
            .limit(size))


def part_file_name(schema_name: str, table_name: str, day: F.Column, part: F.Column) -> F.Column:
    """``<schema>-<table>-<YYYY-MM-DD>-part_<6 digits>.jsonl.gz``."""
    return F.format_string(f"{schema_name}-{table_name}-%s-part_%06d.jsonl.gz",
                           F.date_format(day, "yyyy-MM-dd"), part)


def raw_run_folder(schema_name: str, table_name: str, day: F.Column) -> F.Column:
    """``raw/internal/<schema>/<table>/run=<YYYY-MM-DD>``, relative to a lake root."""
    return F.concat(F.lit(f"raw/internal/{schema_name}/{table_name}/run="), F.date_format(day, "yyyy-MM-dd"))


def export_manifest(df: DataFrame, schema_name: str, table_name: str, field: str = "timestamp",
                    size: int = DEFAULT_PART_SIZE) -> DataFrame:
    """``day, part, n_rows, file_name, path``: the logical export parts of every day.

    Derived from per-day counts alone: every part but the last holds ``size``
    rows, so no row is ever ranked.
    """
    per_day = count_parts(df, field, size)
    parts = per_day.select("day", "n_rows",
                           F.explode(F.sequence(F.lit(0), (F.col("n_parts") - 1).cast("int"))).alias("part"))
    file_name = part_file_name(schema_name, table_name, F.col("day"), F.col("part"))
    return parts.select(
        "day",
        F.col("part").cast("int").alias("part"),
        F.least(F.lit(size).cast("bigint"), F.col("n_rows") - F.col("part") * F.lit(size)).cast("bigint").alias("n_rows"),
        file_name.alias("file_name"),
        F.concat(raw_run_folder(schema_name, table_name, F.col("day")), F.lit("/"), file_name).alias("path"),
    )
