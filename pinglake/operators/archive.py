"""Keeping the ping log and the raw lake in step."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.functions.json import with_parsed
from pinglake.functions.numbers import whole_number
from pinglake.functions.time import parse_day

# Per day: log rows, distinct archived ingest_seq, and log rows not archived
# under that day's run, in DuckDB's dialect.
RECONCILE_EXPORT_COUNTS_SQL = """
WITH lake AS (
  SELECT DISTINCT run, CAST(json_extract(line, '$.ingest_seq') AS BIGINT) AS ingest_seq
  FROM export_lines
  WHERE json_valid(line) AND line <> '' AND json_type(line) = 'OBJECT'
    AND json_type(line, '$.ingest_seq') IN ('UBIGINT', 'BIGINT')
), log AS (
  SELECT CAST("timestamp" AS DATE) AS day, ingest_seq FROM ping_log WHERE "timestamp" IS NOT NULL
), log_rows AS (
  SELECT day, COUNT(*) AS n FROM log GROUP BY day
), lake_rows AS (
  SELECT run AS day, COUNT(*) AS n FROM lake GROUP BY run
), missing AS (
  SELECT l.day, COUNT(*) AS n FROM log l
  WHERE NOT EXISTS (SELECT 1 FROM lake k WHERE k.run = l.day AND k.ingest_seq = l.ingest_seq)
  GROUP BY l.day
), days AS (SELECT day FROM log_rows UNION SELECT day FROM lake_rows)
SELECT d.day, COALESCE(a.n, 0) AS log_rows, COALESCE(b.n, 0) AS lake_rows, COALESCE(m.n, 0) AS missing_in_lake
FROM days d LEFT JOIN log_rows a ON a.day = d.day LEFT JOIN lake_rows b ON b.day = d.day
LEFT JOIN missing m ON m.day = d.day
"""


def archived_keys_from_lines(lines: DataFrame) -> DataFrame:
    """``run, ingest_seq`` of every export line that is a JSON object with a
    numeric ``ingest_seq``; empty, truncated and other lines give nothing."""
    parsed = with_parsed(lines.select("run", "line"), "_p", F.from_json(
        F.col("line"), "ingest_seq VARIANT, _corrupt_record STRING",
        {"columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "false"}))
    p = F.col("_p")
    is_object = p.isNotNull() & p["_corrupt_record"].isNull()
    is_number = F.schema_of_variant(p["ingest_seq"]).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return (parsed.select("run", F.when(is_object & is_number, whole_number(F.try_variant_get(p["ingest_seq"], "$", "string"))).alias("ingest_seq"))
            .where(F.col("ingest_seq").isNotNull()))


def reconcile_export_counts(log: DataFrame, archived: DataFrame) -> DataFrame:
    """``day, log_rows, lake_rows, missing_in_lake`` for every day with log
    rows or archived records.

    ``archived`` holds ``run, ingest_seq``. Both sides are shuffled once, on
    ``(day, ingest_seq)``, which spreads evenly however one order dominates.
    """
    log_keys = log.where(F.col("timestamp").isNotNull()).select(
        F.to_date("timestamp").alias("day"), "ingest_seq", F.lit(1).alias("_in_log"))
    lake_keys = (archived.select(F.col("run").alias("day"), "ingest_seq")
                 .where(F.col("ingest_seq").isNotNull()).distinct()
                 .withColumn("_in_lake", F.lit(1)))
    # ingest_seq is unique in the log, so each (day, ingest_seq) meets at most
    # one log row and one archived key: one join and one pass count all three.
    both = log_keys.join(lake_keys, ["day", "ingest_seq"], "full")
    return both.groupBy("day").agg(
        F.count("_in_log").alias("log_rows"),
        F.count("_in_lake").alias("lake_rows"),
        F.count(F.when(F.col("_in_log").isNotNull() & F.col("_in_lake").isNull(), F.lit(1))).alias("missing_in_lake"),
    )


def purge_archived(log: DataFrame, raw: DataFrame, before: str | dt.date) -> DataFrame:
    """The log without the rows confirmed present in raw runs earlier than
    ``before`` (matched on ``ingest_seq``).

    The raw side is pruned to the earlier run partitions; the anti-join is
    keyed on ``ingest_seq``, unique and evenly spread.
    """
    archived = (raw.where(F.col("run") < F.lit(parse_day(before)))
                .where(F.col("ingest_seq").isNotNull()).select("ingest_seq"))
    return log.join(archived, "ingest_seq", "left_anti")
