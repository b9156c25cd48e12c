"""The data lake's three layers.

* raw: ``<root>/raw/internal/<schema>/<table>/run=<data day>/`` gzipped JSON
  Lines, as exported; a partitioned external table over it.
* treated: ``<root>/treated/internal/<table>/run=<processing day>/`` Parquet
  holding the six ping fields; one table partitioned by run.
* final: ``<root>/final/internal/<name>/`` Parquet, replaced as a whole.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pinglake.functions.json import MESSAGE_PARSE_OPTIONS, with_parsed
from pinglake.functions.numbers import whole_number
from pinglake.functions.time import parse_day, parse_iso_timestamp
from pinglake.schemas import PING_FIELDS, RAW_RECORD

DEFAULT_DATABASE = "lake"
RAW_FIELDS = [f.name for f in RAW_RECORD.fields]

def raw_table_path(root: str, schema_name: str, table_name: str) -> str:
    """``<root>/raw/internal/<schema>/<table>``: the raw table folder."""
    return f"{root.rstrip('/')}/raw/internal/{schema_name}/{table_name}"


def raw_run_path(root: str, schema_name: str, table_name: str, day: str | dt.date) -> str:
    """The ``run=<day>`` folder of a raw table."""
    return f"{raw_table_path(root, schema_name, table_name)}/run={parse_day(day).isoformat()}"


def treated_table_path(root: str, table_name: str) -> str:
    """``<root>/treated/internal/<table>``: the treated table folder."""
    return f"{root.rstrip('/')}/treated/internal/{table_name}"


def final_table_path(root: str, name: str) -> str:
    """``<root>/final/internal/<name>``: a final table folder."""
    return f"{root.rstrip('/')}/final/internal/{name}"


def _quote(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def ensure_database(spark: SparkSession, database: str, root: str) -> None:
    """Create the lake database if absent, keeping its catalog folder in the lake root."""
    location = f"{root.rstrip('/')}/_databases/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{_quote(location)}'")


def typed_raw(lines: DataFrame, fields: Sequence[str] = RAW_FIELDS, keep: Sequence[str] = (), quoted_keys: bool = True) -> DataFrame:
    """Type raw export lines (``value``, ``run``) as the lake declares them.

    Ids written as numbers or numeric strings give the same integer; a
    timestamp's trailing ``Z`` (older exports) or offset is folded into UTC
    wall-clock time; anything mistyped is null on its own. A line that is not a
    JSON object is a row of nulls but for ``run``, which comes first; empty
    lines give no row.

    Only ``fields`` are read from the text. Columns of ``lines`` in ``keep``
    stay. Without ``quoted_keys``, an ``ingest_seq`` counts only as a number.
    """
    # A variant shows each field's JSON type; _corrupt_record marks lines that aren't objects.
    ddl = ", ".join([*(f"{name} VARIANT" for name in fields), "_corrupt_record STRING"])
    parsed = with_parsed(lines.where(F.col("value") != ""), "_p", F.from_json("value", ddl, MESSAGE_PARSE_OPTIONS))
    p = F.col("_p")
    number = "BIGINT|DECIMAL|DOUBLE"

    def field(name: str, kinds: str, as_type: str) -> Column:
        """The field if its JSON type is one of ``kinds``."""
        return F.when(p["_corrupt_record"].isNull() & F.schema_of_variant(p[name]).rlike(f"^({kinds})"),
                      F.try_variant_get(p[name], "$", as_type))

    def typed(name: str) -> Column:
        if name == "delivery_state":
            return field(name, "STRING", "string")
        if name == "timestamp":
            return parse_iso_timestamp(field(name, "STRING", "string"))
        if name in ("latitude", "longitude"):
            return field(name, number, "double")
        return whole_number(field(name, number if name == "ingest_seq" and not quoted_keys else f"{number}|STRING", "string"))

    return parsed.select(F.col("run").cast("date").alias("run"), *keep, *[typed(name).alias(name) for name in fields])


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of a raw table folder as ``value``, with its ``run``."""
    return spark.read.schema("value STRING, run DATE").text(path)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Scan a raw table folder (``run=`` sub-folders of gzipped JSON Lines) by
    field name. Other keys are ignored; see :func:`typed_raw` for damaged
    lines and mistyped values."""
    return typed_raw(read_raw_lines(spark, path))


def drop_malformed(raw: DataFrame) -> DataFrame:
    """Drop raw rows whose declared fields are all null (lines that were not
    JSON objects). A mistyped field only nulls itself, so its record stays."""
    return raw.dropna(how="all", subset=RAW_FIELDS)


def read_raw_tolerant(spark: SparkSession, path: str, on_malformed: str = "null") -> DataFrame:
    """Scan raw files without failing on malformed lines.

    ``on_malformed="null"`` keeps them as rows of nulls; ``"drop"`` removes
    them. Spark's DROPMALFORMED mode is avoided: which rows it drops depends on
    the columns a query selects.
    """
    if on_malformed not in ("null", "drop"):
        raise ValueError("on_malformed must be 'null' or 'drop'")
    raw = read_raw(spark, path)
    return drop_malformed(raw) if on_malformed == "drop" else raw


def register_raw_table(spark: SparkSession, root: str, schema_name: str, table_name: str,
                       database: str = DEFAULT_DATABASE, name: str | None = None,
                       replace: bool = True) -> str:
    """Create the lake database if absent, then drop and recreate the external
    raw table over the existing files, partitioned by ``run``.

    The table holds whole lines, so no damaged line can fail a query.
    :func:`raw_table` types them; for SQL, the session has the same rows as the
    temporary view ``raw_<table>`` (or ``name``). Dropping an external table never
    deletes its files. With ``replace=False`` an existing registration (and
    its known partitions) is kept. Partitions are not listed here: see
    :func:`recover_partitions` and :func:`add_partition`.
    """
    qualified = f"{database}.{name or 'raw_' + table_name}"
    ensure_database(spark, database, root)
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified} (value STRING, run DATE) USING text PARTITIONED BY (run) "
        f"LOCATION '{_quote(raw_table_path(root, schema_name, table_name))}'"
    )
    raw_table(spark, qualified).createOrReplaceTempView(name or f"raw_{table_name}")
    return qualified


def raw_table(spark: SparkSession, qualified: str, fields: Sequence[str] = RAW_FIELDS) -> DataFrame:
    """The registered raw table with its declared types; only ``fields`` are parsed."""
    return typed_raw(spark.table(qualified), fields)


def recover_partitions(spark: SparkSession, qualified: str) -> None:
    """Make every ``run=`` folder already in storage visible to queries."""
    spark.catalog.recoverPartitions(qualified)


def add_partition(spark: SparkSession, qualified: str, run: str | dt.date) -> None:
    """Make one newly landed run queryable without listing the whole lake."""
    spark.sql(f"ALTER TABLE {qualified} ADD IF NOT EXISTS PARTITION (run = DATE '{parse_day(run).isoformat()}')")


def write_treated(spark: SparkSession, df: DataFrame, root: str, table_name: str, run: str | dt.date,
                  database: str = DEFAULT_DATABASE) -> str:
    """Overwrite one treated run as Parquet and register the treated table.

    Only ``run=<run>`` is replaced, so a run with no rows still replaces an
    earlier attempt. Earlier runs stay visible through the one table over the
    treated folder.
    """
    r = parse_day(run)
    base = treated_table_path(root, table_name)
    df.select(*PING_FIELDS).write.mode("overwrite").parquet(f"{base}/run={r.isoformat()}")
    qualified = f"{database}.treated_{table_name}"
    ensure_database(spark, database, root)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified} (order_id BIGINT, deliverer_id BIGINT, "
        f"delivery_state STRING, `timestamp` TIMESTAMP_NTZ, latitude DOUBLE, longitude DOUBLE, run DATE) "
        f"USING parquet PARTITIONED BY (run) LOCATION '{_quote(base)}'"
    )
    spark.sql(f"ALTER TABLE {qualified} ADD IF NOT EXISTS PARTITION (run = DATE '{r.isoformat()}')")
    spark.sql(f"REFRESH TABLE {qualified}")
    return qualified


def write_treated_runs(spark: SparkSession, treated: DataFrame, root: str, table_name: str,
                       database: str = DEFAULT_DATABASE) -> str:
    """Write many treated runs in one pass, partitioned by the ``run`` column.

    Each run present in ``treated`` replaces its own folder (dynamic partition
    overwrite); other runs are untouched. Rows are gathered by run first, so
    that a run has few files; large runs are split over several tasks.
    """
    base = treated_table_path(root, table_name)
    (treated.select(*PING_FIELDS, "run").hint("rebalance", F.col("run")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("run").parquet(base))
    qualified = f"{database}.treated_{table_name}"
    ensure_database(spark, database, root)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified} (order_id BIGINT, deliverer_id BIGINT, "
        f"delivery_state STRING, `timestamp` TIMESTAMP_NTZ, latitude DOUBLE, longitude DOUBLE, run DATE) "
        f"USING parquet PARTITIONED BY (run) LOCATION '{_quote(base)}'"
    )
    spark.catalog.recoverPartitions(qualified)
    return qualified


def write_final(spark: SparkSession, df: DataFrame, root: str, name: str,
                database: str = DEFAULT_DATABASE) -> str:
    """Replace the whole final table under ``final/internal/<name>`` and
    register it at that path. Nothing of an earlier write remains."""
    qualified = f"{database}.{name}"
    ensure_database(spark, database, root)
    (df.write.mode("overwrite").format("parquet")
     .option("path", final_table_path(root, name))
     .saveAsTable(qualified))
    return qualified


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file-based dataset exists at ``path``."""
    try:
        spark.read.format("binaryFile").load(path).limit(0).collect()
        return True
    except AnalysisException:
        return False
