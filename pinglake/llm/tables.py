"""Intermediate tables in the cluster's shared folder, and running totals."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from pinglake.session import fresh_dir


#: Where the tables go on record that are written inside :func:`only_result`.
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Run a block with a session setting, then put back what was there."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to a new Parquet table in the shared folder and read
    it back. Work that is used more than once runs once, and survives lost
    executors. What was shuffled for it is deleted at once: Spark would keep it
    until the driver's next garbage collection."""
    path = fresh_dir(df.sparkSession, purpose)
    if (steps := _steps.get()) is not None:
        steps.append(path)
    with setting(df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def only_result(build: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Store what ``build`` returns, then delete the tables it wrote on the way."""
    steps: list[str] = []
    outer = _steps.set(steps)
    try:
        result = build()
    finally:
        _steps.reset(outer)
    result = written(result, purpose)
    spark = result.sparkSession
    for path in steps:
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
    return result


def with_row_keys(docs: DataFrame, purpose: str) -> DataFrame:
    """Each row as ``doc``, a struct of all its columns, under a unique
    ``row_key``: ids may be missing or repeated, and columns may bear any name.

    Rows of Parquet files are known by their file and their place in it, so such
    a table isn't copied. Any other DataFrame is stored, which fixes its keys."""
    doc = F.struct("*").alias("doc")
    if not is_parquet_table(docs):
        return written(docs.select(doc, F.monotonically_increasing_id().alias("row_key")), purpose)
    place = docs.metadataColumn("_metadata")
    # One row for each file meets here.
    files = (docs.select(place["file_path"].alias("file")).distinct()
             .select("file", F.row_number().over(Window.orderBy("file")).cast("long").alias("file_no")))
    return (docs.select(doc, place["file_path"].alias("file"), place["row_index"].alias("row_index"))
            .join(F.broadcast(written(files, purpose)), "file")
            .select("doc", F.shiftleft("file_no", 40).bitwiseOR(F.col("row_index")).alias("row_key")))


def is_parquet_table(df: DataFrame) -> bool:
    """Whether a DataFrame is just what was read from Parquet files, with nothing done to its rows."""
    plan = df._jdf.queryExecution().analyzed().toString().strip()
    return plan.startswith("Relation [") and plan.endswith("] parquet")


def running_totals(df: DataFrame, order: list[str], value: str, total: str, purpose: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` over all rows before this one in
    ``order`` (nulls first).

    Rows are dealt out by ranges of the order. Each range sums its own rows,
    and only the sums of whole ranges, one per partition, meet in one place.
    """
    ranged = written(df.repartitionByRange(*order).withColumn("range_no", F.spark_partition_id()), purpose)
    before = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    bases = (ranged.groupBy("range_no").agg(F.sum(value).alias("range_total"))
             .select("range_no", F.coalesce(F.sum("range_total").over(before), F.lit(0)).alias("range_base")))
    earlier = Window.partitionBy("range_no").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(bases), "range_no")
            .withColumn(total, F.col("range_base") + F.coalesce(F.sum(value).over(earlier), F.lit(0)))
            .drop("range_no", "range_base"))
