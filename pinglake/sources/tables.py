"""Opening source tables by name, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pinglake.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a tables folder (``<dir>/<name>.parquet``).

    Known tables are read with their declared schema; any other table (for
    example one named by an export descriptor) keeps the schema stored in its
    Parquet footer, which is explicit, not inferred from values.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, on any file system that Spark can reach."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table of a tables folder as a stream of newly landed files.

    A table may be a folder of part files or a single file. Streams can't start
    from a file, so they watch its folder for that one name.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def scan_table(spark: SparkSession, tables_dir: str, specs: DataFrame, spec_id: int) -> DataFrame:
    """Open the table an export descriptor names and return all its rows and fields.

    The descriptor table is tiny (one row per exported table), so reading the
    one name it holds to the driver is bounded.
    """
    rows = specs.where(specs.spec_id == spec_id).select("table_name").limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"export descriptor {spec_id} not found")
    return read_table(spark, tables_dir, rows[0]["table_name"])
