"""The location topic: publishing messages and subscribing to them.

A folder of Parquet files stands in for the topic by default; a Kafka topic
is used when ``kafka.bootstrap.servers`` is given. Messages are keyed by
order id so one order's messages stay in one partition, in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinglake.schemas import LOCATION_MESSAGES


def message_rows(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Normalise rows to ``key STRING, value STRING`` plus any extra columns."""
    extra = [c for c in df.columns if c not in (key, value)]
    return df.select(*extra, F.col(key).cast("string").alias("key"), F.col(value).cast("string").alias("value"))


def publish_messages(df: DataFrame, target: str, options: dict[str, str] | None = None,
                     mode: str = "append") -> None:
    """Write message rows (``key``, ``value`` and optional extras) to the target.

    With ``kafka.bootstrap.servers`` in ``options`` the target is a Kafka topic
    and extra columns travel as headers; otherwise it is a folder of Parquet
    files. A failed write raises.
    """
    opts = dict(options or {})
    if "kafka.bootstrap.servers" in opts:
        extras = [c for c in df.columns if c not in ("key", "value")]
        headers = F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).cast("string").cast("binary").alias("value"))
                            for c in extras]) if extras else None
        cols = [F.col("key"), F.col("value")] + ([headers.alias("headers")] if headers is not None else [])
        (df.select(*cols).write.format("kafka").options(**opts).option("topic", target)
         .option("includeHeaders", "true").save())
        return
    df.write.mode(mode).options(**opts).parquet(target)


def read_messages(spark: SparkSession, source: str, options: dict[str, str] | None = None,
                  streaming: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the location topic as an unbounded source.

    ``source`` is a Kafka topic when ``kafka.bootstrap.servers`` is in
    ``options``; otherwise a folder of message files with the broker's columns
    (``partition, offset, value, topic, published_at``). ``pathGlobFilter``
    can pick one file name within a shared folder.
    """
    opts = dict(options or {})
    reader = spark.readStream if streaming else spark.read
    if "kafka.bootstrap.servers" in opts:
        df = reader.format("kafka").options(**opts).option("subscribe", source).load()
        return df.select(F.col("partition").cast("int"), "offset", "value", "topic",
                         F.col("timestamp").cast("timestamp_ntz").alias("published_at"))
    reader = reader.schema(LOCATION_MESSAGES).options(**opts)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)
