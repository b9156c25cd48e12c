"""The ping log: append-only, partitioned by event date."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from pinglake.schemas import PING_LOG, PING_LOG_COLUMNS


def write_batch(rows: DataFrame, path: str, writer: str, batch: int = 0) -> None:
    """Write rows to the log's partitions of one writer's batch. Writing the
    same batch again replaces it; nothing else is touched."""
    (rows.select(*PING_LOG_COLUMNS, F.lit(writer).alias("writer"), F.lit(batch).alias("batch"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date", "writer", "batch").parquet(path))


def stream_writer(checkpoint: str) -> str:
    """The name under which a stream with this checkpoint writes its batches."""
    return f"stream-{hashlib.sha256(checkpoint.encode()).hexdigest()[:12]}"


def append_pings(df: DataFrame, path: str, checkpoint: str | None = None, trigger: dict | None = None,
                 cluster_by_order: bool = True, writer: str | None = None) -> StreamingQuery | None:
    """Append one row per ping to the log, partitioned by ``event_date``.

    Never an upsert and never deduplicated: appending the same rows twice
    stores them twice. Batch jobs and streams may write to the same log. A
    stream names its folders after its checkpoint and micro-batch, so a
    replayed batch replaces itself; a new checkpoint needs a new path. A batch
    append gets a new name each time unless ``writer`` gives one, which makes
    it repeatable. It sorts each task's rows by order and arrival first (no
    shuffle), so the Parquet row groups of a day cover narrow order ranges and
    a lookup of one order skips most of them by their statistics.
    """
    rows = df.select(*PING_LOG_COLUMNS)
    if df.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming append needs a checkpoint location")
        name = writer or stream_writer(checkpoint)
        return (rows.writeStream.foreachBatch(lambda batch, number: write_batch(batch, path, name, number))
                .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
    if cluster_by_order:
        rows = rows.sortWithinPartitions("event_date", "order_id", "ingest_seq")
    write_batch(rows, path, writer or f"batch-{uuid.uuid4().hex[:12]}")
    return None


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The ping log written by :func:`append_pings`, with its declared schema."""
    return spark.read.schema(PING_LOG).parquet(path).select(*PING_LOG_COLUMNS)
