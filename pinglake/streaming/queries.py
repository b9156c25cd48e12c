"""Streaming queries over pings, messages and requests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pinglake.operators.last_location import LOCATION_COLUMNS, latest_by_arrival
from pinglake.operators.sessions import courier_sessions, merged_slots, session_slots
from pinglake.operators.validate import accepted, validate_requests
from pinglake.functions.numbers import order_key, whole_number
from pinglake.schemas import PING_FIELDS
from pinglake.sources.log import stream_writer, write_batch

AVAILABLE_NOW = {"availableNow": True}


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict | None,
               partition_by: list[str] | None = None, fmt: str = "parquet") -> StreamingQuery:
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start(path)


def _batch_folder_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict | None,
                       output_mode: str) -> StreamingQuery:
    """Write each micro-batch's output to ``<path>/batch_id=<n>``. A batch
    replayed after a failure overwrites its own folder, never another."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return (df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start())


# ---- ingest -------------------------------------------------------------


def accepted_messages(verdicts: DataFrame) -> DataFrame:
    """Message rows for accepted requests: ``request_id, key, value``, keyed by
    the payload's whole-number ``order_id`` and carrying the payload unchanged."""
    key = whole_number(F.get_json_object(F.col("payload"), "$.order_id")).cast("string")
    return accepted(verdicts).select("request_id", key.alias("key"), F.col("payload").alias("value"))


def stream_ingest_requests(requests: DataFrame, verdicts_path: str, messages_path: str, checkpoint_root: str,
                           trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Validate request bodies as they land: one verdict per request, and one
    message per accepted request, published as it passes."""
    verdicts = validate_requests(requests)
    q1 = _file_sink(verdicts, verdicts_path, f"{checkpoint_root}/verdicts", trigger)
    q2 = _file_sink(accepted_messages(verdicts), messages_path, f"{checkpoint_root}/messages", trigger)
    return q1, q2


# ---- live state ---------------------------------------------------------

def stream_last_location(pings: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
                         ) -> StreamingQuery:
    """Keep every order's last-arrived location current.

    A streaming aggregation holds one row per order for ever (no eviction on
    ``arrived`` or by event time: a late ping must still win) and emits the
    orders each micro-batch changed. :func:`current_last_locations` reads the
    current state back.
    """
    latest = latest_by_arrival(pings, columns=LOCATION_COLUMNS)
    return _batch_folder_sink(latest, path, checkpoint, trigger, "update")


def _batch_rows(spark: SparkSession, path: str, snapshot: str | None = None,
                upto: int | None = None) -> DataFrame:
    """Rows of the micro-batches after ``snapshot`` (and up to batch
    ``upto``), plus the snapshot's own rows."""
    updates = spark.read.parquet(path)
    if upto is not None:
        updates = updates.where(F.col("batch_id") <= F.lit(upto))
    if snapshot is None:
        return updates.drop("batch_id")
    snap = spark.read.parquet(snapshot)
    done = snap.agg(F.max("upto")).first()[0]
    if done is not None:
        updates = updates.where(F.col("batch_id") > F.lit(done))
    return updates.drop("batch_id").unionByName(snap.drop("upto"))


def _compact(spark: SparkSession, path: str, snapshot_root: str, previous: str | None,
             fold: Callable[[DataFrame], DataFrame]) -> str:
    """Fold the micro-batches written so far (on top of a ``previous``
    snapshot) into a new snapshot, tagged with the last one it covers."""
    # Batches committed while compacting are left for the next snapshot.
    upto = spark.read.parquet(path).agg(F.max("batch_id")).first()[0]
    out = f"{snapshot_root.rstrip('/')}/snapshot-{upto}"
    state = fold(_batch_rows(spark, path, previous, upto))
    state.withColumn("upto", F.lit(upto).cast("long")).write.mode("overwrite").parquet(out)
    return out


def _newest_locations(rows: DataFrame) -> DataFrame:
    return latest_by_arrival(rows, columns=LOCATION_COLUMNS).select("order_id", *LOCATION_COLUMNS)


def current_last_locations(spark: SparkSession, path: str, snapshot: str | None = None) -> DataFrame:
    """The state written by :func:`stream_last_location`: for each order, the
    newest of its emitted updates.

    With ``snapshot`` (a folder written by :func:`compact_last_locations`)
    only the updates of later micro-batches are read next to it, so reading
    the state does not grow with the age of the stream.
    """
    return _newest_locations(_batch_rows(spark, path, snapshot))


def compact_last_locations(spark: SparkSession, path: str, snapshot_root: str,
                           previous: str | None = None) -> str:
    """Write a new snapshot of the live locations, one row per order. Returns
    its folder, for :func:`current_last_locations`."""
    return _compact(spark, path, snapshot_root, previous, _newest_locations)


def stream_courier_sessions(pings: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep couriers' working sessions current, however late a ping comes.

    Each micro-batch adds its pings' counts per half-hour slot, which
    :func:`current_courier_sessions` joins into sessions. A late ping can so
    extend a session, open one in the past or join two, and no state is held
    in the stream. A batch replayed after a restart replaces its own counts.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session_slots(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return (pings.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def current_courier_sessions(spark: SparkSession, path: str, snapshot: str | None = None) -> DataFrame:
    """The sessions of all pings that :func:`stream_courier_sessions` has
    taken in, read from a ``snapshot`` and the micro-batches after it."""
    return courier_sessions(merged_slots(_batch_rows(spark, path, snapshot)))


def compact_courier_sessions(spark: SparkSession, path: str, snapshot_root: str, previous: str | None = None) -> str:
    """Write a new snapshot of the slots behind the live sessions; returns its folder."""
    return _compact(spark, path, snapshot_root, previous, merged_slots)


def _distinct_id_rows(pings: DataFrame) -> DataFrame:
    base = pings.select(F.to_date("timestamp").alias("date_deliver"), "delivery_state", "order_id", "deliverer_id")
    return base.select("date_deliver", "delivery_state", F.explode(F.array(
        F.struct(F.lit("order").alias("kind"), F.col("order_id").alias("id")),
        F.struct(F.lit("courier").alias("kind"), F.col("deliverer_id").alias("id")),
    )).alias("x")).select("date_deliver", "delivery_state", "x.kind", "x.id")


def stream_daily_state_summary(pings: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
                               ) -> StreamingQuery:
    """Maintain the exact daily state summary while pings stream in.

    Each ping is split into an (order) and a (courier) row. A streaming
    aggregation per (date, state, kind, id) combines rows before its shuffle,
    so a hot order costs one row per task, and records the first and latest
    micro-batch time of each key. A key whose first time is the current
    batch's is new: each micro-batch writes, per (date, state), how many new
    non-null ids it saw, and distinct counts then add up exactly across
    batches. There is no watermark, so a late ping still updates its day.
    :func:`current_summary` reads the total. Micro-batch times are in
    milliseconds; the checkpoint writes between two batches keep consecutive
    batches from sharing one.
    """
    stamped = _distinct_id_rows(pings).withColumn("_batch_time", F.current_timestamp())
    seen = stamped.groupBy("date_deliver", "delivery_state", "kind", "id").agg(
        F.min("_batch_time").alias("first_seen"), F.max("_batch_time").alias("last_seen"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("first_seen") == F.col("last_seen"))
        delta = new.groupBy("date_deliver", "delivery_state").agg(
            F.count(F.when((F.col("kind") == "order") & F.col("id").isNotNull(), F.lit(1))).alias("count_orders"),
            F.count(F.when((F.col("kind") == "courier") & F.col("id").isNotNull(), F.lit(1)))
            .alias("count_distinct_deliverers"))
        delta.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return (seen.writeStream.outputMode("update").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start())


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("date_deliver", "delivery_state").agg(
        F.sum("count_orders").cast("bigint").alias("count_orders"),
        F.sum("count_distinct_deliverers").cast("bigint").alias("count_distinct_deliverers"))


def current_summary(spark: SparkSession, path: str, snapshot: str | None = None) -> DataFrame:
    """The summary written by :func:`stream_daily_state_summary`: the sum of
    every batch's newly seen ids per (date, state), those of a ``snapshot``
    included."""
    return _summed(_batch_rows(spark, path, snapshot))


def compact_summary(spark: SparkSession, path: str, snapshot_root: str, previous: str | None = None) -> str:
    """Write a new snapshot of the live summary, one row per (date, state);
    returns its folder, for :func:`current_summary`."""
    return _compact(spark, path, snapshot_root, previous, _summed)


def stream_treated(pings: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Apply the treatment in real time: the six ping fields of every ping with
    a timestamp, written under ``run = date + 1`` (the processing day of the
    batch run that would hold it), however late it arrives. Keep ``path``
    apart from the batch treated layer."""
    treated = (pings.where(F.col("timestamp").isNotNull())
               .select(*PING_FIELDS, F.date_add(F.to_date("timestamp"), 1).alias("run")))
    return _file_sink(treated, path, checkpoint, trigger, ["run"])


def last_location_table(spark: SparkSession, pings: DataFrame, path: str, name: str,
                        buckets: int | None = None) -> DataFrame:
    """Materialise every order's last-arrived location as a table bucketed by
    ``order_id``, for joins that run again and again (such as each micro-batch
    of a lookup stream). A join on ``order_id`` then shuffles only the other
    side; the table's buckets are read in place."""
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    latest = latest_by_arrival(pings, columns=LOCATION_COLUMNS).select("order_id", *LOCATION_COLUMNS)
    (latest.write.mode("overwrite").bucketBy(n, "order_id").sortBy("order_id")
     .option("path", path).saveAsTable(name))
    return spark.table(name)


def stream_lookup_last_locations(lookups: DataFrame, latest: DataFrame, path: str, checkpoint: str,
                                 trigger: dict | None = None) -> StreamingQuery:
    """Answer lookup requests arriving as a stream against a table of each
    order's last-arrived location (``order_id`` plus the location columns).

    A stream-static left join; ``latest`` should be a materialised table
    (see :func:`last_location_table`) so that it is neither recomputed from
    the whole log nor shuffled for every micro-batch.
    """
    keyed = lookups.select("request_id", order_key(F.col("key")).alias("order_id"))
    answered = keyed.join(latest.select("order_id", *LOCATION_COLUMNS), "order_id", "left").select(
        "request_id",
        F.when(F.col("order_id").isNull(), F.lit(422)).otherwise(F.lit(200)).cast("int").alias("code"),
        "order_id", *LOCATION_COLUMNS)
    return _file_sink(answered, path, checkpoint, trigger)
