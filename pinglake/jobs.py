"""Runnable jobs over a folder of source tables.

Each job takes a session and the folder holding the Parquet source tables
(``ping_log.parquet``, ``location_requests.parquet`` and so on), runs one
pinglake operation over the whole tables and returns its result as a
DataFrame. Jobs that write (exports, lake layers, streams) write under a fresh
folder in the cluster's shared folder (``spark.checkpoint.dir``) and return
what they read back from it.

Run one from the command line with ``python -m pinglake run <job> <tables_dir>``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pinglake.functions import json as jsonf
from pinglake.functions.time import day_bounds_columns
from pinglake.operators import (
    activity,
    archive,
    arrivals,
    deliveries,
    filters,
    freshness,
    joins,
    last_location,
    messages,
    nearest,
    parts,
    quality,
    summary,
    tracks,
    validate,
    waiting,
)
from pinglake.plans import export as exports
from pinglake.plans import history, star
from pinglake.plans import lake as lakeplans
from pinglake.schemas import COURIERS, PING_LOG, PING_LOG_COLUMNS, with_fields
from pinglake.session import fresh_dir
from pinglake.sources import jsonl as jsonl_io
from pinglake.sources import lake, log, tables
from pinglake.sources.messages import message_rows, publish_messages
from pinglake.streaming import queries as streams

# Parameters the jobs run with: the stuck-phone order that pings all month,
# a mid-month day, its processing run, and the descriptor of the ping log.
HOT_ORDER_ID = 9900000043
DAY = dt.date(2026, 3, 15)
RUN = dt.date(2026, 3, 16)
PING_LOG_SPEC_ID = 1
COURIERS_SPEC_ID = 2
REPORT_AFTER = dt.date(2026, 3, 10)
PAGE_PART, PAGE_SIZE = 2, 10
BACKFILL_FIRST, BACKFILL_LAST = dt.date(2026, 3, 1), dt.date(2026, 3, 28)
STALE_AS_OF, STALE_AFTER = dt.datetime(2026, 3, 28, 12, 0), dt.timedelta(hours=2)
SHIFT_GAP = dt.timedelta(minutes=30)
PREDICT_FROM = dt.datetime(2026, 3, 22)


def _ping_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "ping_log")


def _spec(spark: SparkSession, tables_dir: str, spec_id: int) -> exports.TableSpec:
    specs = exports.specs_from_table(tables.read_table(spark, tables_dir, "export_specs"))
    for spec in specs:
        if spec.spec_id == spec_id:
            return spec
    raise ValueError(f"export descriptor {spec_id} not found")


def _database() -> str:
    return f"lake_{uuid.uuid4().hex[:10]}"


def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


# ---- summary -------------------------------------------------------------

def daily_state_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct orders and couriers per event date and state, all history."""
    return summary.daily_state_summary(_ping_log(spark, tables_dir))


def approx_daily_state_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily state summary estimated with HyperLogLog sketches."""
    return summary.approx_daily_state_summary(_ping_log(spark, tables_dir))


def filtered_group_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per state summed over the summary rows dated after the report day."""
    return summary.orders_per_state_after(daily_state_summary(spark, tables_dir), REPORT_AFTER)


def write_final(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the final summary table with a fresh summary and read it back."""
    root = fresh_dir(spark, "write-final")
    name = lake.write_final(spark, daily_state_summary(spark, tables_dir), root, lakeplans.SUMMARY_NAME, _database())
    return spark.table(name)


def summary_from_treated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Treated runs for every day, then the summary over the treated layer."""
    root = fresh_dir(spark, "summary-from-treated")
    return lakeplans.summary_from_treated(spark, _ping_log(spark, tables_dir), root, database=_database())


def write_treated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write treated run 2026-03-16 (the half-open data day before it) and read it back."""
    root = fresh_dir(spark, "write-treated")
    treated = filters.project_pings(filters.treatment_window(_ping_log(spark, tables_dir), RUN))
    name = lake.write_treated(spark, treated, root, "ping_log", RUN, _database())
    return spark.table(name).where(F.col("run") == F.lit(RUN))


# ---- delivery reports ----------------------------------------------------

def delivery_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start-to-arrival time of every order that has both."""
    return deliveries.delivery_durations(_ping_log(spark, tables_dir))


def daily_delivery_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery counts and times per start day."""
    return deliveries.daily_delivery_times(deliveries.delivery_durations(_ping_log(spark, tables_dir)))


def late_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pings stored after their order had arrived, per day."""
    return deliveries.late_pings(_ping_log(spark, tables_dir))


def stale_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders not arrived whose phones were silent for over two hours on 2026-03-28 at noon."""
    return deliveries.stale_orders(_ping_log(spark, tables_dir), STALE_AS_OF, STALE_AFTER)


def order_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance every order travelled between consecutive pings, in kilometres."""
    return tracks.order_distances(_ping_log(spark, tables_dir))


def zone_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pings and distinct couriers per day on a grid of about one kilometre."""
    return deliveries.zone_heatmap(_ping_log(spark, tables_dir))


def order_state_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of delivery state along each order's pings, with the time spent before it."""
    return deliveries.order_state_transitions(_ping_log(spark, tables_dir))


def courier_shift_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of over half an hour in which a courier's phone sent nothing."""
    return deliveries.courier_shift_gaps(_ping_log(spark, tables_dir), SHIFT_GAP)


def zone_dwell_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds each order's courier spent in each cell of a 0.01-degree grid."""
    return tracks.zone_dwell_times(_ping_log(spark, tables_dir))


def hourly_active_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders under way in each hour: a ping in the hour and not arrived before it."""
    return deliveries.hourly_active_orders(_ping_log(spark, tables_dir))


def courier_daily_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance every courier travelled per day along its orders' tracks, in kilometres."""
    return tracks.courier_daily_distance(_ping_log(spark, tables_dir))


def courier_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pings, orders and active time per courier and day, with courier attributes."""
    return deliveries.courier_daily_activity(_ping_log(spark, tables_dir),
                                             tables.read_table(spark, tables_dir, "couriers"))


# ---- requests ------------------------------------------------------------

def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "location_requests")


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict per landed request body."""
    return validate.validate_requests(_requests(spark, tables_dir))


def is_valid_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each body is a usable JSON object."""
    return validate.is_valid_json(_requests(spark, tables_dir))


def has_required_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each valid body's object has the order_id key."""
    return validate.has_required_key(_requests(spark, tables_dir))


def unwrap_body(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON text each body carries, its outer string encoding removed."""
    return _requests(spark, tables_dir).select("request_id", jsonf.unwrap_body(F.col("body")).alias("inner"))


def ingest_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every request, write the verdicts and publish accepted payloads."""
    out = fresh_dir(spark, "ingest-requests")
    verdicts = validate.validate_requests(_requests(spark, tables_dir))
    verdicts.write.mode("overwrite").parquet(f"{out}/verdicts")
    written = spark.read.parquet(f"{out}/verdicts")
    publish_messages(message_rows(streams.accepted_messages(written)), f"{out}/messages", mode="overwrite")
    return written


def publish_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every accepted payload to a message folder and read the messages back."""
    out = fresh_dir(spark, "publish-messages")
    verdicts = validate.validate_requests(_requests(spark, tables_dir))
    publish_messages(message_rows(streams.accepted_messages(verdicts)), out, mode="overwrite")
    return spark.read.parquet(out).select("request_id", "key", "value")


def stream_ingest_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate requests as a stream; returns the verdicts once all input is in."""
    out = fresh_dir(spark, "stream-ingest-requests")
    source = tables.stream_table(spark, tables_dir, "location_requests")
    _await(*streams.stream_ingest_requests(source, f"{out}/verdicts", f"{out}/messages", f"{out}/_checkpoints"))
    return spark.read.parquet(f"{out}/verdicts")


# ---- messages ------------------------------------------------------------

def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "location_messages")


def decode_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message bytes as UTF-8 text, flagging invalid bytes."""
    return messages.decode_payload(_messages(spark, tables_dir))


def parse_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ping columns parsed from every UTF-8 message."""
    return messages.parse_pings(_messages(spark, tables_dir))


def coerce_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The timestamp of every JSON-object message, from ISO text only."""
    return messages.coerce_timestamps(_messages(spark, tables_dir))


def with_ingest_seq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The arrival key of every message."""
    return messages.with_ingest_seq(_messages(spark, tables_dir))


def message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location-topic messages that cannot be stored, with the reason."""
    return messages.message_rejects(_messages(spark, tables_dir))


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribe to the message table as a stream and return everything read."""
    out = fresh_dir(spark, "read-messages")
    source = tables.stream_table(spark, tables_dir, "location_messages")
    q = (source.writeStream.format("parquet").option("checkpointLocation", f"{out}/_checkpoint")
         .trigger(availableNow=True).start(f"{out}/messages"))
    _await(q)
    return spark.read.parquet(f"{out}/messages")


def stream_ingest_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the message stream into a ping log; returns the stored pings."""
    out = fresh_dir(spark, "stream-ingest-messages")
    source = tables.stream_table(spark, tables_dir, "location_messages")
    _await(streams.stream_ingest_messages(source, f"{out}/ping_log", f"{out}/rejects", f"{out}/_checkpoint"))
    return log.read_log(spark, f"{out}/ping_log")


def messages_to_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the messages into a ping log, then summarise that log."""
    out = fresh_dir(spark, "messages-to-summary")
    classified = messages.classify_messages(_messages(spark, tables_dir))
    log.append_pings(messages.stored_pings(classified), f"{out}/ping_log")
    messages.rejected_messages(classified).write.mode("append").parquet(f"{out}/rejects")
    return summary.daily_state_summary(log.read_log(spark, f"{out}/ping_log"))


# ---- ping log ------------------------------------------------------------

def append_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every ping to a new log and read it back."""
    out = fresh_dir(spark, "append-pings")
    log.append_pings(_ping_log(spark, tables_dir), out)
    return log.read_log(spark, out)


def encode_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ping as a wire message."""
    return messages.encode_pings(_ping_log(spark, tables_dir)).select("ingest_seq", "value")


def replay_log_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay stored pings as messages keyed by order and read them back."""
    out = fresh_dir(spark, "replay")
    publish_messages(message_rows(messages.encode_pings(_ping_log(spark, tables_dir))), out, mode="overwrite")
    return spark.read.parquet(out).select("ingest_seq", "key", "value")


def to_export_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ping as an export record."""
    p = _ping_log(spark, tables_dir)
    return p.select("ingest_seq", jsonf.to_export_json(p).alias("record"))


def filter_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pings of the stuck-phone order."""
    return filters.filter_order(_ping_log(spark, tables_dir), HOT_ORDER_ID)


def filter_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pings of 2026-03-15, half-open on timestamp."""
    return filters.filter_day(_ping_log(spark, tables_dir), "timestamp", DAY)


def filter_run_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The closed window of run 2026-03-16."""
    return filters.filter_run_window(_ping_log(spark, tables_dir), RUN)


def project_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six ping fields of every ping."""
    return filters.project_pings(_ping_log(spark, tables_dir))


def derive_event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar date of every ping."""
    return filters.derive_event_date(_ping_log(spark, tables_dir))


def as_lake_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ping cast to the raw table's declared types."""
    return filters.as_lake_types(_ping_log(spark, tables_dir))


def day_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day of the log as text with its half-open bounds."""
    days = (_ping_log(spark, tables_dir).where(F.col("timestamp").isNotNull())
            .select(F.date_format(F.to_date("timestamp"), "yyyy-MM-dd").alias("day")).distinct())
    lo, hi = day_bounds_columns(F.col("day"))
    return days.select("day", lo.alias("lo"), hi.alias("hi"))


def enrich_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pings joined to couriers, written as a further lake layer and read back."""
    out = fresh_dir(spark, "enriched")
    enriched = joins.enrich_pings(_ping_log(spark, tables_dir), tables.read_table(spark, tables_dir, "couriers"))
    enriched.hint("rebalance", F.col("event_date")).write.mode("overwrite").partitionBy("event_date").parquet(out)
    return spark.read.parquet(out).select(*enriched.columns)


# ---- last location -------------------------------------------------------

def _lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "lookup_requests")


def last_location_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last-arrived ping of every order."""
    return last_location.last_location_per_order(_ping_log(spark, tables_dir))


def last_location_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The endpoint's reply for the stuck-phone order's key."""
    return last_location.single_lookup(spark, _ping_log(spark, tables_dir), str(HOT_ORDER_ID))


def lookup_last_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed lookup answered at once."""
    return last_location.lookup_last_locations(_lookups(spark, tables_dir), _ping_log(spark, tables_dir))


def lookup_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed lookup's JSON reply."""
    return last_location.lookup_response(lookup_last_locations(spark, tables_dir))


def lookup_hot_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most requested orders of each day with their last location."""
    return last_location.lookup_hot_orders(_lookups(spark, tables_dir), _ping_log(spark, tables_dir))


def validate_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict per lookup key."""
    return validate.validate_lookups(_lookups(spark, tables_dir))


def parse_order_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order id each lookup key names."""
    return validate.parse_order_id(_lookups(spark, tables_dir))


def stream_last_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live last locations from the log as a stream; returns the final state."""
    out = fresh_dir(spark, "stream-last-location")
    source = tables.stream_table(spark, tables_dir, "ping_log")
    _await(streams.stream_last_location(source, f"{out}/updates", f"{out}/_checkpoint"))
    return streams.current_last_locations(spark, f"{out}/updates")


def stream_lookup_last_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookups answered as they stream in against a bucketed last-location table."""
    out = fresh_dir(spark, "stream-lookups")
    database = _database()
    lake.ensure_database(spark, database, out)
    latest = streams.last_location_table(spark, _ping_log(spark, tables_dir), f"{out}/latest",
                                         f"{database}.last_locations")
    source = tables.stream_table(spark, tables_dir, "lookup_requests")
    _await(streams.stream_lookup_last_locations(source, latest, f"{out}/answers", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/answers")


# ---- paging and counting -------------------------------------------------

def count_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of 2026-03-15."""
    return parts.count_day(_ping_log(spark, tables_dir), "timestamp", DAY)


def count_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the log."""
    return parts.count_all(_ping_log(spark, tables_dir))


def count_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and export parts per day."""
    return parts.count_parts(_ping_log(spark, tables_dir))


def assign_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's export part within its day."""
    return parts.assign_parts(_ping_log(spark, tables_dir))


def export_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page 2 (size 10) of 2026-03-15, newest arrival first."""
    return parts.export_page(_ping_log(spark, tables_dir), "timestamp", DAY, PAGE_PART, PAGE_SIZE)


def export_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logical export parts of every day of the ping log descriptor."""
    spec = _spec(spark, tables_dir, PING_LOG_SPEC_ID)
    return parts.export_manifest(_ping_log(spark, tables_dir), spec.schema_name, spec.table_name,
                                 spec.incremental_field, spec.rows_per_file)


# ---- export --------------------------------------------------------------

def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table the couriers descriptor names, every row and field."""
    return tables.scan_table(spark, tables_dir, tables.read_table(spark, tables_dir, "export_specs"),
                             COURIERS_SPEC_ID)


def write_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole log written as gzipped JSON Lines and read back."""
    out = fresh_dir(spark, "jsonl")
    jsonl_io.write_jsonl(_ping_log(spark, tables_dir), out, 10000)
    return jsonl_io.read_jsonl(spark, out, PING_LOG)


def write_raw_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One day written to its raw run folder and read back through the lake."""
    root = fresh_dir(spark, "raw-run")
    spec = _spec(spark, tables_dir, PING_LOG_SPEC_ID)
    rows = filters.filter_day(_ping_log(spark, tables_dir), spec.incremental_field, DAY)
    exports.write_raw_run(rows, root, spec, DAY)
    back = spark.read.schema(with_fields(PING_LOG, ("run", T.DateType()))).options(
        **jsonf.EXPORT_JSON_OPTIONS).json(lake.raw_table_path(root, spec.schema_name, spec.table_name))
    return back.select("run", *PING_LOG_COLUMNS)


def export_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ping log's 2026-03-15 exported to the raw layer and read back."""
    root = fresh_dir(spark, "export-day")
    spec = _spec(spark, tables_dir, PING_LOG_SPEC_ID)
    path = exports.export_day(spark, _ping_log(spark, tables_dir), spec, DAY, root)
    back = exports.read_export(spark, path, PING_LOG, DAY, with_file_name=True)
    return back.select("run", "file_name", *PING_LOG_COLUMNS)


def export_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The couriers table exported whole into a run folder and read back."""
    root = fresh_dir(spark, "export-snapshot")
    spec = _spec(spark, tables_dir, COURIERS_SPEC_ID)
    source = tables.read_table(spark, tables_dir, spec.table_name)
    path = exports.export_day(spark, source, spec, DAY, root)
    back = exports.read_export(spark, path, COURIERS, DAY)
    return back.select("run", *[f.name for f in COURIERS.fields])


def export_all_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every descriptor's export of 2026-03-15, counted back per folder."""
    buckets = fresh_dir(spark, "buckets")
    specs = exports.specs_from_table(tables.read_table(spark, tables_dir, "export_specs"))
    counted = []
    for spec in specs:
        root = exports.bucket_root(buckets, spec.bucket)
        source = tables.read_table(spark, tables_dir, spec.table_name)
        path = exports.export_day(spark, source, spec, DAY, root)
        back = spark.read.text(path).where(F.col("value") != "").select(F.col("_metadata.file_name").alias("f"))
        counted.append(back.agg(F.count(F.lit(1)).alias("n_records"), F.count_distinct("f").alias("n_files"))
                       .select(F.lit(spec.spec_id).cast("int").alias("spec_id"), F.lit(DAY).alias("run"),
                               "n_records", "n_files"))
    out = counted[0]
    for df in counted[1:]:
        out = out.unionByName(df)
    return out


def backfill_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day of March exported to its run; records read back per run."""
    root = fresh_dir(spark, "backfill")
    spec = _spec(spark, tables_dir, PING_LOG_SPEC_ID)
    exports.export_days(spark, _ping_log(spark, tables_dir), spec, BACKFILL_FIRST, BACKFILL_LAST, root)
    back = spark.read.schema("ingest_seq BIGINT, run DATE").json(
        lake.raw_table_path(root, spec.schema_name, spec.table_name))
    counts = back.groupBy("run").agg(F.count(F.lit(1)).alias("n_records"))
    days = spark.sql(f"SELECT explode(sequence(DATE '{BACKFILL_FIRST}', DATE '{BACKFILL_LAST}')) AS run")
    return days.join(counts, "run", "left").select("run", F.coalesce("n_records", F.lit(0)).alias("n_records"))


def lake_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day of the log exported to its run folder and all read back."""
    root = fresh_dir(spark, "round-trip")
    spec = _spec(spark, tables_dir, PING_LOG_SPEC_ID)
    path = exports.export_all_days(_ping_log(spark, tables_dir), spec, root)
    back = spark.read.schema(with_fields(PING_LOG, ("run", T.DateType()))).options(**jsonf.EXPORT_JSON_OPTIONS).json(path)
    return back.select("run", *PING_LOG_COLUMNS)


def reconcile_export_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows per day against the raw lake records of that day's run."""
    archived = archive.archived_keys_from_lines(tables.read_table(spark, tables_dir, "export_lines"))
    return archive.reconcile_export_counts(_ping_log(spark, tables_dir), archived)


# ---- streams over the log ------------------------------------------------

def stream_treated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Treated rows written as the log streams in; returns what was written."""
    out = fresh_dir(spark, "stream-treated")
    source = tables.stream_table(spark, tables_dir, "ping_log")
    _await(streams.stream_treated(source, f"{out}/treated", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/treated").select(
        "order_id", "deliverer_id", "delivery_state", "timestamp", "latitude", "longitude", "run")


def stream_daily_state_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily state summary maintained over the log as a stream."""
    out = fresh_dir(spark, "stream-summary")
    source = tables.stream_table(spark, tables_dir, "ping_log")
    _await(streams.stream_daily_state_summary(source, f"{out}/summary", f"{out}/_checkpoint"))
    return streams.current_summary(spark, f"{out}/summary")


def stream_courier_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every courier's working sessions, kept current over the log as a stream."""
    out = fresh_dir(spark, "stream-sessions")
    source = tables.stream_table(spark, tables_dir, "ping_log")
    _await(streams.stream_courier_sessions(source, f"{out}/slots", f"{out}/_checkpoint"))
    return streams.current_courier_sessions(spark, f"{out}/slots")


# ---- places --------------------------------------------------------------

def resample_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order's position at each ten-second mark of one common clock."""
    return tracks.resample_tracks(_ping_log(spark, tables_dir))


def nearest_couriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three other couriers who were nearest when each order started."""
    return nearest.nearest_couriers(_ping_log(spark, tables_dir))


def waiting_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The places where couriers stand and wait."""
    return waiting.waiting_places(_ping_log(spark, tables_dir))


# ---- warehouse and history -----------------------------------------------

def lookup_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The position that was known when each lookup came, and how old it was."""
    return freshness.lookup_freshness(tables.read_table(spark, tables_dir, "lookup_requests"), _ping_log(spark, tables_dir))


def predict_arrival_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted arrival at every ping since 2026-03-22, learned from earlier deliveries."""
    return arrivals.predict_arrival_times(_ping_log(spark, tables_dir), PREDICT_FROM)


def active_counts_by_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active couriers and orders in the 1, 7 and 28 days up to each day, estimated from daily sketches."""
    path = fresh_dir(spark, "daily-sketches")
    activity.write_daily_sketches(_ping_log(spark, tables_dir), path)
    return activity.active_counts_by_range(spark.read.parquet(path))


def ping_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many pings of each day break each rule that pings should keep."""
    return quality.ping_quality_report(_ping_log(spark, tables_dir), tables.read_table(spark, tables_dir, "couriers"))


def build_delivery_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the fact table and its dimensions; returns deliveries with their courier's attributes."""
    pings, couriers = _ping_log(spark, tables_dir), tables.read_table(spark, tables_dir, "couriers")
    facts, dimension, _ = star.build_delivery_star(spark, pings, couriers, fresh_dir(spark, "delivery-star"), _database())
    attributes = spark.table(dimension).select("deliverer_id", "vehicle", "home_city")
    return spark.table(facts).join(joins.broadcast_if_small(attributes), "deliverer_id", "left").select(
        "order_id", "deliverer_id", "date_deliver", "started_at", "arrived_at", "n_pings", "vehicle", "home_city")


def complete_ping_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ping that the log or the raw lake holds, once, read back from the lake's history layer."""
    lines = tables.read_table(spark, tables_dir, "export_lines")
    path, _ = history.write_ping_history(spark, _ping_log(spark, tables_dir), lines, fresh_dir(spark, "ping-history"))
    return spark.read.parquet(path).drop("event_date")
