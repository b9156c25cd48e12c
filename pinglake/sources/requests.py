"""Landed ingest and lookup requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pinglake.functions.json import EXPORT_JSON_OPTIONS
from pinglake.schemas import LOCATION_REQUESTS, LOOKUP_REQUESTS


def read_requests(spark: SparkSession, path: str, streaming: bool = False,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Read landed request records (JSON Lines of ``request_id, received_at,
    body``) with an explicit schema, as a batch or as a stream. Body text is
    kept exactly, white space and line breaks included."""
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(LOCATION_REQUESTS).options(**EXPORT_JSON_OPTIONS).option("mode", "PERMISSIVE")
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(path)


def read_lookups(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Read landed lookup requests (JSON Lines of ``request_id, requested_at, key``)."""
    reader = spark.readStream if streaming else spark.read
    return reader.schema(LOOKUP_REQUESTS).options(**EXPORT_JSON_OPTIONS).json(path)
