"""Joins of pings to other tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast to every task only when it has at most this many rows.
BROADCAST_MAX_ROWS = 1_000_000

COURIER_COLUMNS = ["display_name", "vehicle", "home_city", "is_active"]

# Pings with their courier's attributes, in DuckDB's dialect.
ENRICH_PINGS_SQL = """
SELECT p.*, c.display_name, c.vehicle, c.home_city, c.is_active
FROM ping_log p LEFT JOIN couriers c ON p.deliverer_id = c.deliverer_id
"""


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when a count proves it has at most ``max_rows``
    rows. Otherwise it is joined by shuffle, and adaptive execution may still
    broadcast it once its real size is measured."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def enrich_pings(pings: DataFrame, couriers: DataFrame, on: str = "deliverer_id",
                 columns: list[str] | None = None, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Every ping with its courier's attributes; pings without a courier match
    (null or unknown id) keep null attributes. Values are copied as stored.

    The dimension is broadcast when its row count is proven small, so a courier
    holding a large share of pings causes no skewed shuffle partition.
    """
    cols = columns or COURIER_COLUMNS
    dim = couriers.select(on, *cols)
    return pings.join(broadcast_if_small(dim, max_broadcast_rows), on, "left").select(*pings.columns, *cols)
