"""Pairing each row with the previous row of the same key.

A window over a whole key puts all of its rows on one task, and one order or
courier can hold a large share of the pings. Rows are therefore windowed
within (key, time bucket); the first row of each bucket takes the last row of
the key's previous non-empty bucket from a per-bucket table, which holds one
row per bucket and is windowed per key instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, key: str, bucket: Column, order: Sequence[str],
                  carry: Sequence[str]) -> DataFrame:
    """``df`` plus ``prev_<c>`` for every column ``c`` of ``carry``: the
    values of the previous row of the same ``key`` in ``order`` (null for a
    key's first row).

    ``bucket`` must not decrease along ``order`` within a key (a time bucket
    of the first ``order`` column, for example), so that rows of earlier
    buckets come earlier.
    """
    rows = df.withColumn("_bucket", bucket)
    ordering = [F.col(c) for c in order]
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(*ordering)
    rows = rows.withColumn("_first", F.row_number().over(in_bucket) == 1)
    for c in carry:
        rows = rows.withColumn(f"_lag_{c}", F.lag(c).over(in_bucket))
    last = rows.groupBy(key, "_bucket").agg(
        F.max_by(F.struct(*carry), F.struct(*ordering)).alias("_last"))
    by_bucket = Window.partitionBy(key).orderBy("_bucket")
    before = last.select(key, "_bucket", F.lag("_last").over(by_bucket).alias("_before"))
    paired = rows.join(before, [key, "_bucket"])
    prev = [F.when(F.col("_first"), F.col("_before")[c]).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}")
            for c in carry]
    return paired.select(*df.columns, *prev)
