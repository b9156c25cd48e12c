"""Loading lake tables into a relational database for reporting tools."""

from __future__ import annotations

from pyspark.sql import DataFrame


def load_warehouse(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Create or replace ``table`` over JDBC with the rows of ``df``.

    ``truncate`` keeps the table definition when the database allows it; a
    rerun replaces the contents rather than appending. A failed load raises.
    """
    (df.write.mode("overwrite").format("jdbc")
     .option("url", url).option("dbtable", table).option("truncate", "true")
     .options(**(properties or {}))
     .save())
