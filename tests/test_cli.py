import datetime as dt

from pyspark.sql import functions as F

from pinglake.__main__ import main
from pinglake.sources import lake


def test_export_then_refresh(spark, sf0001, workdir):
    source = f"{sf0001}/ping_log.parquet"
    assert main(["export", "--source", source, "--schema", "courier_ops", "--table", "ping_log",
                 "--field", "timestamp", "--day", "2026-03-15", "--lake-root", workdir]) == 0
    assert main(["refresh", "--lake-root", workdir, "--run", "2026-03-16", "--database", "lake_cli_test"]) == 0
    raw = lake.read_raw(spark, lake.raw_table_path(workdir, "courier_ops", "ping_log"))
    want = spark.read.parquet(source).where(F.to_date("timestamp") == dt.date(2026, 3, 15)).count()
    assert raw.count() == want
    assert spark.table("lake_cli_test.daily_state_summary").count() > 0
