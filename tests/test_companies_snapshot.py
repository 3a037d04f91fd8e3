"""The companies snapshot is written by several tasks, each with its own range of companies."""

from ledgerlens.plans.ingest import ticker_sync
from ledgerlens.session import new_work_dir


def test_snapshot_is_split_by_company(spark):
    entries = spark.range(200).selectExpr(
        "id AS cik_str", "concat('T', id) AS ticker", "concat('Company ', id) AS title",
        "CAST(id AS string) AS entry_key", "timestamp'2026-01-01' AS landed_at")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        companies = ticker_sync(spark, entries, new_work_dir(spark, "snapshot-test"))
    finally:
        spark.conf.set(setting, before)
    ranges = sorted(tuple(r) for r in companies.groupBy("_metadata.file_path").agg({"cik": "min"}).select("min(cik)").collect())
    assert companies.count() == 200 and len(ranges) > 1
