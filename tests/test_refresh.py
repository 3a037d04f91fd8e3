"""Refreshing an existing store: day by day equals all at once, and repeats add nothing."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from ledgerlens.operators.kpis import KPI_COLUMNS, company_kpis
from ledgerlens.plans.ingest import landing_day, universe_refresh

FIRST = 10_000


def _refresh(f, store, kpis, day):
    t = f.tables
    return universe_refresh(store, kpis, f.companies, t.companyfacts_docs, day, FIRST, t.tag_mappings, t.unit_ranks).collect()


def test_landing_day_is_utc(spark):
    at = spark.createDataFrame([(1767225599,), (1767225600,)], "s long").select(F.timestamp_seconds("s").alias("landed_at"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [r[0] for r in at.select(landing_day()).collect()] == [dt.date(2025, 12, 31), dt.date(2026, 1, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
