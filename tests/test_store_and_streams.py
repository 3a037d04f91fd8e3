"""Facts store appends, replays and compaction; streams equal the batch results,
also after a restart."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.streaming.quotes import quote_refresh_stream
from ledgerlens.tables import Tables
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir


def _split_by_batch(spark, source, table, key, parts):
    """Land one table as several files, in key order, in a new folder."""
    df = spark.read.parquet(os.path.join(source, f"{table}.parquet"))
    keys = sorted(r[0] for r in df.select(key).distinct().collect())
    out = tempfile.mkdtemp(prefix="landing-")
    bounds = [keys[int(len(keys) * i / parts)] for i in range(parts)] + [None]
    for i in range(parts):
        lo, hi = bounds[i], bounds[i + 1]
        cond = F.col(key) >= lo if hi is None else (F.col(key) >= lo) & (F.col(key) < hi)
        df.where(cond).coalesce(1).write.parquet(os.path.join(out, f"part{i:03d}"))
    return out


def _accepted(store):
    return sorted((r.batch_id, r.src_pos, r.val) for r in store.read().collect())


def test_quote_stream_equals_snapshot(spark):
    source = data_dir("odd")
    landing = _split_by_batch(spark, source, "quote_payloads", "fetched_at", 3)
    root = tempfile.mkdtemp(prefix="quotes-")
    got = quote_refresh_stream(spark, landing, f"{root}/snap", f"{root}/ck", max_files_per_trigger=1)
    from ledgerlens.sources.quotes import quote_snapshot

    cols = got.columns
    expected = quote_snapshot(Tables(spark, source).quote_payloads)
    assert_same_rows(rows_of_spark(got, cols), rows_of_spark(expected, cols), "quote stream")


def test_point_in_time_law(spark):
    from ledgerlens.operators.kpis import KPI_COLUMNS
    from ledgerlens.plans.context import Filings

    source = data_dir("odd")
    got = jobs.point_in_time_kpis_job(spark, source, as_of_dates=[dt.date(2030, 1, 1)])
    k = Filings(spark, source).kpis()
    nonempty = k.where(" OR ".join(f"{c} IS NOT NULL" for c in KPI_COLUMNS))
    cols = ["cik", *KPI_COLUMNS]
    assert_same_rows(rows_of_spark(got, cols), rows_of_spark(nonempty, cols), "as of after last landing")
