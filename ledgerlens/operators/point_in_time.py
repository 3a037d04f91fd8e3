"""KPIs as the store would have answered on past dates.

For an as-of date D the store holds the batches landed before the day after D
(00:00 UTC).  Append statuses depend only on earlier arrivals, so accepted-ness
never changes with D; only which accepted rows are visible does.

Instead of re-running resolution once per date (a copy of the feed per date),
each resolution group keeps only the winner of every landing bucket (the as-of
date a row first becomes visible), takes a running maximum across buckets, and
expands each winner over the dates until the next change.  Line coalescing and
the KPI aggregates then run once over (as_of, cik) keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.operators import kpis as kpi_ops
from ledgerlens.operators.facts import with_period
from ledgerlens.operators.resolution import GROUP, resolution_key, with_unit_rank
from ledgerlens.sources.mappings import DEFAULT_MAPPING


def default_as_of_dates() -> list[dt.date]:
    """Every 31 December from 2012 to 2026."""
    return [dt.date(y, 12, 31) for y in range(2012, 2027)]


def point_in_time_kpis(
    facts: DataFrame, rules: DataFrame, unit_ranks: DataFrame,
    as_of_dates=None, mapping_name: str = DEFAULT_MAPPING,
) -> DataFrame:
    """(as_of, cik) KPIs from accepted ``facts`` (which carry ``landed_at``)."""
    dates = sorted(set(as_of_dates or default_as_of_dates()))
    asof = F.array(*[F.lit(d) for d in dates])
    # landing day in UTC, independent of the session time zone
    landed_day = F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / 86400).cast("int"))
    v = with_unit_rank(
        with_period(facts).where((F.col("period") == "Q") & F.col("val").isNotNull()),
        unit_ranks, mapping_name,
    ).withColumn("bucket", F.array_min(F.filter(asof, lambda d: d >= landed_day)))
    v = v.where(F.col("bucket").isNotNull())

    payload = F.struct(resolution_key().alias("k"), F.struct("val", "tag", "unit", "accn", "filed").alias("p"))
    per_bucket = v.groupBy(*GROUP, "bucket").agg(F.max(payload).alias("best"))
    w = Window.partitionBy(*GROUP).orderBy("bucket")
    running = per_bucket.select(
        *GROUP, "bucket",
        F.max("best").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("win"),
        F.lead("bucket").over(w).alias("next_bucket"),
    )
    expanded = running.select(
        *GROUP,
        F.explode(F.filter(asof, lambda d: (d >= F.col("bucket")) & (
            F.col("next_bucket").isNull() | (d < F.col("next_bucket"))))).alias("as_of"),
        F.col("win.p.val").alias("val"),
    )
    mapped = expanded.join(rules, ["taxonomy", "tag"]).repartition("cik")
    coalesced = mapped.groupBy("as_of", "cik", "period", "line", "period_end").agg(
        F.min_by("val", "priority").alias("val")
    )
    out = kpi_ops.company_kpis(coalesced, keys=("as_of", "cik"))
    return out.where(
        F.col("ttm_revenue").isNotNull() | F.col("ttm_ebitda").isNotNull()
        | F.col("cash").isNotNull() | F.col("total_debt").isNotNull()
    ).select("as_of", "cik", *kpi_ops.KPI_COLUMNS)
