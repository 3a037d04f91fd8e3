"""Universe-wide queries: approximate quantiles within their rank error, and the
ingest report adding up to the scanned observations."""

import math

from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.operators import comps as comps_ops
from ledgerlens.plans.context import Filings
from tests.conftest import data_dir


def test_quantiles_within_rank_error(spark):
    source = data_dir("sf0.01")
    f = Filings(spark, source)
    measures = comps_ops.member_measures(f.companies.select("ticker").distinct(), f.companies, f.kpis(), f.quotes)
    got = jobs.universe_multiple_quantiles_job(spark, source).collect()
    for multiple in ("ev_revenue", "ev_ebitda"):
        values = sorted(r[0] for r in measures.select(multiple).where(F.col(multiple).isNotNull()).collect())
        rows = [r for r in got if r.multiple == multiple]
        assert len(rows) == 5
        n = len(values)
        for r in rows:
            assert r.n == n
            target = math.ceil(r.q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == r.value]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1
