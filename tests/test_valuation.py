"""Valuation range, lineage and mapping impact: worked figures and the laws they keep."""

import math
from collections import defaultdict

import pytest

from ledgerlens import jobs
from ledgerlens.operators.projections import (
    dcf_valuation, driver_projections, historical_drivers, present_values, valuation_range,
)
from tests.conftest import data_dir

COMPS = "request_id long, target string, pos int, ev double, ttm_revenue double, ttm_ebitda double, ev_revenue double, ev_ebitda double"


def test_range_by_all_three_methods(spark):
    comps = spark.createDataFrame([
        (1, "AA", 0, 900.0, 100.0, -5.0, 9.0, None), (1, "AA", 1, None, None, None, 2.0, 7.0),
        (1, "AA", 2, None, None, None, 4.0, 8.0), (1, "AA", 3, None, None, None, -1.0, None),
        (2, "BB", 0, None, 10.0, 20.0, None, None),
    ], COMPS)
    companies = spark.createDataFrame([("AA", 1), ("BB", 2)], "ticker string, cik long")
    flows = spark.createDataFrame([(1, 1, 10.0), (1, 2, 20.0)], "cik long, horizon int, fcf double")
    got = {(r.request_id, r.method): (r.low, r.mid, r.high, r.market_ev) for r in valuation_range(comps, companies, flows).collect()}
    value = lambda w, g: 10 / (1 + w) + 20 / (1 + w) ** 2 + 20 * (1 + g) / (w - g) / (1 + w) ** 2
    assert got[1, "ev_revenue"] == (200.0, 300.0, 400.0, 900.0)
    assert got[1, "ev_ebitda"] == (None, None, None, 900.0)
    assert all(math.isclose(a, b) for a, b in zip(got[1, "dcf"], (value(0.11, 0.02), value(0.10, 0.03), value(0.09, 0.04), 900.0)))
    assert {got[2, m] for m in ("ev_revenue", "ev_ebitda", "dcf")} == {(None,) * 4}
    with pytest.raises(ValueError):
        present_values(flows, {"pv": (0.03, 0.03)})


def test_dcf_names_what_is_missing(spark):
    end = "DATE'2023-12-31' AS period_end"
    lines = [(1, "revenue", 100.0), (1, "operating_income", 20.0), (1, "capex", 5.0), (2, "revenue", 100.0), (3, "cash", 7.0)]
    coalesced = spark.createDataFrame(lines, "cik long, line string, val double").selectExpr("*", "'FY' AS period", end)
    comps = spark.createDataFrame([(i, f"T{i}", 0, 50.0) for i in (1, 2, 3)], "request_id long, target string, pos int, market_cap double")
    companies = spark.createDataFrame([(f"T{i}", i) for i in (1, 2, 3)], "ticker string, cik long")
    kpis = spark.createDataFrame([(1, 1.0, None)], "cik long, cash double, total_debt double")
    got = dcf_valuation(driver_projections(coalesced), comps, companies, kpis, historical_drivers(coalesced)).collect()
    assert {r.request_id: (r.enterprise_value is None, r.missing, r.assumed_zero) for r in got} == {
        1: (False, None, ["da"]), 2: (True, "operating_income", None), 3: (True, "revenue", None)}
    flow = 20 * (1 - 0.21) - 5
    value = next(r.enterprise_value for r in got if r.request_id == 1)
    assert math.isclose(value, sum(flow / 1.1 ** h for h in range(1, 6)) + flow * 1.03 / 0.07 / 1.1 ** 5)


def test_range_middle_is_the_dcf_valuation(spark):
    source = data_dir("odd")
    mids = {r.request_id: r.mid for r in jobs.valuation_range_job(spark, source).where("method = 'dcf'").collect()}
    values = {r.request_id: r.enterprise_value for r in jobs.dcf_valuation_job(spark, source).collect()}
    assert mids == values and any(values.values())


def test_lineage_reproduces_the_comps(spark):
    source = data_dir("odd")
    items = defaultdict(lambda: defaultdict(list))
    for r in jobs.comps_lineage_job(spark, source).collect():
        items[r.request_id, r.pos, r.ticker][r.item].append(r.val)

    def total(of, quote, *filed):
        if quote in of:
            return of[quote][0]
        return sum(sum(of[f]) for f in filed) if all(f in of for f in filed) else None

    for r in jobs.comps_table_job(spark, source).collect():
        of = items[r.request_id, r.pos, r.ticker]
        ev = of["market_cap"][0] + sum(of["total_debt"]) - sum(of["cash"]) if of.get("market_cap") else None
        for got, want in ((total(of, "ttm_revenue", "revenue"), r.ttm_revenue), (ev, r.ev),
                          (total(of, "ttm_ebitda", "operating_income", "da"), r.ttm_ebitda)):
            assert got == want or math.isclose(got, want), (r, dict(of))


def test_mapping_change_laws(spark):
    source = data_dir("odd")
    assert jobs.mapping_change_impact_job(spark, source, "standard", "standard").isEmpty()
    there, back = (jobs.mapping_change_impact_job(spark, source, *names).collect()
                   for names in (("standard", "extended"), ("extended", "standard")))
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert sorted(map(str, ((*r[:4], r.change, r.old_val, r.old_tag, r.new_val, r.new_tag) for r in there))) == sorted(
        map(str, ((*r[:4], swapped[r.change], r.new_val, r.new_tag, r.old_val, r.old_tag) for r in back)))
    with pytest.raises(ValueError):
        jobs.mapping_change_impact_job(spark, source, "standard", "Extended")
