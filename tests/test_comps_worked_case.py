"""A hand-worked pack: facts to KPIs, comps, completeness, LBO and exports."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.operators.lbo import LBO_DEFAULTS, lbo_returns
from ledgerlens.plans import exports
from ledgerlens.session import new_work_dir
from tests.builders import D, base_tables, fact, payload, write_folder


@pytest.fixture(scope="module")
def case_dir(spark):
    facts = [
        fact(1, "Revenues", D(2023, 3, 31), "10-Q", D(2023, 5, 1), 100, "a1", pos=1),
        fact(1, "Revenues", D(2023, 6, 30), "10-Q", D(2023, 8, 1), 110, "a2", pos=2),
        fact(1, "Revenues", D(2023, 6, 30), "10-Q", D(2024, 8, 1), 115, "a3", pos=3),
        fact(1, "SalesRevenueNet", D(2023, 9, 30), "10-Q", D(2023, 11, 1), 120, "a4", pos=4),
        fact(1, "Revenues", D(2023, 12, 31), "10-K", D(2024, 2, 1), 480, "a5", pos=5),
        fact(1, "Revenues", D(2024, 3, 31), "10-Q", D(2024, 5, 1), 130, "a6", pos=6),
        fact(1, "SalesRevenueNet", D(2024, 3, 31), "10-Q", D(2024, 8, 1), 999, "a7", pos=7),
        fact(1, "Revenues", D(2024, 6, 30), "10-Q", D(2024, 8, 1), 140, "a8", pos=8),
        fact(1, "Revenues", D(2024, 6, 30), "10-Q/A", D(2024, 9, 1), 777, "a9", pos=9),
        fact(1, "OperatingIncomeLoss", D(2024, 3, 31), "10-Q", D(2024, 5, 1), 35, "a10", pos=10),
        fact(1, "OperatingIncomeLoss", D(2024, 6, 30), "10-Q", D(2024, 8, 1), 40, "a11", pos=11),
        fact(1, "DepreciationAndAmortization", D(2023, 3, 31), "10-Q", D(2023, 5, 1), 5, "a12", pos=12),
        fact(1, "DepreciationAndAmortization", D(2023, 3, 31), "10-Q", D(2024, 5, 1), None, "a13", pos=13),
        fact(1, "CashAndCashEquivalentsAtCarryingValue", D(2024, 3, 31), "10-Q", D(2024, 5, 1), 50, "a14", pos=14),
        fact(1, "DebtCurrent", D(2024, 6, 30), "10-Q", D(2024, 8, 1), 60, "a15", pos=15),
        fact(1, "LongTermDebtNoncurrent", D(2024, 6, 30), "10-Q", D(2024, 8, 1), 500, "a16", pos=16),
        fact(2, "Revenues", D(2023, 12, 31), "20-F", D(2024, 3, 1), 210, "b1", pos=17),
        fact(3, "Revenues", D(2024, 6, 30), "10-Q", D(2024, 8, 1), 0, "c1", pos=18),
    ]
    directory = [(1, "ALFA", "Alfa Inc"), (2, "BETA", "Beta plc"), (3, "GAMA", "Gama AG")]
    fetched = dt.datetime(2026, 12, 1)
    payloads = [
        ("ALFA", fetched, payload("ALFA", 10.0, 1000, 9999, 600, 90)),
        ("beta", fetched, payload("BETA", 4.0, 400, None, 200, -50)),
        ("GAMA", fetched, payload("GAMA", 1.0, 90, None, 300, None)),
    ]
    requests = [(1, "alfa", "beta, gama,,zzzz", dt.datetime(2026, 12, 2)), (2, "nope", "ALFA", dt.datetime(2026, 12, 2))]
    return write_folder(spark, base_tables(facts, directory, payloads, requests))


def test_comps_rows(spark, case_dir):
    rows = sorted(jobs.comps_table_job(spark, case_dir).collect(), key=lambda r: (r.request_id, r.pos))
    got = [(r.pos, r.ticker, r.price, r.market_cap, r.ev, r.ttm_revenue, r.ttm_ebitda, r.ev_revenue, r.ev_ebitda)
           for r in rows]
    assert got == [
        (0, "ALFA", 10.0, 1000.0, 1010.0, 505.0, 80.0, 2.0, 12.625),
        (1, "BETA", 4.0, 400.0, 400.0, 200.0, -50.0, 2.0, -8.0),
        (2, "GAMA", 1.0, 90.0, 90.0, 0.0, None, None, None),
        (3, "ZZZZ", None, None, None, None, None, None, None),
    ]
    assert {r.request_id for r in rows} == {1}


def test_kpis(spark, case_dir):
    k = {r.cik: r for r in jobs.kpi_table_job(spark, case_dir).collect()}
    assert (k[1].ttm_revenue, k[1].ttm_ebitda, k[1].cash, k[1].total_debt) == (505.0, 80.0, 50.0, 60.0)
    assert (k[2].ttm_revenue, k[2].ttm_ebitda, k[2].cash, k[2].total_debt) == (None, None, None, None)
    assert k[3].ttm_revenue == 0.0


def test_lineage(spark, case_dir):
    rows = [r for r in jobs.comps_lineage_job(spark, case_dir).collect()]
    alfa = sorted((r.item, r.rank, r.source, r.val, r.accn) for r in rows if r.pos == 0)
    assert alfa == [
        ("cash", 1, "filings", 50.0, "a14"), ("da", 1, "filings", 5.0, "a12"), ("market_cap", 1, "quote", 1000.0, None),
        ("operating_income", 1, "filings", 40.0, "a11"), ("operating_income", 2, "filings", 35.0, "a10"),
        ("price", 1, "quote", 10.0, None), ("revenue", 1, "filings", 140.0, "a8"), ("revenue", 2, "filings", 130.0, "a6"),
        ("revenue", 3, "filings", 120.0, "a4"), ("revenue", 4, "filings", 115.0, "a3"), ("total_debt", 1, "filings", 60.0, "a15"),
    ]
    beta = sorted((r.item, r.source, r.val, r.unit) for r in rows if r.pos == 1)
    assert beta == [("market_cap", "quote", 400.0, "USD"), ("price", "quote", 4.0, "USD"),
                    ("ttm_ebitda", "quote", -50.0, "USD"), ("ttm_revenue", "quote", 200.0, "USD")]
    assert not [r for r in rows if r.pos == 3 or r.request_id == 2]


def test_valuation_range(spark, case_dir):
    rows = {r.method: tuple(r)[2:] for r in jobs.valuation_range_job(spark, case_dir).collect()}
    # one positive revenue multiple among the peers (2.0), no positive EBITDA multiple, no annual income to project
    assert rows == {"ev_revenue": (1010.0, 1010.0, 1010.0, 1010.0), "ev_ebitda": (None, None, None, 1010.0), "dcf": (None, None, None, 1010.0)}


def test_model_sheets(spark, case_dir):
    rows = jobs.model_tables_export_job(spark, case_dir).orderBy("row_no").collect()
    sheet = lambda name: [list(r.cells) for r in rows if r.sheet == name]
    assert sheet("Summary")[:4] == [["Ticker", "ALFA"], ["Assumption", "Value"], ["WACC", "0.1"], ["Terminal_Growth", "0.03"]]
    assert sheet("Hist_FY")[1][:2] == ["2023-12-31", "480.0"] and len(sheet("Hist_Q")) == 6
    assert sheet("Comps")[1:3] == [["ALFA", "10.0", "1000.0", "1010.0", "505.0", "80.0", "2.0", "12.625"],
                                   ["BETA", "4.0", "400.0", "400.0", "200.0", "-50.0", "2.0", "-8.0"]]
    assert sheet("LBO")[1] == ["TTM EBITDA", "80.0"]
    assert [r[0] for r in sheet("LBO")[9:]] == [
        "Entry EV", "Entry Debt", "Entry Equity", "Exit EBITDA", "Exit EV", "Exit Debt", "Exit Equity", "MOIC", "Equity IRR"]
    assert sheet("LBO")[9][1] == "800.0"


def test_pack_documents(spark, case_dir):
    doc, = jobs.pack_json_export_job(spark, case_dir).collect()
    assert doc.request_id == 1 and "ALFA" in str(doc) and "ZZZZ" in str(doc)


def test_exports_write_few_files_per_target(spark):
    """Rows of a target lie in many partitions before the write, and in one file after it."""
    content = ["struct(1D AS ttm_revenue) AS kpis", "array(struct('A' AS Ticker, cast(null AS double) AS EV)) AS comps"]
    docs = spark.range(400).repartition(40).selectExpr("id AS request_id", "concat('T', id % 3) AS ticker", *content)
    out = f"{new_work_dir(spark, 'test-export')}/json"
    exports.write_pack_json(docs, out)
    written = spark.read.text(out).select("ticker", "value", F.input_file_name().alias("file")).collect()
    assert len(written) == 400 and len({r.file for r in written}) == 3
    for r in written:
        doc = json.loads(r.value)
        assert doc == {"request_id": doc["request_id"], "ticker": r.ticker, "kpis": {"ttm_revenue": 1.0}, "comps": [{"Ticker": "A", "EV": None}]}
        assert r.ticker == f"T{doc['request_id'] % 3}"


def test_requests_of_a_large_target_are_split(spark, monkeypatch):
    monkeypatch.setattr(exports, "REQUESTS_PER_FILE", 100)
    docs = spark.range(1000).selectExpr("id AS request_id", "if(id < 50, 'SMALL', 'LARGE') AS ticker",
                                        "struct(1D AS ttm_revenue) AS kpis", "array(struct('A' AS ticker)) AS comps")
    out = f"{new_work_dir(spark, 'test-export')}/json"
    exports.write_pack_json(docs, out)
    written = spark.read.text(out).select("ticker", F.input_file_name().alias("file"))
    files = written.groupBy("ticker").agg(F.count("*"), F.countDistinct("file")).collect()
    assert sorted(map(tuple, files)) == [("LARGE", 950, 10), ("SMALL", 50, 1)]


def test_other_period_forms(spark, case_dir):
    got = jobs.form_filter_job(spark, case_dir, {"FY": ["20-F"], "Q": ["10-Q/A"]}).collect()
    assert sorted((r.cik, r.form, r.period) for r in got) == [(1, "10-Q/A", "Q"), (2, "20-F", "FY")]
    with pytest.raises(ValueError):
        jobs.form_filter_job(spark, case_dir, {"H1": ["6-K"]})


def test_completeness_and_status(spark, case_dir):
    c = jobs.comps_completeness_job(spark, case_dir).collect()
    assert [(r.request_id, r.n_incomplete, list(r.incomplete_tickers), r.passed) for r in c] == [
        (1, 2, ["GAMA", "ZZZZ"], False)
    ]
    status = {r.request_id: r for r in jobs.analyst_packs_job(spark, case_dir).collect()}
    assert (status[1].status, status[1].n_members, status[1].n_incomplete) == ("built", 4, 2)
    assert (status[2].status, status[2].target, status[2].n_incomplete) == ("unknown_target", "NOPE", None)


def test_every_scenario_of_a_long_table_is_valued(spark):
    comps = spark.createDataFrame([(1, "AA", 0, 10.0), (1, "BB", 1, 5.0)], "request_id long, target string, pos int, ttm_ebitda double")
    inputs = [f"cast(null AS double) AS {k}" for k in LBO_DEFAULTS if k != "entry_multiple"]
    scenarios = spark.range(10_001).selectExpr("cast(id AS string) AS scenario", "cast(id AS double) AS entry_multiple", *inputs)
    got = lbo_returns(comps, scenarios)
    assert got.count() == 10_001
    assert got.where("scenario = '10000'").first().entry_ev == 100_000.0
    assert lbo_returns(comps, scenarios.limit(0)).count() == 0


def test_lbo_default_scenario(spark, case_dir):
    r = jobs.lbo_returns_job(spark, case_dir).collect()[0]
    assert r.entry_ev == 800.0 and r.entry_debt == 400.0 and r.entry_equity == 400.0
    assert r.exit_ebitda == pytest.approx(107.058046, abs=1e-6)
    assert r.exit_ev == pytest.approx(1070.580462, abs=1e-6)
    assert r.exit_debt == pytest.approx(236.196, abs=1e-9)
    assert r.exit_equity == pytest.approx(834.384462, abs=1e-6)
    assert r.moic == pytest.approx(2.085961, abs=1e-6)
    assert r.irr == pytest.approx(0.158407, abs=1e-6)


def test_report_lines(spark, case_dir):
    lines = [r.text for r in sorted(jobs.pack_report_lines_job(spark, case_dir).collect(), key=lambda r: r.line_no)]
    assert lines[:6] == [
        "Analyst Pack: ALFA", "ttm_revenue: 505.0", "ttm_ebitda: 80.0", "cash: 50.0", "total_debt: 60.0",
        "Trading Comps",
    ]
    assert lines[7] == "ALFA | 10.0 | 1000.0 | 1010.0 | 505.0 | 80.0 | 2.0 | 12.625"
    assert lines[10] == "ZZZZ | nan | nan | nan | nan | nan | nan | nan"


def test_peer_summary(spark, case_dir):
    r = jobs.comps_peer_summary_job(spark, case_dir).collect()[0]
    assert (r.target_ev_revenue, r.n_ev_revenue, r.median_ev_revenue) == (2.0, 1, 2.0)
    assert (r.n_ev_ebitda, r.median_ev_ebitda) == (1, -8.0)
