"""Filing coverage, peer suggestions and the comps change bridge: worked rows, a plain search, and laws."""

import datetime as dt
import json
import math

from ledgerlens import jobs
from ledgerlens.operators import peers
from ledgerlens.operators.coverage import filing_coverage
from ledgerlens.operators.peers import peer_suggestions
from ledgerlens.plans.context import Filings
from ledgerlens.sources.submissions import submissions_scan
from tests.builders import D
from tests.conftest import data_dir


def test_filing_coverage(spark):
    """Made-up filing lists: an older one is superseded, a repeated number counts once."""
    def body(*filings):
        accn, form, date = zip(*filings)
        return json.dumps({"cik": "1", "filings": {"recent": {"accessionNumber": accn, "form": form, "filingDate": date}}})

    older = body(("z", "10-K", "2001-01-01"))
    newer = body(("a", "10-K", "2024-02-01"), ("b", "10-Q", "2023-05-01"), ("b", "10-K", "2023-06-01"), ("c", "8-K", "2023-01-01"),
                 (None, "10-K", "2022-06-01"), ("d", "10-K/A", "2023-01-02"))
    docs = spark.createDataFrame([
        ("CIK0000000001.json", dt.datetime(2026, 1, 1), older), ("CIK0000000001.json", dt.datetime(2026, 1, 2), newer),
        ("CIK0000000001.json", dt.datetime(2026, 1, 3), "<html>"), ("CIK0000000002.json", dt.datetime(2026, 1, 2), "{}"),
    ], "file_name string, landed_at timestamp, body string")
    filings = spark.createDataFrame([
        (1, "a", ["10-K"], D(2024, 2, 2), 7), (1, "c", ["10-K"], D(2023, 1, 1), 5), (1, "x", ["10-Q", "8-K"], D(2023, 1, 1), 3),
        (1, "old", ["10-Q"], D(2022, 1, 1), 3), (1, "y", ["8-K"], D(2024, 1, 1), 3), (2, "a", ["10-K"], D(2024, 1, 1), 1),
        (3, "a", ["10-K"], D(2024, 1, 1), 1),
    ], "cik long, accn string, forms array<string>, first_filed date, n_facts long")
    got = sorted(tuple(r) for r in filing_coverage(submissions_scan(docs), filings).collect())
    assert got == [(1, "a", "stored", "10-K", D(2024, 2, 1), 7), (1, "b", "missing", "10-Q", D(2023, 5, 1), 0),
                   (1, "x", "unlisted", None, D(2023, 1, 1), 3)]


def test_peers_equal_a_plain_search(spark):
    f = Filings(spark, data_dir("odd"))
    facts, kpis = f.facts(ciks=f.companies).persist(), f.kpis(f.companies).persist()
    targets = f.resolved_members.where("pos = 0 AND cik IS NOT NULL").select("cik")
    got = sorted(tuple(r) for r in peer_suggestions(facts, f.companies, kpis, targets, k=4).collect())

    concepts, revenue = {}, {r.cik: r.ttm_revenue for r in kpis.collect()}
    for cik, *concept in facts.select("cik", "taxonomy", "tag").distinct().collect():
        concepts.setdefault(cik, set()).add(tuple(concept))
    seen = [c for own in concepts.values() for c in own]
    single = {c for c in set(seen) if seen.count(c) == 1}
    tickers = {r.cik: r.ticker for r in f.companies.collect()}
    want = []
    for target in {r.cik for r in targets.collect()} & set(concepts):
        own, size, scored = concepts[target] - single, revenue.get(target), []
        for cik in set(concepts) - {target}:
            other = concepts[cik] - single
            fits = not (size and size > 0) or (revenue.get(cik) is not None and size / 3 <= revenue[cik] <= size * 3)
            if fits and own & other:
                scored.append((-len(own & other) / len(own | other), cik))
        want += [(target, i, cik, tickers[cik], -s) for i, (s, cik) in enumerate(sorted(scored)[:4], 1)]
    assert got == sorted(want)


def test_peers_of_many_blocks(spark, monkeypatch, capsys):
    """Invented companies, many of them equally similar; compared pairs stay inside the tasks."""
    monkeypatch.setattr(peers, "COMPANIES_PER_BLOCK", 7, raising=False)
    monkeypatch.setattr(peers, "TARGETS_PER_BLOCK", 3, raising=False)
    own = {cik: {c for c in range(1, 9) if cik % c == 0} for cik in range(1, 41)}
    revenue = {cik: [None, 0.0, -5.0, 10.0, 30.0, 31.0, 90.0][cik % 7] for cik in own}
    facts = spark.createDataFrame([(cik, "us-gaap", str(c)) for cik, cs in own.items() for c in cs], "cik long, taxonomy string, tag string")
    companies = spark.createDataFrame([(cik, f"T{cik}") for cik in own], "cik long, ticker string")
    kpis = spark.createDataFrame(list(revenue.items()), "cik long, ttm_revenue double")
    targets = companies.where("cik <= 14")
    found = peer_suggestions(facts, companies, kpis, targets, k=5)
    want = []
    for target in range(1, 15):
        size = revenue[target]
        fits = [c for c in own if c != target and (not size or size < 0 or (revenue[c] is not None and size / 3 <= revenue[c] <= size * 3))]
        best = sorted((-len(own[target] & own[c]) / len(own[target] | own[c]), c) for c in fits)[:5]
        want += [(target, i, c, f"T{c}", -s) for i, (s, c) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in found.collect()) == want
    found.explain()
    assert "FlatMapCoGroupsInArrow" in capsys.readouterr().out


def test_change_bridge_laws(spark):
    source = data_dir("odd")
    assert jobs.comps_change_bridge_job(spark, source, D(2026, 12, 10), D(2026, 12, 10)).isEmpty()
    comps = {(r.request_id, r.pos): r.asDict() for r in jobs.comps_table_job(spark, source).collect()}
    rows = jobs.comps_change_bridge_job(spark, source, D(2025, 6, 1), D(2030, 1, 1)).collect()
    known = [r for r in rows if r.quote_effect is not None and r.filing_effect is not None]
    assert known and all(math.isclose(r.quote_effect + r.filing_effect, r.new_val - r.old_val, rel_tol=1e-6, abs_tol=1e-6) for r in known)
    for r in rows:  # long after the last landing the new state is the comps table
        now = comps[r.request_id, r.pos][r.item]
        assert r.new_val == now or math.isclose(r.new_val, now)
    assert {r.item for r in rows} >= {"price", "ttm_revenue", "ev"}
