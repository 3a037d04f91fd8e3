"""Directory upsert and quote normalisation against plain-Python replays."""

import datetime as dt
import json
import math
import random
import re

import pytest

from ledgerlens import jobs
from ledgerlens.operators.companies import directory_sync
from tests.conftest import data_dir, duck_for

FOLDERS = ["odd", "sf0.01"]


def replay_directory(rows):
    """Sequential reference: apply entries in (landed_at, entry_key) order."""
    holder, state, conflicts = {}, {}, []
    for landed_at, key, cik, ticker, title in sorted(rows, key=lambda r: (r[0], int(r[1]))):
        t = ticker.upper()
        if holder.get(t) not in (None, cik):
            conflicts.append((landed_at, key, cik, t, holder[t]))
            continue
        prev = state.get(cik)
        if prev and prev[0] != t and holder.get(prev[0]) == cik:
            del holder[prev[0]]
        holder[t] = cik
        state[cik] = (t, title)
    return {c: v for c, v in state.items()}, conflicts


@pytest.mark.parametrize("folder", FOLDERS)
def test_company_upsert_matches_replay(spark, folder):
    source = data_dir(folder)
    rows = duck_for(source).sql(
        "SELECT DISTINCT landed_at, entry_key, cik_str, ticker, title FROM ticker_directory"
    ).fetchall()
    expected, conflicts = replay_directory(rows)
    got = {r.cik: (r.ticker, r.name) for r in jobs.company_upsert_job(spark, source).collect()}
    assert got == expected
    got_conf = sorted((r.entry_key, r.cik, r.ticker, r.holder_cik) for r in jobs.ticker_conflicts_job(spark, source).collect())
    assert got_conf == sorted((k, c, t, h) for _, k, c, t, h in conflicts)
    tickers = [t for t, _ in got.values()]
    assert len(tickers) == len(set(tickers))


_NUM = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


def _to_float(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return float(v)
    if isinstance(v, (int, float)):
        f = float(v)
    elif isinstance(v, str) and _NUM.match(v):
        f = float(v)
    else:
        return None
    return None if math.isnan(f) or math.isinf(f) else f


def _first(d, keys):
    for k in keys:
        if d.get(k):
            return d.get(k)
    return d.get(keys[-1])


def normalize(text):
    try:
        doc = json.loads(text)
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return (None,) * 6
    fi = doc.get("fast_info") if isinstance(doc.get("fast_info"), dict) else {}
    info = doc.get("info") if isinstance(doc.get("info"), dict) else {}
    price = _to_float(_first(fi, ["last_price", "lastPrice", "regularMarketPrice", "regular_market_price"]))
    mcap = _to_float(_first(fi, ["market_cap", "marketCap"]))
    cur = _first(fi, ["currency", "currencySymbol", "currency_code"])
    ev_raw = info.get("enterpriseValue")
    ev = _to_float(ev_raw) if ev_raw else mcap
    return (price, mcap, None if cur is None else str(cur), ev,
            _to_float(info.get("totalRevenue")), _to_float(info.get("ebitda")))


@pytest.mark.parametrize("folder", FOLDERS)
def test_quote_normalize_matches_python(spark, folder):
    source = data_dir(folder)
    raw = duck_for(source).sql("SELECT ticker, fetched_at, payload FROM quote_payloads").fetchall()
    expected = sorted((t.upper(), f.replace(tzinfo=None), *normalize(p)) for t, f, p in raw)
    got = sorted(
        (r.ticker, r.fetched_at, r.price, r.market_cap, r.currency, r.ev, r.ttm_revenue, r.ttm_ebitda)
        for r in jobs.quote_normalize_job(spark, source).collect()
    )
    assert len(got) == len(expected)
    for g, e in zip(sorted(got, key=repr), sorted(expected, key=repr)):
        assert g == e


DIRECTORY = "landed_at timestamp, entry_key string, cik_str long, ticker string, title string"


def _same_as_replay(spark, rows):
    companies, conflicts = directory_sync(spark.createDataFrame(rows, DIRECTORY))
    expected, ignored = replay_directory(rows)
    assert {r.cik: (r.ticker, r.name) for r in companies.collect()} == expected
    assert sorted((r.landed_at, r.entry_key, r.cik, r.ticker, r.holder_cik) for r in conflicts.collect()) == sorted(ignored)
    return len(ignored)


def test_contested_tickers_in_any_order(spark):
    """Made-up directories in which few tickers go round among companies over several landings."""
    r = random.Random(1)
    rows = [(dt.datetime(2026, 1, 1 + landing), str(i), 100 * group + r.randrange(6), f"t{group}-{r.randrange(4)}", f"{landing}/{i}")
            for landing in range(4) for group in range(40) for i in range(group * 10, group * 10 + 8)]
    assert _same_as_replay(spark, rows) > 100


def test_one_ticker_of_very_many_companies(spark):
    """A made-up directory whose blank ticker links 100,000 companies, some of which move on."""
    r = random.Random(2)
    rows = [(dt.datetime(2026, 1, 1), str(i), i % 100_000, r.choice(("", "", f"t{i % 70_000}")), "x") for i in range(130_000)]
    assert _same_as_replay(spark, rows) > 50_000
