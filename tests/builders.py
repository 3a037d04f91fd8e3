"""Small hand-built input folders for tests.  All companies, tickers, filings
and quotes here are made up for the tests."""

import datetime as dt
import json
import os
import tempfile

D = dt.date

FACT_SCHEMA = (
    "cik long, taxonomy string, tag string, unit string, period_start date, period_end date, fy int, "
    "fp string, form string, filed date, accn string, frame string, val double, batch_id long, "
    "src_pos long, landed_at timestamp"
)

STANDARD_RULES = [
    ("revenue", 0, 0, "Revenues"), ("revenue", 0, 1, "SalesRevenueNet"),
    ("cogs", 1, 0, "CostOfRevenue"), ("cogs", 1, 1, "CostOfGoodsAndServicesSold"),
    ("sga", 2, 0, "SellingGeneralAndAdministrativeExpense"),
    ("da", 3, 0, "DepreciationDepletionAndAmortization"), ("da", 3, 1, "DepreciationAndAmortization"),
    ("operating_income", 4, 0, "OperatingIncomeLoss"), ("net_income", 5, 0, "NetIncomeLoss"),
    ("interest_expense", 6, 0, "InterestExpense"), ("income_tax", 7, 0, "IncomeTaxExpenseBenefit"),
    ("capex", 8, 0, "PaymentsToAcquirePropertyPlantAndEquipment"),
    ("capex", 8, 1, "PaymentsToAcquireProductiveAssets"),
    ("cash", 9, 0, "CashAndCashEquivalentsAtCarryingValue"),
    ("total_debt", 10, 0, "DebtCurrent"), ("total_debt", 10, 1, "LongTermDebtCurrent"),
    ("total_debt", 10, 2, "LongTermDebtNoncurrent"),
]


def fact(cik, tag, end, form, filed, val, accn, batch=1, pos=0, unit="USD", start=None):
    landed = dt.datetime(2025, 1, 1) if batch == 1 else dt.datetime(2025, 1, 1) + dt.timedelta(days=batch)
    return (cik, "us-gaap", tag, unit, start, end, None, None, form, filed, accn, None,
            None if val is None else float(val), batch, pos, landed)


def write_folder(spark, tables: dict) -> str:
    """Write {name: (rows, schema)} as <name>.parquet files in a new folder."""
    root = tempfile.mkdtemp(prefix="ledgerlens-case-")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def base_tables(facts, directory, payloads, requests, scenarios=None):
    ts = dt.datetime(2026, 1, 5, 6)
    return {
        "fact_rows": (facts, FACT_SCHEMA),
        "ticker_directory": (
            [(cik, t, name, str(i), ts) for i, (cik, t, name) in enumerate(directory)],
            "cik_str long, ticker string, title string, entry_key string, landed_at timestamp",
        ),
        "quote_payloads": (payloads, "ticker string, fetched_at timestamp, payload string"),
        "pack_requests": (requests, "request_id long, target string, peers string, requested_at timestamp"),
        "lbo_scenarios": (
            scenarios or [("base", 10.0, 5.0, 0.085, 5.0, 10.0, 0.06, 0.10)],
            "scenario string, entry_multiple double, debt_multiple double, interest_rate double, "
            "years double, exit_multiple double, growth double, paydown double",
        ),
        "tag_mappings": (
            [("standard", line, pos, prio, "us-gaap", tag) for line, pos, prio, tag in STANDARD_RULES],
            "mapping_name string, line string, line_pos int, priority int, taxonomy string, tag string",
        ),
        "unit_ranks": (
            [("standard", "USD", 0), ("standard", "USD/shares", 1), ("standard", "shares", 2)],
            "mapping_name string, unit string, unit_rank int",
        ),
        "companyfacts_docs": ([], "file_name string, landed_at timestamp, body string"),
        "submissions_docs": ([], "file_name string, landed_at timestamp, body string"),
    }


def payload(ticker, price, mcap, ev, revenue, ebitda, currency="USD"):
    return json.dumps({
        "ticker": ticker,
        "fast_info": {"lastPrice": price, "marketCap": mcap, "currency": currency},
        "info": {"enterpriseValue": ev, "totalRevenue": revenue, "ebitda": ebitda},
    })
