"""Standalone quarters and calendar-true sums against a plain search over reported spans."""

import datetime as dt
import random

from ledgerlens.operators.quarters import calendar_ttm, standalone_quarters
from tests.builders import D

VALUES = "cik long, line string, period_start date, period_end date, val double"
DAY = dt.timedelta(days=1)


def plain_quarters(spans):
    """All of one company and line: {end: (start, val, source)}."""
    length = lambda s, e: (e - s).days + 1

    def parts(start, end):
        """(values used, days of the first, sum) of every way to make up the span."""
        out = []
        todo = [(start, 0, None, 0.0)]
        while todo:
            at, n, first, total = todo.pop()
            for (s, e), v in spans.items():
                if s == at and e <= end and n < 3:
                    step = (e + DAY, n + 1, first or length(s, e), total + v)
                    out += [(step[1], -step[2], step[3])] if e == end else []
                    todo.append(step)
        return out

    found = {}
    for (s, e), v in spans.items():
        if 80 <= length(s, e) <= 100:
            found.setdefault(e, []).append((1, s, s, v, "reported"))
        if length(s, e) > 100:
            for n in range(80, 101):
                start = e - (n - 1) * DAY
                if start > s and length(s, start - DAY) <= 300 and (ways := parts(s, start - DAY)):
                    found.setdefault(e, []).append((0, start, s, v - min(ways)[2], "derived"))
    return {e: (best[1], best[3], best[4]) for e, rows in found.items() for best in [max(rows)]}


def test_quarters_equal_a_plain_search(spark):
    r = random.Random(6)
    rows, expected = [], {}
    for cik in range(60):
        ends = [D(2022, 1, 1) + dt.timedelta(days=91 * i + (r.choice((0, 0, 0, 7)) if i % 4 == 0 else 0)) for i in range(10)]
        spans = {}
        for a in range(9):
            for b in range(a + 1, min(a + 5, 10)):
                if r.random() < 0.35:
                    spans[ends[a] + DAY, ends[b]] = float(r.randrange(-50, 200))
        rows += [(cik, "revenue", s, e, v) for (s, e), v in spans.items()]
        expected |= {(cik, e): q for e, q in plain_quarters(spans).items()}
    got = standalone_quarters(spark.createDataFrame(rows, VALUES)).collect()
    assert {(q.cik, q.quarter_end): (q.quarter_start, q.val, q.source) for q in got} == expected
    assert {q.source for q in got} == {"reported", "derived"}


def test_fourth_quarter_and_trailing_year_of_52_weeks(spark):
    """A made-up retailer: three quarters of 13 weeks, then only the year of 52."""
    ends = [D(2024, 2, 3) + dt.timedelta(days=91 * i) for i in range(5)]
    rows = [(1, line, ends[i] + DAY, ends[i + 1], float(v)) for line, base in (("revenue", 10), ("operating_income", 3), ("da", 1))
            for i, v in enumerate((base, base + 1, base + 2))]
    rows += [(1, "revenue", ends[0] + DAY, ends[4], 50.0), (1, "operating_income", ends[0] + DAY, ends[4], 15.0)]
    quarters = standalone_quarters(spark.createDataFrame(rows, VALUES)).persist()
    last = quarters.where("line = 'revenue'").orderBy("quarter_end").collect()[-1]
    assert (last.quarter_start, last.quarter_end, last.val, last.source) == (ends[3] + DAY, ends[4], 17.0, "derived")
    ttm, = calendar_ttm(quarters).collect()
    assert (ttm.revenue_end, ttm.ttm_revenue, ttm.revenue_derived_quarters, ttm.ttm_ebitda) == (ends[4], 50.0, 1, None)
