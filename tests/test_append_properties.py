"""Append rules against a plain-Python sequential replay on generated feeds, and
independence from the shuffle partition count."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.operators.facts import COLUMN_LIMITS, FACT_COLUMNS, append_status
from tests.builders import FACT_SCHEMA

ROW = st.tuples(
    st.sampled_from([1, 2]),                                   # cik
    st.sampled_from(["us-gaap", "x" * 33]),                    # taxonomy
    st.sampled_from(["Revenues", "Cash"]),                     # tag
    st.sampled_from(["USD", "EUR"]),                           # unit
    st.sampled_from([None, dt.date(2024, 1, 1)]),              # period_start
    st.sampled_from([dt.date(2024, 3, 31), dt.date(2024, 6, 30)]),  # period_end
    st.sampled_from([None, 2024]),                             # fy
    st.sampled_from([None, "Q1"]),                             # fp
    st.sampled_from(["10-Q", None, "10-K"]),                   # form
    st.sampled_from([None, dt.date(2024, 5, 1)]),              # filed
    st.sampled_from([None, "a-1", "a-2"]),                     # accn
    st.sampled_from([None]),                                   # frame
    st.sampled_from([None, 1.0, 2.0]),                         # val
    st.sampled_from([1, 2, 3]),                                # batch_id
)


def replay(rows):
    """Sequential reference of the append rules (arrival order, copies adjacent)."""
    keys, stored = set(), []
    out = []
    for r in sorted(rows, key=lambda r: (r[13], r[14])):
        values = dict(zip(FACT_COLUMNS, r[:13]))
        if any(values[c] is not None and len(values[c]) > n for c, n in COLUMN_LIMITS.items()):
            status = "too_long"
        elif values["accn"] is not None:
            key = tuple(values[c] for c in ("cik", "taxonomy", "tag", "unit", "period_end", "accn"))
            status = "duplicate_key" if key in keys else "accepted"
            keys.add(key)
        else:
            earlier = any(b < r[13] and s == r[:13] for s, b in stored)
            status = "duplicate_row" if earlier else "accepted"
        if status == "accepted":
            stored.append((r[:13], r[13]))
        out.append((r[13], r[14], status))
    return Counter(out)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=25), st.lists(st.integers(0, 24), max_size=6))
def test_append_status_matches_replay(spark, rows, copies):
    feed = [r + (i,) for i, r in enumerate(rows)]
    feed += [feed[i] for i in copies if i < len(feed)]  # identical deliveries
    rows_with_landing = [r + (dt.datetime(2025, 1, r[13]),) for r in feed]
    df = spark.createDataFrame(rows_with_landing, FACT_SCHEMA)
    got = Counter((r.batch_id, r.src_pos, r.status) for r in append_status(df).collect())
    assert got == replay(feed)


def test_partition_count_does_not_matter(spark):
    import os

    from tests.conftest import data_dir

    df = spark.read.parquet(os.path.join(data_dir("odd"), "fact_rows.parquet"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = Counter(tuple(r) for r in append_status(df).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = Counter(tuple(r) for r in append_status(df).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
