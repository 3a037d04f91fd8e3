"""Each job against reference SQL run by DuckDB over the same tables."""

import pytest

from ledgerlens import jobs
from ledgerlens.operators import reference_sql as ref
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, duck_for

CASES = {
    "fact_append": (jobs.fact_append_job, ref.FACT_APPEND_SQL),
    "form_filter": (jobs.form_filter_job, ref.FORM_FILTER_SQL),
    "latest_per_end": (jobs.latest_per_end_job, ref.LATEST_PER_END_SQL),
    "latest_fact_for_period": (jobs.latest_fact_for_period_job, ref.LATEST_FACT_FOR_PERIOD_SQL),
    "best_unit": (jobs.best_unit_job, ref.BEST_UNIT_SQL),
    "tag_to_line": (jobs.tag_to_line_job, ref.TAG_TO_LINE_SQL),
    "line_coalesce": (jobs.line_coalesce_job, ref.LINE_COALESCE_SQL),
    "statement_history": (jobs.statement_history_job, ref.STATEMENT_HISTORY_SQL),
    "period_ends": (jobs.period_ends_job, ref.PERIOD_ENDS_SQL),
    "trailing_values": (jobs.trailing_values_job, ref.TRAILING_VALUES_SQL),
    "ttm_revenue": (jobs.ttm_revenue_job, ref.TTM_REVENUE_SQL),
    "ttm_ebitda": (jobs.ttm_ebitda_job, ref.TTM_EBITDA_SQL),
    "latest_balances": (jobs.latest_balances_job, ref.LATEST_BALANCES_SQL),
    "ttm_window_detail": (jobs.ttm_window_detail_job, ref.TTM_WINDOW_DETAIL_SQL),
    "latest_annual_lines": (jobs.latest_annual_lines_job, ref.LATEST_ANNUAL_LINES_SQL),
    "quarter_gaps": (jobs.quarter_gaps_job, ref.QUARTER_GAPS_SQL),
    "summed_total_debt": (jobs.summed_total_debt_job, ref.SUMMED_TOTAL_DEBT_SQL),
    "restatement_changes": (jobs.restatement_changes_job, ref.RESTATEMENT_CHANGES_SQL),
    "mixed_unit_periods": (jobs.mixed_unit_periods_job, ref.MIXED_UNIT_PERIODS_SQL),
    "amendment_overrides": (jobs.amendment_overrides_job, ref.AMENDMENT_OVERRIDES_SQL),
    "unmapped_tag_usage": (jobs.unmapped_tag_usage_job, ref.UNMAPPED_TAG_USAGE_SQL),
    "company_fact_profile": (jobs.company_fact_profile_job, ref.COMPANY_FACT_PROFILE_SQL),
    "filing_index": (jobs.filing_index_job, ref.FILING_INDEX_SQL),
    "duplicate_fact_report": (jobs.duplicate_fact_report_job, ref.DUPLICATE_FACT_REPORT_SQL),
    "mapping_change_impact": (jobs.mapping_change_impact_job, ref.MAPPING_CHANGE_IMPACT_SQL),
    "peer_set": (jobs.peer_set_job, ref.PEER_SET_SQL),
    "ticker_directory_scan": (jobs.ticker_directory_scan_job, ref.TICKER_DIRECTORY_SCAN_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    source = data_dir(folder)
    df = job(spark, source)
    cols = df.columns
    expected = rows_of_duck(duck_for(source), sql, cols)
    assert_same_rows(rows_of_spark(df, cols), expected, f"{name}@{folder}")


def test_tag_company_count_within_tolerance(spark):
    source = data_dir("sf0.01")
    df = jobs.tag_company_count_approx_job(spark, source)
    exact = dict(((t, g), n) for t, g, n in duck_for(source).sql(ref.TAG_COMPANY_COUNT_SQL).fetchall())
    got = {(r["taxonomy"], r["tag"]): r["n_companies"] for r in df.collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, k
