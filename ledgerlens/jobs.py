"""Runnable jobs: each takes a SparkSession and the folder holding the landed
tables, and returns the result as a DataFrame.

These are the entry points a data team schedules; the operators they wire
together live in ``ledgerlens.operators``, ``ledgerlens.sources`` and
``ledgerlens.plans``.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import comps as comps_ops
from ledgerlens.operators import kpis as kpi_ops
from ledgerlens.operators import members as member_ops
from ledgerlens.operators.facts import with_period
from ledgerlens.operators.lbo import lbo_returns, lbo_sensitivity_grid
from ledgerlens.operators.resolution import best_unit, latest_fact_for_period, tag_to_line
from ledgerlens.plans.context import Filings
from ledgerlens.sources.directory import ticker_directory_scan
from ledgerlens.sources.mappings import mapping_table
from ledgerlens.sources.quotes import quote_normalize
from ledgerlens.tables import Tables


# --- requests and quotes -------------------------------------------------------------

def peer_set_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordered member list of every pack request."""
    return member_ops.peer_set(Tables(spark, source_dir).pack_requests)


def ticker_resolve_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every requested member with its company's cik (NULL when unknown)."""
    return Filings(spark, source_dir).resolved_members


def unknown_tickers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requested targets and peers that match no company."""
    f = Filings(spark, source_dir)
    return member_ops.unknown_tickers(f.members, f.companies)


def quote_normalize_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed quote of every vendor payload."""
    return quote_normalize(Tables(spark, source_dir).quote_payloads)


def quote_lookup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One quote per distinct requested ticker from the latest payload."""
    f = Filings(spark, source_dir)
    return comps_ops.member_quotes(member_ops.member_tickers(f.members), f.quotes)


def fundamentals_fallback_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing revenue and EBITDA per requested ticker, filled from quotes when missing."""
    return comps_ops.fundamentals_fallback(Filings(spark, source_dir).measures)


def enterprise_value_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enterprise value per requested ticker."""
    return comps_ops.enterprise_value(Filings(spark, source_dir).measures)


def valuation_multiples_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """EV/Revenue and EV/EBITDA per requested ticker."""
    return comps_ops.valuation_multiples(Filings(spark, source_dir).measures)


def comps_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trading comps of every request at once."""
    return Filings(spark, source_dir).comps


def comps_completeness_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per request: members lacking trailing revenue or EBITDA."""
    return comps_ops.comps_completeness(Filings(spark, source_dir).comps)


def comps_peer_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per request: target multiples beside the peer medians."""
    return comps_ops.comps_peer_summary(Filings(spark, source_dir).comps)


def comps_currency_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comps rows priced or reported in something other than US dollars."""
    f = Filings(spark, source_dir)
    coalesced = f.member_coalesced
    units = comps_ops.trailing_revenue_units(
        kpi_ops.trailing_values(coalesced), kpi_ops.quarterly_lines(coalesced)
    )
    return comps_ops.comps_currency_check(f.comps, f.measures, units)


def universe_multiple_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quantiles of EV/Revenue and EV/EBITDA over every company."""
    f = Filings(spark, source_dir)
    tickers = f.companies.select("ticker").distinct()
    measures = comps_ops.member_measures(tickers, f.companies, f.kpis(), f.quotes)
    return comps_ops.multiple_quantiles(measures)


# --- directory --------------------------------------------------------------------

def ticker_directory_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every directory entry with its landing and position."""
    return ticker_directory_scan(Tables(spark, source_dir).ticker_directory)


def company_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Companies after applying every directory entry in order."""
    return Filings(spark, source_dir).companies


def ticker_conflicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Directory entries ignored because another company held the ticker."""
    return Filings(spark, source_dir).conflicts


# --- facts and statements -----------------------------------------------------------

def fact_append_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the feed to a new facts store; the append status of every landed row."""
    from ledgerlens.plans.store import FactStore
    from ledgerlens.session import new_work_dir

    return FactStore(spark, new_work_dir(spark, "facts-store")).append(Tables(spark, source_dir).fact_rows)


def form_filter_job(spark: SparkSession, source_dir: str, period_forms: dict[str, list[str]] | None = None) -> DataFrame:
    """Stored facts labelled FY or Q by exact form; ``period_forms`` lists the forms of either."""
    return with_period(Filings(spark, source_dir).facts(), period_forms).select(
        "batch_id", "src_pos", "cik", "taxonomy", "tag", "unit", "period_end", "form", "period"
    )


def facts_for_tag_job(spark: SparkSession, source_dir: str, keys: DataFrame | None = None) -> DataFrame:
    """Every stored version of the given (cik, taxonomy, tag) keys; default us-gaap Revenues."""
    f = Filings(spark, source_dir)
    if keys is None:
        facts = f.facts((F.col("taxonomy") == "us-gaap") & (F.col("tag") == "Revenues"))
    else:
        k = keys.select("cik", "taxonomy", "tag").distinct()
        facts = f.facts(ciks=k).join(k, ["cik", "taxonomy", "tag"], "left_semi")
    return facts


def tag_to_line_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored facts with the statement lines their tags feed."""
    f = Filings(spark, source_dir)
    from ledgerlens.operators.facts import concept_filter_for
    return tag_to_line(f.facts(concept_filter_for(f.rules)), f.tables.tag_mappings, f.mapping_name)


def latest_per_end_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restatement-resolved value of every concept and period end."""
    return Filings(spark, source_dir).resolved(mapped_only=False)


def latest_fact_for_period_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest fact per concept, unit and period end (NULL filing dates first)."""
    return latest_fact_for_period(Filings(spark, source_dir).facts())


def best_unit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preferred unit of every concept."""
    f = Filings(spark, source_dir)
    return best_unit(f.facts(), f.tables.unit_ranks, f.mapping_name)


def line_coalesce_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statement-line values with lineage for every company."""
    return Filings(spark, source_dir).coalesced()


def mapping_table_job(spark: SparkSession, source_dir: str, mapping_name: str = "standard") -> DataFrame:
    """Rules of one named mapping with its unit preferences."""
    t = Tables(spark, source_dir)
    return mapping_table(t.tag_mappings, t.unit_ranks, mapping_name)


# --- KPIs ------------------------------------------------------------------------------

def trailing_values_job(spark: SparkSession, source_dir: str, n: int = kpi_ops.TRAILING_N) -> DataFrame:
    """Newest n quarterly values per company and line."""
    return kpi_ops.trailing_values(Filings(spark, source_dir).coalesced(), n)


def ttm_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing revenue per company."""
    return kpi_ops.ttm_revenue(Filings(spark, source_dir).coalesced())


def ttm_ebitda_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing EBITDA per company."""
    return kpi_ops.ttm_ebitda(Filings(spark, source_dir).coalesced())


def latest_balances_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest quarterly cash and debt per company."""
    return kpi_ops.latest_balances(Filings(spark, source_dir).coalesced())


def kpi_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four KPIs of every company in the directory."""
    return Filings(spark, source_dir).kpi_table()


def ttm_window_detail_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which quarterly values each trailing KPI used."""
    return kpi_ops.ttm_window_detail(Filings(spark, source_dir).coalesced())


# --- LBO ------------------------------------------------------------------------------

def lbo_returns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyout returns of every comps target under every scenario."""
    f = Filings(spark, source_dir)
    return lbo_returns(f.comps, f.tables.lbo_scenarios)


def lbo_sensitivity_grid_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """MOIC and IRR over an entry x exit multiple grid for every comps target."""
    return lbo_sensitivity_grid(spark, Filings(spark, source_dir).comps)


# --- statements and audits ----------------------------------------------------------

def statement_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide annual and quarterly statement histories of every company."""
    from ledgerlens.operators.statements import statement_history
    from ledgerlens.sources.mappings import STANDARD_LINES

    return statement_history(Filings(spark, source_dir).coalesced(), STANDARD_LINES)


def period_ends_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct period ends per company and period kind, newest first."""
    from ledgerlens.operators.statements import period_ends

    return period_ends(Filings(spark, source_dir).facts())


def latest_annual_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest annual value per company and line."""
    from ledgerlens.operators.statements import latest_annual_lines

    return latest_annual_lines(Filings(spark, source_dir).coalesced())


def summed_total_debt_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opt-in debt: all resolved debt tags summed per period end."""
    from ledgerlens.operators.statements import DEBT_TAGS, summed_total_debt

    f = Filings(spark, source_dir)
    concept = (F.col("taxonomy") == "us-gaap") & F.col("tag").isin(*DEBT_TAGS)
    return summed_total_debt(f.facts(concept), f.tables.unit_ranks, f.mapping_name)


def quarter_gaps_job(spark: SparkSession, source_dir: str, min_days: int = 200) -> DataFrame:
    """Gaps in quarterly revenue series longer than min_days."""
    from ledgerlens.operators.statements import quarter_gaps

    return quarter_gaps(Filings(spark, source_dir).coalesced(), min_days)


def restatement_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Concept period ends whose value changed across filings."""
    from ledgerlens.operators.audits import restatement_changes

    f = Filings(spark, source_dir)
    return restatement_changes(f.facts(), f.tables.unit_ranks, f.mapping_name)


def amendment_overrides_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Later, different amendment values that the statements ignore."""
    from ledgerlens.operators.audits import amendment_overrides
    from ledgerlens.operators.resolution import latest_per_end

    f = Filings(spark, source_dir)
    facts = f.facts()
    return amendment_overrides(facts, latest_per_end(facts, f.tables.unit_ranks, f.mapping_name))


def mixed_unit_periods_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Concept period ends reported in several units."""
    from ledgerlens.operators.audits import mixed_unit_periods

    f = Filings(spark, source_dir)
    return mixed_unit_periods(f.facts(), f.tables.unit_ranks, f.mapping_name)


def unmapped_tag_usage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usage of every concept the standard mapping does not use."""
    from ledgerlens.operators.audits import unmapped_tag_usage

    f = Filings(spark, source_dir)
    return unmapped_tag_usage(f.facts(), f.rules)


def company_fact_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-company overview of the facts store."""
    from ledgerlens.operators.audits import company_fact_profile

    return company_fact_profile(Filings(spark, source_dir).facts())


def tag_company_count_approx_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct companies per concept over the raw feed."""
    from ledgerlens.operators.audits import tag_company_count_approx

    return tag_company_count_approx(Tables(spark, source_dir).fact_rows)


def filing_index_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per filing in the facts store."""
    from ledgerlens.operators.audits import filing_index

    return filing_index(Filings(spark, source_dir).facts())


def duplicate_fact_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact keys with rejected duplicates."""
    from ledgerlens.operators.audits import duplicate_fact_report

    return duplicate_fact_report(Tables(spark, source_dir).fact_rows)


def point_in_time_kpis_job(spark: SparkSession, source_dir: str, as_of_dates=None) -> DataFrame:
    """KPIs as of each past date, from the batches landed by then."""
    from ledgerlens.operators.facts import concept_filter_for
    from ledgerlens.operators.point_in_time import point_in_time_kpis

    f = Filings(spark, source_dir)
    facts = f.facts(concept_filter_for(f.rules), extra=("landed_at",))
    return point_in_time_kpis(facts, f.rules, f.tables.unit_ranks, as_of_dates, f.mapping_name)


# --- documents ------------------------------------------------------------------------

def companyfacts_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observations of every readable company-facts landing, as text; unreadable files
    are written to ``quarantine_files`` in a new folder under ``spark.checkpoint.dir``."""
    from ledgerlens.session import new_work_dir
    from ledgerlens.sources.companyfacts import companyfacts_scan, unreadable_documents

    docs = Tables(spark, source_dir).companyfacts_docs
    unreadable_documents(docs).write.parquet(f"{new_work_dir(spark, 'companyfacts')}/quarantine_files")
    return companyfacts_scan(docs).drop("doc_pos")


def fact_typing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed observations that pass every rule."""
    from ledgerlens.sources.companyfacts import companyfacts_scan, fact_typing

    return fact_typing(companyfacts_scan(Tables(spark, source_dir).companyfacts_docs))


def fact_quarantine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observations failing a rule, with the reason."""
    from ledgerlens.sources.companyfacts import companyfacts_scan, fact_quarantine

    return fact_quarantine(companyfacts_scan(Tables(spark, source_dir).companyfacts_docs))


def submissions_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Submissions documents keyed by company, uninterpreted."""
    from ledgerlens.sources.submissions import submissions_scan

    return submissions_scan(Tables(spark, source_dir).submissions_docs)


# --- stores, snapshots and exports -----------------------------------------------------

def _feed_store(spark: SparkSession, source_dir: str, purpose: str):
    """A new facts store holding the accepted rows of the whole feed."""
    from ledgerlens.plans.store import FactStore
    from ledgerlens.session import new_work_dir

    store = FactStore(spark, new_work_dir(spark, purpose))
    store.append(Tables(spark, source_dir).fact_rows)
    return store


def ticker_sync_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sync the directory into a new companies snapshot and return it."""
    from ledgerlens.plans.ingest import ticker_sync
    from ledgerlens.session import new_work_dir

    return ticker_sync(spark, Tables(spark, source_dir).ticker_directory, new_work_dir(spark, "companies"))


def facts_compaction_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the store from the feed, compact it, and return the compacted facts."""
    store = _feed_store(spark, source_dir, "facts-store")
    store.compact()
    return store.read()


def universe_ingest_job(spark: SparkSession, source_dir: str, tickers: str | None = None) -> DataFrame:
    """Load company-facts documents of the requested tickers into a store built from the feed."""
    from ledgerlens.plans.ingest import universe_ingest

    t = Tables(spark, source_dir)
    store = _feed_store(spark, source_dir, "facts-store")
    first = t.fact_rows.agg(F.max("batch_id")).first()[0] or 0
    companies = Filings(spark, source_dir).companies
    return universe_ingest(spark, store, companies, t.companyfacts_docs, int(first), tickers)


def universe_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh a store built from the feed with the company documents of each landing day in turn."""
    from functools import reduce

    from ledgerlens.plans.ingest import landing_day, universe_refresh
    from ledgerlens.plans.store import VersionedTable

    t = Tables(spark, source_dir)
    store = _feed_store(spark, source_dir, "refreshed-store")
    first = t.fact_rows.agg(F.max("batch_id")).first()[0] or 0
    kpis, companies = VersionedTable(spark, f"{store.root}/kpis"), Filings(spark, source_dir).companies
    days = [r.day for r in t.companyfacts_docs.select(landing_day().alias("day")).distinct().orderBy("day").collect()]
    reports = [universe_refresh(store, kpis, companies, t.companyfacts_docs, day, int(first), t.tag_mappings, t.unit_ranks) for day in days]
    if not reports:
        return spark.createDataFrame([], "run_date date, cik long, accepted long, ttm_revenue double, ttm_ebitda double, "
                                         "cash double, total_debt double, kpis_changed boolean")
    return reduce(DataFrame.unionByName, reports)


def pack_json_export_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nested pack documents of every comps request, also written per target."""
    from ledgerlens.plans import exports
    from ledgerlens.session import new_work_dir

    f = Filings(spark, source_dir)
    work = new_work_dir(spark, "pack-json")
    exports.pack_documents(f.comps, f.member_kpi_table()).write.parquet(f"{work}/documents")
    docs = spark.read.parquet(f"{work}/documents")
    exports.write_pack_json(docs, f"{work}/json")
    return docs


def pack_report_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report text lines of every comps request."""
    from ledgerlens.plans import exports

    f = Filings(spark, source_dir)
    return exports.pack_report_lines(f.comps, f.member_kpi_table())


def model_tables_export_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model sheet rows of every comps request, also written per target."""
    from ledgerlens.operators.statements import statement_history
    from ledgerlens.plans import exports
    from ledgerlens.session import new_work_dir
    from ledgerlens.sources.mappings import STANDARD_LINES

    f = Filings(spark, source_dir)
    history = statement_history(f.member_coalesced, STANDARD_LINES)
    work = new_work_dir(spark, "model-sheets")
    exports.model_tables(f.comps, history, f.companies, f.tables.lbo_scenarios, STANDARD_LINES).write.parquet(f"{work}/rows")
    sheets = spark.read.parquet(f"{work}/rows")
    exports.write_model_tables(sheets, f.comps, f"{work}/model")
    return sheets


def analyst_packs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build every analyst pack in one job and return the status per request."""
    from ledgerlens.plans.packs import analyst_packs
    from ledgerlens.session import new_work_dir

    return analyst_packs(Filings(spark, source_dir), new_work_dir(spark, "packs"))


# --- streams ----------------------------------------------------------------------------

def fact_feed_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the flat feed into a new store and return its accepted rows."""
    from ledgerlens.session import new_work_dir
    from ledgerlens.streaming.facts import fact_feed_stream

    root = new_work_dir(spark, "feed-stream")
    store = fact_feed_stream(spark, source_dir, f"{root}/store", f"{root}/checkpoint", "fact_rows.parquet")
    return store.read()


def kpi_incremental_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the feed and keep the KPI table current; return the final table."""
    from ledgerlens.session import new_work_dir
    from ledgerlens.streaming.facts import kpi_incremental

    t = Tables(spark, source_dir)
    root = new_work_dir(spark, "kpi-stream")
    return kpi_incremental(
        spark, source_dir, f"{root}/store", f"{root}/kpis", f"{root}/checkpoint",
        t.tag_mappings, t.unit_ranks, file_pattern="fact_rows.parquet",
    )


def universe_ingest_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream company-facts landings into a store built from the feed."""
    from ledgerlens.session import new_work_dir
    from ledgerlens.streaming.facts import universe_ingest_stream

    t = Tables(spark, source_dir)
    store = _feed_store(spark, source_dir, "ingest-stream")
    first = t.fact_rows.agg(F.max("batch_id")).first()[0] or 0
    return universe_ingest_stream(
        spark, source_dir, store, Filings(spark, source_dir).companies,
        f"{store.root}/checkpoint", int(first), file_pattern="companyfacts_docs.parquet",
    )


def quote_refresh_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream vendor payloads into the current-quote snapshot."""
    from ledgerlens.session import new_work_dir
    from ledgerlens.streaming.quotes import quote_refresh_stream

    root = new_work_dir(spark, "quote-stream")
    return quote_refresh_stream(
        spark, source_dir, f"{root}/snapshot", f"{root}/checkpoint", file_pattern="quote_payloads.parquet"
    )


# --- valuation extensions -----------------------------------------------------------------

def standalone_quarters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every quarter's own value per company and line, derived where only longer periods were reported."""
    from ledgerlens.operators.facts import concept_filter_for
    from ledgerlens.operators.quarters import reported_values, standalone_quarters

    f = Filings(spark, source_dir)
    return standalone_quarters(reported_values(f.facts(concept_filter_for(f.rules)), f.rules, f.tables.unit_ranks, f.mapping_name))


def calendar_ttm_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar-true trailing twelve months of revenue and EBITDA per company."""
    from ledgerlens.operators.quarters import calendar_ttm

    return calendar_ttm(standalone_quarters_job(spark, source_dir))


def driver_projections_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five projected years of statement lines per company from its annual drivers."""
    from ledgerlens.operators.projections import driver_projections

    return driver_projections(Filings(spark, source_dir).coalesced())


def dcf_valuation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discounted cash flow value of every comps target."""
    from ledgerlens.operators.projections import dcf_valuation, driver_projections, historical_drivers

    f = Filings(spark, source_dir)
    coalesced = f.member_coalesced
    return dcf_valuation(
        driver_projections(coalesced), f.comps, f.companies,
        kpi_ops.company_kpis(coalesced), historical_drivers(coalesced),
    )


def valuation_range_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enterprise value range of every comps target by peer multiples and by discounted cash flow."""
    from ledgerlens.operators.projections import (
        driver_projections, historical_drivers, projected_cash_flows, valuation_range,
    )

    f = Filings(spark, source_dir)
    coalesced = f.member_coalesced
    return valuation_range(f.comps, f.companies, projected_cash_flows(driver_projections(coalesced), historical_drivers(coalesced)))


# --- traceability ---------------------------------------------------------------------------

def comps_lineage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The filed values and vendor quotes behind every comps row."""
    from ledgerlens.operators.lineage import comps_lineage

    f = Filings(spark, source_dir)
    return comps_lineage(f.comps, f.measures, f.member_coalesced)


def comps_change_bridge_job(
    spark: SparkSession, source_dir: str, since: datetime.date = datetime.date(2026, 12, 4), until: datetime.date = datetime.date(2027, 1, 1),
) -> DataFrame:
    """How much of each comps figure's change between two days (00:00 UTC) came from quotes and how much from filings."""
    from ledgerlens.operators.change_bridge import comps_change_bridge
    from ledgerlens.operators.facts import concept_filter_for
    from ledgerlens.operators.point_in_time import point_in_time_kpis
    from ledgerlens.sources.quotes import quote_snapshot

    f = Filings(spark, source_dir)
    day_before = [d - datetime.timedelta(days=1) for d in (since, until)]
    facts = f.facts(concept_filter_for(f.rules), f.member_ciks, extra=("landed_at",))
    kpis = point_in_time_kpis(facts, f.rules, f.tables.unit_ranks, day_before, f.mapping_name).persist()
    fetched_by = lambda day: f.tables.quote_payloads.where(
        F.unix_micros("fetched_at") < (day - datetime.date(1970, 1, 1)).days * 86_400_000_000)
    targets = f.resolved_members.where("pos = 0 AND cik IS NOT NULL").select("request_id")
    return comps_change_bridge(
        f.members.join(targets, "request_id", "left_semi"), f.companies,
        *[kpis.where(F.col("as_of") == day) for day in day_before], *[quote_snapshot(fetched_by(day)) for day in (since, until)])


def filing_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reports that companies list but the store lacks, and the reverse."""
    from ledgerlens.operators.audits import filing_index
    from ledgerlens.operators.coverage import filing_coverage
    from ledgerlens.sources.submissions import submissions_scan

    f = Filings(spark, source_dir)
    submissions = submissions_scan(f.tables.submissions_docs)
    listed = submissions.where("cik IS NOT NULL").select("cik").distinct()
    return filing_coverage(submissions, filing_index(f.facts(ciks=listed)))


def peer_suggestions_job(spark: SparkSession, source_dir: str, k: int = 10, size_factor: float = 3.0) -> DataFrame:
    """Comparable companies for every requested target, by size and reported concepts."""
    from ledgerlens.operators.peers import peer_suggestions

    f = Filings(spark, source_dir)
    targets = f.resolved_members.where("pos = 0 AND cik IS NOT NULL").select("cik")
    return peer_suggestions(f.facts(ciks=f.companies), f.companies, f.kpis(f.companies), targets, k, size_factor)


def mapping_change_impact_job(spark: SparkSession, source_dir: str, old_mapping: str = "standard",
                              new_mapping: str = "extended") -> DataFrame:
    """Statement values that a switch from one tag mapping to another would add, remove or change."""
    from ledgerlens.operators.facts import concept_filter_for
    from ledgerlens.operators.mapping_impact import both_rules, mapping_change_impact

    f = Filings(spark, source_dir)
    concepts = concept_filter_for(both_rules(f.tables.tag_mappings, (old_mapping, new_mapping)))
    return mapping_change_impact(f.facts(concepts), f.tables.tag_mappings, f.tables.unit_ranks, old_mapping, new_mapping)
