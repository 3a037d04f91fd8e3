"""Shared building blocks over one folder of landed tables.

``Filings`` derives, lazily and once per instance, the pieces most jobs need:
companies from the directory, stored facts, line-coalesced statements, KPIs,
pack members and the quote snapshot.  Jobs that only concern the companies of
the pack requests prune the fact scan to those companies first by a semi-join,
so the later shuffles only see relevant rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import comps as comps_ops
from ledgerlens.operators import kpis as kpi_ops
from ledgerlens.operators.companies import directory_sync
from ledgerlens.operators.facts import accepted_facts, concept_filter_for
from ledgerlens.operators.members import member_tickers, peer_set, ticker_resolve
from ledgerlens.operators.resolution import latest_per_end, line_coalesce_from_resolved
from ledgerlens.sources.mappings import DEFAULT_MAPPING, mapping_rules
from ledgerlens.sources.quotes import quote_snapshot
from ledgerlens.tables import Tables


class Filings:
    """Lazily built, shared DataFrames for one source folder and mapping."""

    def __init__(self, spark: SparkSession, source_dir: str, mapping_name: str = DEFAULT_MAPPING):
        self.spark = spark
        self.source_dir = source_dir
        self.mapping_name = mapping_name
        self.tables = Tables(spark, source_dir)

    # --- dimensions -----------------------------------------------------------------
    @cached_property
    def rules(self) -> DataFrame:
        rules = mapping_rules(self.tables.tag_mappings, self.mapping_name)
        if rules.limit(1).count() == 0:
            raise ValueError(f"unknown or empty mapping {self.mapping_name!r}")
        return rules

    @cached_property
    def _sync(self) -> tuple[DataFrame, DataFrame]:
        companies, conflicts = directory_sync(self.tables.ticker_directory)
        return companies.persist(), conflicts

    @property
    def companies(self) -> DataFrame:
        return self._sync[0]

    @property
    def conflicts(self) -> DataFrame:
        return self._sync[1]

    # --- facts ------------------------------------------------------------------------
    def facts(self, concept_filter=None, ciks: DataFrame | None = None, extra=()) -> DataFrame:
        """Accepted facts, optionally pruned to some concepts and companies before the dedup."""
        rows = self.tables.fact_rows
        if ciks is not None:
            rows = rows.join(ciks.select("cik"), "cik", "left_semi")
        return accepted_facts(rows, concept_filter, extra=extra)

    def resolved(self, ciks: DataFrame | None = None, mapped_only: bool = True, period_forms=None) -> DataFrame:
        """latest_per_end over the mapped concepts (or all concepts)."""
        concept = concept_filter_for(self.rules) if mapped_only else None
        return latest_per_end(self.facts(concept, ciks), self.tables.unit_ranks, self.mapping_name, period_forms)

    def coalesced(self, ciks: DataFrame | None = None) -> DataFrame:
        return line_coalesce_from_resolved(self.resolved(ciks), self.rules)

    def kpis(self, ciks: DataFrame | None = None) -> DataFrame:
        """(cik, four KPIs) for companies with quarterly data."""
        return kpi_ops.company_kpis(self.coalesced(ciks))

    def kpi_table(self) -> DataFrame:
        return kpi_ops.kpi_table(self.companies, self.coalesced(self.companies))

    # --- packs ------------------------------------------------------------------------
    @cached_property
    def members(self) -> DataFrame:
        return peer_set(self.tables.pack_requests).persist()

    @cached_property
    def resolved_members(self) -> DataFrame:
        return ticker_resolve(self.members, self.companies).persist()

    @cached_property
    def member_ciks(self) -> DataFrame:
        return self.resolved_members.where(F.col("cik").isNotNull()).select("cik").distinct()

    @cached_property
    def quotes(self) -> DataFrame:
        return quote_snapshot(self.tables.quote_payloads)

    @cached_property
    def member_coalesced(self) -> DataFrame:
        """Line-coalesced rows of the requested companies only (kept for reuse)."""
        return self.coalesced(self.member_ciks).persist()

    @cached_property
    def measures(self) -> DataFrame:
        """Per distinct member ticker: KPIs, quote, filled fundamentals, EV, multiples."""
        kpis = kpi_ops.company_kpis(self.member_coalesced)
        return comps_ops.member_measures(member_tickers(self.members), self.companies, kpis, self.quotes).persist()

    @cached_property
    def comps(self) -> DataFrame:
        return comps_ops.comps_table(self.resolved_members, self.measures).persist()

    def member_kpi_table(self) -> DataFrame:
        """kpi_table rows of the member companies (not filled from quotes)."""
        kpis = kpi_ops.company_kpis(self.member_coalesced)
        return self.companies.join(self.member_ciks, "cik", "left_semi").join(kpis, "cik", "left").select(
            "cik", "ticker", *kpi_ops.KPI_COLUMNS
        )
