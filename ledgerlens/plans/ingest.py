"""Ingest jobs: directory sync into a companies snapshot, and company-facts
documents into the facts store."""

from __future__ import annotations

import datetime
import functools
import operator
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.numbers import differs
from ledgerlens.functions.text import split_ticker_list
from ledgerlens.operators.companies import directory_sync
from ledgerlens.operators.facts import concept_filter_for
from ledgerlens.operators.kpis import KPI_COLUMNS, company_kpis
from ledgerlens.operators.resolution import latest_per_end, line_coalesce_from_resolved
from ledgerlens.plans.store import FactStore, VersionedTable, near_keys, path_exists
from ledgerlens.sources.companyfacts import (
    document_landing, document_rows_as_batches, fact_quarantine, fact_typing, failing_observations,
    observations, parsed_documents, readable_landings, unreadable_landings,
)
from ledgerlens.sources.mappings import DEFAULT_MAPPING, mapping_rules


def ticker_sync(spark: SparkSession, ticker_directory: DataFrame, snapshot_root: str) -> DataFrame:
    """Apply every directory landing, write a new companies snapshot (never over the
    one being read) and the conflicting entries beside it; return the snapshot."""
    version = uuid.uuid4().hex
    companies, conflicts = directory_sync(ticker_directory)
    companies_path = f"{snapshot_root.rstrip('/')}/companies/{version}"
    companies.repartitionByRange("cik").sortWithinPartitions("cik").write.mode("errorifexists").parquet(companies_path)
    conflicts.write.mode("errorifexists").parquet(f"{snapshot_root.rstrip('/')}/ticker_conflicts/{version}")
    return spark.read.parquet(companies_path)


def requested_tickers(spark: SparkSession, tickers: str | None, companies: DataFrame) -> DataFrame:
    """Distinct cleaned tickers of a comma list; every company's ticker when None."""
    if tickers is None:
        return companies.select("ticker").distinct()
    listed = spark.createDataFrame([(tickers,)], "tickers string")
    return listed.select(F.explode(split_ticker_list(F.col("tickers"))).alias("ticker")).distinct()


def add_new_rows(rows: DataFrame, path: str) -> None:
    """Append the rows that the table at ``path`` does not hold yet."""
    if path_exists(rows.sparkSession, f"{path}/_SUCCESS"):
        rows = rows.subtract(rows.sparkSession.read.schema(rows.schema).parquet(path))
    rows.write.mode("append").parquet(path)


def take_in_documents(store: FactStore, parsed: DataFrame, ciks: DataFrame, first_batch_id: int) -> DataFrame:
    """Append the documents of some companies to the store; returns the rows' statuses.

    ``parsed`` are ``parsed_documents``.  Every landing becomes one batch after
    ``first_batch_id`` and passes the store's append rules; one that the store has already
    is left alone.  Failing observations and unreadable files go to the store's
    quarantine, once.
    """
    add_new_rows(unreadable_landings(parsed), f"{store.root}/quarantine_files")
    scan = observations(parsed).join(ciks, "cik", "left_semi")
    add_new_rows(fact_quarantine(scan), f"{store.root}/quarantine_observations")
    rows = document_rows_as_batches(fact_typing(scan, keep_position=True), first_batch_id).withColumn("landing", document_landing())
    return store.append(rows.join(store.landings(), "landing", "left_anti"), F.col("landing"))


def universe_ingest(
    spark: SparkSession,
    store: FactStore,
    companies: DataFrame,
    companyfacts_docs: DataFrame,
    first_batch_id: int,
    tickers: str | None = None,
) -> DataFrame:
    """Load the documents of the requested tickers' companies into the store.

    Running the same ingest again adds nothing.  Returns one status row per distinct ticker.
    """
    wanted = requested_tickers(spark, tickers, companies).join(
        companies.select("ticker", "cik"), "ticker", "left"
    ).persist()
    ciks = wanted.where(F.col("cik").isNotNull()).select("cik").distinct()

    parsed = parsed_documents(companyfacts_docs.select("file_name", "landed_at", "body")).persist()
    statuses = take_in_documents(store, parsed, ciks, first_batch_id)
    per_cik = statuses.groupBy("cik").agg(
        F.count_if(F.col("status") == "accepted").alias("accepted"),
        F.count_if(F.col("status").startswith("duplicate")).alias("duplicates"),
    )
    landings = readable_landings(parsed).join(ciks, "cik", "left_semi").groupBy("cik").agg(F.count("*").alias("landings"))
    quarantine_counts = failing_observations(observations(parsed).join(ciks, "cik", "left_semi")).groupBy("cik").agg(
        F.count("*").alias("quarantined")
    )
    report = (
        wanted.join(landings, "cik", "left").join(per_cik, "cik", "left").join(quarantine_counts, "cik", "left")
        .select(
            "ticker", "cik",
            F.when(F.col("cik").isNull(), F.lit("unknown")).otherwise(F.lit("ingested")).alias("status"),
            F.coalesce("landings", F.lit(0)).cast("int").alias("landings"),
            F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"),
            F.coalesce("quarantined", F.lit(0)).cast("long").alias("quarantined"),
            F.coalesce("duplicates", F.lit(0)).cast("long").alias("duplicates"),
        )
    )
    report_path = f"{store.root}/ingest_reports/{uuid.uuid4().hex}"
    report.write.mode("errorifexists").parquet(report_path)
    for df in (parsed, wanted):
        df.unpersist()
    return spark.read.parquet(report_path)


def landing_day(landed_at: str = "landed_at") -> Column:
    """The UTC day of a landing, whatever the session's time zone."""
    return F.date_from_unix_date(F.expr(f"cast(unix_micros({landed_at}) div 86400000000 AS int)"))


def stored_kpis(store: FactStore, companies: DataFrame, rules: DataFrame, unit_ranks: DataFrame, mapping_name: str) -> DataFrame:
    """(cik, KPIs) of every one of ``companies`` over the facts in the store."""
    # a few facts of other companies may come along; the join below leaves their KPIs out
    facts = near_keys(store.read(), companies, "cik").where(concept_filter_for(rules))
    kpis = company_kpis(line_coalesce_from_resolved(latest_per_end(facts, unit_ranks, mapping_name), rules))
    return companies.select("cik").join(kpis, "cik", "left").select("cik", *KPI_COLUMNS)


def universe_refresh(
    store: FactStore,
    kpi_table: VersionedTable,
    companies: DataFrame,
    companyfacts_docs: DataFrame,
    run_date: datetime.date,
    first_batch_id: int,
    tag_mappings: DataFrame,
    unit_ranks: DataFrame,
    mapping_name: str = DEFAULT_MAPPING,
) -> DataFrame:
    """One refresh of an existing store and its KPI table with the documents landed by the end of ``run_date``.

    Landings that earlier refreshes took in add nothing, so a refresh can be repeated, or
    make up for days that were missed.  Only companies with new landings are read from the
    store again; the KPI table gets a new version with their rows renewed.  Returned is one
    row per company with a readable landing on ``run_date``: the rows ``accepted`` for
    it, its KPIs after the refresh, and whether any of them moved.
    """
    spark = store.spark
    rules = mapping_rules(tag_mappings, mapping_name)
    kpis = lambda ciks: stored_kpis(store, ciks, rules, unit_ranks, mapping_name)
    before = kpi_table.read()
    if before is None:
        kpi_table.write(kpis(companies))
        before = kpi_table.read()

    offered = companyfacts_docs.where(landing_day() <= F.lit(run_date)).select("file_name", "landed_at", "body")
    parsed = parsed_documents(offered).persist()
    statuses = take_in_documents(store, parsed, companies.select("cik"), first_batch_id)
    accepted = statuses.groupBy("cik").agg(F.count_if(F.col("status") == "accepted").alias("accepted"))
    landed = readable_landings(parsed).where(landing_day() == F.lit(run_date)).select("cik").distinct().join(
        companies.select("cik"), "cik", "left_semi")

    # a refresh that stopped after its append is made good by the next one of that day
    renewed = kpis(accepted.select("cik").union(landed).distinct())
    kpi_table.write(before.join(renewed, "cik", "left_anti").unionByName(renewed))
    after = kpi_table.read()

    old = before.select("cik", *[F.col(c).alias(f"old_{c}") for c in KPI_COLUMNS])
    report = landed.join(accepted, "cik", "left").join(after, "cik", "left").join(old, "cik", "left").select(
        F.lit(run_date).alias("run_date"), "cik", F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"),
        *KPI_COLUMNS, functools.reduce(operator.or_, [differs(F.col(c), F.col(f"old_{c}")) for c in KPI_COLUMNS]).alias("kpis_changed"))
    path = f"{store.root}/refresh_reports/{uuid.uuid4().hex}"
    report.write.parquet(path)
    parsed.unpersist()
    return spark.read.parquet(path)
