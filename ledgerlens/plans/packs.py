"""Analyst packs for every request in one job.

Histories and KPIs are computed once for all member companies and persisted;
comps, LBO and the three exports are derived from them and written per target.
A request whose target has no company gets an ``unknown_target`` status row and
never stops the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators import comps as comps_ops
from ledgerlens.operators.statements import statement_history
from ledgerlens.plans import exports
from ledgerlens.plans.context import Filings
from ledgerlens.sources.mappings import STANDARD_LINES


def pack_status(members: DataFrame, resolved_members: DataFrame, completeness: DataFrame) -> DataFrame:
    """One row per request: target, built/unknown_target, member count, incomplete count."""
    sizes = members.groupBy("request_id").agg(F.count("*").cast("int").alias("n_members"))
    targets = resolved_members.where(F.col("pos") == 0).select(
        "request_id", F.col("ticker").alias("target"),
        F.when(F.col("cik").isNotNull(), F.lit("built")).otherwise(F.lit("unknown_target")).alias("status"),
    )
    return targets.join(sizes, "request_id").join(
        completeness.select("request_id", "n_incomplete"), "request_id", "left"
    ).select("request_id", "target", "status", "n_members", "n_incomplete")


def analyst_packs(f: Filings, out_dir: str, lines: list[str] = STANDARD_LINES) -> DataFrame:
    """Build and write every pack; returns the status per request."""
    coalesced = f.member_coalesced.persist()
    comps = f.comps.persist()
    target_kpis = f.member_kpi_table().persist()
    history = statement_history(coalesced, lines)

    docs = exports.pack_documents(comps, target_kpis)
    exports.write_pack_json(docs, f"{out_dir}/json")
    sheets = exports.model_tables(comps, history, f.companies, f.tables.lbo_scenarios, lines)
    exports.write_model_tables(sheets, comps, f"{out_dir}/model")
    report = exports.pack_report_lines(comps, target_kpis)
    exports.write_report_lines(report, comps, f"{out_dir}/report")

    status = pack_status(f.members, f.resolved_members, comps_ops.comps_completeness(comps))
    status.write.mode("overwrite").parquet(f"{out_dir}/status")
    return f.spark.read.parquet(f"{out_dir}/status")
