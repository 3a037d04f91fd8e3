"""Comparable companies by what they report: similar size, similar accounting concepts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Companies and targets that one task compares at a time.
COMPANIES_PER_BLOCK, TARGETS_PER_BLOCK = 8192, 2048
BEST_SCHEMA = "target_cik long, cik long, similarity double"


def _best_of_block(k: int, size_factor: float):
    """Compares a block of targets with a block of companies, both (cik, revenue, concepts);
    returns each target's ``k`` most similar companies of the block."""

    def best(targets: pa.Table, companies: pa.Table) -> pa.Table:
        # by revenue, unknown ones last, so that the companies of fitting size are one range
        unknown = companies["revenue"].is_null().to_numpy()
        companies = companies.take(np.lexsort((companies["revenue"].to_numpy(), unknown)))
        revenue = companies["revenue"].to_numpy()[: len(unknown) - unknown.sum()]
        ciks, sizes = companies["cik"].to_numpy(), pc.list_value_length(companies["concepts"]).to_numpy()
        concepts = pc.list_flatten(companies["concepts"]).to_numpy()
        order = np.argsort(concepts, kind="stable")
        names, starts = np.unique(concepts[order], return_index=True)
        reporting = dict(zip(names.tolist(), np.split(np.repeat(np.arange(len(sizes)), sizes)[order], starts[1:]), strict=False))

        found = []
        for cik, size, wanted in zip(*(targets[c].to_pylist() for c in ("cik", "revenue", "concepts")), strict=True):
            first, end = 0, len(ciks)
            if size is not None and not size <= 0:
                first, end = np.searchsorted(revenue, size / size_factor), np.searchsorted(revenue, size * size_factor, "right")
            lists = [reporting[c] for c in wanted if c in reporting]
            if not lists or first >= end:
                continue
            both = np.bincount(np.concatenate([r[slice(*np.searchsorted(r, (first, end)))] for r in lists]) - first, minlength=end - first)
            similarity = np.where(ciks[first:end] == cik, 0.0, both / (len(wanted) + sizes[first:end] - both))
            least = np.partition(similarity, -k)[-k] if len(similarity) > k else 0.0
            near = np.flatnonzero((similarity >= least) & (similarity > 0))
            near = near[np.lexsort((ciks[first:end][near], -similarity[near]))[:k]]
            found.append((np.full(len(near), cik), ciks[first:end][near], similarity[near]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                        ["target_cik", "cik", "similarity"])
    return best


def peer_suggestions(facts: DataFrame, companies: DataFrame, kpis: DataFrame, targets: DataFrame,
                     k: int = 10, size_factor: float = 3.0) -> DataFrame:
    """The ``k`` companies most similar to each of ``targets`` (cik), ranked from 1.

    Similarity is the share of concepts that both report among those that either does;
    concepts that a single company reports say nothing and are left out.  If the target
    has trailing revenue, candidates must be within ``size_factor`` of it.  Every block of
    targets meets every block of companies in a task of its own, which passes on the best
    ``k`` only; so the compared pairs are never rows of a table.
    """
    concept = ["taxonomy", "tag"]
    reported = facts.select("cik", *concept).distinct().join(companies.select("cik"), "cik", "left_semi").persist()
    # the numbers of the concepts must stay the same for all who read them
    common = reported.groupBy(*concept).count().where("count > 1").select(
        *concept, F.monotonically_increasing_id().alias("concept")).checkpoint()
    profiles = reported.join(common, concept).groupBy("cik").agg(F.collect_list("concept").alias("concepts")).join(
        kpis.select("cik", F.col("ttm_revenue").alias("revenue")), "cik", "left").select("cik", "revenue", "concepts").checkpoint()
    reported.unpersist()
    wanted = profiles.join(targets.select("cik").distinct(), "cik", "left_semi").checkpoint()

    blocks = -(-profiles.count() // COMPANIES_PER_BLOCK) or 1
    target_blocks = -(-wanted.count() // TARGETS_PER_BLOCK) or 1
    block_of = lambda n: F.pmod(F.xxhash64("cik"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = wanted.select("*", block_of(target_blocks).alias("target_block"), each(blocks).alias("block"))
    right = profiles.select("*", each(target_blocks).alias("target_block"), block_of(blocks).alias("block"))
    keys = ["target_block", "block"]
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_best_of_block(k, size_factor), BEST_SCHEMA)

    best = Window.partitionBy("target_cik").orderBy(F.desc("similarity"), "cik")
    ranked = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(companies.select("cik", "ticker"), "cik").select(
        "target_cik", "rank", F.col("cik").alias("peer_cik"), F.col("ticker").alias("peer_ticker"), "similarity")
