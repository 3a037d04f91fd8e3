"""Mixing sources to target weights by Pareto order sampling, in DataFrame expressions only.

Each source gets a share of the mix by its weight, which may be less or more than it
holds.  A document's share of that is a number of copies such as 1.4: one copy is
certain, another is left to chance.  For the latter every document draws random odds,
which are divided by the odds of its inclusion, and the smallest ratios are taken until
the source's target is reached.  So the size of each sample is fixed, in words, while
every document keeps its own chance of being in it.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.quality import words
from ledgerlens.session import new_work_dir


#: Writes a small table under a name and reads it back, so that Spark knows its size and
#: joins it without dealing the documents out by source.
Save = Callable[[DataFrame, str], DataFrame]


def fair_levels(units: DataFrame, totals: DataFrame, save: Save, name: str) -> DataFrame:
    """(of, level): shares out each ``total`` of ``totals`` (of, total) among its ``units``
    (of, weight, most), a unit getting the smaller of ``most`` and ``level * weight``.

    What a unit cannot take is shared again by weight among the others, until none is
    above its limit.  Each round is one sum per group.
    """
    levels = save(totals.select("of", "total", F.lit(0.0).alias("level")), name)
    for turn in count(1):
        full = F.col("most") <= F.col("level") * F.col("weight")
        sums = units.join(levels, "of").groupBy("of", "total", "level").agg(
            F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0)).alias("taken"),
            F.sum(F.when(~full, F.col("weight"))).alias("left"))
        higher = F.when(F.col("left") > 0, (F.col("total") - F.col("taken")) / F.col("left"))
        levels = save(sums.select("of", "total", F.col("level").alias("old"), F.greatest("level", higher).alias("level")), f"{name}-{turn}")
        if levels.where("level > old").isEmpty():
            return levels.select("of", "level")
        levels = levels.drop("old")


def source_targets(sizes: DataFrame, weights: list[int], share: float, max_copies: int, save: Save) -> DataFrame:
    """(of, source_size, documents, target) for each source of ``sizes`` (source, of, size).

    Sources in code point order, null last, have the ``weights`` in turn and get ``share``
    times all sizes together; none gets over ``max_copies`` times its own size.  One row
    per source passes through one task, which numbers them.
    """
    sources = sizes.groupBy("source", "of").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    sources = sources.withColumns({"weight": weight, "most": F.col("source_size") * max_copies})
    sources = save(sources, "weights")
    whole = F.lit("whole corpus").alias("of")
    levels = fair_levels(sources.select(whole, "weight", "most"),
                         sources.groupBy(whole).agg((F.sum("source_size") * share).alias("total")), save, "target")
    level = sum(row["level"] for row in levels.collect())  # one row, none without sources
    return sources.select(
        "of", "source_size", "documents", F.least(F.col("most").cast("double"), level * F.col("weight")).alias("target"))


def odds(p: Column) -> Column:
    return p / (1 - p)


def fixed_size_sample(docs: DataFrame, rest: DataFrame, save: Save) -> DataFrame:
    """``docs`` (of, size, ratio) with ``drawn``: in each source the smallest ratios whose
    sizes fit into its ``rest`` (of, rest, documents).  A null ratio is never drawn.

    What is then left over is closed by one document: either a further one is added, or
    the next in order is drawn and another left out, whichever comes closest.

    Ratios are dealt into ranges, the square root of the source's documents in number.
    Where the sample ends, at ratios near 1, a range holds as many documents at most, so
    running sums over the ranges and inside one of them never gather a source in one task.
    """
    ratio, size = F.col("ratio"), F.col("size")
    placed = docs.join(rest, "of").withColumn("range", F.floor(ratio / (1 + ratio) * F.ceil(F.sqrt("documents"))))
    in_order = Window.partitionBy("of").orderBy("range")
    ends = (
        placed.where(ratio.isNotNull()).groupBy("of", "rest", "range").agg(F.sum("size").alias("size"))
        .withColumn("sum", F.sum("size").over(in_order)).where("sum > rest")
        .groupBy("of").agg(F.min(F.struct("range", (F.col("rest") - F.col("sum") + size).alias("room"))).alias("end"))
    )
    ends = save(ends.select("of", F.col("end.range").alias("end"), "end.room"), "ends")
    last_range = placed.join(ends, "of").where("range = end").withColumn(
        "sum", F.sum("size").over(Window.partitionBy("of").orderBy("ratio")))
    next_one = F.min(F.when(F.col("sum") > F.col("room"), F.struct("ratio", (F.col("sum") - F.col("room")).alias("over"), "size")))
    cuts = save(last_range.groupBy("of").agg(next_one.alias("next")).select(
        "of", F.col("next.ratio").alias("next"), "next.over", (F.col("next.size") - F.col("next.over")).alias("gap")), "cuts")
    # without an end all documents fit
    placed = placed.join(ends.select("of", "end"), "of", "left").join(cuts, "of", "left").withColumn(
        "drawn", ratio.isNotNull() & (F.col("end").isNull() | (F.col("range") < F.col("end"))
                                      | ((F.col("range") == F.col("end")) & (ratio < F.col("next")))))
    off = F.when(F.col("drawn"), F.abs(size - F.col("over"))).otherwise(F.abs(size - F.col("gap")))
    best = placed.where(ratio.isNotNull() & (off < F.col("gap"))).groupBy("of").agg(
        F.min(F.struct(off.alias("off"), "ratio", "drawn")).alias("best"))
    best = save(best.select("of", F.col("best.ratio").alias("changed"), F.col("best.drawn").alias("swap")), "best")
    changed = F.coalesce(ratio == F.col("changed"), F.lit(False))
    swapped_in = F.coalesce(F.col("swap") & (ratio == F.col("next")), F.lit(False))
    return placed.join(best, "of", "left").withColumn("drawn", (F.col("drawn") != changed) | swapped_in)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, max_copies: int = 2,
                preference: Column | None = None) -> DataFrame:
    """How many copies of each row of ``docs`` (doc_id, text, source) a mix takes.

    The sources' targets are those of ``source_targets``, with texts measured in words.
    Within a source documents get copies in proportion to ``preference``, a positive column
    of ``docs`` (default: all alike), up to ``max_copies``.  Returned are doc_id, source,
    ``size``, the source's ``source_size`` and ``target``, ``copies``, and the words
    ``taken``, which are copies times size.

    Chance depends on doc_id and text alone, so reruns agree, and repeated rows are drawn
    together.  Null and empty texts have size 0 and take nothing; a null source is one of
    its own; an empty table gives no rows.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "mix")

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    of = F.coalesce(F.concat(F.lit("source "), F.col("source")), F.lit("no source"))
    liking = F.lit(1.0) if preference is None else F.greatest(F.coalesce(preference.cast("double"), F.lit(0.0)), F.lit(0.0))
    draw = (F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 50)) + 0.5) / float(1 << 50)
    sizes = save(docs.select("doc_id", "source", of.alias("of"), F.size(words(F.col("text"))).cast("long").alias("size"),
                             liking.alias("liking"), draw.alias("draw")), "sizes")
    sources = save(source_targets(sizes, list(weights), share, max_copies, save), "sources")
    levels = fair_levels(
        sizes.select("of", (F.col("liking") * F.col("size")).alias("weight"), (F.col("size") * max_copies).alias("most")),
        sources.select("of", F.col("target").alias("total")), save, "level")

    expected = F.least(F.lit(float(max_copies)), F.col("level") * F.col("liking"))
    whole = F.floor(expected + 1e-9)  # 2 copies may come out as 1.9999999999
    chance = F.greatest(expected - whole, F.lit(0.0))
    shares = sizes.join(levels, "of").withColumns({"whole": whole, "ratio": F.when(chance > 1e-9, odds(F.col("draw")) / odds(chance))})
    certain = shares.groupBy("of").agg(F.sum(F.col("whole") * F.col("size")).alias("certain"))
    rest = save(sources.join(certain, "of").select("of", "documents", (F.col("target") - F.col("certain")).alias("rest")), "rest")
    drawn = fixed_size_sample(shares, rest, save)
    copies = F.col("whole") + F.col("drawn").cast("long")
    return drawn.join(sources.select("of", "source_size", "target"), "of").select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))
