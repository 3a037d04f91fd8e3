"""What each filter of a chain really removes, whatever order the filters run in.

Every document passes or fails each filter on its own, so a part of the corpus is
described in full by one count per combination of failures: a tensor with an axis of
length two for each filter.  A filter chain then needs no second pass over the texts.
At each of its steps every axis is read as pass, fail or both, and the sum over the
cells so selected is the step's figure.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.quality import let, words

#: How an axis (passed, failed) is read.
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)

#: Parts whose tensors one contraction takes together.
PARTS_AT_ONCE = 64


def text_failures(text: Column) -> dict[str, Column]:
    """The failure conditions that a text alone decides; null counts as empty.

    A: under 200 words; B: under half of the words distinct; C: over 2 % of the
    characters are capitals A-Z; D: a symbol of ``#$%&*|`` occurs.
    """
    text = F.coalesce(text, F.lit(""))
    counts = let(words(text), lambda ws: F.array(F.size(ws), F.size(F.array_distinct(ws))))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": counts[0] < 200,
        "B": let(counts, lambda n: 100 * n[1] < 50 * n[0]),
        "C": 100 * capitals.cast("long") > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def with_copies(docs: DataFrame, flag: str) -> DataFrame:
    """``docs`` (``doc_id``, ``digest`` of the text) with a column: does a smaller id have the same text?

    The join goes by id and text, so a text with any number of copies spreads over all tasks.
    """
    firsts = docs.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    return docs.join(firsts, ["digest", "doc_id"], "left").withColumn(flag, F.col("first").isNull()).drop("first")


def document_failures(docs: DataFrame) -> DataFrame:
    """(doc_id, part, A to E) of every row of ``docs``: ``part`` is its source, null as the
    empty string; E fails a text that a smaller doc_id has too.  Rows of one id and text
    are first copies together; rows without an id count as one document after all others."""
    last = F.lit((1 << 63) - 1)
    flags = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), last).alias("doc_id"),
        F.coalesce("source", F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
        *[c.alias(name) for name, c in text_failures(F.col("text")).items()])
    return with_copies(flags, "E").drop("digest")


def chain_steps(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The filter at each step of every order of ``n`` filters, and how each figure reads the axes.

    The second array has the shape (4 figures, steps, n axes, 2): documents kept after the
    step, removed by it, failing its filter at all, and failing its filter alone.
    """
    orders = list(permutations(range(n)))
    reads = np.empty((4, len(orders) * n, n, 2), np.int64)
    for i, order in enumerate(orders):
        for step, f in enumerate(order):
            earlier = order[:step]
            for axis in range(n):
                before = PASS if axis in earlier else ALL
                reads[:, i * n + step, axis] = (
                    (PASS, FAIL, FAIL, FAIL) if axis == f else (before, before, ALL, PASS))
    return np.array(orders).reshape(-1), reads


def contract(tensors: np.ndarray, reads: np.ndarray) -> np.ndarray:
    """Sums of the cells that ``reads`` (steps, axes, 2) selects, for tensors of the
    shape (parts, measures, 2, ..., 2): an array (parts, steps, measures)."""
    axes = "abcdefgh"[: reads.shape[1]]
    by_axis = [reads[:, i] for i in range(len(axes))]
    return np.einsum(f"pm{axes},{','.join('s' + a for a in axes)}->psm", tensors, *by_axis, optimize=True)


def filter_interactions(failures: DataFrame, filters: list[str], lost: dict[str, Column] | None = None) -> DataFrame:
    """Every step of every order of ``filters`` for each ``part`` of ``failures``.

    ``failures`` has a row per document with its ``part`` and a boolean column per filter,
    true where the document fails it (null: it passes).  Returned per part,
    ``filter_order`` and ``step``: ``filter``; documents ``kept`` after the step and
    ``removed`` by it; ``redundant``, which fail the filter but were removed earlier;
    ``unique_fails``, which fail no other filter; the filter's ``shapley`` value, that is its
    removals summed over all orders; and for each name in ``lost`` the removed documents for
    which that condition holds.  Parts without documents, and so empty tables, give no rows.
    The orders grow with the factorial of the filters: eight filters at most.
    """
    if not 1 <= len(filters) <= 8:
        raise ValueError("between one and eight filters can be compared")
    lost, n = lost or {}, len(filters)
    cell = sum((F.coalesce(F.col(f), F.lit(False)).cast("int") * (1 << (n - 1 - i)) for i, f in enumerate(filters)), F.lit(0))
    cells = failures.groupBy("part", cell.alias("cell")).agg(
        F.count("*").alias("n"), *[F.count_if(c).alias(f"lost_{i}") for i, c in enumerate(lost.values())])
    measures = ["n", *[f"lost_{i}" for i in range(len(lost))]]
    by_part = cells.groupBy("part").agg(F.collect_list(F.struct("cell", F.array(*measures).alias("counts"))).alias("cells"))
    names = [" ".join(filters[f] for f in o) if max(map(len, filters)) > 1 else "".join(filters[f] for f in o)
             for o in permutations(range(n))]
    figures = ["kept", "removed", "redundant", "unique_fails", "shapley", *lost]

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, reads = chain_steps(n)
        for batch in batches:
            for start in range(0, batch.num_rows, PARTS_AT_ONCE):
                parts = batch.slice(start, PARTS_AT_ONCE).to_pylist()
                tensors = np.zeros((len(parts), len(measures), 1 << n), np.int64)
                for p, row in enumerate(parts):
                    for c in row["cells"]:
                        tensors[p, :, c["cell"]] = c["counts"]
                tensors = tensors.reshape(len(parts), len(measures), *[2] * n)
                kept, removed, failing, alone = (contract(tensors, r) for r in reads)
                shapley = np.stack([removed[:, at == f, 0].sum(axis=1) for f in range(n)], axis=1)[:, at]
                values = [kept[..., 0], removed[..., 0], (failing - removed)[..., 0], alone[..., 0], shapley,
                          *np.moveaxis(removed[..., 1:], -1, 0)]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(np.repeat([r["part"] for r in parts], len(at)), pa.string()),
                    "filter_order": pa.array(names * len(parts)).take(
                        pa.array(np.arange(len(parts) * factorial(n)).repeat(n))),
                    "step": pa.array(np.tile(np.arange(1, n + 1), len(parts) * factorial(n)), pa.int32()),
                    "filter": pa.array([filters[f] for f in at] * len(parts)),
                    **{name: pa.array(v.reshape(-1), pa.int64()) for name, v in zip(figures, values)},
                })

    schema = "part string, filter_order string, step int, filter string, " + ", ".join(f"`{f}` long" for f in figures)
    return by_part.mapInArrow(audit, schema)


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The interactions of the five document filters per source, with the good and the toxic
    documents that each step loses.  Documents without a label count as neither; of several
    labels of one document any one suffices."""
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    rows = document_failures(docs).join(marks, "doc_id", "left")
    return filter_interactions(rows, list("ABCDE"), {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1})
