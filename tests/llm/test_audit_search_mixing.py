"""Filter audit, ranked search and source mixing against plain versions, on invented rows."""

import math
import os
import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import queries
from ledgerlens.llm.audit import filter_interactions
from ledgerlens.llm.mixing import mix_sources
from ledgerlens.llm.search import ranked_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, source string, n int, part string, size long"


def folder(spark, tmp_path, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    return str(tmp_path)


def invented_documents(seed, n=120):
    """Rows of odd and ordinary texts with copies; the last columns clash with the operators' own names."""
    r = random.Random(seed)
    words = ["".join(r.choice("abcdeé") for _ in range(r.randint(1, 5))) for _ in range(150)] + ["Z", "É", "x9", "漢字"]
    texts = [None, "", " \n", "A$", "only-one"]
    while len(texts) < n:
        chosen = r.sample(words, r.choice((3, 60, 150)))
        text = r.choice(("  ", "\n", "-", " ")).join(r.choice(chosen) for _ in range(r.choice((5, 120, 250, 450))))
        text = text.upper() if r.random() < 0.1 else text + r.choice(("", "", " %"))
        texts += [text] * r.choice((1, 1, 1, 4))
    r.shuffle(texts)
    sources = ["b", "a", None, "", "ä", "B", "a"]
    return [(i * 7 % 1009, t, r.choice(sources), 1, "x", 5) for i, t in enumerate(texts)]


# --- filter audit -----------------------------------------------------------------------

def plain_audit(docs, labels):
    first = {}
    for i, text, *_ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    fails = []
    for i, text, source, *_ in docs:
        text = text or ""
        ws = WORD.findall(text)
        fails.append((source or "", i, {
            "A": len(ws) < 200, "B": 100 * len(set(ws)) < 50 * len(ws),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": first[text] < i}))
    out = {}
    for part in {p for p, _, _ in fails}:
        rows = [(i, f) for p, i, f in fails if p == part]
        shapley = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if f[name]]
                left = [(i, f) for i, f in left if not f[name]]
                shapley[name] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), sum(f[name] for _, f in rows) - len(gone),
                    sum(f[name] and sum(f.values()) == 1 for _, f in rows),
                    sum(labels.get(i, (0, 0))[0] == 1 for i, _ in gone), sum(labels.get(i, (0, 0))[1] == 1 for i, _ in gone), name]
        for (p, order, step), row in out.items():
            if p == part:
                row[6:] = [shapley[order[step - 1]]]
    return out


def test_filter_audit_equals_running_every_chain(spark, tmp_path):
    docs = invented_documents(1)
    labels = {i: (k % 2, int(k % 5 == 0)) for k, (i, *_) in enumerate(docs) if k % 3} | {5000: (1, 1)}
    labels[docs[1][0]] = (None, 1)
    source = folder(spark, tmp_path, documents=(docs, DOCS),
                    labels=([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int"))
    got = queries.filter_audit(spark, source).collect()
    figures = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert len(got) == len({(r.part, r.filter_order, r.step) for r in got})
    assert {(r.part, r.filter_order, r.step): [r[f] for f in figures] for r in got} == plain_audit(docs, labels)


def test_filter_audit_odd_rows(spark, tmp_path):
    rows = [(7, "a a", "s", 1, "", 1)] * 2 + [(None, "a a", "s", 1, "", 1), (9, "b", "s", 1, "", 1)]
    source = folder(spark, tmp_path / "rows", documents=(rows, DOCS), labels=([], "doc_id long, quality int, toxic int"))
    removed = {r.filter: r.removed for r in queries.filter_audit(spark, source).where("step = 1").collect()}
    assert removed == {"A": 4, "B": 0, "C": 0, "D": 0, "E": 1}  # the row without an id is the later copy
    empty = folder(spark, tmp_path / "none", documents=([], DOCS), labels=([], "doc_id long, quality int, toxic int"))
    assert queries.filter_audit(spark, empty).collect() == []


def test_filter_audit_of_other_filters(spark):
    rows = spark.createDataFrame([("p", True, None), ("p", True, True), ("p", False, True)], "part string, short boolean, spam boolean")
    got = {(r.filter_order, r.step): (r.filter, r.kept, r.removed, r.redundant) for r in filter_interactions(rows, ["short", "spam"]).collect()}
    assert got == {("short spam", 1): ("short", 1, 2, 0), ("short spam", 2): ("spam", 0, 1, 1),
                   ("spam short", 1): ("spam", 1, 2, 0), ("spam short", 2): ("short", 0, 1, 1)}
    with pytest.raises(ValueError):
        filter_interactions(rows, [])


# --- ranked search ----------------------------------------------------------------------

def plain_ranking(docs, items, k=10):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    counts = [(i, Counter(TERM.findall(lower(t)))) for i, t, *_ in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(TERM.findall(lower(text))) if t in c)
            if score > 0:
                scored.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return out


def test_search_equals_scoring_every_document(spark, tmp_path):
    docs = invented_documents(2) + [(2000 + i, "tie a", "s", 1, "", 1) for i in range(40)]
    r = random.Random(3)
    items = [(i, r.choice([d[1] for d in docs if d[1]])[:80] + " TIE") for i in range(9)]
    items += [(50, None), (51, "?!"), (52, "nowhere-to be-found"), (53, "tie tie")]
    source = folder(spark, tmp_path, documents=(docs, DOCS), benchmark=(items, "item_id long, text string"))
    got = sorted(tuple(r) for r in queries.searched_items(spark, source).select("item_id", "rank", "doc_id", "score").collect())
    assert got == sorted(plain_ranking(docs, items))


def test_search_in_blocks_and_odd_rows(spark):
    docs = [(i, t) for i, t, *_ in invented_documents(4, 60)]
    items = [(i, t[:200]) for i, (_, t) in enumerate(d for d in docs if d[1])][:12]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items + items[:2], "item_id long, text string")
    one, many = (sorted(map(tuple, ranked_documents(*frames, k=3, block_terms=b).collect())) for b in (10**6, 100))
    assert one == many == sorted(plain_ranking(docs, items, 3))
    repeated = spark.createDataFrame([(4, "a"), (None, "a"), (4, "a"), (5, "b")], "doc_id long, text string")
    found = ranked_documents(repeated, spark.createDataFrame([(1, "a")], "item_id long, text string")).orderBy("rank").collect()
    assert [(r.rank, r.doc_id) for r in found] == [(1, 4), (2, 4), (3, None)]
    for docs, items in ((repeated.limit(0), frames[1]), (repeated, frames[1].limit(0))):
        assert ranked_documents(docs, items).collect() == []


# --- source mixing ----------------------------------------------------------------------

def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = share * sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        out = {s: most * sizes[s] if s in full else left * weight[s] / sum(weight[x] for x in names if x not in full) for s in names}
        over = {s for s in names if s not in full and out[s] > most * sizes[s]}
        if not over:
            return out
        full |= over


def test_mix_reaches_its_targets(spark, tmp_path):
    r = random.Random(5)
    docs = [(i, " ".join(["w"] * int(r.lognormvariate(4, 1))), r.choice("aaaaaabcdeé"), 1, "", 1) for i in range(3000)]
    docs += [(9001, None, None, 1, "", 1), (9002, "one two", None, 1, "", 1), (9003, "", "z", 1, "", 1)]
    source = folder(spark, tmp_path, documents=(docs, DOCS))
    rows = queries.source_mix(spark, source).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len((t or "").split()) for i, t, *_ in docs}
    sizes, taken = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row["size"]
        taken[row.source] += row.taken
        assert row.taken in (0, row["size"], 2 * row["size"])
    targets = plain_targets(sizes)
    for row in rows:
        assert row.source_size == sizes[row.source] and math.isclose(row.target, targets[row.source], abs_tol=1e-6)
    for s, target in targets.items():
        assert abs(taken[s] - target) <= 0.01 * target, s
    again = queries.source_mix(spark, source).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_mix_keeps_unequal_chances(spark):
    """Liked documents appear in proportion: 3 to 1, with every one of them below one copy."""
    docs = spark.range(8000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.lit("s").alias("source"),
                                    F.when(F.col("id") % 2 == 0, 3.0).otherwise(1.0).alias("liked"))
    got = mix_sources(docs, (1,), 0.25, 2, F.col("liked")).groupBy(F.col("doc_id") % 2).agg(F.avg("copies")).collect()
    shares = {k: v for k, v in got}
    assert abs(shares[0] - 0.375) < 0.02 and abs(shares[1] - 0.125) < 0.02


def test_mix_of_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(empty).collect() == []
    silent = spark.createDataFrame([(1, None, "a"), (None, "", None)], empty.schema)
    assert [(r["size"], r.target, r.taken) for r in mix_sources(silent).collect()] == [(0, 0.0, 0)] * 2
