"""The training-data operators against brute-force versions, on invented rows: repeated
rows, null ids and texts, empty texts, accents, and columns whose names clash."""

import hashlib
import os
import random
import re

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlens.llm import jaccard, leaks, lengths, licenses, packing, quality, queries, repeats, toxicity, urls, warc
from ledgerlens.llm.buffers import utf8
from ledgerlens.llm.tokens import encode, vocabulary_path
from ledgerlens.session import new_work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented(seed, n_words=300):
    r = random.Random(seed)
    return r, ["".join(r.choice("abcdeé") for _ in range(r.randint(2, 7))) for _ in range(n_words)]


def texts_with_copies(seed):
    """Groups of copies with a few changed words, and odd texts."""
    r, words = invented(seed)
    texts = []
    for _ in range(30):
        base = [r.choice(words) for _ in range(r.choice((3, 8, 30, 80, 150)))]
        for _ in range(r.randint(1, 8)):
            copy = list(base)
            for _ in range(r.randint(0, 4)):
                copy[r.randrange(len(copy))] = r.choice(words)
            texts.append(" ".join(copy).upper() if r.random() < 0.2 else "  ".join(copy) + "\n")
    texts += ["", " \t", None, "one", "ONE"]
    r.shuffle(texts)
    return texts


def frame(spark, rows, columns="doc_id long, text string"):
    return spark.createDataFrame(rows, columns).repartition(5)


# --- similarity join ------------------------------------------------------------------

def brute_components(texts, width, percent):
    sets = []
    for t in texts:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} - {()})
    root = list(range(len(sets)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_similar_documents_equal_all_pairs(spark, width, percent):
    texts = texts_with_copies(width)
    got = jaccard.similar_documents(frame(spark, list(enumerate(texts))), width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_components(texts, width, percent)
    assert all(r.keeper == (r.doc_id == r.component_id) for r in got)


def test_similar_documents_null_and_repeated_ids(spark):
    rows = [(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (None, "x y z"), (3, "")]
    got = sorted(jaccard.similar_documents(frame(spark, rows)).select("doc_id", "component_id", "keeper").collect(), key=str)
    assert sorted(map(tuple, got), key=str) == sorted(
        [(None, 7, False), (7, 7, True), (7, 7, True), (None, None, True), (3, 3, True)], key=str)
    assert jaccard.similar_documents(frame(spark, [])).count() == 0


def test_edited_copies_are_settled_by_their_original(spark, tmp_path, monkeypatch):
    # made-up text; copies with two edits are similar to the original, but not to each other
    words = [f"word{i}" for i in range(150)]
    texts = [" ".join(words)]
    for i in range(40):
        edited = {3 * i + 5, (3 * i + 65) % 140 + 5}
        texts.append(" ".join(f"edit{i}x{j}" if j in edited else w for j, w in enumerate(words)))
    monkeypatch.setattr(jaccard, "new_work_dir", lambda *_: str(tmp_path / "work"))
    got = jaccard.similar_documents(frame(spark, list(enumerate(texts))), 4, 85).collect()
    assert {r.component_id for r in got} == {0}
    assert spark.read.parquet(str(tmp_path / "work" / "left")).count() == 0


# --- repeated passages ----------------------------------------------------------------

def brute_repeats(rows, length):
    seen, out = set(), {}
    for i, text in sorted(rows):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for s in range(len(raw) - length + 1):
            if raw[s : s + length] in seen:
                gone[s : s + length] = [True] * length
            seen.add(raw[s : s + length])
        out[i] = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
    return out


def test_cut_texts_keep_their_own_replacement_characters(spark):
    """Only the halves of characters that a cut splits are dropped."""
    shared = "".join(chr(0x4E00 + i) for i in range(60))  # 180 bytes
    rows = [(1, "\u00e9" + shared), (2, "a\ufffdb\x01bc\x01 " + shared + "\ufffd"), (3, None)]
    cut = corpus_pipeline.cut_repeats(spark, frame(spark, rows), "")
    assert {r.doc_id: r.text for r in cut.collect()} == {1: rows[0][1], 2: "a\ufffdb\x01bc\x01 \ufffd", 3: None}


def test_short_texts_keep_everything(spark):
    rows = [(1, "a b c"), (2, "a b c"), (3, ""), (4, None)]
    got = repeats.remove_repeats(frame(spark, rows)).select("doc_id", "repeats.kept", "repeats.spans").collect()
    assert {r.doc_id: bytes(r.kept or b"") for r in got} == {1: b"a b c", 2: b"a b c", 3: b"", 4: b""}
    assert not any(r.spans for r in got)


def test_token_counts_of_a_folder(spark, tmp_path):
    frame(spark, [(1, "one two"), (2, "one two"), (3, None), (4, "one two " * 50)]).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.token_counts(spark, str(tmp_path)).orderBy("length").collect()
    assert [r.documents for r in got] == [1, 2, 1] and [r.longer_documents for r in got] == [3, 1, 0]
    assert got[0].length == got[0].tokens_within == 0 and got[-1].tokens_lost == 0


@pytest.mark.parametrize("length", [40, 100])
def test_removed_repeats_equal_every_string(spark, length):
    r, words = invented(length)
    make = lambda n: " ".join(r.choice(words) for _ in range(n))
    passages = [make(40) for _ in range(6)] + ["ab" * 130, "x" * 250]
    rows = [(999, None), (1000, "")]
    for i in range(120):
        text = make(r.randint(0, 60))
        for _ in range(r.randint(0, 4)):
            p, a = r.choice(passages), r.randint(0, 60)
            text += " " + p[a : a + r.randint(90, 240)] + " " + make(r.randint(0, 30))
        rows.append((i * 7 % 120, r.choice(rows)[1] or text if r.random() < 0.2 else text))
    got = repeats.remove_repeats(frame(spark, rows), length).collect()
    assert {x.doc_id: bytes(x.repeats.kept) for x in got} == brute_repeats(rows, length)
    for x in got:
        raw = (x.text or "").encode()
        assert len(raw) - sum(s.end - s.start for s in x.repeats.spans) == len(x.repeats.kept)


def test_repeated_rows_are_one_document(spark):
    text = "".join(map(str, range(100)))
    got = repeats.remove_repeats(frame(spark, [(2, text), (2, text), (None, text)])).collect()
    assert sorted(len(r.repeats.kept) for r in got) == [0, len(text), len(text)]
    assert repeats.remove_repeats(frame(spark, [])).count() == 0


def test_repeated_rows_that_share_a_part_with_others(spark):
    r, words = invented(12)
    make = lambda n: " ".join(r.choice(words) for _ in range(n))
    shared = make(60)
    rows = [(i, f"{make(30)} {shared[10 * i :]} {make(30)}") for i in range(6)]
    got = repeats.remove_repeats(frame(spark, rows * 3)).collect()
    want = brute_repeats(rows, 100)
    assert len(got) == 18 and all(bytes(x.repeats.kept) == want[x.doc_id] for x in got)


# --- packing and token counts ---------------------------------------------------------

@pytest.mark.parametrize("markers", [True, False])
def test_pieces_hold_every_token_once(spark, markers):
    r, words = invented(9)
    texts = [None, "", "naïve <|endoftext|> 'quotes'.\n\n  x", " " * 300 + "y", "a <|endoftext|> b"] + [
        ". ".join(" ".join(r.choice(words) for _ in range(r.randint(1, 30))) for _ in range(r.randint(1, 60))) for _ in range(60)]
    texts.append("z" * 30_000)
    tokenizer = Tokenizer.from_file(os.path.join(os.path.dirname(vocabulary_path()), "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = not markers
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    pieces = packing.pack_documents(frame(spark, list(enumerate(texts))), markers=markers).toPandas()
    for i, own in pieces.sort_values("start").groupby("doc_id"):
        assert [x for ids in own.ids for x in memoryview(bytes(ids)).cast("I")] == want[i]
        assert set(own.doc_tokens) == {len(want[i])}
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 2048
    if markers:
        return
    counts = lengths.length_histogram(frame(spark, list(enumerate(texts)))).collect()
    sizes = [len(x) - 1 for x in want.values()]
    assert {c.length: c.documents for c in counts} == {n: sizes.count(n) for n in sizes}


def test_cuts_are_the_cheapest():
    import itertools

    import numpy as np

    r = random.Random(4)
    for _ in range(60):
        places = [0, *sorted(r.sample(range(1, 40), 9))]
        penalties = [0, *(r.randint(0, 5) for _ in places[1:])]
        if max(b - a for a, b in itertools.pairwise(places)) > 15:
            continue
        padding = lambda n: 0 if n in (1, 2, 4, 8) else 15 - n
        cost = lambda cuts: sum(padding(places[b] - places[a]) + penalties[b] for a, b in itertools.pairwise(cuts))
        fits = lambda cuts: all(places[b] - places[a] <= 15 for a, b in itertools.pairwise(cuts))
        every = [(0, *c, 9) for n in range(9) for c in itertools.combinations(range(1, 9), n)]
        chosen = packing.choose_cuts(np.array(places), np.array(penalties), 15)
        assert fits(chosen) and cost(chosen) == min(cost(c) for c in every if fits(c))


def test_context_limits_equal_direct_sums(spark):
    r = random.Random(2)
    sizes = [r.choice((0, 5, 900, 1023, 1024, 1025, 5000, r.randint(0, 9000))) for _ in range(300)]
    rows = [(n, sizes.count(n)) for n in set(sizes)]
    for x in lengths.context_limits(spark.createDataFrame(rows, "length long, documents long")).collect():
        assert x.longer_documents == sum(n > x.length for n in sizes)
        assert x.tokens_within == sum(min(n, x.length) for n in sizes)
        assert x.tokens_within + x.tokens_lost == sum(sizes)
        assert x.share_within == pytest.approx(sum(n <= x.length for n in sizes) / 300)


def test_long_white_space_has_ids():
    assert len(encode(" " * 2_000_001 + "x", vocabulary_path())) == 2_000_001


# --- quality --------------------------------------------------------------------------

def test_quality_counts_and_verdict(spark):
    r = random.Random(8)
    prose = lambda: " ".join(r.choice("the of and to in is harbour water garden letter train evening stone".split()) for _ in range(150))
    rows = [(i, prose() + ".\n" + prose() + ".", "en") for i in range(40)]
    rows += [(50, "*** ### | " * 3 + " ".join(f"{w}###|||" for w in prose().split()), "en"), (51, None, None), (52, "", "xx"),
             (53, "again and again it goes " * 40, "en"), (54, "line\nline\n \n \nother\nline", "fr")]
    got = {x.doc_id: x.quality for x in quality.quality(frame(spark, rows, "doc_id long, text string, lang string")).collect()}
    for i, text, _ in rows:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        spans = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        covered = {k + j for k, s in enumerate(spans) if spans.count(s) > 1 for j in range(5)}
        assert tuple(got[i])[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                     len(lines) - len(set(lines)), len(covered))
    assert all(got[i].kept for i in range(40))
    assert not any(got[i].kept for i in (50, 51, 52, 53, 54))


def test_quality_of_languages_without_common_words(spark):
    r = random.Random(6)
    word = lambda: "".join(chr(r.randint(0x627, 0x64A)) for _ in range(r.randint(2, 7)))
    rows = [(i, " ".join(word() for _ in range(120)) + ".", "ar") for i in range(20)]
    rows += [(20, " ".join(f"###|||{word()[:2]}" for _ in range(120)), "ar")]
    rows += [(21, " ".join(r.choice("the of and to in is harbour water garden letter".split()) for _ in range(120)), "en")]
    got = quality.quality(frame(spark, rows, "doc_id long, text string, lang string")).collect()
    assert {x.doc_id for x in got if x.quality.kept} == {*range(20), 21}


# --- toxicity, licenses, URLs ----------------------------------------------------------

def test_toxicity_on_held_out_texts():
    r, words = invented(3, 900)
    bad = ["grumblewort", "snarkfiend", "blightbrain"]  # insults made up for the test

    def text(toxic):
        own = [r.choice(words) for _ in range(200)]
        for _ in range(5 * toxic):
            own[r.randrange(200)] = r.choice(bad)
        return " ".join(own)

    labels = [i % 2 for i in range(400)]
    model = toxicity.fit_texts([text(y) for y in labels], labels)
    features = toxicity.window_features(pa.array([text(y) for y in labels] + ["", None]), model.ordinary, model.toxic)
    scores = toxicity.sigmoid(features @ model.weights[:-1] + model.weights[-1])
    assert sum((s >= 0.5) == y for s, y in zip(scores, labels, strict=False)) >= 0.95 * 400
    assert scores[-1] == scores[-2]


def test_ordinary_dictionary_reads_as_much_as_asked():
    texts = [f"start{i} " + "x" * 5000 + f" end{i}" for i in range(3)]
    assert b"end" not in toxicity.fit_texts(texts, [0] * 3).ordinary
    assert b"end" in toxicity.fit_texts(texts, [0] * 3, ordinary_chars=6000).ordinary


def test_toxicity_without_labels(spark):
    docs = frame(spark, [(1, "some text"), (None, None)])
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(0 <= r[0] < 0.5 for r in docs.select(toxicity.toxicity_score(model)).collect())


def test_license_notices(spark):
    text = "A story.\nReleased under the MIT License.\nMore. Licensed under CC BY-NC-SA 4.0. The licence of a driver was lost."
    found = licenses.license_notices(frame(spark, [(1, text), (2, None), (3, ""), (4, "Licensed under the Apache License, Version 2.0.")]))
    assert sorted((r.doc_id, r.license, r.version) for r in found.collect()) == [
        (1, "CC-BY-NC-SA", "4.0"), (1, "MIT", None), (4, "Apache", "2.0")]


@pytest.mark.parametrize(("text", "license"), [
    ("All rights reserved.", "proprietary"), ("Some rights reserved.", None),
    ("Copyright 2020 Acme All rights reserved.", "proprietary"), ("Licensed under the MIT License.", "MIT"),
    ("Distributed under the terms of the BSD licence.", "BSD"), ("We read the MIT License in class.", None),
    ("Text under CC BY-SA 4.0", "CC-BY-SA"), ("Licensed under CC BY-NC-SA.", "CC-BY-NC-SA"),
    ("Licensed under the GNU Lesser General Public License, version 3", "LGPL")])
def test_license_notices_in_other_words(text, license):
    assert [x["license"] for x in licenses.find_notices(text)] == [license] * bool(license)


def test_license_notices_over_several_lines():
    text = """# Copyright (c) 2020 Acme, Inc. All rights
# reserved.
#
# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions
# are met: ...

/* Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal
 * in the Software without restriction, including without limitation the rights
 * to use it. */

    This library is free software: you can redistribute it and/or modify
    it under the terms of the GNU Lesser General Public License as published by
    the Free Software Foundation, either version 3 of the License, or later.

Licensed under the MIT License or the Apache License,
Version 2.0."""
    found = licenses.find_notices(text)
    assert [(x["license"], x["version"]) for x in found] == [
        ("proprietary", None), ("BSD", None), ("MIT", None), ("LGPL", "3"), ("MIT", None), ("Apache", "2.0")]
    assert all(text.startswith(x["notice"], x["start"]) for x in found)
    assert found[1]["notice"].startswith("# Redistribution") and found[1]["notice"].endswith("are met: ...")


def test_url_rules_and_model(spark):
    rules = [("block", "net", "/"), ("allow", "good.net", "/en/"), ("allow", "org", "/fr/")]
    verdict = urls.url_verdict(urls.F.col("url"), rules, urls.fit_addresses(urls.labelled_addresses()))
    rows = [("https://A.Good.NET/en/x?q", "a.good.net", "/en/x", "good.net/en/", "allow"), ("http://bad.net/", "bad.net", "/", "net/", "block"),
            ("http://library.net", "library.net", "", None, "allow"), ("x://b.org/fr/", "b.org", "/fr/", "org/fr/", "allow"),
            ("http://www.casino-bets.com/win", "www.casino-bets.com", "/win", None, "block"), (None, "", "", None, "allow"),
            ("no address", "", "", None, "allow")]
    got = spark.createDataFrame([(r[0],) for r in rows], "url string").select("url", *[c.alias(k) for k, c in verdict.items()])
    assert sorted(map(tuple, got.collect()), key=str) == sorted(rows, key=str)


# --- benchmark leaks ------------------------------------------------------------------

def test_leaks_with_a_quarter_of_the_words_edited():
    r, words = invented(5, 3000)
    make = lambda n: [r.choice(words) for _ in range(n)]
    known = [make(r.randint(10, 60)) for _ in range(60)]
    items = leaks.Items(list(range(60)), [" ".join(w) for w in known], 0.25, 6)
    texts = []
    for w in known:
        w = list(w)
        for _ in range(len(w) // 4):
            w[r.randrange(len(w))] = r.choice(words)
        texts.append(" ".join([*make(80), *w, *make(80)]))
    found = leaks.find_leaks(*utf8(pa.array([*texts, *(" ".join(make(200)) for _ in range(60)), ""])), items)
    assert sum(i in [x["item_id"] for x in found[i]] for i in range(60)) >= 57
    assert not any(found[60:])


def test_leaks_in_a_repeated_stretch_are_all_found():
    r, words = invented(7, 3000)
    make = lambda n: " ".join(r.choice(words) for _ in range(n))
    item = make(20)
    stretch = f"{make(60)} {item} {make(60)}"
    text = f"{stretch} {make(30)} {stretch}"
    (found,) = leaks.find_leaks(*utf8(pa.array([text])), leaks.Items([1], [item], 0.25, 6))
    assert [text.encode()[x["start"] : x["end"]].decode() for x in found] == [item, item]


def test_leak_offsets(spark):
    item = "Quels mots étranges, dit-elle, pour une si petite chose"
    docs = frame(spark, [(1, f"Avant. {item} Après."), (2, None), (3, "rien")])
    found = {x.doc_id: x.leaks for x in leaks.benchmark_leaks(docs, spark.createDataFrame([(5, item), (6, None), (7, "rien")], "item_id long, text string")).collect()}
    assert not found[2] and not found[3]
    (leak,) = found[1]
    assert (leak.item_id, leak.distance) == (5, 0)
    assert f"Avant. {item} Après.".encode()[leak.start : leak.end].decode() == item


# --- web archive ----------------------------------------------------------------------

def test_archive_round_trip(spark):
    big = "<p>é</p>" * 300
    rows = [(1, "http://a.test/x", big), (5, "https://b.test/", big), (2, None, "small"), (3, "http://a.test/y", "small"), (4, "http://c.test/\r\n", None)]
    folder = new_work_dir(spark, "archive-test")
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = {r.page_id: r for r in warc.read_archive(spark, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        i: ("revisit", 5) if i == 1 else ("response", None) for i in range(1, 6)}
    for i, _, html in rows:
        raw = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert got[i].payload is None if i == 1 else bytes(got[i].payload) == raw
    assert [r.page_id for r in warc.look_up(spark, folder, ["https://a.test/y", "http://none.test/"]).collect()] == [3]


# --- pipeline -------------------------------------------------------------------------

def test_stages_keep_the_columns(spark):
    r = random.Random(1)
    prose = lambda: " ".join(r.choice("the of and to in is harbour water garden letter train evening stone river".split()) for _ in range(120))
    leak = " ".join(f"leaked{i}" for i in range(20))
    texts = [prose() for _ in range(12)]
    rows = [(i, t, "en", "s", len(t or ""), 1) for i, t in enumerate([*texts, texts[0], prose() + " " + leak, None])]
    docs = frame(spark, rows, "doc_id long, text string, lang string, source string, n_chars long, quality int")
    folder = new_work_dir(spark, "stages-test")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "quality"]
        kept.append({x.doc_id for x in docs.collect()})
    assert kept[0] == set(range(14))
    assert kept[1] == set(range(12)) | {13}
    assert kept[3] == set(range(12))
    assert corpus_pipeline.pack(spark, docs, folder).select("doc_id").distinct().count() == 12
