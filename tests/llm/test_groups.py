"""Groups, repeats, benchmark hits, licences and archives against plain models."""

import random
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from streamtable.config import shared_folder
from streamtable.llm import decontaminate, embeddings, jaccard, licenses, repeats, tables, warc
from streamtable.llm.tables import connected_components


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (7, 7)]
    rows = connected_components(spark, spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}
    assert connected_components(spark, spark.createDataFrame([], "a long, b long")).count() == 0


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 16))
    x = np.concatenate([centres[rng.integers(0, 6, 300)] + rng.normal(scale=0.13, size=(300, 16)), centres[:1], centres[:1]])
    rows = [(i, i % 2, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, 0, None), (901, 0, [0.0] * 16), (902, 0, [float("nan")] * 16), (903, None, x[0].tolist()), (904, 0, [])]
    got = embeddings.link_vectors(spark, spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>"))
    got = {r.vec_id: r for r in got.collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    link = (unit @ unit.T >= 0.98) & (np.arange(302)[:, None] % 2 == np.arange(302) % 2) & ~np.eye(302, dtype=bool)
    least = np.arange(302)
    for _ in range(302):
        least = np.minimum(least, np.where(link, least, 999).min(1))
    assert [got[i].n_links for i in range(302)] == link.sum(1).tolist()
    assert [got[i].component_id for i in range(302)] == least.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i, *_ in odd)


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (1, 70)])
def test_near_copies_against_all_pairs(spark, size, percent):
    rng = random.Random(2)
    base = [[rng.choice("abcdefghijklmnop") + str(rng.randrange(50)) for _ in range(n)] for n in (3, 12, 60, 200)]
    texts = [None, "", "One", "one", "two Words", "\ttwo words "]
    for _ in range(120):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "new" + str(rng.randrange(9))
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)} - {()})
    least = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    least[i] = min(least[i], least[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(spark, docs, size=size, percent=percent).collect()}
    assert got == {i: (len(s), least[i]) for i, s in enumerate(sets)}
    assert jaccard.similar_documents(spark, docs.limit(0)).count() == 0


def test_many_texts_are_indexed_in_bounded_memory():
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["river", "stone", "light", "of", "a", "winter"], k=400)) for _ in range(4000)]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    tracemalloc.start()
    try:
        rows = sum(len(jaccard.block_index(piece.column("text"), 5, 80)[0]) for piece in tables.pieces(batch, "text"))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == len(texts)
    assert peak < 100_000_000


def test_repeats_against_a_model(spark):
    rng = random.Random(4)
    shared = ["".join(rng.choices("abcé ", k=k)) for k in (40, 130, 300)]
    texts = [None, "", "short", "z" * 350] + ["".join(rng.choices(shared, k=3)) + str(i) for i in range(12)]
    texts += [texts[5], texts[5]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in repeats.remove_repeats(spark, docs).collect()}
    seen = set()
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 99):
            if raw[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(raw[k:k + 100])
        assert bytes(got[i].kept) == bytes(c for c, x in zip(raw, gone) if not x)


def test_repeats_of_rows_without_a_key_yield(spark):
    passage = "".join(random.Random(6).choices("abcdef ", k=150))
    docs = spark.createDataFrame([(None, passage + "!"), (2**60 + 1, passage), (None, None)], "doc_id long, text string")
    got = {(r.doc_id, r.n_bytes): bytes(r.kept) for r in repeats.remove_repeats(spark, docs).collect()}
    assert got == {(None, 151): b"!", (2**60 + 1, 150): passage.encode(), (None, 0): b""}
    assert repeats.remove_repeats(spark, docs.limit(0)).count() == 0


def test_benchmark_hits_by_hand(spark):
    long = " ".join(f"w{i}" for i in range(20))
    items = spark.createDataFrame([(1, long), (2, "Just FOUR short words"), (3, None), (4, "...")], "item_id long, text string")
    texts = [long.upper(), "x " * 30 + " ".join(f"w{i}" for i in range(3, 16)), " ".join(f"w{i}" for i in range(12)),
             "say: just, four! short words", None, "", "--"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.items, r.contaminated)
           for r in decontaminate.benchmark_hits(spark, docs, items).collect()}
    assert got == {0: (20, 20, ["1"], True), 1: (43, 13, ["1"], True), 2: (12, 0, [], False), 3: (5, 4, ["2"], True),
                   4: (0, 0, [], False), 5: (0, 0, [], False), 6: (0, 0, [], False)}


def test_licences_pass_to_files_below(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c.py", "print(1)"), ("d.py", None), (None, "x"),
             ("a/b/own.py", "code\nLicensed under the Apache License, Version 2.0.\n" + "more code " * 30)]
    got = {r.path: (r.license, r.inherited_from) for r in
           licenses.scan_licenses(spark, spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", None), "a/b/c.py": ("MIT", "a"), "a/b/own.py": ("Apache-2.0", None),
                   "d.py": (None, None), None: (None, None)}


MIT_TEXT = """MIT License

Copyright (c) 2020 Some Body

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
BSD_TEXT = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice.
"""
BSD_THIRD = """
3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without
specific prior written permission.
"""
GPL_HEADER = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful.

print(1)
"""


def test_whole_licence_files_and_wrapped_headers(spark):
    files = [("a/LICENSE", MIT_TEXT), ("a/b/c.py", "print(1)"), ("a/own.py", GPL_HEADER),
             ("f/COPYING", BSD_TEXT), ("f/g.py", None), ("h/COPYING", BSD_TEXT + BSD_THIRD), ("h/i.py", ""),
             ("d/short.py", "# Released under the MIT License."), ("d/e.py", "print(2)")]
    got = {r.path: (r.license, r.inherited_from) for r in
           licenses.scan_licenses(spark, spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", None), "a/b/c.py": ("MIT", "a"), "a/own.py": ("GPL-3.0", None),
                   "f/COPYING": ("BSD-2-Clause", None), "f/g.py": ("BSD-2-Clause", "f"),
                   "h/COPYING": ("BSD-3-Clause", None), "h/i.py": ("BSD-3-Clause", "h"),
                   "d/short.py": ("MIT", None), "d/e.py": (None, None)}


def test_notices_of_other_licences_are_told_apart(spark):
    notices = {"Released under the Zlib License.": "Zlib", "Licensed under the Artistic License, Version 2.0.": "Artistic-2.0",
               "Eclipse Public License, version 2": "EPL-2.0", "Released under the Madeup License.": None,
               "This work is licensed under the Madeup Public License, version 2.": None,
               "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0"}
    files = spark.createDataFrame([(t, t) for t in notices] + [(f"{i}", "the rain falls") for i in range(60)],
                                  "path string, text string")
    got = {r.path: r.license for r in licenses.scan_licenses(spark, files, inherit=False).collect()}
    assert {t: got[t] for t in notices} == notices


def test_documents_inherit_no_licence(spark, tmp_path):
    rows = [(1, "web", "en", "Released under the MIT License."), (2, "web", "en", "A text about rain.")]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.license for r in licenses.document_licenses(spark, str(tmp_path)).collect()}
    assert got == {1: "MIT", 2: None}


def test_documents_inherit_from_licence_files_above_their_source(spark, tmp_path):
    rows = [(1, "tool/LICENSE", "en", "Released under the MIT License."), (2, "tool/src/a.c", "en", "A text about rain."),
            (3, "other/b.c", "en", "A text about snow."), (None, "tool/c.c", None, "A text about hail.")]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.license, r.inherited_from) for r in licenses.document_licenses(spark, str(tmp_path)).collect()}
    assert got == {1: ("MIT", None), 2: ("MIT", "tool"), 3: (None, None), None: ("MIT", "tool")}


def test_archives_give_back_every_page(spark, tmp_path):
    page = "<p>é</p>" * 40
    rows = [(3, "http://a/", page), (1, "http://b/ x", page), (2, None, "short"), (4, "u", "short"), (5, "u", None),
            (None, "u", "n" * 200)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/out")
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to)
           for r in warc.read_archives(spark, f"{tmp_path}/out").collect()}
    assert got == {1: (360, "response", None), 3: (360, "revisit", 1), 2: (5, "response", None),
                   4: (5, "response", None), 5: (0, "response", None), None: (200, "response", None)}


def test_stored_tables_leave_nothing_shuffled_behind(spark, tmp_path):
    def shuffled():
        folders = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
        return {f.name for folder in folders for f in Path(folder.getPath()).rglob("shuffle_*.data")}

    before = shuffled()
    rows = spark.range(1000).selectExpr("id % 100 AS k", "id")
    sums = [part.groupBy("k").sum("id") for part in tables.split(rows, "k")]
    got = {r[0]: r[1] for r in tables.stored_parts(spark, sums, "sums").collect()}
    tables.stored(spark, rows.groupBy("k").count(), "counts")
    assert not shuffled() - before
    assert got == {k: sum(range(k, 1000, 100)) for k in range(100)}


def test_grouping_leaves_only_its_result_on_disk(spark):
    def folders():
        return {f.name for f in Path(shared_folder(spark).removeprefix("file:"), "streamtable").glob("*")}

    before = folders()
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (2, text + " more"), (3, "else")], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard.similar_documents(spark, docs).collect()}
    assert got == {1: 1, 2: 1, 3: 3}
    assert len(folders() - before) == 1


def test_only_likely_copies_have_their_shingles_stored(spark, monkeypatch):
    rows = {}

    def counted(spark, df, name):
        result = tables.stored(spark, df, name)
        rows[name] = rows.get(name, 0) + result.count()
        return result

    monkeypatch.setattr(jaccard, "stored", counted)
    passage = " ".join(f"p{i}" for i in range(40))
    texts = [passage + " " + " ".join(f"w{k}x{i}" for i in range(40)) for k in range(20)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[3] + " more"])), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard.similar_documents(spark, docs, size=5, percent=80).collect()}
    assert got == {**{i: i for i in range(20)}, 20: 3}
    assert rows["shingles"] == 2


def test_copies_are_grouped_by_their_own_texts_when_keys_repeat(spark):
    def text(*parts):
        return " ".join(f"{part}{i}" for part in parts for i in range(40))

    rows = [(5, text("a", "b")), (5, text("a", "c")), (3, text("a", "b") + " more"), (9, text("a", "c") + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.component_id) for r in jaccard.similar_documents(spark, docs, size=5, percent=80).collect())
    assert got == [(3, 3), (5, 3), (5, 5), (9, 5)]


def test_repeats_are_found_within_bounded_disk(spark, monkeypatch):
    names = []
    monkeypatch.setattr(repeats, "stored_parts", lambda spark, parts, name: names.append((name, len(parts))) or
                        tables.stored_parts(spark, parts, name))
    text = "".join(chr(97 + i * i % 23) + chr(97 + i // 23 % 26) for i in range(100))
    docs = spark.createDataFrame([(1, text), (2, "x" + text[30:150] + "y")], "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in repeats.remove_repeats(spark, docs).collect()}
    assert got == {1: [], 2: [(1, 121)]}
    assert names == [("later-strings", tables.PARTS)]


def test_repeated_strings_are_found_with_one_shuffle(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(repeats, "stored_parts", lambda spark, parts, name: plans.extend(
        p._jdf.queryExecution().executedPlan().toString() for p in parts) or tables.stored_parts(spark, parts, name))
    passage = "".join(random.Random(8).choices("abcdef ", k=160))
    # The first row comes twice: both keep the passage.
    docs = spark.createDataFrame([(1, passage + "!"), (1, passage + "!"), (2, "?" + passage)], "doc_id long, text string")
    got = sorted((r.doc_id, bytes(r.kept).decode()) for r in repeats.remove_repeats(spark, docs).collect())
    assert got == [(1, passage + "!"), (1, passage + "!"), (2, "?")]
    # The other shuffle brings the results of a text together.
    assert len(plans) == tables.PARTS and all(plan.count("Exchange hashpartitioning") == 2 for plan in plans)
