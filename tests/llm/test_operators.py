"""Every text operator against a plain version of what it computes, on small made-up rows."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import (
    decontamination, embedding_dedup, language_id, license_scan, minhash_dedup, quality, sentencepiece_codec,
    substring_dedup, suffix_dedup, url_filter,
)
from tillroll.llm.components import connected_components
from tillroll.llm.suffix_array import suffix_arrays

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def sentence(rng, words, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: shared passages, near copies, copies, and odd values."""
    rng = random.Random(3)
    passage, base = sentence(rng, 70), sentence(rng, 200)
    near = base.split()
    near[100] = "changed"
    rows = [sentence(rng, 90), f"{sentence(rng, 60)} {passage} {sentence(rng, 30)}", f"{passage} {sentence(rng, 80)}", base,
            " ".join(near), base, None, "", "one two", "\n\t ", "a " * 300, f"x{passage[1:]}\n{base[:700]}", "é" * 120 + "日本" * 60]
    return [(i, t) for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns, one of them named like an operator's result."""
    return spark.createDataFrame([(i, t, "x", i) for i, t in texts], "doc_id long, text string, dedup string, key int")


def test_suffix_arrays_sort_all_suffixes():
    rng = np.random.default_rng(0)
    parts = [[*rng.integers(1, 1 + rng.integers(1, 4), rng.integers(0, 25)).tolist(), 0] for _ in range(200)]
    order, at = suffix_arrays(np.concatenate(parts), np.array([len(p) for p in parts])), 0
    for part in parts:
        assert (order[at:at + len(part)] - at).tolist() == sorted(range(len(part)), key=lambda i: part[i:])
        at += len(part)
    assert not len(suffix_arrays(np.empty(0, np.int64), np.empty(0, np.int64)))


def plain_removal(rows, split, window, same_row):
    """Kept units of each row, by a set of all windows seen earlier."""
    seen, out = {}, {}
    for i, text in rows:
        units = split(text or "")
        gone = [False] * len(units)
        for at in range(len(units) - window + 1):
            key = tuple(units[at:at + window])
            if key in seen and (same_row or seen[key] < i):
                gone[at:at + window] = [True] * window
            seen.setdefault(key, i)
        out[i] = [u for u, g in zip(units, gone) if not g]
    return out


def test_passages_of_earlier_rows_are_removed(docs, texts):
    want = plain_removal(texts, lambda t: t.encode().split(), 50, same_row=False)
    rows = substring_dedup.remove_repeats(docs).collect()
    assert {r["doc_id"]: r["dedup"]["kept"].encode() for r in rows} == {i: b" ".join(w) for i, w in want.items()}
    copied = next(r for r in rows if r["doc_id"] == 2)["dedup"]["factors"]
    assert [(f["start"], f["size"], f["source"], f["source_start"]) for f in copied] == [(0, 70, 1, 60)]


def test_byte_strings_that_start_earlier_are_removed(docs, texts):
    want = plain_removal(texts, lambda t: list(t.encode()), 100, same_row=True)
    rows = suffix_dedup.remove_repeated_bytes(docs).collect()
    assert {r["doc_id"]: bytes(r["dedup"]["kept"]) for r in rows} == {i: bytes(b) for i, b in want.items()}


def test_a_line_in_very_many_texts_makes_no_large_block(spark, monkeypatch):
    """One line stands between different neighbours; some of these are shared as well."""
    rng, line, sort = random.Random(5), "x" + "0123456789" * 8, suffix_dedup.repeated_starts
    texts = [(i, f"{rng.getrandbits(200):060x}{i % 1500:030x}{line}{rng.getrandbits(200):060x}") for i in range(3000)]

    def bounded(blocks, window):
        assert max(map(len, blocks), default=0) <= 2000
        return sort(blocks, window)

    monkeypatch.setattr(suffix_dedup, "repeated_starts", bounded)
    rows = suffix_dedup.remove_repeated_bytes(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    want = plain_removal(texts, lambda t: list(t.encode()), 100, same_row=True)
    assert {r["doc_id"]: bytes(r["dedup"]["kept"]) for r in rows} == {i: bytes(b) for i, b in want.items()}


def test_near_duplicates_are_grouped(docs):
    rows = {r["doc_id"]: r["near"] for r in minhash_dedup.near_duplicates(docs, percent=85).collect()}
    assert [rows[i]["component_id"] for i in (3, 4, 5)] == [3, 3, 3]
    assert [i for i, r in sorted(rows.items()) if not r["kept"]] == [4, 5]
    assert rows[6]["n_shingles"] == rows[9]["n_shingles"] == 0 and rows[8]["n_shingles"] == 1


def test_empty_tables_and_null_ids(spark, docs):
    none = docs.limit(0)
    assert substring_dedup.remove_repeats(none).count() == suffix_dedup.remove_repeated_bytes(none).count() == 0
    assert minhash_dedup.near_duplicates(none).count() == 0
    assert language_id.fit(none.withColumn("lang", F.lit("en"))) is None
    nameless = spark.createDataFrame([(None, "some words here"), (None, "others")], "doc_id long, text string")
    assert [r["near"]["component_id"] for r in minhash_dedup.near_duplicates(nameless).collect()] == [None, None]


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (None, 1)], "a long, b long")
    assert {r["node"]: r["component"] for r in connected_components(links).collect()} == {
        **dict.fromkeys(range(31), 0), 50: 40, 40: 40}


def test_vectors_within_range_are_linked(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    rows = np.concatenate([base, base[:20] + rng.normal(scale=0.1, size=(20, 16)), base[:5]])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, 1.0]]
    table = spark.createDataFrame([(i, v) for i, v in enumerate([*rows.tolist(), *odd])], "vec_id long, embedding array<double>")
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = {r["vec_id"]: r["near"] for r in embedding_dedup.near_vectors(table).collect()}
    assert [found[i]["n_links"] for i in range(len(rows))] == close.tolist()
    assert found[60]["component_id"] == 0 and found[80]["component_id"] == 0
    assert all(found[len(rows) + i]["kept"] and found[len(rows) + i]["n_links"] == 0 for i in range(len(odd)))


def test_benchmark_words_and_offsets(spark):
    item = "Alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi"
    text = f"Before it. {item.upper().replace(' ', ', ')}! After it."
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, "after it"), (9, None), (None, "BEFORE")], "item_id long, text string")
    docs = spark.createDataFrame([(1, text), (2, None), (3, "alpha beta gamma")], "doc_id long, text string")
    rows = docs.select("doc_id", decontamination.benchmark_hits(spark, F.col("text"), benchmark).alias("h")).collect()
    hits = {r["doc_id"]: r["h"] for r in rows}
    assert (hits[1]["n_words"], hits[1]["n_hit"], hits[1]["items"]) == (18, 17, ["7", "8"])
    assert [text[s["start"]:s["end"]] for s in hits[1]["spans"]][0] == "Before"
    assert hits[2]["n_words"] == hits[3]["n_hit"] == 0


def test_url_rules(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    urls = ["http://A.Example.NET/en/1?x", "http://example.net/de", "https://x.org/fr/2#a", "http://notnet/", "nothing", None, "http://x.net"]
    table = spark.createDataFrame(list(enumerate(urls)), "id int, url string").select(
        "id", url_filter.url_host(F.col("url")).alias("host"), url_filter.url_path(F.col("url")).alias("path"))
    judged = table.select("id", "host", url_filter.url_verdict(spark, F.col("host"), F.col("path"), rules).alias("v")).orderBy("id").collect()
    assert [r["v"]["rule"] for r in judged] == ["example.net/en/", "net/", "org/fr/", None, None, None, None]
    assert judged[0]["host"] == "a.example.net" and judged[1]["v"]["verdict"] == "block"


def test_licences(spark):
    s = license_scan.SENTENCES
    texts = ["Words first\nReleased under the MIT License.", None, "", "# " + ". ".join(s[k] for k in ("bsd-grant", "bsd-source", "bsd-binary")) + ".",
             f"{s['gpl-free']}: {s['gpl3-later']}.\n\nLicensed under CC BY-NC 4.0."]
    found = license_scan.license_sentences(F.col("text"))
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", license_scan.match_licenses(found).alias("l"))
    assert [r["l"] for r in rows.orderBy("id").collect()] == [["MIT"], [], [], ["BSD-2-Clause"], ["GPL-3.0-or-later", "CC-BY-NC-4.0"]]


def test_lines_may_break_before_words_that_open_other_sentences(spark):
    """Made-up line breaks in the wording of real licences."""
    s = license_scan.SENTENCES
    bsd = ".\n".join(s[x] for x in ("bsd-grant", "bsd-source", "bsd-binary")).replace(" the above", "\n * the above") + "."
    isc = s["isc-grant"].replace(" the above", "\n# the above")
    notices = "Some title\nLicensed under CC BY 4.0\nLicensed under the MIT License"
    rows = spark.createDataFrame([(1, bsd), (2, isc), (3, notices)], "id int, text string").select(
        "id", license_scan.match_licenses(license_scan.license_sentences(F.col("text"))).alias("l")).collect()
    assert {r["id"]: sorted(r["l"]) for r in rows} == {1: ["BSD-2-Clause"], 2: ["ISC"], 3: ["CC-BY-4.0", "MIT"]}


def test_reserved_rights_and_further_licences(spark):
    """Made-up notices around the wording of real licences."""
    s = license_scan.SENTENCES
    bsd = ". ".join(s[k] for k in ("bsd-grant", "bsd-source", "bsd-binary"))
    wanted = {
        "Some words.\nAll rights reserved.": ["All-Rights-Reserved"],
        f"Copyright 2020 Acme Inc. All rights reserved.\n\n{bsd}.\n * Neither the name of Acme Inc. nor the names of its\n"
        " * contributors may be used to endorse or promote products derived from\n * this software without specific prior "
        "written permission.": ["BSD-3-Clause"],
        "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy": ["MPL-2.0"],
        f"{s['lgpl-free']}; {s['lgpl21-later']}.": ["LGPL-2.1-or-later"],
        f"{s['gpl-free']}: {s['agpl3-later']}.": ["AGPL-3.0-or-later"],
        f"{s['isc-grant']}.": ["ISC"],
        f"{s['unlicense-notice']}.": ["Unlicense"],
    }
    rows = spark.createDataFrame([(t,) for t in wanted], "text string").select(
        "text", license_scan.match_licenses(license_scan.license_sentences(F.col("text"))))
    assert dict(rows.collect()) == wanted


def test_languages_of_words(spark):
    rng = random.Random(1)
    endings = {"aa": ["tion", "ing", "the"], "bb": ["keit", "ung", "der"]}
    make = lambda lang, n: " ".join(rng.choice("bcdfg") + rng.choice(endings[lang]) for _ in range(n))
    rows = [(make(lang, 80), lang) for lang in endings for _ in range(40)]
    model = language_id.fit(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, lang string"))
    tests = [make("aa", 20), make("bb", 20), make("bb", 50) + " " + make("aa", 90), None, "12 !?"]
    got = spark.createDataFrame(list(enumerate(tests)), "id int, text string").select(
        "id", language_id.identify(F.col("text"), model).alias("l")).orderBy("id").collect()
    assert [r["l"]["language"] for r in got] == ["aa", "bb", "aa", "und", "und"]
    assert got[4]["l"]["score"] == 0 and 0.55 < got[2]["l"]["score"] < 0.75


def test_quality_separates_classes(spark):
    rng = random.Random(4)
    good = [sentence(rng, rng.randrange(20, 200)).capitalize() + "." for _ in range(60)]
    bad = [f"{sentence(rng, 1)}!! $$ ".upper() * rng.randrange(20, 90) for _ in range(60)]
    table = spark.createDataFrame([(t, int(i < 60)) for i, t in enumerate(good + bad)], "text string, label int").withColumn(
        "statistics", quality.document_statistics("text"))
    model = quality.fit_quality(table)
    scored = table.select("label", quality.quality_score(F.col("statistics"), model).alias("score")).collect()
    assert all((r["score"] >= 0.5) == bool(r["label"]) for r in scored)
    assert quality.fit_quality(table.limit(0)).probability(np.zeros((1, len(quality.STATISTICS)))).tolist() == [0.5]


def test_token_ids_equal_the_library(spark, texts):
    rows = [t for _, t in texts] + ["  two  spaces ", "aaaa" * 300, "▁x ▁", "<s> </s> ﬁ ½ ².", "tab\tand\r\nlines", "CamelCaseWords123!!"]
    processor = sentencepiece_codec.BpeModel(MODEL).processor
    coded = (spark.createDataFrame(list(enumerate(rows)), "id int, text string")
             .withColumn("ids", sentencepiece_codec.encode(F.col("text"), MODEL))
             .withColumn("back", sentencepiece_codec.decode(F.col("ids"), MODEL)).orderBy("id").collect())
    for row in coded:
        ids = processor.encode(row["text"] or "", add_eos=True)
        assert row["ids"] == ids and row["back"] == processor.decode(ids)
    assert hashlib.sha256(coded[0]["back"].encode()).digest() == hashlib.sha256(rows[0].encode()).digest()
