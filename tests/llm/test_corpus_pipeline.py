"""Stages of the corpus pipeline on small made-up texts."""

import hashlib

import corpus_pipeline
from tillroll.llm import minhash_dedup


def test_missing_languages_are_filled_in(spark):
    rows = [(i, text, lang) for i in range(40) for text, lang in (("the thing is going", "en"), ("der Umgang und Haltung", "de"))]
    docs = spark.createDataFrame([*rows, (90, "the thing is going", None), (91, "12 !?", None)], "doc_id long, text string, lang string")
    found = corpus_pipeline.identified(spark, docs, "").where("doc_id >= 90").select("doc_id", "lang").collect()
    assert [tuple(r) for r in found] == [(90, "en")]


def test_token_ids_give_the_text_back(spark):
    docs = spark.createDataFrame([(1, "Some plain words.", "en", "x")], "doc_id long, text string, lang string, source string")
    row = corpus_pipeline.tokenized(spark, docs, "").first()
    assert row["decoded_sha256"] == hashlib.sha256(b"Some plain words.").hexdigest()


def test_stages_leave_further_columns_alone(spark, tmp_path):
    """Made-up texts: a near copy, a passage that comes twice, a benchmark item, and columns named like results."""
    words = [f"w{i}" for i in range(400)]
    near = words[:200]
    near[100] = "other"
    texts = [" ".join(words[:200]), " ".join(near), " ".join(["own", *words[200:260], "end"]), " ".join(["new", *words[200:260]]),
             " ".join(words[300:330]), "plain words", None, ""]
    docs = spark.createDataFrame([(i, t, "en", "x", len(t or ""), f"n{i}", f"p{i}", f"h{i}") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long, near string, passages string, hits string")
    spark.createDataFrame([(1, " ".join(words[300:330]))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {}
    for name, stage in corpus_pipeline.STAGES[1:4]:
        rows = stage(spark, docs, str(tmp_path))
        assert rows.columns == docs.columns
        found[name] = {r["doc_id"]: r for r in rows.collect()}
        assert all((r["near"], r["passages"], r["hits"]) == (f"n{i}", f"p{i}", f"h{i}") for i, r in found[name].items())
    assert sorted(found["near duplicates"]) == [0, 2, 4, 5, 6, 7]
    assert found["repeated passages"][3]["text"] == "new" and found["repeated passages"][2]["text"] == texts[2]
    assert sorted(found["benchmark decontamination"]) == [0, 1, 2, 3, 5, 6, 7]


def test_near_duplicate_stage_counts_the_shingles_of_every_document(spark, monkeypatch):
    counts, count = [], minhash_dedup._commonness
    monkeypatch.setattr(minhash_dedup, "_commonness", lambda *a: counts.append(count(*a)) or counts[-1])
    docs = spark.range(10_001).selectExpr("id AS doc_id", "'the same five plain words' AS text")
    assert [r["doc_id"] for r in corpus_pipeline.distinct(spark, docs, "").collect()] == [0]
    assert counts[0].sum() == 10_001
