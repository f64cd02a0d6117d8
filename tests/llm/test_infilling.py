"""Rearranged texts against plain slicing, on made-up texts."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import infilling, queries


def expected(text, key, percent=90):
    text = text or ""
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    draws = [int(digest[at:at + 8], 16) for at in range(0, 32, 8)]
    first, second = sorted(d % (len(text) + 1) for d in draws[:2])
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if not text or any(m in text for m in infilling.MARKS) or draws[2] % 100 >= percent:
        return len(text), "plain", None, None, text
    if draws[3] % 100 < 20:
        return len(text), "spm", first, second - first, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", first, second - first, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    rows = ["".join(rng.choice("ab \n\té日𝄞<>PSM") for _ in range(rng.randrange(60))) for _ in range(500)]
    return dict(enumerate([*rows, None, "", " ", "x<M>y", "<P", "tie", "tie", "long é " * 200_000]))


def test_documents_are_cut_between_characters(spark, texts, tmp_path):
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("fim", F.lit("other"))
    table.write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.document_gaps(spark, str(tmp_path)).collect()
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    wanted = {i: expected(t, i) for i, t in texts.items()}
    assert {r["doc_id"]: tuple(r)[1:6] for r in rows} == {i: (*w[:4], sha(w[4])) for i, w in wanted.items()}
    assert {r["doc_id"]: r["restored_sha256"] for r in rows} == {i: sha(t or "") for i, t in texts.items()}
    assert {w[1] for w in wanted.values()} == {"plain", "psm", "spm"}


def test_an_empty_table_gives_no_rows(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert table.select(infilling.fill_in_middle(F.col("text"), F.col("doc_id"))).count() == 0


def test_words_stay_whole(spark, texts):
    table = spark.createDataFrame([(i, t) for i, t in texts.items() if i < 500], "id long, text string")
    filled = table.select("text", infilling.fill_in_middle(F.col("text"), F.col("id"), unit="word", percent=100).alias("f"))
    for text, f in filled.withColumn("back", infilling.restore(F.col("f.output"), F.col("f.form"))).select("text", "f").collect():
        assert f["units"] == len(text.encode().split())
        if f["form"] != "plain":
            for cut in (f["prefix_chars"], f["prefix_chars"] + f["middle_chars"]):
                assert cut in (0, len(text)) or text[cut - 1].encode().isspace() and not text[cut].encode().isspace()


def test_counts_of_symbols():
    symbols = np.random.default_rng(0).integers(0, 8, 1000).astype(np.uint8)
    matrix, places = infilling.WaveletMatrix(symbols, 3), np.arange(1001)
    for symbol in range(8):
        assert matrix.rank(symbol, places).tolist() == [0, *np.cumsum(symbols == symbol)]
    assert infilling.WaveletMatrix(symbols[:0], 3).rank(5, np.zeros(2, np.int64)).tolist() == [0, 0]
