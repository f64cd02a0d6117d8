"""Intermediate tables and shuffle files go as soon as nothing needs them."""

import os
import random

import corpus_pipeline
import pandas as pd
from pyspark.sql import functions as F
from tillroll.llm import minhash_dedup, suffix_dedup
from tillroll.llm.repeats import keyed
from tillroll.llm.storage import discard, stored
from tillroll.session import bound_batches, checkpoint_root


def shuffle_files(spark) -> set[str]:
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {name for top in folders for _, _, names in os.walk(top) for name in names if name.startswith("shuffle_")}


def scratch_tables(spark) -> set[str]:
    return set(os.listdir(checkpoint_root(spark).removeprefix("file:")))


def copies(spark):
    """Made-up texts: groups of near copies that share long passages."""
    rnd = random.Random(3)
    texts = []
    for _ in range(12):
        words = [f"w{rnd.randrange(10**6)}" for _ in range(120)]
        texts += [" ".join([*words[:at], "other", *words[at + 1:]]) for at in (3, 50, 110)]
    return spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")


def test_a_stored_table_leaves_no_shuffle_files(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, kept = shuffle_files(spark), spark.conf.get(setting, None)
    table = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("g")).count(), "sums")
    assert shuffle_files(spark) <= before and spark.conf.get(setting, None) == kept
    assert table.count() == 7
    discard(table)


def test_near_duplicates_keep_only_the_groups_found(spark):
    before = scratch_tables(spark)
    found = minhash_dedup.near_duplicates(copies(spark), percent=85)
    left = {name.rsplit("-", 1)[0] for name in scratch_tables(spark) - before}
    assert not left & {"shingle-sets", "sets", "tree-nodes", "candidates", "texts", "rare-shingles", "mixed-shingles", "still-apart"}
    assert found.where("near.kept").count() == 12


def test_the_near_duplicate_stage_keeps_one_text_and_no_intermediate_texts(spark):
    before = scratch_tables(spark)
    found = corpus_pipeline.distinct(spark, copies(spark), "")
    assert [r["doc_id"] for r in found.orderBy("doc_id").collect()] == list(range(0, 36, 3))
    assert not [name for name in scratch_tables(spark) - before if name.startswith(("texts", "shingle-sets", "tree-nodes"))]


def test_repeated_strings_keep_only_their_places(spark):
    before = scratch_tables(spark)
    found = suffix_dedup.remove_repeated_bytes(copies(spark))
    left = {name.rsplit("-", 1)[0] for name in scratch_tables(spark) - before}
    assert not left & {"phrases", "pieces", "windows"}
    assert found.where("dedup.n_removed > 0").count() == 24


def test_every_row_counts_towards_how_common_a_shingle_is(spark):
    docs = spark.range(20_001).select(F.col("id").alias("doc_id"), F.concat(F.lit("one two three four five n"), "id").alias("text"))
    common = minhash_dedup._commonness(keyed(docs, "doc_id", "text"), 5)
    assert common[minhash_dedup._buckets(minhash_dedup.shingles("one two three four five", 5))[0]] >= 20_001
    assert common.sum() == 2 * 20_001


def test_shingles_of_every_bucket_are_counted(spark):
    """50,000 texts of one made-up word each fill more buckets than a list of the fullest would keep."""
    docs = spark.range(50_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("n"), "id").alias("text"))
    common = minhash_dedup._commonness(keyed(docs, "doc_id", "text"), 5)
    assert common.sum() == 50_000


def test_long_texts_reach_python_a_few_at_a_time(spark):
    def sizes(batches):
        yield pd.DataFrame({"size": [sum(map(len, batch["text"])) for batch in batches]})

    texts = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))
    table = stored(texts.mapInPandas(sizes, "size long"), "sizes")
    found = [r["size"] for r in table.collect()]
    assert sum(found) == 40 << 20 and max(found) <= 10 << 20
    discard(table)


def test_a_session_keeps_its_own_bound_of_batches(spark):
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "1000000")
    try:
        bound_batches(spark)
        assert spark.conf.get(setting) == "1000000"
        spark.conf.unset(setting)
        bound_batches(spark)
        assert spark.conf.get(setting) == str(8 << 20)
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)
