"""Apply the text operators to the tables of one folder.

Each function takes a session and a folder that holds ``<table>.parquet``, applies one
operator with production settings to the whole table, and returns one row per input row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    decontamination, embedding_dedup, html_extraction, infilling, language_id, license_scan, minhash_dedup, quality,
    sentencepiece_codec, substring_dedup, suffix_dedup, url_filter,
)
from tillroll.llm.storage import stored

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one table."""
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns)


def bucket(id_col: str, buckets: int) -> Column:
    """A fixed share of the rows, by the CRC-32 of the id as text."""
    return F.crc32(F.col(id_col).cast("string")) % buckets


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from training."""
    docs = table(spark, folder, "documents", "doc_id", "text", "lang").withColumn("held_out", bucket("doc_id", 4) == 2)
    model = language_id.fit(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language_id.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in every document, with the licence sentences found."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    return (docs.select("doc_id", license_scan.license_sentences(F.col("text")).alias("sentences"))
            .withColumn("licenses", license_scan.match_licenses(F.col("sentences"))))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL rules allow or block every page, and the rule that decides."""
    url = F.col("url")
    pages = table(spark, folder, "pages", "page_id", "url").select(
        "page_id", url_filter.url_host(url).alias("host"), url_filter.url_path(url).alias("path"))
    judged = pages.withColumn("judged", url_filter.url_verdict(spark, F.col("host"), F.col("path"), URL_RULES))
    return judged.select("page_id", "host", "path", "judged.rule", "judged.verdict")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document: words hit, items found, and the judgement."""
    docs, benchmark = table(spark, folder, "documents", "doc_id", "text"), table(spark, folder, "benchmark", "item_id", "text")
    hits = docs.select("doc_id", decontamination.benchmark_hits(spark, F.col("text"), benchmark).alias("hits"))
    return hits.select(
        "doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("hits")).alias("contaminated"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is held out from training."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    scored = stored(docs.select("doc_id", (bucket("doc_id", 5) == 0).alias("held_out"),
                                quality.document_statistics("text").alias("statistics")), "statistics")
    labels = table(spark, folder, "labels", "doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality(scored.where(~F.col("held_out")).join(labels, "doc_id"))
    return (scored.select("doc_id", "held_out", quality.quality_score(F.col("statistics"), model).alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0)))


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as counts and digests.

    ``tokenizer_dir`` holds the model file and defaults to the setting TOKENIZER_DIR.
    """
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = table(spark, folder, "documents", "doc_id", "text")
    coded = docs.select("doc_id", sentencepiece_codec.encode_and_decode(F.col("text"), model_file).alias("coded"))
    return coded.select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("coded.text", 256).alias("decoded_sha256"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that stand in earlier ones."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    return substring_dedup.remove_repeats(docs).select(
        "doc_id", "dedup.n_words", "dedup.n_removed", F.sha2("dedup.kept", 256).alias("kept_sha256"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to, at 85 per cent similarity."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    return minhash_dedup.near_duplicates(docs, percent=85).select("doc_id", "near.*")


def vector_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every vector, at a cosine of 0.9."""
    vectors = table(spark, folder, "embeddings", "vec_id", "embedding")
    return embedding_dedup.near_vectors(vectors, least=0.9).select("vec_id", "near.*")


def document_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that start earlier."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    return suffix_dedup.remove_repeated_bytes(docs).select(
        "doc_id", "dedup.n_bytes", "dedup.n_removed", F.size("dedup.spans").cast("long").alias("n_spans"),
        F.sha2("dedup.kept", 256).alias("kept_sha256"))


def document_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for filling in its middle, with digests of the result and of the text restored from it."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    filled = docs.select("doc_id", infilling.fill_in_middle(F.col("text"), F.col("doc_id")).alias("fim"))
    return filled.select(
        "doc_id", F.col("fim.units").alias("n"), "fim.form", "fim.prefix_chars", "fim.middle_chars",
        F.sha2("fim.output", 256).alias("output_sha256"),
        F.sha2(infilling.restore(F.col("fim.output"), F.col("fim.form")), 256).alias("restored_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, folder, "pages", "page_id", "url", "html")
    return (pages.select("page_id", "url", html_extraction.extract_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
