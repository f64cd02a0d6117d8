"""Prepare a table of documents for training a language model, in stages.

Each stage works on everything that the stage before it kept, and writes its result before
the next one starts. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, language_id, minhash_dedup, sentencepiece_codec, substring_dedup
from tillroll.llm.storage import stored


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters; where no language is given, the one that is identified."""
    model = language_id.fit(docs)
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    language = language_id.identify(F.col("text"), model)["language"]
    return lettered.withColumn("lang", F.coalesce("lang", language)) if model else lettered


def free_name(docs: DataFrame, name: str) -> str:
    """A column name that ``docs`` doesn't have."""
    while name in docs.columns:
        name += "_"
    return name


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    near = free_name(docs, "near")
    return minhash_dedup.near_duplicates(docs, into=near).where(F.col(near)["kept"]).select(docs.columns)


def unrepeated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those with nothing left go.

    A document that loses nothing keeps its text as it is, white space included.
    """
    name = free_name(docs, "passages")
    kept, cut = F.col(name)["kept"], F.col(name)["n_removed"] > 0
    done = substring_dedup.remove_repeats(docs, into=name).where(~cut | (kept != ""))
    return done.withColumns({"text": F.when(cut, kept).otherwise(F.col("text")), "n_chars": F.when(cut, F.length(kept).cast("long"))
                             .otherwise(F.col("n_chars"))}).select(docs.columns)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark items."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    name = free_name(docs, "hits")
    judged = docs.withColumn(name, decontamination.benchmark_hits(spark, F.col("text"), benchmark))
    return judged.where(~decontamination.is_contaminated(F.col(name))).select(docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and a digest of the text they decode to, with its id, language and source."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = docs.select("doc_id", "lang", "source", sentencepiece_codec.encode_and_decode(F.col("text"), model_file).alias("coded"))
    return coded.select("doc_id", "lang", "source", "coded.ids", F.size("coded.ids").cast("long").alias("n_tokens"),
                        F.sha2("coded.text", 256).alias("decoded_sha256"))


STAGES = [
    ("language identification", identified),
    ("near duplicates", distinct),
    ("repeated passages", unrepeated),
    ("benchmark decontamination", uncontaminated),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
