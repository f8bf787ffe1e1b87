"""Cleans a corpus step by step and ends with its token ids.

Each stage takes the documents that the one before it wrote and returns a table
that is written in turn. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed.llm.contamination import LEAST_CHARACTERS, find_passages
from eventfeed.llm.near_duplicates import group_documents
from eventfeed.llm.passages import remove_repeats
from eventfeed.llm.pieces import encode_documents, model_bytes
from eventfeed.llm.quality import judge_quality
from eventfeed.streaming.workspace import new_run_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity is far above that of trusted text in their language."""
    judged = judge_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.join(judged.filter("NOT kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return docs.join(group_documents(docs).filter("NOT kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds already; documents of which nothing is left go.

    Of rows that share an id, one stays.
    """
    cut = remove_repeats(docs, keep_spacing=True).select("doc_id", "n_removed", F.col("kept").alias("text_left"))
    rest = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    held = docs.dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("id"), F.struct(*(F.col(f"`{c}`") for c in rest)).alias("rest"))
    joined = held.join(cut, F.col("id").eqNullSafe(F.col("doc_id"))).filter("n_removed = 0 OR trim(text_left) <> ''")
    new = {"doc_id": F.col("doc_id"), "text": F.col("text_left"), "n_chars": F.length("text_left").cast("long")}
    return joined.select(*(new[c] if c in new else F.col("rest").getField(c) for c in docs.columns)).toDF(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark, but for short ones, which ordinary text holds by chance."""
    leaks = find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).filter(F.col("length") >= LEAST_CHARACTERS).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, with a digest of the text that they decode to."""
    return encode_documents(docs, model_bytes()).select("doc_id", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_leaks),
    ("token ids", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared checkpoint folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
