"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before kept, written as Parquet,
and returns documents with the same columns; the last returns the pieces of
the packed sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.decontamination import contamination
from flowlens.llm.line_dedup import without_shared_lines
from flowlens.llm.packing import pack_documents
from flowlens.llm.quality import document_quality
from flowlens.llm.queries import KEPT_PROBABILITY
from flowlens.llm.similarity import near_duplicates
from flowlens.llm.tables import concluded, saved
from flowlens.llm.tokens import tokenizer_file


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that are more likely bad than good."""
    judged = document_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return judged.where(F.col("quality.probability") >= KEPT_PROBABILITY).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop long lines that five or more documents hold from all of them but one."""
    return without_shared_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def _without(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``rejected`` does not name by their ``doc_id``.

    If ids are missing or repeated, the rows are numbered in the order of their
    ids first and judged by these numbers, so that each row is judged by itself.
    """
    columns = docs.columns
    if not docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
        numbered = ordered.withColumn("given_id", F.col("doc_id")).withColumn("doc_id", F.monotonically_increasing_id())
        docs = saved(numbered, "numbered")
    # The tables that lead there are many times larger than what is rejected, so they go before the next stage.
    kept = docs.join(concluded(lambda: rejected(docs).select("doc_id"), "rejected"), "doc_id", "left_anti")
    if "given_id" in kept.columns:
        kept = kept.withColumn("doc_id", F.col("given_id"))
    return kept.select(*columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; one without an id comes last."""
    return _without(docs, lambda rows: near_duplicates(rows).where("doc_id != component_id"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents of which benchmark items cover a twentieth or more."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _without(docs, lambda rows: contamination(rows, benchmark).where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("document quality", keep_good_documents),
    ("shared lines", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
