"""Prepare a text corpus for training: from raw documents to packed training sequences.

Each stage reads the documents that the stage before it kept and wrote.
"""
from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millworks.llm.leaks import find_leaks
from millworks.llm.packing import pack_documents
from millworks.llm.repeated_lines import remove_repeated_lines
from millworks.llm.simhash import near_duplicates
from millworks.llm.toxicity import learn, score_texts
from millworks.sources.table_io import scratch_location


def text_key() -> Column:
    """A text by its hash. What the text alone decides then holds for all rows that have it, whatever their ids."""
    return F.xxhash64("text")


def without(docs: DataFrame, key: Column, dropped: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``key`` isn't in the only column of ``dropped``.

    The dropped keys are written first, so that Spark knows their size: few are sent to all tasks and no text moves.
    """
    spark, place = docs.sparkSession, scratch_location(docs.sparkSession, "dropped")
    dropped.toDF("__dropped").distinct().write.parquet(place)
    return docs.join(spark.read.parquet(place), key == F.col("__dropped"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without those that the classifier, taught by the labels, calls toxic.

    Rows with equal texts share their fate; null and empty texts stay.
    """
    scores = score_texts(docs.select(text_key().alias("doc_id"), "text"), learn(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
    return without(docs, text_key(), scores.where("predicted = 1").select("doc_id"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without runs of lines that an earlier one holds; ``n_chars`` follows the text.

    Rows that share an id lose the same lines; null texts stay null.
    """
    return remove_repeated_lines(docs).drop("removed_lines").selectExpr(
        *["cast(length(text) as bigint) as n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near duplicates, in the order in which they are stored.

    Repeated rows are near duplicates too, with or without an id, and so are all texts without words.
    """
    place = scratch_location(spark, "numbered")
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(place)  # written, so that no row changes its number
    rows = spark.read.parquet(place)
    groups = near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text"))
    return without(rows, F.col("__row"), groups.where("doc_id <> component_id").select("doc_id")).drop("__row")


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without those that hold a benchmark item, except items so short that any text may hold them.

    Rows with equal texts share their fate; null and empty texts stay.
    """
    leaks = find_leaks(docs.select(text_key().alias("doc_id"), "text"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return without(docs, text_key(), leaks.where("not short").select("doc_id"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of each document, or of each piece of a long one, in the training sequences.

    Each row has its place, also repeated ones, those without an id, and empty texts, which take one token to end them.
    """
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_leaked_benchmarks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the shared scratch folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = scratch_location(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
