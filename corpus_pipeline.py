"""Prepare a document corpus for training: four filters and a mix, each written before the next one starts.

Every stage takes (spark, docs, data_dir) and returns a DataFrame with the columns of
``documents`` (doc_id, text, lang, source, n_chars). The last adds ``copies``, how
often the mix takes a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplens.llm.decontamination import find_passages
from shoplens.llm.language import UNKNOWN, predict_language, train_language_model
from shoplens.llm.line_dedup import drop_shared_lines
from shoplens.llm.mixing import mix_sources
from shoplens.llm.near_duplicates import near_duplicates
from shoplens.llm.text import stored, table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text or letters, whose language cannot be told."""
    predicted = predict_language(docs.select(*COLUMNS), train_language_model(docs))
    return predicted.filter(F.col("lang_pred") != UNKNOWN).select(*COLUMNS)


def without_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that ten or more documents share; the documents stay."""
    cleaned = drop_shared_lines(docs, carry=("lang", "source"))
    return cleaned.select("doc_id", "text", "carried.lang", "carried.source", F.length("text").cast("long").alias("n_chars"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    copies = near_duplicates(docs).filter(~F.col("kept")).select("doc_id")
    return docs.select(*COLUMNS).join(copies, "doc_id", "left_anti")


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a phrase of a benchmark item."""
    found = find_passages(docs, table(spark, data_dir, "benchmark"))
    return docs.select(*COLUMNS).join(found.filter(F.size("matches") > 0).select("doc_id"), "doc_id", "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source to its target weight; ``copies`` says how often a document is taken."""
    # Rows that repeat an id are each taken as often as the id's best one.
    taken = mix_sources(docs).filter("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    return docs.select(*COLUMNS).join(taken, "doc_id")


STAGES = [
    ("language", known_language),
    ("shared lines", without_shared_lines),
    ("near-duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
