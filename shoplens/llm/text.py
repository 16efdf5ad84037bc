"""Text expressions and small table helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplens.session import job_folder

SPACES = " \t\n\x0b\f\r"
SPACED_WORD = r"[^\x20\x09-\x0D]+"
SMALL_ROWS = 100_000


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, leaving every other letter as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)), F.lit(0)).cast("long")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then read the written rows, also after executors are lost,
    instead of computing them again.
    """
    spark = df.sparkSession
    path = job_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, limit: int = SMALL_ROWS) -> DataFrame:
    """Mark a stored table of narrow rows for broadcasting if it has at most ``limit`` rows.

    A larger one is left to Spark's shuffled joins.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df
