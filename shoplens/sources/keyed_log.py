"""Keyed JSON logs on files: a folder of Parquet records ``(key, value, log_offset, record_time)``.

This is the file form of a keyed topic. Each write appends records with offsets
above all earlier ones, so the folder can be read back as a changelog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from shoplens.sources.tables import read_if_exists

KEYED_LOG = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])


def append_keyed_log(records: DataFrame, path: str, after: int | None = None) -> None:
    """Append ``(key, value)`` records, continuing from the log's highest offset, or from ``after`` in an empty log."""
    written = read_if_exists(records.sparkSession, path, "log_offset bigint")
    highest = written.agg(F.max("log_offset")).first()[0] if written is not None else None
    highest = after if highest is None else highest
    first = 0 if highest is None else highest + 1
    (records.select("key", "value", (F.monotonically_increasing_id() + first).alias("log_offset"),
                    F.current_timestamp().alias("record_time"))
     .write.mode("append").parquet(path))


def read_keyed_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(KEYED_LOG).parquet(path)
