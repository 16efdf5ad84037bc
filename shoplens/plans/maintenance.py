"""Jobs that write and maintain tables: snapshots, stock, backfills, published logs.

Tables go under the folder named by ``spark.checkpoint.dir`` (a fresh
sub-folder per run) unless an output path is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from shoplens import schemas
from shoplens.functions.time import utc_day
from shoplens.operators import codec
from shoplens.operators import insights as ins_ops
from shoplens.operators import maintenance as m_ops
from shoplens.operators.catalog import assert_unique_prices, checked_unique_prices
from shoplens.operators.metadata import catalog_changes, metadata_as_json, metadata_latest
from shoplens.plans.events import clean_events, current_metadata, product_statistics as flagship
from shoplens.session import job_folder, written
from shoplens.sources.keyed_log import append_keyed_log, read_keyed_log
from shoplens.sources.tables import read_if_exists, read_metadata_log, read_table
from shoplens.sources.versioned import VersionedTable

CHANGELOG = "key string, value string, log_offset bigint, record_time timestamp"
STOCK_TABLE = T.StructType([
    T.StructField("product_id", T.StringType()), T.StructField("warehouse_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()), T.StructField("stock_seq", T.LongType()),
])


def _offset_steps(df: DataFrame, column: str, steps: int) -> list[int]:
    bounds = df.agg(F.min(column), F.max(column)).collect()[0]
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return []
    width = max(1, (hi - lo + steps) // steps)
    return sorted({min(hi, lo + width * (i + 1) - 1) for i in range(steps)} | {hi})


def upsert_metadata_snapshot(spark: SparkSession, data_dir: str, path: str | None = None,
                             increments: int = 3) -> DataFrame:
    """Maintain the current-metadata table by merging the changelog in offset increments."""
    table = m_ops.metadata_table(spark, path or job_folder(spark, "metadata_snapshot"))
    log = read_metadata_log(spark, data_dir)
    for through in _offset_steps(log, "log_offset", increments):
        m_ops.merge_metadata_increment(table, log, through)
    return table.read()


def stock_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, STOCK_TABLE, ["product_id", "warehouse_id"])


def merge_stock_increment(table: VersionedTable, stock: DataFrame, through_seq: int) -> int:
    _, merged = table.head()
    pending = stock.filter(F.col("stock_seq") <= through_seq)
    if merged is not None:
        pending = pending.filter(F.col("stock_seq") > merged)
    return table.merge(pending, m_ops.merge_stock, max(through_seq, merged or through_seq))


def merge_stock_updates(spark: SparkSession, data_dir: str, path: str | None = None,
                        increments: int = 3) -> DataFrame:
    """Maintain the current stock per (product, warehouse) by upserting stock rows in sequence order."""
    table = stock_table(spark, path or job_folder(spark, "stock_table"))
    stock = read_table(spark, data_dir, "stock_levels")
    for through in _offset_steps(stock, "stock_seq", increments):
        merge_stock_increment(table, stock, through)
    return table.read()


def replay_product_analytics(spark: SparkSession, data_dir: str, first_day: str | None = None,
                             last_day: str | None = None, path: str | None = None) -> DataFrame:
    """Recompute the flagship for UTC days ``first_day..last_day`` (all days when omitted) and
    overwrite only those day partitions of the output table.

    A replayed day that has no rows any more is overwritten with one marker row
    without a product, which readers skip.
    """
    out = path or job_folder(spark, "product_analytics_by_day")
    rows = flagship(spark, data_dir, first_day, last_day).withColumn("day", utc_day(F.timestamp_millis(F.col("window_start"))))

    def replayed(table: DataFrame) -> DataFrame:
        if first_day:
            table = table.filter(F.col("day") >= F.lit(dt.date.fromisoformat(first_day)))
        if last_day:
            table = table.filter(F.col("day") <= F.lit(dt.date.fromisoformat(last_day)))
        return table

    schema = rows.schema
    rows = held = replayed(rows).persist()
    before = read_if_exists(spark, out, schema)
    if before is not None:
        emptied = replayed(before.select("day").distinct()).join(rows.select("day").distinct(), "day", "left_anti").collect()
        rows = rows.unionByName(spark.createDataFrame(emptied, "day date"), allowMissingColumns=True)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(out))
    held.unpersist()
    return replayed(spark.read.schema(schema).parquet(out)).filter("product_id is not null").select(*schemas.STATS_COLUMNS)


def daily_product_summary(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Daily per-product counts, revenue and users, written as a day-partitioned table."""
    out = path or job_folder(spark, "daily_product_summary")
    ins_ops.daily_product_summary(clean_events(spark, data_dir)).write.mode("overwrite").partitionBy("day").parquet(out)
    return spark.read.parquet(out).select("product_id", "day", "views", "carts", "purchases", "revenue", "users")


def _publish(records: DataFrame, out: str) -> DataFrame:
    """Append records to a keyed log folder and read the log back."""
    append_keyed_log(records, out)
    return read_keyed_log(spark=records.sparkSession, path=out)


def publish_metadata_snapshot(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write current metadata to a keyed JSON log folder, readable again as a changelog."""
    return _publish(metadata_as_json(current_metadata(spark, data_dir)), path or job_folder(spark, "metadata_log"))


def sync_catalog_metadata(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Report how current metadata differs from the catalog and its prices, and append the records that mend it.

    ``path`` is a keyed log that continues the metadata changelog. What earlier runs appended
    there counts as current, so a second run reports only conflicts, which need a decision.
    """
    out = path or job_folder(spark, "catalog_changelog")
    prices = read_table(spark, data_dir, "product_prices")
    assert_unique_prices(prices)
    changelog = read_metadata_log(spark, data_dir)
    appended = read_if_exists(spark, out, CHANGELOG)
    so_far = changelog if appended is None else changelog.unionByName(codec.keyed_log_as_metadata_log(appended))
    found = catalog_changes(read_table(spark, data_dir, "catalog_products"), checked_unique_prices(prices), metadata_latest(so_far))
    changes = written(found, job_folder(spark, "catalog_changes"))
    deleted = F.col("change") == "delete"
    pending = changes.filter("change != 'conflict'")
    records = metadata_as_json(pending.filter(~deleted)).unionByName(
        pending.filter(deleted).select(F.col("product_id").alias("key"), F.lit(None).cast("string").alias("value")))
    if not pending.isEmpty():
        append_keyed_log(records, out, after=changelog.agg(F.max("log_offset")).first()[0])
    return changes


def publish_clean_events(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Republish clean events as a keyed JSON log in the wire format."""
    return _publish(codec.encode_event_json(clean_events(spark, data_dir)), path or job_folder(spark, "event_log"))


def encode_stats_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship rows as keyed JSON records."""
    return codec.encode_stats_json(flagship(spark, data_dir))


def decode_strict_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship JSON records decoded back into typed rows, failing on any malformed record."""
    return codec.decode_strict_stats(codec.encode_stats_json(flagship(spark, data_dir)))
