"""Jobs over the raw event log: decoding, validation and the flagship statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplens import schemas
from shoplens.functions.time import DAY_MS, day_millis, interval_millis
from shoplens.operators import events as ev_ops
from shoplens.operators import metadata as meta_ops
from shoplens.operators import windows as win_ops
from shoplens.session import job_folder, written
from shoplens.sources import tables


def valid_events(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    return ev_ops.decode_events(tables.read_event_log(spark, data_dir), keep=keep)


def valid_event_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events in which a record may still be repeated."""
    return ev_ops.decode_events(tables.read_event_log(spark, data_dir), copies=True)


def clean_events(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    return ev_ops.clean_events(tables.read_event_log(spark, data_dir), keep=keep)


def current_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return meta_ops.metadata_latest(tables.read_metadata_log(spark, data_dir))


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, typed events of the log, one row per record."""
    return valid_events(spark, data_dir)


def standardize_events(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write clean events to ``part=clean`` and rejects with reason and raw payload to ``part=quarantine``.

    Returns every record with its standardized fields and reject reason (NULL when clean).
    """
    records = ev_ops.with_quarantine(tables.read_event_log(spark, data_dir))
    table = written(records, path or job_folder(spark, "standardized_events"), partition_by="part")
    return table.select(*schemas.EVENT_COLUMNS, "reject_reason")


def drop_invalid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept and dropped record counts per log partition."""
    return ev_ops.drop_invalid_summary(tables.read_event_log(spark, data_dir))


def key_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events keyed by payload product, with record-key agreement."""
    return ev_ops.key_by_product(tables.read_event_log(spark, data_dir))


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per group of redelivered copies, with the earliest copy's envelope."""
    return ev_ops.dedup_events(valid_events(spark, data_dir, keep=[]))


def metadata_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current metadata per product key."""
    return current_metadata(spark, data_dir)


def decode_strict_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed changelog records; fails on any malformed payload."""
    return (meta_ops.decode_strict_metadata(tables.read_metadata_log(spark, data_dir))
            .select("log_offset", "record_key", "is_delete", "product_id", "name", "category", "base_price"))


def metadata_versions(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the metadata history with validity intervals as a table and return it."""
    versions = meta_ops.metadata_versions(tables.read_metadata_log(spark, data_dir))
    return written(versions, path or job_folder(spark, "metadata_versions"))


def metadata_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every base-price change in the changelog."""
    return meta_ops.metadata_price_changes(tables.read_metadata_log(spark, data_dir))


def window_stats_all_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hopping-window statistics of every product, before the metadata join."""
    return win_ops.window_stats(valid_event_copies(spark, data_dir), copies=True)


def product_statistics(spark: SparkSession, data_dir: str, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Hopping-window statistics per product joined to current metadata, not yet written.

    With a first or last UTC day, only events of windows that start in those days are
    aggregated. Windows just outside them are then incomplete, so drop them by their start.
    """
    events, ms = valid_event_copies(spark, data_dir), F.unix_millis("event_time")
    if first_day:
        events = events.filter(ms >= day_millis(first_day))
    if last_day:
        events = events.filter(ms < day_millis(last_day) + DAY_MS + interval_millis(win_ops.HOP_SIZE))
    return win_ops.product_analytics(events, current_metadata(spark, data_dir), copies=True)


def product_analytics(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Flagship: write the window statistics as a table keyed by product and return it.

    Each file is sorted by product and window, so a lookup of one product skips most row groups.
    """
    stats = product_statistics(spark, data_dir).sortWithinPartitions("product_id", "window_start")
    return written(stats, path or job_folder(spark, "product_analytics"))


def tumbling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship's statistics in disjoint 5-minute windows."""
    return win_ops.product_analytics(valid_event_copies(spark, data_dir), current_metadata(spark, data_dir),
                                     size="5 minutes", slide=None, copies=True)


def window_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per product, user and hopping window (null users excluded)."""
    counts = win_ops.window_user_counts(valid_event_copies(spark, data_dir).filter(F.col("user_id").isNotNull()), copies=True)
    return counts.select("product_id", "user_id", "window_start",
                         (F.col("window_start") + F.col("_size")).alias("window_end"), "event_count")


def window_last_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time of the latest-arriving event per product and window."""
    return win_ops.window_last_event(valid_event_copies(spark, data_dir))


def legacy_unique_users_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds of the running-count user figure per product and window."""
    return win_ops.legacy_unique_users_bounds(win_ops.window_user_counts(valid_event_copies(spark, data_dir), copies=True))


def approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per product and hopping window."""
    return win_ops.approx_unique_users(valid_events(spark, data_dir))


def missing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty hopping windows between a product's first and last window with events."""
    return win_ops.missing_windows(win_ops.shared_window_stats(valid_event_copies(spark, data_dir), copies=True))


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid event with its product's current metadata (nulls without metadata)."""
    meta = current_metadata(spark, data_dir).select("product_id", "name", "category", "base_price")
    ev = valid_events(spark, data_dir)
    return ev.join(meta, "product_id", "left").select(
        "log_partition", "log_offset", "product_id", "user_id", "event_type", "event_time", "value",
        "name", "category", "base_price")


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event counts of products without current metadata (the rows the flagship join loses)."""
    counts = (valid_events(spark, data_dir).groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("event_count"),
                   F.unix_millis(F.min("event_time")).alias("first_event"),
                   F.unix_millis(F.max("event_time")).alias("last_event")))
    return counts.join(current_metadata(spark, data_dir).select("product_id"), "product_id", "left_anti")


def category_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship's measures per category and hopping window."""
    meta = current_metadata(spark, data_dir).select("product_id", "category")
    ev = valid_event_copies(spark, data_dir).join(meta, "product_id", "inner")
    stats = win_ops.window_stats(ev, group="category", copies=True)
    return stats.select("category", "window_start", "window_end", "view_count", "unique_users",
                        "total_value", "conversion_rate")
