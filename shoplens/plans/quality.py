"""Data-quality jobs over the raw event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import quality as q_ops
from shoplens.plans.events import clean_events, current_metadata, valid_events
from shoplens.session import checkpoint_root, job_folder, written
from shoplens.sources.tables import read_event_log


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, valid events arriving more than 1435 minutes behind the latest event time seen."""
    return q_ops.late_events(valid_events(spark, data_dir))


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly data-quality counts of the event log."""
    return q_ops.event_quality_report(read_event_log(spark, data_dir))


def lateness_grace_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropped events and damaged windows under each lateness grace from a minute to the streams' default."""
    return q_ops.lateness_grace_cost(valid_events(spark, data_dir))


def repair_product_ids(spark: SparkSession, data_dir: str, path: str | None = None, events: DataFrame | None = None) -> DataFrame:
    """Report product ids without metadata whose events belong to another product, and write the clean events corrected.

    The corrected events go to ``path`` with their record keys; passed in as ``events``, they need no repair.
    """
    if events is None:
        checkpoint_root(spark)
        events = clean_events(spark, data_dir, keep=["record_key"]).checkpoint(eager=True)
    # Written first: a join with a table, unlike one with an aggregate, is split where one product has most of the events.
    repairs = written(q_ops.right_product_ids(events, current_metadata(spark, data_dir)), job_folder(spark, "product_id_repairs"))
    written(q_ops.with_right_ids(events, repairs), path or job_folder(spark, "repaired_events"))
    return repairs
