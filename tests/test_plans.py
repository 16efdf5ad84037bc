"""Plan checks: work stays in the JVM, no pair-producing joins, each JSON log is parsed once,
and scans read only the columns a job needs."""

import pytest

from shoplens.jobs import JOBS
from shoplens.operators import events as ev_ops
from shoplens.operators import metadata as meta_ops
from shoplens.plans.events import product_statistics
from shoplens.sources.tables import read_event_log, read_metadata_log

# Jobs that write a table return the written rows, so their own plan is checked before it is written.
PLANS = JOBS | {
    "product_analytics": product_statistics,
    "standardize_events": lambda spark, data_dir: ev_ops.with_quarantine(read_event_log(spark, data_dir)),
    "metadata_versions": lambda spark, data_dir: meta_ops.metadata_versions(read_metadata_log(spark, data_dir)),
}

BATCH_JOBS = ["product_analytics", "tumbling_stats", "category_window_stats", "user_sessions", "interaction_patterns",
              "cart_abandonment", "threshold_alerts", "product_analytics_as_of", "enrich_events", "trending_products",
              "approx_unique_users", "standardize_events", "metadata_versions", "revenue_per_user"]

# JSON logs each single-branch job decodes (event log, metadata changelog). Jobs whose plan
# uses an input twice (self-joins, unions, carried per-bucket tables) repeat the subtree in
# the logical plan and share it physically through a reused exchange, so they are not listed.
LOGS_READ = {"product_analytics": 2, "tumbling_stats": 2, "category_window_stats": 2, "threshold_alerts": 2,
             "enrich_events": 2, "approx_unique_users": 1, "standardize_events": 1, "metadata_versions": 1,
             "revenue_per_user": 1}


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_shape(spark, small_dir, name):
    df = PLANS[name](spark, small_dir)
    physical = df._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in physical, f"{name} plans {node}"
    if name in LOGS_READ:
        optimized = df._jdf.queryExecution().optimizedPlan().toString()
        assert optimized.count("from_json(") == LOGS_READ[name], f"{name} parses a log more than once"


def test_flagship_scan_prunes_columns(spark, small_dir):
    physical = PLANS["product_analytics"](spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    event_scans = [line for line in physical.splitlines() if "FileScan parquet" in line and "payload" in line
                   and "log_partition" in line]
    assert event_scans
    for line in event_scans:
        read_schema = line.split("ReadSchema:")[1]
        assert "record_key" not in read_schema
