"""Incremental tables: a failed merge leaves the table as it was; stale rows change nothing.

The changelog and stock rows here are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.plans import maintenance
from shoplens.plans.events import product_statistics
from shoplens.sources.keyed_log import append_keyed_log
from tests.support import assert_same_rows


def test_stale_stock_rows_change_nothing(spark, tmp_path):
    table = maintenance.stock_table(spark, str(tmp_path / "stock"))
    rows = spark.createDataFrame([(1, "P", "W", 5), (3, "P", "W", 7), (2, "P", "W", 9), (4, "Q", None, 1)],
                                 "stock_seq bigint, product_id string, warehouse_id string, quantity int")
    maintenance.merge_stock_increment(table, rows, 4)
    first = sorted(table.read().collect())
    assert [(r["product_id"], r["warehouse_id"], r["quantity"], r["stock_seq"]) for r in first] == [("P", "W", 7, 3)]
    maintenance.merge_stock_increment(table, rows, 4)
    assert sorted(table.read().collect()) == first


def test_replay_empties_days_without_events(spark, monkeypatch, tmp_path):
    day = dt.date(2026, 3, 3)
    start = int(dt.datetime(2026, 3, 3, 12, tzinfo=dt.timezone.utc).timestamp() * 1000)
    schema = "product_id string, name string, category string, base_price double, view_count bigint, unique_users bigint, " \
             "total_value double, conversion_rate double, window_start bigint, window_end bigint"
    rows = spark.createDataFrame([("P", "p", "c", 1.0, 2, 1, 3.0, 0.5, start, start + 300000)], schema).select(*schemas.STATS_COLUMNS)
    out = str(tmp_path / "by_day")
    monkeypatch.setattr(maintenance, "flagship", lambda spark, data_dir, *days: rows)
    assert maintenance.replay_product_analytics(spark, "", path=out).count() == 1
    monkeypatch.setattr(maintenance, "flagship", lambda spark, data_dir, *days: rows.limit(0))
    assert maintenance.replay_product_analytics(spark, "", str(day), str(day), path=out).count() == 0
    assert maintenance.replay_product_analytics(spark, "", path=str(tmp_path / "new")).count() == 0


def test_replayed_day_equals_that_day_of_a_full_run(spark, small_dir, tmp_path):
    day = dt.date(2026, 3, 4)
    start = int(dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc).timestamp() * 1000)
    full = product_statistics(spark, small_dir).filter((F.col("window_start") >= start) & (F.col("window_start") < start + 86_400_000))
    replayed = maintenance.replay_product_analytics(spark, small_dir, str(day), str(day), str(tmp_path / "by_day"))
    rows = full.collect()
    assert rows
    assert_same_rows(replayed, full.columns, rows)


def test_second_publish_continues_the_offsets(spark, tmp_path):
    out = str(tmp_path / "log")
    records = spark.createDataFrame([("A", "1"), ("B", "2")], "key string, value string")
    for _ in range(2):
        append_keyed_log(records, out)
    offsets = [r[0] for r in spark.read.parquet(out).select("log_offset").collect()]
    assert len(set(offsets)) == 4
