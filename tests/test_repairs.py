"""Repairs of product ids and of the metadata changelog, and what a lateness grace costs. All rows are made up for the test."""

from pyspark.sql import functions as F

from shoplens.operators import marketing, quality
from shoplens.operators.metadata import catalog_changes
from shoplens.plans import maintenance
from shoplens.plans import quality as quality_jobs
from tests.helpers import ts


def test_right_id_needs_more_than_half_of_the_events(spark):
    sent = [("p1 ", "P1")] * 2 + [("p1 ", None), ("half", "P1"), ("half", None), ("known", "P1"), ("stray", "gone"), ("spaced", " P2\n")]
    clean = spark.createDataFrame(sent, "product_id string, record_key string")
    metadata = spark.createDataFrame([("P1",), ("P2",), ("known",)], "product_id string")
    repairs = quality.right_product_ids(clean, metadata)
    assert {tuple(r) for r in repairs.collect()} == {("p1 ", "P1", 3, 2), ("spaced", "P2", 1, 1)}
    mended = quality.with_right_ids(clean, repairs)
    assert sorted(r[0] for r in mended.select("product_id").collect()) == ["P1"] * 3 + ["P2", "half", "half", "known", "stray"]
    assert quality.right_product_ids(mended, metadata).count() == 0


def test_repaired_events_need_no_repair(spark, small_dir, tmp_path):
    first = quality_jobs.repair_product_ids(spark, small_dir, str(tmp_path / "events"))
    assert not first.isEmpty()
    mended = spark.read.parquet(str(tmp_path / "events"))
    assert quality_jobs.repair_product_ids(spark, small_dir, str(tmp_path / "again"), mended).count() == 0
    assert spark.read.parquet(str(tmp_path / "again")).exceptAll(mended).count() == 0


def test_catalog_changes(spark):
    products = spark.createDataFrame([("same", "A", None), ("same", "A", None), ("new", "B", "x"), ("renamed", "C ", "x"), ("repriced", "D", "x"),
                                      ("clash", "E", "x"), ("clash", "E", None)], "product_id string, name string, category string")
    prices = spark.createDataFrame([("repriced", 2.5), ("renamed", None)], "product_id string, price double")
    metadata = spark.createDataFrame([("same", "A", None, 1.0), ("renamed", "C", "x", 3.0), ("repriced", "D", "x", None), ("old", "F", "x", 1.0),
                                      ("clash", "E", "x", 1.0)], "product_id string, name string, category string, base_price double")
    assert {tuple(r) for r in catalog_changes(products, prices, metadata).collect()} == {
        ("new", "insert", "B", "x", None), ("renamed", "update", "C ", "x", 3.0), ("repriced", "update", "D", "x", 2.5),
        ("old", "delete", None, None, None), ("clash", "conflict", None, None, None)}


def test_second_sync_reports_only_conflicts(spark, small_dir, tmp_path):
    log = str(tmp_path / "changelog")
    first = maintenance.sync_catalog_metadata(spark, small_dir, log)
    conflicts = first.filter("change = 'conflict'").count()
    assert first.count() > conflicts
    records = spark.read.parquet(log)
    assert records.count() == first.count() - conflicts
    assert maintenance.sync_catalog_metadata(spark, small_dir, log).select("change").collect() == [("conflict",)] * conflicts
    assert spark.read.parquet(log).count() == records.count()


def test_grace_costs(spark):
    # The second event is ten minutes behind the first; the third lies in some of its windows and is on time.
    log = [(0, 0, ts(1), "A", ts(600)), (0, 1, ts(2), "A", ts(0)), (0, 2, ts(3), "B", ts(600))]
    valid = spark.createDataFrame(log, "log_partition int, log_offset long, record_time timestamp, product_id string, event_time timestamp")
    rows = {r["grace_minutes"]: tuple(r)[1:] for r in quality.lateness_grace_cost(valid, (1, 5, 6, 9, 10)).collect()}
    # Its windows end one to five minutes after it, so nine to five minutes before the latest time seen.
    assert rows == {1: (5, 1, 5, 5), 5: (5, 1, 5, 5), 6: (4, 0, 4, 4), 9: (1, 0, 1, 1), 10: (0, 0, 0, 0)}
    assert quality.lateness_grace_cost(valid.filter("false"), (1, 5)).collect() == [(1, 0, 0, 0, 0), (5, 0, 0, 0, 0)]


def test_journeys_end_at_each_purchase(spark):
    day = 86400
    steps = [("view", 0, 5.0), ("view", 0, 5.0), ("cart", day, 5.0), ("purchase", day, 5.0), ("purchase", day, 7.0), ("purchase", 2 * day, 5.0),
             ("view", 2 * day + 1, 5.0), ("view", 3 * day, 5.0), ("purchase", 3 * day, 5.0), ("view", 4 * day, 5.0)]
    clean = spark.createDataFrame([("U", "P", kind, ts(s), value) for kind, s, value in steps] + [(None, "P", "purchase", ts(0), 1.0)], "user_id string, product_id string, event_type string, event_time timestamp, value double")
    rows = marketing.purchase_journeys(clean).orderBy("purchased_at").select("revenue", "views", "carts", F.unix_millis("first_touch"), "time_to_purchase_ms")
    at = lambda s: int(ts(s).timestamp() * 1000)
    assert [tuple(r) for r in rows.collect()] == [
        (12.0, 1, 1, at(0), day * 1000), (5.0, 0, 0, None, None), (5.0, 2, 0, at(2 * day + 1), (day - 1) * 1000)]
