"""Approximate aggregates stay within their stated error against exact counts."""

import math

from pyspark.sql import functions as F

from shoplens.plans import events, insights


def test_approx_unique_users_error(spark, odd_dir):
    approx = events.approx_unique_users(spark, odd_dir)
    exact = events.window_stats_all_products(spark, odd_dir).select("product_id", "window_start", "unique_users")
    rows = approx.join(exact, ["product_id", "window_start"]).collect()
    assert len(rows) == exact.count()
    errs = []
    for r in rows:
        e, a = r["unique_users"], r["approx_unique_users"]
        assert abs(a - e) <= max(0.05 * e, 2)
        if e:
            errs.append(((a - e) / e) ** 2)
    assert math.sqrt(sum(errs) / len(errs)) <= 0.02


def test_daily_active_users_error(spark, odd_dir):
    exact = (events.valid_events(spark, odd_dir)
             .groupBy(F.to_date("event_time").alias("day")).agg(F.countDistinct("user_id").alias("e")))
    for r in insights.approx_daily_active_users(spark, odd_dir).join(exact, "day").collect():
        assert abs(r["approx_users"] - r["e"]) <= 0.03 * r["e"]


def test_value_quantiles_rank(spark, small_dir):
    valid = events.valid_events(spark, small_dir)
    values = {}
    for r in valid.select("product_id", "value").collect():
        values.setdefault(r["product_id"], []).append(r["value"])
    for r in insights.approx_value_quantiles(spark, small_dir).collect():
        vs = sorted(values[r["product_id"]])
        n = len(vs)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_heavy_hitters_band(spark, small_dir):
    valid = events.valid_events(spark, small_dir).withColumn("h", F.date_trunc("hour", "event_time"))
    counts = valid.groupBy("h", "product_id").count().collect()
    totals = {}
    for r in counts:
        totals[r["h"]] = totals.get(r["h"], 0) + r["count"]
    got = {(r["hour_start"], r["product_id"]) for r in insights.heavy_hitter_products(spark, small_dir).collect()}
    for r in counts:
        share = r["count"] / totals[r["h"]]
        if share >= 0.01:
            assert (r["h"], r["product_id"]) in got
        if share < 0.009:
            assert (r["h"], r["product_id"]) not in got
