"""Pricing, promotion, retention and unusual-hour measures on rows worked out by hand. All of them are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from shoplens.operators import marketing
from tests.helpers import ts

HOUR = 3600


def _clean(spark, rows):
    """rows: (product, user, type, event second, value)."""
    return spark.createDataFrame([(p, u, k, ts(s), v) for p, u, k, s, v in rows],
                                 "product_id string, user_id string, event_type string, event_time timestamp, value double")


def test_price_changes_with_overlapping_periods(spark):
    day = 24 * HOUR
    clean = _clean(spark, [("A", "u", "view", 0, 1.0), ("A", "u", "purchase", day, 0.1), ("A", None, "purchase", day + HOUR, 0.2),
                           ("A", "u", "view", 2 * day, 1.0), ("A", "u", "cart", day, 9.0), ("B", "u", "purchase", day, 7.0)])
    changes = spark.createDataFrame([("A", 1, ts(day), 1.0, 2.0), ("A", 2, ts(day + HOUR), 2.0, 3.0), ("C", 3, ts(day), None, 3.0)],
                                    "product_id string, log_offset long, changed_at timestamp, old_price double, new_price double")
    rows = marketing.price_change_impact(clean, changes).orderBy("log_offset").collect()
    # views, purchases and revenue, each before and after; the view at the end of the second day only lies in the later period.
    assert [tuple(r)[5:] for r in rows] == [(1, 0, 0, 2, 0.0, 0.3), (0, 1, 1, 1, 0.1, 0.2), (0, 0, 0, 0, 0.0, 0.0)]


def test_medians_of_even_odd_and_tied_groups(spark):
    rows = [("odd", v) for v in (5, 1, 9)] + [("even", v) for v in (4, 1, 2, 9)] + [("tied", v) for v in (3, 3, 3, 8)] + [(None, 7)]
    medians = marketing.group_medians(spark.createDataFrame(rows, "g string, v long"), "g", "v")
    assert {r["g"]: r["median"] for r in medians.collect()} == {"odd": 5, "even": 3, "tied": 3, None: 7}


def test_promotion_needs_stock_views_and_few_sales(spark):
    products = [("A", 10, 1), ("B", 10, 9), ("C", 4, 0), ("D", 10, 1), ("E", 50, 5), ("F", 10, 0)]
    conversion = spark.createDataFrame([(p, v, c, c / v) for p, v, c in products], "product_id string, viewers long, converters long, purchase_rate double")
    metadata = spark.createDataFrame([(p, p, None if p == "E" else "x", 1.0) for p in "ABCDE"], "product_id string, name string, category string, base_price double")
    stock = spark.createDataFrame([(i, p, w, n) for i, (p, w, n) in enumerate([("A", "W", 2_000_000_000), ("A", "V", 2_000_000_000), ("B", "W", 1),
                                                                              ("C", "W", 1), ("D", "W", 5), ("D", "W", 0), ("E", "W", 1)])],
                                  "stock_seq long, product_id string, warehouse_id string, quantity int")
    rows = marketing.promotion_candidates(conversion, metadata, stock).collect()
    assert [(r["product_id"], r["category_rate"], r["total_stock"]) for r in rows] == [("A", 11 / 34, 4_000_000_000)]


def test_retention_by_first_day(spark):
    clean = _clean(spark, [("A", "u1", "view", 0, 1.0), ("A", "u1", "view", 60, 1.0), ("A", "u1", "view", 48 * HOUR, 1.0),
                           ("A", "u2", "view", 10, 1.0), ("A", "u3", "view", 24 * HOUR, 1.0), ("A", None, "view", 0, 1.0)])
    rows = marketing.user_retention(clean).orderBy("cohort_day", "day_number").collect()
    assert [tuple(r)[1:] for r in rows] == [(0, 2, 2, 1.0), (2, 2, 1, 0.5), (0, 1, 1, 1.0)]
    assert marketing.user_retention(clean.filter(F.lit(False))).count() == 0
