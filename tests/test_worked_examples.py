"""Jobs over a small store whose results are worked out by hand. All events and products are made up for the test."""

import pytest

from shoplens.plans import events, insights, quality
from tests.helpers import BASE_MS, event_json, event_log, meta_json, metadata_log

# (product, user, type, event second, value, arrival second)
EVENTS = [
    ("A", "u1", "view", 10, 1.0, 11), ("A", "u1", "purchase", 70, 20.0, 71), ("A", "u2", "view", 65, 2.0, 500),
    ("B", "u1", "view", 30, 4.0, 31), ("A", None, "view", 20, 8.0, 21), ("C", "u3", "cart", 600, 0.0, 601),
    ("C", "u3", "cart", 1200, 0.0, 1201), ("C", "u3", "purchase", 1200, 50.0, 1202),
    ("A", "u2", "purchase", 60, 30.0, 61), ("A", "u1", "purchase", 130, 10.0, 131),
]


def _write_log(spark, folder, rows):
    log = event_log(spark, [(0, i, arrival, product, event_json(product, user, kind, second, value))
                            for i, (product, user, kind, second, value, arrival) in enumerate(rows)])
    log.write.parquet(f"{folder}/event_log.parquet")


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Products A and B have metadata; that of C was deleted."""
    folder = str(tmp_path_factory.mktemp("store"))
    _write_log(spark, folder, EVENTS)
    changes = [(0, 0, "A", meta_json("A", "Speaker", "Audio", 20.0)), (1, 0, "B", meta_json("B", "Cable", "Audio", 4.0)),
               (2, 0, "C", meta_json("C", "Lamp", "Light", 50.0)), (3, 5, "C", None)]
    metadata_log(spark, changes).write.parquet(f"{folder}/metadata_log.parquet")
    rules = [(1, "busy", "view_count", ">=", 6.0, True), (2, "switched off", "view_count", ">", 0.0, False),
             (3, "no such metric", "clicks", ">", 0.0, True), (4, "poor", "total_value", "<", 5.0, True)]
    (spark.createDataFrame(rules, "rule_id long, rule_name string, metric string, comparison string, threshold double, active boolean")
     .write.parquet(f"{folder}/alert_rules.parquet"))
    return folder


def _minute(ms):
    return (ms - BASE_MS) // 60_000


def _rows(df, *columns):
    """Rows as sorted tuples, window and minute starts as minutes after the base time."""
    value = lambda r, c: _minute(r[c]) if c in ("window_start", "minute_start") else r[c]
    return sorted(tuple(value(r, c) for c in columns) for r in df.collect())


def test_last_event_is_the_last_to_arrive(spark, store):
    got = {(p, w): (ms - BASE_MS) // 1000 for p, w, ms in
           _rows(events.window_last_event(spark, store), "product_id", "window_start", "last_event_ms")}
    assert {w: s for (p, w), s in got.items() if p == "A"} == {-4: 20, -3: 65, -2: 65, -1: 65, 0: 65, 1: 65, 2: 130}
    assert {w: s for (p, w), s in got.items() if p == "C"} == {w: 600 for w in range(6, 11)} | {w: 1200 for w in range(16, 21)}


def test_user_counts_per_window(spark, store):
    got = _rows(events.window_user_counts(spark, store).filter("product_id = 'A'"), "user_id", "window_start", "event_count")
    assert got == [("u1", -4, 1), ("u1", -3, 2), ("u1", -2, 3), ("u1", -1, 3), ("u1", 0, 3), ("u1", 1, 2), ("u1", 2, 1),
                   *[("u2", w, 2) for w in range(-3, 2)]]


def test_tumbling_windows(spark, store):
    got = _rows(events.tumbling_stats(spark, store), "product_id", "window_start", "view_count", "unique_users", "total_value")
    assert got == [("A", 0, 6, 2, 71.0), ("B", 0, 1, 1, 4.0)]


def test_category_counts_a_user_of_two_products_once(spark, store):
    got = _rows(events.category_window_stats(spark, store), "category", "window_start", "view_count", "unique_users", "total_value")
    assert got == [("Audio", -4, 3, 1, 13.0), ("Audio", -3, 6, 2, 65.0), *[("Audio", w, 7, 2, 75.0) for w in (-2, -1, 0)],
                   ("Audio", 1, 4, 2, 62.0), ("Audio", 2, 1, 1, 10.0)]


def test_enriched_and_orphaned_events(spark, store):
    names = {r["log_offset"]: r["name"] for r in events.enrich_events(spark, store).collect()}
    assert names == {i: {"A": "Speaker", "B": "Cable", "C": None}[e[0]] for i, e in enumerate(EVENTS)}
    assert [tuple(r) for r in events.orphan_events(spark, store).collect()] == [("C", 3, BASE_MS + 600_000, BASE_MS + 1_200_000)]


def test_missing_windows(spark, store):
    assert _rows(events.missing_windows(spark, store), "product_id", "window_start") == [("C", w) for w in range(11, 16)]


def test_trending_products(spark, store):
    got = _rows(insights.trending_products(spark, store, k=1), "window_start", "rank", "product_id", "view_count", "gain")
    assert got == [(-4, 1, "A", 2, 2), (-3, 1, "A", 5, 3), (-2, 1, "A", 6, 1), (-1, 1, "A", 6, 0), (0, 1, "A", 6, 0),
                   (1, 1, "A", 4, -2), (2, 1, "A", 1, -3)]


def test_running_totals(spark, store):
    got = _rows(insights.running_stats(spark, store), "product_id", "minute_start", "events_in_minute", "cumulative_count", "cumulative_value")
    assert got == [("A", 0, 2, 2, 9.0), ("A", 1, 3, 5, 61.0), ("A", 2, 1, 6, 71.0), ("B", 0, 1, 1, 4.0),
                   ("C", 10, 1, 1, 0.0), ("C", 20, 2, 3, 50.0)]


def test_alerts_of_active_rules(spark, store):
    got = _rows(insights.threshold_alerts(spark, store), "product_id", "window_start", "rule_id", "observed")
    assert got == [*[("A", w, 1, 6.0) for w in (-2, -1, 0)], *[("B", w, 4, 4.0) for w in range(-4, 1)]]


def test_purchases(spark, store):
    conversion = _rows(insights.purchase_conversion(spark, store), "product_id", "viewers", "converters", "purchase_rate")
    assert conversion == [("A", 2, 1, 0.5), ("B", 1, 0, 0.0)]
    frequency = _rows(insights.purchase_frequency(spark, store), "user_id", "purchase_count", "mean_gap_ms")
    assert frequency == [("u1", 2, 60_000.0), ("u2", 1, None), ("u3", 1, None)]
    revenue = _rows(insights.revenue_per_user(spark, store), "product_id", "revenue", "active_users", "revenue_per_user")
    assert revenue == [("A", 60.0, 2, 30.0), ("B", 0.0, 1, 0.0), ("C", 50.0, 1, 50.0)]


def test_approximate_category_users(spark, store):
    (row,) = insights.approx_category_unique_users(spark, store).collect()
    assert (row["category"], row["events"], row["approx_users"]) == ("Audio", 7, 2)


def test_cart_is_redeemed_up_to_exactly_one_day_later(spark, tmp_path):
    day = 86_400
    _write_log(spark, tmp_path, [
        ("X", "u1", "cart", 0, 0.0, 1), ("X", "u1", "purchase", day, 5.0, day), ("X", "u2", "cart", 0, 0.0, 1),
        ("X", "u2", "purchase", day + 0.001, 5.0, day + 1), ("X", "u3", "purchase", 5, 5.0, 6), ("X", "u3", "cart", 5, 0.0, 7),
        ("X", "u4", "purchase", 3, 5.0, 4), ("X", "u4", "cart", 9, 0.0, 10), ("Y", "u4", "purchase", 9, 5.0, 10)])
    assert [tuple(r) for r in insights.cart_abandonment(spark, str(tmp_path)).collect()] == [("X", 4, 2, 0.5)]


def test_lateness_starts_beyond_the_grace(spark, tmp_path):
    grace = 1435 * 60
    _write_log(spark, tmp_path, [("L", "u", "view", 0, 0.0, 1), ("L", "u", "view", grace, 0.0, grace),
                                 ("L", "u", "view", 0, 0.0, grace + 1), ("L", "u", "view", -1, 0.0, grace + 2),
                                 ("M", "u", "view", grace, 0.0, grace + 3)])
    assert _rows(quality.late_events(spark, str(tmp_path)), "product_id", "events", "too_late", "max_lateness_ms") == [
        ("L", 4, 1, 1000 * (grace + 1)), ("M", 1, 0, None)]


def test_results_are_written(spark, store, tmp_path):
    log = event_log(spark, [(0, 0, 1, "A", event_json("A", "u1", "view", 0, 1.0)), (0, 1, 2, "A", "not json")])
    log.write.parquet(f"{tmp_path}/event_log.parquet")
    assert events.standardize_events(spark, str(tmp_path), f"{tmp_path}/events").count() == 2
    assert spark.read.parquet(f"{tmp_path}/events/part=clean").select("log_offset", "reject_reason").collect() == [(0, None)]
    quarantine = spark.read.parquet(f"{tmp_path}/events/part=quarantine").select("log_offset", "reject_reason", "payload")
    assert quarantine.collect() == [(1, "unparseable", "not json")]
    for job, name in ((events.product_analytics, "stats"), (events.metadata_versions, "versions")):
        returned = job(spark, store, f"{tmp_path}/{name}")
        assert sorted(spark.read.parquet(f"{tmp_path}/{name}").collect()) == sorted(returned.collect()) != []
