"""Hopping-window statistics on a hand-made event log (made up for the test)."""

import random

import pytest
from pyspark.sql import functions as F

from shoplens.operators import events as ev_ops
from shoplens.operators import metadata as meta_ops
from shoplens.operators import windows as win_ops
from tests.helpers import BASE_MS, event_json, event_log, meta_json, metadata_log

EVENTS = [("H-700", "u1", "view", 10, 10.0), ("H-700", "u1", "view", 20, 20.0), ("H-700", "u2", "purchase", 70, 5.5),
          ("C-41", "u1", "view", 60, 1.0), ("X-9", "u3", "view", 30, 7.0)]


def _run(spark, rename=None):
    rename = rename or {}
    raw = event_log(spark, [(0, i, e[3] + 1, rename.get(e[0], e[0]), event_json(rename.get(e[0], e[0]), *e[1:]))
                            for i, e in enumerate(EVENTS)])
    meta = metadata_log(spark, [(0, 0, "H-700", meta_json("H-700", "Garden hose", "Outdoor", 31.5)),
                                (1, 0, rename.get("C-41", "C-41"),
                                 meta_json(rename.get("C-41", "C-41"), "Clay pot", "Outdoor", 8.25))])
    return win_ops.product_analytics(ev_ops.decode_events(raw), meta_ops.metadata_latest(meta))


def _minute(ms):
    return (ms - BASE_MS) // 60000


def test_hopping_windows(spark):
    rows = {(r["product_id"], _minute(r["window_start"])): r for r in _run(spark).collect()}
    assert len(rows) == 11
    assert (rows[("H-700", -4)]["view_count"], rows[("H-700", -4)]["unique_users"]) == (2, 1)
    assert rows[("H-700", -4)]["total_value"] == 30.0 and rows[("H-700", -4)]["conversion_rate"] == 0.5
    for m in range(-3, 1):
        r = rows[("H-700", m)]
        assert (r["view_count"], r["unique_users"], r["total_value"]) == (3, 2, 35.5)
    assert rows[("H-700", 1)]["view_count"] == 1
    assert {m for p, m in rows if p == "C-41"} == {-3, -2, -1, 0, 1}
    assert all(r["window_end"] - r["window_start"] == 300000 for r in rows.values())
    assert all(r["unique_users"] <= r["view_count"] for r in rows.values())


def test_hyphenated_ids_keep_their_numbers(spark):
    plain = sorted((r["view_count"], r["unique_users"], r["window_start"]) for r in _run(spark).collect())
    renamed = _run(spark, {"C-41": "H-700-1"}).collect()
    assert sorted((r["view_count"], r["unique_users"], r["window_start"]) for r in renamed) == plain
    assert {r["product_id"] for r in renamed} == {"H-700", "H-700-1"}


def test_view_count_law(spark, small_dir):
    from shoplens.plans.events import valid_events, window_stats_all_products
    total = window_stats_all_products(spark, small_dir).agg({"view_count": "sum"}).collect()[0][0]
    assert total == 5 * valid_events(spark, small_dir).count()


def test_events_are_shuffled_once_for_all_their_windows(spark, capsys):
    rows = spark.createDataFrame([("A", u, 60_000 * m + 1, 1.0) for m in range(50, 70) for u in ("u", f"u{m}", None)],
                                 "product_id string, user_id string, ms long, value double")
    stats = win_ops.window_stats(rows.select("*", F.timestamp_millis("ms").alias("event_time")))
    stats.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    got = {r["window_start"] // 60_000: (r["view_count"], r["unique_users"], r["total_value"]) for r in stats.collect()}
    inside = {s: min(69, s + 4) - max(50, s) + 1 for s in range(46, 70)}
    assert got == {s: (3 * n, n + 1, 3.0 * n) for s, n in inside.items()}


def test_tasks_grow_with_the_windows_of_an_event(spark):
    rows = spark.range(1).selectExpr("'A' product_id", "'u' user_id", "timestamp_millis(id) event_time", "1.0D value")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert win_ops.dealt_window_starts(rows, "product_id").rdd.getNumPartitions() == 5 * tasks
    assert win_ops.dealt_window_starts(rows, "product_id", slide=None).rdd.getNumPartitions() == tasks


def _users_by_hand(rows, size, slide, closed):
    """Views and distinct users per window, each (event, window) pair looked at by itself."""
    windows = {}
    for user, ms, shut in rows:
        start = ms // slide * slide
        while start > ms - size:
            if not closed or shut is None or start > shut:
                windows.setdefault(start, []).append(user)
            start -= slide
    return {s: (len(u), len({x for x in u if x is not None})) for s, u in windows.items()}


@pytest.mark.parametrize("closed", [False, True])
@pytest.mark.parametrize("size, slide", [(5, 1), (5, 5), (7, 3), (150, 40)])
def test_each_user_counts_once_per_window(spark, size, slide, closed):
    rng = random.Random(size + closed)
    rows = []
    for _ in range(600):
        ms = rng.randrange(50 * 60_000, 80 * 60_000)
        rows.append((rng.choice(["a", "b", "c", None]), ms, rng.choice([None, ms - rng.randrange(-60_000, size * 60_000)])))
    events = spark.createDataFrame([("A", *r, 1.0) for r in rows], "product_id string, user_id string, ms long, shut long, value double")
    stats = win_ops.shared_window_stats(events.withColumn("event_time", F.timestamp_millis("ms")), f"{size} minutes", f"{slide} minutes",
                                        closed=F.col("shut") if closed else None, shares=win_ops.PRODUCT_SHARES)
    got = {r["window_start"]: (r["view_count"], r["unique_users"]) for r in stats.collect()}
    assert got == _users_by_hand(rows, size * 60_000, slide * 60_000, closed)


def test_windows_stay_in_place_for_their_metadata(spark, capsys):
    events = spark.createDataFrame([("A", "u", 1.0, 60_000 * m) for m in range(0, 3000, 7)], "product_id string, user_id string, value double, ms long")
    meta = spark.createDataFrame([("A", "a", "x", 1.0), ("B", "b", "x", 1.0)], "product_id string, name string, category string, base_price double")
    stats = win_ops.product_analytics(events.withColumn("event_time", F.timestamp_millis("ms")), meta)
    stats.explain()
    # One for the events, one for the metadata.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
    assert stats.agg(F.sum("view_count")).first()[0] == 5 * events.count()


def test_missing_windows_are_walked_by_the_hour(spark, capsys):
    held = {"A": [-61, -60, -1, 0, 59, 60, 61, 300], "B": [7], "C": list(range(200)), "D": [59, 119, 120, 185]}
    stats = spark.createDataFrame([(p, m * 60_000) for p, ms in held.items() for m in ms], "product_id string, window_start long")
    missing = win_ops.missing_windows(stats)
    missing.explain()
    # Windows are put together before any of them is moved.
    assert "partial_bit_or" in capsys.readouterr().out
    expected = {(p, m) for p, ms in held.items() for m in range(min(ms), max(ms)) if m not in ms}
    got = [(r["product_id"], r["window_start"] // 60_000) for r in missing.collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_copies_of_a_record_count_once(spark):
    # Made-up events: the record at offset 0 comes three times, the one at offset 1 is an equal event of its own.
    event = event_json("A", "u", "view", 30, 2.0)
    raw = event_log(spark, [(0, 0, 40, "A", event)] * 3 + [(0, 1, 40, "A", event), (1, 1, 41, "A", event_json("A", None, "view", 3590, 1.0)), (1, 2, 41, "A", "no event")])
    copies, once = ev_ops.decode_events(raw, copies=True), ev_ops.decode_events(raw)
    assert copies.count() == 5
    for statistics in (win_ops.window_stats, win_ops.window_user_counts):
        got, want = (sorted(map(str, df.collect())) for df in (statistics(copies, copies=True), statistics(once)))
        assert got == want


def test_events_are_moved_once(spark, small_dir):
    """Copies of records are dropped where the events are dealt out."""
    from shoplens.plans import events
    for job, shuffles in ((events.window_stats_all_products, 1), (events.legacy_unique_users_bounds, 1), (events.window_last_event, 1)):
        assert job(spark, small_dir)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == shuffles


def test_missing_windows_over_several_listed_parts(spark):
    # A made-up product with windows at minutes 0, 1 and 1000 of a day, and one with a single window.
    stats = spark.createDataFrame([("A", 0), ("A", 60_000), ("A", 60_000_000), ("B", 0)], "product_id string, window_start bigint")
    got = sorted((r["product_id"], r["window_start"] // 60_000) for r in win_ops.missing_windows(stats).collect())
    assert got == [("A", i) for i in range(2, 1000)]
