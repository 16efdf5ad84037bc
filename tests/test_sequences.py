"""Skew-safe ordering operators against brute force on random data.

Small buckets force many bucket boundaries, so the carried state between
buckets is exercised.
"""

import random

from pyspark.sql import functions as F

from shoplens.operators.sequences import previous_row, prior_max, running_before, sessionize


def _rows(seed, users=4, n=400):
    rnd = random.Random(seed)
    return [(f"u{rnd.randrange(users)}", rnd.randrange(0, 20_000_000), i) for i in range(n)]


def test_sessionize_matches_brute_force(spark):
    rows = _rows(1)
    df = spark.createDataFrame(rows, "user string, t long, seq long")
    got = {(r["user"], r["t"], r["seq"]): r["session_start"]
           for r in sessionize(df, "user", "t", 1_800_000 // 10, tiebreak=["seq"], bucket_ms=60_000).collect()}
    expected = {}
    for user in {r[0] for r in rows}:
        start, prev = None, None
        for u, t, s in sorted((r for r in rows if r[0] == user), key=lambda r: (r[1], r[2])):
            if prev is None or t - prev > 180_000:
                start = t
            expected[(u, t, s)] = start
            prev = t
    assert got == expected


def test_previous_row_matches_brute_force(spark):
    rows = _rows(2)
    df = spark.createDataFrame(rows, "user string, t long, seq long")
    got = {r["seq"]: r["prev_seq"] for r in previous_row(df, ["user"], ["t", "seq"], F.col("t"), ["seq"],
                                                         bucket_ms=500_000).collect()}
    expected = {}
    for user in {r[0] for r in rows}:
        prev = None
        for _, _, s in sorted((r for r in rows if r[0] == user), key=lambda r: (r[1], r[2])):
            expected[s] = prev
            prev = s
    assert got == expected


def test_prior_max_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.randrange(1000), i, rnd.randrange(10_000)) for i in range(500)]
    df = spark.createDataFrame(rows, "arrival long, seq long, v long").withColumn("arrival", F.timestamp_millis("arrival"))
    got = {r["seq"]: r["prior_max"] for r in prior_max(df, ["arrival", "seq"], "v", bucket_ms=70).collect()}
    best, expected = None, {}
    for a, s, v in sorted(rows):
        expected[s] = best
        best = v if best is None else max(best, v)
    assert got == expected


def test_interval_lookup_matches_brute_force(spark):
    from shoplens.operators.sequences import interval_lookup
    rnd = random.Random(4)
    intervals, rows = [], []
    for key in ["a", "b", "c"]:
        t = rnd.randrange(0, 50)
        for v in range(rnd.randrange(1, 5)):
            nxt = t + rnd.randrange(1, 300)
            intervals.append((key, t, nxt, f"{key}{v}"))
            t = nxt
        intervals[-1] = (key, intervals[-1][1], None, intervals[-1][3])
    for i in range(300):
        rows.append((i, rnd.choice(["a", "b", "c", "d"]), rnd.randrange(0, 1200)))
    r = spark.createDataFrame(rows, "id long, k string, t long")
    iv = spark.createDataFrame(intervals, "k string, f long, e long, label string")
    for closed_start in (True, False):
        def contains(f, e, t):
            return (f <= t and (e is None or t < e)) if closed_start else (f < t and (e is None or t <= e))
        expected = {}
        for i, k, t in rows:
            hit = [lab for kk, f, e, lab in intervals if kk == k and contains(f, e, t)]
            expected[i] = hit[0] if hit else None
        got = {x["id"]: x["label"] for x in interval_lookup(r, iv, "k", ["id"], "t", "f", "e", bucket_ms=37,
                                                            closed_start=closed_start).collect()}
        assert got == expected
        inner = interval_lookup(r, iv, "k", ["id"], "t", "f", "e", bucket_ms=37, closed_start=closed_start,
                                how="inner").collect()
        assert {x["id"]: x["label"] for x in inner} == {i: v for i, v in expected.items() if v is not None}
        assert len(inner) == len({x["id"] for x in inner})


def test_running_sums_and_minima_match_brute_force(spark):
    rnd = random.Random(4)
    rows = [(rnd.choice("ab"), i, rnd.choice([None, *range(50)])) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, seq long, v long")
    sums = running_before(df, ["k"], ["seq"], F.floor(F.col("seq") / 9), {"s": "v"}, gather=F.sum)
    later = running_before(df, ["k"], [F.desc("seq")], F.floor(F.col("seq") / 9), {"m": "v"}, gather=F.min, backwards=True)
    got = {r["seq"]: (r["s"], r["m"]) for r in sums.join(later.select("seq", "m"), "seq").collect()}
    known = lambda k, places: [rows[j][2] for j in places if rows[j][0] == k and rows[j][2] is not None]
    assert got == {i: (sum(known(k, range(i))), min(known(k, range(i + 1, 200)), default=None)) for k, i, _ in rows}
