"""Order-dependent operators that stay parallel when one key is huge.

Looking at "the previous event of the same user" normally means a window
partitioned by user, which puts a busy user's whole history on one task. Here
each key's history is cut into time buckets (an hour by default): row-level
windows run per (key, bucket), and what one bucket needs from the earlier
ones (the last row, the latest session start) comes from a small per-bucket
table whose size is the number of non-empty (key, bucket) pairs, not the
number of events. The bucket must not decrease along the order.

``running_before`` does the same for sums and extremes of earlier values, also in
a single global order such as the arrival order of the whole log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shoplens.functions.time import HOUR_MS, MINUTE_MS


def previous_row(df: DataFrame, keys: list[str], order: list[str], time_ms: Column, carry: list[str],
                 bucket_ms: int = HOUR_MS, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: the value on the previous row of the same key.

    ``order`` gives a total order within a key; ``time_ms`` (epoch ms, non-decreasing
    along ``order``) picks the bucket.
    """
    cols = df.columns
    b = df.withColumn("_bucket", F.floor(time_ms / F.lit(bucket_ms)))
    w_in = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    rows = b.select("*", F.row_number().over(w_in).alias("_rn"),
                    *[F.lag(c).over(w_in).alias(f"_lag_{c}") for c in carry],
                    F.lead(F.lit(1)).over(w_in).isNull().alias("_is_last"))
    # The bucket's last row comes from the same window, so both uses of ``rows``
    # share one shuffle and sort (and one decoding of the input).
    last = rows.filter(F.col("_is_last")).select(*keys, "_bucket", F.struct(*carry).alias("_last"))
    w_b = Window.partitionBy(*keys).orderBy("_bucket")
    carried = last.select(*keys, "_bucket", F.lag("_last").over(w_b).alias("_prev_bucket_last"))
    joined = rows.join(carried, [*keys, "_bucket"], "left")
    return joined.select(*cols, *[
        F.when(F.col("_rn") == 1, F.col(f"_prev_bucket_last.{c}")).otherwise(F.col(f"_lag_{c}")).alias(prefix + c)
        for c in carry])


def sessionize(df: DataFrame, key: str, time_ms: str, gap_ms: int, tiebreak: list[str] | None = None,
               bucket_ms: int = HOUR_MS) -> DataFrame:
    """Add ``session_start`` (epoch ms): a new session starts when the gap to the previous
    event of the same key exceeds ``gap_ms`` (a gap of exactly ``gap_ms`` continues it).
    """
    order = [time_ms, *(tiebreak or [])]
    cols = df.columns
    t = F.col(time_ms)
    b = df.withColumn("_bucket", F.floor(t / F.lit(bucket_ms)))
    w_in = Window.partitionBy(key, "_bucket").orderBy(*order)
    rows = b.select("*", F.row_number().over(w_in).alias("_rn"), F.lag(time_ms).over(w_in).alias("_lag_t"))
    rows = rows.withColumn("_inner_start", F.col("_lag_t").isNotNull() & (t - F.col("_lag_t") > gap_ms))
    per_bucket = (rows.groupBy(key, "_bucket")
                  .agg(F.min(time_ms).alias("_min_t"), F.max(time_ms).alias("_max_t"),
                       F.max(F.when(F.col("_inner_start"), t)).alias("_inner_max_start")))
    w_b = Window.partitionBy(key).orderBy("_bucket")
    prev_max = F.lag("_max_t").over(w_b)
    per_bucket = per_bucket.select(
        key, "_bucket", "_min_t", "_inner_max_start",
        (prev_max.isNull() | (F.col("_min_t") - prev_max > gap_ms)).alias("_first_is_start"))
    per_bucket = per_bucket.withColumn(
        "_bucket_max_start",
        F.greatest(F.col("_inner_max_start"), F.when(F.col("_first_is_start"), F.col("_min_t"))))
    per_bucket = per_bucket.select(
        key, "_bucket", "_first_is_start",
        F.max("_bucket_max_start").over(w_b.rowsBetween(Window.unboundedPreceding, -1)).alias("_carried_start"))
    joined = rows.join(per_bucket, [key, "_bucket"], "left")
    flag = F.when(F.col("_rn") == 1, F.col("_first_is_start")).otherwise(F.col("_inner_start"))
    running = F.max(F.when(flag, t)).over(w_in.rowsBetween(Window.unboundedPreceding, 0))
    return joined.select(*cols, F.coalesce(running, F.col("_carried_start")).alias("session_start"))


def _plus(a: Column | str, b: Column | str) -> Column:
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def running_before(df: DataFrame, keys: list[str], order: list[Column | str], bucket: Column, values: dict[str, str],
                   gather=F.max, backwards: bool = False) -> DataFrame:
    """Add columns gathered over the rows of the same keys strictly earlier in ``order``.

    ``values`` maps each new column to the one whose largest (``F.max``), smallest (``F.min``) or
    summed (``F.sum``) earlier value it takes. ``bucket`` must not decrease along the order (not
    increase with ``backwards``). Without keys the order is global, and one task goes over
    one row per bucket. The rows are read twice, so decode or write them before.
    """
    earlier = (Window.unboundedPreceding, -1)
    rows = df.withColumn("_bucket", bucket)
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(*earlier)
    across = Window.partitionBy(*keys).orderBy(F.desc("_bucket") if backwards else F.asc("_bucket")).rowsBetween(*earlier)
    carried = rows.groupBy(*keys, "_bucket").agg(*[gather(v).alias(f"_own_{n}") for n, v in values.items()]).select(
        *keys, "_bucket", *[gather(f"_own_{n}").over(across).alias(f"_carried_{n}") for n in values])
    both = {F.max: F.greatest, F.min: F.least, F.sum: _plus}[gather]
    return (rows.withColumns({f"_within_{n}": gather(v).over(within) for n, v in values.items()}).join(carried, [*keys, "_bucket"], "left")
            .select(*df.columns, *[both(f"_within_{n}", f"_carried_{n}").alias(n) for n in values]))


def prior_max(df: DataFrame, order: list[str], value: str, bucket_ms: int = MINUTE_MS) -> DataFrame:
    """Add ``prior_max``: the largest ``value`` over rows that arrived strictly earlier.

    ``order`` starts with the arrival time; the rows are grouped by arrival minute,
    so a task sorts what arrived in a few minutes.
    """
    return running_before(df, [], order, F.floor(F.unix_millis(order[0]) / F.lit(bucket_ms)), {"prior_max": value})


def interval_lookup(rows: DataFrame, intervals: DataFrame, key: str, row_id: list[str], time_col: str,
                    from_col: str, to_col: str, bucket_ms: int = 86_400_000, closed_start: bool = True,
                    how: str = "left") -> DataFrame:
    """Attach to each row the interval of the same key that contains its time (epoch-ms columns).

    Intervals are ``[from, to)`` when ``closed_start`` else ``(from, to]``; a
    NULL ``to`` is open-ended. The intervals of one key must not overlap.
    Bounded intervals are spread over the time buckets they overlap and joined
    on (key, bucket), so a row meets only the intervals of its own bucket; the
    open-ended interval of a key (its last one) joins on the key alone. No row is
    paired with every interval of its key. With ``how="inner"`` the two joins
    carry the whole row and their union is the result (this also works when
    ``rows`` is a stream and ``intervals`` static). With ``how="left"`` the
    matches are joined back to the rows on the ``row_id`` columns.
    """
    t = F.col(time_col)
    payload = [x for x in intervals.columns if x not in (key, from_col, to_col)]

    def inside(f, e):
        if closed_start:
            return (f <= t) & (e.isNull() | (t < e))
        return (f < t) & (e.isNull() | (t <= e))

    ik, fr, to = F.col("_ik"), F.col("_from"), F.col("_to")
    last = to - 1 if closed_start else to
    spans = intervals.select(F.col(key).alias("_ik"), F.col(from_col).alias("_from"), F.col(to_col).alias("_to"),
                             *payload)
    bounded = spans.filter(to.isNotNull()).select(
        "*", F.explode(F.sequence(F.floor(fr / bucket_ms).cast("bigint"),
                                  F.floor(last / bucket_ms).cast("bigint"))).alias("_ib"))
    open_ended = spans.filter(to.isNull())
    carried = rows.columns if how == "inner" else list(dict.fromkeys([*row_id, key, time_col]))
    probe = rows.select(*carried, F.floor(t / bucket_ms).cast("bigint").alias("_ib"))
    hit_bounded = probe.join(bounded, (F.col(key) == ik) & (probe["_ib"] == bounded["_ib"]) & inside(fr, to), "inner")
    hit_open = probe.join(open_ended, (F.col(key) == ik) & inside(fr, to), "inner")
    if how == "inner":
        return (hit_bounded.select(*[probe[c] for c in carried], *payload)
                .unionByName(hit_open.select(*[probe[c] for c in carried], *payload)))
    hits = (hit_bounded.select(*row_id, *payload).unionByName(hit_open.select(*row_id, *payload)))
    return rows.join(hits, row_id, how)
