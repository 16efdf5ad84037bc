"""Per-product statistics over time windows of valid events.

Windows are epoch-aligned and half-open. The default hopping window is five
minutes long and starts every minute, so each event lies in five windows.

Events are dealt out to tasks by product and hour before they are copied into their
windows, so each is shuffled once (near the full hour twice) rather than once per window and
aggregation. However popular a product is, its events are spread over several tasks.
Distinct users need no table of users per window: each event knows up to which window its
user was counted by an earlier one, so a task holds one row of counts per window.

Repeated rows of a record are whole-row copies, so they are dealt to the same task. Functions with a
``copies`` option drop them there, which saves a shuffle by record id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec, functions as F

from shoplens import schemas
from shoplens.functions.time import HOUR_MS, interval_millis
from shoplens.operators.events import RECORD_KEY

HOP_SIZE = "5 minutes"
HOP_SLIDE = "1 minute"
# Tasks that a product's windows are dealt to where its metadata has to follow them.
PRODUCT_SHARES = 8
# Missing windows are listed this many starts of each product at a time.
LISTED_STARTS = 240


def time_window(time_col: str = "event_time", size: str = HOP_SIZE, slide: str | None = HOP_SLIDE) -> Column:
    """Window struct ``<start, end>`` for each event; hopping when ``slide`` is given."""
    if slide is None or slide == size:
        return F.window(time_col, size)
    return F.window(time_col, size, slide)


def _bounds() -> list[Column]:
    return [F.col("window_start"), (F.col("window_start") + F.col("_size")).alias("window_end")]


def with_window_starts(events: DataFrame, size: str = HOP_SIZE, slide: str | None = HOP_SLIDE,
                       time_col: str = "event_time") -> DataFrame:
    """One row per (event, window containing it) with ``window_start`` in epoch ms.

    Windows are epoch-aligned and half-open: an event at ``t`` is in every
    window whose start is a multiple of the slide in ``(t - size, t]``. Grouping
    on a bigint start is cheaper than on a window struct; streaming jobs use
    ``time_window`` instead, whose column carries the watermark.
    """
    size_ms = interval_millis(size)
    slide_ms = interval_millis(slide) if slide else size_ms
    count = -(-size_ms // slide_ms)
    ms = F.unix_millis(F.col(time_col))
    latest = F.floor(ms / F.lit(slide_ms)).cast("bigint") * F.lit(slide_ms)
    starts = F.array(*[latest - F.lit(i * slide_ms) for i in range(count)])
    exploded = events.select("*", F.explode(starts).alias("window_start"))
    if size_ms % slide_ms:
        exploded = exploded.filter(F.col("window_start") + F.lit(size_ms) > ms)
    return exploded.withColumn("_size", F.lit(size_ms).cast("bigint"))


def _lengths(size: str, slide: str | None) -> tuple[int, int, int]:
    """Size and slide of a window and the length of a stretch of window starts, in ms."""
    size_ms = interval_millis(size)
    return size_ms, interval_millis(slide) if slide else size_ms, max(HOUR_MS, size_ms)


def _stretch_of(start: Column, stretch_ms: int) -> Column:
    return F.floor(start / F.lit(stretch_ms)).cast("bigint")


def dealt_events(events: DataFrame, group: str, size: str = HOP_SIZE, slide: str | None = HOP_SLIDE,
                 time_col: str = "event_time", shares: int | None = None) -> DataFrame:
    """Events with each ``_stretch`` that their windows start in, all of a group's stretch in one task.

    A stretch is an hour of window starts, or one window if that is longer. Rows are dealt out by
    group and ``_share``: the stretch, or with ``shares`` that many shares of a group's stretches. There are as
    many times more tasks as an event has windows, so that a task holds no more rows for being given the copies.
    """
    size_ms, slide_ms, stretch_ms = _lengths(size, slide)
    ms = F.unix_millis(F.col(time_col))
    start_after = lambda t: (F.floor(t / F.lit(slide_ms)) + 1) * F.lit(slide_ms)
    ends = F.array(_stretch_of(start_after(ms - size_ms), stretch_ms), _stretch_of(start_after(ms) - slide_ms, stretch_ms))
    # With a given number of partitions Spark does not merge small ones, which grow once the events are copied.
    tasks = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")) * -(-size_ms // slide_ms)
    share = F.pmod("_stretch", F.lit(shares)) if shares else F.col("_stretch")
    return events.select("*", F.explode(F.array_distinct(ends)).alias("_stretch")).repartition(tasks, group, share).withColumn("_share", share)


def _own_window_starts(dealt: DataFrame, size: str, slide: str | None, time_col: str) -> DataFrame:
    """``with_window_starts`` for dealt events, each copy with the windows of its own stretch."""
    stretch_ms = _lengths(size, slide)[2]
    return with_window_starts(dealt, size, slide, time_col).filter(_stretch_of(F.col("window_start"), stretch_ms) == F.col("_stretch"))


def dealt_window_starts(events: DataFrame, group: str, size: str = HOP_SIZE, slide: str | None = HOP_SLIDE,
                        time_col: str = "event_time", shares: int | None = None) -> DataFrame:
    """``with_window_starts`` with all rows of a group's window in one task.

    Aggregations by ``group``, ``_share`` and ``window_start`` then need no further shuffle.
    """
    return _own_window_starts(dealt_events(events, group, size, slide, time_col, shares), size, slide, time_col)


def _repeats(order: WindowSpec) -> Column:
    """Whether a row is of the same record as the row before it, for an order in which copies are neighbours."""
    partition, offset = (F.col(c) == F.lag(c).over(order) for c in RECORD_KEY)
    return F.coalesce(partition & offset, F.lit(False))


def conversion_rate(users: Column, views: Column) -> Column:
    """Unique users divided by views; 0.0 without views."""
    return F.coalesce(F.try_divide(users.cast("double"), views.cast("double")), F.lit(0.0))


def shared_window_stats(events: DataFrame, size: str = HOP_SIZE, slide: str | None = HOP_SLIDE, time_col: str = "event_time",
                        group: str = "product_id", closed: Column | None = None, shares: int | None = None, copies: bool = False) -> DataFrame:
    """``window_stats`` with the ``_share`` of the group that a window was dealt to (see ``dealt_events``).

    Windows that start at or before ``closed`` (epoch ms, null for none) do not count an event.

    An event counts in the windows that start after some time and not after the event. Taken by
    that time, a user's earlier events cover all windows up to the latest of them, so
    the event brings its user to the later windows only.
    """
    size_ms, ms = interval_millis(size), F.unix_millis(F.col(time_col))
    record = RECORD_KEY if copies else []
    rows, since = events.select(group, "user_id", "value", time_col, *record), ms - size_ms
    if closed is not None:
        rows = events.select(group, "user_id", "value", time_col, *record, closed.alias("_closed")).filter(F.col("_closed").isNull() | (F.col("_closed") < ms))
        since = F.greatest(since, "_closed")
    by_user = Window.partitionBy(group, "_share", "_stretch", "user_id").orderBy(since, *record)
    counted = {"_counted": F.max(ms).over(by_user.rowsBetween(Window.unboundedPreceding, -1))}
    dealt = dealt_events(rows, group, size, slide, time_col, shares).withColumns(counted | ({"_repeats": _repeats(by_user)} if copies else {}))
    if copies:
        dealt = dealt.filter(~F.col("_repeats"))
    pairs = _own_window_starts(dealt, size, slide, time_col)
    if closed is not None:
        pairs = pairs.filter(F.col("_closed").isNull() | (F.col("window_start") > F.col("_closed")))
    new_user = F.col("user_id").isNotNull() & (F.col("_counted").isNull() | (F.col("window_start") > F.col("_counted")))
    stats = pairs.groupBy(group, "_share", "window_start").agg(
        F.count(F.lit(1)).alias("view_count"), F.count_if(new_user).alias("unique_users"), F.sum("value").alias("total_value"))
    return stats.select(group, "_share", "view_count", "unique_users", "total_value",
                        conversion_rate(F.col("unique_users"), F.col("view_count")).alias("conversion_rate"),
                        "window_start", (F.col("window_start") + F.lit(size_ms)).alias("window_end"))


def approximate_pair_stats(pairs: DataFrame, group: str = "product_id", lg_config_k: int = 14) -> DataFrame:
    """``shared_window_stats`` from dealt (event, window) pairs, with the users estimated by a sketch per window."""
    stats = pairs.groupBy(group, "_share", "window_start", "_size").agg(
        F.count(F.lit(1)).alias("view_count"), F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("unique_users"),
        F.sum("value").alias("total_value"))
    return stats.select(group, "_share", "view_count", "unique_users", "total_value",
                        conversion_rate(F.col("unique_users"), F.col("view_count")).alias("conversion_rate"), *_bounds())


def window_user_counts(events: DataFrame, size: str = HOP_SIZE, slide: str | None = HOP_SLIDE,
                       time_col: str = "event_time", group: str = "product_id", copies: bool = False) -> DataFrame:
    """Events and value per group, user and window (null users kept as their own row)."""
    dealt = dealt_events(events.select(group, "user_id", "value", time_col, *(RECORD_KEY if copies else [])), group, size, slide, time_col)
    if copies:
        by_record = Window.partitionBy(group, "_share", "_stretch").orderBy(*RECORD_KEY)
        dealt = dealt.withColumn("_repeats", _repeats(by_record)).filter(~F.col("_repeats"))
    pairs = _own_window_starts(dealt, size, slide, time_col)
    return (pairs.groupBy(group, "_share", "window_start", "_size", "user_id")
            .agg(F.count(F.lit(1)).alias("event_count"), F.sum("value").alias("value_sum")))


def window_stats(events: DataFrame, size: str = HOP_SIZE, slide: str | None = HOP_SLIDE,
                 time_col: str = "event_time", group: str = "product_id", copies: bool = False) -> DataFrame:
    """View count, exact unique users, total value and conversion rate per group and window."""
    return shared_window_stats(events, size, slide, time_col, group, copies=copies).drop("_share")


def with_metadata(stats: DataFrame, metadata: DataFrame) -> DataFrame:
    """Inner join of shared window statistics to current metadata on the exact product id, in the output column order.

    The windows stay in the tasks that computed them: the metadata, far fewer rows, goes to
    each of a product's ``PRODUCT_SHARES``.
    """
    shares = F.array(*[F.lit(i).cast("bigint") for i in range(PRODUCT_SHARES)])
    meta = metadata.select("product_id", "name", "category", "base_price", F.explode(shares).alias("_share"))
    return stats.join(meta.hint("shuffle_hash"), ["product_id", "_share"], "inner").select(*schemas.STATS_COLUMNS)


def product_analytics(events: DataFrame, metadata: DataFrame, size: str = HOP_SIZE,
                      slide: str | None = HOP_SLIDE, copies: bool = False) -> DataFrame:
    """Flagship: window statistics per product joined to current metadata."""
    return with_metadata(shared_window_stats(events, size, slide, shares=PRODUCT_SHARES, copies=copies), metadata)


def window_last_event(events: DataFrame, size: str = HOP_SIZE, slide: str | None = HOP_SLIDE) -> DataFrame:
    """Event time of the latest-arriving event per product and window, and that plus five minutes.

    Copies of a record arrive together, so they may be left in.
    """
    arrival = F.struct("record_time", "log_partition", "log_offset")
    last = (dealt_window_starts(events.select("product_id", "event_time", "record_time", "log_partition", "log_offset"), "product_id", size, slide)
            .groupBy("product_id", "_share", "window_start", "_size")
            .agg(F.max_by(F.unix_millis("event_time"), arrival).alias("last_event_ms")))
    return last.select("product_id", *_bounds(), "last_event_ms",
                       (F.col("last_event_ms") + F.lit(300_000)).alias("last_event_end_ms"))


def legacy_unique_users_bounds(user_counts: DataFrame) -> DataFrame:
    """Bounds of a running-count sum of users: low = sum(n), high = sum(n(n+1)/2)."""
    n = F.col("event_count")
    return (user_counts.filter(F.col("user_id").isNotNull())
            .groupBy("product_id", "_share", "window_start")
            .agg(F.count(F.lit(1)).alias("exact_unique_users"),
                 F.sum(n).cast("bigint").alias("low"),
                 F.sum(n * (n + 1) / 2).cast("bigint").alias("high")).drop("_share"))


def approx_unique_users(events: DataFrame, size: str = HOP_SIZE, slide: str | None = HOP_SLIDE,
                        lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct users per product and window from mergeable HLL sketches.

    One sketch per product and slide interval (a minute by default), then the
    sketches of a window's intervals are unioned, so each event is sketched
    once rather than once per window. The sketches stay sparse (and exact) for
    small user sets and fixed-size for popular products; ``lg_config_k = 14``
    gives about 0.8% relative standard error.
    """
    size_ms = interval_millis(size)
    slide_ms = interval_millis(slide) if slide else size_ms
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    interval = (F.floor(F.unix_millis("event_time") / F.lit(slide_ms)) * F.lit(slide_ms)).cast("bigint")
    per_interval = (events.groupBy("product_id", interval.alias("_t"))
                    .agg(F.count(F.lit(1)).alias("_n"), F.hll_sketch_agg("user_id", lg_config_k).alias("_sk")))
    starts = F.array(*[F.col("_t") - F.lit(i * slide_ms) for i in range(size_ms // slide_ms)])
    per_window = (per_interval.select("product_id", "_n", "_sk", F.explode(starts).alias("window_start"))
                  .groupBy("product_id", "window_start")
                  .agg(F.sum("_n").alias("view_count"), F.hll_union_agg("_sk").alias("_u")))
    return per_window.select("product_id", "window_start", (F.col("window_start") + F.lit(size_ms)).alias("window_end"),
                             "view_count", F.hll_sketch_estimate("_u").alias("approx_unique_users"))


def missing_windows(stats: DataFrame, slide_ms: int = 60_000, size_ms: int = 300_000) -> DataFrame:
    """Window starts with no row strictly between a product's first and last window start.

    Sixty window starts in a row make one number with a bit for each that has a row. A product's
    numbers are walked in order, each filling the gaps up to the first window of the next.
    Shared window statistics are put together where they are, so only the numbers are moved.
    The result can be hundreds of times larger than the input. It lists the same few hours of one product
    after the other, which files store in a tenth of the space of one long series per product.
    """
    place = F.floor(F.col("window_start") / slide_ms).cast("bigint")
    keys = [c for c in ("product_id", "_share") if c in stats.columns]
    # A few numbers can stand for very many missing windows, so they are spread over a given number of tasks.
    tasks = int(stats.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = (stats.groupBy(*keys, F.floor(place / 60).alias("_chunk"))
              .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(place, F.lit(60)).cast("int"))).alias("_held"),
                   F.min(place).alias("_first"), F.max(place).alias("_last"))
              .select("product_id", "_chunk", "_held", "_first", "_last").repartition(tasks, "product_id"))
    order = Window.partitionBy("product_id").orderBy("_chunk")
    until = F.coalesce(F.lead("_first").over(order), F.col("_last")) - 1
    gaps = chunks.withColumn("_until", until).filter(F.col("_until") > F.col("_first"))
    part = lambda c: F.floor(F.col(c) / LISTED_STARTS).cast("bigint")
    parts = (gaps.withColumn("_first", F.col("_first") + 1).withColumn("_part", F.explode(F.sequence(part("_first"), part("_until"))))
             .sortWithinPartitions("_part", "product_id", "_chunk"))
    listed = F.sequence(F.greatest("_first", F.col("_part") * LISTED_STARTS), F.least("_until", F.col("_part") * LISTED_STARTS + LISTED_STARTS - 1))
    places = parts.select("product_id", "_chunk", "_held", F.explode(listed).alias("_place"))
    bit = F.col("_place") - F.col("_chunk") * 60
    held = (bit < 60) & (F.call_function("getbit", F.col("_held"), F.least(bit, F.lit(59)).cast("int")) == 1)
    start = F.col("_place") * slide_ms
    return places.filter(~held).select("product_id", start.alias("window_start"), (start + size_ms).alias("window_end"))
