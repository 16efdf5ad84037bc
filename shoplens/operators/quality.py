"""Data-quality measures of the event log: lateness, hourly counts and events under a wrong product id."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shoplens import schemas
from shoplens.functions.time import MINUTE_MS, utc_hour_start
from shoplens.operators import events as ev_ops
from shoplens.operators.sequences import prior_max
from shoplens.operators.windows import dealt_window_starts
from shoplens.session import checkpoint_root

ARRIVAL = ["record_time", "log_partition", "log_offset"]
GRACE_MS = 1435 * 60 * 1000
GRACES = (1, 5, 15, 60, 360, 1435)


def flag_late(valid: DataFrame, grace_ms: int = GRACE_MS) -> DataFrame:
    """Add ``lateness_ms`` (largest earlier-arrived event time minus this event time) and ``too_late``."""
    with_ms = valid.withColumn("_event_ms", F.unix_millis("event_time"))
    seen = prior_max(with_ms, ARRIVAL, "_event_ms")
    lateness = F.col("prior_max") - F.col("_event_ms")
    return seen.select(*valid.columns, lateness.alias("lateness_ms"),
                       F.coalesce(lateness > grace_ms, F.lit(False)).alias("too_late"))


def late_events(valid: DataFrame, grace_ms: int = GRACE_MS) -> DataFrame:
    """Per product: valid events, events beyond the grace, and the largest lateness among those."""
    flagged = flag_late(valid.select("product_id", *ARRIVAL, "event_time"), grace_ms)
    return (flagged.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(F.col("too_late"), True)).alias("too_late"),
                 F.max(F.when(F.col("too_late"), F.col("lateness_ms"))).alias("max_lateness_ms")))


def event_quality_report(raw: DataFrame, grace_ms: int = GRACE_MS) -> DataFrame:
    """Hourly (by record time) rows, records, clean and rejected records by reason, late and mis-keyed events.

    The payloads are decoded once; copies of a record are collapsed in the
    same aggregate that counts them.
    """
    envelope = raw.select(*schemas.EVENT_LOG.fieldNames())
    d = ev_ops.standardize_payloads(envelope, keep_decode=True)
    per_record = (d.groupBy(*ev_ops.RECORD_KEY)
                  .agg(F.count(F.lit(1)).alias("_rows"), F.first("record_time").alias("record_time"),
                       F.first("record_key").alias("record_key"), F.first("raw_product_id").alias("_raw_pid"),
                       F.first("event_time").alias("event_time"), F.first("reject_reason").alias("reject_reason"),
                       F.first("decode_error").alias("decode_error")))
    # Both the hourly counts and the lateness check read the per-record rows; writing
    # them once (narrow, typed) keeps the payloads from being parsed twice.
    checkpoint_root(raw.sparkSession)
    per_record = per_record.checkpoint(eager=True)
    hour = utc_hour_start(F.col("record_time")).alias("hour_start")
    counts = per_record.groupBy(hour).agg(
        F.sum("_rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("reject_reason").isNull(), True)).alias("clean"),
        F.count("reject_reason").alias("rejected"),
        *[F.count(F.when(F.col("reject_reason") == r, True)).alias(r) for r in schemas.REJECT_REASONS],
        F.count(F.when(F.col("decode_error").isNull()
                       & ~F.coalesce(F.col("record_key") == F.col("_raw_pid"), F.lit(False)), True))
        .alias("key_mismatch"))
    valid = per_record.filter(F.col("decode_error").isNull()).select(*ev_ops.RECORD_KEY, "record_time", "event_time")
    late = (flag_late(valid, grace_ms).filter(F.col("too_late"))
            .groupBy(hour).agg(F.count(F.lit(1)).alias("too_late")))
    out = (counts.join(late, "hour_start", "left")
           .withColumn("too_late", F.coalesce(F.col("too_late"), F.lit(0)).cast("bigint")))
    return out.select("hour_start", "rows", "records", "clean", "rejected", *schemas.REJECT_REASONS,
                      "too_late", "key_mismatch")


def lateness_grace_cost(valid: DataFrame, graces: tuple[int, ...] = GRACES) -> DataFrame:
    """Per lateness grace in minutes: what the streaming statistics would drop under it.

    A stream drops an event from a window that ended by the grace before the latest event
    time seen. How far each window had ended behind that time decides for every grace at
    once, so the events are windowed once and each window keeps one row of counts.
    """
    seen = prior_max(valid.select(*ARRIVAL, "product_id", "event_time", F.unix_millis("event_time").alias("_ms")), ARRIVAL, "_ms")
    pairs = dealt_window_starts(seen.select("product_id", "event_time", "_ms", "prior_max"), "product_id").withColumn("_behind", F.col("prior_max") - F.col("window_start") - F.col("_size"))
    # An event's windows end at different times; it is lost once the last of them is dropped.
    last = F.col("window_start") == F.floor(F.col("_ms") / MINUTE_MS) * MINUTE_MS
    beyond = lambda behind, grace: F.coalesce(behind >= grace * MINUTE_MS, F.lit(False))
    windows = pairs.groupBy("product_id", "_share", "window_start").agg(
        F.max("_behind").alias("_most"), F.min(F.coalesce("_behind", F.lit(-1))).alias("_least"),
        *[F.count_if(beyond(F.col("_behind"), g)).alias(f"_pairs_{g}") for g in graces],
        *[F.count_if(last & beyond(F.col("_behind"), g)).alias(f"_events_{g}") for g in graces])
    costs = windows.agg(F.array(*[
        F.struct(F.lit(g).alias("grace_minutes"),
                 F.coalesce(F.sum(f"_pairs_{g}"), F.lit(0)).alias("dropped_pairs"),
                 F.coalesce(F.sum(f"_events_{g}"), F.lit(0)).alias("lost_events"),
                 F.count_if(beyond(F.col("_most"), g)).alias("affected_windows"),
                 F.count_if(beyond(F.col("_least"), g)).alias("missing_windows")) for g in graces]).alias("costs"))
    return costs.select(F.inline("costs"))


def right_product_ids(clean: DataFrame, metadata: DataFrame) -> DataFrame:
    """The product that events without metadata belong to, by the record key most of them were sent under.

    ``clean`` has product_id and record_key. A product id without metadata gets the key (trimmed)
    of more than half of its events as ``right_id``, if that key has metadata; others give no row.
    """
    known = metadata.select("product_id")
    keys = clean.groupBy("product_id", F.trim("record_key", F.lit(ev_ops.WHITESPACE)).alias("right_id")).agg(F.count(F.lit(1)).alias("_n"))
    leading = keys.join(known, "product_id", "left_anti").groupBy("product_id").agg(
        F.sum("_n").alias("lost_events"), F.max(F.struct("_n", "right_id")).alias("_lead"))
    return (leading.select("product_id", "_lead.right_id", "lost_events", F.col("_lead._n").alias("supporting_events"))
            .filter(F.col("supporting_events") * 2 > F.col("lost_events"))
            .join(known.withColumnRenamed("product_id", "right_id"), "right_id", "left_semi")
            .select("product_id", "right_id", "lost_events", "supporting_events"))


def with_right_ids(clean: DataFrame, repairs: DataFrame) -> DataFrame:
    """The events with ``product_id`` replaced where ``repairs`` names the right one."""
    right = repairs.select("product_id", "right_id")
    return (clean.join(right, "product_id", "left")
            .withColumn("product_id", F.coalesce("right_id", "product_id")).select(*clean.columns))
