"""Approximate aggregates for dashboards over very large event volumes.

All are single combinable aggregates (HyperLogLog++ sketches, quantile
summaries), merged map-side before the shuffle. They suit few, large groups
(days, hours); per-window distinct users use mergeable sketches instead (see
``windows.approx_unique_users``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shoplens.functions.time import utc_day, utc_hour_start


def approx_daily_active_users(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (valid.groupBy(utc_day(F.col("event_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("events"), F.approx_count_distinct("user_id", rsd).alias("approx_users")))


def approx_category_unique_users(valid: DataFrame, metadata: DataFrame, rsd: float = 0.01) -> DataFrame:
    ev = valid.join(metadata.select("product_id", "category"), "product_id", "inner")
    return (ev.groupBy("category", utc_hour_start(F.col("event_time")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("events"), F.approx_count_distinct("user_id", rsd).alias("approx_users")))


def approx_value_quantiles(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx("value", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (valid.groupBy("product_id").agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
            .select("product_id", "events", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def heavy_hitter_products(valid: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products with at least ``min_share`` of an hour's events (counts are exact).

    The hour totals are summed from the counts per (hour, product) and joined back, so no task holds all products of an hour.
    """
    counts = (valid.groupBy(utc_hour_start(F.col("event_time")).alias("hour_start"), "product_id")
              .agg(F.count(F.lit(1)).alias("approx_events")))
    totals = counts.groupBy("hour_start").agg(F.sum("approx_events").alias("hour_events"))
    return (counts.join(totals, "hour_start").filter(F.col("approx_events") >= F.col("hour_events") * min_share)
            .select("hour_start", "product_id", "hour_events", "approx_events"))
