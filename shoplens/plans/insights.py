"""Jobs over clean events: sessions, sequences, conversion, trends and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplens.operators import alerts as alert_ops
from shoplens.operators import approx as approx_ops
from shoplens.operators import insights as ins_ops
from shoplens.operators import marketing, segments
from shoplens.operators import windows as win_ops
from shoplens.plans.events import clean_events, current_metadata, metadata_price_changes, product_statistics, valid_event_copies, valid_events
from shoplens.session import checkpoint_root
from shoplens.sources.tables import read_table


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per user with a 30-minute inactivity gap."""
    return ins_ops.user_sessions(clean_events(spark, data_dir))


def interaction_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of consecutive event-type pairs per user."""
    return ins_ops.interaction_patterns(clean_events(spark, data_dir))


def purchase_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of a product's viewers who purchase it at or after their first view."""
    return ins_ops.purchase_conversion(clean_events(spark, data_dir))


def purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per user and the mean time between them."""
    return ins_ops.purchase_frequency(clean_events(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cart events not followed by a purchase within one day."""
    return ins_ops.cart_abandonment(clean_events(spark, data_dir))


def revenue_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase value per distinct active user of each product."""
    return ins_ops.revenue_per_user(clean_events(spark, data_dir))


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """View -> cart -> purchase funnel per product by distinct users."""
    return ins_ops.product_funnel(clean_events(spark, data_dir))


def checkpointed_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events written once to the checkpoint folder, for jobs that read them twice.

    Writing the narrow typed rows is far cheaper than parsing every JSON
    payload a second time, and the written table cuts the lineage.
    """
    checkpoint_root(spark)
    return clean_events(spark, data_dir).checkpoint(eager=True)


def user_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user engagement over the whole history."""
    clean = checkpointed_clean_events(spark, data_dir)
    return ins_ops.user_engagement(clean, ins_ops.user_sessions(clean))


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most viewed products per category and UTC day."""
    return ins_ops.top_products_by_category(clean_events(spark, data_dir), current_metadata(spark, data_dir))


def running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative count and value per product, minute by minute."""
    return ins_ops.running_stats(valid_events(spark, data_dir))


def trending_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top products per hopping window by views gained over the previous window."""
    return ins_ops.trending_products(product_statistics(spark, data_dir), k)


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship window rows breaching active alert rules."""
    return alert_ops.threshold_alerts(product_statistics(spark, data_dir), read_table(spark, data_dir, "alert_rules"))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per UTC day."""
    return approx_ops.approx_daily_active_users(valid_events(spark, data_dir))


def approx_category_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per category and UTC hour."""
    return approx_ops.approx_category_unique_users(valid_events(spark, data_dir), current_metadata(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of event value per product."""
    return approx_ops.approx_value_quantiles(valid_events(spark, data_dir))


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with at least 1% of an hour's events."""
    return approx_ops.heavy_hitter_products(valid_events(spark, data_dir))


def product_analytics_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window statistics joined to the metadata version valid at each window's end.

    A version ``v`` applies when ``valid_from < window_end <= valid_to`` (open
    when ``valid_to`` is NULL); the lookup is bucketed by day so a window row
    only meets the versions of its own day.
    """
    from shoplens.operators.metadata import metadata_versions
    from shoplens.operators.sequences import interval_lookup
    from shoplens.sources.tables import read_metadata_log
    stats = win_ops.window_stats(valid_event_copies(spark, data_dir), copies=True)
    versions = metadata_versions(read_metadata_log(spark, data_dir)).select(
        "product_id", "name", "category", "base_price",
        F.unix_millis("valid_from").alias("_from"), F.unix_millis("valid_to").alias("_to"))
    joined = interval_lookup(stats, versions, "product_id", ["product_id", "window_start"], "window_end",
                             "_from", "_to", closed_start=False, how="inner")
    return joined.select("product_id", "name", "category", "base_price", "view_count", "unique_users",
                         "total_value", "conversion_rate", "window_start", "window_end")


def category_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, revenue and distinct buyers per category and UTC day."""
    return ins_ops.category_daily_revenue(clean_events(spark, data_dir), current_metadata(spark, data_dir))


def unusual_event_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a product has far more or fewer events than in the 24 hours before."""
    checkpoint_root(spark)
    return alert_ops.unusual_hours(alert_ops.hourly_counts(valid_events(spark, data_dir)).checkpoint(eager=True))


def price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, purchases and revenue of a product in the day before and the day after each price change."""
    return marketing.price_change_impact(checkpointed_clean_events(spark, data_dir), metadata_price_changes(spark, data_dir))


def promotion_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products in stock, much viewed, but bought less often than their category."""
    return marketing.promotion_candidates(purchase_conversion(spark, data_dir), current_metadata(spark, data_dir),
                                          read_table(spark, data_dir, "stock_levels"))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each first-day cohort come back on each later day."""
    return marketing.user_retention(clean_events(spark, data_dir))


def purchase_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """What led to each purchase: earlier views and carts of the product, and the time since the first."""
    return marketing.purchase_journeys(checkpointed_clean_events(spark, data_dir))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """All users in five segments of similar recency, activity and spending."""
    engagement = user_engagement(spark, data_dir).select("user_id", "last_seen", "sessions", "revenue").checkpoint(eager=True)
    return segments.user_segments(segments.user_points(engagement).checkpoint(eager=True))
