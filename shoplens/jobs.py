"""Named jobs of the library, for the command line and the test suite.

``python -m shoplens <job> <data_dir> [rows]`` runs one job over the tables in
``data_dir`` and prints the first rows of its result.
"""

from __future__ import annotations

from shoplens.plans import catalog, events, insights, maintenance, quality, reconciliation
from shoplens.streaming import jobs as streaming

JOBS = {
    "product_analytics": events.product_analytics,
    "decode_events": events.decode_events,
    "standardize_events": events.standardize_events,
    "drop_invalid_events": events.drop_invalid_events,
    "key_by_product": events.key_by_product,
    "dedup_events": events.dedup_events,
    "metadata_latest": events.metadata_latest,
    "decode_strict_metadata": events.decode_strict_metadata,
    "metadata_versions": events.metadata_versions,
    "metadata_price_changes": events.metadata_price_changes,
    "window_stats_all_products": events.window_stats_all_products,
    "tumbling_stats": events.tumbling_stats,
    "window_user_counts": events.window_user_counts,
    "window_last_event": events.window_last_event,
    "legacy_unique_users_bounds": events.legacy_unique_users_bounds,
    "approx_unique_users": events.approx_unique_users,
    "missing_windows": events.missing_windows,
    "enrich_events": events.enrich_events,
    "orphan_events": events.orphan_events,
    "category_window_stats": events.category_window_stats,
    "enrich_products": catalog.enrich_products,
    "category_price_stats": catalog.category_price_stats,
    "warehouse_totals": catalog.warehouse_totals,
    "catalog_report": catalog.catalog_report,
    "category_avg_price": catalog.category_avg_price,
    "product_total_stock": catalog.product_total_stock,
    "category_stock_totals": catalog.category_stock_totals,
    "duplicate_prices": catalog.duplicate_prices,
    "stock_by_product": catalog.stock_by_product,
    "stock_map": catalog.stock_map,
    "price_mismatch": catalog.price_mismatch,
    "out_of_stock_demand": catalog.out_of_stock_demand,
    "user_sessions": insights.user_sessions,
    "interaction_patterns": insights.interaction_patterns,
    "purchase_conversion": insights.purchase_conversion,
    "purchase_frequency": insights.purchase_frequency,
    "cart_abandonment": insights.cart_abandonment,
    "revenue_per_user": insights.revenue_per_user,
    "product_funnel": insights.product_funnel,
    "user_engagement": insights.user_engagement,
    "top_products_by_category": insights.top_products_by_category,
    "running_stats": insights.running_stats,
    "trending_products": insights.trending_products,
    "threshold_alerts": insights.threshold_alerts,
    "approx_daily_active_users": insights.approx_daily_active_users,
    "approx_category_unique_users": insights.approx_category_unique_users,
    "approx_value_quantiles": insights.approx_value_quantiles,
    "heavy_hitter_products": insights.heavy_hitter_products,
    "product_analytics_as_of": insights.product_analytics_as_of,
    "category_daily_revenue": insights.category_daily_revenue,
    "unusual_event_patterns": insights.unusual_event_patterns,
    "price_change_impact": insights.price_change_impact,
    "promotion_candidates": insights.promotion_candidates,
    "user_retention": insights.user_retention,
    "purchase_journeys": insights.purchase_journeys,
    "user_segments": insights.user_segments,
    "late_events": quality.late_events,
    "event_quality_report": quality.event_quality_report,
    "lateness_grace_cost": quality.lateness_grace_cost,
    "repair_product_ids": quality.repair_product_ids,
    "upsert_metadata_snapshot": maintenance.upsert_metadata_snapshot,
    "merge_stock_updates": maintenance.merge_stock_updates,
    "replay_product_analytics": maintenance.replay_product_analytics,
    "daily_product_summary": maintenance.daily_product_summary,
    "publish_metadata_snapshot": maintenance.publish_metadata_snapshot,
    "sync_catalog_metadata": maintenance.sync_catalog_metadata,
    "publish_clean_events": maintenance.publish_clean_events,
    "encode_stats_json": maintenance.encode_stats_json,
    "decode_strict_stats": maintenance.decode_strict_stats,
    "stream_product_analytics": streaming.stream_product_analytics,
    "current_stats_view": streaming.current_stats_view_job,
    "reconcile_product_analytics": reconciliation.reconcile_product_analytics,
    "stream_tumbling_stats": streaming.stream_tumbling_stats,
    "stream_threshold_alerts": streaming.stream_threshold_alerts,
    "stream_running_stats": streaming.stream_running_stats,
    "stream_standardize_events": streaming.stream_standardize_events,
    "stream_dedup_events": streaming.stream_dedup_events,
    "stream_enrich_events": streaming.stream_enrich_events,
    "stream_orphan_events": streaming.stream_orphan_events,
}
