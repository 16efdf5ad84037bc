"""Record schemas and the JSON wire names used on the logs."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw envelope of the product-event log, one row per log record.
EVENT_LOG = T.StructType([
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("record_time", T.TimestampType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("payload", T.StringType()),
])

# Raw envelope of the metadata changelog.
METADATA_LOG = T.StructType([
    T.StructField("log_offset", T.LongType()),
    T.StructField("record_time", T.TimestampType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("payload", T.StringType()),
])

# Wire field -> column name of a product event.
EVENT_WIRE = {
    "productId": "product_id",
    "userId": "user_id",
    "eventType": "event_type",
    "timestamp": "event_time",
    "value": "value",
}

# Wire field -> column name of a metadata record.
METADATA_WIRE = {
    "productId": "product_id",
    "name": "name",
    "category": "category",
    "basePrice": "base_price",
}

# Wire field -> column name of a window statistics record.
STATS_WIRE = {
    "productId": "product_id",
    "name": "name",
    "category": "category",
    "basePrice": "base_price",
    "viewCount": "view_count",
    "uniqueUsers": "unique_users",
    "totalValue": "total_value",
    "conversionRate": "conversion_rate",
    "windowStart": "window_start",
    "windowEnd": "window_end",
}

STATS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("base_price", T.DoubleType()),
    T.StructField("view_count", T.LongType()),
    T.StructField("unique_users", T.LongType()),
    T.StructField("total_value", T.DoubleType()),
    T.StructField("conversion_rate", T.DoubleType()),
    T.StructField("window_start", T.LongType()),
    T.StructField("window_end", T.LongType()),
])

STATS_COLUMNS = [f.name for f in STATS.fields]

# Columns of a decoded event, in output order.
EVENT_COLUMNS = ["log_partition", "log_offset", "record_time", "product_id", "user_id",
                 "event_type", "event_time", "value"]

# Event types a clean event may carry.
EVENT_TYPES = ("view", "cart", "purchase")

# Reasons a raw event record is quarantined, in the order they are checked.
REJECT_REASONS = ("unparseable", "unknown_field", "bad_value", "missing_product", "unknown_type")
