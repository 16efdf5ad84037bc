"""JSON wire records: window statistics and clean events as keyed JSON, and
strict decoding of statistics records back into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shoplens import schemas
from shoplens.functions import json_fields as J

_KEEP_NULLS = {"ignoreNullFields": "false"}

_STATS_STRINGS = ("productId", "name", "category")
_STATS_INTEGERS = ("viewCount", "uniqueUsers", "windowStart", "windowEnd")
_STATS_DOUBLES = ("basePrice", "totalValue", "conversionRate")


def encode_stats_json(stats: DataFrame) -> DataFrame:
    """``(key, value)`` records: key = product id, value = the row in wire names, nulls written."""
    body = F.struct(*[F.col(col).alias(wire) for wire, col in schemas.STATS_WIRE.items()])
    return stats.select(F.col("product_id").alias("key"), F.to_json(body, _KEEP_NULLS).alias("value"))


def decode_strict_stats(records: DataFrame) -> DataFrame:
    """Typed statistics rows from JSON values; any malformed record fails the job."""
    parsed = records.withColumn("_obj", J.parse_object(F.col("value")))
    o = F.col("_obj")
    wires = list(schemas.STATS_WIRE)
    parsed = parsed.select("*", *[J.kind(J.field(o, w)).alias(f"_k_{w}") for w in wires])
    k = {w: F.col(f"_k_{w}") for w in wires}
    ok = o.isNotNull() & J.only_fields(o, wires)
    for w in _STATS_STRINGS:
        ok = ok & (k[w].isNull() | J.is_null(k[w]) | J.is_string(k[w]))
    for w in _STATS_INTEGERS:
        ok = ok & (k[w].isNull() | J.is_null(k[w]) | k[w].isin("TINYINT", "SMALLINT", "INT", "BIGINT"))
    for w in _STATS_DOUBLES:
        ok = ok & (k[w].isNull() | J.is_null(k[w]) | J.is_number(k[w]))
    out = []
    for wire, col in schemas.STATS_WIRE.items():
        v = J.field(o, wire)
        if wire in _STATS_STRINGS:
            out.append(F.when(J.is_string(k[wire]), J.as_text(v)).alias(col))
        elif wire in _STATS_INTEGERS:
            out.append(F.try_variant_get(v, "$", "bigint").alias(col))
        else:
            out.append(F.try_variant_get(v, "$", "double").alias(col))
    typed = J.filter_barrier(parsed.select(F.coalesce(ok, F.lit(False)).alias("_valid"), "value", *out))
    malformed = F.concat(F.lit("malformed statistics record: "), F.coalesce(F.col("value"), F.lit("NULL")))
    return typed.filter(F.col("_valid") | F.raise_error(malformed).cast("boolean")).drop("_valid", "value")


def encode_event_json(clean: DataFrame) -> DataFrame:
    """``(key, value)`` records of events in the wire format (timestamp as epoch ms)."""
    body = F.struct(F.col("product_id").alias("productId"), F.col("user_id").alias("userId"),
                    F.col("event_type").alias("eventType"), F.unix_millis("event_time").alias("timestamp"),
                    F.col("value").alias("value"))
    return clean.select(F.col("product_id").alias("key"), F.to_json(body, _KEEP_NULLS).alias("value"))


def keyed_log_as_event_log(records: DataFrame) -> DataFrame:
    """Present ``(key, value, log_offset, record_time)`` log records with the event-log envelope."""
    return records.select(F.lit(0).alias("log_partition"), "log_offset", "record_time",
                          F.col("key").alias("record_key"), F.col("value").alias("payload"))


def keyed_log_as_metadata_log(records: DataFrame) -> DataFrame:
    """Present ``(key, value, log_offset, record_time)`` log records with the changelog envelope."""
    return records.select("log_offset", "record_time", F.col("key").alias("record_key"),
                          F.col("value").alias("payload"))
