"""Decoding, validation and standardization of the raw product-event log.

A log record is identified by ``(log_partition, log_offset)``; identical rows
repeating a record count once. A payload is a valid event when it is one JSON
object with no field besides the five event fields, with:

* ``productId`` present and non-null, a string (as is) or a number (its text);
* ``userId`` and ``eventType`` strings or null;
* ``timestamp`` an epoch-ms number or numeric string, the record time when absent;
* ``value`` a number or numeric string, 0.0 when absent.

Rejects are classified, first match wins, as ``unparseable`` (null, empty,
malformed or non-object payload, or a field of the wrong type),
``unknown_field``, ``bad_value``, ``missing_product`` and, for standardized
events only, ``unknown_type``.

Repeated rows of one record are whole-row copies, so any one of them stands
for the record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shoplens import schemas
from shoplens.functions import json_fields as J

RECORD_KEY = ["log_partition", "log_offset"]
EVENT_FIELDS = list(schemas.EVENT_WIRE)


def _or_false(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def decode_payloads(raw: DataFrame) -> DataFrame:
    """Add the decoded event fields and ``decode_error`` to raw log rows.

    Keeps every input row (nothing is filtered or de-duplicated here) and
    adds: ``product_id``, ``user_id``, ``event_type``, ``event_time``,
    ``value`` as read (NULL where unreadable) and ``decode_error`` (NULL
    for a valid event). The payload is parsed once; each field is typed once
    in its own projection, and the checks refer to those columns.
    """
    parsed = raw.withColumn("_obj", J.parse_object(F.col("payload")))
    o = F.col("_obj")
    fields = {name: J.field(o, name) for name in EVENT_FIELDS}
    parsed = parsed.select(
        "*",
        *[v.alias(f"_v_{n}") for n, v in fields.items()],
        *[J.kind(v).alias(f"_k_{n}") for n, v in fields.items()],
        J.only_fields(o, EVENT_FIELDS).alias("_known"),
    )
    v = {n: F.col(f"_v_{n}") for n in EVENT_FIELDS}
    k = {n: F.col(f"_k_{n}") for n in EVENT_FIELDS}

    def text_or_number(n):
        return F.when(J.is_string(k[n]) | J.is_number(k[n]), J.as_text(v[n]))

    typed = parsed.select(
        *raw.columns, "_obj", "_known", *k.values(),
        text_or_number("productId").alias("_pid"),
        F.when(J.is_string(k["userId"]), J.as_text(v["userId"])).alias("_uid"),
        F.when(J.is_string(k["eventType"]), J.as_text(v["eventType"])).alias("_type"),
        J.as_epoch_millis(v["timestamp"], k["timestamp"]).alias("_ts"),
        J.as_double(v["value"], k["value"]).alias("_val"),
    )
    pid = k["productId"]
    pid_ok = pid.isNull() | J.is_null(pid) | J.is_string(pid) | J.is_number(pid)
    uid_ok = k["userId"].isNull() | J.is_null(k["userId"]) | J.is_string(k["userId"])
    type_ok = k["eventType"].isNull() | J.is_null(k["eventType"]) | J.is_string(k["eventType"])
    ts_ok = k["timestamp"].isNull() | F.col("_ts").isNotNull()
    value_ok = k["value"].isNull() | F.col("_val").isNotNull()
    wrong_type = ~(_or_false(pid_ok) & _or_false(uid_ok) & _or_false(type_ok) & _or_false(ts_ok))
    no_product = k["productId"].isNull() | J.is_null(k["productId"])
    present = o.isNotNull()

    decode_error = (F.when(~present | wrong_type, F.lit("unparseable"))
                    .when(~_or_false(F.col("_known")), F.lit("unknown_field"))
                    .when(~value_ok, F.lit("bad_value"))
                    .when(no_product, F.lit("missing_product")))
    return typed.select(
        *raw.columns,
        F.when(pid_ok, F.col("_pid")).alias("product_id"),
        F.col("_uid").alias("user_id"),
        F.col("_type").alias("event_type"),
        F.when(k["timestamp"].isNull() & present, F.col("record_time"))
         .otherwise(F.timestamp_millis(F.col("_ts"))).alias("event_time"),
        F.when(k["value"].isNull() & present, F.lit(0.0)).otherwise(F.col("_val")).alias("value"),
        decode_error.alias("decode_error"),
    )


def decode_events(raw: DataFrame, keep: list[str] | None = None, copies: bool = False) -> DataFrame:
    """Valid events: one row per valid record, typed, with its envelope.

    Payloads are decoded where the scan reads them, so the de-duplication
    shuffle carries narrow decoded rows; invalid ones are dropped after it.
    With ``copies`` repeated rows of a record are left in and nothing is shuffled, for operators
    that drop them where they bring the events together anyway.
    """
    columns = [*schemas.EVENT_COLUMNS, *(keep or [])]
    decoded = decode_payloads(raw)
    if copies:
        return J.filter_barrier(decoded.select(*columns, "decode_error")).filter("decode_error is null").drop("decode_error")
    return one_per_record(decoded, columns, F.col("decode_error").isNull())


def one_per_record(rows: DataFrame, columns: list[str], keep: Column) -> DataFrame:
    """One row per record id among the rows where ``keep`` holds.

    De-duplicates with ``row_number()`` over the record id, which Spark
    limits map-side before the shuffle. Catalyst pushes filters below a
    window only when they reference its partition columns, so later filters
    on decoded fields (including the not-null filters a join infers) stay
    above it instead of re-parsing every payload at the scan.
    """
    w = Window.partitionBy(*RECORD_KEY).orderBy("record_time")
    ranked = rows.select(*columns, F.coalesce(keep, F.lit(False)).alias("_keep"),
                         F.row_number().over(w).alias("_rn"))
    return ranked.filter((F.col("_rn") == 1) & F.col("_keep")).select(*columns)


WHITESPACE = " \t\n\r"


def _trimmed(c: Column) -> Column:
    t = F.trim(c, F.lit(WHITESPACE))
    return F.when(t != F.lit(""), t)


def _plain_type() -> Column:
    return F.lower(F.trim(F.col("event_type"), F.lit(WHITESPACE)))


def reject_reason() -> Column:
    """Why a decoded record is no clean event; NULL if it is one."""
    return (F.when(F.col("decode_error").isin("unparseable", "unknown_field", "bad_value"), F.col("decode_error"))
            .when(_trimmed(F.col("product_id")).isNull(), F.lit("missing_product"))
            .when(~_or_false(_plain_type().isin(*schemas.EVENT_TYPES)), F.lit("unknown_type")))


def standardize_payloads(raw: DataFrame, keep_decode: bool = False) -> DataFrame:
    """Decoded rows with trimmed ids, trimmed lower-case type and ``reject_reason`` (no de-duplication).

    With ``keep_decode`` the untrimmed ``raw_product_id`` and the ``decode_error``
    of the plain decoding are kept as well.
    """
    return standardize_decoded(decode_payloads(raw), raw.columns, keep_decode)


def standardize_decoded(d: DataFrame, columns: list[str], keep_decode: bool = False) -> DataFrame:
    """``standardize_payloads`` for rows that are decoded already, with their other ``columns``."""
    return d.select(
        *columns,
        _trimmed(F.col("product_id")).alias("product_id"),
        _trimmed(F.col("user_id")).alias("user_id"),
        _plain_type().alias("event_type"),
        "event_time", "value",
        reject_reason().alias("reject_reason"),
        *([F.col("product_id").alias("raw_product_id"), "decode_error"] if keep_decode else []),
    )


def standardize_events(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per record: standardized fields and ``reject_reason`` (NULL when clean)."""
    extra = keep or []
    return one_per_record(standardize_payloads(raw),
                           [*schemas.EVENT_COLUMNS, "reject_reason", *extra], F.lit(True))


def with_quarantine(raw: DataFrame) -> DataFrame:
    """Standardized records with the ``payload`` of rejected ones and the ``part`` they belong to, clean or quarantine."""
    rejected = F.col("reject_reason").isNotNull()
    rows = standardize_payloads(raw).withColumn("payload", F.when(rejected, F.col("payload")))
    records = one_per_record(rows, [*schemas.EVENT_COLUMNS, "reject_reason", "payload"], F.lit(True))
    return records.withColumn("part", F.when(rejected, "quarantine").otherwise("clean"))


def clean_events(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Standardized events without a reject reason, de-duplicated by record."""
    extra = keep or []
    return one_per_record(standardize_payloads(raw), [*schemas.EVENT_COLUMNS, *extra],
                           F.col("reject_reason").isNull())


def drop_invalid_summary(raw: DataFrame) -> DataFrame:
    """Per log partition: records, valid records, dropped records and repeated rows."""
    per_record = (decode_payloads(raw)
                  .groupBy("log_partition", "log_offset")
                  .agg(F.count(F.lit(1)).alias("_rows"),
                       F.max(F.col("decode_error").isNull().cast("int")).alias("_valid")))
    return (per_record.groupBy("log_partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum("_valid").cast("bigint").alias("valid"),
                 F.sum("_rows").cast("bigint").alias("_rows"))
            .select("log_partition", "records", "valid",
                    (F.col("records") - F.col("valid")).alias("dropped"),
                    (F.col("_rows") - F.col("records")).alias("duplicate_rows")))


def key_by_product(raw: DataFrame) -> DataFrame:
    """Valid events re-keyed by the payload's product id, flagging disagreeing record keys."""
    ev = decode_events(raw, keep=["record_key"])
    return ev.select("log_partition", "log_offset", F.col("product_id").alias("key"), "record_key",
                     F.coalesce(F.col("record_key") == F.col("product_id"), F.lit(False)).alias("key_matches"))


def dedup_events(events: DataFrame) -> DataFrame:
    """Collapse redelivered copies (equal in all five event fields, nulls equal).

    Keeps the envelope of the earliest-arriving copy and the group size. The
    aggregation is combinable (min of a struct and a count), so a hot group of
    copies is reduced map-side before the shuffle.
    """
    content = ["product_id", "user_id", "event_type", "event_time", "value"]
    first = F.min(F.struct("record_time", "log_partition", "log_offset")).alias("_first")
    return (events.groupBy(*content)
            .agg(first, F.count(F.lit(1)).alias("copies"))
            .select(*content, "_first.log_partition", "_first.log_offset", "_first.record_time", "copies"))
