"""The product metadata changelog: strict decoding, current snapshot, history.

A record with a null payload deletes its key. Any other payload must be one
JSON object with only ``productId``, ``name``, ``category`` and
``basePrice`` (strings or null; ``basePrice`` a number or numeric string);
anything else fails the job, wherever the record sits in the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shoplens import schemas
from shoplens.functions import json_fields as J
from shoplens.operators.sequences import previous_row, running_before

METADATA_FIELDS = list(schemas.METADATA_WIRE)


def decode_strict_metadata(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per changelog record; a malformed payload raises an error. ``keep`` names further columns.

    The check is a filter that every record passes or fails the job on, so it
    runs whichever columns a consumer reads, also for a plain count.
    """
    o = J.parse_object(F.col("payload"))
    parsed = raw.withColumn("_obj", o)
    obj = F.col("_obj")
    v = {n: J.field(obj, n) for n in METADATA_FIELDS}
    parsed = parsed.select("*", *[J.kind(c).alias(f"_k_{n}") for n, c in v.items()])
    k = {n: F.col(f"_k_{n}") for n in METADATA_FIELDS}

    def string_or_null(n):
        return k[n].isNull() | J.is_null(k[n]) | J.is_string(k[n])

    price = J.as_double(v["basePrice"], k["basePrice"])
    price_ok = k["basePrice"].isNull() | J.is_null(k["basePrice"]) | price.isNotNull()
    valid = (obj.isNotNull() & J.only_fields(obj, METADATA_FIELDS) & string_or_null("productId")
             & string_or_null("name") & string_or_null("category") & price_ok)
    deleted = F.col("payload").isNull()

    def text(n):
        return F.when(J.is_string(k[n]), J.as_text(v[n]))

    typed = J.filter_barrier(parsed.select(
        "log_offset", "record_time", "record_key", deleted.alias("is_delete"), text("productId").alias("product_id"),
        text("name").alias("name"), text("category").alias("category"), F.when(~deleted, price).alias("base_price"),
        (deleted | F.coalesce(valid, F.lit(False))).alias("_valid"), *keep))
    malformed = F.concat(F.lit("malformed metadata payload at log_offset "), F.col("log_offset").cast("string"))
    return typed.filter(F.col("_valid") | F.raise_error(malformed).cast("boolean")).drop("_valid")


def metadata_latest(raw: DataFrame) -> DataFrame:
    """Current metadata per record key: the highest-offset record, unless it is a delete.

    ``max_by`` is a combinable aggregate, so each key is reduced map-side and
    a much-updated key costs one row per map task in the shuffle.
    """
    decoded = decode_strict_metadata(raw)
    latest = (decoded.groupBy("record_key")
              .agg(F.max_by(F.struct("log_offset", "is_delete", "name", "category", "base_price"),
                            F.col("log_offset")).alias("_r")))
    return (latest.filter(~F.col("_r.is_delete"))
            .select(F.col("record_key").alias("product_id"), "_r.name", "_r.category", "_r.base_price",
                    "_r.log_offset"))


# Offsets per bucket when walking a key's changelog in order (see ``previous_row``).
OFFSET_BUCKET = 1_000_000


def with_next_record_time(raw: DataFrame) -> DataFrame:
    """Add ``valid_to``: the record time of the next record (by offset) of the same key.

    Works on raw records, as the walk reads them twice and payloads should be parsed once.

    Walks each key's log backwards in offset buckets, so a key with a very long
    history is not sorted whole on one task.
    """
    backwards = raw.withColumn("_rev", -F.col("log_offset"))
    nxt = previous_row(backwards, ["record_key"], ["_rev"], F.col("_rev"), ["record_time"],
                       bucket_ms=OFFSET_BUCKET, prefix="next_")
    return nxt.withColumnRenamed("next_record_time", "valid_to").drop("_rev")


def with_superseding_time(raw: DataFrame) -> DataFrame:
    """Add ``superseded_at``: from then on a later record of the key, by offset, was there.

    It differs from the next record's time where record times are not in offset order.
    """
    return running_before(raw, ["record_key"], [F.desc("log_offset")], F.floor(F.col("log_offset") / OFFSET_BUCKET),
                          {"superseded_at": "record_time"}, gather=F.min, backwards=True)


def metadata_versions(raw: DataFrame) -> DataFrame:
    """Every non-delete record with its validity interval ``[valid_from, valid_to)``.

    ``valid_to`` is the record time of the next record of the same key
    (delete or not).
    """
    return (decode_strict_metadata(with_next_record_time(raw), keep=("valid_to",))
            .filter(~F.col("is_delete"))
            .select(F.col("record_key").alias("product_id"), "log_offset", "name", "category", "base_price",
                    F.col("record_time").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def metadata_price_changes(raw: DataFrame) -> DataFrame:
    """Base-price changes between consecutive non-delete versions of a key (deletes skipped)."""
    versions = decode_strict_metadata(raw).filter(~F.col("is_delete"))
    with_prev = previous_row(versions, ["record_key"], ["log_offset"], F.col("log_offset"),
                             ["base_price", "log_offset"], bucket_ms=OFFSET_BUCKET)
    changed = with_prev.filter(F.col("prev_log_offset").isNotNull()
                               & ~F.col("prev_base_price").eqNullSafe(F.col("base_price"))).withColumn(
        "old_price", F.col("prev_base_price"))
    return changed.select(
        F.col("record_key").alias("product_id"), "log_offset", F.col("record_time").alias("changed_at"),
        "old_price", F.col("base_price").alias("new_price"),
        F.when(F.col("old_price") != 0, (F.col("base_price") - F.col("old_price")) / F.col("old_price") * 100)
         .alias("change_pct"))


def metadata_as_json(snapshot: DataFrame) -> DataFrame:
    """Keyed JSON records of a metadata snapshot in the wire format, nulls kept."""
    body = F.struct(*[F.col(col).alias(wire) for wire, col in schemas.METADATA_WIRE.items()])
    return snapshot.select(F.col("product_id").alias("key"),
                           F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def catalog_changes(products: DataFrame, prices: DataFrame, metadata: DataFrame) -> DataFrame:
    """What to change in current metadata so that it equals the catalog: insert, update or delete per product.

    ``prices`` has one row per product. Where the catalog has no price, the metadata keeps its own.
    Products whose catalog rows differ in name or category are reported as a conflict.
    """
    described = F.struct("name", "category")
    catalog = products.groupBy("product_id").agg(F.min(described).alias("_one"), F.max(described).alias("_other"))
    target = catalog.join(prices.select("product_id", F.col("price").cast("double").alias("_price")), "product_id", "left")
    current = metadata.select("product_id", F.struct("name", "category", "base_price").alias("_now"))
    both = target.join(current, "product_id", "full").withColumn(
        "_target", F.when(F.col("_one").isNotNull(), F.struct("_one.name", "_one.category", F.coalesce("_price", "_now.base_price").alias("base_price"))))
    change = (F.when(~F.col("_one").eqNullSafe(F.col("_other")), "conflict").when(F.col("_now").isNull(), "insert")
              .when(F.col("_target").isNull(), "delete").when(~F.col("_target").eqNullSafe(F.col("_now")), "update"))
    shown = lambda c: F.when(F.col("change") != "conflict", F.col(f"_target.{c}")).alias(c)
    return (both.withColumn("change", change).filter("change is not null")
            .select("product_id", "change", *[shown(c) for c in ("name", "category", "base_price")]))
