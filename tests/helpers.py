"""Builders for small hand-made inputs."""

import datetime as dt

from shoplens import schemas

BASE_MS = 1767614400000  # a minute boundary


def ts(seconds_after_base: float) -> dt.datetime:
    return dt.datetime.fromtimestamp((BASE_MS + seconds_after_base * 1000) / 1000, tz=dt.timezone.utc)


def event_log(spark, rows):
    """rows: (partition, offset, record_seconds, record_key, payload)."""
    data = [(p, o, ts(t), k, payload) for p, o, t, k, payload in rows]
    return spark.createDataFrame(data, schemas.EVENT_LOG)


def event_json(product, user, etype, seconds, value):
    import json
    return json.dumps({"productId": product, "userId": user, "eventType": etype,
                       "timestamp": BASE_MS + int(seconds * 1000), "value": value})


def metadata_log(spark, rows):
    """rows: (offset, record_seconds, key, payload)."""
    data = [(o, ts(t), k, payload) for o, t, k, payload in rows]
    return spark.createDataFrame(data, schemas.METADATA_LOG)


def meta_json(product, name, category, price):
    import json
    return json.dumps({"productId": product, "name": name, "category": category, "basePrice": price})
