"""Payload decoding: which records are valid events and why others are rejected.

All payloads here are made up for the test, including the deliberately broken ones.
"""

from pyspark.sql import functions as F

from shoplens.operators import events as ev_ops
from tests.helpers import event_log, ts

CASES = [
    ('{"productId":"P","value":1.5}', None, "P", 1.5),
    ("{bad", "unparseable", None, None),
    ("null", "unparseable", None, None),
    ('[{"productId":"P"}]', "unparseable", None, None),
    ("{'productId':'P'}", "unparseable", None, None),
    ("", "unparseable", None, None),
    (None, "unparseable", None, None),
    ("{}", "missing_product", None, 0.0),
    ('{"productId":"P","x":1}', "unknown_field", "P", 0.0),
    ('{"productId":"P","value":"1.5"}', None, "P", 1.5),
    ('{"productId":"P","value":"abc"}', "bad_value", "P", None),
    ('{"productId":12}', None, "12", 0.0),
    ('{"productId":"P"} junk', None, "P", 0.0),
    ('{"productId":{"a":1}}', "unparseable", None, 0.0),
    ('{"productId":"P","userId":5}', "unparseable", "P", 0.0),
    ('{"productId":"P","timestamp":"12345"}', None, "P", 0.0),
    ('{"productId":"P","timestamp":"soon"}', "unparseable", "P", 0.0),
    ('{"productId":"P","timestamp":1772409600000000000}', "unparseable", "P", 0.0),
    ('{"productId":"P","timestamp":"1772409600000000000"}', "unparseable", "P", 0.0),
    ('{"productId":"P","value":"NaN"}', "bad_value", "P", None),
    ('{"productId":"P","value":"Infinity"}', "bad_value", "P", None),
    ('{"productId":"P","value":"1d"}', "bad_value", "P", None),
    ('{"productId":"P","value":1e999}', "bad_value", "P", None),
]


def test_decode_cases(spark):
    raw = event_log(spark, [(0, i, 100, "P", c[0]) for i, c in enumerate(CASES)])
    got = {r["log_offset"]: r for r in ev_ops.decode_payloads(raw).collect()}
    for i, (payload, error, product, value) in enumerate(CASES):
        row = got[i]
        assert row["decode_error"] == error, payload
        if error is None:
            assert row["product_id"] == product, payload
            assert row["value"] == value, payload


def test_absent_timestamp_uses_record_time(spark):
    raw = event_log(spark, [(0, 0, 100, "P", '{"productId":"P"}'),
                            (0, 1, 100, "P", '{"productId":"P","timestamp":"1767614400500"}')])
    rows = {r["log_offset"]: r for r in ev_ops.decode_events(raw).collect()}
    assert rows[0]["event_time"] == ts(100).replace(tzinfo=None)
    assert rows[1]["event_time"] == ts(0.5).replace(tzinfo=None)


def test_repeated_rows_count_once_and_redeliveries_stay(spark):
    payload = '{"productId":"P","userId":"u","eventType":"view","timestamp":1767614400000,"value":1}'
    raw = event_log(spark, [(0, 0, 1, "P", payload), (0, 0, 1, "P", payload), (0, 1, 2, "P", payload)])
    assert ev_ops.decode_events(raw).count() == 2


def test_standardize_reasons_and_trimming(spark):
    rows = [
        '{"productId":" P1 ","userId":" u ","eventType":" VIEW ","timestamp":1767614400000,"value":1}',
        '{"productId":"  ","eventType":"view"}',
        '{"productId":"P1","eventType":"click"}',
        '{"productId":"P1"}',
        '{"productId":"P1","eventType":"cart","value":"n/a","x":1}',
    ]
    raw = event_log(spark, [(1, i, 5, None, p) for i, p in enumerate(rows)])
    got = {r["log_offset"]: r for r in ev_ops.standardize_events(raw).collect()}
    assert got[0]["reject_reason"] is None and got[0]["product_id"] == "P1"
    assert got[0]["user_id"] == "u" and got[0]["event_type"] == "view"
    assert got[1]["reject_reason"] == "missing_product"
    assert got[2]["reject_reason"] == "unknown_type"
    assert got[3]["reject_reason"] == "unknown_type"
    assert got[4]["reject_reason"] == "unknown_field"


def test_drop_summary_counts(spark):
    good = '{"productId":"P"}'
    raw = event_log(spark, [(0, 0, 1, "P", good), (0, 0, 1, "P", good), (0, 1, 1, "P", "{bad"), (1, 0, 1, "P", good)])
    got = {r["log_partition"]: r.asDict() for r in ev_ops.drop_invalid_summary(raw).collect()}
    assert got[0] == {"log_partition": 0, "records": 2, "valid": 1, "dropped": 1, "duplicate_rows": 1}
    assert got[1]["records"] == 1 and got[1]["duplicate_rows"] == 0


def test_key_by_product_flags_mismatch(spark):
    raw = event_log(spark, [(0, 0, 1, "P1", '{"productId":"P1"}'), (0, 1, 1, None, '{"productId":"P1"}'),
                            (0, 2, 1, "P2", '{"productId":"A-1"}')])
    got = {r["log_offset"]: r for r in ev_ops.key_by_product(raw).collect()}
    assert got[0]["key_matches"] and not got[1]["key_matches"] and not got[2]["key_matches"]
    assert got[2]["key"] == "A-1"


def test_dedup_keeps_earliest_copy(spark):
    p = '{"productId":"P","userId":null,"eventType":"view","timestamp":1767614400000,"value":2}'
    raw = event_log(spark, [(3, 7, 50, "P", p), (1, 9, 20, "P", p), (2, 1, 20, "P", p)])
    rows = ev_ops.dedup_events(ev_ops.decode_events(raw)).collect()
    assert len(rows) == 1
    assert (rows[0]["log_partition"], rows[0]["log_offset"], rows[0]["copies"]) == (1, 9, 3)
    assert rows[0]["record_time"] == ts(20).replace(tzinfo=None)
    assert ev_ops.dedup_events(ev_ops.decode_events(raw)).filter(F.col("user_id").isNull()).count() == 1
