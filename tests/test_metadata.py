"""Metadata changelog handling on a hand-made changelog (made up for the test)."""

import pytest

from shoplens.operators import metadata as meta_ops
from tests.helpers import meta_json, metadata_log

LOG = [(0, 0, "A", meta_json("A", "a", "x", 1.0)), (1, 1, "B", meta_json("B", "b", None, 2.0)),
       (2, 2, "A", meta_json("A", "a", "x", 3.0)), (3, 3, "B", None), (4, 4, "C", None),
       (5, 5, "C", meta_json("C", "c", "y", 4.0))]


def test_latest_snapshot_with_deletes(spark):
    got = {r["product_id"]: r["base_price"] for r in meta_ops.metadata_latest(metadata_log(spark, LOG)).collect()}
    assert got == {"A": 3.0, "C": 4.0}


def test_malformed_payload_fails(spark):
    bad = LOG + [(6, 6, "A", "{bad")]
    with pytest.raises(Exception, match="malformed metadata"):
        meta_ops.metadata_latest(metadata_log(spark, bad)).collect()
    with pytest.raises(Exception, match="malformed metadata"):
        meta_ops.decode_strict_metadata(metadata_log(spark, bad)).count()


def test_versions_and_price_changes(spark):
    versions = {r["log_offset"]: r for r in meta_ops.metadata_versions(metadata_log(spark, LOG)).collect()}
    assert set(versions) == {0, 1, 2, 5}
    assert versions[1]["valid_to"] is not None and not versions[1]["is_current"]
    current = {r["product_id"] for r in versions.values() if r["is_current"]}
    assert current == {"A", "C"}
    changes = meta_ops.metadata_price_changes(metadata_log(spark, LOG)).collect()
    got = [(r["product_id"], r["old_price"], r["new_price"], r["change_pct"]) for r in changes]
    assert got == [("A", 1.0, 3.0, 200.0)]
