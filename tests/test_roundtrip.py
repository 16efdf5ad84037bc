"""JSON records written by the library decode back to what was written."""

from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.operators import codec
from shoplens.operators import events as ev_ops
from shoplens.operators.metadata import metadata_latest
from shoplens.plans import events, maintenance
from tests.support import assert_same_rows


def test_stats_json_round_trip(spark, small_dir):
    stats = events.product_analytics(spark, small_dir)
    back = codec.decode_strict_stats(codec.encode_stats_json(stats))
    assert_same_rows(back, stats.columns, stats.collect(), "stats round trip")
    no_category = stats.limit(1).withColumn("category", F.lit(None).cast("string"))
    value = codec.encode_stats_json(no_category).collect()[0]["value"]
    assert '"category":null' in value


def test_metadata_snapshot_round_trip(spark, small_dir, tmp_path):
    snapshot = events.metadata_latest(spark, small_dir)
    published = maintenance.publish_metadata_snapshot(spark, small_dir, path=str(tmp_path / "log"))
    assert published.columns == ["key", "value"]
    log = spark.read.parquet(str(tmp_path / "log"))
    back = metadata_latest(codec.keyed_log_as_metadata_log(log)).select("product_id", "name", "category", "base_price")
    assert_same_rows(back, back.columns, snapshot.select(*back.columns).collect(), "snapshot round trip")


def test_clean_events_round_trip(spark, small_dir, tmp_path):
    clean = events.clean_events(spark, small_dir).select("product_id", "user_id", "event_type", "event_time", "value")
    maintenance.publish_clean_events(spark, small_dir, path=str(tmp_path / "log"))
    log = spark.read.parquet(str(tmp_path / "log"))
    back = ev_ops.decode_events(codec.keyed_log_as_event_log(log)).select(*clean.columns)
    assert_same_rows(back, clean.columns, clean.collect(), "clean events round trip")


def test_replay_overwrites_only_its_days(spark, small_dir, tmp_path):
    out = str(tmp_path / "by_day")
    full = maintenance.replay_product_analytics(spark, small_dir, path=out)
    days = sorted(r[0] for r in spark.read.parquet(out).select("day").distinct().collect())
    day = days[len(days) // 2].isoformat()
    total = full.count()
    in_day = full.filter(F.to_date(F.timestamp_millis("window_start")) == day).count()
    again = maintenance.replay_product_analytics(spark, small_dir, day, day, path=out)
    assert again.count() == in_day
    assert spark.read.parquet(out).count() == total
    assert set(schemas.STATS_COLUMNS) <= set(spark.read.parquet(out).columns)
