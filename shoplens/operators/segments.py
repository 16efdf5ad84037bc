"""Segments of similar users by recency, activity and spending."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, functions as F

from shoplens.functions.time import DAY_MS

AXES = ["recency", "activity", "spending"]


def user_points(engagement: DataFrame) -> DataFrame:
    """Users with days_since_seen, sessions and revenue, and their place on three axes of mean 0 and deviation 1.

    Sessions and revenue count by their logarithm, negative revenue as 0. An axis on which all users are equal is 0.
    """
    latest = engagement.agg(F.max(F.unix_millis("last_seen"))).first()[0]
    users = engagement.select("user_id", ((F.lit(latest) - F.unix_millis("last_seen")) / DAY_MS).alias("days_since_seen"), "sessions", "revenue")
    raw = users.withColumns({"recency": F.col("days_since_seen"), "activity": F.log1p("sessions"), "spending": F.log1p(F.greatest("revenue", F.lit(0.0)))})
    spread = raw.agg(*[f(a).alias(f"{a}_{n}") for a in AXES for n, f in (("mean", F.avg), ("dev", F.stddev_pop), ("min", F.min), ("max", F.max))]).first()
    scaled = {a: F.lit(0.0) if spread[f"{a}_min"] == spread[f"{a}_max"] else (F.col(a) - spread[f"{a}_mean"]) / spread[f"{a}_dev"] for a in AXES}
    return raw.withColumns(scaled)


def segment_centers(points: DataFrame, k: int, attempts: int) -> list[list[float]]:
    """Centers of the best of several k-means runs; the points themselves if no more than ``k`` differ."""
    few = points.select(*AXES).distinct().limit(k + 1).collect()
    if len(few) <= k:
        return [list(p) for p in few]
    vectors = VectorAssembler(inputCols=AXES, outputCol="features").transform(points).select("features")
    runs = [KMeans(k=k, seed=seed, maxIter=100, tol=1e-5).fit(vectors) for seed in range(attempts)]
    best = min(runs, key=lambda m: m.summary.trainingCost)
    return [[float(x) for x in c] for c in best.clusterCenters()]


def user_segments(points: DataFrame, k: int = 5, attempts: int = 8) -> DataFrame:
    """Each user's segment, numbered from 1 by mean revenue, highest first.

    ``points`` are the rows of ``user_points``; they are read many times, so write them before.
    """
    centers = segment_centers(points, k, attempts)
    if not centers:
        return points.select("user_id", F.lit(1).alias("segment"), "days_since_seen", "sessions", "revenue")
    distance = lambda c: sum((F.col(a) - x) * (F.col(a) - x) for a, x in zip(AXES, c))
    nearest = F.array_min(F.array(*[F.struct(distance(c).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centers)]))["i"]
    placed = points.withColumn("_nearest", nearest)
    ranked = sorted(placed.groupBy("_nearest").agg(F.avg("revenue").alias("mean")).collect(), key=lambda r: (-r["mean"], r["_nearest"]))
    number = F.array_position(F.array(*[F.lit(r["_nearest"]) for r in ranked]), F.col("_nearest")).cast("int")
    return placed.select("user_id", number.alias("segment"), "days_since_seen", "sessions", "revenue")
