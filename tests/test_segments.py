"""User segments against k-means computed in one process, and with few different users. The users are made up for the test."""

import numpy as np

from shoplens.operators import segments
from tests.helpers import ts


def _users(spark, rows):
    return spark.createDataFrame([(f"U{i}", ts(-86400 * days), n, revenue) for i, (days, n, revenue) in enumerate(rows)],
                                 "user_id string, last_seen timestamp, sessions long, revenue double")


def _lowest_cost(points, k, attempts=60):
    rng = np.random.default_rng(5)
    costs = []
    for _ in range(attempts):
        centers = points[rng.choice(len(points), k, replace=False)]
        for _ in range(60):
            nearest = ((points[:, None] - centers) ** 2).sum(2).argmin(1)
            centers = np.array([points[nearest == i].mean(0) if (nearest == i).any() else centers[i] for i in range(k)])
        costs.append(((points - centers[nearest]) ** 2).sum())
    return min(costs)


def test_cost_is_near_the_lowest(spark):
    rng = np.random.default_rng(1)
    rows = [(float(rng.uniform(0, 7)), int(rng.geometric(0.2)), float(max(0.0, rng.normal(50, 100)))) for _ in range(1500)]
    points = segments.user_points(_users(spark, rows)).checkpoint()
    found = segments.user_segments(points).join(points.select("user_id", *segments.AXES), "user_id").toPandas()
    place, segment = found[segments.AXES].to_numpy(), found["segment"].to_numpy()
    assert np.allclose(place.mean(0), 0) and np.allclose(place.std(0), 1)
    assert sorted(set(segment)) == [1, 2, 3, 4, 5]
    means = np.array([place[segment == i].mean(0) for i in range(1, 6)])
    assert ((place - means[segment - 1]) ** 2).sum() <= 1.05 * _lowest_cost(place, 5)
    assert (((place[:, None] - means) ** 2).sum(2).argmin(1) + 1 != segment).mean() <= 0.01
    revenue = found.groupby("segment")["revenue"].mean().tolist()
    assert revenue == sorted(revenue, reverse=True)


def test_few_different_users(spark):
    rows = [(0.0, 3, 10.0)] * 5 + [(2.0, 3, 500.0)] * 4 + [(2.0, 3, -5.0), (2.0, 3, 0.0)]
    found = segments.user_segments(segments.user_points(_users(spark, rows)).checkpoint()).collect()
    assert [r["segment"] for r in sorted(found, key=lambda r: int(r["user_id"][1:]))] == [2] * 5 + [1] * 4 + [3] * 2
    assert {r["days_since_seen"] for r in found} == {0.0, 2.0}
    assert segments.user_segments(segments.user_points(_users(spark, rows).filter("false")).checkpoint()).count() == 0
