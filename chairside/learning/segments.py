"""Segment clients by recency, frequency and spend (RFM).

Segments are fitted with k-means over all clients. A single run often converges to a poor local optimum, so several
random restarts run together. Each iteration is one aggregation that collects only the centroids and their costs.
"""

import math
import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.functions.values import typed_literal
from chairside.session import checkpoint

Centroids = list[list[float]]

_RESTARTS = 12
_MAX_ITERATIONS = 50
# Stop when an iteration reduces the best run's cost by no more than this fraction.
_TOLERANCE = 0.01


def client_segments(retention: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Return each client's log-transformed recency, frequency and spend, and their assigned ``segment``.

    Features are standardized before clustering. The ``k`` segments are numbered in ascending order of spend.
    """
    features = {
        "recency": F.log1p(F.greatest("days_since_last", F.lit(0))),
        "frequency": F.log("n_visits"),
        "spend": F.log1p(
            F.greatest(F.col("lifetime_revenue").cast("double"), F.lit(0.0))
        ),
    }
    clients = checkpoint(
        retention.select(
            "client_id", *[feature.alias(name) for name, feature in features.items()]
        )
    )
    moments = clients.agg(
        *[F.array(F.avg(name), F.stddev_pop(name)).alias(name) for name in features]
    ).first()
    point = [
        (F.col(name) - (mean or 0.0)) / (stddev or 1.0)
        for name, (mean, stddev) in moments.asDict().items()
    ]

    centroids = _fit_centroids(clients.select(F.array(*point).alias("point")), k, seed)
    sorted_centroids = sorted(centroids, key=lambda centroid: centroid[::-1]) or [
        [0.0] * len(point)
    ]
    distances = _squared_distances(
        point,
        typed_literal(sorted_centroids, "array<array<double>>"),
        len(sorted_centroids),
    )
    return clients.withColumn("segment", _nearest_centroid_index(distances))


def _fit_centroids(points: DataFrame, k: int, seed: int) -> Centroids:
    """Return the lowest-cost centroids from several runs of Lloyd's algorithm, each seeded with distinct points."""
    shuffled_df = points.distinct().orderBy(
        F.xxhash64(F.lit(seed), F.col("point").cast("array<float>"))
    )
    candidates = [row.point for row in shuffled_df.take(k * _RESTARTS)]
    if len(candidates) <= k:
        return candidates
    rng = random.Random(seed)
    runs = [rng.sample(candidates, k) for _ in range(_RESTARTS)]
    point = [F.col("point")[axis] for axis in range(len(candidates[0]))]
    distances = _squared_distances(point, F.col("centres"), k).alias("distances")
    best_cost = math.inf
    agg_exprs = F.array(*map(F.avg, point)), F.sum(F.array_min("distances"))
    for _ in range(_MAX_ITERATIONS):
        exploded_runs = F.posexplode(
            typed_literal(runs, "array<array<array<double>>>")
        ).alias("run", "centres")
        distances_df = points.select("point", exploded_runs).select(
            "point", "run", distances
        )
        costs = [0.0] * len(runs)
        for run, cluster, mean, cost in (
            distances_df.groupBy("run", _nearest_centroid_index(F.col("distances")))
            .agg(*agg_exprs)
            .collect()
        ):
            runs[run][cluster] = mean
            costs[run] += cost
        if min(costs) >= best_cost * (1 - _TOLERANCE):
            break
        best_cost = min(costs)
    return runs[costs.index(min(costs))]


def _squared_distances(
    point: list[Column], centroids: Column, n_centroids: int
) -> Column:
    deltas = [
        [value - centroids[cluster][axis] for axis, value in enumerate(point)]
        for cluster in range(n_centroids)
    ]
    return F.array(
        *[sum(delta * delta for delta in centroid_deltas) for centroid_deltas in deltas]
    )


def _nearest_centroid_index(distances: Column) -> Column:
    return F.array_position(distances, F.array_min(distances)) - 1
