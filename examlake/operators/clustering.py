"""K-means clustering that needs few passes over the data and leaves no empty clusters."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.operators.fitting import steps

_SUMMARY_POINTS_PER_CLUSTER = 20
_MAX_SAFE_MAGNITUDE = 1e150
_INIT_RESTARTS = 12
_CANDIDATES_PER_CENTRE = 8


def k_means(
    points: DataFrame,
    columns: Sequence[str],
    k: int,
    tolerance: float = 0.01,
    seed: int = 0,
) -> Column:
    """Cluster the points and return a column expression for each point's cluster label.

    Clusters are numbered from 1 in ascending order of their centre's coordinate sum. Lloyd's
    algorithm runs over all points until at most a `tolerance` fraction is closer to another
    cluster's mean than to its own. Initial centres are fitted to k-means|| micro-clusters of all
    points, which saves most iterations. An empty cluster is reinitialised at the point farthest
    from any centre. Each iteration scans the points once.
    """
    n_points = points.count()
    if n_points == 0:
        return F.lit(1)
    micro_clusters = _build_micro_clusters(
        points, columns, k * _SUMMARY_POINTS_PER_CLUSTER, seed
    )
    centres = _init_centres(*micro_clusters, k, seed)

    previous_cluster = F.lit(-1)
    for _ in steps("k-means"):
        current_cluster = _nearest_centre(columns, centres)["cluster"]
        means, n_reassigned = _cluster_means(
            points, columns, current_cluster, previous_cluster
        )
        if n_reassigned <= tolerance * n_points:
            break
        outlier = _farthest_point(points, columns, means) if len(means) < k else None
        centres = means if outlier is None else np.vstack([means, outlier])
        previous_cluster = current_cluster if outlier is None else F.lit(-1)
    labels = np.argsort(np.argsort(centres.sum(axis=1), kind="stable")) + 1
    return F.get(F.lit(labels.tolist()), previous_cluster)


def _nearest_centre(columns: Sequence[str], centres: np.ndarray) -> Column:
    """Return a struct of the squared `distance` to the nearest centre and its index, `cluster`."""

    def build_candidate(index: int, centre: list[float]) -> str:
        diffs = [
            f"(`{name}` - double('{value!r}'))" for name, value in zip(columns, centre)
        ]
        distance = " + ".join(f"{diff} * {diff}" for diff in diffs)
        return f"struct({distance} AS distance, {index} AS cluster)"

    candidates = (
        build_candidate(index, centre) for index, centre in enumerate(centres.tolist())
    )
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _cluster_means(
    points: DataFrame, columns: Sequence[str], cluster: Column, previous_cluster: Column
) -> tuple[np.ndarray, int]:
    """Return the mean of each non-empty cluster and the number of reassigned points."""
    # Clamp to [min, max] so that the mean of identical values is exactly that value.
    mean = F.array(
        *(F.least(F.greatest(F.avg(c), F.min(c)), F.max(c)) for c in columns)
    )
    summaries = sorted(
        points.groupBy(cluster.alias("cluster"))
        .agg(mean.alias("mean"), F.count_if(cluster != previous_cluster).alias("moved"))
        .collect()
    )
    return np.array([row.mean for row in summaries]), sum(
        row.moved for row in summaries
    )


def _farthest_point(
    points: DataFrame, columns: Sequence[str], centres: np.ndarray
) -> list[float] | None:
    """Return the point farthest from its nearest centre, or None if all points lie on centres."""
    farthest = F.max(
        F.struct(_nearest_centre(columns, centres)["distance"], F.array(*columns))
    )
    distance, point = points.agg(farthest).collect()[0][0]
    return point if distance > 0 else None


def _build_micro_clusters(
    points: DataFrame, columns: Sequence[str], k: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the means and sizes of up to `k` micro-clusters, seeded by k-means|| on all points."""
    limit = F.lit(_MAX_SAFE_MAGNITUDE)
    clamped = {name: F.least(F.greatest(name, -limit), limit) for name in columns}
    vectors = points.withColumns(clamped).withColumn(
        "_vector", array_to_vector(F.array(*columns))
    )
    estimator = KMeans(
        featuresCol="_vector", predictionCol="_seed", k=k, maxIter=0, seed=seed
    )
    assignments = estimator.fit(vectors).transform(vectors)
    summary = assignments.groupBy("_seed").agg(
        F.array(*map(F.avg, columns)), F.count("*")
    )
    _, means, sizes = zip(*sorted(summary.collect()))
    return np.array(means), np.array(sizes)


def _init_centres(
    means: np.ndarray, sizes: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the lowest-cost centres from several greedy k-means++ runs on the micro-clusters.

    Each run is refined with Lloyd's algorithm.
    """
    rng = np.random.default_rng(seed)

    def compute_costs(centres: np.ndarray) -> np.ndarray:
        return ((centres[:, None] - means) ** 2).sum(axis=2) * sizes

    def fit_once() -> np.ndarray:
        centres = rng.choice(means, 1, p=sizes / sizes.sum())
        min_costs = compute_costs(centres)[0]
        while len(centres) < k and 0 < min_costs.sum() < np.inf:
            # Keep the candidate that reduces the cost most, so isolated outliers are rarely chosen.
            candidates = rng.choice(
                means, _CANDIDATES_PER_CENTRE, p=min_costs / min_costs.sum()
            )
            candidate_costs = np.minimum(min_costs, compute_costs(candidates))
            best = candidate_costs.sum(axis=1).argmin()
            centres = np.vstack([centres, candidates[best]])
            min_costs = candidate_costs[best]
        previous_cost = np.inf
        while (cost := compute_total_cost(centres)) < previous_cost:
            nearest = compute_costs(centres).argmin(axis=0)
            weights = (nearest == np.unique(nearest)[:, None]) * sizes
            centres = weights @ means / weights.sum(axis=1, keepdims=True)
            previous_cost = cost
        return centres

    def compute_total_cost(centres: np.ndarray) -> float:
        return compute_costs(centres).min(axis=0).sum()

    return min((fit_once() for _ in range(_INIT_RESTARTS)), key=compute_total_cost)
