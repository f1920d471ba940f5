"""K-means clustering that handles inputs with fewer distinct points than clusters."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from playmart.session import side_by_side


def assign_clusters(
    points: DataFrame,
    prediction_col: str,
    k: int,
    seeds: Sequence[int],
    iterations: int = 20,
) -> DataFrame:
    """Replace each point's ``features`` vector with its cluster id. Requires at least one point.

    K-means can converge to a poor local optimum, so fit once per seed and use the lowest-cost model.
    """
    # Spark's default solver fails if it finds fewer than k centroids.
    k_means = partial(KMeans, k=k, maxIter=iterations, tol=1e-3, solver="row")
    fit_tasks = (
        partial(k_means(seed=seed, predictionCol=prediction_col).fit, points)
        for seed in seeds
    )
    models = side_by_side(points.sparkSession, fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")
