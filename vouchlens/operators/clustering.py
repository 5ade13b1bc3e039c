"""Deterministic k-means clustering over standardized numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchlens.operators.frames import repartition_deterministically
from vouchlens.sources.scratch import Workspace, materialize

# Once these limits are reached, clustering fails rather than returning empty or unconverged clusters.
ATTEMPTS = 20
MAX_ITERATIONS = 1000


def assign_clusters(
    df: DataFrame, features: Sequence[str], k: int, output_col: str
) -> DataFrame:
    """Add `output_col` with each row's cluster id, numbered from 0 in order of the first feature's mean.

    Each feature is divided by its standard deviation, and constant features are ignored. The model is fitted on
    the distinct feature combinations, weighted by row count.
    """
    stddevs = {
        name: F.when(F.min(name) < F.max(name), F.stddev_pop(name).cast("float"))
        for name in features
    }
    stored = materialize(df, **stddevs)
    scaled = [
        F.col(name) / stored.metrics[name] for name in features if stored.metrics[name]
    ]
    if not scaled:
        return stored.frame.withColumn(output_col, F.lit(0))

    vector = array_to_vector(F.array(*scaled))
    with Workspace(df.sparkSession) as workspace:
        distinct = workspace.store(stored.frame.groupBy(*features).count())
        points = repartition_deterministically(
            distinct.frame, distinct.rows
        ).withColumn("features", vector)
        model = _fit_kmeans(points, min(k, distinct.rows))

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    predictions = model.transform(stored.frame.withColumn("features", vector))
    return predictions.select(
        *df.columns, F.get(cluster_ids, "prediction").alias(output_col)
    )


def _fit_kmeans(points: DataFrame, k: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if it fails to converge or leaves a cluster empty."""
    for seed in range(ATTEMPTS):
        model = KMeans(
            k=k, weightCol="count", seed=seed, maxIter=MAX_ITERATIONS, tol=1e-6
        ).fit(points)
        if (
            model.summary.numIter < MAX_ITERATIONS
            and sum(size > 0 for size in model.summary.clusterSizes) == k
        ):
            return model
    raise RuntimeError(
        f"None of {ATTEMPTS} starts settled on {k} clusters that all have rows."
    )
