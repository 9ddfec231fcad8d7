"""K-means clustering that reseeds empty clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, desc, expr, lit, sqrt, var_pop

_MAX_ITERATIONS = 100
# Converged once no centroid moves by more than this fraction of the points' standard deviation.
_TOLERANCE = 0.002


def with_clusters(
    points: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    output_col: str,
    seed: int = 0,
) -> DataFrame:
    """Add a 1-based cluster id, ordered by ascending cluster mean of the first feature.

    Produces `k` clusters unless there are fewer distinct points. `points` is scanned several times,
    so it should be materialized. Only centroids are collected to the driver.
    """
    stddev = points.agg(sqrt(sum(var_pop(col) for col in feature_cols))).first()[0]
    if not stddev:
        return points.withColumn(output_col, lit(1))
    kmeans = KMeans(k=k, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE * stddev, seed=seed)
    model = kmeans.fit(
        points.select(array_to_vector(array(*feature_cols)).alias("features"))
    )
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    while True:
        assigned = points.withColumn("_nearest", _nearest(feature_cols, centroids))
        means = assigned.groupBy("_nearest.centre").avg(*feature_cols).collect()
        if len(means) == k:
            break
        # K-means can return too few clusters. Seed another one from the farthest point.
        farthest = (
            assigned.filter("_nearest.distance > 0").orderBy(desc("_nearest")).first()
        )
        if farthest is None:
            break
        centroids = [
            *(centroids[mean.centre] for mean in means),
            [farthest[col] for col in feature_cols],
        ]
    sorted_indices = [mean.centre for mean in sorted(means, key=lambda mean: mean[1:])]
    cluster_id = array_position(lit(sorted_indices), F.col("_nearest.centre")).cast(
        "int"
    )
    return assigned.select(*points.columns, cluster_id.alias(output_col))


def _nearest(
    feature_cols: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return a struct of the nearest centroid's squared `distance` and index (`centre`)."""
    candidates = []
    for index, centroid in enumerate(centroids):
        distance = " + ".join(
            f"pow(`{col}` - ({coord!r}D), 2)"
            for col, coord in zip(feature_cols, centroid)
        )
        candidates.append(f"struct({distance} as distance, {index} as centre)")
    return expr(f"array_min(array({', '.join(candidates)}))")
