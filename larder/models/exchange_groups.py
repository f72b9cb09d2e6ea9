"""Clusters foods by macronutrient profile into groups of interchangeable foods."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    element_at,
    expr,
    lit,
)

from larder.catalog.substitutes import get_macro_profiles
from larder.sources.release import Release
from larder.sources.scratch import materialize
from larder.vocabulary import MACROS

Center = list[float]

# Maximum distance, in grams, between a cluster center and the mean of its members.
_CONVERGENCE_TOLERANCE = 0.25


def cluster_exchange_groups(
    release: Release, groups: int = 12, seed: int = 1
) -> DataFrame:
    """Return every food with valid macronutrients, along with its 1-based ``cluster_id`` and cluster center.

    K-means runs on the distinct profiles, weighted by food count. Each food is assigned to its nearest
    center. If there are fewer distinct profiles than ``groups``, fewer clusters are returned.
    """
    foods = materialize(get_macro_profiles(release))
    profiles = materialize(foods.groupBy(*MACROS).count())
    centers = _initial_centers(profiles, groups, seed)
    while True:
        means = _compute_cluster_means(profiles, centers)
        if all(
            math.dist(centers[cluster - 1], mean) <= _CONVERGENCE_TOLERANCE
            for cluster, mean in means.items()
        ):
            return _assign_clusters(foods, centers)
        centers = sorted(means.values())


def _initial_centers(profiles: DataFrame, n_clusters: int, seed: int) -> list[Center]:
    sample = profiles.select(*MACROS).take(n_clusters + 1)
    if len(sample) <= n_clusters:
        return sorted(map(list, sample)) or [[0.0] * len(MACROS)]
    kmeans = KMeans(
        k=n_clusters,
        seed=seed,
        tol=_CONVERGENCE_TOLERANCE,
        maxIter=100,
        weightCol="count",
    )
    model = kmeans.fit(profiles.withColumn("features", array_to_vector(array(*MACROS))))
    return sorted(center.tolist() for center in model.clusterCenters())


def _compute_cluster_means(
    profiles: DataFrame, centers: list[Center]
) -> dict[int, Center]:
    mean = array(
        *(F.sum(col(column) * col("count")) / F.sum("count") for column in MACROS)
    )
    return dict(
        _assign_clusters(profiles, centers).groupBy("cluster_id").agg(mean).collect()
    )


def _assign_clusters(df: DataFrame, centers: list[Center]) -> DataFrame:
    def squared_distance(center: Center) -> str:
        return " + ".join(
            f"pow({column} - {value!r}D, 2)"
            for column, value in zip(MACROS, center, strict=True)
        )

    distances = array(*(expr(squared_distance(center)) for center in centers))
    assigned = df.withColumn(
        "cluster_id", array_position(distances, array_min(distances)).cast("int")
    )
    return assigned.withColumns(
        {
            f"center_{column}": element_at(
                lit([center[axis] for center in centers]), col("cluster_id")
            )
            for axis, column in enumerate(MACROS)
        }
    )
