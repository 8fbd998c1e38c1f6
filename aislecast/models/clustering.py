"""K-means clustering of series by their day-of-week sales profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, col, count, lit, transform

from aislecast.functions.arrays import (
    array_literal,
    array_subtract,
    elementwise_sum,
    bind_once,
    squared,
    array_sum,
)
from aislecast.operators.history import History
from aislecast.schema import SERIES_KEY
from aislecast.storage import checkpoint


def weekday_profiles(history: History) -> DataFrame:
    """Return the ``profile`` of each series with sales: its unit share by weekday, Monday first."""

    def sum_by_weekday(units: Column) -> Column:
        weekdays = history.weekday_positions()
        return transform(weekdays, lambda days: array_sum(days, lambda day: units[day]))

    def normalize(sums: Column) -> Column:
        return transform(sums, lambda x: x / array_sum(sums))

    nonzero_df = history.by_series().series.filter(array_max("units") > 0)
    return nonzero_df.select(
        SERIES_KEY,
        bind_once(bind_once(col("units"), sum_by_weekday), normalize).alias("profile"),
    )


def cluster_profiles(
    profiles: DataFrame, k: int = 4, n_init: int = 3, seed: int = 42
) -> DataFrame:
    """Add each profile's ``cluster`` and its squared ``distance`` from the cluster centroid.

    ``k`` is capped at the number of distinct profiles. K-means can converge on a few outliers or
    leave a cluster empty, so the best of ``n_init`` runs is used.
    """
    features_df = checkpoint(
        profiles.withColumn("features", array_to_vector("profile"))
    )
    k = features_df.select("profile").distinct().limit(k).count()
    if k < 2:
        return profiles.withColumns({"cluster": lit(0), "distance": lit(0.0)})
    k_means = KMeans(k=k, predictionCol="cluster", initSteps=4, maxIter=200, tol=1e-5)
    models = [k_means.setSeed(seed + i).fit(features_df) for i in range(n_init)]
    best_model = min(
        models, key=lambda m: (m.summary.clusterSizes.count(0), m.summary.trainingCost)
    )
    clustered_df = best_model.transform(features_df).drop("features")

    centroids = [[] for _ in range(k)]
    sums_df = clustered_df.groupBy("cluster").agg(
        elementwise_sum(col("profile")), count("*")
    )
    for cluster, profile_sum, size in sums_df.collect():
        centroids[cluster] = [value / size for value in profile_sum]
    centroid = array_literal(centroids, "array<double>")[col("cluster")]
    return clustered_df.withColumn(
        "distance", array_sum(array_subtract(col("profile"), centroid), squared)
    )
