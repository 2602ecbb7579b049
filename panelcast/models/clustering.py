"""Cluster brand series by seasonal profile, as an alternative to fixed brand groups."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.domain import SEED, SERIES_KEY
from panelcast.sources.folders import materialize

MONTHS = range(1, 13)


def seasonal_profiles(counts: DataFrame) -> DataFrame:
    """Return a ``profile`` of twelve monthly shares for each dated series with a positive total."""
    shares = (
        f"try_divide(sum(IF(month = {month}, cnt, 0)), sum(cnt))" for month in MONTHS
    )
    return (
        counts.withColumn("month", F.month("date_t"))
        .groupBy(SERIES_KEY)
        .agg(
            F.expr(f"array({', '.join(shares)})").alias("profile"),
            F.sum("cnt").alias("total"),
        )
        .where("total > 0")
        .drop("total")
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return each profile's k-means ``cluster`` and its Euclidean ``distance`` to the centroid."""
    profiles = materialize(profiles)
    # KMeans fails with fewer than two distinct points.
    if not profiles.selectExpr("min(profile) < max(profile)").first()[0]:
        return profiles.selectExpr(*SERIES_KEY, "0 AS cluster", "0D AS distance")
    kmeans = KMeans(
        featuresCol="vector", predictionCol="cluster", k=num_clusters, seed=SEED
    )
    points = profiles.withColumn("vector", array_to_vector(F.col("profile")))
    clustered = kmeans.fit(points).transform(points)
    # The model's centroids lag one assignment step behind, so recompute them (one row per cluster).
    means_sql = ", ".join(f"avg(profile[{month - 1}])" for month in MONTHS)
    centroids = clustered.groupBy("cluster").agg(
        F.expr(f"array({means_sql})").alias("centre")
    )
    sq_dist = " + ".join(
        f"pow(profile[{month - 1}] - centre[{month - 1}], 2)" for month in MONTHS
    )
    return clustered.join(F.broadcast(centroids), "cluster").selectExpr(
        *SERIES_KEY, "cluster", f"sqrt({sq_dist}) AS distance"
    )
