"""Cluster counties by outbreak timing, regardless of outbreak size."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.execution import checkpoint, prepare_lookup
from tallyhouse.functions.dates import month_start
from tallyhouse.model import COUNTY
from tallyhouse.plans.analytics.basis import read_counts

_MAX_FIT_ATTEMPTS = 10
# Effectively unlimited: k-means always converges and stops once it has.
_MAX_ITERATIONS = 2**31 - 1


def build_monthly_curves(cases: DataFrame, min_cases: int) -> tuple[DataFrame, int]:
    """Return each county's ``curve`` (the share of its cases in each observed month) and the number of months."""
    counties = checkpoint(
        cases.groupBy(*COUNTY, month_start().alias("month"))
        .agg(F.sum(F.greatest("quantity", F.lit(0))).alias("cases"))
        .groupBy(COUNTY)
        .agg(
            F.sum("cases").alias("total_cases"),
            F.map_from_entries(F.collect_list(F.struct("month", "cases"))).alias(
                "by_month"
            ),
        )
        .filter(F.col("total_cases") >= min_cases)
    )
    months = sorted(
        month
        for (month,) in counties.select(F.explode(F.map_keys("by_month")))
        .distinct()
        .collect()
    )
    shares = [
        F.zeroifnull(counties.by_month[month]) / counties.total_cases
        for month in months
    ]
    return counties.select(
        *COUNTY, "total_cases", F.array(*shares).alias("curve")
    ), len(months)


def _fit_kmeans(weighted_curves: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a cluster is empty."""
    for seed in range(_MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=_MAX_ITERATIONS, weightCol="count"
        ).fit(weighted_curves)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(f"no start of k-means gave {num_clusters} groups")


def cluster_curves(
    cases: DataFrame, num_clusters: int = 4, min_cases: int = 100
) -> DataFrame:
    """Return each county's ``cluster_no`` and its Euclidean distance from the cluster centroid."""
    curves, num_months = build_monthly_curves(cases, min_cases)
    num_clusters = curves.select("curve").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return curves.selectExpr(
            *COUNTY, "total_cases", "1 AS cluster_no", "0D AS centre_distance"
        )

    features = array_to_vector(F.col("curve"))
    model = _fit_kmeans(
        checkpoint(curves.groupBy("curve").count()).withColumn("features", features),
        num_clusters,
    )
    clustered = model.transform(curves.withColumn("features", features)).withColumn(
        "cluster_no", F.col("prediction") + 1
    )
    mean_curve = F.array(*(F.avg(F.col("curve")[month]) for month in range(num_months)))
    centroids = prepare_lookup(
        clustered.groupBy("cluster_no").agg(mean_curve.alias("centre")),
        32 + 8 * num_months,
    )
    squared_distance = "aggregate(zip_with(curve, centre, (own, mean) -> pow(own - mean, 2)), 0D, (sum, square) -> sum + square)"
    with_centroids = clustered.join(centroids, "cluster_no")
    return with_centroids.selectExpr(
        *COUNTY,
        "total_cases",
        "cluster_no",
        f"sqrt({squared_distance}) AS centre_distance",
    )


def cluster_county_curves(
    spark: SparkSession, data_dir: str, groups: int = 4
) -> DataFrame:
    """Cluster counties with at least 100 cases by outbreak timing."""
    return cluster_curves(read_counts(spark, data_dir, "cases"), groups)
