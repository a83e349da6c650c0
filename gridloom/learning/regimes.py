"""Group land clusters into a few water regimes so that a smaller model can represent them."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, lit, try_divide

from gridloom.functions.numbers import nan_to_null
from gridloom.sinks.csv_folders import write_report
from gridloom.sinks.revisions import Revisions
from gridloom.workspace import materialize

CLUSTER_KEY = ["country", "cluster_id"]
FEATURES = ["precip", "mean_evap", "mean_deficit"]

# Floating-point sums vary slightly with row order, so round to keep the clustering deterministic.
_STABLE_DECIMALS = 9
_POINTS_PER_TASK = 100_000


def build_water_features(measures: DataFrame) -> DataFrame:
    """Aggregate precipitation, mean evapotranspiration and mean deficit per cluster.

    Clusters missing any of the three features are dropped.
    """
    return (
        measures.groupBy(*CLUSTER_KEY)
        .agg(F.max("precip"), avg("evap"), avg("deficit"))
        .toDF(*CLUSTER_KEY, *FEATURES)
        .dropna()
    )


def _standardise(col_name: str, mean: float, stddev: float) -> Column:
    z_score = nan_to_null(try_divide(col(col_name) - mean, lit(stddev)))
    return F.round(coalesce(z_score, lit(0.0)), _STABLE_DECIMALS)


def cluster_water_regimes(
    measures: DataFrame, output_dir: str, num_regimes: int = 6, seed: int = 7
) -> DataFrame:
    """Return each cluster's features and ``regime``, using k-means on the standardised features.

    The size and feature means of each regime are written as a new revision of ``output_dir``.
    """
    clusters = materialize(build_water_features(measures))
    stat_exprs = (
        f"struct(avg({name}) AS mean, stddev_pop({name}) AS spread)"
        for name in FEATURES
    )
    num_clusters, *feature_stats = clusters.selectExpr("count(*)", *stat_exprs).first()
    if any(stats.spread for stats in feature_stats):
        z_scores = (
            _standardise(name, *stats) for name, stats in zip(FEATURES, feature_stats)
        )
        points = clusters.withColumn("features", array_to_vector(array(*z_scores)))
        # Seeded initialisation samples by position, so partitioning and row order must depend
        # only on the data.
        num_partitions = 2 + num_clusters // _POINTS_PER_TASK
        sorted_points = points.repartition(
            num_partitions, *CLUSTER_KEY
        ).sortWithinPartitions(*CLUSTER_KEY)
        # Only the row solver handles having fewer distinct points than regimes.
        kmeans = KMeans(
            k=num_regimes,
            seed=seed,
            maxIter=60,
            tol=0.01,
            solver="row",
            predictionCol="regime",
        )
        assignments = kmeans.fit(sorted_points).transform(points).drop("features")
    else:
        assignments = clusters.withColumn("regime", lit(0))

    regime_means = assignments.groupBy("regime").agg(
        count("*").alias("n_clusters"), *(avg(name).alias(name) for name in FEATURES)
    )
    with Revisions(measures.sparkSession, output_dir).drafting() as staging_dir:
        write_report(regime_means, staging_dir, "regime_means")
    return assignments
