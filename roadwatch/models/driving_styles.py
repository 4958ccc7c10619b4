"""K-means clustering of vehicles by driving style."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, avg, col, count, lit, stddev_pop

from roadwatch.functions.measures import is_speeding
from roadwatch.models.scoring import feature_vector
from roadwatch.operators.reports import complete_reports
from roadwatch.scaling.reuse import materialize

_FEATURE_COLUMNS = ("mean_spd", "sd_spd", "speeding_share")

# A feature with a standard deviation below this is constant apart from floating-point error.
_MIN_SPREAD = 1e-9


def driver_style_clusters(
    reports: DataFrame, num_clusters: int = 4, min_reports: int = 10, num_runs: int = 3
) -> DataFrame:
    """Cluster vehicles by the mean and standard deviation of their speed while moving, and by how often they speed.

    Features are scaled to unit variance. K-means can converge to a poor local optimum, so the lowest-cost model
    from ``num_runs`` seeded runs is used. Styles are numbered from 0 by ascending average speed.
    """
    vehicles = materialize(
        complete_reports(reports)
        .where("spd > 0")
        .groupBy("vid")
        .agg(
            count("*").alias("reports"),
            avg("spd").alias("mean_spd"),
            stddev_pop("spd").alias("sd_spd"),
            avg(is_speeding().cast("int")).alias("speeding_share"),
        )
        .where(col("reports") >= min_reports)
        .select("vid", *_FEATURE_COLUMNS)
        .sortWithinPartitions("vid")
    )
    stddevs = vehicles.agg(*map(stddev_pop, _FEATURE_COLUMNS)).first()
    scaled = {
        name: col(name) / stddev
        for name, stddev in zip(_FEATURE_COLUMNS, stddevs)
        if (stddev or 0) > _MIN_SPREAD
    }
    if not scaled:
        return vehicles.withColumn("style", lit(0))

    features_df = vehicles.withColumn("features", feature_vector(scaled))
    models = (
        KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.01).fit(features_df)
        for seed in range(num_runs)
    )
    clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )

    cluster_speeds = (
        clustered.groupBy("prediction")
        .agg(avg("mean_spd").alias("speed"))
        .orderBy("speed", "prediction")
    )
    sorted_cluster_ids = lit(
        [cluster.prediction for cluster in cluster_speeds.take(num_clusters)]
    )
    style = array_position(sorted_cluster_ids, col("prediction")) - 1
    return clustered.select("vid", *_FEATURE_COLUMNS, style.cast("int").alias("style"))
