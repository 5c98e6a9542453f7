"""Cluster devices by usage to identify worn or underused equipment."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.catalog import open_tables
from strata.session import checkpoint_reliably

# Per-device features, defined as SQL aggregates over the device's events.
USAGE_FEATURES = {
    "alert_share": "count_if(event_type = 'ALERT') / count(*)",
    "idle_share": "count_if(event_type = 'IDLE') / count(*)",
    "avg_speed_mph": "coalesce(avg(speed_mph), 0)",
    "avg_load": "coalesce(avg(carrying_qty), 0)",
}


def device_usage_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Return each device's features and k-means ``cluster``, fitted on unit-variance features."""
    devices = checkpoint_reliably(
        open_tables(spark, data_dir)
        .read("raw_iot_events")
        .filter("device_id IS NOT NULL")
        .groupBy("device_id")
        .agg(
            *(
                F.expr(aggregate).alias(feature)
                for feature, aggregate in USAGE_FEATURES.items()
            )
        )
    )
    stddevs = devices.selectExpr(
        *(
            f"if(min({feature}) < max({feature}), stddev({feature}), NULL)"
            for feature in USAGE_FEATURES
        )
    ).first()
    scaled = [
        F.col(feature) / stddev
        for feature, stddev in zip(USAGE_FEATURES, stddevs)
        if stddev
    ]
    if not scaled:
        # Spark's k-means fails on fewer than two distinct points.
        return devices.withColumn("cluster", F.lit(0))
    features_df = devices.withColumn("features", array_to_vector(F.array(*scaled)))
    kmeans = KMeans(k=clusters, predictionCol="cluster", maxIter=100, seed=1)
    return kmeans.fit(features_df).transform(features_df).drop("features")
