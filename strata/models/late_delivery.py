"""Predict the probability of late delivery from features available at dispatch."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.unions import union_all
from strata.plans.catalog import open_tables
from strata.session import checkpoint_reliably

DEFAULT_SCORE_FROM = date(2025, 7, 1)

# String features are categorical. Weight is numeric: log2 relative to 16 lb, in steps of 0.5.
FEATURES = {
    "carrier": "carrier_id",
    "origin": "origin_warehouse_id",
    "weekday": "string(weekday(ship_date))",
    "month": "string(month(ship_date))",
    "heaviness": "round(2 * log2(if(weight_lbs > 0, weight_lbs + 1, NULL) / 16)) / 2",
}

_HASH_BUCKETS = 2**14

# Precision of the Gaussian prior on each coefficient (L2 regularization). It shrinks rare carriers
# toward the average and has less effect as the training set grows.
_PRIOR_PRECISION = 6.0


def with_features(shipments: DataFrame) -> DataFrame:
    """Add the feature columns. Nulls and values unseen in training do not affect predictions."""
    return shipments.withColumns(
        {name: F.expr(expr) for name, expr in FEATURES.items()}
    )


def train(shipments: DataFrame) -> PipelineModel:
    """Fit a logistic regression to the shipments whose outcome is known.

    Shipments with the same features and label are pre-aggregated into weighted samples, so the
    number of rows the solver iterates over levels off as the data grows.
    """
    outcome_counts = (
        with_features(shipments.filter("is_on_time IS NOT NULL"))
        .groupBy(*FEATURES, F.expr("double(NOT is_on_time)").alias("label"))
        .agg(F.count("*").alias("shipments"))
    )
    # Add one sample with null features per class so the fit is defined even if a class is missing.
    pseudo_counts = shipments.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "1L AS shipments"
    )
    training_df = checkpoint_reliably(union_all([outcome_counts, pseudo_counts]))
    hasher = FeatureHasher(
        inputCols=[*FEATURES], outputCol="features", numFeatures=_HASH_BUCKETS
    )
    regression = LogisticRegression(
        weightCol="shipments",
        regParam=_PRIOR_PRECISION / training_df.agg(F.sum("shipments")).first()[0],
        standardization=False,
        tol=1e-4,
    )
    return PipelineModel([hasher, regression.fit(hasher.transform(training_df))])


def late_delivery_scores(
    spark: SparkSession, data_dir: str, score_from: date = DEFAULT_SCORE_FROM
) -> DataFrame:
    """Train on shipments before ``score_from`` and return scores and outcomes for the rest."""
    shipments = open_tables(spark, data_dir).read("silver_shipments")
    is_training = F.col("ship_date") < score_from
    model = train(shipments.filter(is_training))
    return model.transform(with_features(shipments.filter(~is_training))).select(
        "shipment_id",
        F.expr("NOT is_on_time").alias("was_late"),
        vector_to_array(F.col("probability"))[1].alias("late_probability"),
    )
