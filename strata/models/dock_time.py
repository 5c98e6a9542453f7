"""Estimate standard dock times for booking truck slots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.catalog import open_tables


def dock_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of dock duration on pallet count per warehouse and direction.

    The coefficients are null if the pallet count is constant. ``r_squared`` is null if either the
    pallet count or the duration is constant.
    """
    visits = (
        open_tables(spark, data_dir)
        .read(
            "gold_fact_dock",
            "warehouse_id",
            "is_inbound",
            "duration_minutes",
            "num_pallets",
        )
        .filter("duration_minutes > 0")
        .dropna()
    )
    # Compare min and max, since floating-point error can give a constant column nonzero variance.
    pallets_vary = F.expr("min(num_pallets) < max(num_pallets)")
    minutes_vary = F.expr("min(duration_minutes) < max(duration_minutes)")
    regression_columns = ("duration_minutes", "num_pallets")
    return visits.groupBy("warehouse_id", "is_inbound").agg(
        F.count("*").alias("visits"),
        F.when(pallets_vary, F.regr_intercept(*regression_columns)).alias(
            "base_minutes"
        ),
        F.when(pallets_vary, F.regr_slope(*regression_columns)).alias(
            "minutes_per_pallet"
        ),
        F.when(pallets_vary & minutes_vary, F.regr_r2(*regression_columns)).alias(
            "r_squared"
        ),
    )
