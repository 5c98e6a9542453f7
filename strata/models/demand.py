"""Forecast daily order volume per warehouse for staffing.

Daily volume at a single warehouse is too sparse to model, so the baseline level, day-of-week
factors and yearly seasonality are estimated across the whole network. The network forecast is
then allocated to warehouses by their historical share of orders.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.catalog import open_tables
from strata.session import checkpoint_reliably

DEFAULT_HISTORY_START = date(2024, 1, 1)
DEFAULT_FORECAST_START = date(2025, 11, 1)
DEFAULT_FORECAST_END = date(2025, 12, 31)

# Use whole weeks so that every weekday is equally represented in each window.
LEVEL_WINDOW = timedelta(weeks=13)
YEAR = timedelta(weeks=52)
_DAY = timedelta(days=1)


def _date_range(start: date, stop: date) -> list[date]:
    return [start + offset * _DAY for offset in range((stop - start).days)]


def forecast_network(
    history: Mapping[date, int], start: date, end: date
) -> list[float]:
    """Forecast network-wide daily orders from ``start`` to ``end``, inclusive.

    ``history`` must have an entry for every training day. Factors with no data default to 1.
    """

    def mean_orders(days: list[date]) -> float | None:
        observed = [history[day] for day in days if day in history]
        return fmean(observed) if observed else None

    def compute_factor(days: list[date], baseline_days: list[date]) -> float:
        value = mean_orders(days)
        baseline = mean_orders(baseline_days)
        return value / baseline if value is not None and baseline else 1.0

    recent_days = _date_range(start - LEVEL_WINDOW, start)
    prior_year_days = [day - YEAR for day in recent_days]
    level = mean_orders(recent_days) or 0.0
    weekday_factors = [
        compute_factor([d for d in history if d.weekday() == n], list(history))
        for n in range(7)
    ]

    def seasonal_factor(day: date) -> float:
        return compute_factor(
            _date_range(day - YEAR - 3 * _DAY, day - YEAR + 4 * _DAY), prior_year_days
        )

    return [
        level * weekday_factors[day.weekday()] * seasonal_factor(day)
        for day in _date_range(start, end + _DAY)
    ]


def warehouse_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    history_start: date = DEFAULT_HISTORY_START,
    start: date = DEFAULT_FORECAST_START,
    end: date = DEFAULT_FORECAST_END,
) -> DataFrame:
    """Return forecast and actual daily orders per warehouse, training on days before ``start``."""
    tables = open_tables(spark, data_dir)
    demand = checkpoint_reliably(
        tables.read("silver_orders", "warehouse_id", "order_date")
        .filter(F.col("order_date").between(history_start, end))
        .groupBy("warehouse_id", "order_date")
        .agg(F.count("*").alias("orders"))
    )
    past_demand = demand.filter(F.col("order_date") < start)

    # Only one total per calendar day is collected to the driver.
    history = dict.fromkeys(_date_range(history_start, start), 0)
    history.update(past_demand.groupBy("order_date").agg(F.sum("orders")).collect())
    forecast_sql = ", ".join(
        f"{orders!r}D" for orders in forecast_network(history, start, end)
    )

    last_year_orders = sum(
        orders for day, orders in history.items() if day >= start - YEAR
    )
    shares = (
        past_demand.filter(F.col("order_date") >= start - YEAR)
        .groupBy("warehouse_id")
        .agg((F.sum("orders") / last_year_orders).alias("share"))
    )
    return (
        tables.read("gold_dim_warehouse", "warehouse_id")
        .join(shares, "warehouse_id", "left")
        .selectExpr(
            "*", f"posexplode(array({forecast_sql})) AS (day_no, network_orders)"
        )
        .withColumn("order_date", F.date_add(F.lit(start), "day_no"))
        .join(demand, ["warehouse_id", "order_date"], "left")
        .selectExpr(
            "warehouse_id",
            "order_date AS forecast_date",
            "coalesce(orders, 0) AS actual_orders",
            "coalesce(share, 0) * network_orders AS forecast_orders",
        )
    )
