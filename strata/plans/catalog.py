"""Table catalog: maps table names to plans and gives stored and derived tables one read API."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from datetime import datetime, timezone
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import gold, silver, telemetry
from strata.plans.bronze import get_prunable_columns, drop_null_keys
from strata.sources.lakehouse import Lakehouse
from strata.sources.raw import open_raw
from strata.sources.schemas import SOURCES, STATE

# Ages and trailing windows use an explicit reference time so that jobs are reproducible. The
# default is the time of the morning load that closed business year 2025.
DEFAULT_AS_OF = datetime(2026, 1, 1, 6, tzinfo=timezone.utc)

# A plan's parameters are named after its input tables, plus ``as_of`` if needed.
Plan = Callable[..., DataFrame]

# Loads start in this order, so the longest-running tables in each layer come first.
SILVER_TABLES: dict[str, Plan] = {
    "silver_order_lines": silver.order_lines,
    "silver_inventory_transactions": silver.inventory_transactions,
    "silver_shipments": silver.shipments,
    "silver_orders": silver.orders,
    "silver_labor_shifts": silver.labor_shifts,
    "silver_dock_activity": silver.dock_activity,
    "silver_inventory": silver.inventory,
    "silver_purchase_orders": silver.purchase_orders,
    "silver_supplier_performance": silver.supplier_performance,
    "silver_returns": silver.returns,
    "silver_customers": silver.customers,
    "silver_locations": silver.locations,
    "silver_products": silver.products,
    "silver_employees": silver.employees,
    "silver_date_dim": silver.calendar,
}

GOLD_TABLES: dict[str, Plan] = {
    "gold_fact_orders": gold.fact_orders,
    "gold_kpi_iot_summary": telemetry.daily_summary,
    "gold_fact_shipments": gold.fact_shipments,
    "gold_fact_labor": gold.fact_labor,
    "gold_fact_dock": gold.fact_dock,
    "gold_fact_inventory": gold.fact_inventory,
    "gold_kpi_supplier": gold.kpi_supplier,
    "gold_kpi_returns": gold.kpi_returns,
    "gold_dim_customer": gold.dim_customer,
    "gold_dim_product": gold.dim_product,
    "gold_dim_date": gold.dim_date,
    "gold_dim_warehouse": gold.dim_warehouse,
}

# Written by the hourly stream. Its batch plan is used for reports over raw data.
HOURLY_TABLE = "gold_kpi_iot_stream"

PLANS = {**SILVER_TABLES, **GOLD_TABLES, HOURLY_TABLE: telemetry.completed_hours}


class TableProvider(Protocol):
    """Interface for reading bronze, silver and gold tables by name."""

    spark: SparkSession

    def read(self, name: str, *columns: str) -> DataFrame:
        """Read the given columns of a table, defaulting to all published columns."""


def get_dependencies(name: str) -> list[str]:
    """Return the parameter names of a table's plan: its input tables and possibly ``as_of``."""
    return list(inspect.signature(PLANS[name]).parameters)


def build_table(
    name: str, provider: TableProvider, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build a silver or gold table from its upstream tables."""
    return PLANS[name](
        *(
            as_of if dep == "as_of" else provider.read(dep)
            for dep in get_dependencies(name)
        )
    )


class DerivedTables:
    """Provides tables as lazy plans over raw records, without materializing intermediate layers."""

    def __init__(
        self,
        spark: SparkSession,
        read_records: Callable[[str], DataFrame],
        as_of: datetime = DEFAULT_AS_OF,
    ) -> None:
        self.spark = spark
        self._records = read_records
        self._as_of = as_of
        self._planned: dict[str, DataFrame] = {}

    def read(self, name: str, *columns: str) -> DataFrame:
        """Read the given columns of a table, defaulting to all published columns."""
        if name in SILVER_TABLES and (
            pruned_tables := self._narrowed(get_dependencies(name)[0], columns)
        ):
            return pruned_tables.read(name).select(*columns)
        if name not in self._planned:
            is_bronze = name in SOURCES
            df = (
                drop_null_keys(self._records(name))
                if is_bronze
                else build_table(name, self, self._as_of)
            )
            self._planned[name] = df.drop(STATE)
        return self._planned[name].select(*columns) if columns else self._planned[name]

    def _narrowed(self, source: str, columns: tuple[str, ...]) -> DerivedTables | None:
        """Return a provider that nulls out the source columns that cannot affect ``columns``.

        Spark cannot prune them itself, because deduplication selects the latest record as a whole.
        Returns None if ``columns`` is empty or includes a column that is not in the source schema.
        """
        if not columns or not set(columns) <= set(SOURCES[source].columns):
            return None
        source_df = self._records(source)
        prunable_columns = get_prunable_columns(
            source_df, [*columns, *silver.REQUIRED_COLUMNS.get(source, ())]
        )
        null_columns = {
            name: F.lit(None).cast(source_df.schema[name].dataType)
            for name in prunable_columns
        }
        pruned_df = source_df.withColumns(null_columns)
        return DerivedTables(
            self.spark,
            lambda name: pruned_df if name == source else self._records(name),
            self._as_of,
        )


def open_tables(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> TableProvider:
    """Open the lakehouse at ``data_dir`` if there is one, else derive tables from its raw data."""
    lake = Lakehouse(spark, data_dir)
    return (
        lake
        if lake.exists()
        else DerivedTables(spark, open_raw(spark, data_dir).records, as_of)
    )
