"""Full loads: build each table from its upstream tables, apply its file layout and publish it."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from contextlib import nullcontext
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strata.operators.layout import (
    MEBIBYTE,
    ROWS_PER_FILE,
    Layout,
    compute_file_count,
    get_input_bytes,
)
from strata.plans.catalog import (
    DEFAULT_AS_OF,
    HOURLY_TABLE,
    TableProvider,
    build_table,
    get_dependencies,
    open_tables,
)
from strata.session import map_concurrently
from strata.sources.lakehouse import Lakehouse
from strata.sources.schemas import SOURCES
from strata.sources.table import with_loaded_at

logger = logging.getLogger(__name__)

# The two columns that reports filter on most often in each fact and mart.
CLUSTER_COLUMNS = {
    "gold_fact_orders": ("order_date", "customer_id"),
    "gold_fact_inventory": ("sku", "warehouse_id"),
    "gold_fact_shipments": ("ship_date", "carrier_id"),
    "gold_fact_labor": ("shift_date", "warehouse_id"),
    "gold_fact_dock": ("activity_date", "warehouse_id"),
    "gold_kpi_supplier": ("period_year", "period_month"),
    "gold_kpi_returns": ("return_date", "reason_code"),
    "gold_kpi_iot_summary": ("event_date", "warehouse_id"),
    HOURLY_TABLE: ("window_start", "warehouse_id"),
}

# Incremental loads overwrite whole partitions, so these columns set the granularity of updates.
PARTITION_COLUMNS = {
    "silver_orders": "order_month",
    "gold_fact_orders": "order_month",
    "gold_kpi_iot_summary": "event_date",
}

# Each of these is a projection of a single silver table, with no join or aggregation.
ROW_LEVEL_TABLES = (
    "gold_fact_inventory",
    "gold_fact_shipments",
    "gold_fact_labor",
    "gold_fact_dock",
)

INPUT_BYTES_PER_FILE = 64 * MEBIBYTE


def get_table_layout(name: str, rows_per_file: int = ROWS_PER_FILE) -> Layout:
    """Return a table's partitioning and clustering layout, shared by full and incremental loads."""
    return Layout(
        PARTITION_COLUMNS.get(name), CLUSTER_COLUMNS.get(name, ()), rows_per_file
    )


def get_delivery_markers(delivery: str | None) -> dict[str, int]:
    """Return the commit markers that record a delivery as applied to a table."""
    return {f"delivery {delivery}": 1} if delivery else {}


class Load:
    """A full load that overwrites tables in ``lake``, atomically per table.

    Dependencies are read from ``lake`` if this load wrote them, and from ``inputs`` otherwise.
    With a ``run_id``, tables completed by an earlier attempt of the same run are skipped.
    Clustered tables get one file per ``rows_per_file`` rows. ``delivery`` identifies the raw files
    behind ``inputs``, so that an incremental load will not reapply them.
    """

    def __init__(
        self,
        lake: Lakehouse,
        inputs: TableProvider,
        as_of: datetime = DEFAULT_AS_OF,
        run_id: str | None = None,
        rows_per_file: int = ROWS_PER_FILE,
        delivery: str | None = None,
    ) -> None:
        self.lake = lake
        self._inputs = inputs
        self._as_of = as_of
        self._run_id = run_id
        self._marks = ({"run": run_id} if run_id else {}) | get_delivery_markers(
            delivery
        )
        self._rows_per_file = rows_per_file
        self._loaded: set[str] = set()

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
    ) -> Load:
        """Create a load from ``data_dir``: in place for a lakehouse, else into a temporary one."""
        inputs = open_tables(spark, data_dir, as_of)
        lake = inputs if isinstance(inputs, Lakehouse) else Lakehouse.scratch(spark)
        return cls(lake, inputs, as_of)

    def read(self, name: str, *columns: str) -> DataFrame:
        """Read the given columns of a table, preferring the version written by this load."""
        return (self.lake if name in self._loaded else self._inputs).read(
            name, *columns
        )

    def replace(self, names: Iterable[str], clustered: bool = False) -> None:
        """Rebuild and overwrite the tables concurrently. They must not depend on one another."""
        names = list(names)
        map_concurrently(
            self.lake.spark, lambda name: self._replace_one(name, clustered), names
        )
        self._loaded.update(names)

    def ensure(self, names: Iterable[str]) -> None:
        """Load any of the given tables that do not exist in the lakehouse yet."""
        self.replace(name for name in names if not self.lake.table(name).exists())

    def _is_stored(self, name: str) -> bool:
        return name in self._loaded or isinstance(self._inputs, Lakehouse)

    def _replace_one(self, name: str, clustered: bool) -> None:
        table = self.lake.table(name)
        if self._run_id and table.version().marks.get("run") == self._run_id:
            logger.info("%s is already loaded", name)
            return
        self.lake.spark.sparkContext.setJobDescription(f"Load {name}")
        df = (
            self._inputs.read(name)
            if name in SOURCES
            else build_table(name, self, self._as_of)
        )
        layout = get_table_layout(name, self._rows_per_file)
        layout = layout if clustered else Layout(layout.partition_by)
        if layout.partition_by or layout.cluster_by:
            is_stored = name in ROW_LEVEL_TABLES and self._is_stored(
                get_dependencies(name)[0]
            )
            layout_context = layout.arranged(df, is_stored)
        else:
            # Coalesce only merges excess partitions in the final stage, so it adds no shuffle.
            num_files = compute_file_count(get_input_bytes(df), INPUT_BYTES_PER_FILE)
            layout_context = nullcontext(df.coalesce(num_files))
        with layout_context as output_df:
            table.overwrite(
                with_loaded_at(output_df), layout.partition_by, **self._marks
            )
        logger.info("Loaded %s", name)
