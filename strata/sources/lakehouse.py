"""Lakehouse storage for one site, with a directory per layer and a subdirectory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.session import configure, map_concurrently, new_scratch_path
from strata.sources.files import Folder
from strata.sources.schemas import LOADED_AT, STATE
from strata.sources.table import Table

# Maps each table name prefix to its layer.
LAYERS = {"raw": "bronze", "silver": "silver", "gold": "gold"}

# This directory exists once the lakehouse's tables have been registered in a catalog.
_CATALOG = "_catalog"


def get_layer(table_name: str) -> str:
    """Return a table's layer based on its name prefix."""
    prefix = table_name.partition("_")[0]
    if prefix not in LAYERS:
        raise ValueError(f"{table_name!r} does not start with raw_, silver_ or gold_")
    return LAYERS[prefix]


class Lakehouse:
    """Bronze, silver and gold tables and streaming checkpoints under a single root directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = configure(spark)
        self._root = Folder(spark, path)
        self.path = self._root.path
        self._tables: dict[str, Table] = {}

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Lakehouse:
        """Open an existing lakehouse, raising ``FileNotFoundError`` if there is none."""
        lakehouse = cls(spark, path)
        if not lakehouse.exists():
            raise FileNotFoundError(f"{path} holds no lakehouse; load bronze first")
        return lakehouse

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Return an empty lakehouse in shared scratch storage, for runs with no output path."""
        return cls(spark, new_scratch_path(spark))

    def exists(self) -> bool:
        """Return whether any layer directory exists under the root."""
        return any(self._root.exists(layer) for layer in LAYERS.values())

    def create_layers(self) -> None:
        """Create the bronze, silver and gold directories if they do not exist."""
        for layer in LAYERS.values():
            self._root.make(layer)

    def table(self, name: str) -> Table:
        """Return a handle to a table, which need not exist yet."""
        if name not in self._tables:
            path = self._root / f"{get_layer(name)}/{name}"
            self._tables[name] = Table(
                self.spark, path, lambda: self._refresh_view(name)
            )
        return self._tables[name]

    def table_names(self) -> list[str]:
        """List the names of published tables, ordered by layer."""
        table_dirs = [
            name for layer in LAYERS.values() for name in self._root.names(f"{layer}/*")
        ]
        return [name for name in table_dirs if self.table(name).exists()]

    def read(self, name: str, *columns: str) -> DataFrame:
        """Read the given columns of a table, defaulting to all but the internal columns."""
        df = self.table(name).read()
        return df.select(*columns) if columns else df.drop(LOADED_AT, STATE)

    def checkpoint_path(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, stored alongside the tables that depend on it."""
        return self._root / f"checkpoints/{stream_name}"

    def register_views(self) -> None:
        """Expose current and future tables as ``<layer>.<table>`` views in the session catalog.

        After registration, any job sharing the catalog refreshes a table's view when it publishes
        the table. View names resolve to the most recently registered lakehouse.
        """
        self._root.make(_CATALOG)
        for layer in LAYERS.values():
            location = self._root / f"{_CATALOG}/{layer}"
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer} LOCATION '{location}'")
            self.spark.sql(f"COMMENT ON SCHEMA {layer} IS '{self._schema_comment()}'")
        map_concurrently(self.spark, self._refresh_view, self.table_names())

    def _schema_comment(self) -> str:
        return f"Views of the lakehouse {self._root.uri()}"

    def _refresh_view(self, name: str) -> None:
        catalog = self.spark.catalog
        layer = get_layer(name)
        is_registered = self._root.exists(_CATALOG) and catalog.databaseExists(layer)
        if (
            is_registered
            and catalog.getDatabase(layer).description == self._schema_comment()
        ):
            # CREATE OR REPLACE drops the view first, so a concurrent reader might not find it.
            command = "ALTER" if catalog.tableExists(f"{layer}.{name}") else "CREATE"
            self.spark.sql(
                f"{command} VIEW {layer}.{name} AS {self.table(name).as_sql()}"
            )
