"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder in place deletes the old rows before the new ones exist. Instead, Spark
writes each load to its own subfolder, then publishes a numbered manifest listing the subfolders
that make up the table. A job that fails before publishing leaves the table unchanged, a job can
read the table it is overwriting, and nothing is ever deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.sources.files import Folder, list_data_files
from strata.sources.schemas import LOADED_AT

# How long replaced files must be retained for readers that may still be using them.
RETENTION = timedelta(hours=168)

# Used unless the session sets a codec. Even at level 1, zstd produces smaller files than Snappy.
_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

_VERSIONS = "_versions"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def with_loaded_at(df: DataFrame) -> DataFrame:
    """Set ``_loaded_at`` to the write timestamp, which is the same for all rows."""
    return df.withColumn(LOADED_AT, F.current_timestamp())


def partition_of(folder: str) -> str:
    """Return a folder's ``column=value`` partition label, or an empty string if unpartitioned."""
    return folder.partition("/")[2]


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one table version. ``marks`` records the writer's progress."""

    number: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    marks: dict[str, int | str] = field(default_factory=dict)


class Table:
    """A versioned table, optionally partitioned by one date, numeric or month column.

    ``on_publish`` is called each time this instance publishes a version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        on_publish: Callable[[], None] | None = None,
    ) -> None:
        self.spark = spark
        self._root = Folder(spark, path)
        self.path = self._root.path
        self._on_publish = on_publish
        self._last_seen = TableVersion()

    def exists(self) -> bool:
        """Return whether any version of the table has been published."""
        return self.version().number > 0

    def version(self) -> TableVersion:
        """Return the latest published version, or version 0 if the table does not exist.

        Once a version is cached, later calls probe for the next number instead of listing files.
        """
        known = self._last_seen
        if not known.number or not self._root.exists(
            f"{_VERSIONS}/{_version_file_name(known.number)}"
        ):
            name = self._root.last_name(f"{_VERSIONS}/*.json")
            known = self._read_version(name) if name else TableVersion()
        number = known.number
        while number and self._root.exists(
            f"{_VERSIONS}/{_version_file_name(number + 1)}"
        ):
            number += 1
        self._last_seen = (
            known
            if number == known.number
            else self._read_version(_version_file_name(number))
        )
        return self._last_seen

    def read(
        self,
        folders: Collection[str] | None = None,
        session: SparkSession | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table or the given folders. Later writes do not affect it."""
        version = self.version()
        if version.schema is None:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        return self._scan(
            version, version.folders if folders is None else folders, session
        )

    def as_sql(self) -> str:
        """Return a SQL query for the current snapshot that any Spark session can run."""
        version = self.version()
        return self._query(StructType.fromJson(version.schema), version.folders)

    def folders_for(self, df: DataFrame) -> list[str]:
        """Return the folders of the partitions present in ``df``, or all folders if unpartitioned.

        Partitions are days, months or a fixed number of buckets, so few labels are collected.
        """
        version = self.version()
        if version.partition_by is None or not version.folders:
            return version.folders
        labels = {
            label for (label,) in df.select(self.partition_label()).distinct().collect()
        }
        return [name for name in version.folders if partition_of(name) in labels]

    def partition_label(self) -> Column:
        """Return an expression for each row's partition label, matching ``partition_of``."""
        column = self.version().partition_by
        label = f"'{column}=' || coalesce(string({column}), '{_NULL_PARTITION}')"
        return F.expr(label) if column else F.lit("")

    def files(self) -> DataFrame:
        """Return the ``folder`` and ``length`` in bytes of each data file in the table."""
        files = list_data_files(
            self.spark, (self._root / name for name in self.version().folders)
        )
        folder_pattern = (
            "load=[^/]+/[^/]+" if self.version().partition_by else "load=[^/]+"
        )
        return files.select(
            F.regexp_extract("path", f".*/({folder_pattern})/", 1).alias("folder"),
            "length",
        )

    def create(self, schema: StructType, partition_by: str | None = None) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(
                TableVersion(schema=schema.jsonValue(), partition_by=partition_by)
            )

    def overwrite(
        self, df: DataFrame, partition_by: str | None = None, **marks: int | str
    ) -> None:
        """Replace the table's rows, schema and partitioning."""
        number = self.version().number
        folders = self._write(df, partition_by, _new_load_dir_name())
        self._publish(
            TableVersion(number, df.schema.jsonValue(), partition_by, folders, marks)
        )

    def swap(self, folders: Collection[str], df: DataFrame, **marks: int | str) -> None:
        """Replace the given folders with ``df``, leaving the other folders unchanged."""
        version = self._version_accepting(df)
        if not set(folders) <= set(version.folders):
            raise RuntimeError(
                f"Another job has rewritten {self.path} since it was read"
            )
        unchanged = sorted(set(version.folders) - set(folders))
        written = self._write(df, version.partition_by, _new_load_dir_name())
        self._publish(
            replace(version, folders=unchanged + written, marks=version.marks | marks)
        )

    def append(self, df: DataFrame, **marks: int | str) -> None:
        """Append rows without rewriting existing data. An empty ``df`` adds no files."""
        version = self._version_accepting(df)
        written = self._write(df, version.partition_by, _new_load_dir_name())
        if self._scan(version, written).isEmpty():
            written = []
        folders = version.folders + written
        self._publish(replace(version, folders=folders, marks=version.marks | marks))

    def attach(self, folder: str, **marks: int | str) -> None:
        """Register a subfolder of fully written Parquet files with an unpartitioned table."""
        version = self.version()
        folders = sorted({*version.folders, folder})
        self._publish(replace(version, folders=folders, marks=version.marks | marks))

    def expired_paths(self, retention: timedelta = RETENTION) -> list[str]:
        """List the folders and manifests that have not been current within ``retention``.

        Nothing is deleted; cleanup is left to the deployment.
        """
        cutoff = time.time() - retention.total_seconds()
        manifests = self._root.names(f"{_VERSIONS}/*.json")
        # The last version published before the cutoff was still current at the cutoff.
        outdated = self._root.names(f"{_VERSIONS}/*.json", modified_before=cutoff)[:-1]
        retained = [self._read_version(name) for name in set(manifests) - set(outdated)]
        referenced = {name for version in retained for name in version.folders}
        expired = []
        for load in sorted(
            set(self._root.names("load=*", modified_before=cutoff)) - referenced
        ):
            partitions = {f"{load}/{name}" for name in self._root.names(f"{load}/*=*")}
            expired += (
                sorted(partitions - referenced) if partitions & referenced else [load]
            )
        return [
            self._root / name
            for name in expired + [f"{_VERSIONS}/{n}" for n in outdated]
        ]

    def _read_version(self, name: str) -> TableVersion:
        return TableVersion(**json.loads(self._root.read_text(f"{_VERSIONS}/{name}")))

    def _scan(
        self,
        version: TableVersion,
        folders: Collection[str],
        session: SparkSession | None = None,
    ) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        session = session or self.spark
        if not folders:
            return session.sql(self._query(schema, folders))
        reader = session.read.schema(schema)
        paths = [self._root / name for name in folders]
        if version.partition_by is None:
            return reader.option("recursiveFileLookup", True).parquet(*paths)
        return (
            reader.option("basePath", self.path).parquet(*paths).select(*schema.names)
        )

    def _query(self, schema: StructType, folders: Collection[str]) -> str:
        def cast_expr(name: str, data_type: str) -> str:
            return (
                f"CAST({f'`{name}`' if folders else 'NULL'} AS {data_type}) AS `{name}`"
            )

        columns = ", ".join(
            cast_expr(col.name, col.dataType.simpleString()) for col in schema
        )
        if not folders:
            return f"SELECT {columns} LIMIT 0"
        path_glob = self._root / f"{{{','.join(folders)}}}"
        return f"SELECT {columns} FROM parquet.`{path_glob}` WITH (basePath = '{self.path}')"

    def _version_accepting(self, df: DataFrame) -> TableVersion:
        version = self.version()
        if version.schema is None:
            return TableVersion(schema=df.schema.jsonValue())
        table_columns = {
            column.simpleString() for column in StructType.fromJson(version.schema)
        }
        if table_columns != {column.simpleString() for column in df.schema}:
            raise ValueError(
                f"{df.schema.simpleString()} is not the schema of {self.path}"
            )
        return version

    def _write(self, df: DataFrame, partition_by: str | None, load: str) -> list[str]:
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", None)
        writer = df.write.options(**({"compression": codec} if codec else _COMPRESSION))
        if partition_by is None:
            writer.parquet(self._root / load)
            return [load]
        writer.partitionBy(partition_by).parquet(self._root / load)
        return [
            f"{load}/{name}" for name in self._root.names(f"{load}/{partition_by}=*")
        ]

    def _publish(self, version: TableVersion) -> None:
        next_version = replace(version, number=version.number + 1)
        temp_file = f"{_VERSIONS}/{uuid.uuid4().hex}.draft"
        self._root.write_text(temp_file, json.dumps(asdict(next_version)))
        self._root.rename(
            temp_file, f"{_VERSIONS}/{_version_file_name(next_version.number)}"
        )
        if self._on_publish:
            self._on_publish()


def _version_file_name(version_number: int) -> str:
    return f"{version_number:012d}.json"


def _new_load_dir_name() -> str:
    return (
        f"load={time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"
    )
