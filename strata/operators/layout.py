"""File layout for writes: file sizing, partitioning and Z-order clustering."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from strata.session import cached

MEBIBYTE = 2**20
ROWS_PER_FILE = 1_000_000

# Small tables may still use a few write tasks, each with at least this fraction of a full file.
_SMALL_TABLE_FILES = 8
_MIN_FILE_FRACTION = 1 / 128

_RANK_BITS = 10
_SAMPLE_ROWS = 20_000
_SAMPLE_ROWS_PER_FILE = 100
_MAX_SAMPLE_ROWS = 1_000_000


@dataclass(frozen=True)
class Layout:
    """Partitioning, clustering and file size settings for a table, independent of data volume.

    A clustered write produces one file per ``rows_per_file`` rows, and at least enough files to
    split each clustering column's range into four.
    """

    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    rows_per_file: int = ROWS_PER_FILE

    @contextmanager
    def arranged(
        self, df: DataFrame, is_materialized: bool = False
    ) -> Iterator[DataFrame]:
        """Yield ``df`` laid out for writing inside the ``with`` block, computing it only once.

        Clustering caches the input unless ``is_materialized`` is set, meaning it is read directly
        from Parquet files, where the clustering columns can be scanned on their own.
        """
        if not self.cluster_by:
            yield rebalance(df, self.partition_by)
            return
        with nullcontext() if is_materialized else cached(df):
            min_files = 4 ** len(self.cluster_by)
            yield cluster_by_z_order(
                df, self.cluster_by, min_files, self.rows_per_file, self.partition_by
            )


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of ``df``, using Spark's existing file listing."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def compute_file_count(total_bytes: int, per_file: int) -> int:
    """Return the number of output files, and therefore write tasks, for ``total_bytes``."""
    min_files = min(
        _SMALL_TABLE_FILES, int(total_bytes / (per_file * _MIN_FILE_FRACTION))
    )
    return min(max(1, min_files, math.ceil(total_bytes / per_file)), 2**31 - 1)


def rebalance(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Let adaptive execution size the files: one for a small partition, many for a large one."""
    return df.hint("rebalance", partition_by) if partition_by else df.hint("rebalance")


def repartition_by_label(
    df: DataFrame, label: Column, file_counts: Mapping[str, int]
) -> DataFrame:
    """Distribute each label's materialized rows evenly over ``file_counts[label]`` partitions."""

    def lookup_by_label(values: list[int]) -> Column:
        return F.map_from_arrays(F.lit(list(file_counts)), F.lit(values))[label]

    *offsets, num_partitions = accumulate(file_counts.values(), initial=0)
    salt = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()),
        lookup_by_label(list(file_counts.values())),
    )
    salted = df.withColumn("_part", (lookup_by_label(offsets) + salt).cast("int"))
    return salted.repartitionById(num_partitions, "_part").drop("_part")


def cluster_by_z_order(
    df: DataFrame,
    columns: Sequence[str],
    min_files: int,
    rows_per_file: float = math.inf,
    partition_by: str | None = None,
) -> DataFrame:
    """Z-order ``df`` by ``columns`` into partitions of similar size.

    Each column is mapped to its quantile rank, so that dates, strings and skewed values carry equal
    weight, and the rank bits are interleaved into a Z-value. A filter on any one column can then
    skip most files using their min/max statistics. With ``partition_by``, rows are ordered by table
    partition first, and the file count is at least twice the estimated number of table partitions.

    Full rows are read once, but the clustering columns are sampled first, so ``df`` should be
    materialized or cached. Its first column should identify rows: it serves as a tiebreaker so
    that rows sharing a frequent Z-value can be split across files.
    """
    partition_columns = [partition_by] if partition_by else []
    row_count, partition_count, cut_points = _estimate_statistics(
        df, columns, partition_columns
    )
    num_files = max(
        min_files,
        2 * partition_count * len(partition_columns),
        math.ceil(row_count / rows_per_file),
    )
    # Ranks only need enough precision to divide each file into a few dozen Z-order cells.
    bits = min(_RANK_BITS, math.ceil(math.log2(num_files) / len(columns)) + 3)

    # repartitionByRange would compute the bounds itself, but would read every column to do so.
    sort_key = F.struct(
        *partition_columns, "_position", F.xxhash64(df.columns[0]).alias("_spread")
    )
    sample_size = min(
        max(_SAMPLE_ROWS, num_files * _SAMPLE_ROWS_PER_FILE), _MAX_SAMPLE_ROWS
    )
    keys = df.select(*dict.fromkeys([df.columns[0], *partition_columns, *columns]))
    sample = _with_z_value(
        keys.sample(sample_size / max(row_count, sample_size), seed=0), cut_points, bits
    )
    bounds = _compute_range_bounds(
        sample.select(sort_key.alias("_place")), "_place", num_files
    )
    return (
        _with_z_value(df, cut_points, bits)
        .repartitionById(num_files, _find_range_partition(sort_key, bounds, num_files))
        .sortWithinPartitions(*partition_columns, "_position")
        .drop("_position")
    )


def _with_z_value(
    df: DataFrame, cut_points: Mapping[str, Column], bits: int
) -> DataFrame:
    """Add the Z-value as ``_position`` by interleaving the leading ``bits`` of each rank."""
    # Binary search over the cut points, unrolled to one projection per step for Spark's codegen.
    ranks = {f"_rank_{i}": name for i, name in enumerate(cut_points)}
    ranked = df.withColumns(dict.fromkeys(ranks, F.lit(0)))
    for stride in (2 ** (_RANK_BITS - step) for step in range(1, bits + 1)):
        rank_updates = {
            rank: _advance_rank(rank, stride, cut_points[name], name)
            for rank, name in ranks.items()
        }
        ranked = ranked.withColumns(rank_updates)
    # The last column gets the most significant bit, since any table partitioning follows the first.
    z_value = " | ".join(
        f"shiftleft(bigint(getbit({rank}, {bit})), {bit * len(ranks) + offset})"
        for bit in range(_RANK_BITS - bits, _RANK_BITS)
        for offset, rank in enumerate(ranks)
    )
    return ranked.selectExpr(
        *(f"`{name}`" for name in df.columns), f"{z_value} AS _position"
    )


def _compute_range_bounds(
    sample: DataFrame, column: str, num_partitions: int
) -> Column:
    """Split the sorted sample into equal ranges and return the upper bounds of all but the last."""
    upper_bound = f"get(sorted, (i * size(sorted) - 1) DIV {num_partitions})"
    bounds = f"slice(transform(sequence(1L, {num_partitions}), i -> {upper_bound}), 1, {num_partitions - 1})"
    values = sample.selectExpr(f"sort_array(collect_list({column})) AS sorted")
    (bounds_json,) = values.selectExpr(f"to_json({bounds})").first()
    return F.from_json(F.lit(bounds_json), ArrayType(sample.schema[column].dataType))


def _find_range_partition(value: Column, bounds: Column, num_partitions: int) -> Column:
    """Count the ``bounds`` below ``value`` using a binary search of constant code size."""

    def search_step(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds, index + stride - 1) < value, index + stride
        ).otherwise(index)

    strides = [
        2**bit for bit in reversed(range(max(1, num_partitions - 1).bit_length()))
    ]
    return F.aggregate(F.lit(strides), F.lit(0), search_step)


def _advance_rank(rank: str, stride: int, cut_points: Column, column: str) -> Column:
    is_below = F.get(cut_points, F.col(rank) + stride - 1) < F.col(column)
    return F.when(is_below, F.col(rank) + stride).otherwise(F.col(rank))


def _estimate_statistics(
    df: DataFrame, columns: Sequence[str], partition_columns: Sequence[str]
) -> tuple[float, int, dict[str, Column]]:
    """Estimate the row count, table partition count and per-column quantiles in a single pass.

    Each row gets a uniform random value, and the rows with the smallest values form the sample.
    The largest value in the sample estimates the sampling fraction.
    """
    sample = (
        df.select(
            *columns,
            F.hash(F.lit(0), *partition_columns).alias("_part"),
            F.rand(0).alias("_draw"),
        )
        .orderBy("_draw")
        .limit(_SAMPLE_ROWS)
        .selectExpr(
            f"if(count(*) < {_SAMPLE_ROWS}, count(*), count(*) / max(_draw)) AS _rows",
            "size(collect_set(_part)) AS _partitions",
            *(f"sort_array(collect_list(`{name}`)) AS `{name}`" for name in columns),
        )
    )
    num_buckets = 2**_RANK_BITS
    quantiles = (
        f"transform(sequence(1, {num_buckets - 1}), i -> get(`{name}`, i * size(`{name}`) DIV {num_buckets}))"
        for name in columns
    )
    json_exprs = (f"to_json({values})" for values in quantiles)
    row_count, partition_count, *quantiles_json = sample.selectExpr(
        "_rows", "_partitions", *json_exprs
    ).first()
    cut_points = {
        name: F.from_json(F.lit(values), ArrayType(df.schema[name].dataType))
        for name, values in zip(columns, quantiles_json)
    }
    return row_count, partition_count, cut_points
