"""Helpers to read corpus tables, materialize intermediate results and add columns to any schema."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.layout import MEBIBYTE, get_input_bytes
from strata.session import configure, new_scratch_path

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTES_PER_TASK = 64 * MEBIBYTE


def prepare_session(spark: SparkSession) -> None:
    """Apply the library's settings and, if unset, a small Arrow batch size to suit long texts."""
    configure(spark)
    if not spark.conf.get(_ARROW_BATCH_BYTES, None):
        spark.conf.set(_ARROW_BATCH_BYTES, 4 * MEBIBYTE)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Prepare the session and read ``<name>.parquet`` from a corpus directory."""
    prepare_session(spark)
    df = spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")
    if len(df.inputFiles()) > 1:
        return df
    # A single file often has a single row group, which would leave all the work to one task.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, get_input_bytes(df) // _BYTES_PER_TASK
    )
    return df.repartition(num_partitions)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back, so it survives executor loss."""
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def make_temp_column_name() -> str:
    """Return a unique name for a temporary column."""
    return f"_{uuid.uuid4().hex}"


def text_or_empty(column: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def with_computed_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column via a generator, which the optimizer cannot inline downstream."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields, replacing columns of the same name."""
    temp_name = make_temp_column_name()
    computed_df = with_computed_column(df, temp_name, struct_col)
    fields = computed_df.schema[temp_name].dataType.names
    return computed_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)
