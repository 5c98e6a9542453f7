"""Tests for session configuration, scratch storage and concurrent jobs."""

from types import SimpleNamespace

import pytest

from strata.session import (
    checkpoint_reliably,
    configure,
    map_concurrently,
    new_scratch_path,
    get_checkpoint_dir,
)


def test_configure_preserves_shuffle_partitions_but_overrides_time_zone(
    spark, settings
):
    skew_factor_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    user_conf = {
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.sql.shuffle.partitions": "200",
    }
    settings(user_conf)
    spark.conf.unset(skew_factor_key)
    configure(spark)
    assert [spark.conf.get(key) for key in (*user_conf, skew_factor_key)] == [
        "UTC",
        "200",
        "2",
    ]


def test_scratch_data_uses_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark).startswith(f"{checkpoint_dir}/")
    assert new_scratch_path(spark) != new_scratch_path(spark)
    assert checkpoint_reliably(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_map_concurrently_preserves_input_order(spark):
    sizes = list(range(12, 0, -1))
    assert (
        map_concurrently(spark, lambda size: spark.range(size).count(), sizes) == sizes
    )


def test_map_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda x: 1 / x, [2, 1, 0, -1])
