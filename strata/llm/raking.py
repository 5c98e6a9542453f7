"""Iterative proportional fitting (raking) of sampling probabilities over any number of cells.

A cell is a combination of one value per axis, such as a source, a language and a topic. Its weight
is the product of one factor per value, and its probability is that weight capped at 1. Each
iteration rescales the axes in turn so that each value's expected token count matches its target.

The first axis may have high cardinality (e.g. web hosts), so it is scaled in Spark. The other axes
form a small grid, and only the grid's sums and factors are sent between executors and the driver.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.frames import materialize
from strata.operators.joins import lookup

logger = logging.getLogger(__name__)

# Maps an axis value's label and token count to its unnormalized target share.
ShareFunction = Callable[[Column, Column], Column]

MAX_GRID_CELLS = 1_000_000

_TOLERANCE = 1e-6
_MAX_ITERATIONS = 100
# Stop early if the error improves by less than 5% over this many iterations.
_EARLY_STOPPING_PATIENCE = 4
_GRID_PASSES = 50
# Limit the update per iteration, since the grid sums only predict the effect of moderate changes.
_MAX_STEP = 4.0


def cell_key(labels: Column) -> Column:
    """Hash an array of labels, including nulls, into the cell key used by ``rake``."""
    return F.xxhash64(_values(labels))


def rake(
    cells: DataFrame, shares: Sequence[ShareFunction], keep_share: float
) -> DataFrame:
    """Fit a ``probability`` per ``cell`` from materialized rows of ``labels`` and ``tokens``.

    Cells with a zero target share on any axis are dropped, and a first-axis value with no tokens
    gets probability 0. First-axis targets are always met. If the remaining targets are infeasible,
    they are approximated and a warning is logged.
    """
    cell_shares = (
        share(F.col("labels")[axis], F.lit(1)) for axis, share in enumerate(shares)
    )
    cells = cells.withColumn("is_wanted", F.array_min(F.array(*cell_shares)) > 0)
    targets = _allocate_targets(
        _compute_marginals(cells, shares), len(shares), keep_share
    )
    grid_targets = _collect_grid_targets(targets, len(shares))
    eligible_cells = cells.filter("is_wanted").select(
        cell_key(F.col("labels")).alias("cell"),
        F.xxhash64(F.col("labels")[0]).alias("value"),
        _values(F.slice("labels", 2, len(shares))).alias("grid_cell"),
        "tokens",
    )
    eligible_cells = materialize(
        lookup(eligible_cells, targets.filter("axis = 0").drop("axis"), "value")
    )

    weighted = _scale_to_targets(eligible_cells.withColumn("grid_factor", F.lit(1.0)))
    errors = []
    while len(grid := _aggregate_grid(weighted)):
        multipliers, error = _compute_grid_updates(grid, grid_targets)
        errors.append(error)
        if error <= _TOLERANCE:
            break
        has_plateaued = min(errors) > 0.95 * min(
            errors[:-_EARLY_STOPPING_PATIENCE], default=math.inf
        )
        if has_plateaued or len(errors) == _MAX_ITERATIONS:
            logger.warning(
                "The targets conflict: one is missed by %.2g of the sample", error
            )
            break
        factors = {
            "grid_cell": grid["grid_cell"],
            "grid_factor": multipliers * grid["grid_factor"],
        }
        factors = cells.sparkSession.createDataFrame(pa.table(factors))
        weighted = _scale_to_targets(
            eligible_cells.join(F.broadcast(factors), "grid_cell")
        )
    # Round away floating-point noise from Spark's nondeterministic summation order.
    return weighted.selectExpr(
        "cell", "round(least(coalesce(weight, 0), 1), 10) AS probability"
    )


def _values(labels: Column) -> Column:
    return F.transform(labels, lambda label: F.xxhash64(label))


def _compute_marginals(cells: DataFrame, shares: Sequence[ShareFunction]) -> DataFrame:
    """Compute ``share``, total ``tokens`` and ``available`` tokens per ``axis`` and ``value``."""
    shares_by_axis = F.array(
        *(share(F.col("label"), F.col("tokens")) for share in shares)
    )
    return materialize(
        cells.select(
            F.posexplode("labels").alias("axis", "label"), "tokens", "is_wanted"
        )
        .groupBy("axis", "label")
        .agg(
            F.sum("tokens").alias("tokens"),
            F.expr("sum(if(is_wanted, tokens, 0)) AS available"),
        )
        .withColumns(
            {"share": shares_by_axis[F.col("axis")], "value": F.xxhash64("label")}
        )
        .drop("label")
    )


def _allocate_targets(
    marginals: DataFrame, n_axes: int, keep_share: float
) -> DataFrame:
    """Split the token budget by each axis's shares, capping each ``goal`` at the available tokens.

    Uses water-filling: an axis's level is its tokens per unit of share. Redistributing the unused
    budget of capped values raises the level, which may cap further values.
    """
    levels = np.zeros(n_axes)
    while True:
        allocation = F.lit(levels.tolist())[F.col("axis")] * F.col("share")
        is_capped = F.col("available") <= allocation
        remaining = keep_share * F.col("tokens") - F.when(
            is_capped, F.col("available")
        ).otherwise(0)
        level = F.try_divide(
            F.sum(remaining), F.sum(F.when(~is_capped, F.col("share")))
        )
        new_levels = levels.copy()
        for axis, axis_level in (
            marginals.groupBy("axis").agg(level.alias("level")).dropna().collect()
        ):
            new_levels[axis] = max(axis_level, levels[axis])
        if np.allclose(new_levels, levels, rtol=_TOLERANCE / 100, atol=0):
            return marginals.select(
                "axis", "value", F.least("available", allocation).alias("goal")
            )
        levels = new_levels


def _collect_grid_targets(targets: DataFrame, n_axes: int) -> list[dict[int, float]]:
    """Collect a value-to-target mapping for each axis after the first."""
    rows = targets.filter("axis > 0").limit(MAX_GRID_CELLS + n_axes).collect()
    by_axis = [
        {row.value: row.goal for row in rows if row.axis == a} for a in range(1, n_axes)
    ]
    if math.prod(max(len(values), 1) for values in by_axis) > MAX_GRID_CELLS:
        raise ValueError(
            f"The targets after the first make over {MAX_GRID_CELLS} combinations;"
            " put the column with the most values first"
        )
    return by_axis


def _scale_to_targets(cells: DataFrame) -> DataFrame:
    """Add a ``weight`` column scaled so that each first-axis value meets its target exactly.

    A value's highest-weight cells saturate at probability 1 and the rest are scaled. Any incorrect
    cutoff underestimates the scale factor, so the maximum over all cutoffs is correct. Each window
    partition has at most one row per grid cell.
    """
    value_window = Window.partitionBy("value")
    running_window = value_window.orderBy("grid_factor").rowsBetween(
        Window.unboundedPreceding, 0
    )
    saturated_tokens = F.sum("tokens").over(value_window) - F.sum("tokens").over(
        running_window
    )
    scaled_tokens = F.sum(F.col("tokens") * F.col("grid_factor")).over(running_window)
    cutoffs = cells.withColumn(
        "factor", F.try_divide(F.col("goal") - saturated_tokens, scaled_tokens)
    )
    return cutoffs.withColumn(
        "weight", F.col("grid_factor") * F.max("factor").over(value_window)
    )


def _aggregate_grid(weighted: DataFrame) -> pa.Table:
    """Sum raw and weighted tokens per grid cell, split by saturation (weight >= 1 or < 1)."""

    def sum_by_saturation(expr: str) -> Column:
        sums = (f"sum(if(weight {op} 1, double({expr}), 0))" for op in (">=", "<"))
        return F.array(*map(F.expr, sums))

    sums = sum_by_saturation("tokens").alias("tokens"), sum_by_saturation(
        "tokens * weight"
    ).alias("mass")
    return weighted.groupBy("grid_cell", "grid_factor").agg(*sums).toArrow()


def _compute_grid_updates(
    grid: pa.Table, targets: list[dict[int, float]]
) -> tuple[np.ndarray, float]:
    """Return the grid factor multipliers and the current max error as a fraction of the sample."""
    values, tokens, mass = (
        grid[name].combine_chunks().flatten().to_numpy().reshape(len(grid), width).T
        for name, width in (("grid_cell", len(targets)), ("tokens", 2), ("mass", 2))
    )
    axes = []
    for axis_values, axis_targets in zip(values, targets):
        distinct, indices = np.unique(axis_values, return_inverse=True)
        axes.append(
            (
                indices,
                np.array([axis_targets[value] for value in distinct]),
                np.ones(len(distinct)),
            )
        )
    multipliers = np.ones(len(grid))

    def estimate_tokens(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, np.minimum(mass * multipliers, tokens).sum(axis=0))

    errors = [
        np.abs(estimate_tokens(indices) - target).max() / (target.sum() or 1)
        for indices, target, _ in axes
    ]
    for _ in range(_GRID_PASSES):
        for indices, target, cumulative_scale in axes:
            expected = estimate_tokens(indices)
            correction = np.divide(
                target, expected, out=np.ones(len(target)), where=expected > 0
            )
            clipped_scale = np.clip(
                cumulative_scale * correction, 1 / _MAX_STEP, _MAX_STEP
            )
            multipliers *= (clipped_scale / cumulative_scale)[indices]
            cumulative_scale[:] = clipped_scale
    return multipliers, max(errors, default=0.0)
