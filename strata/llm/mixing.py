"""Sample a corpus to meet target token shares by source, language and topic simultaneously.

Spark sums the tokens in each cell (a combination of the three). Iterative proportional fitting (see
``raking``) then scales the cells' sampling probabilities to each target in turn until all are met,
and each document is sampled with its cell's probability. The texts are not shuffled unless there
are too many cells to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.frames import materialize, make_temp_column_name
from strata.llm.raking import cell_key, rake
from strata.operators.joins import broadcast_if_small, lookup

_RANDOM_BITS = 53


@dataclass(frozen=True)
class MarginalTarget:
    """Target token shares for the values of one column. Shares need not sum to 1.

    ``rest`` is the combined share of all other values, including null.
    """

    shares: Mapping[str, float]
    rest: float = 0.0

    def label(self, value: Column) -> Column:
        """Return the value if it is listed in ``shares``, otherwise null."""
        return F.when(value.isin(*self.shares), value)

    def share(self, label: Column, tokens: Column) -> Column:
        """Return the target share for a label."""
        names = F.lit(list(self.shares)).cast("array<string>")
        shares = F.lit([float(share) for share in self.shares.values()]).cast(
            "array<double>"
        )
        return F.coalesce(
            F.map_from_arrays(names, shares)[label], F.lit(float(self.rest))
        )


@dataclass(frozen=True)
class TemperatureTarget:
    """Weight each value of a column, including null, by its token count raised to ``exponent``.

    An exponent of 1 preserves the distribution, and exponents closer to 0 make it more uniform.
    """

    exponent: float

    def label(self, value: Column) -> Column:
        """Return the value unchanged, since no values are pooled."""
        return value

    def share(self, label: Column, tokens: Column) -> Column:
        """Return the target share for a label with the given token count."""
        return F.when(tokens > 0, F.pow(tokens, float(self.exponent))).otherwise(0.0)


def mix_to_targets(
    docs: DataFrame,
    targets: Mapping[str, MarginalTarget | TemperatureTarget],
    keep_share: float,
    tokens_col: str = "n_tokens",
    identity: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add each document's sampling ``probability`` and a ``sampled`` flag.

    In expectation, the sample holds ``keep_share`` of all tokens, distributed over each column in
    ``targets`` according to its target. Sampling is without replacement, so a value with too few
    tokens is kept in full and the others cover the shortfall. If targets conflict, the first is met
    and the others are approximated, with a warning. The first column may have any cardinality; more
    than ``raking.MAX_GRID_CELLS`` combinations of the other columns raises an error.

    Sampling is deterministic, based on a hash of the ``identity`` columns and ``seed``. Rows with
    equal ``identity`` values, including nulls, get the same random draw. A null or negative token
    count is treated as 0, and the document is sampled like the others in its cell. ``docs`` is
    scanned twice.
    """
    if not targets or not 0 <= keep_share <= 1:
        raise ValueError(
            "A mix needs a target, and keep_share must lie between 0 and 1"
        )

    labels = F.array(
        *(target.label(F.col(name).cast("string")) for name, target in targets.items())
    )
    token_count = F.greatest(F.col(tokens_col).cast("long"), F.lit(0))
    doc_tokens = docs.select(labels.alias("labels"), token_count.alias("tokens"))
    cells = materialize(
        doc_tokens.groupBy("labels").agg(F.sum("tokens").alias("tokens"))
    )

    join_key = make_temp_column_name()
    probability_col = make_temp_column_name()
    raked_df = rake(cells, [target.share for target in targets.values()], keep_share)
    cell_probabilities = broadcast_if_small(
        materialize(raked_df.toDF(join_key, probability_col))
    )
    probability = F.coalesce(F.col(probability_col), F.lit(0.0))
    draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 64 - _RANDOM_BITS)
        / 2**_RANDOM_BITS
    )
    return (
        lookup(
            docs.withColumn(join_key, cell_key(labels)), cell_probabilities, join_key
        )
        .withColumns({"probability": probability, "sampled": draw < probability})
        .drop(join_key, probability_col)
    )
