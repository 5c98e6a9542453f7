"""Exact frequent item pair mining that avoids enumerating every pair in very large baskets.

Three optimizations limit the work without changing the result:

* Items in fewer than ``min_baskets`` baskets cannot be part of a frequent pair and are pruned.
* Each item's ``min_baskets - 1`` largest oversized baskets are deferred (prefix filtering, as in
  set-similarity joins). A frequent pair is still generated from its smallest shared basket, and
  the deferred baskets are probed afterwards for those candidates only.
* Remaining oversized baskets are split into tiles of bounded size and distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_small, having_key, lacking_key, lookup
from strata.session import checkpoint_reliably

ITEMS_PER_TILE = 256

_PAIR_COLUMNS = ["item_a", "item_b"]


def find_frequent_pairs(
    df: DataFrame,
    basket_column: str,
    item_column: str,
    min_baskets: int,
    items_per_tile: int = ITEMS_PER_TILE,
) -> DataFrame:
    """Find pairs of distinct items that co-occur in at least ``min_baskets`` baskets.

    Returns ``item_a`` < ``item_b``, their co-occurrence count ``together``, and their individual
    support counts ``baskets_a`` and ``baskets_b``. Nulls are ignored, and an item counts once per
    basket. A basket is oversized if it has more than ``items_per_tile`` items.
    """
    renamed = df.select(
        F.col(basket_column).alias("basket"), F.col(item_column).alias("item")
    )
    deduplicated = checkpoint_reliably(
        renamed.filter("basket IS NOT NULL AND item IS NOT NULL").distinct()
    )
    support = deduplicated.groupBy("item").count().filter(F.col("count") >= min_baskets)
    basket_sizes = deduplicated.groupBy("basket").agg(F.count("*").alias("size"))
    oversized = checkpoint_reliably(basket_sizes.filter(F.col("size") > items_per_tile))
    frequent = having_key(deduplicated, support.select("item"))
    basket_items = lookup(frequent, broadcast_if_small(oversized), "basket")

    max_deferred = min(min_baskets - 1, oversized.count())
    if max_deferred:
        pairs = _count_pairs_two_phase(
            checkpoint_reliably(basket_items), min_baskets, max_deferred, items_per_tile
        )
    else:
        pairs = _count_pairs_by_tile(basket_items, items_per_tile)

    pairs = pairs.filter(F.col("together") >= min_baskets)
    pairs = lookup(pairs, support.toDF("item_a", "baskets_a"), "item_a")
    pairs = lookup(pairs, support.toDF("item_b", "baskets_b"), "item_b")
    return pairs.select(*_PAIR_COLUMNS, "together", "baskets_a", "baskets_b")


def _count_pairs_by_tile(basket_items: DataFrame, items_per_tile: int) -> DataFrame:
    """Count the baskets containing each pair. ``size`` is null unless a basket is oversized.

    A basket's items are hashed into blocks of about ``items_per_tile``. A tile is a pair of
    blocks, so each item pair is generated by exactly one tile. A regular basket is a single tile.
    """
    tiles = (
        basket_items.withColumn(
            "blocks", F.expr(f"coalesce(ceil(size / {items_per_tile}), 1)")
        )
        .withColumn("block", F.expr("pmod(xxhash64(item), blocks)"))
        .withColumn("partner", F.expr("explode(sequence(0, blocks - 1))"))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .groupBy("basket", "low", "high")
        .agg(
            F.expr("collect_list(if(block = low, item, NULL))").alias("low_items"),
            F.expr("collect_list(if(block = high, item, NULL))").alias("high_items"),
        )
    )
    return (
        tiles.withColumn("one", F.explode("low_items"))
        .withColumn("other", F.explode("high_items"))
        .filter("low <> high OR one < other")
        .selectExpr("least(one, other) AS item_a", "greatest(one, other) AS item_b")
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("together"))
    )


def _count_pairs_two_phase(
    basket_items: DataFrame, min_baskets: int, max_deferred: int, items_per_tile: int
) -> DataFrame:
    """Generate candidate pairs without each item's largest baskets, then add the deferred counts."""
    oversized_items = basket_items.filter("size IS NOT NULL")
    largest_first = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    deferred = (
        oversized_items.withColumn("place", F.row_number().over(largest_first))
        .filter(F.col("place") <= max_deferred)
        .select("basket", "item")
    )
    partial_counts = _count_pairs_by_tile(
        lacking_key(basket_items, deferred), items_per_tile
    )
    candidates = checkpoint_reliably(
        partial_counts.filter(F.col("together") >= min_baskets - max_deferred)
    )

    # A basket was missed for a pair exactly when it contains both items and was deferred for either.
    deferred_by_item = deferred.groupBy("item").agg(F.collect_list("basket"))
    probes = lookup(candidates, deferred_by_item.toDF("item_a", "aside_a"), "item_a")
    probes = lookup(probes, deferred_by_item.toDF("item_b", "aside_b"), "item_b")
    uncounted = probes.selectExpr(
        *_PAIR_COLUMNS, "explode(array_union(aside_a, aside_b)) AS basket"
    )
    for item_column in _PAIR_COLUMNS:
        uncounted = having_key(
            uncounted,
            oversized_items.select("basket", F.col("item").alias(item_column)),
        )
    return (
        candidates.unionByName(
            uncounted.select(*_PAIR_COLUMNS, F.lit(1).alias("together"))
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("together").alias("together"))
    )
