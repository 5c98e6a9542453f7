"""SKU velocity and affinity reports for warehouse slotting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import ratio
from strata.operators.components import connected_components
from strata.operators.ordered import running_totals
from strata.operators.pairs import find_frequent_pairs
from strata.plans.catalog import open_tables
from strata.session import checkpoint_reliably

# Cutoffs for classes A and B, as cumulative percentages of all order lines.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95

MIN_SHARED_ORDERS = 3
MIN_AFFINITY_PERCENT = 10

_ORDERS_WITH_EITHER = "orders_a + orders_b - orders_together"


def sku_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank SKUs by order line count and assign ABC classes.

    Each SKU gets the first class whose cutoff exceeds the cumulative share of higher-ranked SKUs.
    """
    lines = open_tables(spark, data_dir).read("silver_order_lines", "sku")
    counts = (
        lines.filter("sku IS NOT NULL")
        .groupBy("sku")
        .agg(F.count("*").alias("line_count"))
    )
    ranked, totals = running_totals(
        counts,
        order=[F.desc("line_count"), "sku"],
        amounts={"sku_rank": F.lit(1), "lines_so_far": F.col("line_count")},
    )
    total_lines = totals["lines_so_far"]
    # Use integer arithmetic so a SKU exactly at a cutoff is classified correctly.
    preceding_lines_scaled = F.expr("100 * (lines_so_far - line_count)")
    abc_class = (
        F.when(preceding_lines_scaled < CLASS_A_PERCENT * total_lines, "A")
        .when(preceding_lines_scaled < CLASS_B_PERCENT * total_lines, "B")
        .otherwise("C")
    )
    return ranked.withColumns(
        {
            "cumulative_share": F.col("lines_so_far") / total_lines,
            "abc_class": abc_class,
        }
    ).drop("lines_so_far")


def sku_pair_affinity(
    spark: SparkSession, data_dir: str, min_orders: int = MIN_SHARED_ORDERS
) -> DataFrame:
    """Find SKU pairs that are frequently ordered together, as candidates for adjacent bins.

    ``affinity`` is the Jaccard similarity: orders with both SKUs divided by orders with either.
    """
    lines = open_tables(spark, data_dir).read("silver_order_lines", "order_id", "sku")
    pairs = find_frequent_pairs(lines, "order_id", "sku", min_orders).toDF(
        "sku_a", "sku_b", "orders_together", "orders_a", "orders_b"
    )
    return pairs.withColumn("affinity", ratio("orders_together", _ORDERS_WITH_EITHER))


def sku_slotting_groups(
    spark: SparkSession, data_dir: str, min_affinity_percent: int = MIN_AFFINITY_PERCENT
) -> DataFrame:
    """Group SKUs to store together, using connected components of high-affinity pairs.

    Each group is identified by its minimum SKU. ``links`` is the SKU's degree in the graph.
    """
    meets_threshold = (
        f"100 * orders_together >= {min_affinity_percent} * ({_ORDERS_WITH_EITHER})"
    )
    pairs = sku_pair_affinity(spark, data_dir)
    edges = checkpoint_reliably(pairs.filter(meets_threshold).select("sku_a", "sku_b"))
    degrees = (
        edges.selectExpr("explode(array(sku_a, sku_b)) AS sku")
        .groupBy("sku")
        .agg(F.count("*").alias("links"))
    )
    return (
        connected_components(edges)
        .toDF("sku", "group_sku", "group_size")
        .join(degrees, "sku")
    )
