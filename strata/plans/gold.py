"""Gold layer: the reporting star schema, with four dimensions, five facts and the KPI marts.

The telemetry marts are in ``strata.plans.telemetry``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import date_key, days_before, month_label, ratio, tier
from strata.operators.joins import lookup
from strata.plans.bronze import current, select_latest_values
from strata.sources.schemas import SOURCES

# Minimum unit price for each product tier.
PRICE_TIER_FLOORS = {"Premium": 500, "Mid": 100}

OUT_OF_STOCK = "Out of Stock"
LOW_STOCK = "Low Stock"
IN_STOCK = "In Stock"


def dim_date(silver_date_dim: DataFrame) -> DataFrame:
    """Build the date dimension, which fact tables join on ``date_key``."""
    return silver_date_dim.select(
        "date_key",
        "full_date",
        "day_of_week",
        "day_name",
        "week_num",
        "month_num",
        "month_name",
        "month_label",
        "quarter",
        "year",
        "fiscal_period",
        "is_weekend",
        "is_holiday",
    )


def dim_customer(silver_customers: DataFrame) -> DataFrame:
    """Build the customer dimension, excluding contact details.

    ``full_name`` is null if either the first or the last name is null.
    """
    return silver_customers.select(
        "customer_id",
        "first_name",
        "last_name",
        F.concat("first_name", F.lit(" "), "last_name").alias("full_name"),
        "segment",
        "account_status",
        "credit_limit",
        "city",
        "state",
        "region",
        "country",
        "customer_since_year",
        "created_date",
    )


def dim_product(silver_products: DataFrame) -> DataFrame:
    """Build the product dimension with a price tier for each product."""
    return silver_products.select(
        "sku",
        "product_name",
        "category",
        "subcategory",
        "supplier_id",
        "unit_cost",
        "unit_price",
        "margin_pct",
        "weight_kg",
        "volume_cuft",
        "reorder_point",
        "reorder_qty",
        "lead_time_days",
        "is_hazmat",
        "is_perishable",
        tier("unit_price", PRICE_TIER_FLOORS, otherwise="Economy").alias("price_tier"),
    )


def dim_warehouse(raw_warehouses: DataFrame) -> DataFrame:
    """Build the warehouse dimension directly from bronze.

    ``country`` and ``manager_id`` are null until the source export includes them.
    """
    optional_columns = [
        (
            F.col(name)
            if name in raw_warehouses.columns
            else F.lit(None).cast("string").alias(name)
        )
        for name in SOURCES["raw_warehouses"].optional
    ]
    return current(raw_warehouses).select(
        "warehouse_id",
        F.col("name").alias("warehouse_name"),
        "region",
        "city",
        "state",
        *optional_columns,
        F.col("capacity_sqft").cast("double"),
        "num_docks",
        "num_zones",
    )


def fact_orders(
    silver_orders: DataFrame, silver_order_lines: DataFrame, silver_shipments: DataFrame
) -> DataFrame:
    """Build the order fact table with line and shipment totals, null where an order has none.

    Lines and shipments are aggregated to one row per order before the join. This avoids join
    fan-out, lets map-side partial aggregation reduce skew from orders with many lines, and leaves
    all join inputs already partitioned by ``order_id``.
    """
    line_totals_df = silver_order_lines.groupBy("order_id").agg(
        F.sum("line_value").alias("total_line_value"),
        F.sum("line_margin").alias("total_margin"),
        F.sum("qty_ordered").alias("total_qty_ordered"),
        F.sum("qty_fulfilled").alias("total_qty_fulfilled"),
        F.sum("qty_backordered").alias("total_qty_backordered"),
        F.avg("fulfillment_rate").alias("avg_fulfillment_rate"),
        F.count_distinct("sku").alias("distinct_skus"),
    )
    shipment_totals_df = silver_shipments.groupBy("order_id").agg(
        F.min("ship_date").alias("first_ship_date"),
        F.sum("shipping_cost").alias("total_shipping_cost"),
        F.bool_or("is_on_time").alias("was_on_time"),
        F.sum("delay_days").alias("total_delay_days"),
        F.count("*").alias("num_shipments"),
    )
    return (
        silver_orders.join(line_totals_df, "order_id", "left")
        .join(shipment_totals_df, "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            "warehouse_id",
            date_key("order_date").alias("date_key"),
            "order_date",
            "order_month",
            "order_year",
            "status",
            "priority",
            "order_value",
            "total_line_value",
            "total_margin",
            ratio("total_margin", "total_line_value", otherwise=0.0).alias(
                "margin_pct"
            ),
            "total_qty_ordered",
            "total_qty_fulfilled",
            "total_qty_backordered",
            "avg_fulfillment_rate",
            "distinct_skus",
            "first_ship_date",
            "total_shipping_cost",
            "was_on_time",
            "total_delay_days",
            "num_shipments",
            F.datediff("first_ship_date", "order_date").alias("days_to_ship"),
            "days_to_required",
        )
    )


def fact_inventory(silver_inventory: DataFrame, as_of: datetime) -> DataFrame:
    """Build the inventory fact table with stock status and days from last count to ``as_of``."""
    stock_status = (
        F.when(F.col("qty_available") == 0, OUT_OF_STOCK)
        .when(F.col("below_reorder"), LOW_STOCK)
        .otherwise(IN_STOCK)
    )
    return silver_inventory.select(
        "inventory_id",
        "sku",
        "warehouse_id",
        "location_id",
        "qty_on_hand",
        "qty_reserved",
        "qty_available",
        "qty_in_transit",
        "unit_cost",
        "inventory_value",
        "below_reorder",
        "reorder_point",
        "utilization_rate",
        "last_counted_at",
        "last_received_at",
        "category",
        "subcategory",
        "product_name",
        days_before(as_of, "last_counted_at").alias("days_since_counted"),
        stock_status.alias("stock_status"),
    )


def fact_shipments(silver_shipments: DataFrame) -> DataFrame:
    """Build the shipment fact table with a date key and ship month. Null delays become 0."""
    return silver_shipments.select(
        "shipment_id",
        "order_id",
        "carrier_id",
        "carrier_name",
        "service_level",
        "origin_warehouse_id",
        "ship_date",
        "estimated_delivery",
        "actual_delivery",
        "status",
        "weight_lbs",
        "shipping_cost",
        "is_on_time",
        F.zeroifnull("delay_days").alias("delay_days"),
        "num_packages",
        "cost_per_lb",
        "avg_transit_days",
        date_key("ship_date").alias("date_key"),
        month_label("ship_date").alias("ship_month"),
    )


def fact_labor(silver_labor_shifts: DataFrame) -> DataFrame:
    """Build the labor fact table with a date key and cost per pick for each shift."""
    return silver_labor_shifts.select(
        "shift_id",
        "employee_id",
        "warehouse_id",
        "zone_assigned",
        "shift_type",
        "shift_date",
        "shift_month",
        "hours_worked",
        "picks_completed",
        "units_processed",
        "picks_per_hour",
        "units_per_hour",
        "labor_cost",
        "role",
        "first_name",
        "last_name",
        "hourly_rate",
        date_key("shift_date").alias("date_key"),
        ratio("labor_cost", "picks_completed").alias("cost_per_pick"),
    )


def fact_dock(silver_dock_activity: DataFrame) -> DataFrame:
    """Build the dock fact table with the arrival date, hour and date key of each truck visit."""
    return silver_dock_activity.select(
        "dock_id",
        "warehouse_id",
        "carrier_id",
        "shipment_id",
        "activity_type",
        "activity_date",
        "activity_hour",
        "duration_minutes",
        "num_pallets",
        "pallets_per_hour",
        "is_inbound",
        date_key("activity_date").alias("date_key"),
    )


def kpi_supplier(
    silver_supplier_performance: DataFrame, raw_suppliers: DataFrame
) -> DataFrame:
    """Build the supplier KPI mart: monthly score and tier, plus supplier reliability (0 to 100)."""
    reliability_df = select_latest_values(raw_suppliers, "reliability_score")
    return lookup(silver_supplier_performance, reliability_df, "supplier_id").select(
        "perf_id",
        "supplier_id",
        "supplier_name",
        "is_preferred",
        "country",
        "period_month",
        "period_year",
        "month_label",
        "total_pos",
        "on_time_deliveries",
        "on_time_rate",
        "fill_rate",
        "defect_rate",
        "avg_lead_days",
        "composite_score",
        "score_tier",
        "reliability_score",
    )


def kpi_returns(silver_returns: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Build the returns KPI mart, valuing the loss on non-resellable returns at unit cost.

    The loss is 0 if ``is_resellable`` is true or null.
    """
    products_df = silver_products.select("sku", "product_name", "category", "unit_cost")
    loss = F.when(
        ~F.col("is_resellable"), F.expr("qty_returned * unit_cost")
    ).otherwise(0.0)
    return lookup(silver_returns, products_df, "sku").select(
        "return_id",
        "order_id",
        "sku",
        "product_name",
        "category",
        "qty_returned",
        "refund_amount",
        "return_date",
        month_label("return_date").alias("return_month"),
        F.year("return_date").alias("return_year"),
        "reason_code",
        "reason_group",
        "condition",
        "disposition",
        "is_resellable",
        "days_to_restock",
        "unit_cost",
        loss.alias("loss_amount"),
    )
