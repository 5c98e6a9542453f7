"""Silver layer: the latest record per key, with parsed dates, clean labels and derived measures.

Every table depends only on bronze, so each can be rebuilt independently. Lookup tables are
deduplicated before joining: a product that was exported twice must not duplicate its order lines.
Rows with no lookup match are kept, with nulls in the lookup columns.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import (
    days_before,
    grouped_label,
    month_label,
    parse_date,
    parse_timestamp,
    ratio,
    tidy_label,
    tier,
)
from strata.operators.joins import lookup
from strata.plans.bronze import current, select_latest_values

# Business constants: unit conversions, score thresholds and code lists.
CUBIC_CM_PER_CUBIC_FOOT = 28316.8
PAID_HOURS_PER_YEAR = 2080
ON_TIME_WEIGHT = 0.4
FILL_WEIGHT = 0.4
QUALITY_WEIGHT = 0.2
SUPPLIER_TIER_FLOORS = {"A": 0.95, "B": 0.85}
INBOUND_ACTIVITY = "INBOUND_RECEIVE"
RESELLABLE_CONDITIONS = ("NEW", "LIKE_NEW")
RETURN_REASON_GROUPS = {
    "Quality": ("DAMAGED", "DEFECTIVE"),
    "Accuracy": ("NOT_AS_DESCRIBED", "WRONG_ITEM"),
    "Customer": ("CHANGED_MIND",),
}

# Required non-key columns. Records with a null in any of them are dropped before deduplication.
REQUIRED_COLUMNS = {"raw_inventory": ["sku"]}


def _convert_columns(
    convert: Callable[[str], Column], *columns: str
) -> dict[str, Column]:
    return {column: convert(column) for column in columns}


def _days_overdue(actual_column: str, due_column: str) -> Column:
    """Return days overdue from two date strings: 0 if either is null, else null if unparseable."""
    both_present = F.expr(f"{actual_column} IS NOT NULL AND {due_column} IS NOT NULL")
    days = F.datediff(parse_date(actual_column), parse_date(due_column))
    return F.when(both_present, days).otherwise(0)


def orders(raw_orders: DataFrame) -> DataFrame:
    """Clean orders and add the days allowed for delivery, order month and order year."""
    return (
        current(raw_orders)
        .withColumns(
            _convert_columns(parse_date, "order_date", "required_date")
            | _convert_columns(tidy_label, "status", "priority")
        )
        .withColumns(
            {
                "days_to_required": F.datediff("required_date", "order_date"),
                "order_month": month_label("order_date"),
                "order_year": F.year("order_date"),
            }
        )
    )


def order_lines(raw_order_lines: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Clean order lines and add the fulfillment rate and margin at the product's current cost."""
    lines_df = current(raw_order_lines).withColumns(
        {
            "fulfilled_date": parse_date("fulfilled_date"),
            "fulfillment_rate": ratio("qty_fulfilled", "qty_ordered", otherwise=0.0),
        }
    )
    products_df = select_latest_values(
        raw_products, "unit_cost", "category", "subcategory"
    )
    return lookup(lines_df, products_df, "sku").withColumn(
        "line_margin", F.expr("line_value - qty_fulfilled * unit_cost")
    )


def customers(raw_customers: DataFrame) -> DataFrame:
    """Clean customers and add the year each account was created."""
    return (
        current(raw_customers)
        .withColumns(
            _convert_columns(tidy_label, "segment", "account_status")
            | _convert_columns(parse_date, "created_date")
        )
        .withColumn("customer_since_year", F.year("created_date"))
    )


def products(raw_products: DataFrame) -> DataFrame:
    """Deduplicate products and add margin as a fraction of price and volume in cubic feet."""
    return current(raw_products).withColumns(
        {
            "margin_pct": ratio("unit_price - unit_cost", "unit_price", otherwise=0.0),
            "volume_cuft": F.expr("length_cm * width_cm * height_cm")
            / CUBIC_CM_PER_CUBIC_FOOT,
        }
    )


def inventory(raw_inventory: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Clean inventory positions and add their value and reorder flag.

    Records with a null ``sku`` are dropped before deduplication.
    """
    valid_df = raw_inventory.dropna(subset=REQUIRED_COLUMNS["raw_inventory"])
    inventory_df = current(valid_df).withColumns(
        {
            **_convert_columns(parse_timestamp, "last_counted_at", "last_received_at"),
            "inventory_value": F.expr("qty_on_hand * unit_cost"),
            "below_reorder": F.expr("qty_available < reorder_point"),
            "utilization_rate": ratio("qty_on_hand", "reorder_point"),
        }
    )
    products_df = select_latest_values(
        raw_products, "product_name", "category", "subcategory"
    )
    return lookup(inventory_df, products_df, "sku")


def inventory_transactions(raw_inventory_transactions: DataFrame) -> DataFrame:
    """Clean inventory transactions and flag quantity mismatches. Nulls are not flagged."""
    transactions_df = current(raw_inventory_transactions).withColumns(
        _convert_columns(parse_timestamp, "txn_timestamp")
    )
    return transactions_df.select(
        "txn_id",
        "inventory_id",
        "sku",
        "warehouse_id",
        "location_id",
        "txn_type",
        "reference_id",
        "reference_type",
        "qty_change",
        "qty_before",
        "qty_after",
        F.expr("(bigint(qty_before) + qty_change = qty_after) IS FALSE").alias(
            "qty_mismatch_flag"
        ),
        "txn_timestamp",
        F.to_date("txn_timestamp").alias("txn_date"),
        month_label("txn_timestamp").alias("txn_month"),
        "performed_by",
    )


def shipments(raw_shipments: DataFrame, raw_carriers: DataFrame) -> DataFrame:
    """Clean shipments and add delay (negative if early), cost per pound and carrier attributes."""
    shipments_df = current(raw_shipments).withColumns(
        {
            **_convert_columns(
                parse_date, "ship_date", "estimated_delivery", "actual_delivery"
            ),
            "status": tidy_label("status"),
            "delay_days": _days_overdue("actual_delivery", "estimated_delivery"),
            "cost_per_lb": ratio("shipping_cost", "weight_lbs"),
        }
    )
    carriers_df = select_latest_values(
        raw_carriers, "carrier_name", "service_level", "avg_transit_days", "cost_per_lb"
    ).withColumnRenamed("cost_per_lb", "carrier_rate_per_lb")
    return lookup(shipments_df, carriers_df, "carrier_id")


def purchase_orders(
    raw_purchase_orders: DataFrame, raw_suppliers: DataFrame
) -> DataFrame:
    """Clean purchase orders and add actual lead time, days late and supplier attributes."""
    purchase_orders_df = current(raw_purchase_orders).withColumns(
        {
            **_convert_columns(
                parse_date, "po_date", "expected_delivery", "actual_delivery"
            ),
            "status": tidy_label("status"),
            "actual_lead_days": F.datediff(
                parse_date("actual_delivery"), parse_date("po_date")
            ),
            "days_late": _days_overdue("actual_delivery", "expected_delivery"),
        }
    )
    suppliers_df = select_latest_values(
        raw_suppliers,
        "company_name",
        "reliability_score",
        "is_preferred",
        "lead_time_days",
    ).withColumnsRenamed(
        {"company_name": "supplier_name", "lead_time_days": "supplier_lead_time_days"}
    )
    return lookup(purchase_orders_df, suppliers_df, "supplier_id")


def returns(raw_returns: DataFrame) -> DataFrame:
    """Clean returns and add days to restock, a resellable flag and the reason group."""
    return (
        current(raw_returns)
        .withColumns(
            _convert_columns(parse_date, "return_date", "restock_date")
            | _convert_columns(tidy_label, "condition")
        )
        .withColumns(
            {
                "days_to_restock": F.datediff("restock_date", "return_date"),
                "is_resellable": F.col("condition").isin(*RESELLABLE_CONDITIONS),
                "reason_group": grouped_label(
                    "upper(reason_code)", RETURN_REASON_GROUPS, "Other"
                ),
            }
        )
    )


def supplier_performance(
    raw_supplier_performance: DataFrame, raw_suppliers: DataFrame
) -> DataFrame:
    """Score each supplier-month on its on-time, fill and defect rates and assign tier A, B or C."""
    score = (
        F.col("on_time_rate") * ON_TIME_WEIGHT
        + F.col("fill_rate") * FILL_WEIGHT
        + (1 - F.col("defect_rate")) * QUALITY_WEIGHT
    )
    scored_df = (
        current(raw_supplier_performance)
        .withColumn("composite_score", score)
        .withColumn(
            "score_tier", tier("composite_score", SUPPLIER_TIER_FLOORS, otherwise="C")
        )
    )
    suppliers_df = select_latest_values(
        raw_suppliers, "company_name", "is_preferred", "country"
    )
    return lookup(
        scored_df,
        suppliers_df.withColumnRenamed("company_name", "supplier_name"),
        "supplier_id",
    )


def employees(
    raw_employees: DataFrame, raw_warehouses: DataFrame, as_of: datetime
) -> DataFrame:
    """Clean employees and add tenure at ``as_of``, full-time annual cost and home warehouse."""
    employees_df = (
        current(raw_employees)
        .drop("email", "shift")
        .withColumns(_convert_columns(parse_date, "hire_date"))
        .withColumns(
            {
                "tenure_days": days_before(as_of, "hire_date"),
                "annual_cost_est": F.col("hourly_rate") * PAID_HOURS_PER_YEAR,
            }
        )
    )
    warehouses_df = select_latest_values(
        raw_warehouses, "name", "region"
    ).withColumnsRenamed({"name": "warehouse_name", "region": "warehouse_region"})
    return lookup(employees_df, warehouses_df, "warehouse_id")


def labor_shifts(raw_labor_shifts: DataFrame, raw_employees: DataFrame) -> DataFrame:
    """Clean shifts and add hourly throughput and labor cost at the employee's current rate."""
    shifts_df = (
        current(raw_labor_shifts)
        .withColumns(_convert_columns(parse_date, "shift_date"))
        .withColumns(
            {
                "shift_month": month_label("shift_date"),
                "picks_per_hour": ratio(
                    "picks_completed", "hours_worked", otherwise=0.0
                ),
                "units_per_hour": ratio(
                    "units_processed", "hours_worked", otherwise=0.0
                ),
            }
        )
    )
    employees_df = select_latest_values(
        raw_employees, "first_name", "last_name", "role", "hourly_rate"
    )
    return lookup(shifts_df, employees_df, "employee_id").withColumn(
        "labor_cost", F.expr("hours_worked * hourly_rate")
    )


def dock_activity(raw_dock_activity: DataFrame) -> DataFrame:
    """Clean dock activity and add arrival date and hour, pallets per hour and an inbound flag."""
    return (
        current(raw_dock_activity)
        .withColumns(
            _convert_columns(tidy_label, "activity_type")
            | _convert_columns(parse_timestamp, "arrived_at", "departed_at")
        )
        .withColumns(
            {
                "activity_date": F.to_date("arrived_at"),
                "activity_hour": F.hour("arrived_at"),
                "pallets_per_hour": ratio("num_pallets", "duration_minutes / 60"),
                "is_inbound": F.col("activity_type") == INBOUND_ACTIVITY,
            }
        )
    )


def locations(raw_locations: DataFrame) -> DataFrame:
    """Clean bin locations. Aisle, bay and level remain strings to preserve leading zeros."""
    return current(raw_locations).withColumns(
        _convert_columns(tidy_label, "location_type")
    )


def calendar(raw_date_dim: DataFrame) -> DataFrame:
    """Clean the date dimension and add the month label used by the fact tables."""
    return current(raw_date_dim).withColumns(
        {
            "full_date": parse_date("full_date"),
            "month_label": F.expr(
                "string(year) || '-' || lpad(string(month_num), 2, '0')"
            ),
        }
    )
