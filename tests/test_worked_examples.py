"""Test tables and reports on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime

import pytest

from strata.plans.catalog import open_tables
from strata.quality import profiling
from strata.reports import delivery, operations, restatements, sales, stock
from tests.compare import collect_sorted
from tests.exports import records, write_export


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that builds a report or named table from an export of the given records."""

    def run_job(job, **sources):
        export = write_export(tmp_path, **sources)
        return (
            open_tables(spark, export).read(job)
            if isinstance(job, str)
            else job(spark, export)
        )

    return run_job


def test_purchase_orders(run):
    purchase_orders_df = run(
        "silver_purchase_orders",
        raw_purchase_orders=records(
            "po_id supplier_id po_date expected_delivery actual_delivery status",
            ("early", "V", "2024-02-27", "2024-03-03", "2024-03-01", " received "),
            ("open", "v", "2024-02-27", "N/A", None, "open"),
            ("smudged", "V", "2024-02-27", "N/A", "2024-02-28", None),
        ),
        raw_suppliers=records("supplier_id company_name", ("V", "Acme"), ("V", "Bolt")),
    )
    columns = ("po_id", "status", "actual_lead_days", "days_late", "supplier_name")
    assert collect_sorted(purchase_orders_df, *columns) == [
        ("early", "RECEIVED", 3, -2, "Bolt"),
        ("open", "OPEN", None, 0, None),
        ("smudged", None, 1, None, "Bolt"),
    ]


def test_employees(run):
    employees_df = run(
        "silver_employees",
        raw_employees=records(
            "employee_id warehouse_id hire_date hourly_rate",
            ("a", "W", "2024-01-01", 20.5),
            ("b", "X", "2026-01-03", None),
        ),
        raw_warehouses=records("warehouse_id region", ("W", "North")),
    )
    assert collect_sorted(
        employees_df,
        "employee_id",
        "tenure_days",
        "annual_cost_est",
        "warehouse_region",
    ) == [
        ("a", 731, 42_640.0, "North"),
        ("b", -2, None, None),
    ]


def test_labor(run):
    shifts_df = run(
        "gold_fact_labor",
        raw_labor_shifts=records(
            "shift_id employee_id shift_date hours_worked picks_completed",
            (1, "a", "2025-03-09", 8.0, 40),
            (2, "a", "N/A", -1.0, 0),
            (3, "unknown", "2025-03-09", 2.0, None),
            (4, "a", "2025-03-09", None, 5),
        ),
        raw_employees=records("employee_id hourly_rate", ("a", 20)),
    )
    columns = ("shift_id", "date_key", "picks_per_hour", "labor_cost", "cost_per_pick")
    assert collect_sorted(shifts_df, *columns) == [
        (1, 20250309, 5.0, 160.0, 4.0),
        (2, None, 0.0, -20.0, None),
        (3, 20250309, None, None, None),
        (4, 20250309, 0.0, None, None),
    ]


def test_dock_visits(run):
    visits_df = run(
        "silver_dock_activity",
        raw_dock_activity=records(
            "dock_id activity_type arrived_at duration_minutes num_pallets",
            (1, " inbound_receive", "2025-03-09T23:59:59", 90, 12),
            (2, "INBOUND_RECEIVE\t", "2025-03-10 00:00:00", 0, 12),
            (3, None, "noon", 30, None),
        ),
    )
    assert collect_sorted(
        visits_df, "dock_id", "is_inbound", "activity_hour", "pallets_per_hour"
    ) == [
        (1, True, 23, 8.0),
        (2, False, 0, None),
        (3, None, None, None),
    ]


def test_products(run):
    products_df = run(
        "gold_dim_product",
        raw_products=records(
            "sku unit_cost unit_price length_cm width_cm height_cm",
            ("a", 125.0, 500.0, 28316.8, 2.0, 1.0),
            ("b", 150.0, 100.0, 1.0, None, 1.0),
            ("c", None, 99.99, 0.0, 1.0, 1.0),
            ("d", 5.0, None, None, None, None),
        ),
    )
    assert collect_sorted(
        products_df, "sku", "margin_pct", "volume_cuft", "price_tier"
    ) == [
        ("a", 0.75, 2.0, "Premium"),
        ("b", -0.5, None, "Mid"),
        ("c", None, 0.0, "Economy"),
        ("d", 0.0, None, "Economy"),
    ]


def test_revenue_to_date_around_leap_day(run):
    days = [
        "2023-02-28",
        "2023-03-01",
        "2024-01-31",
        "2024-02-29",
        "2025-02-28",
        "2025-03-01",
    ]
    orders = [(n, "W", day, 10.0**n) for n, day in enumerate(days)]
    columns = "order_id warehouse_id order_date order_value"
    report_df = run(
        sales.revenue_to_date_by_warehouse, raw_orders=records(columns, *orders)
    )
    assert collect_sorted(
        report_df, "order_date", "revenue_mtd", "revenue_ytd", "revenue_ytd_prior"
    ) == [
        (date(2023, 2, 28), 1, 1, None),
        (date(2023, 3, 1), 10, 11, None),
        (date(2024, 1, 31), 100, 100, None),
        (date(2024, 2, 29), 1_000, 1_100, 1),
        (date(2025, 2, 28), 10_000, 10_000, 100),
        (date(2025, 3, 1), 100_000, 110_000, 1_100),
    ]


def test_dock_occupancy_across_midnight(run):
    spans = [
        ("09 23:00", "10 02:00"),
        ("09 23:30", "10 01:00"),
        *[("10 01:00", "10 03:00")] * 2,
    ]
    spans.append(("10 05:00", "10 05:00"))
    visits = [
        (n, "W", *(f"2025-03-{time}:00" for time in span))
        for n, span in enumerate(spans)
    ]
    report_df = run(
        operations.dock_peak_occupancy,
        raw_dock_activity=records(
            "dock_id warehouse_id arrived_at departed_at", *visits
        ),
        raw_warehouses=records("warehouse_id num_docks", ("W", 4)),
    )
    assert collect_sorted(report_df) == [
        ("W", date(2025, 3, 9), 2, 2, datetime(2025, 3, 9, 23, 30), 4, 0.5),
        ("W", date(2025, 3, 10), 2, 3, datetime(2025, 3, 10, 1), 4, 0.75),
    ]


def test_on_time_in_full(run):
    statuses = {1: "DELIVERED", 2: "DELIVERED", 3: None, 4: "OPEN", 5: "cancelled"}
    orders = [
        (key, "W", "2025-03-01", "2025-03-10", status)
        for key, status in statuses.items()
    ]
    lines = [(1, 1, 2, 3), (2, 2, 2, 2), (3, 2, 2, None), (4, 3, 1, 1), (5, 5, 1, 1)]
    shipments = [
        (1, 1, "2025-03-10"),
        (2, 2, "2025-03-09"),
        (3, 3, "2025-03-09"),
        (4, 3, None),
    ]
    report_df = run(
        delivery.on_time_in_full,
        raw_orders=records(
            "order_id warehouse_id order_date required_date status", *orders
        ),
        raw_order_lines=records("line_id order_id qty_ordered qty_fulfilled", *lines),
        raw_shipments=records("shipment_id order_id actual_delivery", *shipments),
    )
    assert collect_sorted(report_df) == [("W", "2025-03", 4, 2, 2, 1, 0.25)]


def test_month_end_balances_forward_fill_inactive_months(run):
    transactions = records(
        "txn_id inventory_id txn_timestamp qty_change qty_after",
        (1, 7, "2019-05-05 00:00:00", 5, 5),
        (3, 7, "2024-02-29 23:59:59", None, 9),
        (2, 7, "2024-02-29 23:59:59", -2, 3),
        (4, 7, "2024-03-01 00:00:00", 1, None),
        (5, 8, "2024-03-31 12:00:00", 4, 4),
    )
    report_df = run(stock.month_end_balances, raw_inventory_transactions=transactions)
    assert collect_sorted(report_df.filter("month_label <= '2024-03'")) == [
        (7, "2024-01", 5, 0, 0),
        (7, "2024-02", 9, 2, -2),
        (7, "2024-03", 9, 0, 0),
        (8, "2024-03", 4, 1, 4),
    ]


def test_backlog_excludes_shipped_orders_with_unknown_ship_date(run):
    statuses = ["SHIPPED", "OPEN", "delivered", "OPEN", "CANCELLED", "SHIPPED"]
    orders = [(key, "W", "2025-03-02", status) for key, status in enumerate(statuses)]
    shipments = [(1, 0, "2025-03-04"), (2, 1, "N/A"), (3, 5, "2025-03-01")]
    report_df = run(
        delivery.order_backlog_by_day,
        raw_orders=records("order_id warehouse_id order_date status", *orders),
        raw_shipments=records("shipment_id order_id ship_date", *shipments),
    )
    assert collect_sorted(
        report_df, "day", "placed", "shipped", "shipped_day_unknown", "waiting"
    ) == [
        (date(2025, 3, 2), 5, 1, 2, 2),
        (date(2025, 3, 4), 0, 1, 0, 1),
    ]


PRODUCT_VERSIONS = records(
    "sku category unit_cost unit_price _ingested_at",
    ("a", "Tools", 2.0, 9.0, datetime(2025, 1, 1)),
    ("a", "Tools", 2.0, 9.0, datetime(2025, 2, 1)),
    ("a", "Tools", 7.0, 9.0, datetime(2025, 3, 1, 8)),
    ("a", "Tools", 3.0, 9.0, datetime(2025, 3, 1, 9)),
)


def test_price_history(run):
    history_df = run(restatements.product_price_history, raw_products=PRODUCT_VERSIONS)
    assert collect_sorted(history_df, "unit_cost", "valid_from", "valid_to") == [
        (2.0, date(2025, 1, 1), date(2025, 3, 1)),
        (3.0, date(2025, 3, 1), None),
    ]


def test_margin_restatement(run):
    lines = [(key, key, "a", 10, 90.0) for key in (1, 2)]
    report_df = run(
        restatements.margin_restatement,
        raw_products=PRODUCT_VERSIONS,
        raw_orders=records("order_id order_date", (1, "2025-02-28"), (2, "2025-03-01")),
        raw_order_lines=records(
            "line_id order_id sku qty_fulfilled line_value", *lines
        ),
    )
    assert collect_sorted(report_df) == [
        ("2025-02", "Tools", 1, 70, 60, -10),
        ("2025-03", "Tools", 1, 60, 60, 0),
    ]


def test_revenue_restatement(run):
    before = datetime(2025, 11, 30)
    after = datetime(2025, 12, 1)
    orders = records(
        "order_id warehouse_id order_date order_value _ingested_at",
        (1, "W", "2025-10-05", 100.0, before),
        (1, "W", "2025-11-05", 120.0, after),
        (2, "W", "2025-11-06", 5.0, after),
        (3, "W", "2025-12-01", 1.0, after),
    )
    assert collect_sorted(run(restatements.revenue_restatement, raw_orders=orders)) == [
        ("W", "2025-10", 1, 0, 100, 0, -100),
        ("W", "2025-11", 0, 2, 0, 125, 125),
    ]


def test_days_of_cover(run):
    inventory = [
        (1, "a", "W", 15),
        (2, "a", "W", 5),
        (3, "dead", "W", 1),
        (4, "none", "W", 0),
    ]
    days = [
        ("a", "2025-10-03"),
        ("a", "2025-12-31"),
        ("a", "2026-01-01"),
        ("dead", "2025-10-02"),
    ]
    picks = [
        (n, sku, "W", "pick", -30, f"{day} 05:00:00")
        for n, (sku, day) in enumerate(days)
    ]
    report_df = run(
        stock.stock_days_of_cover,
        raw_inventory=records("inventory_id sku warehouse_id qty_on_hand", *inventory),
        raw_inventory_transactions=records(
            "txn_id sku warehouse_id txn_type qty_change txn_timestamp", *picks
        ),
    )
    assert collect_sorted(
        report_df, "sku", "units_picked", "last_picked_on", "days_of_cover"
    ) == [
        ("a", 60, date(2025, 12, 31), 30.0),
        ("dead", 0, date(2025, 10, 2), None),
    ]


def test_audit_counts_unparseable_values(run):
    rates = records(
        "employee_id hourly_rate", ("a", "$40"), ("b", "n/a"), ("c", None), ("d", " 7 ")
    )
    audit_df = run(profiling.unreadable_field_audit, raw_employees=rates).filter(
        "unreadable > 0"
    )
    assert collect_sorted(audit_df) == [
        ("raw_employees", "hourly_rate", 4, 1, 2, "$40")
    ]
