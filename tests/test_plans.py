"""Test per-table business rules on nulls, zeros and corrections against hand-computed results."""

from datetime import date, datetime

import pytest

from strata.plans import gold, silver, telemetry
from tests.compare import collect_sorted
from tests.exports import raw

OLD = datetime(2025, 1, 1)
NEW = datetime(2025, 2, 1)
AS_OF = datetime(2026, 1, 1, 6)


def test_order_lines_use_latest_product_cost_without_duplicating_rows(spark):
    versions = [("a", 9, OLD), ("a", 2, NEW)]
    products = raw(spark, "raw_products", "sku unit_cost _ingested_at", *versions)
    lines = raw(
        spark,
        "raw_order_lines",
        "line_id sku qty_ordered qty_fulfilled line_value",
        (1, "a", 4, 5, 30),
        (2, "A", 0, 1, 30),
        (3, "a", 4, None, 30),
    )
    result = silver.order_lines(lines, products)[
        "line_id", "fulfillment_rate", "line_margin"
    ]
    assert collect_sorted(result) == [(1, 1.25, 20.0), (2, 0.0, None), (3, None, None)]


def test_delay_is_zero_if_undelivered_and_null_if_date_is_unparseable(spark):
    dates = [(1, "2025-01-08"), (2, None), (3, "N/A")]
    records = [(shipment_id, "2025-01-10", actual) for shipment_id, actual in dates]
    shipments = silver.shipments(
        raw(
            spark,
            "raw_shipments",
            "shipment_id estimated_delivery actual_delivery",
            *records,
        ),
        raw(spark, "raw_carriers"),
    )
    assert collect_sorted(shipments, "shipment_id", "delay_days") == [
        (1, -2),
        (2, 0),
        (3, None),
    ]
    assert collect_sorted(gold.fact_shipments(shipments), "delay_days") == [
        (-2,),
        (0,),
        (0,),
    ]


def test_joining_lines_and_shipments_does_not_fan_out(spark):
    orders = raw(
        spark, "raw_orders", "order_id order_date", (1, "2025-01-01"), (2, "N/A")
    )
    lines = raw(
        spark,
        "raw_order_lines",
        "line_id order_id sku qty_fulfilled line_value",
        *[
            (1, 1, "a", 1, 10),
            (2, 1, "a", 2, 20),
            (3, 1, None, 1, 10),
            (4, 99, "a", 1, 10),
        ],
    )
    shipments = raw(
        spark,
        "raw_shipments",
        "shipment_id order_id ship_date shipping_cost is_on_time",
        *[(1, 1, "2025-01-05", 3, False), (2, 1, "2025-01-03", 4, True)],
    )
    fact = gold.fact_orders(
        silver.orders(orders),
        silver.order_lines(
            lines, raw(spark, "raw_products", "sku unit_cost", ("a", 5))
        ),
        silver.shipments(shipments, raw(spark, "raw_carriers")),
    )
    sales = collect_sorted(
        fact, "order_id", "date_key", "total_line_value", "margin_pct", "distinct_skus"
    )
    shipping = collect_sorted(
        fact, "order_id", "total_shipping_cost", "was_on_time", "days_to_ship"
    )
    assert sales == [(1, 20250101, 40.0, 0.375, 1), (2, None, None, 0.0, None)]
    assert shipping == [(1, 7.0, True, 2), (2, None, None, None)]


def test_only_zero_quantity_is_out_of_stock(spark):
    inventory = raw(
        spark,
        "raw_inventory",
        "inventory_id sku qty_available reorder_point _ingested_at",
        *[
            (inventory_id, "a", qty, 5, OLD)
            for inventory_id, qty in enumerate([0, -1, 5, None])
        ],
        (0, None, 100, 5, NEW),
    )
    fact = gold.fact_inventory(
        silver.inventory(inventory, raw(spark, "raw_products")), AS_OF
    )
    statuses = ["Out of Stock", "Low Stock", "In Stock", "In Stock"]
    assert collect_sorted(fact, "inventory_id", "stock_status") == list(
        enumerate(statuses)
    )


def test_mismatch_flag_requires_non_null_quantities_and_does_not_overflow(spark):
    transactions = raw(
        spark,
        "raw_inventory_transactions",
        "txn_id qty_before qty_change qty_after",
        *[(1, 5, -2, 3), (2, 5, -2, 4), (3, 5, None, 4), (4, 2**31 - 1, 1, -(2**31))],
    )
    flagged = silver.inventory_transactions(transactions).filter("qty_mismatch_flag")
    assert collect_sorted(flagged, "txn_id") == [(2,), (4,)]


def test_only_returns_known_to_be_unsellable_are_written_off(spark):
    returns = raw(
        spark,
        "raw_returns",
        "return_id sku qty_returned condition reason_code",
        (1, "a", 2, " like_new ", "changed_mind"),
        (2, "a", 2, "BROKEN", "Damaged"),
        (3, "a", 2, None, " DAMAGED"),
        (4, "unknown", 2, "BROKEN", "WRONG_ITEM"),
    )
    products = silver.products(raw(spark, "raw_products", "sku unit_cost", ("a", 5)))
    mart = gold.kpi_returns(silver.returns(returns), products)
    assert collect_sorted(
        mart, "return_id", "is_resellable", "reason_group", "loss_amount"
    ) == [
        (1, True, "Customer", 0.0),
        (2, False, "Quality", 10.0),
        (3, None, "Other", 0.0),
        (4, False, "Accuracy", None),
    ]


def test_supplier_scores_and_tiers(spark):
    performance = raw(
        spark,
        "raw_supplier_performance",
        "perf_id on_time_rate fill_rate defect_rate",
        *[("1", 1, 1, 0.1), ("2", 1, 0.75, 0), ("3", 0.5, 1, 0), ("4", 1, 1, None)],
    )
    scored = silver.supplier_performance(performance, raw(spark, "raw_suppliers"))
    _, scores, tiers = zip(
        *collect_sorted(scored, "perf_id", "composite_score", "score_tier")
    )
    assert scores == pytest.approx((0.98, 0.9, 0.8, None))
    assert tiers == ("A", "B", "C", "C")


def test_events_with_invalid_timestamps_have_null_date_and_no_hourly_window(spark):
    events = raw(
        spark,
        "raw_iot_events",
        "event_id event_timestamp event_type speed_mph",
        (1, "2025-12-31T22:00:00", "ALERT", 0.25),
        (1, "2025-12-31T22:59:59.999", "alert", 0.0),
        (2, "2025-12-31T22:30:00", None, None),
        (3, "no clock", "ALERT", None),
        (None, "2025-12-31T22:00:00", "ALERT", 9.0),
    )
    metrics = ("total_events", "avg_speed_mph", "alert_rate")
    daily_rows = collect_sorted(telemetry.daily_summary(events), "event_date", *metrics)
    hourly_rows = collect_sorted(
        telemetry.hourly_summary(events), "window_start", *metrics
    )
    assert daily_rows == [(None, 1, None, 1.0), (date(2025, 12, 31), 3, 0.13, 0.3333)]
    assert hourly_rows == [(datetime(2025, 12, 31, 22), 3, 0.13, 0.3333)]
