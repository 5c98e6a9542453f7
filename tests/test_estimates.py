"""Test sketches against exact counts and models against held-out outcomes."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from strata.models import demand, device_usage, late_delivery
from strata.plans.catalog import open_tables
from strata.quality import profiling
from strata.reports import delivery, sales
from strata.sources.raw import open_raw
from tests.compare import collect_sorted
from tests.exports import generate_edge_case_records, records, write_export


@pytest.fixture(params=["sample", "odd"])
def export(request, samples, odd_export):
    return odd_export if request.param == "odd" else str(samples / "sf0.1")


def assert_heavy_keys_are_found(spark, export):
    report_rows = collect_sorted(profiling.heavy_keys(spark, export))
    for table_name, column in profiling.SKEW_PRONE_COLUMNS.items():
        values_df = open_raw(spark, export).records(table_name).select(column).dropna()
        counts = Counter(value for (value,) in collect_sorted(values_df))
        total = counts.total()
        heavy_keys = {row[2]: row[3:] for row in report_rows if row[0] == table_name}
        assert {
            value for value, count in counts.items() if count >= total / 100
        } <= set(heavy_keys)
        for value, (estimate, total_values) in heavy_keys.items():
            assert total_values == total
            assert abs(estimate - counts[value]) <= total / 200 <= counts[value]


def test_heavy_key_estimates_are_within_error_bounds(spark, export):
    assert_heavy_keys_are_found(spark, export)


def test_finds_heavy_keys_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    devices = ["one percent"] * 300 + ["rarer"] * 149 + [f"D{i}" for i in range(29_551)]
    events = records("device_id", *((device,) for device in devices))
    assert_heavy_keys_are_found(spark, write_export(tmp_path, raw_iot_events=events))


def test_active_customer_estimates_are_within_tolerance(spark, export):
    tables = open_tables(spark, export)
    skus_by_order = defaultdict(set)
    for order, sku in collect_sorted(
        tables.read("silver_order_lines", "order_id", "sku")
    ):
        skus_by_order[order].add(sku)
    exact_ids = defaultdict(lambda: (set(), set(), set()))
    orders = tables.read(
        "silver_orders", "warehouse_id", "order_month", "order_id", "customer_id"
    )
    for warehouse, month, order, customer in collect_sorted(
        orders.dropna(subset=orders.columns[:2])
    ):
        for period in (month, "all"):
            for ids, new_ids in zip(
                exact_ids[warehouse, period],
                ({order}, {customer}, skus_by_order[order]),
            ):
                ids |= new_ids - {None}

    result = collect_sorted(sales.active_customer_estimates(spark, export))
    estimates = {row[:2]: row[2:] for row in result}
    assert estimates.keys() == exact_ids.keys()
    for group, (order_count, *distinct_counts) in estimates.items():
        assert order_count == len(exact_ids[group][0])
        assert distinct_counts == pytest.approx(
            [len(ids) for ids in exact_ids[group][1:]], rel=0.03
        )


def test_shipping_percentiles_are_within_rank_tolerance(spark, export):
    shipments = (
        open_tables(spark, export).read("silver_shipments").dropna(subset="carrier_id")
    )
    values = defaultdict(list)
    for row in shipments.selectExpr(
        "*", "datediff(actual_delivery, ship_date) AS days"
    ).collect():
        for measure, value in (
            ("cost_per_lb", row.cost_per_lb),
            ("days_in_transit", row.days),
        ):
            if value is not None:
                values[row.carrier_id, measure].append(value)

    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted(delivery.shipping_percentiles(spark, export))
    }
    assert estimates.keys() == values.keys()
    for group, (count, *quantiles) in estimates.items():
        sorted_values = sorted(values[group])
        tolerance = 0.002 * count + 1
        assert count == len(sorted_values)
        for probability, estimate in zip(delivery.QUANTILES.values(), quantiles):
            min_rank = bisect_left(sorted_values, estimate) + 1
            max_rank = bisect_right(sorted_values, estimate)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_devices_are_assigned_to_nearest_centroid(spark, export):
    rows = collect_sorted(device_usage.device_usage_clusters(spark, export))
    events = open_tables(spark, export).read("raw_iot_events", "device_id")
    assert [row[:1] for row in rows] == collect_sorted(events.dropna().distinct())

    features, clusters = np.array([row[1:-1] for row in rows]), np.array(
        [row[-1] for row in rows]
    )
    features /= features.std(axis=0)
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [features[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    nearest_clusters = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_clusters == clusters).mean() >= 0.99


def test_clustering_handles_single_device(spark, tmp_path):
    events = records("event_id device_id event_type", (1, "D", "ALERT"), (1, "D", None))
    export = write_export(tmp_path, raw_iot_events=events)
    assert collect_sorted(device_usage.device_usage_clusters(spark, export)) == [
        ("D", 0.5, 0, 0, 0, 0)
    ]


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_late_delivery_model_outperforms_base_rate(spark, samples, sample):
    export = str(samples / sample)
    history_df = (
        open_tables(spark, export)
        .read("silver_shipments")
        .filter("ship_date < '2025-07-01'")
    )
    base_rate = history_df.selectExpr("avg(int(NOT is_on_time))").first()[0]
    model_brier_score, baseline_brier_score = (
        late_delivery.late_delivery_scores(spark, export)
        .selectExpr(
            *(
                f"avg(pow(int(was_late) - {p}, 2))"
                for p in ("late_probability", base_rate)
            )
        )
        .first()
    )
    assert model_brier_score <= 0.9 * baseline_brier_score


def test_edge_case_shipments_are_scored_without_label_leakage(spark, tmp_path):
    def score_shipments(is_on_time):
        shipments = [
            {**row, "shipment_id": shipment_id}
            | (
                {"is_on_time": is_on_time}
                if (row["ship_date"] or "").strip() >= "2025-07"
                else {}
            )
            for shipment_id, row in enumerate(
                generate_edge_case_records()["raw_shipments"]
            )
        ]
        export = write_export(tmp_path / str(is_on_time), raw_shipments=shipments)
        return [
            row[-1]
            for row in collect_sorted(late_delivery.late_delivery_scores(spark, export))
        ]

    on_time_scores = score_shipments(True)
    assert on_time_scores and all(0 < probability < 1 for probability in on_time_scores)
    assert score_shipments(False) == pytest.approx(on_time_scores, abs=1e-6)


def test_demand_forecast_outperforms_historical_mean(spark, samples):
    export = str(samples / "sf0.1")
    start = demand.DEFAULT_HISTORY_START
    stop = demand.DEFAULT_FORECAST_START
    orders = collect_sorted(
        open_tables(spark, export).read("silver_orders"), "warehouse_id", "order_date"
    )
    daily_counts = Counter(orders)
    history_counts = Counter(
        warehouse for warehouse, day in orders if day and start <= day < stop
    )

    forecast = collect_sorted(demand.warehouse_demand_forecast(spark, export))
    assert len(forecast) == 61 * len({warehouse for warehouse, *_ in forecast})
    assert all(
        actual == daily_counts[warehouse, day] for warehouse, day, actual, _ in forecast
    )
    model_sse = sum((actual - predicted) ** 2 for *_, actual, predicted in forecast)
    baseline_sse = sum(
        (actual - history_counts[warehouse] / (stop - start).days) ** 2
        for warehouse, _, actual, _ in forecast
    )
    assert model_sse <= 0.8 * baseline_sse


def test_forecast_ignores_orders_in_forecast_horizon(spark, tmp_path):
    def run_forecast(*future_days):
        days = ["2024-10-15", "2025-10-30", "2025-10-31", "N/A", *future_days]
        orders = [("W", order_id, day) for order_id, day in enumerate(days)]
        export = write_export(
            tmp_path / str(len(days)),
            raw_orders=records("warehouse_id order_id order_date", *orders),
            raw_warehouses=records("warehouse_id", ("W",), ("idle",)),
        )
        return [
            row[-1]
            for row in collect_sorted(demand.warehouse_demand_forecast(spark, export))
        ]

    baseline = run_forecast()
    assert len(baseline) == 2 * 61
    assert all(math.isfinite(predicted) and predicted >= 0 for predicted in baseline)
    assert run_forecast(*["2025-11-01"] * 50) == baseline


def test_network_forecast_captures_weekly_and_yearly_seasonality():
    start = date(2025, 11, 1)

    def get_order_count(day):
        return (50 if day.weekday() == 6 else 100) * (2 if day.month == 12 else 1)

    history = {
        day: get_order_count(day)
        for day in (start - timedelta(offset) for offset in range(1, 701))
    }
    days = [start + timedelta(offset) for offset in range(61)]
    forecast = dict(zip(days, demand.forecast_network(history, start, days[-1])))
    for day in (
        date(2025, 11, 9),
        date(2025, 11, 12),
        date(2025, 12, 14),
        date(2025, 12, 17),
    ):
        assert forecast[day] == pytest.approx(get_order_count(day), rel=0.02)
