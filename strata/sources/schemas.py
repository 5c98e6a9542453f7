"""Explicit schemas for the 19 raw sources.

Schema inference is avoided because it needs an extra scan and would parse a zip code like 04618 as
a number. Dates and times remain strings in bronze so that malformed values can still be inspected.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# Metadata columns: the export timestamp, the load timestamp, and the unrounded or tie-breaking
# values needed for incremental updates. The last two are internal and hidden from readers.
INGESTED_AT = "_ingested_at"
LOADED_AT = "_loaded_at"
STATE = "_state"

TEXT = "string"
INT = "int"
BIGINT = "bigint"
DOUBLE = "double"
BOOLEAN = "boolean"
TIMESTAMP = "timestamp"
DATE_TEXT = "date text"
TIME_TEXT = "time text"


@dataclass(frozen=True)
class Source:
    """A raw source schema, with columns in file order: primary key first, export timestamp last.

    The ``optional`` string columns are loaded only from files that contain them.
    """

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The primary key column name."""
        return next(iter(self.columns))

    @property
    def ddl(self) -> str:
        """The schema of the typed records as a DDL string."""
        return ", ".join(
            f"`{column}` {TEXT if data_type in (DATE_TEXT, TIME_TEXT) else data_type}"
            for column, data_type in self.columns.items()
        )

    def columns_of(self, *data_types: str) -> list[str]:
        """Return the names of the columns whose declared type is in ``data_types``."""
        return [
            column
            for column, data_type in self.columns.items()
            if data_type in data_types
        ]


def _source(name: str, /, optional: tuple[str, ...] = (), **columns: str) -> Source:
    return Source(name, {**columns, INGESTED_AT: TIMESTAMP}, optional)


# Loads start in this order, so the slowest sources are listed first.
_DECLARED = (
    _source(
        "raw_iot_events",
        event_id=BIGINT,
        device_id=TEXT,
        device_type=TEXT,
        warehouse_id=TEXT,
        zone=TEXT,
        event_type=TEXT,
        event_timestamp=TIME_TEXT,
        speed_mph=DOUBLE,
        battery_pct=DOUBLE,
        temperature_f=DOUBLE,
        carrying_qty=INT,
    ),
    _source(
        "raw_order_lines",
        line_id=BIGINT,
        order_id=BIGINT,
        sku=TEXT,
        qty_ordered=INT,
        qty_fulfilled=INT,
        qty_backordered=INT,
        unit_price=DOUBLE,
        line_value=DOUBLE,
        fulfilled_date=DATE_TEXT,
        is_backordered=BOOLEAN,
    ),
    _source(
        "raw_inventory_transactions",
        txn_id=BIGINT,
        inventory_id=BIGINT,
        sku=TEXT,
        warehouse_id=TEXT,
        location_id=TEXT,
        txn_type=TEXT,
        reference_id=TEXT,
        reference_type=TEXT,
        qty_change=INT,
        qty_before=INT,
        qty_after=INT,
        txn_timestamp=TIME_TEXT,
        performed_by=TEXT,
    ),
    _source(
        "raw_orders",
        order_id=BIGINT,
        customer_id=TEXT,
        warehouse_id=TEXT,
        order_date=DATE_TEXT,
        required_date=DATE_TEXT,
        order_value=DOUBLE,
        total_lines=INT,
        status=TEXT,
        priority=TEXT,
        channel=TEXT,
    ),
    _source(
        "raw_shipments",
        shipment_id=BIGINT,
        order_id=BIGINT,
        carrier_id=TEXT,
        origin_warehouse_id=TEXT,
        ship_date=DATE_TEXT,
        estimated_delivery=DATE_TEXT,
        actual_delivery=DATE_TEXT,
        status=TEXT,
        shipping_cost=DOUBLE,
        weight_lbs=DOUBLE,
        num_packages=INT,
        is_on_time=BOOLEAN,
    ),
    _source(
        "raw_labor_shifts",
        shift_id=BIGINT,
        employee_id=TEXT,
        warehouse_id=TEXT,
        zone_assigned=TEXT,
        shift_type=TEXT,
        shift_date=DATE_TEXT,
        hours_worked=DOUBLE,
        picks_completed=INT,
        units_processed=INT,
    ),
    _source(
        "raw_dock_activity",
        dock_id=BIGINT,
        warehouse_id=TEXT,
        carrier_id=TEXT,
        shipment_id=BIGINT,
        activity_type=TEXT,
        arrived_at=TIME_TEXT,
        departed_at=TIME_TEXT,
        duration_minutes=INT,
        num_pallets=INT,
    ),
    _source(
        "raw_inventory",
        inventory_id=BIGINT,
        sku=TEXT,
        warehouse_id=TEXT,
        location_id=TEXT,
        qty_on_hand=INT,
        qty_reserved=INT,
        qty_available=INT,
        qty_in_transit=INT,
        unit_cost=DOUBLE,
        reorder_point=INT,
        last_counted_at=TIME_TEXT,
        last_received_at=TIME_TEXT,
    ),
    _source(
        "raw_purchase_orders",
        po_id=TEXT,
        supplier_id=TEXT,
        sku=TEXT,
        warehouse_id=TEXT,
        po_date=DATE_TEXT,
        expected_delivery=DATE_TEXT,
        actual_delivery=DATE_TEXT,
        status=TEXT,
        qty_ordered=INT,
        unit_cost=DOUBLE,
        total_cost=DOUBLE,
        is_on_time=BOOLEAN,
    ),
    _source(
        "raw_supplier_performance",
        perf_id=TEXT,
        supplier_id=TEXT,
        on_time_rate=DOUBLE,
        fill_rate=DOUBLE,
        defect_rate=DOUBLE,
        avg_lead_days=DOUBLE,
        score=DOUBLE,
        total_pos=INT,
        on_time_deliveries=INT,
        period_month=INT,
        period_year=INT,
        month_label=TEXT,
    ),
    _source(
        "raw_returns",
        return_id=BIGINT,
        order_id=BIGINT,
        sku=TEXT,
        return_date=DATE_TEXT,
        restock_date=DATE_TEXT,
        qty_returned=INT,
        refund_amount=DOUBLE,
        reason_code=TEXT,
        condition=TEXT,
        disposition=TEXT,
    ),
    _source(
        "raw_customers",
        customer_id=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        phone=TEXT,
        segment=TEXT,
        account_status=TEXT,
        credit_limit=DOUBLE,
        city=TEXT,
        state=TEXT,
        region=TEXT,
        country=TEXT,
        created_date=DATE_TEXT,
    ),
    _source(
        "raw_locations",
        location_id=TEXT,
        warehouse_id=TEXT,
        zone=TEXT,
        aisle=TEXT,
        bay=TEXT,
        level=TEXT,
        position=TEXT,
        location_type=TEXT,
        max_weight_kg=DOUBLE,
        max_volume_cuft=DOUBLE,
        is_active=BOOLEAN,
    ),
    _source(
        "raw_products",
        sku=TEXT,
        product_name=TEXT,
        category=TEXT,
        subcategory=TEXT,
        supplier_id=TEXT,
        unit_cost=DOUBLE,
        unit_price=DOUBLE,
        weight_kg=DOUBLE,
        length_cm=DOUBLE,
        width_cm=DOUBLE,
        height_cm=DOUBLE,
        reorder_point=INT,
        reorder_qty=INT,
        lead_time_days=INT,
        is_hazmat=BOOLEAN,
        is_perishable=BOOLEAN,
    ),
    _source(
        "raw_employees",
        employee_id=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        role=TEXT,
        warehouse_id=TEXT,
        shift=TEXT,
        hire_date=DATE_TEXT,
        hourly_rate=DOUBLE,
        is_active=BOOLEAN,
    ),
    _source(
        "raw_suppliers",
        supplier_id=TEXT,
        company_name=TEXT,
        contact_name=TEXT,
        email=TEXT,
        phone=TEXT,
        address=TEXT,
        city=TEXT,
        country=TEXT,
        payment_terms=TEXT,
        lead_time_days=INT,
        reliability_score=DOUBLE,
        is_preferred=BOOLEAN,
        since_date=DATE_TEXT,
    ),
    _source(
        "raw_date_dim",
        date_key=INT,
        full_date=DATE_TEXT,
        day_of_week=INT,
        day_name=TEXT,
        week_num=INT,
        month_num=INT,
        month_name=TEXT,
        quarter=INT,
        year=INT,
        fiscal_period=TEXT,
        is_weekend=BOOLEAN,
        is_holiday=BOOLEAN,
    ),
    _source(
        "raw_warehouses",
        warehouse_id=TEXT,
        name=TEXT,
        region=TEXT,
        address=TEXT,
        city=TEXT,
        state=TEXT,
        zip=TEXT,
        capacity_sqft=INT,
        num_docks=INT,
        num_zones=INT,
        manager_name=TEXT,
        phone=TEXT,
        is_active=BOOLEAN,
        optional=("country", "manager_id"),
    ),
    _source(
        "raw_carriers",
        carrier_id=TEXT,
        carrier_name=TEXT,
        service_level=TEXT,
        avg_transit_days=INT,
        cost_per_lb=DOUBLE,
        tracking_url=TEXT,
        is_active=BOOLEAN,
        contract_start=DATE_TEXT,
        contract_end=DATE_TEXT,
        account_number=TEXT,
    ),
)

SOURCES = {source.name: source for source in _DECLARED}
