"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata.jobs import layers
from strata.jobs.changes import compare_gold_loads
from strata.jobs.daily import run_daily
from strata.jobs.incremental import run_audited_incremental_load, run_incremental_load
from strata.jobs.maintenance import optimize
from strata.jobs.release import Releases, release_gold
from strata.jobs.tables import rebuild
from strata.models import demand, device_usage, dock_time, late_delivery
from strata.operators.layout import MEBIBYTE
from strata.plans.catalog import GOLD_TABLES, SILVER_TABLES
from strata.quality import gate, profiling, reconciliation, rules
from strata.reports import (
    delivery,
    fleet,
    operations,
    restatements,
    sales,
    slotting,
    stock,
)
from strata.session import session_builder
from strata.sources.lakehouse import Lakehouse
from strata.sources.raw import UNLIMITED_FILE_AGE
from strata.streaming import alerts, devices, hourly, intake, runtime

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

STREAMS = {
    "event-log": intake.start_event_log,
    "hourly": hourly.start_hourly_rollup,
    "live-hours": hourly.start_live_hours,
    "dedup": intake.start_deduplication,
    "quarantine": intake.start_quarantine,
    "region-alerts": alerts.start_region_alerts,
    "device-state": devices.start_device_state,
    "device-sessions": devices.start_device_sessions,
}

# Each report takes a session and a directory. Its other parameters become subcommand options.
REPORTS = (
    gate.row_count_checks,
    gate.export_freshness_checks,
    rules.business_rule_checks,
    rules.violating_rows,
    profiling.raw_key_audit,
    profiling.unreadable_date_audit,
    profiling.unreadable_field_audit,
    profiling.heavy_keys,
    reconciliation.star_orphan_audit,
    reconciliation.order_line_reconciliation,
    reconciliation.inventory_ledger_reconciliation,
    reconciliation.telemetry_reconciliation,
    sales.headline_kpis,
    sales.revenue_by_segment_month,
    sales.revenue_to_date_by_warehouse,
    sales.margin_by_category_tier,
    sales.top_skus_per_warehouse,
    sales.active_customer_estimates,
    sales.return_loss_by_reason,
    sales.sku_return_rate,
    restatements.product_price_history,
    restatements.margin_restatement,
    restatements.revenue_restatement,
    delivery.on_time_in_full,
    delivery.order_backlog_by_day,
    delivery.carrier_scorecard,
    delivery.shipping_percentiles,
    stock.stock_health_by_warehouse,
    stock.replenishment_needs,
    stock.stock_days_of_cover,
    stock.month_end_balances,
    stock.location_utilization,
    stock.supplier_scorecard,
    operations.warehouse_daily_scorecard,
    operations.labor_productivity,
    operations.dock_throughput_by_hour,
    operations.dock_peak_occupancy,
    slotting.sku_abc_classes,
    slotting.sku_pair_affinity,
    slotting.sku_slotting_groups,
    fleet.latest_windows,
    fleet.alert_summary,
    fleet.batch_vs_stream,
    dock_time.dock_duration_model,
    late_delivery.late_delivery_scores,
    demand.warehouse_demand_forecast,
    device_usage.device_usage_clusters,
)

_MAX_DISPLAY_ROWS = 100
_PROGRESS_INTERVAL_SECONDS = 60


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if the quality gate fails."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("strata").setLevel(logging.INFO)
    spark = session_builder(f"strata {args.command}").getOrCreate()
    try:
        result = args.run(spark, args)
    except gate.DataQualityError as error:
        logger.error("The quality gate has failed the run: %s", error)
        return 1
    if getattr(args, "output", None):
        result.write.parquet(args.output)
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _daily(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load bronze, silver and gold from raw files, then run the quality gate."""
    return run_daily(
        spark, args.raw, args.lake, args.as_of, not args.warn_only, args.run_id
    )


def _bronze(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the bronze tables from raw files."""
    return layers.ingest_bronze(spark, args.raw, args.lake)


def _silver(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the silver tables from bronze."""
    return layers.transform_silver(
        spark, Lakehouse.open(spark, args.lake).path, args.as_of
    )


def _gold(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the gold tables from silver."""
    return layers.build_gold(spark, Lakehouse.open(spark, args.lake).path, args.as_of)


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the quality gate on the stored gold tables."""
    return gate.validate(spark, args.lake, not args.warn_only)


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild one silver or gold table from its upstream tables."""
    rebuild(
        spark,
        Lakehouse.open(spark, args.lake).path,
        args.table,
        args.as_of,
        clustered=True,
    )


def _increment(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Incrementally load newly exported records between daily loads."""
    if args.totals:
        return run_audited_incremental_load(spark, args.raw, args.lake, args.delivery)
    updated_tables = run_incremental_load(spark, args.raw, args.lake, args.delivery)
    logger.info("Up to date: %s", ", ".join(updated_tables) or "nothing")
    return None


def _release(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Release gold to consumers, excluding rule violations, if it passes the quality gate."""
    return release_gold(spark, Lakehouse.open(spark, args.lake).path, args.as_of)


def _rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back to the previous gold release."""
    release = Releases(Lakehouse.open(spark, args.lake)).roll_back()
    logger.info("The current release is %s", release.path)


def _changes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Diff the gold tables against an earlier lakehouse, then write and count the changed rows."""
    return compare_gold_loads(spark, args.earlier, args.lake, args.changes)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a telemetry stream until it is stopped, or once over the pending files."""

    def start_query(
        events: DataFrame, lake: Lakehouse, interval: str | None
    ) -> StreamingQuery:
        if args.max_clock_lead is not None:
            events = intake.drop_future_events(
                events, timedelta(minutes=args.max_clock_lead)
            )
        return STREAMS[args.job](events, lake, interval)

    lake = Lakehouse(spark, args.lake)
    max_file_age = timedelta(days=args.max_file_age)
    if args.once:
        query = start_query(
            runtime.read_events(spark, args.data, None, max_file_age), lake, None
        )
    else:
        trigger_args = args.interval, args.files_per_trigger
        query = runtime.start_with_catch_up(
            start_query, args.data, lake, *trigger_args, max_file_age
        )
    try:
        while not query.awaitTermination(_PROGRESS_INTERVAL_SECONDS):
            logger.info("%s", runtime.get_progress(query))
    finally:
        query.stop()


def _dropped(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the late events dropped by the hourly stream."""
    return hourly.dropped_events(spark, args.lake)


def _optimize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact and cluster tables. Stop any stream that writes to them first."""
    target_file_bytes = args.file_mib * MEBIBYTE if args.file_mib else None
    optimize(Lakehouse.open(spark, args.lake), args.tables, target_file_bytes)


def _expired(spark: SparkSession, args: argparse.Namespace) -> None:
    """List paths that no table has referenced for a week, so they can be cleaned up."""
    lake = Lakehouse.open(spark, args.lake)
    for name in lake.table_names():
        for path in lake.table(name).expired_paths():
            print(path)


def _register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the tables as bronze, silver and gold views, refreshed on every later write."""
    Lakehouse.open(spark, args.lake).register_views()


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Register the views and run a Spark SQL query over them."""
    _register(spark, args)
    return spark.sql(args.query)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run an audit, a report or a model."""
    options = {name: getattr(args, name) for name in _get_report_options(args.report)}
    if not args.released:
        return args.report(spark, args.data, **options)
    release = Releases(Lakehouse.open(spark, args.data)).current()
    if release is None:
        raise FileNotFoundError(f"No gold of {args.data} has been released")
    return args.report(spark, release.path, **options)


def _moment(text: str) -> datetime:
    parsed = (
        datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)
    )
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


_ARGUMENTS = {
    "raw": {"help": "folder of raw CSV files or of a Parquet export"},
    "lake": {"help": "root folder of the lakehouse"},
    "data": {"help": "a lakehouse, or a folder of raw data"},
    "earlier": {"help": "root folder of the lakehouse or release to compare with"},
    "changes": {"help": "root folder under which the changed rows are stored"},
    "table": {"choices": [*SILVER_TABLES, *GOLD_TABLES], "metavar": "table"},
    "tables": {"nargs": "+"},
    "job": {"choices": list(STREAMS)},
    "query": {},
    "--as-of": {
        "type": _moment,
        "default": "now",
        "help": "UTC time that ages count from",
    },
    "--warn-only": {
        "action": "store_true",
        "help": "let failed checks pass with a warning",
    },
    "--run-id": {
        "help": "skip the tables that an attempt with the same id has finished"
    },
    "--delivery": {
        "help": "name by which a repeat is known; by default a digest of the files"
    },
    "--totals": {
        "action": "store_true",
        "help": "show each table's rows per day, before and after",
    },
    "--released": {
        "action": "store_true",
        "help": "read the released gold tables only",
    },
    "--max-file-age": {
        "type": int,
        "default": UNLIMITED_FILE_AGE.days,
        "help": "skip files so many days old",
    },
    "--interval": {"default": runtime.TRIGGER_INTERVAL, "help": "time between batches"},
    "--files-per-trigger": {"type": int, "default": runtime.FILES_PER_TRIGGER},
    "--once": {
        "action": "store_true",
        "help": "take all waiting files as one batch and stop",
    },
    "--max-clock-lead": {
        "type": int,
        "help": "skip events dated so many minutes after export",
    },
    "--file-mib": {
        "type": int,
        "help": "target file size; by default it grows with the table",
    },
    "--output": {
        "help": "new folder for the whole result as Parquet, instead of showing it"
    },
}

_COMMANDS: dict[str, tuple[Command, str]] = {
    "daily": (_daily, "raw lake --as-of --warn-only --run-id"),
    "bronze": (_bronze, "raw lake"),
    "silver": (_silver, "lake --as-of"),
    "gold": (_gold, "lake --as-of"),
    "validate": (_validate, "lake --warn-only"),
    "rebuild": (_rebuild, "lake table --as-of"),
    "increment": (_increment, "raw lake --delivery --totals"),
    "release": (_release, "lake --as-of"),
    "rollback": (_rollback, "lake"),
    "changes": (_changes, "earlier lake changes"),
    "stream": (
        _stream,
        "job data lake --interval --files-per-trigger --once --max-clock-lead --max-file-age",
    ),
    "dropped": (_dropped, "lake --output"),
    "optimize": (_optimize, "lake tables --file-mib"),
    "expired": (_expired, "lake"),
    "register": (_register, "lake"),
    "sql": (_sql, "lake query --output"),
}

_OPTION_TYPES = {int: int, str: str, date: date.fromisoformat, datetime: _moment}


def _get_report_options(report: Callable[..., DataFrame]) -> dict[str, object]:
    """Return the report parameters that are exposed as CLI options, with their defaults."""
    parameters = inspect.signature(report).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if type(param.default) in _OPTION_TYPES
    }


def _build_help_kwargs(func: Callable[..., object]) -> dict[str, str]:
    text = inspect.getdoc(func).replace("``", "")
    return {"help": text.splitlines()[0].replace("%", "%%"), "description": text}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each command's docstring as its help text."""
    parser = argparse.ArgumentParser(
        "strata", description="A lakehouse for warehouse operations."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(name, **_build_help_kwargs(handler))
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    report_parser = subparsers.add_parser("report", **_build_help_kwargs(_report))
    report_subparsers = report_parser.add_subparsers(required=True, metavar="name")
    for report in REPORTS:
        subparser = report_subparsers.add_parser(
            report.__name__, **_build_help_kwargs(report)
        )
        subparser.set_defaults(run=_report, report=report)
        for argument in ("data", "--released", "--output"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        for name, default in _get_report_options(report).items():
            option = f"--{name.replace('_', '-')}"
            inferred_kwargs = {"type": _OPTION_TYPES[type(default)], "default": default}
            subparser.add_argument(option, **_ARGUMENTS.get(option, inferred_kwargs))
    return parser
