"""Business rules for the gold tables. Each table's rules are evaluated in a single scan."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import verdict
from strata.operators.joins import flag_key_exists
from strata.operators.unions import union_all
from strata.plans.catalog import TableProvider, open_tables
from strata.quality.audits import check_report
from strata.session import map_concurrently


@dataclass(frozen=True)
class TableRules:
    """Validation rules for one table.

    ``must_hold`` maps a rule name to a SQL predicate. As in a CHECK constraint, false is a
    violation and null is not. ``must_exist`` maps a rule name to a foreign key column and its
    parent table; a null foreign key is a violation.
    """

    table: str
    key: str
    must_hold: Mapping[str, str]
    must_exist: Mapping[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        """All rule names for this table."""
        return [*self.must_hold, *self.must_exist]

    def breaches(self, tables: TableProvider) -> DataFrame:
        """Return each row's ``row_key`` and one boolean violation flag per rule."""
        flagged = self._flagged(tables.read(self.table), tables)
        return flagged.selectExpr(f"string({self.key}) AS row_key", *self.names)

    def with_broken_rules(self, df: DataFrame, tables: TableProvider) -> DataFrame:
        """Add a ``broken_rules`` column listing the rules each row violates."""
        violations = F.array_compact(
            F.array(*(F.when(F.col(rule), rule) for rule in self.names))
        )
        return self._flagged(df, tables).select(
            *df.columns, violations.alias("broken_rules")
        )

    def _flagged(self, df: DataFrame, tables: TableProvider) -> DataFrame:
        for rule, (column, parent) in self.must_exist.items():
            df = flag_key_exists(
                df, column, tables.read(parent, column), f"meets_{rule}"
            )
        return df.selectExpr(
            "*",
            *(
                f"({condition}) IS FALSE AS {rule}"
                for rule, condition in self.must_hold.items()
            ),
            *(f"NOT meets_{rule} AS {rule}" for rule in self.must_exist),
        )


RULES = (
    TableRules(
        "gold_fact_orders",
        key="order_id",
        must_hold={
            "no_negative_order_value": "order_value >= 0",
            "fulfillment_rate_range": "avg_fulfillment_rate BETWEEN 0 AND 1",
            "no_null_customer_id": "customer_id IS NOT NULL",
            "no_null_date_key": "date_key IS NOT NULL",
            "date_key_format": "length(string(date_key)) = 8",
        },
        must_exist={
            "referential_integrity_customer": ("customer_id", "gold_dim_customer"),
            "referential_integrity_date": ("date_key", "gold_dim_date"),
        },
    ),
    TableRules(
        "gold_fact_inventory",
        key="inventory_id",
        must_hold={"no_negative_inventory_value": "inventory_value >= 0"},
    ),
    TableRules(
        "gold_kpi_supplier",
        key="perf_id",
        must_hold={"supplier_score_range": "composite_score BETWEEN 0 AND 1"},
    ),
    TableRules(
        "gold_fact_labor",
        key="shift_id",
        must_hold={"positive_labor_cost": "labor_cost > 0"},
    ),
)


def count_violations(
    tables: TableProvider, rules: tuple[TableRules, ...] = RULES
) -> DataFrame:
    """Return the ``violations`` count and ``status`` of each rule, with passing rules first."""

    def count_table_violations(table_rules: TableRules) -> DataFrame:
        return (
            table_rules.breaches(tables)
            .selectExpr(*(f"count_if({rule}) AS {rule}" for rule in table_rules.names))
            .unpivot([], table_rules.names, "rule", "violations")
            .withColumn("status", verdict("violations = 0", "PASS", "FAIL"))
        )

    return check_report(
        map_concurrently(tables.spark, count_table_violations, rules),
        F.desc("status"),
        "rule",
    )


def business_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each business rule's violations: ranges, missing values, key format and orphans."""
    return count_violations(open_tables(spark, data_dir))


def violating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gold table violations by rule and row key so they can be corrected at the source."""
    tables = open_tables(spark, data_dir)

    def list_table_violations(table_rules: TableRules) -> DataFrame:
        return (
            table_rules.breaches(tables)
            .unpivot("row_key", table_rules.names, "rule", "is_broken")
            .filter("is_broken")
            .select("rule", F.lit(table_rules.table).alias("tbl"), "row_key")
        )

    return union_all(map_concurrently(spark, list_table_violations, RULES))
