"""Release gold tables to consumers only after they pass the quality gate (write-audit-publish).

Rows that satisfy all business rules are staged in a separate candidate lakehouse. If the candidate
passes the gate, a single pointer update publishes all 12 tables atomically.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.load import Load, get_table_layout
from strata.operators.layout import rebalance
from strata.operators.unions import union_all
from strata.plans.catalog import DEFAULT_AS_OF, GOLD_TABLES
from strata.quality.audits import count_keys
from strata.quality.gate import DataQualityError, validate
from strata.quality.rules import RULES
from strata.session import cached, map_concurrently
from strata.sources.lakehouse import Lakehouse
from strata.sources.schemas import STATE
from strata.sources.table import Table

logger = logging.getLogger(__name__)

_RULES_BY_TABLE = {rules.table: rules for rules in RULES}


class Releases:
    """Stores a lakehouse's validated gold releases and the latest attempt's ``quarantine``."""

    def __init__(self, lake: Lakehouse) -> None:
        self._spark = lake.spark
        self._path = f"{lake.path}/releases"
        self._pointer = Table(lake.spark, f"{self._path}/current")
        self.quarantine = Lakehouse(lake.spark, f"{self._path}/quarantine")

    def current(self) -> Lakehouse | None:
        """Return the current release, or None if nothing has been published."""
        return (
            self._named(self._pointer.read().first().name)
            if self._pointer.exists()
            else None
        )

    def new_candidate(self) -> Lakehouse:
        """Return an empty staging lakehouse that is not yet visible to readers."""
        return self._named(f"candidate-{uuid.uuid4().hex}")

    def publish(self, candidate: Lakehouse) -> None:
        """Make a candidate the current release."""
        name = candidate.path.rpartition("/")[2]
        self._point_at(
            name, [release for release in self._history() if release != name]
        )

    def roll_back(self) -> Lakehouse:
        """Roll back to the previous release and return it.

        All tables switch atomically and no data is copied. Each call goes back one more release. If
        there is none, or it is missing a table, this raises and the current release is unchanged.
        """
        prior_releases = self._history()[:-1]
        if not prior_releases:
            raise FileNotFoundError(f"There is no earlier release in {self._path}")
        previous = self._named(prior_releases[-1])
        if missing := [
            name for name in GOLD_TABLES if not previous.table(name).exists()
        ]:
            raise FileNotFoundError(f"{previous.path} lacks {', '.join(missing)}")
        self._point_at(prior_releases[-1], prior_releases[:-1])
        return previous

    def _history(self) -> list[str]:
        """Return release names from oldest to current, excluding any that were rolled back."""
        if not self._pointer.exists():
            return []
        prior_releases = self._pointer.version().marks.get("earlier", "")
        return [*prior_releases.split(), self._pointer.read().first().name]

    def _point_at(self, name: str, prior_releases: list[str]) -> None:
        pointer_df = self._spark.sql("SELECT :name AS name", {"name": name})
        self._pointer.overwrite(pointer_df, earlier=" ".join(prior_releases))

    def _named(self, name: str) -> Lakehouse:
        return Lakehouse(self._spark, f"{self._path}/{name}")


def release_gold(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Quarantine gold rows that violate a rule, and release the rest if they pass the quality gate.

    Quarantined rows are stored in full with their ``broken_rules``, and quarantining does not
    cascade to related rows. Load timestamps are preserved, so stale gold is blocked. Gold tables
    missing from ``data_dir`` are loaded first. Returns the built, quarantined and released row
    counts per table, along with the ``outcome``.
    """
    load = Load.from_folder(spark, data_dir, as_of)
    load.ensure(GOLD_TABLES)
    source_lake = load.lake
    releases = Releases(load.lake)
    candidate = releases.new_candidate()

    def stage_table(name: str, df: DataFrame) -> None:
        layout = get_table_layout(name)
        with layout.arranged(df) as output_df:
            candidate.table(name).overwrite(output_df, layout.partition_by)

    def quarantine_and_stage(name: str) -> None:
        df = source_lake.table(name).read().drop(STATE)
        if name not in _RULES_BY_TABLE:
            stage_table(name, df)
            return
        with cached(
            _RULES_BY_TABLE[name].with_broken_rules(df, source_lake)
        ) as checked_df:
            is_invalid = F.size("broken_rules") > 0
            releases.quarantine.table(name).overwrite(
                rebalance(checked_df.filter(is_invalid))
            )
            stage_table(name, checked_df.filter(~is_invalid).drop("broken_rules"))

    map_concurrently(spark, quarantine_and_stage, GOLD_TABLES)
    try:
        validate(spark, candidate.path)
    except DataQualityError as error:
        logger.warning("Gold is not released: %s", error)
        return _build_release_report(source_lake, releases, "BLOCKED")
    releases.publish(candidate)
    return _build_release_report(source_lake, releases, "RELEASED")


def _build_release_report(
    source_lake: Lakehouse, releases: Releases, outcome: str
) -> DataFrame:
    metrics = {
        "built_rows": (source_lake, GOLD_TABLES),
        "held_rows": (releases.quarantine, _RULES_BY_TABLE),
        "released_rows": (releases.current(), GOLD_TABLES),
    }
    count_dfs = (
        count_keys(lake.spark, lake.read, names).selectExpr(
            "tbl", "rows", f"'{metric}' AS place"
        )
        for metric, (lake, names) in metrics.items()
        if lake is not None
    )
    totals = (
        F.expr(f"sum(if(place = '{metric}', rows, 0)) AS {metric}")
        for metric in metrics
    )
    return (
        union_all(count_dfs)
        .groupBy("tbl")
        .agg(*totals, F.lit(outcome).alias("outcome"))
    )
