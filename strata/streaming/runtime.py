"""Shared streaming utilities: the event source, triggers and exactly-once write checks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata.jobs.maintenance import compact
from strata.operators.layout import rebalance
from strata.sources.lakehouse import Lakehouse
from strata.sources.raw import UNLIMITED_FILE_AGE, open_raw, stream_reader
from strata.sources.schemas import SOURCES
from strata.sources.table import Table, with_loaded_at

EVENTS = SOURCES["raw_iot_events"]

# The append-only bronze event table and the name prefix of its per-batch folders.
# The daily load fully overwrites ``raw_iot_events``, so that table cannot be a streaming source.
EVENT_LOG = "raw_iot_event_log"
DELIVERY_PREFIX = "load=delivery-"

# Default trigger settings for long-running jobs.
TRIGGER_INTERVAL = "5 minutes"
FILES_PER_TRIGGER = 1

# Compact a streaming sink after this many batches (four hours at the default trigger interval).
BATCHES_PER_COMPACTION = 48


@dataclass(frozen=True)
class Batch:
    """A micro-batch identifier. ``stream_id`` is stable for the lifetime of the checkpoint."""

    stream_id: str
    number: int

    @property
    def marks(self) -> dict[str, int | str]:
        """The commit metadata to publish with the batch's rows."""
        return {"stream": self.stream_id, "batch": self.number}

    def is_pending(self, table: Table) -> bool:
        """Return whether this batch still needs to be written to ``table``.

        Spark replays the last batch if it stopped before committing it to the checkpoint. The
        table's marks show whether the first attempt succeeded. Raises ``RuntimeError`` if the
        stream has lost its checkpoint, since it would count every event again.
        """
        committed = table.version().marks
        if committed.get("stream", self.stream_id) != self.stream_id:
            raise RuntimeError(
                f"{table.path} was written by a stream with another checkpoint"
            )
        return self.number > committed.get("batch", -1)


def read_events(
    spark: SparkSession,
    data_dir: str,
    files_per_trigger: int | None = FILES_PER_TRIGGER,
    max_file_age: timedelta = UNLIMITED_FILE_AGE,
) -> DataFrame:
    """Stream the event log if ``data_dir`` is a lakehouse, otherwise the raw event files in it."""
    lake = Lakehouse(spark, data_dir)
    reader = stream_reader(spark, files_per_trigger, max_file_age)
    if not lake.exists():
        return open_raw(spark, data_dir).stream(EVENTS.name, reader)
    # Compacted folders do not match this prefix, so consumers never read an event twice.
    return reader.schema(EVENTS.ddl).parquet(
        f"{lake.table(EVENT_LOG).path}/{DELIVERY_PREFIX}*"
    )


def start_with_catch_up(
    job: Callable[[DataFrame, Lakehouse, str | None], StreamingQuery],
    data_dir: str,
    lake: Lakehouse,
    interval: str = TRIGGER_INTERVAL,
    files_per_trigger: int = FILES_PER_TRIGGER,
    max_file_age: timedelta = UNLIMITED_FILE_AGE,
) -> StreamingQuery:
    """Run a ``start_*`` job on the backlog as one batch, then restart it on its regular trigger.

    Backlog files are unordered. If they were processed one at a time, one file could advance the
    watermark past the events in the remaining files.
    """
    job(
        read_events(lake.spark, data_dir, None, max_file_age), lake, None
    ).awaitTermination()
    return job(
        read_events(lake.spark, data_dir, files_per_trigger, max_file_age),
        lake,
        interval,
    )


def read_backlog(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Lakehouse]:
    """Return the event backlog as a single-batch stream, along with its target lakehouse.

    The target is ``data_dir`` if that is a lakehouse, otherwise a scratch lakehouse.
    """
    lake = Lakehouse(spark, data_dir)
    events = read_events(spark, data_dir, files_per_trigger=None)
    return events, lake if lake.exists() else Lakehouse.scratch(spark)


def start(
    df: DataFrame,
    lake: Lakehouse,
    name: str,
    process_batch: Callable[[DataFrame, Batch], None],
    interval: str | None,
) -> StreamingQuery:
    """Start or resume a stream. Without an ``interval`` it stops once it has caught up."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        process_batch(batch_df, Batch(stream_id, batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        df.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", lake.checkpoint_path(name))
        .trigger(**trigger)
        .start()
    )


def append_batch(table: Table, df: DataFrame, batch: Batch, **marks: int) -> None:
    """Append a batch to a table, adding ``_loaded_at`` and rebalancing to avoid small files."""
    df = with_loaded_at(df)
    table.create(df.schema)
    # A stateful stream's session disables adaptive query execution and would write one file per
    # state partition. The union moves the write to the table's session.
    table.append(
        rebalance(table.read(folders=[]).unionByName(df)), **batch.marks, **marks
    )
    compact_when_due(table, batch)


def compact_when_due(table: Table, batch: Batch) -> None:
    """Periodically compact a table's small files between batches of its only writer."""
    if (batch.number + 1) % BATCHES_PER_COMPACTION == 0:
        compact(table)


def get_progress(query: StreamingQuery) -> dict[str, object]:
    """Return a query's status and the size, rate, duration and watermark of its last batch."""
    summary: dict[str, object] = {"status": query.status["message"]}
    if progress := query.lastProgress:
        summary |= {
            "batch": progress.batchId,
            "input_rows": progress.numInputRows,
            "input_rows_per_second": progress.inputRowsPerSecond,
            "duration_ms": progress.durationMs.get("triggerExecution"),
            "watermark": progress.eventTime.get("watermark"),
            "groups_too_late": sum(
                op.numRowsDroppedByWatermark for op in progress.stateOperators
            ),
        }
    return summary
