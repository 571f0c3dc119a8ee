"""Streaming job that aggregates messages into running counts per minute and event type."""

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from minutetally.functions.timestamps import ParseMode
from minutetally.operators.counts import count_by_type
from minutetally.operators.events import parse_events
from minutetally.sources.cell_store import CellStore
from minutetally.sources.counts_table import CountsTable
from minutetally.sources.topic import read_messages
from minutetally.streaming.runs import RunConfig, start_foreach_batch


def open_table(
    spark: SparkSession, path: str, family: str | None
) -> CountsTable | CellStore:
    """Open and validate a cell store if a column family is given, otherwise a counts table."""
    return (
        CellStore(spark, path, family) if family else CountsTable(spark, path)
    ).checked()


@dataclass(frozen=True)
class CountingSettings:
    """Source and sink configuration for the counting job.

    Attributes:
        source: Topic or directory to read, using ``source_format`` and ``source_options``.
        table: Path of the output table, which is created on the first flush.
        run: Checkpoint location, and whether to run continuously or stop after the backlog.
        reading: Timestamp parsing mode.
        column_family: If set, counts are written as text to this column family of a cell store.
        clock: Fixed timestamp for the audit columns, overriding the wall clock.
    """

    source: str
    table: str
    run: RunConfig
    source_format: str = "text"
    source_options: dict[str, str] = field(default_factory=dict)
    reading: ParseMode = ParseMode.ISO
    column_family: str | None = None
    clock: datetime | None = None

    def __post_init__(self) -> None:
        missing = [
            name for name in ("source", "table", "run") if not getattr(self, name)
        ]
        if missing:
            raise ValueError(f"missing settings: {', '.join(missing)}")

    def open_table(self, spark: SparkSession) -> CountsTable | CellStore:
        """Open the job's output table."""
        return open_table(spark, self.table, self.column_family)


def store_counts(
    events: DataFrame,
    table: CountsTable | CellStore,
    run_config: RunConfig,
    audit_ts: datetime | None = None,
) -> StreamingQuery:
    """Count the events in each micro-batch and add the counts to ``table`` exactly once.

    Totals are stored in the table rather than in streaming state, and there is no watermark.
    Arbitrarily late events are counted in the correct minute, while memory usage stays constant.
    """
    return start_foreach_batch(
        events.select("event_ts", "event_type"),
        run_config,
        lambda batch_df, flush_id: table.add(
            count_by_type(batch_df), flush_id, audit_ts
        ),
    )


def start_counting(spark: SparkSession, settings: CountingSettings) -> StreamingQuery:
    """Start the pipeline: read messages, drop malformed ones, count events and write the counts."""
    messages = read_messages(
        spark, settings.source, settings.source_format, **settings.source_options
    )
    events = parse_events(messages, settings.reading)
    return store_counts(
        events, settings.open_table(spark), settings.run, settings.clock
    )
