"""Batch jobs that backfill or repair a counts table from stored messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutetally.functions.keys import minute_bucket
from minutetally.functions.timestamps import ParseMode
from minutetally.operators.counts import count_by_type, event_minute, minute_to_bucket
from minutetally.operators.events import is_valid_event, parse_events, parse_messages
from minutetally.plans.caching import cached
from minutetally.sources.archive import read_archive
from minutetally.sources.counts_table import CountsTable
from minutetally.sources.flush_log import FlushId

BACKLOG = FlushId("backlog")


def add_backlog(
    messages: DataFrame, table: CountsTable, parse_mode: ParseMode = ParseMode.ISO
) -> bool:
    """Idempotently add counts for messages that predate a stream to its table."""
    return table.add(count_by_type(parse_events(messages, parse_mode)), BACKLOG)


def recount_archive(
    spark: SparkSession,
    archive_path: str,
    table_path: str,
    archive_format: str = "json",
    parse_mode: ParseMode = ParseMode.ISO,
) -> tuple[str | None, str | None]:
    """Recount an archive and overwrite the counts table's buckets in its arrival time range.

    Events timestamped outside that range are ignored, because the archive has only partial data for
    their minute. Returns the first and last bucket replaced, both None for an empty archive.
    """
    # Invalid messages get their own group, so one pass yields both the counts and the time range.
    counts_df = (
        parse_messages(read_archive(spark, archive_path, archive_format), parse_mode)
        .groupBy(
            F.when(is_valid_event(), event_minute()).alias("minute"),
            F.when(is_valid_event(), F.col("event_type")).alias("event_type"),
        )
        .agg(
            F.count("*").alias("event_count"),
            F.min("arrival_ts").alias("first"),
            F.max("arrival_ts").alias("last"),
        )
    )
    with cached(counts_df):
        range_df = counts_df.agg(
            minute_bucket(F.min("first")), minute_bucket(F.max("last"))
        )
        first, last = range_df.first()
        if first is not None:
            CountsTable(spark, table_path).checked().replace_span(
                minute_to_bucket(counts_df), first, last
            )
    return first, last
