"""Variants of the streaming counting job, and batch jobs that write to the same table."""

from contextlib import suppress
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutetally.backfill import BACKLOG, add_backlog, recount_archive
from minutetally.functions.keys import row_key
from minutetally.functions.timestamps import ParseMode
from minutetally.operators.counts import sum_where
from minutetally.operators.deltas import get_latest_writes
from minutetally.operators.events import is_valid_event, parse_events
from minutetally.queries.shared_sql import (
    BUCKET_FORMAT,
    CELLS_CTE,
    COUNTS_CTE,
    MESSAGES_CTE,
    SENT_CTE,
    parse_integer,
)
from minutetally.queries.tables import PUT_COUNTS_SQL
from minutetally.schemas import DEFAULT_FAMILY, EVENTS, KEY_COLUMNS
from minutetally.sources.archive import write_json_archive
from minutetally.sources.cell_store import CellStore
from minutetally.sources.counts_table import CountsTable
from minutetally.sources.flush_log import FlushId
from minutetally.sources.tables import read_table, table_path
from minutetally.storage import scratch_path, temporary_folder, write_parquet
from minutetally.streaming import counting
from minutetally.streaming.counting import CountingSettings, start_counting
from minutetally.streaming.replay import Replay, as_glob, stream_in_place
from minutetally.streaming.runs import RunConfig

WRITE_CLOCK = datetime(2024, 3, 11, tzinfo=UTC)
HAND_OVER = datetime(2024, 3, 10, tzinfo=UTC)
PUT_TIME = datetime(2024, 3, 10, 6, tzinfo=UTC)


def _build_drain_settings(
    spark: SparkSession, source: str, **settings
) -> CountingSettings:
    """Build settings that drain a Parquet source of messages into a new table."""
    scratch_dir = scratch_path(spark, "counts")
    run_config = RunConfig(f"{scratch_dir}/progress", drain=True)
    return CountingSettings(
        source, f"{scratch_dir}/table", run_config, source_format="parquet", **settings
    )


def _source_glob(
    spark: SparkSession, data_dir: str, name: str = "topic_messages"
) -> str:
    return as_glob(spark, table_path(data_dir, name))


def streaming_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic, drop malformed messages, and increment stored counts by minute and type."""
    settings = _build_drain_settings(spark, _source_glob(spark, data_dir))
    start_counting(spark, settings).awaitTermination()
    return settings.open_table(spark).read()


def streaming_counts_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the counting job in compat parse mode, to match tables written in that mode."""
    settings = _build_drain_settings(
        spark, _source_glob(spark, data_dir), reading=ParseMode.COMPAT
    )
    start_counting(spark, settings).awaitTermination()
    return settings.open_table(spark).read().drop("created_at", "updated_at")


STREAMING_COUNTS_COMPAT_SQL = f"""WITH {MESSAGES_CTE}
SELECT row_key, bucket, event_type, count(*) AS event_count FROM compat GROUP BY ALL"""


def _crash_after_flush(spark: SparkSession, settings: CountingSettings) -> None:
    """Run the job and inject a failure after its next flush, before the checkpoint commit."""
    flush_ids = []

    def inject_failure(flush_id: FlushId) -> None:
        flush_ids.append(flush_id)
        raise RuntimeError("recovery drill: stopping the job on purpose")

    query = start_counting(
        spark, replace(settings, run=replace(settings.run, after_flush=inject_failure))
    )
    with suppress(StreamingQueryException):
        query.awaitTermination()
    if not flush_ids and query.exception():
        raise query.exception()


def streaming_counts_restart(
    spark: SparkSession, data_dir: str, clock: datetime = WRITE_CLOCK
) -> DataFrame:
    """Stream into the stored table across a crash and restart to exercise exactly-once recovery.

    The job crashes on the second chunk of the topic, and the third arrives while it is down.
    """
    with temporary_folder(spark, "replay") as replay_dir:
        replay = Replay(
            read_table(spark, data_dir, "topic_messages"), "arrival_ts", replay_dir
        )
        settings = _build_drain_settings(spark, replay.inbox, clock=clock)
        table = settings.open_table(spark)
        table.load(read_table(spark, data_dir, "stored_counts"))
        for chunk_index in replay.deliveries():
            if chunk_index == 1:
                _crash_after_flush(spark, settings)
            else:
                start_counting(spark, settings).awaitTermination()
        # Restart once more with no new input.
        start_counting(spark, settings).awaitTermination()
    return table.read()


STREAMING_COUNTS_RESTART_SQL = f"""WITH {MESSAGES_CTE}, {COUNTS_CTE},
added AS (SELECT row_key, bucket, event_type, count(*) AS events FROM valid GROUP BY ALL)
SELECT row_key, bucket, event_type, coalesce(event_count, 0) + coalesce(events, 0) AS event_count,
    coalesce(created_at, TIMESTAMP '{WRITE_CLOCK:%F %T}') AS created_at,
    if(events IS NULL, updated_at, TIMESTAMP '{WRITE_CLOCK:%F %T}') AS updated_at
FROM counts FULL JOIN added USING (row_key, bucket, event_type)"""


def compact_counts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the counting job, compact its table, and resume on the compacted copy."""
    with temporary_folder(spark, "replay") as replay_dir:
        replay = Replay(
            read_table(spark, data_dir, "topic_messages"), "arrival_ts", replay_dir
        )
        settings = _build_drain_settings(spark, replay.inbox)
        settings.open_table(spark).load(read_table(spark, data_dir, "stored_counts"))
        for chunk_index in replay.deliveries():
            start_counting(spark, settings).awaitTermination()
            if chunk_index == 1:
                compacted_path = f"{settings.table}-compacted"
                settings.open_table(spark).compact_into(compacted_path)
                settings = replace(settings, table=compacted_path)
    return settings.open_table(spark).read().drop("created_at", "updated_at")


COMPACT_COUNTS_TABLE_SQL = f"""
SELECT * EXCLUDE (created_at, updated_at) FROM ({STREAMING_COUNTS_RESTART_SQL})"""


def put_into_live_table(
    spark: SparkSession,
    data_dir: str,
    put_time: datetime = PUT_TIME,
    clock: datetime = WRITE_CLOCK,
) -> DataFrame:
    """Stream into the stored table, upsert the latest logged counts at ``put_time``, and resume."""
    messages_df = read_table(spark, data_dir, "topic_messages")
    is_before_put = F.col("arrival_ts") < put_time
    with temporary_folder(spark, "inbox") as source_dir:
        settings = _build_drain_settings(spark, source_dir, clock=clock)
        table = settings.open_table(spark)
        table.load(read_table(spark, data_dir, "stored_counts"))
        write_parquet(messages_df.filter(is_before_put), f"{source_dir}/before")
        start_counting(spark, settings).awaitTermination()
        table.put(get_latest_writes(read_table(spark, data_dir, "count_deltas")))
        write_parquet(
            messages_df.filter(~is_before_put.eqNullSafe(True)), f"{source_dir}/after"
        )
        start_counting(spark, settings).awaitTermination()
    return table.read()


PUT_INTO_LIVE_TABLE_SQL = f"""WITH {MESSAGES_CTE},
added AS (
    SELECT row_key, bucket, event_type, count(*) AS events FROM valid
    WHERE arrival_ts >= TIMESTAMP '{PUT_TIME:%F %T}'
        OR row_key NOT IN (SELECT bucket || ':' || event_type FROM count_deltas)
    GROUP BY ALL
)
SELECT row_key, bucket, event_type, coalesce(event_count, 0) + coalesce(events, 0) AS event_count,
    coalesce(created_at, TIMESTAMP '{WRITE_CLOCK:%F %T}') AS created_at,
    if(events IS NULL, updated_at, TIMESTAMP '{WRITE_CLOCK:%F %T}') AS updated_at
FROM ({PUT_COUNTS_SQL}) FULL JOIN added USING (row_key, bucket, event_type)"""


def _count_into_cell_store(
    spark: SparkSession, data_dir: str, family: str, clock: datetime
) -> CellStore:
    settings = _build_drain_settings(
        spark,
        _source_glob(spark, data_dir),
        reading=ParseMode.COMPAT,
        column_family=family,
        clock=clock,
    )
    store = settings.open_table(spark)
    store.load(read_table(spark, data_dir, "count_cells"))
    start_counting(spark, settings).awaitTermination()
    return store


def streaming_counts_to_cells(
    spark: SparkSession,
    data_dir: str,
    family: str = DEFAULT_FAMILY,
    clock: datetime = WRITE_CLOCK,
) -> DataFrame:
    """Stream event counts into a copy of the string-valued cell store, in compat parse mode."""
    return _count_into_cell_store(spark, data_dir, family, clock).read()


STREAMING_COUNTS_TO_CELLS_SQL = f"""WITH {MESSAGES_CTE}, {CELLS_CTE},
old AS (
    SELECT row_key, max(cell_value) FILTER (qualifier = 'CreatedAt') AS created,
        max({parse_integer("cell_value")}) FILTER (qualifier = 'Count') AS total, true AS present
    FROM latest GROUP BY row_key
), written AS (
    SELECT row_key, unnest(['EventType', 'CreatedAt', 'UpdatedAt', 'Count']) AS qualifier,
        unnest([event_type, coalesce(created, '{WRITE_CLOCK:%FT%T}.000Z'),
            '{WRITE_CLOCK:%FT%T}.000Z', (coalesce(total, 0) + events)::VARCHAR]) AS cell_value
    FROM (SELECT row_key, event_type, count(*) AS events FROM compat GROUP BY ALL)
    LEFT JOIN old USING (row_key)
    WHERE present IS NULL OR (created IS NOT NULL AND total IS NOT NULL)
)
SELECT * FROM written
UNION ALL SELECT * FROM latest ANTI JOIN written USING (row_key, qualifier)"""


def lookup_cell_store(
    spark: SparkSession,
    data_dir: str,
    family: str = DEFAULT_FAMILY,
    clock: datetime = WRITE_CLOCK,
) -> DataFrame:
    """Stream event counts into a copy of the cell store, then look up each requested row key."""
    lookups_df = read_table(spark, data_dir, "key_lookups")
    requests_df = lookups_df.select("lookup_id", row_key().alias("row_key"))
    return _count_into_cell_store(spark, data_dir, family, clock).lookup(requests_df)


LOOKUP_CELL_STORE_SQL = f"""
SELECT lookup_id, row_key, count(qualifier) > 0 AS found,
    max(cell_value) FILTER (qualifier = 'EventType') AS type_text,
    max(cell_value) FILTER (qualifier = 'Count') AS count_text,
    max(cell_value) FILTER (qualifier = 'CreatedAt') AS created_text,
    max(cell_value) FILTER (qualifier = 'UpdatedAt') AS updated_text
FROM (SELECT lookup_id, bucket || ':' || event_type AS row_key FROM key_lookups)
LEFT JOIN ({STREAMING_COUNTS_TO_CELLS_SQL}) USING (row_key) GROUP BY ALL"""


def store_counts(
    spark: SparkSession, data_dir: str, clock: datetime = WRITE_CLOCK
) -> DataFrame:
    """Stream typed events from the producer log directly into the accumulating sink."""
    scratch_dir = scratch_path(spark, "counts")
    table = CountsTable(spark, f"{scratch_dir}/table")
    sent_df = spark.readStream.schema(EVENTS).parquet(
        _source_glob(spark, data_dir, "sent_events")
    )
    run_config = RunConfig(f"{scratch_dir}/progress", drain=True)
    counting.store_counts(
        sent_df.filter(is_valid_event()), table, run_config, clock
    ).awaitTermination()
    return table.read()


STORE_COUNTS_SQL = f"""WITH {SENT_CTE}
SELECT bucket || ':' || event_type AS row_key, bucket, event_type, count(*) AS event_count,
    TIMESTAMP '{WRITE_CLOCK:%F %T}' AS created_at, TIMESTAMP '{WRITE_CLOCK:%F %T}' AS updated_at
FROM (SELECT *, strftime(event_ts, {BUCKET_FORMAT}) AS bucket FROM sent)
WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL"""


def backfill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic as JSON Lines, recount it, and overwrite its time range in the table."""
    counts_path = scratch_path(spark, "counts")
    table = CountsTable(spark, counts_path)
    table.load(read_table(spark, data_dir, "stored_counts"))
    with temporary_folder(spark, "archive") as archive_dir:
        write_json_archive(
            read_table(spark, data_dir, "topic_messages"), f"{archive_dir}/messages"
        )
        first_bucket, last_bucket = recount_archive(
            spark, f"{archive_dir}/messages", counts_path
        )
    is_recounted = F.coalesce(
        F.col("bucket").between(first_bucket, last_bucket), F.lit(False)
    )
    return table.read().select(
        "row_key", *KEY_COLUMNS, "event_count", is_recounted.alias("recounted")
    )


BACKFILL_COUNTS_SQL = f"""WITH {MESSAGES_CTE}, {COUNTS_CTE},
both_counts AS (
    SELECT row_key, bucket, event_type, count(*) AS event_count, true AS recounted, minute_start
    FROM valid GROUP BY ALL
    UNION ALL SELECT row_key, bucket, event_type, event_count, false, minute_start FROM counts
)
SELECT * EXCLUDE (minute_start) FROM both_counts
WHERE recounted = coalesce(minute_start BETWEEN (SELECT min(window_start) FROM parsed)
    AND (SELECT max(window_start) FROM parsed), false)"""


def backfill_then_stream(
    spark: SparkSession, data_dir: str, hand_over: datetime = HAND_OVER
) -> DataFrame:
    """Backfill messages received before ``hand_over``, then stream the rest into the same table."""
    scratch_dir = scratch_path(spark, "counts")
    table = CountsTable(spark, f"{scratch_dir}/table")
    is_backlog = F.col("arrival_ts") < hand_over
    add_backlog(read_table(spark, data_dir, "topic_messages").filter(is_backlog), table)
    stream_df = stream_in_place(spark, table_path(data_dir, "topic_messages")).filter(
        ~is_backlog
    )
    run_config = RunConfig(f"{scratch_dir}/progress", drain=True)
    counting.store_counts(parse_events(stream_df), table, run_config).awaitTermination()
    is_backfilled = F.col("writer") == BACKLOG.writer
    return (
        table.additions()
        .groupBy(*KEY_COLUMNS)
        .agg(
            sum_where(is_backfilled, "event_count").alias("backfilled"),
            sum_where(~is_backfilled, "event_count").alias("streamed"),
            F.sum("event_count").alias("event_count"),
        )
    )


BACKFILL_THEN_STREAM_SQL = f"""WITH {MESSAGES_CTE}
SELECT bucket, event_type,
    count(*) FILTER (arrival_ts < TIMESTAMP '{HAND_OVER:%F %T}') AS backfilled,
    count(*) FILTER (arrival_ts >= TIMESTAMP '{HAND_OVER:%F %T}') AS streamed,
    count(*) AS event_count
FROM valid GROUP BY ALL"""
