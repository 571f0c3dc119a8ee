"""Queries that write, read and maintain the counts table and its delta log."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from minutetally.operators import deltas, lookups, maintenance
from minutetally.queries.shared_sql import COUNTS_CTE, DELTAS_CTE
from minutetally.sources.counts_table import CountsTable
from minutetally.sources.export import export_in_key_order
from minutetally.sources.tables import read_table
from minutetally.storage import scratch_path, write_table

COMPACTION_CUT = datetime(2024, 3, 10, 9, tzinfo=UTC)
HOURS_FROM = datetime(2024, 3, 5, tzinfo=UTC)
MINUTES_FROM = datetime(2024, 3, 8, tzinfo=UTC)


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delta log into a copy of the stored table, deduplicating replayed writes."""
    table = CountsTable(spark, scratch_path(spark, "counts"))
    table.load(read_table(spark, data_dir, "stored_counts"))
    table.merge(read_table(spark, data_dir, "count_deltas"))
    return table.read()


MERGE_COUNTS_SQL = f"""WITH {COUNTS_CTE}, {DELTAS_CTE},
added AS (
    SELECT bucket, event_type, sum(event_count) AS events, min(written_at) AS earliest,
        max(written_at) AS newest
    FROM deltas GROUP BY ALL
)
SELECT bucket || ':' || event_type AS row_key, bucket, event_type,
    (coalesce(event_count, 0) + coalesce(events, 0))::BIGINT AS event_count,
    coalesce(created_at, earliest) AS created_at, coalesce(newest, updated_at) AS updated_at
FROM counts FULL JOIN added USING (bucket, event_type)"""


def put_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the logged rows into the stored counts and write the result as a new table."""
    stored_counts = read_table(spark, data_dir, "stored_counts")
    updated = deltas.put_counts(
        stored_counts, read_table(spark, data_dir, "count_deltas")
    )
    return write_table(updated, scratch_path(spark, "counts"))


PUT_COUNTS_SQL = f"""WITH {COUNTS_CTE}, {DELTAS_CTE}
SELECT bucket || ':' || event_type AS row_key, bucket, event_type, event_count,
    written_at AS created_at, written_at AS updated_at
FROM writes QUALIFY row_number() OVER (PARTITION BY bucket, event_type
    ORDER BY written_at DESC, batch_id DESC, event_count DESC) = 1
UNION ALL
SELECT * EXCLUDE (minute_start) FROM counts ANTI JOIN writes USING (bucket, event_type)"""


def lookup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the stored row for every requested bucket and type."""
    requests = read_table(spark, data_dir, "key_lookups")
    return lookups.lookup_counts(requests, read_table(spark, data_dir, "stored_counts"))


LOOKUP_COUNTS_SQL = f"""WITH {COUNTS_CTE}
SELECT lookup_id, asked.bucket, asked.event_type, row_key IS NOT NULL AS found, event_count,
    created_at, updated_at
FROM key_lookups asked LEFT JOIN counts ON row_key = asked.bucket || ':' || asked.event_type"""


def scan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored table in row-key order and return each row with its position."""
    stored_counts = read_table(spark, data_dir, "stored_counts")
    return export_in_key_order(stored_counts, scratch_path(spark, "export"))


SCAN_COUNTS_SQL = f"""WITH {COUNTS_CTE}
SELECT row_number() OVER (ORDER BY row_key) AS position, * EXCLUDE (minute_start) FROM counts"""


def range_scan_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row and event totals for all requested row-key ranges in one query."""
    scans = read_table(spark, data_dir, "range_scans")
    return lookups.compute_range_totals(
        scans, read_table(spark, data_dir, "stored_counts")
    )


RANGE_SCAN_TOTALS_SQL = """
SELECT scan_id, count(row_key) AS row_count, coalesce(sum(event_count), 0)::BIGINT AS event_count,
    min(row_key) AS first_key, max(row_key) AS last_key
FROM range_scans scan LEFT JOIN stored_counts counts
    ON (start_key IS NULL OR row_key >= start_key) AND (stop_key IS NULL OR row_key < stop_key)
    AND (scan.event_type IS NULL OR scan.event_type = counts.event_type)
GROUP BY scan_id"""


def compact_count_log(
    spark: SparkSession, data_dir: str, cut: datetime = COMPACTION_CUT
) -> DataFrame:
    """Compact the deltas written before ``cut`` into one row per key and write the new log."""
    entries = deltas.as_log_entries(read_table(spark, data_dir, "count_deltas"))
    return write_table(
        deltas.compact_log(entries, cut), scratch_path(spark, "compacted-log")
    )


COMPACT_COUNT_LOG_SQL = f"""WITH {DELTAS_CTE}
SELECT max(batch_id) AS batch_id, bucket, event_type, true AS folded,
    sum(event_count)::BIGINT AS event_count, min(written_at) AS created_at,
    max(written_at) AS updated_at
FROM deltas WHERE written_at < TIMESTAMP '{COMPACTION_CUT:%F %T}' GROUP BY bucket, event_type
UNION ALL
SELECT batch_id, bucket, event_type, false, event_count, written_at, written_at
FROM deltas WHERE written_at >= TIMESTAMP '{COMPACTION_CUT:%F %T}'"""


def count_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of the inserts and updates that the deltas make to the stored table."""
    stored_counts = read_table(spark, data_dir, "stored_counts")
    return deltas.build_change_feed(
        stored_counts, read_table(spark, data_dir, "count_deltas")
    )


COUNT_CHANGE_FEED_SQL = f"""WITH {COUNTS_CTE}, {DELTAS_CTE},
applied AS (
    SELECT deltas.*, (coalesce(counts.event_count, 0) + sum(deltas.event_count) OVER (
        PARTITION BY bucket, event_type ORDER BY written_at, batch_id))::BIGINT AS new_count
    FROM deltas LEFT JOIN counts USING (bucket, event_type)
)
SELECT batch_id, bucket, event_type, written_at,
    if(new_count = event_count, 'insert', 'update') AS change_kind,
    nullif(new_count - event_count, 0) AS old_count, new_count
FROM applied"""


def replay_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute corrections for keys that a non-idempotent sink overcounted on retried writes."""
    return deltas.compute_replay_corrections(
        read_table(spark, data_dir, "count_deltas")
    )


REPLAY_CORRECTIONS_SQL = f"""WITH {DELTAS_CTE},
attempts AS (
    SELECT batch_id, bucket, event_type, count(*) AS tries, sum(event_count) AS added
    FROM writes GROUP BY ALL
)
SELECT bucket, event_type, count(*) FILTER (tries > 1) AS replayed_deltas,
    sum(added)::BIGINT AS added_count, sum(event_count)::BIGINT AS true_count,
    true_count - added_count AS correction
FROM attempts JOIN deltas USING (batch_id, bucket, event_type)
GROUP BY bucket, event_type HAVING replayed_deltas > 0"""


def retention_downsample(
    spark: SparkSession,
    data_dir: str,
    hours_from: datetime = HOURS_FROM,
    minutes_from: datetime = MINUTES_FROM,
) -> DataFrame:
    """Write a downsampled table: recent counts by minute, older by hour and the oldest by day."""
    periods = maintenance.as_periods(read_table(spark, data_dir, "stored_counts"))
    downsampled = maintenance.downsample(periods, hours_from, minutes_from)
    return write_table(downsampled, scratch_path(spark, "downsampled"))


RETENTION_DOWNSAMPLE_SQL = f"""WITH {COUNTS_CTE}
SELECT CASE WHEN minute_start < TIMESTAMP '{HOURS_FROM:%F %T}' THEN 'day'
        WHEN minute_start < TIMESTAMP '{MINUTES_FROM:%F %T}' THEN 'hour' ELSE 'minute' END AS grain,
    date_trunc(grain, minute_start) AS period_start, event_type,
    sum(event_count)::BIGINT AS event_count, min(created_at) AS created_at,
    max(updated_at) AS updated_at
FROM counts GROUP BY ALL"""


def merge_type_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge event types that differ only in case or surrounding spaces and write a new table."""
    merged = maintenance.merge_spellings(read_table(spark, data_dir, "stored_counts"))
    return write_table(merged, scratch_path(spark, "counts"))


MERGE_TYPE_SPELLINGS_SQL = f"""WITH {COUNTS_CTE},
spellings AS (
    SELECT event_type, first(event_type) OVER (PARTITION BY lower(trim(event_type, ' '))
        ORDER BY sum(event_count) DESC, event_type) AS main
    FROM counts GROUP BY event_type
)
SELECT bucket || ':' || main AS row_key, bucket, main AS event_type,
    sum(event_count)::BIGINT AS event_count, min(created_at) AS created_at,
    max(updated_at) AS updated_at
FROM counts JOIN spellings USING (event_type) GROUP BY bucket, main"""
