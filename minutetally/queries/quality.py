"""Data quality audits of the topic: malformed, duplicate, lost and late messages."""

from pyspark.sql import DataFrame, SparkSession

from minutetally.operators import lateness, quality
from minutetally.queries.shared_sql import (
    BUCKET_FORMAT,
    MESSAGES_CTE,
    SENT_CTE,
    parse_iso_time,
    extract_json_field,
)
from minutetally.sources.tables import read_table, read_topic_events


def recover_rejected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rejected messages where it is safe to do so, and return the counts to add."""
    return quality.recover_counts(read_table(spark, data_dir, "topic_messages"))


RECOVER_REJECTED_COUNTS_SQL = rf"""WITH {MESSAGES_CTE},
candidates AS (
    SELECT unnest(if(json_type(document) = 'ARRAY',
        json_extract(document, '$[*]'), [document::JSON])) AS candidate
    FROM parsed WHERE NOT is_valid
), repaired AS (
    SELECT {extract_json_field("candidate", "id")} AS event_id,
        {extract_json_field("candidate", "type")} AS event_type,
        regexp_replace({extract_json_field("candidate", "timestamp")}, '^(.{{10}}) ', '\1T') AS stamp
    FROM candidates
)
SELECT strftime({parse_iso_time("stamp")}, {BUCKET_FORMAT}) AS bucket, event_type, count(*) AS recovered
FROM repaired WHERE event_id IS NOT NULL AND event_type IS NOT NULL AND bucket IS NOT NULL
GROUP BY ALL"""


def publisher_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed message counts and signs of clock skew for each publisher."""
    return quality.compute_publisher_health(
        read_table(spark, data_dir, "topic_messages")
    )


PUBLISHER_HEALTH_SQL = f"""WITH {MESSAGES_CTE}
SELECT publisher_id, count(*) AS messages, count(*) - count(delay) AS dropped,
    count(*) FILTER (delay < 0) AS ahead, count(*) FILTER (delay > 3600000000) AS over_an_hour,
    list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_delay_us
FROM (SELECT *, if(is_valid, epoch_us(arrival_ts) - epoch_us(iso_ts), NULL) AS delay FROM parsed)
GROUP BY publisher_id"""


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields by JSON type and first and last arrival to detect schema drift."""
    return quality.profile_payload_fields(read_table(spark, data_dir, "topic_messages"))


PAYLOAD_FIELD_PROFILE_SQL = f"""WITH {MESSAGES_CTE},
members AS (
    SELECT arrival_ts, unnest(json_keys(document)) AS field_name,
        unnest(json_type(document, '$.*')) AS kind
    FROM documents WHERE json_type(document) = 'OBJECT'
)
SELECT field_name, CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_kind,
    count(*) AS messages, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM members GROUP BY ALL"""


def repeated_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event IDs, distinguishing redeliveries, retries and ID reuse."""
    return quality.find_duplicate_ids(read_topic_events(spark, data_dir))


REPEATED_EVENT_IDS_SQL = f"""WITH {MESSAGES_CTE}
SELECT event_id, count(*) AS deliveries, count(DISTINCT message_id) AS messages,
    count(DISTINCT (event_ts, event_type)) AS contents, min(arrival_ts) AS first_arrival,
    max(arrival_ts) AS last_arrival
FROM valid GROUP BY event_id HAVING count(*) > 1"""


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the producer log with the topic: count events lost, seen once or duplicated."""
    sent_df = read_table(spark, data_dir, "sent_events")
    return quality.audit_delivery(sent_df, read_topic_events(spark, data_dir))


DELIVERY_AUDIT_SQL = f"""WITH {MESSAGES_CTE}, {SENT_CTE},
logged AS (SELECT DISTINCT * FROM sent WHERE COLUMNS(*) IS NOT NULL),
matched AS (
    SELECT logged.*, count(message_id) AS matches
    FROM logged LEFT JOIN valid ON valid.event_id = logged.event_id
        AND valid.event_type = logged.event_type
        AND minute_start = date_trunc('minute', logged.event_ts)
    GROUP BY ALL
)
SELECT date_trunc('hour', event_ts) AS hour_start, event_type, count(*) AS sent,
    count(*) FILTER (matches = 0) AS lost, count(*) FILTER (matches = 1) AS once,
    count(*) FILTER (matches > 1) AS repeated
FROM matched GROUP BY ALL"""


def compat_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the corrections that convert compat-mode counts to the true ISO-mode counts."""
    return quality.compute_compat_corrections(
        read_table(spark, data_dir, "topic_messages")
    )


COMPAT_CORRECTIONS_SQL = f"""WITH {MESSAGES_CTE}
SELECT bucket, event_type, count(*) FILTER (NOT iso) AS compat_count,
    count(*) FILTER (iso) AS iso_count, iso_count - compat_count AS correction
FROM (SELECT bucket, event_type, true AS iso FROM valid
    UNION ALL SELECT bucket, event_type, false FROM compat)
GROUP BY bucket, event_type HAVING correction <> 0"""


def watermark_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late events that each candidate watermark delay would drop."""
    return lateness.compute_watermark_loss(read_topic_events(spark, data_dir))


WATERMARK_LOSS_SQL = f"""WITH {MESSAGES_CTE},
marks AS (
    SELECT window_start, max(max(event_ts)) OVER earlier AS mark,
        max(max(least(event_ts, arrival_ts))) OVER earlier AS capped_mark
    FROM valid GROUP BY window_start
    WINDOW earlier AS (ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT allowance_minutes, count(event_ts) AS total_events,
    count(*) FILTER (event_ts < mark - to_minutes(allowance_minutes)) AS lost,
    count(*) FILTER (event_ts < capped_mark - to_minutes(allowance_minutes)) AS lost_capped
FROM (SELECT unnest({list(lateness.ALLOWANCES_MINUTES)}) AS allowance_minutes)
LEFT JOIN (SELECT * FROM valid JOIN marks USING (window_start)) ON true
GROUP BY allowance_minutes"""


def bucket_settle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each minute bucket reached 50%, 95% and 100% of its final count."""
    return lateness.compute_settle_times(read_topic_events(spark, data_dir))


BUCKET_SETTLE_TIMES_SQL = f"""WITH {MESSAGES_CTE}
SELECT bucket, count(*) AS event_count,
    list(arrival_ts ORDER BY arrival_ts)[(count(*) + 1) // 2] AS half_at,
    list(arrival_ts ORDER BY arrival_ts)[(95 * count(*) + 99) // 100] AS nearly_at,
    max(arrival_ts) AS complete_at, count(DISTINCT window_start) AS flushes
FROM valid GROUP BY bucket"""
