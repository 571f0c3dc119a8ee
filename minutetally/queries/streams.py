"""Additional streaming queries, each run over the entire topic in micro-batches.

Queries that do not depend on arrival order can read the table ``in_place``, without a copy.
"""

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from minutetally.queries.shared_sql import COUNTS_CTE, MESSAGES_CTE, SENT_CTE
from minutetally.sources.tables import read_table, table_path
from minutetally.storage import scratch_path, temporary_folder
from minutetally.streaming.alerts import (
    SurgeDetector,
    InactivityAlerts,
    ThresholdAlerts,
)
from minutetally.streaming.bursts import TypeSessionizer
from minutetally.streaming.dedup import DistinctCounts
from minutetally.streaming.delivery import DeliveryMatcher
from minutetally.streaming.heavy_types import HeavyHitters
from minutetally.streaming.intake import MessageArchive, Quarantine, ThroughputMonitor
from minutetally.streaming.late import LateEventRouter, RevisionLog
from minutetally.streaming.replay import (
    Job,
    Replay,
    replay_in_batches,
    replay_in_order,
    stream_in_place,
)
from minutetally.streaming.runs import RunConfig
from minutetally.streaming.windows import ArrivalWindows, Rollups, SlidingCounts

_CONTENT = ["payload", "arrival_ts"]


def _replay_topic_in_order(
    spark: SparkSession,
    data_dir: str,
    job: Job,
    columns: list[str] = _CONTENT,
    restart: bool = False,
) -> None:
    """Replay the topic's ``columns`` in arrival order."""
    messages = read_table(spark, data_dir, "topic_messages").select(columns)
    replay_in_order(messages, job, scratch_path(spark, "progress"), restart)


def _replay_topic_in_batches(
    spark: SparkSession, data_dir: str, job: Job, in_place: bool
) -> None:
    topic_path = table_path(data_dir, "topic_messages")
    replay_in_batches(spark, topic_path, job, scratch_path(spark, "progress"), in_place)


def archive_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every raw message by arrival date and hour, across query restarts."""
    archive = MessageArchive(spark, scratch_path(spark, "archive"))
    _replay_topic_in_order(spark, data_dir, archive.start, ["*"], restart=True)
    return archive.read()


ARCHIVE_MESSAGES_SQL = f"""WITH {MESSAGES_CTE}
SELECT message_id, publisher_id, payload, arrival_ts, arrival_ts::DATE AS arrival_date,
    hour(arrival_ts)::INT AS arrival_hour
FROM documents"""


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the messages that the counting job rejects, with the rejection reason."""
    quarantine = Quarantine(spark, scratch_path(spark, "quarantine"))
    messages = stream_in_place(spark, table_path(data_dir, "topic_messages"))
    quarantine.start(
        messages, RunConfig(scratch_path(spark, "progress"), drain=True)
    ).awaitTermination()
    return quarantine.rejected()


QUARANTINE_MESSAGES_SQL = rf"""WITH {MESSAGES_CTE}
SELECT message_id, arrival_ts, payload, CASE
    WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'empty'
    WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
    WHEN event_id IS NULL THEN 'bad_id'
    WHEN iso_ts IS NULL THEN 'bad_timestamp'
    ELSE 'bad_type' END AS reason
FROM parsed WHERE NOT is_valid"""


def ingest_throughput(
    spark: SparkSession, data_dir: str, in_place: bool = False
) -> DataFrame:
    """Report messages, bytes, and valid, dropped and late events per arrival minute."""
    monitor = ThroughputMonitor(spark, scratch_path(spark, "throughput"))
    _replay_topic_in_batches(spark, data_dir, monitor.start, in_place)
    return monitor.read()


INGEST_THROUGHPUT_SQL = f"""WITH {MESSAGES_CTE}
SELECT window_start, count(*) AS messages,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
    count(*) FILTER (is_valid) AS kept, count(*) FILTER (NOT is_valid) AS dropped,
    count(*) FILTER (is_valid AND iso_ts < window_start) AS late,
    count(*) FILTER (is_valid AND iso_ts >= window_start + INTERVAL 1 MINUTE) AS early,
    count(DISTINCT (date_trunc('minute', iso_ts), event_type)) FILTER (is_valid) AS keys_written
FROM parsed GROUP BY ALL"""


def arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts flushed by each one-minute tumbling window of arrival time."""
    windows = ArrivalWindows(spark, scratch_path(spark, "windows"))
    _replay_topic_in_order(spark, data_dir, windows.start)
    windows.close()
    return windows.read()


ARRIVAL_WINDOWS_SQL = f"""WITH {MESSAGES_CTE}
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, bucket, event_type,
    count(*) AS event_count
FROM valid GROUP BY ALL"""


def stream_sliding_counts(
    spark: SparkSession, data_dir: str, in_place: bool = False
) -> DataFrame:
    """Count events per type in five-minute windows that slide every minute."""
    sliding_counts = SlidingCounts(spark, scratch_path(spark, "sliding"))
    _replay_topic_in_batches(spark, data_dir, sliding_counts.start, in_place)
    return sliding_counts.read()


STREAM_SLIDING_COUNTS_SQL = f"""WITH {MESSAGES_CTE}
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, event_type,
    count(*) AS event_count
FROM (SELECT minute_start - to_minutes(unnest(range(5))) AS window_start, event_type FROM valid)
GROUP BY ALL"""


def stream_rollups(
    spark: SparkSession, data_dir: str, in_place: bool = False
) -> DataFrame:
    """Maintain hourly and daily rollups alongside the per-minute counts."""
    rollups = Rollups(spark, scratch_path(spark, "rollups"))
    _replay_topic_in_batches(spark, data_dir, rollups.start, in_place)
    return rollups.read()


STREAM_ROLLUPS_SQL = f"""WITH {MESSAGES_CTE}
SELECT grain, date_trunc(grain, event_ts) AS period_start, event_type, count(*) AS event_count
FROM (SELECT unnest(['minute', 'hour', 'day']) AS grain, event_ts, event_type FROM valid)
GROUP BY ALL"""


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every revision that late events make to a past minute's total."""
    revision_log = RevisionLog(spark, scratch_path(spark, "revisions"))
    _replay_topic_in_order(spark, data_dir, revision_log.start)
    return revision_log.read()


LATE_EVENTS_SQL = f"""WITH {MESSAGES_CTE}
SELECT bucket, event_type, window_start,
    date_diff('minute', minute_start, window_start) AS minutes_late, count(*) AS added,
    (sum(count(*)) OVER (PARTITION BY bucket, event_type ORDER BY window_start))::BIGINT AS total
FROM valid GROUP BY bucket, event_type, window_start, minute_start
QUALIFY minutes_late > 0"""


def stream_late_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each minute once after a ten-minute grace period, routing late events separately."""
    router = LateEventRouter(spark, scratch_path(spark, "routing"))
    _replay_topic_in_order(spark, data_dir, router.start)
    router.close()
    return router.read()


STREAM_LATE_ROUTING_SQL = f"""WITH {MESSAGES_CTE}
SELECT bucket, event_type,
    count(*) FILTER (arrival_ts < minute_start + INTERVAL 11 MINUTE) AS on_time,
    count(*) FILTER (arrival_ts >= minute_start + INTERVAL 11 MINUTE) AS late
FROM valid GROUP BY ALL"""


def stream_dedup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct events, deduplicating across batches and restarts."""
    distinct_counts = DistinctCounts(spark, scratch_path(spark, "distinct"))
    _replay_topic_in_order(spark, data_dir, distinct_counts.start, restart=True)
    return distinct_counts.read()


STREAM_DEDUP_COUNTS_SQL = f"""WITH {MESSAGES_CTE}
SELECT bucket, event_type, count(DISTINCT (event_id, event_ts)) AS event_count,
    count(*) - event_count AS repeats
FROM valid GROUP BY bucket, event_type"""


def stream_type_sessions(
    spark: SparkSession, data_dir: str, in_place: bool = False
) -> DataFrame:
    """Sessionize events by type, merging sessions when a late event closes the gap."""
    sessionizer = TypeSessionizer(spark, scratch_path(spark, "bursts"))
    _replay_topic_in_batches(spark, data_dir, sessionizer.start, in_place)
    return sessionizer.read()


STREAM_TYPE_SESSIONS_SQL = f"""WITH {MESSAGES_CTE},
pauses AS (
    SELECT event_type, event_ts, coalesce(event_ts - lag(event_ts)
        OVER (PARTITION BY event_type ORDER BY event_ts) > INTERVAL 5 MINUTE, false) AS opens
    FROM valid
), bursts AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY event_type ORDER BY event_ts) AS burst FROM pauses
)
SELECT event_type, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS event_count
FROM bursts GROUP BY event_type, burst"""


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when an event type's per-minute count reaches 10, 100 and 1,000."""
    alerts = ThresholdAlerts(spark, scratch_path(spark, "thresholds"))
    _replay_topic_in_order(spark, data_dir, alerts.start, restart=True)
    return alerts.read()


STREAM_THRESHOLD_ALERTS_SQL = f"""WITH {MESSAGES_CTE}
SELECT bucket, event_type,
    (row_number() OVER (PARTITION BY bucket, event_type ORDER BY arrival_ts))::INT AS threshold,
    arrival_ts AS reached_at
FROM valid QUALIFY threshold IN (10, 100, 1000)"""


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a publisher is inactive for more than 30 minutes."""
    alerts = InactivityAlerts(spark, scratch_path(spark, "silences"))
    _replay_topic_in_order(
        spark, data_dir, alerts.start, ["publisher_id", "arrival_ts"]
    )
    return alerts.read()


STREAM_SILENCE_ALERTS_SQL = f"""WITH {MESSAGES_CTE}
SELECT publisher_id, arrival_ts AS last_seen, arrival_ts + INTERVAL 30 MINUTE AS alert_at,
    lead(arrival_ts) OVER (PARTITION BY publisher_id ORDER BY arrival_ts) AS resumed_at
FROM documents WHERE publisher_id IS NOT NULL
QUALIFY coalesce(resumed_at, (SELECT max(arrival_ts) FROM documents)) > alert_at"""


def stream_baseline_surges(
    spark: SparkSession, data_dir: str, in_place: bool = False
) -> DataFrame:
    """Compare live hourly counts with stored counts for that hour over the previous seven days."""
    history = read_table(spark, data_dir, "stored_counts")
    detector = SurgeDetector(spark, scratch_path(spark, "surges"), history)
    _replay_topic_in_batches(spark, data_dir, detector.start, in_place)
    return detector.read()


STREAM_BASELINE_SURGES_SQL = f"""WITH {MESSAGES_CTE}, {COUNTS_CTE},
live AS (
    SELECT date_trunc('hour', event_ts) AS hour_start, event_type, count(*) AS event_count
    FROM valid GROUP BY ALL
), compared AS (
    SELECT live.*, coalesce(sum(past.event_count), 0)::BIGINT AS week_count
    FROM live LEFT JOIN hourly past ON past.event_type = live.event_type
        AND hour(past.hour_start) = hour(live.hour_start)
        AND past.hour_start >= live.hour_start - INTERVAL 7 DAY
        AND past.hour_start < live.hour_start
    GROUP BY ALL
)
SELECT *, CASE WHEN event_type NOT IN (SELECT event_type FROM counts) THEN 'new_type'
    WHEN event_count >= 10 AND 7 * event_count > 3 * week_count THEN 'surge'
    ELSE 'normal' END AS status
FROM compared"""


def stream_delivery_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the producer log to the topic, flagging events not delivered within ten minutes."""
    matcher = DeliveryMatcher(spark, scratch_path(spark, "deliveries"))
    run_config = RunConfig(scratch_path(spark, "progress"), drain=True)
    messages = read_table(spark, data_dir, "topic_messages").select(_CONTENT)
    with temporary_folder(spark, "replay") as temp_dir:
        log_replay = Replay(
            read_table(spark, data_dir, "sent_events"), "event_ts", f"{temp_dir}/log"
        )
        topic_replay = Replay(messages, "arrival_ts", f"{temp_dir}/topic")
        for _ in zip_longest(log_replay.deliveries(), topic_replay.deliveries()):
            matcher.start(
                log_replay.stream(), topic_replay.stream(), run_config
            ).awaitTermination()
    return matcher.read()


STREAM_DELIVERY_MATCH_SQL = f"""WITH {MESSAGES_CTE}, {SENT_CTE},
logged AS (SELECT DISTINCT event_id, event_ts FROM sent)
SELECT logged.*, count(arrival_ts) AS deliveries, min(arrival_ts) AS first_arrival,
    count(arrival_ts) = 0 AS overdue
FROM logged LEFT JOIN valid ON valid.event_id = logged.event_id
    AND arrival_ts >= logged.event_ts - INTERVAL 1 MINUTE
    AND arrival_ts <= logged.event_ts + INTERVAL 10 MINUTE
WHERE logged.event_id IS NOT NULL AND logged.event_ts IS NOT NULL GROUP BY ALL"""


def approx_heavy_types(
    spark: SparkSession, data_dir: str, in_place: bool = False
) -> DataFrame:
    """Track heavy hitters (types with at least 0.5% of all events) in fixed memory."""
    heavy_hitters = HeavyHitters(spark, scratch_path(spark, "heavy-types"))
    _replay_topic_in_batches(spark, data_dir, heavy_hitters.start, in_place)
    return heavy_hitters.read()
