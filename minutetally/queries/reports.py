"""Reports and time-series analyses of the stored counts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from minutetally.operators import baselines, reports, series
from minutetally.queries.shared_sql import COUNTS_CTE
from minutetally.schemas import DOCUMENTED_TYPES
from minutetally.sources.tables import read_table

# Default analysis period. Buckets outside it are caused by clock skew.
PERIOD_START = datetime(2024, 3, 2, tzinfo=UTC)
PERIOD_END = datetime(2024, 3, 10, tzinfo=UTC)


def rollup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up minute counts to hourly, daily and all-time totals, per type and across types."""
    return reports.rollup(read_table(spark, data_dir, "stored_counts"))


ROLLUP_COUNTS_SQL = """
SELECT grain, period, event_type, sum(events)::BIGINT AS event_count, count(*) AS active_minutes,
    (sum(sum(events)) OVER (PARTITION BY grain, period))::BIGINT AS period_total,
    count(*) OVER (PARTITION BY grain, period) AS period_types
FROM (
    SELECT unnest(['hour', 'day', 'all']) AS grain,
        unnest([bucket[:13], bucket[:10], 'all']) AS period, event_type, event_count AS events
    FROM stored_counts)
GROUP BY grain, period, event_type"""


def minute_series_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot sparse counts into a zero-filled minute series with a column per documented type."""
    return reports.build_minute_series(read_table(spark, data_dir, "stored_counts"))


MINUTE_SERIES_WIDE_SQL = f"""WITH {COUNTS_CTE},
calendar AS (
    SELECT midnight + to_minutes(unnest(range(1440))) AS minute_start
    FROM (SELECT DISTINCT minute_start::DATE::TIMESTAMP AS midnight FROM counts)
)
SELECT minute_start,
    sum(if(event_type = 'Red', event_count, 0))::BIGINT AS red,
    sum(if(event_type = 'Orange', event_count, 0))::BIGINT AS orange,
    sum(if(event_type = 'Yellow', event_count, 0))::BIGINT AS yellow,
    sum(if(event_type = 'Green', event_count, 0))::BIGINT AS green,
    sum(if(event_type = 'Blue', event_count, 0))::BIGINT AS blue,
    sum(if(event_type NOT IN {DOCUMENTED_TYPES}, event_count, 0))::BIGINT AS other_types,
    coalesce(sum(event_count), 0)::BIGINT AS total
FROM calendar LEFT JOIN counts USING (minute_start) GROUP BY minute_start"""


def top_types_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten event types by count in each hour."""
    return reports.rank_top_types(read_table(spark, data_dir, "stored_counts"))


TOP_TYPES_PER_HOUR_SQL = f"""WITH {COUNTS_CTE}
SELECT hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY event_count DESC, event_type))::INT
        AS place,
    event_type, event_count, event_count / sum(event_count) OVER (PARTITION BY hour_start) AS share
FROM hourly QUALIFY place <= 10"""


def type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each event type's active period, volume, and median and peak minute counts."""
    return reports.type_summary(read_table(spark, data_dir, "stored_counts"))


TYPE_SUMMARY_SQL = f"""
SELECT event_type, event_type IN {DOCUMENTED_TYPES} AS documented, min(bucket) AS first_bucket,
    max(bucket) AS last_bucket, count(*) AS active_minutes, sum(events)::BIGINT AS event_count,
    list(events ORDER BY events)[(count(*) + 1) // 2] AS median_count, max(events) AS peak_count,
    first(bucket ORDER BY events DESC, bucket) AS peak_bucket
FROM (SELECT bucket, event_type, event_count AS events FROM stored_counts) GROUP BY event_type"""


def day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each type's hourly total with the same hour a day earlier."""
    return reports.compare_day_over_day(read_table(spark, data_dir, "stored_counts"))


DAY_OVER_DAY_SQL = f"""WITH {COUNTS_CTE},
earlier AS (
    SELECT hour_start + INTERVAL 1 DAY AS hour_start, event_type, event_count AS previous
    FROM hourly
)
SELECT hour_start, event_type, coalesce(hourly.event_count, 0) AS event_count,
    coalesce(previous, 0) AS previous_count,
    (coalesce(hourly.event_count, 0) - previous) / previous AS growth
FROM hourly FULL JOIN earlier USING (hour_start, event_type)
WHERE hour_start::DATE IN (
    SELECT hour_start::DATE FROM hourly INTERSECT SELECT hour_start::DATE FROM earlier)"""


def type_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hour-over-hour drift in the event type distribution as total variation distance."""
    return reports.compute_type_mix_drift(read_table(spark, data_dir, "stored_counts"))


TYPE_MIX_DRIFT_SQL = f"""WITH {COUNTS_CTE},
shares AS (
    SELECT hour_start, event_type,
        event_count / sum(event_count) OVER (PARTITION BY hour_start) AS share
    FROM hourly
), earlier AS (
    SELECT hour_start + INTERVAL 1 HOUR AS hour_start, event_type, share AS previous FROM shares
)
SELECT hour_start, sum(abs(coalesce(share, 0) - coalesce(previous, 0))) / 2 AS distance,
    count(*) - count(previous) AS appeared, count(*) - count(share) AS vanished
FROM shares FULL JOIN earlier USING (hour_start, event_type)
GROUP BY hour_start HAVING count(share) > 0 AND count(previous) > 0"""


def type_correlation(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Correlate each event type's hourly counts with those of the top five types by volume."""
    return reports.compute_type_correlation(
        read_table(spark, data_dir, "stored_counts"), start, end
    )


TYPE_CORRELATION_SQL = f"""WITH {COUNTS_CTE},
types AS (
    SELECT event_type, row_number() OVER (ORDER BY sum(event_count) DESC, event_type) AS place
    FROM hourly
    WHERE hour_start >= '{PERIOD_START:%F %T}' AND hour_start < '{PERIOD_END:%F %T}'
    GROUP BY event_type
), filled AS (
    SELECT event_type, place, hour_start, coalesce(event_count, 0) AS events
    FROM (
        SELECT *, unnest(range(TIMESTAMP '{PERIOD_START:%F %T}', TIMESTAMP '{PERIOD_END:%F %T}',
            INTERVAL 1 HOUR)) AS hour_start
        FROM types)
    LEFT JOIN hourly USING (event_type, hour_start)
)
SELECT own.event_type, leader.event_type AS leader_type,
    nullif(corr(own.events, leader.events), 'NaN') AS correlation,
    count(*) FILTER (own.events > 0 AND leader.events > 0) AS shared_hours
FROM filled own JOIN filled leader USING (hour_start)
WHERE leader.place <= 5 AND own.event_type <> leader.event_type GROUP BY ALL"""


def moving_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 5-minute, 60-minute and day-to-date totals per stored minute and type."""
    return series.compute_moving_counts(read_table(spark, data_dir, "stored_counts"))


MOVING_COUNTS_SQL = f"""WITH {COUNTS_CTE}
SELECT bucket, event_type, event_count,
    (sum(event_count) OVER (history RANGE INTERVAL 4 MINUTE PRECEDING))::BIGINT AS last_5,
    (sum(event_count) OVER (history RANGE INTERVAL 59 MINUTE PRECEDING))::BIGINT AS last_60,
    (sum(event_count) OVER (PARTITION BY event_type, bucket[:10] ORDER BY bucket))::BIGINT
        AS day_to_date
FROM counts WINDOW history AS (PARTITION BY event_type ORDER BY minute_start)"""


def silent_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inactivity gaps of at least one hour for each event type."""
    return series.find_inactivity_gaps(read_table(spark, data_dir, "stored_counts"))


SILENT_GAPS_SQL = f"""WITH {COUNTS_CTE},
gaps AS (
    SELECT event_type, minute_start + INTERVAL 1 MINUTE AS gap_start,
        lead(minute_start) OVER (PARTITION BY event_type ORDER BY minute_start) AS gap_end,
        date_diff('minute', gap_start, gap_end) AS silent_minutes
    FROM counts QUALIFY silent_minutes >= 60
), totals AS (SELECT minute_start, sum(event_count) AS events FROM counts GROUP BY ALL)
SELECT gaps.*, coalesce(sum(events), 0)::BIGINT AS other_events
FROM gaps LEFT JOIN totals ON minute_start >= gap_start AND minute_start < gap_end GROUP BY ALL"""


def count_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spike episodes in each event type's minute counts relative to the preceding hour."""
    return series.detect_spikes(read_table(spark, data_dir, "stored_counts"))


COUNT_SPIKES_SQL = f"""WITH {COUNTS_CTE},
spikes AS (
    SELECT bucket, event_type, event_count AS events, minute_start FROM counts
    QUALIFY events >= 20 AND 12 * events::HUGEINT > coalesce(sum(events) OVER (
        PARTITION BY event_type ORDER BY minute_start
        RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING), 0)
), episodes AS (
    SELECT *, minute_start
        - to_minutes(row_number() OVER (PARTITION BY event_type ORDER BY bucket)) AS episode
    FROM spikes
)
SELECT event_type, min(bucket) AS first_bucket, max(bucket) AS last_bucket,
    sum(events)::BIGINT AS event_count, max(events) AS peak_count
FROM episodes GROUP BY event_type, episode"""


def smoothed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each type's exponentially smoothed events per minute."""
    return series.compute_smoothed_rates(read_table(spark, data_dir, "stored_counts"))


SMOOTHED_RATES_SQL = f"""WITH {COUNTS_CTE}
SELECT own.bucket, event_type, own.event_count, sum(0.1 * past.event_count::DOUBLE
    * pow(0.9, date_diff('minute', past.minute_start, own.minute_start))) AS smoothed
FROM counts own JOIN counts past USING (event_type)
WHERE past.minute_start <= own.minute_start GROUP BY ALL"""


def robust_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event type's baseline minute count and spread, excluding outliers."""
    return baselines.compute_robust_baselines(
        read_table(spark, data_dir, "stored_counts")
    )


def level_shifts(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Segment each type's time series at level shifts in volume, such as a launch or retirement."""
    return baselines.detect_level_shifts(
        read_table(spark, data_dir, "stored_counts"), start, end
    )
