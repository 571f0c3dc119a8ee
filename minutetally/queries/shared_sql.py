"""DuckDB common table expressions and helpers shared by the queries' SQL statements."""

BUCKET_FORMAT = "'%Y-%m-%dT%H:%M:00.000'"
AUDIT_FORMAT = "'%Y-%m-%dT%H:%M:%S.%gZ'"
WIRE_FORMAT = "'%Y-%m-%dT%H:%M:%S.%f'"


def parse_iso_time(expr: str) -> str:
    """Return SQL that parses a string expression as an ISO 8601 timestamp."""
    datetime_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?"
    offset_pattern = r"(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?"
    return rf"""CASE WHEN regexp_full_match({expr}, '{datetime_pattern}{offset_pattern}') THEN
        try_cast(regexp_extract({expr}, '^.{{19}}(\.\d{{1,6}})?') AS TIMESTAMP)
        - to_minutes(CASE WHEN {expr}[-6] IN ('+', '-')
            THEN {expr}[-6:-4]::INT * 60 + ({expr}[-6] || {expr}[-2:])::INT ELSE 0 END) END"""


def extract_json_field(json_expr: str, field_name: str, numbers: bool = True) -> str:
    """Return SQL that extracts a top-level JSON string (or number, if ``numbers``) as text."""
    allowed_types = (
        "'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'" if numbers else "'VARCHAR'"
    )
    return (
        f"CASE WHEN json_type({json_expr}, '$.{field_name}') IN ({allowed_types}) "
        f"THEN json_extract_string({json_expr}, '$.{field_name}') END"
    )


def parse_integer(expr: str) -> str:
    """Return SQL that casts an optionally signed string of 1-18 digits to BIGINT, else NULL."""
    return rf"CASE WHEN regexp_full_match({expr}, '[+-]?\d{{1,18}}') THEN {expr}::BIGINT END"


def parse_audit_time(expr: str) -> str:
    """Return SQL that parses an audit timestamp string, yielding NULL for other formats."""
    return rf"CASE WHEN regexp_full_match({expr}, '.*\.\d{{3}}Z') THEN {parse_iso_time(expr)} END"


# parsed: all messages with their fields and both timestamps. valid, compat: events per parse mode.
MESSAGES_CTE = rf"""
documents AS (
    SELECT message_id, publisher_id, payload, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts,
        regexp_extract_all(payload, '[^\]}}]*[\]}}]') AS pieces,
        CASE WHEN json_valid(payload) THEN payload ELSE list_filter(
            [array_to_string(pieces[:n], '') FOR n IN range(1, len(pieces) + 1)],
            lambda start: json_valid(start))[1] END AS document
    FROM topic_messages
), fields AS (
    SELECT *, {extract_json_field("document", "id")} AS event_id,
        {extract_json_field("document", "type")} AS event_type,
        {extract_json_field("document", "timestamp", numbers=False)} AS timestamp_text
    FROM documents
), parsed AS (
    SELECT *, {parse_iso_time("timestamp_text")} AS iso_ts,
        make_timestamp(part[1], 1, 1, 0, 0, 0) + to_months(part[2] - 1) + to_days(part[3] - 1)
            + to_hours(part[4]) + to_minutes(part[5]) + to_seconds(part[6])
            + to_milliseconds(part[7]) AS compat_ts,
        event_id IS NOT NULL AND event_type IS NOT NULL AND iso_ts IS NOT NULL AS is_valid,
        date_trunc('minute', arrival_ts) AS window_start
    FROM (
        SELECT *, try_cast(string_split_regex(regexp_extract(timestamp_text,
            '^(\d{{4}}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?\.\d{{1,9}})(\D|$)', 1), '\D') AS INT[]) AS part
        FROM fields)
), valid AS (
    SELECT *, iso_ts AS event_ts, date_trunc('minute', iso_ts) AS minute_start,
        strftime(iso_ts, {BUCKET_FORMAT}) AS bucket, bucket || ':' || event_type AS row_key
    FROM parsed WHERE is_valid
), compat AS (
    SELECT strftime(compat_ts, {BUCKET_FORMAT}) AS bucket, event_type,
        bucket || ':' || event_type AS row_key
    FROM parsed WHERE event_id IS NOT NULL AND row_key IS NOT NULL
)"""

# counts: the stored table with UTC timestamps. hourly: its totals per hour and event type.
COUNTS_CTE = """
counts AS (
    SELECT row_key, bucket, event_type, event_count,
        make_timestamp(epoch_us(created_at)) AS created_at,
        make_timestamp(epoch_us(updated_at)) AS updated_at, bucket::TIMESTAMP AS minute_start
    FROM stored_counts
), hourly AS (
    SELECT date_trunc('hour', minute_start) AS hour_start, event_type,
        sum(event_count)::BIGINT AS event_count
    FROM counts GROUP BY ALL
)"""

# writes: the log of flushed counts with UTC timestamps. deltas: the latest write per batch and key.
DELTAS_CTE = """
writes AS (
    SELECT * REPLACE (make_timestamp(epoch_us(written_at)) AS written_at) FROM count_deltas
), deltas AS (
    SELECT * FROM writes QUALIFY row_number() OVER (
        PARTITION BY batch_id, bucket, event_type ORDER BY written_at DESC, event_count DESC) = 1
)"""

# cells: all versions in the counts column family. latest: current cells. readable: valid decoded rows.
CELLS_CTE = rf"""
cells AS (
    SELECT DISTINCT row_key, qualifier, cell_value,
        make_timestamp(epoch_us(version_ts)) AS version_ts
    FROM count_cells WHERE column_family = 'cf1'
), latest AS (
    SELECT row_key, qualifier, cell_value FROM cells
    QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY version_ts DESC) = 1
), decoded AS (
    SELECT row_key, row_key[:23] AS bucket, row_key[25:] AS event_type,
        max({parse_integer("cell_value")}) FILTER (qualifier = 'Count') AS event_count,
        max({parse_audit_time("cell_value")}) FILTER (qualifier = 'CreatedAt') AS created_at,
        max({parse_audit_time("cell_value")}) FILTER (qualifier = 'UpdatedAt') AS updated_at
    FROM latest GROUP BY row_key
), readable AS (
    SELECT * FROM decoded
    WHERE COLUMNS(*) IS NOT NULL AND row_key[17:24] = ':00.000:'
        AND {parse_iso_time("bucket")} IS NOT NULL
)"""

# sent: the producer log with UTC timestamps.
SENT_CTE = """
sent AS (
    SELECT event_id, make_timestamp(epoch_us(event_ts)) AS event_ts, event_type FROM sent_events
)"""
