"""Helpers for building small test inputs and collecting results as plain Python values."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from minutetally.sources.tables import TABLE_SCHEMAS, table_path

# Disable partition coalescing and automatic broadcasts so small tables are planned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def utc_time(time_str: str, day: str = "2024-01-01") -> datetime:
    """Return a UTC datetime for the given time of day and date."""
    return datetime.fromisoformat(f"{day}T{time_str}").replace(tzinfo=UTC)


def minutes(count: float) -> timedelta:
    return timedelta(minutes=count)


def bucket(ts: datetime | str) -> str:
    """Return the minute bucket for a datetime, or for a time string on the default date."""
    return f"{utc_time(ts) if isinstance(ts, str) else ts:%Y-%m-%dT%H:%M}:00.000"


def make_payload(ts: datetime, event_type: str = "Green", event_id: str = "a") -> str:
    timestamp_str = f"{ts:%Y-%m-%dT%H:%M:%S.%f}"
    return json.dumps({"id": event_id, "timestamp": timestamp_str, "type": event_type})


def make_message(
    event_time: str, arrival_time: str, event_type="Green", event_id="a", publisher=1
) -> tuple:
    """Build a valid message row from event and arrival time strings on the default date."""
    return (
        0,
        publisher,
        make_payload(utc_time(event_time), event_type, event_id),
        utc_time(arrival_time),
    )


def make_count_row(
    ts: datetime, event_type: str, count: int, created_at=None, updated_at=None
) -> tuple:
    minute_bucket = bucket(ts)
    return (
        f"{minute_bucket}:{event_type}",
        minute_bucket,
        event_type,
        count,
        created_at or ts,
        updated_at or ts,
    )


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, schema.split(","))
    ]
    columns = [[row[i] for row in rows] for i in range(len(fields))]
    return pa.table(columns, schema=pa.schema(fields))


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in ascending order, with nulls last and timestamps in UTC."""
    table = df.toArrow()
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    return [tuple(row.values()) for row in sorted_table.to_pylist()]


def write_tables(data_dir: Path, files: int = 1, **tables: list[tuple]) -> str:
    """Write each table as a Parquet directory under ``data_dir``. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table_dir = Path(table_path(str(data_dir), name))
        table_dir.mkdir(parents=True)
        for part in range(files):
            rows = tables.get(name, [])[part::files]
            pq.write_table(
                make_arrow_table(rows, schema), table_dir / f"{part}.parquet"
            )
    return str(data_dir)
