"""Test that CellStore limits the cells sorted per task, regardless of file compression ratio."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from minutetally import schemas
from minutetally.sources import cell_store
from minutetally.sources.flush_log import FlushId
from tests.rows import utc_time, bucket, make_df, collect_tuples

NOON_BUCKET = bucket("12:00")
TYPES = [f"T{i:03}" for i in range(300)]
TASK_CELLS = 200


@pytest.fixture
def store(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cell_store, "TASK_CELLS", TASK_CELLS, raising=False)
    versions = [
        ("CreatedAt", "then", "12:01"),
        ("Count", "1", "12:01"),
        ("Count", "2", "12:02"),
    ]
    cells = [
        (f"{NOON_BUCKET}:{event_type}", "cf1", qualifier, value, utc_time(time_str))
        for event_type in TYPES
        for qualifier, value, time_str in versions
    ]
    store = cell_store.CellStore(spark, str(tmp_path))
    store.load(make_df(spark, cells, schemas.CELLS))
    return store


@pytest.mark.parametrize("method", ["read", "scan"])
def test_reads_latest_cells_in_bounded_partitions(store, method):
    latest_df = getattr(store, method)()
    partition_sizes = [
        size
        for _, size in collect_tuples(latest_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 2 * len(TYPES) and max(partition_sizes) <= TASK_CELLS
    values_df = latest_df.select("qualifier", "cell_value").distinct()
    assert collect_tuples(values_df) == [("Count", "2"), ("CreatedAt", "then")]


def test_flush_limits_rows_per_file(spark, store, tmp_path):
    counts = [(NOON_BUCKET, event_type, 5) for event_type in TYPES]
    schema = "bucket STRING, event_type STRING, event_count BIGINT"
    assert store.add(make_df(spark, counts, schema).coalesce(1), FlushId("job"))
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("cells/*=job/**/*.parquet")
    ]
    assert sum(row_counts) == 4 * len(TYPES) and max(row_counts) <= TASK_CELLS
    expected = [(f"{NOON_BUCKET}:{event_type}", "Count", "7") for event_type in TYPES]
    assert collect_tuples(store.read().filter("qualifier = 'Count'")) == expected
