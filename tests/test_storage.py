"""Tests for write-once directories, scratch space, topics and archives."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from minutetally import schemas, storage
from minutetally.sources import topic as topics
from minutetally.sources.archive import read_archive, write_json_archive
from minutetally.sources.flush_log import FlushId, FlushLog
from tests.rows import utc_time, make_df, collect_tuples


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    def write_then_fail(staging_dir):
        spark.range(3).write.parquet(staging_dir)
        raise OSError("disk full")

    with pytest.raises(OSError):
        storage.write_once(spark, str(tmp_path / "out"), write_then_fail)
    assert list(tmp_path.iterdir()) == []


def test_concurrent_write_does_not_overwrite_first_commit(spark, tmp_path):
    path = str(tmp_path / "out")

    def write_with_concurrent_commit(staging_dir):
        spark.range(5).write.parquet(staging_dir)
        assert storage.write_once(spark, path, spark.range(2).write.parquet)

    assert not storage.write_once(spark, path, write_with_concurrent_commit)
    assert spark.read.parquet(path).count() == 2


def test_scratch_space_is_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in storage.materialize(spark.range(3), "x").inputFiles()
    )
    with storage.temporary_folder(spark, "x") as temp_dir:
        assert Path(temp_dir).parent == Path(checkpoint_dir) and Path(temp_dir).is_dir()
    assert not Path(temp_dir).exists()


def test_timestamps_are_written_with_parquet_statistics_for_pruning(spark, tmp_path):
    df = make_df(spark, [(utc_time("12:00"),)], "at TIMESTAMP").coalesce(1)
    storage.write_table(df, str(tmp_path / "out"))
    (file,) = tmp_path.glob("out/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).statistics.max == utc_time(
        "12:00"
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.scratch_path(
            SimpleNamespace(conf={}, sparkContext=cluster_context), "x"
        )


def test_scratch_path_leaves_checkpoint_dir_unset_in_local_mode():
    local_context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    path = storage.scratch_path(
        SimpleNamespace(conf={}, sparkContext=local_context), "x"
    )
    assert Path(path).parent.is_dir()


def test_flush_log_is_idempotent_and_ignores_uncommitted_attempts(spark, tmp_path):
    log = FlushLog(spark, str(tmp_path / "log"), "id BIGINT")
    assert collect_tuples(log.read()) == collect_tuples(log.read_latest()) == []
    assert log.append(spark.range(1), FlushId("a", 9))
    assert log.append(spark.range(1, 2), FlushId("a", 10))
    assert not log.append(spark.range(7), FlushId("a", 10))
    spark.range(7).write.parquet(str(tmp_path / "log/writer=a/_attempt-1"))
    assert collect_tuples(log.read()) == [(0, "a", 9), (1, "a", 10)]
    assert collect_tuples(log.read_latest()) == [(1,)]


def test_task_retries_do_not_duplicate_rows(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor loss made up for the test")

    log = FlushLog(spark, str(tmp_path), "id BIGINT")
    log.append(
        spark.range(0, 100, 1, 4).mapInArrow(fail_first_attempt, "id BIGINT"),
        FlushId("a"),
    )
    assert collect_tuples(log.read_latest()) == [(i,) for i in range(100)]


def test_publish_requires_topic_and_preserves_existing_messages(spark, tmp_path):
    topic = str(tmp_path / "topic")
    payloads_df = make_df(spark, [("é",)], "payload STRING")
    with pytest.raises(FileNotFoundError):
        topics.publish_messages(payloads_df, topic)
    topics.create_topic(spark, topic)
    with pytest.raises(FileExistsError):
        topics.create_topic(spark, topic)
    for batch_name in (None, None, "retried", "retried"):
        topics.publish_messages(payloads_df, topic, batch_name)
    assert (
        collect_tuples(topics.read_topic_snapshot(spark, topic).select("payload"))
        == [("é",)] * 3
    )


def test_kafka_records_with_invalid_utf8_are_converted_to_messages(spark):
    # Synthetic records in the Kafka source's format.
    rows = [
        ("é".encode(), utc_time("12:00")),
        (b"a\xff", utc_time("12:01")),
        (None, utc_time("12:02")),
    ]
    records_df = spark.createDataFrame(rows, "value BINARY, timestamp TIMESTAMP")
    expected = [
        ("a�", utc_time("12:01")),
        ("é", utc_time("12:00")),
        (None, utc_time("12:02")),
    ]
    assert collect_tuples(topics.kafka_records_to_messages(records_df)) == expected


def test_json_archive_round_trip_preserves_messages(spark, tmp_path):
    rows = [
        (1, None, None, utc_time("12:00:59.999999")),
        (2, 7, "", utc_time("02:30", "2024-03-10")),
    ]
    rows.append((3, 7, ' {"a":\r\n"🟣"', utc_time("12:00")))
    write_json_archive(
        make_df(spark, rows, schemas.MESSAGES), str(tmp_path / "archive")
    )
    assert collect_tuples(read_archive(spark, str(tmp_path / "archive"))) == rows
