"""Tests for the counting job, its CLI and the event generator."""

import math
import os
import threading
import time
import uuid
from collections import Counter
from datetime import UTC, datetime

import pytest

from minutetally import schemas
from minutetally.cli import main
from minutetally.operators.events import parse_events
from minutetally.queries import counting, publishing
from minutetally.sources import topic as topics
from minutetally.sources.cell_store import CellStore
from minutetally.sources.counts_table import CountsTable
from minutetally.sources.tables import read_table
from minutetally.sources.topic import read_topic_snapshot
from minutetally.streaming.counting import CountingSettings, start_counting
from minutetally.streaming.generator import generate_events
from minutetally.streaming.runs import RunConfig
from minutetally.streaming.windows import SlidingCounts
from tests.feed import StreamHarness
from tests.rows import utc_time, bucket, make_df, make_message, collect_tuples


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def job(spark, feed):
    def start(_stream, run_config):
        settings = CountingSettings(
            str(feed.source), feed.output, run_config, source_format="parquet"
        )
        return start_counting(spark, settings)

    return start


def totals(spark, path):
    return collect_tuples(
        CountsTable(spark, path).read()["bucket", "event_type", "event_count"]
    )


def test_totals_are_correct_with_late_events_duplicate_ids_and_replay(spark, feed, job):
    first_message = make_message("12:00:10", "12:00:11")
    feed.run(
        job,
        first_message,
        make_message("12:00:20", "12:00:21"),
        make_message("12:00:30", "12:00:31", "Red"),
    )
    feed.run_with_crash(
        job,
        make_message("12:00:59", "12:01"),
        make_message("12:10", "12:10:01", "Blue"),
    )
    feed.run(job, make_message("12:20", "12:20:01", "Blue"))
    feed.run(job, make_message("12:00:40", "12:30"), first_message)
    before_idle_restart = collect_tuples(CountsTable(spark, feed.output).read())
    feed.run(job)
    assert collect_tuples(CountsTable(spark, feed.output).read()) == before_idle_restart
    assert totals(spark, feed.output) == [
        (bucket("12:00"), "Green", 5),
        (bucket("12:00"), "Red", 1),
        (bucket("12:10"), "Blue", 1),
        (bucket("12:20"), "Blue", 1),
    ]
    green_row, red_row = before_idle_restart[:2]
    assert green_row[4] == red_row[4] == red_row[5] < green_row[5]


def test_new_checkpoint_increments_existing_counts(spark, feed, job, tmp_path):
    feed.run(job, make_message("12:00", "12:00"))
    job(feed.stream, RunConfig(str(tmp_path / "fresh"), drain=True)).awaitTermination()
    assert totals(spark, feed.output) == [(bucket("12:00"), "Green", 2)]


def test_counts_file_with_old_modification_time(spark, feed, job):
    feed.run(job, *[make_message("12:00", "12:00")] * 100)
    feed.send(*[make_message("12:00", "12:00")] * 50)
    os.utime(max(feed.source.iterdir()), (1000, 1000))
    feed.run(job)
    assert totals(spark, feed.output) == [(bucket("12:00"), "Green", 150)]


def test_drains_backlog_in_bounded_batches(spark, feed, job, tmp_path, monkeypatch):
    monkeypatch.setattr(topics, "BATCH_BYTES", 1000)
    for _ in range(3):
        feed.send(make_message("12:00", "12:00"))
    feed.run(job)
    assert len(list(tmp_path.glob("output/writer=*/flush=*"))) == 3
    assert totals(spark, feed.output) == [(bucket("12:00"), "Green", 3)]


def test_running_job_flushes_until_stopped(spark, feed, job):
    flushed = threading.Semaphore(0)
    run_config = RunConfig(
        feed.checkpoint,
        flush_interval="1 second",
        after_flush=lambda _: flushed.release(),
    )
    query = job(feed.stream, run_config)
    try:
        for count in (1, 2):
            feed.send(make_message("12:00", "12:00"))
            assert flushed.acquire(timeout=120)
            assert totals(spark, feed.output) == [(bucket("12:00"), "Green", count)]
        assert query.isActive
    finally:
        query.stop()


def test_job_requires_source_table_and_checkpoint():
    with pytest.raises(ValueError, match="source, table"):
        CountingSettings("", None, RunConfig("progress"))
    with pytest.raises(ValueError, match="checkpoint"):
        RunConfig("")
    with pytest.raises(SystemExit):
        main(["count", "--source", "topic", "--table", "counts"])


def test_missing_topic_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        counting.streaming_counts(spark, str(tmp_path))


def test_cli_end_to_end(spark, tmp_path, capsys):
    topic, table, compacted_table = (
        str(tmp_path / name) for name in ("topic", "table", "copy")
    )
    count_args = [
        "count",
        "--source",
        topic,
        "--checkpoint",
        str(tmp_path / "progress"),
        "--drain",
    ]
    with pytest.raises(SystemExit):
        main(["generate", "--topic", topic, "--count", "5"])
    main(["create-topic", "--topic", topic])
    main(["generate", "--topic", topic, "--count", "5"])
    main([*count_args, "--table", table])
    main(["compact", "--table", table, "--target", compacted_table])
    main(["generate", "--topic", topic, "--count", "7"])
    main([*count_args, "--table", compacted_table])
    rows = totals(spark, compacted_table)
    assert sum(row[2] for row in rows) == 12

    keys = [f"{minute}:{event_type}" for minute, event_type, _ in rows]
    main(["scan", "--table", compacted_table])
    scan_output = capsys.readouterr().out
    assert sorted(keys, key=scan_output.index) == keys
    main(
        [
            "lookup",
            "--table",
            compacted_table,
            "--bucket",
            rows[0][0],
            "--type",
            rows[0][1],
        ]
    )
    lookup_output = capsys.readouterr().out
    assert [key for key in keys if key in lookup_output] == keys[:1]
    main(["export", "--table", compacted_table, "--target", str(tmp_path / "export")])
    assert spark.read.parquet(str(tmp_path / "export")).count() == len(rows)


@pytest.fixture
def hundred_events(spark, tmp_path):
    """Create a topic with 100 generated events and return the CLI arguments to drain it."""
    topic = str(tmp_path / "topic")
    main(["create-topic", "--topic", topic])
    main(["generate", "--topic", topic, "--count", "100"])
    return ["--source", topic, "--checkpoint", str(tmp_path / "progress"), "--drain"]


@pytest.fixture
def shown(capsys):
    """Return a function that runs a CLI command and parses its printed table into dicts."""

    def run_command(*args):
        main(args)
        lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        header, *rows = ([cell.strip() for cell in line.split("|")] for line in lines)
        return [dict(zip(header, row)) for row in rows]

    return run_command


@pytest.mark.parametrize(
    ("name", "column"),
    [("arrival-windows", "event_count"), ("late-routing", "on_time")],
)
def test_close_emits_results_pending_after_drain(
    hundred_events, shown, tmp_path, capsys, name, column
):
    table_args = ["--table", str(tmp_path / "table")]
    main(["stream", name, *table_args, *hundred_events])
    assert "pending" in capsys.readouterr().out
    main(["stream", name, *table_args, *hundred_events, "--close"])
    assert sum(int(row[column]) for row in shown("show", name, *table_args)) == 100


def test_table_commands_support_cell_store(spark, hundred_events, shown, tmp_path):
    store_path, compacted_path, export_path = (
        str(tmp_path / name) for name in ("store", "copy", "export")
    )
    family_args = ["--column-family", "cf1"]
    main(["count", "--table", store_path, *family_args, *hundred_events])
    main(
        [
            "compact",
            "--table",
            store_path,
            *family_args,
            "--target",
            compacted_path,
            "--expire-at",
            "2024-01-01",
        ]
    )
    cells = shown("scan", "--table", compacted_path, *family_args, "--rows", "100")
    counts = {
        cell["row_key"]: cell["cell_value"]
        for cell in cells
        if cell["qualifier"] == "Count"
    }
    assert sum(map(int, counts.values())) == 100

    key = min(counts)
    (row,) = shown(
        "lookup",
        "--table",
        compacted_path,
        *family_args,
        "--bucket",
        key[:23],
        "--type",
        key[24:],
    )
    assert (row["found"], row["count_text"]) == ("true", counts[key])
    main(["export", "--table", compacted_path, *family_args, "--target", export_path])
    assert spark.read.parquet(export_path).count() == len(cells)


def test_scan_rejects_wrong_table_type(spark, feed, job, tmp_path, capsys):
    feed.run(job, make_message("12:00", "12:00"))
    store = CellStore(spark, str(tmp_path / "store"))
    store.load(
        make_df(spark, [("key", "cf1", "Count", "1", utc_time("12:00"))], schemas.CELLS)
    )
    error_cases = {
        (store.path,): "not a counts table",
        (f"{store.path}/cells",): "not a counts table",
        (str(feed.source),): "not a counts table",
        (feed.output, "--column-family", "cf1"): "not a cell store",
    }
    for args, expected_error in error_cases.items():
        with pytest.raises(SystemExit):
            main(["scan", "--table", *args])
        assert expected_error in capsys.readouterr().err


def test_stream_increments_counts_written_by_cli_put(spark, feed, job, tmp_path):
    writes_path = str(tmp_path / "writes")
    write_log = [(1, bucket("12:00"), "Green", 40, utc_time("13:00"))]
    make_df(spark, write_log, schemas.DELTAS).write.parquet(writes_path)
    feed.run(job, make_message("12:00", "12:00"))
    for _ in range(2):
        main(["put", "--table", feed.output, "--writes", writes_path])
    feed.run(job, *[make_message("12:00", "14:00")] * 2)
    assert totals(spark, feed.output) == [(bucket("12:00"), "Green", 42)]


def test_cli_runs_stream_and_query_commands(spark, feed, sample_dir, tmp_path):
    feed.send(make_message("12:00", "12:00"))
    path_args = ["--source", str(feed.source), "--table", feed.output]
    run_args = ["--checkpoint", feed.checkpoint, "--format", "parquet", "--drain"]
    main(
        [
            "stream",
            "sliding",
            *path_args,
            *run_args,
            "--option",
            "maxFilesPerTrigger",
            "1",
        ]
    )
    assert SlidingCounts(spark, feed.output).read().count() == 5

    main(
        [
            "query",
            "type_summary",
            "--data-dir",
            sample_dir,
            "--target",
            str(tmp_path / "types"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "types")).filter("documented").count() == 5


def test_generated_events_have_current_timestamps_unique_ids_and_uniform_types(
    spark, sample_dir
):
    start_time = datetime.now(UTC)
    ids, timestamps, event_types = zip(
        *collect_tuples(publishing.generate_events(spark, sample_dir))
    )
    num_events = read_table(spark, sample_dir, "sent_events").count()
    assert len(ids) == len(set(ids)) == num_events
    assert all(str(uuid.UUID(event_id, version=4)) == event_id for event_id in ids)
    assert start_time <= min(timestamps) <= max(timestamps) <= datetime.now(UTC)
    assert len(set(timestamps)) > num_events / 10
    assert set(event_types) == {"Red", "Orange", "Yellow", "Green", "Blue"}
    assert all(
        abs(count - num_events / 5) <= 2 * math.sqrt(num_events)
        for count in Counter(event_types).values()
    )


def test_generator_runs_until_stopped_when_count_is_zero(spark, tmp_path):
    query = generate_events(spark, str(tmp_path), count=0, per_second=50)
    try:
        deadline = time.monotonic() + 120
        while sum(progress.numInputRows > 0 for progress in query.recentProgress) < 2:
            assert query.isActive and time.monotonic() < deadline
            time.sleep(0.2)
    finally:
        query.stop()
    ids = collect_tuples(
        parse_events(read_topic_snapshot(spark, str(tmp_path))).select("event_id")
    )
    assert len(set(ids)) == len(ids) >= 100
