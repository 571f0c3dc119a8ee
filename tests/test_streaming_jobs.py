"""Tests for each streaming job's output between micro-batches and its idempotency on replay."""

import pytest
from pyspark.errors import StreamingQueryException

from minutetally import schemas
from minutetally.sources.compaction import compact_files
from minutetally.sources.flush_log import FlushLog
from minutetally.sources.tables import read_table, table_path
from minutetally.streaming import replay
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
from minutetally.streaming.runs import RunConfig, start_foreach_batch
from minutetally.streaming.windows import ArrivalWindows, Rollups
from tests.feed import StreamHarness, fail
from tests.rows import (
    utc_time,
    bucket,
    make_count_row,
    make_df,
    make_message,
    minutes,
    make_payload,
    collect_tuples,
    write_tables,
)
from tests.work import measured

NOON_BUCKET = bucket("12:00")
# A synthetic malformed message.
MALFORMED_RECORD = (0, None, "junk", utc_time("12:00"))


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_window_is_emitted_once_on_close(spark, feed):
    windows = ArrivalWindows(spark, feed.output, disorder_seconds=0)
    feed.run(windows.start, make_message("12:00:10", "12:00:11"))
    assert collect_tuples(windows.read()) == []

    feed.run_with_crash(
        windows.start,
        make_message("12:00", "12:00:59"),
        make_message("12:00:59", "12:01"),
    )
    closed_windows = [(utc_time("12:00"), utc_time("12:01"), NOON_BUCKET, "Green", 2)]
    assert collect_tuples(windows.read()) == closed_windows

    for _ in range(2):
        windows.close()
    assert collect_tuples(windows.read()) == [
        *closed_windows,
        (utc_time("12:01"), utc_time("12:02"), NOON_BUCKET, "Green", 1),
    ]
    with pytest.raises(RuntimeError):
        feed.run(windows.start)


def test_late_arrivals_for_closed_window_are_reported_separately(spark, feed):
    windows = ArrivalWindows(spark, feed.output)
    feed.run(windows.start, make_message("12:00", "12:05"))
    feed.run(windows.start, MALFORMED_RECORD)
    feed.run_with_crash(
        windows.start, make_message("12:00", "12:02"), make_message("12:00", "12:04:30")
    )
    windows.close()
    closed_df = windows.read()["window_start", "event_count"]
    assert collect_tuples(closed_df) == [(utc_time("12:04"), 1), (utc_time("12:05"), 1)]
    assert collect_tuples(windows.stragglers()) == [
        (utc_time("12:02"), utc_time("12:03"), NOON_BUCKET, "Green", 1)
    ]


def test_revisions_are_independent_of_batch_boundaries(spark, feed):
    log = RevisionLog(spark, feed.output)
    feed.run(
        log.start, make_message("12:00", "11:58"), make_message("12:00", "12:30:01")
    )
    feed.run_with_crash(
        log.start, make_message("12:00", "12:30:02"), make_message("12:00", "23:00")
    )
    assert collect_tuples(log.read()) == [
        (NOON_BUCKET, "Green", utc_time("12:30"), 30, 2, 3),
        (NOON_BUCKET, "Green", utc_time("23:00"), 660, 1, 4),
    ]
    assert collect_tuples(log.totals()) == [(NOON_BUCKET, "Green", 4)]


def test_bucket_is_published_after_grace_period_and_never_revised(spark, feed):
    router = LateEventRouter(spark, feed.output)
    feed.run(
        router.start,
        make_message("12:00", "12:10:59.999999"),
        make_message("23:00", "12:05"),
    )
    assert collect_tuples(router.published()) == []

    feed.run(router.start, MALFORMED_RECORD)
    feed.run_with_crash(
        router.start, make_message("12:00:59", "12:11", event_id="late")
    )
    assert collect_tuples(router.published()) == [(NOON_BUCKET, "Green", 1)]
    assert collect_tuples(router.late_events()) == [
        (utc_time("12:11"), "late", utc_time("12:00:59"), "Green")
    ]

    for _ in range(2):
        router.close()
    assert collect_tuples(router.read()) == [
        (NOON_BUCKET, "Green", 1, 1),
        (bucket("23:00"), "Green", 1, 0),
    ]


def test_event_delayed_by_source_does_not_reopen_bucket(spark, feed):
    router = LateEventRouter(spark, feed.output)
    feed.run(
        router.start, make_message("12:00", "12:00"), make_message("12:00", "12:20")
    )
    feed.run(router.start, MALFORMED_RECORD)
    feed.run(router.start, make_message("12:00", "12:01"))
    assert collect_tuples(router.read()) == [(NOON_BUCKET, "Green", 1, 2)]


def test_router_reads_previous_flush_once(spark, feed):
    router = LateEventRouter(spark, feed.output)
    num_rows = 1000
    feed.run(
        router.start, *(make_message("12:00", "12:00", str(n)) for n in range(num_rows))
    )
    with measured(spark) as metrics:
        feed.run(router.start, make_message("12:00", "12:11"))
    assert router.published().count() == num_rows
    assert metrics.rows_read // num_rows == 1


def test_router_skips_already_written_batch(spark, feed):
    router = LateEventRouter(spark, feed.output)
    feed.crash(router.start, make_message("12:00", "12:11"))
    with measured(spark) as metrics:
        feed.run(router.start)
    assert collect_tuples(router.read()) == [(NOON_BUCKET, "Green", 0, 1)]
    assert metrics.rows_read == 0


def test_router_counts_duplicates_and_uses_stream_time_for_null_arrival_ts(spark, feed):
    router = LateEventRouter(spark, feed.output)
    null_ts_message = (0, 1, make_payload(utc_time("12:00")), None)
    # With no arrival timestamp and no stream time yet, an event is neither on time nor late.
    feed.run(router.start, null_ts_message, (0, 1, None, utc_time("13:00")))
    for arrival in ("12:01", "12:11"):
        feed.run(router.start, *[make_message("12:00", arrival, "", "")] * 2)
        feed.run(router.start, null_ts_message)
    router.close()
    assert collect_tuples(router.read()) == [
        (NOON_BUCKET, "", 2, 2),
        (NOON_BUCKET, "Green", 1, 1),
    ]
    assert collect_tuples(router.late_events()) == [
        *[(utc_time("12:11"), "", utc_time("12:00"), "")] * 2,
        (None, "a", utc_time("12:00"), "Green"),
    ]


def test_router_recovers_from_crash_between_writes(spark, feed, monkeypatch):
    router = LateEventRouter(spark, feed.output)
    original_append = FlushLog.append

    def fail_counts_append(log, df, flush_id):
        return (
            fail(flush_id)
            if log.path.endswith("counts")
            else original_append(log, df, flush_id)
        )

    feed.run(router.start, make_message("12:00", "12:00"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(FlushLog, "append", fail_counts_append)
        feed.run(
            router.start, make_message("12:00", "12:10"), make_message("12:00", "12:11")
        )
    feed.run(router.start)
    assert collect_tuples(router.read()) == [(NOON_BUCKET, "Green", 2, 1)]


def test_job_resumes_from_compacted_output_after_crash(spark, feed):
    router = LateEventRouter(spark, feed.output)
    feed.run(
        router.start, make_message("11:00", "11:00"), make_message("23:00", "11:00")
    )
    feed.run(
        router.start, make_message("11:00", "12:00"), make_message("12:00", "12:00")
    )
    feed.crash(
        router.start, make_message("11:00", "12:01"), make_message("12:00", "12:01")
    )
    compact_files(spark, feed.output, f"{feed.output}-merged")

    resumed_router = LateEventRouter(spark, f"{feed.output}-merged")
    feed.run(resumed_router.start, make_message("12:00", "12:02"))
    resumed_router.close()
    assert collect_tuples(resumed_router.read().drop("event_type")) == [
        (bucket("11:00"), 1, 2),
        (NOON_BUCKET, 3, 0),
        (bucket("23:00"), 1, 0),
    ]


def test_job_uses_rocksdb_state_store_and_restores_session_conf(spark, feed, tmp_path):
    original_conf = spark.conf.getAll
    feed.run(RevisionLog(spark, feed.output).start, make_message("12:00", "12:00"))
    assert list(tmp_path.glob("checkpoint/state/**/*.changelog"))
    assert spark.conf.getAll == original_conf


def test_large_table_is_replayed_in_more_batches(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(replay, "_BATCH_ROWS", 200)
    messages_df = read_table(spark, awkward_dir, "topic_messages").select("arrival_ts")
    batches = []

    def start_job(stream_df, run_config):
        return start_foreach_batch(
            stream_df, run_config, lambda df, _: batches.append(collect_tuples(df))
        )

    replay.replay_in_order(messages_df, start_job, str(tmp_path))
    assert len(batches) == messages_df.count() // 200
    assert [row for batch in batches for row in batch] == collect_tuples(messages_df)


@pytest.mark.parametrize("restart", [False, True])
def test_replay_restarts_job_only_when_requested(spark, awkward_dir, tmp_path, restart):
    messages_df = read_table(spark, awkward_dir, "topic_messages").select("arrival_ts")
    calls = []

    def start_job(stream_df, run_config):
        calls.append("start")
        return start_foreach_batch(
            stream_df, run_config, lambda _, flush_id: calls.append(flush_id.number)
        )

    replay.replay_in_order(messages_df, start_job, str(tmp_path), restart)
    assert calls == ["start", 0, *["start"] * restart, 1, 2]
    assert not spark.streams.active


def test_job_failure_aborts_replay(spark, awkward_dir, tmp_path):
    def start_job(stream_df, run_config):
        return start_foreach_batch(
            stream_df, run_config, lambda _, flush_id: fail(flush_id)
        )

    with pytest.raises(StreamingQueryException, match="crash made up"):
        replay.replay_in_order(
            read_table(spark, awkward_dir, "topic_messages"), start_job, str(tmp_path)
        )


def test_table_can_be_replayed_in_place(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(replay, "Replay")
    num_files, batch_sizes = 6, []
    data_dir = write_tables(
        tmp_path / "data", num_files, topic_messages=[MALFORMED_RECORD] * num_files
    )

    def start_job(stream_df, run_config):
        return start_foreach_batch(
            stream_df, run_config, lambda df, _: batch_sizes.append(df.count())
        )

    topic = table_path(data_dir, "topic_messages")
    replay.replay_in_batches(
        spark, topic, start_job, str(tmp_path / "progress"), in_place=True
    )
    assert batch_sizes == [num_files // 3] * 3


def test_deduplication_state_persists_across_restarts(spark, feed):
    distinct_counts = DistinctCounts(spark, feed.output)
    message = make_message("12:00:10", "12:00:11")
    feed.run_with_crash(distinct_counts.start, message, message)
    feed.run_with_crash(
        distinct_counts.start, message, make_message("12:00:10.000001", "23:00")
    )
    assert collect_tuples(distinct_counts.read()) == [(NOON_BUCKET, "Green", 2, 2)]


@pytest.mark.parametrize(
    "job_type",
    [ArrivalWindows, RevisionLog, LateEventRouter, InactivityAlerts, ThresholdAlerts],
)
def test_stateful_job_rejects_output_from_another_checkpoint(spark, feed, job_type):
    job = job_type(spark, feed.output)
    feed.run(job.start, make_message("12:00", "12:01"))
    feed.checkpoint += "-fresh"
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        feed.run(job.start)


def test_rollups_recover_from_crash_between_writes(spark, feed, monkeypatch):
    rollups = Rollups(spark, feed.output)
    original_append = FlushLog.append

    def fail_day_append(log, df, flush_id):
        return (
            fail(flush_id)
            if log.path.endswith("day")
            else original_append(log, df, flush_id)
        )

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(FlushLog, "append", fail_day_append)
        feed.run(rollups.start, make_message("12:01", "12:01"))
    assert [row[0] for row in collect_tuples(rollups.read())] == ["hour", "minute"]
    feed.run(rollups.start)
    assert collect_tuples(rollups.read()) == [
        ("day", utc_time("00:00"), "Green", 1),
        ("hour", utc_time("12:00"), "Green", 1),
        ("minute", utc_time("12:01"), "Green", 1),
    ]


def test_late_event_merges_adjacent_sessions(spark, feed):
    sessionizer = TypeSessionizer(spark, feed.output)
    isolated_time = "12:10:00.000001"
    feed.run(
        sessionizer.start,
        *(
            make_message(event_time, "12:11")
            for event_time in ("11:55", "12:05", isolated_time)
        ),
    )
    assert sessionizer.read().count() == 3
    feed.run_with_crash(sessionizer.start, make_message("12:00", "23:00"))
    assert collect_tuples(sessionizer.read()) == [
        ("Green", utc_time("11:55"), utc_time("12:05"), 3),
        ("Green", utc_time(isolated_time), utc_time(isolated_time), 1),
    ]


def test_session_spans_midnight(spark, feed):
    sessionizer = TypeSessionizer(spark, feed.output, gap_minutes=7)
    midnight = utc_time("00:00", "2024-01-02")
    for offsets in ([-8, 20], [-1, 1], [8]):
        feed.run(
            sessionizer.start,
            *((0, 1, make_payload(midnight + minutes(n)), midnight) for n in offsets),
        )
    assert collect_tuples(sessionizer.read()["first_ts", "event_count"]) == [
        (midnight - minutes(8), 4),
        (midnight + minutes(20), 1),
    ]


def test_threshold_alerts_read_and_parse_each_message_once(spark, feed):
    feed.send(*[make_message("12:00", "12:00")] * 7)
    query = ThresholdAlerts(spark, feed.output).start(
        feed.stream, RunConfig(feed.checkpoint, drain=True)
    )
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 7


def test_high_threshold_crossing_is_detected_in_large_batch(spark, feed):
    alerts = ThresholdAlerts(spark, feed.output, thresholds=(100_000,))
    payload = make_payload(utc_time("12:00"))
    arrivals = [utc_time("12:00") + minutes(n // 3 / 6000) for n in range(120_000)]
    for batch in (arrivals[:30_000], arrivals[:29_999:-1]):
        feed.run(alerts.start, *((0, 1, payload, arrival) for arrival in batch))
    assert collect_tuples(alerts.read()) == [
        (NOON_BUCKET, "Green", 100_000, arrivals[99_999])
    ]


def test_each_threshold_alert_is_raised_once(spark, feed):
    alerts = ThresholdAlerts(spark, feed.output, thresholds=(2, 3, 5, 9))
    feed.run_with_crash(
        alerts.start, make_message("12:00", "12:02"), make_message("12:00", "12:01")
    )
    feed.run(
        alerts.start,
        *(make_message("12:00", f"12:0{minute}") for minute in (7, 3, 3, 6)),
    )
    expected_alerts = [
        (2, utc_time("12:02")),
        (3, utc_time("12:03")),
        (5, utc_time("12:06")),
    ]
    assert collect_tuples(alerts.read()) == [
        (NOON_BUCKET, "Green", *alert) for alert in expected_alerts
    ]


def test_inactivity_alert_opens_on_timeout_and_closes_when_publisher_resumes(
    spark, feed
):
    alerts = InactivityAlerts(spark, feed.output)
    feed.run(
        alerts.start,
        make_message("12:00", "12:00"),
        make_message("12:00", "12:30", publisher=None),
    )
    assert collect_tuples(alerts.read()) == []
    feed.run_with_crash(
        alerts.start, make_message("12:00", "12:30:00.000001", publisher=None)
    )
    assert collect_tuples(alerts.read()) == [
        (1, utc_time("12:00"), utc_time("12:30"), None)
    ]
    feed.run(alerts.start, make_message("12:00", "12:45"))
    assert collect_tuples(alerts.read()) == [
        (1, utc_time("12:00"), utc_time("12:30"), utc_time("12:45"))
    ]


def test_hour_is_reclassified_as_surge_when_count_grows(spark, feed):
    history_rows = [
        make_count_row(utc_time("12:30", day), "Green", 28)
        for day in ("2023-12-24", "2023-12-25")
    ]
    detector = SurgeDetector(
        spark, feed.output, make_df(spark, history_rows, schemas.COUNTS)
    )
    feed.run(detector.start, *[make_message("12:00", "12:00")] * 12)
    assert collect_tuples(detector.read()) == [
        (utc_time("12:00"), "Green", 12, 28, "normal")
    ]
    feed.run_with_crash(detector.start, make_message("12:59", "20:00"))
    assert collect_tuples(detector.read()) == [
        (utc_time("12:00"), "Green", 13, 28, "surge")
    ]


def test_deliveries_match_regardless_of_which_stream_arrives_first(
    spark, feed, tmp_path
):
    producer_log = StreamHarness(spark, tmp_path / "log", schemas.EVENTS)
    matcher = DeliveryMatcher(spark, feed.output)

    def start_job(messages_df, run_config):
        return matcher.start(producer_log.stream, messages_df, run_config)

    future_event = ("c", utc_time("00:00", "2036-01-01"))
    producer_log.send(("a", utc_time("12:00"), None), (*future_event, "Green"))
    feed.run(start_job, make_message("09:00", "08:59", event_id="b"))
    assert collect_tuples(matcher.read())[0] == ("a", utc_time("12:00"), 0, None, True)

    producer_log.send(("b", utc_time("09:00"), "Green"))
    feed.run_with_crash(
        start_job,
        *[make_message("12:00", "12:10")] * 2,
        make_message("12:00", "12:10:00.000001"),
    )
    assert collect_tuples(matcher.read()) == [
        ("a", utc_time("12:00"), 2, utc_time("12:10"), False),
        ("b", utc_time("09:00"), 1, utc_time("08:59"), False),
        (*future_event, 0, None, True),
    ]


@pytest.fixture
def delivery(spark, feed, tmp_path):
    """Return the producer log, a matcher, and a function that starts it on that log and a topic."""
    producer_log = StreamHarness(spark, tmp_path / "log", schemas.EVENTS)
    matcher = DeliveryMatcher(spark, feed.output)
    return (
        producer_log,
        matcher,
        lambda messages_df, run_config: matcher.start(
            producer_log.stream, messages_df, run_config
        ),
    )


def test_matcher_rereads_flush_at_most_twice(spark, feed, delivery, many_partitions):
    (producer_log, matcher, start_job), num_rows = delivery, 1000
    producer_log.send(("7", utc_time("12:00"), "Green"))
    with measured(spark) as metrics:
        feed.run(
            start_job,
            *(make_message("12:00", "12:01", event_id=str(n)) for n in range(num_rows)),
        )
    assert collect_tuples(matcher.read()) == [
        ("7", utc_time("12:00"), 1, utc_time("12:01"), False)
    ]
    # One scan of the topic, plus two of the flush: one for its IDs and one for its arrivals.
    assert 1 <= metrics.rows_read // num_rows <= 3
    # Arrivals and their IDs are each shuffled once for aggregation and once for a join.
    assert 1 <= metrics.rows_shuffled // num_rows <= 4


def test_matcher_uses_skew_join_for_hot_key(
    feed, delivery, many_partitions, configure, monkeypatch, capsys
):
    (producer_log, matcher, start_job), original_append = delivery, FlushLog.append
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )

    def append_and_explain(log, df, flush_id):
        written = original_append(log, df, flush_id)
        df.explain()
        return written

    monkeypatch.setattr(FlushLog, "append", append_and_explain)
    noon = utc_time("12:00")
    producer_log.send(("a", noon, "Green"))
    feed.run(
        start_job,
        *((0, 1, make_payload(noon), noon + minutes(n / 1000)) for n in range(20_000)),
    )
    assert collect_tuples(matcher.read()) == [("a", noon, 10_001, noon, False)]
    assert "skew=true" in capsys.readouterr().out


def test_matcher_handles_duplicates_and_nulls_in_both_streams_across_flushes(
    feed, delivery
):
    producer_log, matcher, start_job = delivery
    sent_events = [
        ("a", utc_time("12:00"), "Green"),
        ("a", utc_time("12:05"), None),
        ("", utc_time("12:00"), "Red"),
    ]
    incomplete_events = [(None, utc_time("12:00"), "Green"), ("a", None, "Green")]
    null_ts_message = (0, 1, make_payload(utc_time("12:00")), None)
    for arrival in ("12:10", "11:59"):
        producer_log.send(*sent_events, *sent_events, *incomplete_events)
        feed.run(
            start_job,
            *[make_message("12:00", arrival)] * 2,
            null_ts_message,
            (0, 1, None, utc_time("12:00")),
        )
    for message in (MALFORMED_RECORD, null_ts_message):
        feed.run(start_job, message)
    assert collect_tuples(matcher.read()) == [
        ("", utc_time("12:00"), 0, None, True),
        ("a", utc_time("12:00"), 4, utc_time("11:59"), False),
        ("a", utc_time("12:05"), 2, utc_time("12:10"), False),
    ]


def test_matcher_recovers_from_crash_between_writes(feed, delivery, monkeypatch):
    (producer_log, matcher, start_job), original_append = delivery, FlushLog.append

    def fail_matches_append(log, df, flush_id):
        return (
            fail(flush_id)
            if log.path.endswith("matches")
            else original_append(log, df, flush_id)
        )

    producer_log.send(("a", utc_time("12:00"), "Green"))
    feed.run(start_job)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(FlushLog, "append", fail_matches_append)
        feed.run(start_job, make_message("12:00", "12:09"))
    feed.run(start_job)
    assert collect_tuples(matcher.read()) == [
        ("a", utc_time("12:00"), 1, utc_time("12:09"), False)
    ]


def test_replay_does_not_duplicate_events_or_rejected_messages(spark, feed):
    quarantine = Quarantine(spark, feed.output)
    feed.run_with_crash(
        quarantine.start, MALFORMED_RECORD, make_message("12:00", "12:01")
    )
    assert collect_tuples(quarantine.events()) == [
        (0, utc_time("12:01"), "a", utc_time("12:00"), "Green")
    ]
    assert collect_tuples(quarantine.rejected()) == [
        (0, utc_time("12:00"), "junk", "not_object")
    ]


def test_throughput_counts_key_once_per_window_across_batches(spark, feed):
    monitor = ThroughputMonitor(spark, feed.output)
    message = make_message("11:00", "12:00")
    feed.run(monitor.start, message, MALFORMED_RECORD)
    feed.run(monitor.start, message)
    total_payload_size = 2 * len(message[2]) + len("junk")
    assert collect_tuples(monitor.read()) == [
        (utc_time("12:00"), 3, total_payload_size, 2, 1, 2, 0, 1)
    ]


def test_archive_is_partitioned_by_date_and_hour(spark, feed, tmp_path):
    feed.run(MessageArchive(spark, feed.output).start, MALFORMED_RECORD)
    assert list(
        tmp_path.glob("output/arrival_date=2024-01-01/arrival_hour=12/*.parquet")
    )


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(
    spark, feed
):
    heavy_hitters = HeavyHitters(spark, feed.output, share=0.05, tolerance=0.01)
    exact_counts = {"": 3000, "just enough": 1000, "too rare": 799}
    rare_types = [f"type {n}" for n in range(20_000 - sum(exact_counts.values()))]
    frequent_types = [
        name for name, count in exact_counts.items() for _ in range(count)
    ]
    for batch_types in (
        frequent_types[::2] + rare_types[::2],
        rare_types[1::2] + frequent_types[1::2],
    ):
        feed.run(
            heavy_hitters.start,
            *(make_message("12:00", "12:00", name) for name in batch_types),
        )
    actual = collect_tuples(heavy_hitters.read())
    assert [name for name, _, _ in actual] == ["", "just enough"]
    assert all(
        abs(count - exact_counts[name]) <= 200 and total == 20_000
        for name, count, total in actual
    )
