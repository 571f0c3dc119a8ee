"""Test that jobs reading their own history scan only the day partitions a batch affects."""

from datetime import timedelta
from pathlib import Path

import pytest

from minutetally import schemas
from minutetally.operators.events import parse_events
from minutetally.sources.cell_store import CellStore
from minutetally.sources.compaction import compact_files
from minutetally.streaming.alerts import SurgeDetector
from minutetally.streaming.bursts import TypeSessionizer
from minutetally.streaming.counting import store_counts
from minutetally.streaming.delivery import DeliveryMatcher
from tests.feed import StreamHarness
from tests.rows import utc_time, make_count_row, make_df, make_payload, collect_tuples

NOON = utc_time("12:00")
WEEK = [NOON + timedelta(days=offset) for offset in range(-3, 4)]


def make_messages(timestamps):
    return [(0, 1, make_payload(ts), ts) for ts in timestamps]


def corrupt_other_days(base_dir):
    """Corrupt the files in every day partition except ``NOON``'s and return their original bytes."""
    excluded_partition = f"day={int(NOON.timestamp()) // 86_400}"
    files = [
        file
        for file in Path(base_dir).glob("**/day=*/*.parquet")
        if file.parent.name != excluded_partition
    ]
    original_contents = {file: file.read_bytes() for file in files}
    for file in files:
        file.write_bytes(b"ruined for the test")
    assert len(files) >= len(WEEK) - 1
    return original_contents


class CellStoreCase(CellStore):
    def start(self, stream_df, run_config):
        return store_counts(parse_events(stream_df), self, run_config)

    def total(self):
        return sum(
            int(value)
            for _, _, value in collect_tuples(self.read().filter("qualifier = 'Count'"))
        )


class SessionizerCase(TypeSessionizer):
    def total(self):
        return sum(session[-1] for session in collect_tuples(self.read()))


class DeliveryMatcherCase(DeliveryMatcher):
    def start(self, stream_df, run_config):
        return super().start(parse_events(stream_df), stream_df, run_config)

    def total(self):
        return sum(match[2] for match in collect_tuples(self.read()))


@pytest.mark.parametrize(
    "job_type", [CellStoreCase, SessionizerCase, DeliveryMatcherCase]
)
def test_flush_prunes_day_partitions_before_and_after_compaction(
    spark, tmp_path, job_type
):
    harness = StreamHarness(spark, tmp_path)
    job = job_type(spark, harness.output)
    compacted_dir = f"{harness.output}-compacted"

    def flush_one_minute(output_dir):
        original_contents = corrupt_other_days(output_dir)
        harness.run(job_type(spark, output_dir).start, *make_messages([NOON]))
        for file, content in original_contents.items():
            file.write_bytes(content)

    for _ in range(2):
        harness.run(job.start, *make_messages(WEEK))
    flush_one_minute(harness.output)
    if hasattr(job, "compact_into"):
        job.compact_into(compacted_dir)
    else:
        compact_files(spark, harness.output, compacted_dir)
    flush_one_minute(compacted_dir)
    assert job_type(spark, compacted_dir).total() == 2 * len(WEEK) + 2


def test_flush_prunes_baseline_day_partitions(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    history_df = make_df(
        spark, [make_count_row(ts, "Green", 5) for ts in WEEK], schemas.COUNTS
    )
    existing_baselines = set(checkpoint_dir.glob("usual-counts-*"))
    detector = SurgeDetector(spark, harness.output, history_df)
    corrupt_other_days(*set(checkpoint_dir.glob("usual-counts-*")) - existing_baselines)
    harness.run(detector.start, *make_messages([NOON]))
    assert collect_tuples(detector.read()) == [(NOON, "Green", 1, 15, "normal")]
