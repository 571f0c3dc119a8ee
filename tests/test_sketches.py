"""Check sketch-based estimates against exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from minutetally.queries import estimates, streams
from minutetally.sources.tables import read_table, read_topic_events
from tests.rows import utc_time, minutes, make_payload, collect_tuples, write_tables

pytestmark = pytest.mark.parametrize(
    "data_dir", ["sample_dir", "awkward_dir", "crowded_dir"], indirect=True
)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dataset with more distinct IDs and delays than any sketch can store exactly."""
    rng = random.Random(11)
    arrival_ts = utc_time("12:00")
    events = [
        (
            arrival_ts - minutes(rng.expovariate(1 / 400)),
            "Red",
            str(rng.randrange(40_000)),
        )
        for _ in range(60_000)
    ]
    events.append(
        (
            utc_time("00:00:00.000001", "1001-01-01"),
            "delay beyond a double's precision",
            "",
        )
    )
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        files=4,
        topic_messages=[
            (i, 1, make_payload(*event), arrival_ts) for i, event in enumerate(events)
        ],
        sent_events=[(str(i), None, None) for i in range(30_000, 50_000)],
    )


@pytest.fixture
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def events(spark, data_dir):
    return read_topic_events(spark, data_dir).toArrow().to_pylist()


def test_approx_distinct_ids_are_within_five_percent(spark, data_dir, events):
    ids_by_period = defaultdict(list)
    for event in events:
        iso_ts = event["event_ts"].isoformat()
        for period in (("hour", iso_ts[:13]), ("day", iso_ts[:10]), ("all", "all")):
            ids_by_period[period].append(event["event_id"])
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(estimates.approx_distinct_ids(spark, data_dir))
    }
    assert actual.keys() == ids_by_period.keys()
    for period, (count, estimate) in actual.items():
        exact_distinct = len(set(ids_by_period[period]))
        assert count == len(ids_by_period[period])
        assert estimate >= 1 and abs(estimate - exact_distinct) <= max(
            0.05 * exact_distinct, 3
        )


def test_delay_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, events
):
    delays_by_type = defaultdict(list)
    for event in events:
        delay = (event["arrival_ts"] - event["event_ts"]) // timedelta(microseconds=1)
        delays_by_type[event["event_type"]].append(delay)
    actual = collect_tuples(estimates.approx_delay_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        name: len(delays) for name, delays in delays_by_type.items()
    }
    for name, count, *quantiles in actual:
        sorted_delays = sorted(delays_by_type[name])
        tolerance = 0.002 * count + 1
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(sorted_delays, value) + 1
            max_rank = bisect_right(sorted_delays, value)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= math.ceil(probability * count)
                <= max_rank + tolerance
            )


def test_id_filter_has_no_false_negatives_and_few_false_positives(
    spark, data_dir, events
):
    seen_ids = {event["event_id"] for event in events}
    sent_ids = {
        row[0] for row in collect_tuples(read_table(spark, data_dir, "sent_events"))
    } - {None}
    actual = collect_tuples(estimates.approx_seen_ids(spark, data_dir))
    flagged_ids = {event_id for event_id, maybe_seen in actual if maybe_seen}
    assert [event_id for event_id, _ in actual] == sorted(sent_ids)
    assert flagged_ids >= sent_ids & seen_ids
    assert len(flagged_ids - seen_ids) <= 0.02 * len(sent_ids - seen_ids) + 3


def test_all_heavy_hitters_are_reported_with_counts_within_tolerance(
    spark, data_dir, events
):
    exact_counts = Counter(event["event_type"] for event in events)
    total = len(events)
    actual = collect_tuples(streams.approx_heavy_types(spark, data_dir))
    assert {row[0] for row in actual} >= {
        name for name in exact_counts if exact_counts[name] >= 0.005 * total
    }
    for name, count, total_events in actual:
        assert total_events == total and exact_counts[name] >= 0.004 * total
        assert abs(count - exact_counts[name]) <= 0.001 * total
