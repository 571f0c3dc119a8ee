"""Check the iterative time series analyses against naive reference implementations."""

import random
import statistics
from collections import defaultdict
from fractions import Fraction

import pytest

from minutetally import schemas
from minutetally.operators.baselines import (
    detect_level_shifts,
    compute_robust_baselines,
)
from minutetally.operators.reports import compute_type_correlation
from minutetally.operators.series import detect_spikes, compute_smoothed_rates
from minutetally.queries import reports
from minutetally.sources.tables import read_table
from tests.rows import (
    utc_time,
    bucket,
    make_count_row,
    make_df,
    minutes,
    collect_tuples,
)

START = utc_time("00:00")


def table(spark, series, step=1, start=START):
    rows = [
        make_count_row(start + minutes(index * step), event_type, count)
        for event_type, counts in series.items()
        for index, count in enumerate(counts)
        if count
    ]
    return make_df(spark, rows, schemas.COUNTS)


def reference_baseline(values):
    inliers, iterations = [Fraction(value) for value in values], 0
    while True:
        mean, variance = statistics.mean(inliers), statistics.pvariance(inliers)
        remaining = [value for value in inliers if (value - mean) ** 2 <= 9 * variance]
        if remaining == inliers:
            return (
                iterations,
                len(inliers),
                len(values) - len(inliers),
                float(mean),
                variance**0.5,
            )
        inliers, iterations = remaining, iterations + 1


def assert_baselines(actual_df, series):
    expected = {
        event_type: pytest.approx(reference_baseline(values))
        for event_type, values in series.items()
    }
    assert {row[0]: row[1:] for row in collect_tuples(actual_df)} == expected


def test_baselines_remove_outliers_until_convergence(spark):
    series = {
        "single": [5],
        "exactly three deviations": [7] * 9 + [10**15 + 8],
        "low outlier": [1000] * 30 + [1],
        "many passes": [1] * 40 + [3**power for power in range(1, 35)],
    }
    assert_baselines(compute_robust_baselines(table(spark, series)), series)


def test_baselines_match_reference_on_sample_data(spark, sample_dir):
    series = defaultdict(list)
    for row in collect_tuples(read_table(spark, sample_dir, "stored_counts")):
        series[row[2]].append(row[3])
    assert_baselines(reports.robust_baselines(spark, sample_dir), series)


def reference_segments(values, offset=0):
    def cost(segment):
        return sum(value**2 for value in segment) - Fraction(
            sum(segment) ** 2, len(segment)
        )

    splits = [
        (cost(values[:split]) + cost(values[split:]), split)
        for split in range(24, len(values) - 23)
    ]
    if splits and min(splits)[0] < Fraction(95, 100) * cost(values):
        split = min(splits)[1]
        return reference_segments(values[:split], offset) + reference_segments(
            values[split:], offset + split
        )
    return [(START + minutes(60 * offset), len(values), sum(values))]


def test_level_shifts_match_reference_binary_segmentation(spark):
    rng = random.Random(3)
    series = {
        "flat": [4] * 192,
        "tie": [0] * 90 + [9] * 12 + [0] * 90,
        "": [2**40] + [0] * 191,
    }
    for i in range(25):
        segments = [[rng.randrange(30)] * rng.randint(22, 70) for _ in range(9)]
        levels = [level for segment in segments for level in segment]
        series[f"type {i}"] = [rng.randint(0, level) for level in levels[:192]]
    extended_series = {name: [*values, 999] for name, values in series.items()}
    actual_df = detect_level_shifts(
        table(spark, extended_series, step=60), START, START + minutes(192 * 60)
    )
    expected = [
        (name, *segment)
        for name, values in series.items()
        for segment in reference_segments(values)
    ]
    assert collect_tuples(actual_df) == sorted(expected)


@pytest.mark.parametrize("weight", [0.1, 0.9, 0.01])
def test_blockwise_smoothing_matches_sequential_ewma(spark, weight):
    rng = random.Random(5)
    counts = [rng.choice([1, 7, 2**62]) * (rng.random() < 0.01) for _ in range(50_000)]
    ewma, expected = 0.0, []
    for count in counts:
        ewma = (1 - weight) * ewma + weight * count
        expected += [ewma] if count else []
    actual_df = compute_smoothed_rates(
        table(spark, {"": counts}, start=utc_time("00:00", "1969-12-15")), weight
    )
    assert [row[3] for row in collect_tuples(actual_df)] == pytest.approx(
        expected, rel=1e-11
    )


def test_spike_spans_midnight(spark):
    spikes_df = detect_spikes(
        table(spark, {"Red": [20, 30, 25, 0, 40, 19]}, start=START - minutes(2))
    )
    assert collect_tuples(spikes_df) == [
        ("Red", bucket(START - minutes(2)), bucket(START), 75, 30),
        ("Red", bucket("00:02"), bucket("00:02"), 40, 40),
    ]


def test_constant_series_has_null_correlation(spark):
    series = {"flat": [7] * 6, "up": [0, 1, 2, 3, 4, 5], "down": [10, 8, 6, 4, 2, 0]}
    rows = collect_tuples(
        compute_type_correlation(
            table(spark, series, step=60), START, START + minutes(360)
        )
    )
    correlations = {row[:2]: row[2] for row in rows if row[2] is not None}
    assert len(rows) == 6
    assert correlations == pytest.approx({("up", "down"): -1, ("down", "up"): -1})
