"""Test the models for accuracy on held-out data and for target leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from minutetally import schemas
from minutetally.functions.timestamps import ParseMode
from minutetally.models.forecast import forecast_day
from minutetally.models.incidents import score_hours
from minutetally.models.nowcast import nowcast_totals
from minutetally.models.profiles import cluster_profiles
from minutetally.models.unshift import restore_history
from minutetally.operators.counts import count_by_type, event_minute
from minutetally.operators.events import parse_events
from minutetally.operators.reports import between
from minutetally.queries import estimates
from minutetally.queries.reports import PERIOD_END, PERIOD_START
from minutetally.sources.tables import read_table, read_topic_events
from tests.rows import (
    utc_time,
    make_count_row,
    make_df,
    minutes,
    make_payload,
    collect_tuples,
)


def to_pandas(df):
    return df.toArrow().to_pandas()


def read_stored_counts(spark, data_dir):
    counts_pdf = to_pandas(read_table(spark, data_dir, "stored_counts"))
    return counts_pdf.assign(
        hour_start=pd.to_datetime(counts_pdf.bucket, utc=True).dt.floor("h")
    )


def assert_approx_equal(left_df, right_df):
    left_values, right_values = (
        {row[:-1]: row[-1] for row in collect_tuples(df)} for df in (left_df, right_df)
    )
    assert left_values and left_values == pytest.approx(right_values)


def test_forecast_outperforms_previous_day_baseline(spark, sample_dir):
    result_pdf = to_pandas(estimates.forecast_hourly_counts(spark, sample_dir))
    absolute_error = (result_pdf.forecast - result_pdf.actual).abs().sum()
    assert (
        absolute_error <= 0.75 * (result_pdf.day_before - result_pdf.actual).abs().sum()
    )
    assert absolute_error < result_pdf.actual.sum()


@pytest.mark.parametrize("tables_fixture", ["sample_dir", "awkward_dir"])
def test_forecast_covers_every_hour_for_each_type_in_training_week(
    spark, request, tables_fixture
):
    data_dir = request.getfixturevalue(tables_fixture)
    day = estimates.FORECAST_DAY
    counts_pdf = read_stored_counts(spark, data_dir)
    totals = (
        counts_pdf.groupby(["event_type", "hour_start"]).event_count.sum().to_dict()
    )
    event_types = set(
        counts_pdf[
            counts_pdf.hour_start.between(PERIOD_START, day, inclusive="left")
        ].event_type
    )
    expected = [
        (
            event_type,
            hour,
            totals.get((event_type, hour), 0),
            totals.get((event_type, hour - minutes(1440)), 0),
        )
        for event_type in sorted(event_types)
        for hour in (day + minutes(60 * offset) for offset in range(24))
    ]
    result_df = estimates.forecast_hourly_counts(spark, data_dir)
    assert collect_tuples(result_df.drop("forecast")) == expected
    assert to_pandas(result_df).forecast.between(0, np.inf, inclusive="left").all()


def test_forecast_uses_only_previous_week(spark, sample_dir):
    counts_df = read_table(spark, sample_dir, "stored_counts")
    day = estimates.FORECAST_DAY
    previous_week_df = between(counts_df, PERIOD_START, day)
    assert_approx_equal(
        forecast_day(counts_df, day), forecast_day(previous_week_df, day)
    )


def test_nowcast_outperforms_early_count_baseline(spark, sample_dir):
    result_pdf = to_pandas(
        estimates.nowcast_bucket_totals(spark, sample_dir)
    ).sort_values("bucket")
    events_pdf = to_pandas(
        read_topic_events(spark, sample_dir).select(event_minute(), "arrival_ts")
    )
    start = estimates.NOWCAST_START
    end = estimates.NOWCAST_END
    events_pdf = events_pdf[events_pdf.minute.between(start, end, inclusive="left")]
    early_counts, settled_counts = (
        (events_pdf.arrival_ts < events_pdf.minute + minutes(age))
        .groupby(events_pdf.minute)
        .sum()
        for age in (1, 60)
    )
    assert result_pdf.early_count.tolist() == early_counts[early_counts > 0].tolist()
    assert (
        result_pdf.settled_count.tolist() == settled_counts[early_counts > 0].tolist()
    )
    assert (result_pdf.predicted >= result_pdf.early_count).all()
    errors = (
        result_pdf[["predicted", "early_count"]]
        .sub(result_pdf.settled_count, axis=0)
        .pow(2)
        .sum()
    )
    assert errors.predicted <= 0.85 * errors.early_count


def test_nowcast_ignores_arrivals_after_first_minute(spark, sample_dir):
    events_df = read_topic_events(spark, sample_dir)
    start = estimates.NOWCAST_START
    end = start + minutes(1)
    predictions = (
        nowcast_totals(input_df, start, end).drop("settled_count")
        for input_df in (events_df, events_df.where(F.col("arrival_ts") < end))
    )
    assert_approx_equal(*predictions)


def test_nowcast_falls_back_to_early_count_without_history(spark):
    events_df = make_df(
        spark,
        [(utc_time("12:00"), utc_time("12:00"))],
        "event_ts TIMESTAMP, arrival_ts TIMESTAMP",
    )
    assert collect_tuples(
        nowcast_totals(events_df, utc_time("12:00"), utc_time("13:00"))
    )[0][1:] == (1, 1, 1.0)


def test_clusters_explain_profile_variance(spark, sample_dir):
    counts_pdf = read_stored_counts(spark, sample_dir)
    counts_pdf = counts_pdf[
        counts_pdf.hour_start.between(PERIOD_START, PERIOD_END, inclusive="left")
    ]
    totals = counts_pdf.pivot_table(
        "event_count", "event_type", counts_pdf.hour_start.dt.hour, "sum", 0
    )
    profiles = totals.div(totals.sum(axis=1), axis=0)[totals.sum(axis=1) >= 100]
    result_pdf = to_pandas(
        estimates.cluster_daily_profiles(spark, sample_dir)
    ).set_index("event_type")
    squared_distances = (
        (profiles - profiles.groupby(result_pdf.cluster_id).transform("mean"))
        .pow(2)
        .sum(axis=1)
    )
    assert result_pdf.distance.to_dict() == pytest.approx(
        np.sqrt(squared_distances).to_dict()
    )
    assert set(result_pdf.cluster_id) == {0, 1, 2, 3}
    assert (
        squared_distances.sum()
        <= 0.75 * (profiles - profiles.mean()).pow(2).to_numpy().sum()
    )


def test_identical_profiles_share_cluster_in_small_dataset(spark):
    activity_by_type = {
        "a": ("01:00", 100),
        "b": ("01:30", 900),
        "c": ("13:00", 100),
        "rare": ("05:00", 99),
    }
    rows = [
        make_count_row(utc_time(time_str), name, count)
        for name, (time_str, count) in activity_by_type.items()
    ]
    a, b, c = collect_tuples(cluster_profiles(make_df(spark, rows, schemas.COUNTS)))
    assert a[2] == b[2] != c[2]
    assert a[3] == b[3] == c[3] == 0


def test_incident_scores_meet_auc_threshold_on_held_out_labels(spark, sample_dir):
    labels_pdf = to_pandas(read_table(spark, sample_dir, "reviewed_hours").dropna())
    scored_pdf = to_pandas(estimates.detect_incidents(spark, sample_dir)).merge(
        labels_pdf, on="review_id"
    )
    margins = np.subtract.outer(
        *(scored_pdf.score[scored_pdf.incident == label].values for label in (1, 0))
    )
    assert np.mean(np.sign(margins) + 1) / 2 >= 0.88


def test_held_out_labels_do_not_affect_incident_scores(spark, awkward_dir):
    reviews_df = read_table(spark, awkward_dir, "reviewed_hours")
    cutoff = estimates.VERDICT_CUT
    counts_df = read_table(spark, awkward_dir, "stored_counts")
    is_held_out = F.col("hour_start") >= cutoff
    scores_df = score_hours(reviews_df, counts_df, cutoff)
    flipped_df = reviews_df.withColumn("incident", F.col("incident") != is_held_out)
    assert_approx_equal(scores_df, score_hours(flipped_df, counts_df, cutoff))
    assert collect_tuples(scores_df.drop("score")) == collect_tuples(
        reviews_df.where(is_held_out).drop("incident")
    )
    assert to_pandas(scores_df).score.between(0, 1).all()


def compute_restoration_errors(messages_df):
    """Return the sums of squared errors for stored and restored counts, and the restored table."""
    shifted_df, ground_truth_df = (
        count_by_type(parse_events(messages_df, mode)) for mode in reversed(ParseMode)
    )
    restored_pdf = to_pandas(restore_history(shifted_df))
    joined_pdf = restored_pdf.merge(to_pandas(ground_truth_df), "outer").fillna(0)
    errors = (
        joined_pdf[["stored_count", "estimated_count"]]
        .sub(joined_pdf.event_count, axis=0)
        .pow(2)
        .sum()
    )
    return errors, restored_pdf


def test_restoration_reduces_error_of_shifted_counts(spark, sample_dir):
    messages_df = read_table(spark, sample_dir, "topic_messages")
    errors, restored_pdf = compute_restoration_errors(messages_df)
    assert errors.estimated_count <= 0.25 * errors.stored_count
    totals = restored_pdf.groupby("event_type")[
        ["stored_count", "estimated_count"]
    ].sum()
    assert totals.estimated_count.tolist() == pytest.approx(
        totals.stored_count.tolist()
    )
    assert (restored_pdf.estimated_count >= 0).all()

    # COMPAT mode barely shifts event types whose timestamps are mostly whole seconds.
    events_pdf = to_pandas(parse_events(messages_df))
    median_micros = events_pdf.event_ts.dt.microsecond.groupby(
        events_pdf.event_type
    ).median()
    unshifted_types = median_micros.index[median_micros == 0]
    frequent_types = totals.index[totals.stored_count >= 100]
    assert set(restored_pdf.event_type[~restored_pdf.looks_shifted]) == set(
        unshifted_types
    ) & set(frequent_types)


def test_restoration_detects_unshifted_counts(spark, sample_dir):
    restored_pdf = to_pandas(
        restore_history(read_table(spark, sample_dir, "stored_counts"))
    )
    assert (
        restored_pdf.stored_count[restored_pdf.looks_shifted].sum()
        < 0.01 * restored_pdf.stored_count.sum()
    )
    assert restored_pdf.looks_shifted.mean() < 0.1


def test_restoration_preserves_unshifted_spike(spark, sample_dir):
    restored_pdf = to_pandas(
        restore_history(count_by_type(read_topic_events(spark, sample_dir)))
    )
    peak = restored_pdf.loc[restored_pdf.stored_count.idxmax()]
    assert peak.estimated_count == peak.stored_count


def test_restoration_query_reduces_error_and_preserves_totals(spark, sample_dir):
    result_pdf = to_pandas(estimates.restore_shifted_history(spark, sample_dir))
    errors = (
        result_pdf[["shifted_count", "estimated_count"]]
        .sub(result_pdf.true_count, axis=0)
        .abs()
    )
    assert (
        errors.estimated_count.pow(2).sum() <= 0.25 * errors.shifted_count.pow(2).sum()
    )
    assert errors.estimated_count.sum() < errors.shifted_count.sum()
    totals = result_pdf.groupby("event_type")[
        ["shifted_count", "estimated_count"]
    ].sum()
    assert totals.estimated_count.tolist() == pytest.approx(
        totals.shifted_count.tolist()
    )

    keys = list(zip(pd.to_datetime(result_pdf.bucket), result_pdf.event_type))
    nonzero_keys = (key for key, count in zip(keys, result_pdf.shifted_count) if count)
    source_keys = {
        (minute - minutes(lag), event_type)
        for minute, event_type in nonzero_keys
        for lag in range(18)
    }
    assert len(keys) == len(source_keys) and set(keys) == source_keys


def test_restores_spike_shifted_across_midnight(spark):
    spike_start = utc_time("23:55")
    rng = np.random.default_rng(2)
    rows = [
        (0, 1, make_payload(spike_start + minutes(offset)), spike_start)
        for offset in rng.random(5000)
    ]
    _, restored_pdf = compute_restoration_errors(make_df(spark, rows, schemas.MESSAGES))
    peak = restored_pdf.loc[restored_pdf.estimated_count.idxmax()]
    assert peak.bucket == "2024-01-01T23:55:00.000" and peak.estimated_count > 3500
    assert restored_pdf.estimated_count.sum() == pytest.approx(5000)
