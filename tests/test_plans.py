"""Tests for the query patterns that preserve parallelism and the physical plans of hot paths."""

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from minutetally.operators.lookups import lookup_counts
from minutetally.plans.running import with_range_blocks, with_running_aggregates
from minutetally.plans.salting import with_group_aggregates
from minutetally.queries import cells, parsing, quality, reports
from minutetally.sources.counts_table import CountsTable
from minutetally.sources.tables import read_table
from tests.rows import make_df, collect_tuples


@pytest.fixture
def plan(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    rng = random.Random(9)
    keys = ["hot", "hot", "hot", None, *"abcdefgh"]
    values = [None, *range(-5, 9)]
    rows = [(i, rng.choice(keys), rng.choice(values)) for i in range(600)]
    return make_df(spark, rows, "place BIGINT, key STRING, value BIGINT")


@pytest.mark.parametrize("by_range", [False, True])
def test_running_aggregates_match_window_functions(skewed, many_partitions, by_range):
    actual_df = with_running_aggregates(
        skewed,
        ["key"],
        ["place"],
        block=None if by_range else F.floor(F.col("place") / 7),
        before={"total": (F.sum, F.col("value"))},
        after={"least": (F.min, F.col("value"))},
    )
    key_window = Window.partitionBy("key").orderBy("place")
    expected_df = skewed.withColumns(
        {
            "total": F.sum("value").over(
                key_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "least": F.min("value").over(
                key_window.rowsBetween(1, Window.unboundedFollowing)
            ),
        }
    )
    assert collect_tuples(actual_df) == collect_tuples(expected_df)


def test_range_blocks_split_hot_key(skewed, many_partitions):
    hot_key_df = with_range_blocks(skewed, ["key", "place"]).filter("key = 'hot'")
    assert hot_key_df.select("block").distinct().count() > 1


def test_salted_aggregates_match_window_functions(skewed, many_partitions):
    df = skewed.dropna(subset="key")
    actual_df = with_group_aggregates(df, ["key"], "place", total=F.sum("value"))
    expected_df = df.withColumn("total", F.sum("value").over(Window.partitionBy("key")))
    assert collect_tuples(actual_df.select(expected_df.columns)) == collect_tuples(
        expected_df
    )


def test_counting_prunes_columns_and_shuffles_only_partial_counts(
    spark, sample_dir, plan
):
    physical_plan = plan(parsing.count_by_type(spark, sample_dir))
    assert physical_plan.count("Exchange") == 1 and "partial_count" in physical_plan
    assert "ReadSchema: struct<payload:string>" in physical_plan
    assert "Python" not in physical_plan


@pytest.mark.parametrize(
    "query",
    [
        parsing.count_by_type,
        parsing.parse_events,
        parsing.parse_timestamp,
        parsing.parse_timestamp_modes,
        quality.compat_corrections,
        quality.delivery_audit,
        quality.repeated_event_ids,
    ],
    ids=lambda query: query.__name__,
)
def test_payload_is_parsed_once(spark, sample_dir, plan, query):
    assert plan(query(spark, sample_dir)).count("from_json(StructField(id,") == 1


def test_counts_table_lookup_pushes_down_filters(spark, sample_dir, tmp_path, plan):
    table = CountsTable(spark, str(tmp_path))
    table.load(read_table(spark, sample_dir, "stored_counts"))
    physical_plan = plan(
        table.read().filter("bucket = '2024-03-09T19:42:00.000' AND event_type = 'Red'")
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(bucket,.*EqualTo\(event_type,", physical_plan
    )


def test_row_key_reads_push_down_bucket_range(spark, awkward_dir, tmp_path, plan):
    table = CountsTable(spark, str(tmp_path))
    table.load(read_table(spark, awkward_dir, "stored_counts"))
    rows = collect_tuples(table.read())
    assert collect_tuples(table.get(rows[7][0])) == rows[7:8]
    assert collect_tuples(table.get(rows[7][0][:23])) == []
    assert collect_tuples(table.scan(rows[3][0], rows[40][0])) == rows[3:40]
    assert collect_tuples(table.scan("2024")) == [
        row for row in rows if row[0] >= "2024"
    ]
    pushed_filters = re.search(r"PushedFilters: .*", plan(table.get(rows[7][0])))[0]
    assert (
        "GreaterThanOrEqual(bucket," in pushed_filters
        and "LessThan(bucket," in pushed_filters
    )


def test_lost_update_audit_scans_cells_once(spark, sample_dir, plan):
    audit_df = cells.lost_update_audit(spark, sample_dir)
    assert audit_df.collect()
    assert plan(audit_df).partition("Initial Plan")[0].count("FileScan") == 1


def test_correlation_does_not_rescan_stored_counts(spark, sample_dir, plan):
    assert "stored_counts" not in plan(reports.type_correlation(spark, sample_dir))


def test_ranking_applies_window_group_limit_before_shuffle(spark, sample_dir, plan):
    physical_plan = plan(reports.top_types_per_hour(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .*Partial", physical_plan)


def test_hot_key_lookups_use_skew_join(
    spark, sample_dir, many_partitions, configure, plan
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    requests_df = spark.range(0, 50_000, numPartitions=8).selectExpr(
        "id AS lookup_id",
        "'2024-03-09T19:42:00.000' AS bucket",
        "if(id < 9, '', 'Orange') AS event_type",
    )
    result_df = lookup_counts(
        requests_df, read_table(spark, sample_dir, "stored_counts")
    )
    assert result_df.toArrow().num_rows == 50_000
    assert "skew=true" in plan(result_df)
