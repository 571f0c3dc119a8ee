"""Tests for the counts table, the cell store, and the jobs that rewrite them."""

import pyarrow.parquet as pq
import pytest

from minutetally import schemas
from minutetally.backfill import add_backlog, recount_archive
from minutetally.operators import cells, deltas, maintenance
from minutetally.queries.tables import COMPACTION_CUT, HOURS_FROM, MINUTES_FROM
from minutetally.sources.archive import write_json_archive
from minutetally.sources.cell_store import CellStore
from minutetally.sources.counts_table import CountsTable
from minutetally.sources.export import export_in_key_order
from minutetally.sources.flush_log import FlushId
from minutetally.sources.tables import read_table
from tests.rows import (
    utc_time,
    bucket,
    make_count_row,
    make_df,
    make_message,
    collect_tuples,
)

NEW_COUNTS_SCHEMA = "bucket STRING, event_type STRING, event_count BIGINT"
NOON = utc_time("12:00")
T1 = utc_time("13:00")
T2 = utc_time("14:00")
STORED_COUNTS = [
    make_count_row(NOON, "Green", 3, T1, T1),
    make_count_row(NOON, "Red", 1, T1, T1),
]


def counts(spark, **counts_by_type):
    rows = [
        (bucket(NOON), event_type, count)
        for event_type, count in counts_by_type.items()
    ]
    return make_df(spark, rows, NEW_COUNTS_SCHEMA)


def make_deltas_df(spark, *rows):
    return make_df(
        spark,
        [(batch_id, bucket(NOON), *rest) for batch_id, *rest in rows],
        schemas.DELTAS,
    )


@pytest.fixture
def table(spark, tmp_path):
    table = CountsTable(spark, str(tmp_path / "table"))
    table.load(make_df(spark, STORED_COUNTS, schemas.COUNTS))
    return table


def test_add_preserves_created_at_and_overwrites_updated_at(spark, table):
    assert table.add(counts(spark, Green=2**31, Blue=4), FlushId("job"), T2)
    assert not table.add(counts(spark, Green=2**31, Blue=4), FlushId("job"), T2)
    assert collect_tuples(table.read()) == [
        make_count_row(NOON, "Blue", 4, T2, T2),
        make_count_row(NOON, "Green", 2**31 + 3, T1, T2),
        STORED_COUNTS[1],
    ]


def test_audit_timestamps_follow_write_order_despite_clock_skew(spark, table):
    table.add(counts(spark, Green=1), FlushId("slow-clock"), NOON)
    assert collect_tuples(table.read())[0] == make_count_row(NOON, "Green", 4, T1, NOON)


def test_merge_applies_each_delta_once_even_after_compaction(spark, table, tmp_path):
    initial_deltas = [(1, "Green", 2, T2), (1, "Green", 9, T1)]
    table.merge(make_deltas_df(spark, *initial_deltas))
    table.merge(make_deltas_df(spark, *initial_deltas))
    assert collect_tuples(table.read()) == [
        make_count_row(NOON, "Green", 5, T1, T2),
        STORED_COUNTS[1],
    ]

    table = table.compact_into(str(tmp_path / "compact"))
    table.merge(
        make_deltas_df(
            spark,
            *initial_deltas,
            (1, "Green", 1, utc_time("15:00")),
            (2, "Green", 10, T2)
        )
    )
    assert collect_tuples(table.read()) == [
        make_count_row(NOON, "Green", 14, T1, utc_time("15:00")),
        STORED_COUNTS[1],
    ]


def test_compaction_preserves_rows_and_replay_detection(spark, table, tmp_path):
    table.add(counts(spark, Green=1), FlushId("earlier-stream"), T2)
    for flush_number in range(3):
        table.add(counts(spark, Green=1), FlushId("stream", flush_number), T2)
    compacted = table.compact_into(str(tmp_path / "compact"))
    assert not compacted.add(counts(spark, Green=1), FlushId("stream", 2), T2)
    assert collect_tuples(compacted.read()) == collect_tuples(table.read())
    assert len(list(tmp_path.glob("compact/*/flush=*"))) == 3
    with pytest.raises(FileExistsError):
        table.compact_into(str(tmp_path / "compact"))


def test_add_backlog_is_idempotent(spark, table):
    backlog_df = make_df(
        spark, [make_message("12:00:10", "12:00:11", "Red")], schemas.MESSAGES
    )
    assert add_backlog(backlog_df, table)
    assert not add_backlog(backlog_df, table)
    assert collect_tuples(table.read()["event_type", "event_count"]) == [
        ("Green", 3),
        ("Red", 2),
    ]


def test_recount_overwrites_only_its_bucket_range_and_is_idempotent(spark, tmp_path):
    table = CountsTable(spark, str(tmp_path / "table"))
    out_of_range_row = make_count_row(utc_time("11:59"), "Red", 8)
    table.load(make_df(spark, [out_of_range_row, *STORED_COUNTS], schemas.COUNTS))
    rows = [
        make_message("12:00:10", "12:01"),
        make_message("11:59", "12:01"),
        (0, 1, None, utc_time("12:00:59")),
    ]
    write_json_archive(
        make_df(spark, rows, schemas.MESSAGES), str(tmp_path / "archive")
    )
    # Simulate a truncated JSON line.
    (tmp_path / "archive/torn.json").write_text('{"message_id": 5, "payl\n')
    results = []
    for _ in range(2):
        bucket_range = recount_archive(
            spark, str(tmp_path / "archive"), str(tmp_path / "table")
        )
        assert bucket_range == (bucket("12:00"), bucket("12:01"))
        results.append(collect_tuples(table.read()))
    assert results[0] == results[1]
    assert [row[2:4] for row in results[0]] == [("Red", 8), ("Green", 1)]


def test_put_counts_upserts_whole_rows(spark):
    writes_df = make_deltas_df(spark, (1, "Green", 2, T2), (1, "Blue", 4, T2))
    upserted_df = deltas.put_counts(
        make_df(spark, STORED_COUNTS, schemas.COUNTS), writes_df
    )
    expected = [
        make_count_row(NOON, "Blue", 4, T2, T2),
        make_count_row(NOON, "Green", 2, T2, T2),
        STORED_COUNTS[1],
    ]
    assert (
        collect_tuples(upserted_df)
        == collect_tuples(deltas.put_counts(upserted_df, writes_df))
        == expected
    )


def test_put_overwrites_existing_rows_and_later_adds_increment_them(
    spark, table, tmp_path
):
    table.add(counts(spark, Green=5, Red=5), FlushId("job", 0), T2)
    for written_at in (T1, utc_time("23:00"), utc_time("23:00")):
        table.put(
            deltas.get_latest_writes(
                make_deltas_df(spark, (1, "Green", 2, written_at), (1, "Blue", 4, NOON))
            )
        )
    table = table.compact_into(str(tmp_path / "compact"))
    table.add(counts(spark, Green=10), FlushId("job", 1), T2)
    assert collect_tuples(table.read()) == [
        make_count_row(NOON, "Blue", 4, NOON, NOON),
        make_count_row(NOON, "Green", 12, utc_time("23:00"), T2),
        make_count_row(NOON, "Red", 6, T1, T2),
    ]


def to_versioned_cells(counts_df, family, written_at):
    encoded = collect_tuples(cells.encode_cells(counts_df, family))
    return [(*cell, written_at) for cell in encoded]


def test_cell_encoding_round_trip_preserves_rows(spark, awkward_dir):
    counts_df = read_table(spark, awkward_dir, "stored_counts")
    cells_df = make_df(spark, to_versioned_cells(counts_df, "other", T1), schemas.CELLS)
    assert collect_tuples(cells.decode_cells(cells_df, "other")) == collect_tuples(
        counts_df
    )
    assert collect_tuples(cells.decode_cells(cells_df)) == []


def test_cell_store_add_is_idempotent_and_quarantines_corrupt_rows(spark, tmp_path):
    cell_rows = to_versioned_cells(
        make_df(spark, STORED_COUNTS, schemas.COUNTS),
        "f",
        utc_time("00:00", "2036-01-01"),
    )
    # Simulate a cell whose latest version is corrupt.
    cell_rows.append(
        (STORED_COUNTS[1][0], "f", "Count", "n/a", utc_time("00:01", "2036-01-01"))
    )
    validated_df = cells.validate_rows(make_df(spark, cell_rows, schemas.CELLS), "f")
    assert collect_tuples(cells.filter_corrupt_rows(validated_df)) == [
        (STORED_COUNTS[1][0], "bad_count")
    ]

    store = CellStore(spark, str(tmp_path), "f")
    store.load(make_df(spark, cell_rows, schemas.CELLS))
    for flush_number in (0, 1, 1):
        store.add(
            counts(spark, Green=2, Red=5, Blue=1), FlushId("job", flush_number), T2
        )
    actual = {
        (key[24:], qualifier): value
        for key, qualifier, value in collect_tuples(store.read())
    }
    assert [actual[event_type, "Count"] for event_type in ("Green", "Red", "Blue")] == [
        "7",
        "n/a",
        "2",
    ]
    assert (
        actual["Green", "CreatedAt"]
        == actual["Red", "UpdatedAt"]
        == "2024-01-01T13:00:00.000Z"
    )
    assert (
        actual["Green", "UpdatedAt"]
        == actual["Blue", "CreatedAt"]
        == "2024-01-01T14:00:00.000Z"
    )
    assert collect_tuples(store.set_aside()) == [(STORED_COUNTS[1][0], 10)]


def test_version_expiry_retains_values_from_cutoff_and_is_idempotent(spark, tmp_path):
    row_key = STORED_COUNTS[0][0]
    store = CellStore(spark, str(tmp_path / "store"))
    cell_rows = to_versioned_cells(
        make_df(spark, STORED_COUNTS[:1], schemas.COUNTS), "cf1", NOON
    )
    newer_versions = [
        (row_key, "cf1", "Count", "4", T1),
        (row_key, "cf1", "Count", "5", T2),
    ]
    store.load(make_df(spark, cell_rows + newer_versions * 2, schemas.CELLS))
    compacted = store.compact_into(str(tmp_path / "once"), cut=T1)
    recompacted = compacted.compact_into(str(tmp_path / "twice"), cut=T1)
    assert (
        collect_tuples(compacted.versions())
        == collect_tuples(recompacted.versions())
        == newer_versions + cell_rows[1:]
    )
    recompacted.add(counts(spark, Green=2), FlushId("job"))
    lookup_df = recompacted.lookup(
        make_df(spark, [(row_key,), ("other",), (None,)], "row_key STRING")
    )
    assert collect_tuples(lookup_df["found", "count_text"]) == [
        (False, None),
        (False, None),
        (True, "7"),
    ]


def test_cell_store_finds_rows_with_extreme_dates(spark, tmp_path):
    buckets = [
        "+10007-03-01T00:00:00.000",
        "-0001-11-30T00:00:00.000",
        "9999-12-31T23:59:00.000",
    ]
    increments_df = make_df(
        spark, [(label, "Red", 1) for label in buckets], NEW_COUNTS_SCHEMA
    )
    store = CellStore(spark, str(tmp_path))
    for flush_number in range(2):
        store.add(increments_df, FlushId("job", flush_number))
    assert (
        collect_tuples(store.read().filter("qualifier = 'Count'").select("cell_value"))
        == [("2",)] * 3
    )


def test_export_is_sorted_by_row_key_across_files(
    spark, awkward_dir, tmp_path, many_partitions
):
    counts_df = read_table(spark, awkward_dir, "stored_counts")
    listing_df = export_in_key_order(counts_df, str(tmp_path / "export"))
    files = sorted(tmp_path.glob("export/*.parquet"))
    exported_keys = [
        key for file in files for key in pq.read_table(file)["row_key"].to_pylist()
    ]
    assert len(files) > 1
    assert exported_keys == sorted(
        (row[0] for row in collect_tuples(counts_df)), key=str.encode
    )
    assert collect_tuples(listing_df["position", "row_key"]) == list(
        enumerate(exported_keys, start=1)
    )


def test_merge_spellings_picks_most_frequent_and_breaks_ties_lexicographically(spark):
    totals = {
        "red": 2,
        "Red ": 2,
        "RED": 1,
        "\tred": 1,
        "Écru": 1,
        "écru": 5,
        "e\u0301cru": 1,
    }
    counts_df = make_df(
        spark,
        [make_count_row(NOON, *entry) for entry in totals.items()],
        schemas.COUNTS,
    )
    merged = dict(
        collect_tuples(
            maintenance.merge_spellings(counts_df)["event_type", "event_count"]
        )
    )
    assert merged == {"Red ": 5, "\tred": 1, "écru": 6, "e\u0301cru": 1}


@pytest.mark.parametrize(
    ("name", "prepare", "rewrite"),
    [
        ("stored_counts", lambda df: df, maintenance.merge_spellings),
        (
            "stored_counts",
            maintenance.as_periods,
            lambda df: maintenance.downsample(df, HOURS_FROM, MINUTES_FROM),
        ),
        (
            "count_deltas",
            deltas.as_log_entries,
            lambda df: deltas.compact_log(df, COMPACTION_CUT),
        ),
    ],
    ids=["spellings", "downsampling", "compaction"],
)
def test_rewrite_is_idempotent(spark, awkward_dir, name, prepare, rewrite):
    rewritten_df = rewrite(prepare(read_table(spark, awkward_dir, name)))
    assert collect_tuples(rewrite(rewritten_df)) == collect_tuples(rewritten_df)
