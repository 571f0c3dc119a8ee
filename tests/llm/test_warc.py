import gzip
import hashlib
import random
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from minutetally.llm import capture_index, warc
from minutetally.llm.queries import ARCHIVED_CAPTURES_SQL, archived_captures
from minutetally.llm.warc_format import pack_record, unpack_records
from minutetally.sources.tables import table_path
from tests.compare import assert_tables_equal
from tests.llm.corpus import sort_rows, table, collect_tuples

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING, fetched_at TIMESTAMP"
NOON = datetime(2024, 3, 9, 12, tzinfo=UTC)


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(capture_index.merge_runs(runs)) == sorted(
        item for run in runs for item in run
    )


def test_url_key_normalizes_to_surt_format():
    raw_url = "HTTPS://www.Blog.Example.org:443/A/?y=2&x=1#z"
    assert capture_index.url_key(raw_url) == "org,example,blog)/a?x=1&y=2"
    assert capture_index.url_key("http://example.org:8080") == "org,example:8080)/"
    assert capture_index.url_key("Not a URL") == "not a url"


def test_large_records_round_trip_and_corrupt_archives_raise():
    blocks = [b"x" * (17 << 20), b"\r\n\r\n"]
    packed = [pack_record({"WARC-Type": "resource"}, block, 1) for block in blocks]
    assert all(record.endswith(b"\0") for record in packed)
    assert [
        record.block for record in unpack_records(memoryview(b"".join(packed)))
    ] == blocks
    # These archives are deliberately corrupted for this test.
    for corrupt_archive in (
        packed[1][:-5],
        b"junk" + packed[1],
        gzip.compress(b"not a record"),
    ):
        with pytest.raises(ValueError, match="offset 0"):
            list(unpack_records(memoryview(corrupt_archive)))


def test_edge_case_pages_round_trip_and_large_duplicates_become_revisits(
    spark, tmp_path
):
    large_html = "é" * 500
    small_html = "é" * 499 + "x"
    cases = {
        1: (large_html, 3),
        2: (large_html, 3),
        3: (large_html, None),
        4: (small_html, None),
        5: (small_html, None),
        6: (None, None),
        7: ("", None),
        8: ("\r\n\r\nWARC/1.1\r\n\0" * 20_000, None),
        -9: (large_html, 3),
        None: (large_html, 3),
    }
    page_ids = [*cases, 2, 3]
    pages = [
        (
            n,
            None if n == 4 else f"http://ü.org/{n}\r\n",
            cases[n][0],
            None if n == 5 else NOON,
        )
        for n in page_ids
    ]
    archive_dir = str(tmp_path / "archives")
    warc.write_archives(table(spark, pages, PAGES_SCHEMA), archive_dir)
    records = warc.read_records(spark, archive_dir)

    def build_expected_record(page_id):
        html, refers_to = cases[page_id]
        payload = (html or "").encode()
        record_type = "revisit" if refers_to else "response"
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            record_type,
            refers_to,
        )

    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert collect_tuples(records, *columns) == sort_rows(
        map(build_expected_record, page_ids)
    )
    restored_df = warc.restore_pages(records).selectExpr(
        "*", "unix_seconds(fetched_at) AS seconds"
    )
    assert collect_tuples(
        restored_df, "page_id", "url", "html", "seconds"
    ) == sort_rows(
        (
            n,
            url and url.replace("\r\n", "%0D%0A"),
            html or "",
            int(fetched_at.timestamp()) if fetched_at else 0,
        )
        for n, url, html, fetched_at in pages
    )
    for name, offset, size in collect_tuples(records, "archive", "offset", "size"):
        gzip_member = (tmp_path / "archives" / name).read_bytes()[
            offset : offset + size
        ]
        assert name.endswith(".warc.gz") and gzip.decompress(gzip_member).startswith(
            b"WARC/1.1\r\n"
        )
    with pytest.raises(FileExistsError):
        warc.write_archives(table(spark, pages, PAGES_SCHEMA), archive_dir)


def test_capture_histories_are_sorted_across_archives_and_range_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(capture_index, "CAPTURES_PER_RANGE", 40)
    rng = random.Random(1)
    timestamps = [NOON + timedelta(seconds=step / 2) for step in range(99)]
    pages = [
        (
            n,
            f"http://s{rng.choice([0, rng.randrange(30)])}.org/",
            str(n),
            rng.choice(timestamps),
        )
        for n in range(500)
    ]
    archive_dir = str(tmp_path / "archives")
    warc.write_archives(
        table(spark, pages, PAGES_SCHEMA), archive_dir, records_per_file=45
    )
    histories = capture_index.add_visit_numbers(
        capture_index.index_archives(spark, archive_dir)
    )
    rows = sorted(histories.collect(), key=lambda row: (row.part, row.line))
    sort_keys = [(row.url_key, row.fetched_at, row.archive, row.offset) for row in rows]
    assert sort_keys == sorted(sort_keys) and sorted(
        row.page_id for row in rows
    ) == list(range(500))
    urls = [row.url_key for row in rows]
    assert [row.visit for row in rows] == [
        urls[: i + 1].count(url) for i, url in enumerate(urls)
    ]
    assert len({row.part for row in rows if row.url_key == "org,s0)/"}) > 3


def test_empty_table(spark, tmp_path):
    warc.write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path / "archives"))
    assert (
        capture_index.index_archives(spark, str(tmp_path / "archives")).collect() == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(sample_dir, "pages")).to_view("pages")
        expected = pa.table(conn.sql(ARCHIVED_CAPTURES_SQL))
    assert_tables_equal(
        archived_captures(spark, sample_dir).select(*expected.column_names), expected
    )
