"""Queries that convert counts to and from a wide-column store's text cells, and audit the store."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from minutetally.operators import cells, lookups
from minutetally.plans.caching import cached
from minutetally.queries.shared_sql import (
    AUDIT_FORMAT,
    CELLS_CTE,
    COUNTS_CTE,
    parse_integer,
)
from minutetally.schemas import DEFAULT_FAMILY
from minutetally.sources.cell_store import CellStore
from minutetally.sources.export import export_in_key_order
from minutetally.sources.tables import read_table
from minutetally.storage import scratch_path, write_table

VERSION_CUT = datetime(2024, 3, 9, 21, tzinfo=UTC)


def encode_cells(
    spark: SparkSession, data_dir: str, family: str = DEFAULT_FAMILY
) -> DataFrame:
    """Export the stored table as four text cells per row."""
    encoded_df = cells.encode_cells(
        read_table(spark, data_dir, "stored_counts"), family
    )
    return write_table(encoded_df, scratch_path(spark, "cells"))


ENCODE_CELLS_SQL = f"""WITH {COUNTS_CTE}
SELECT row_key, 'cf1' AS column_family,
    unnest(['EventType', 'CreatedAt', 'UpdatedAt', 'Count']) AS qualifier,
    unnest([event_type, strftime(created_at, {AUDIT_FORMAT}), strftime(updated_at, {AUDIT_FORMAT}),
        event_count::VARCHAR]) AS cell_value
FROM counts"""


def decode_cells(
    spark: SparkSession, data_dir: str, family: str = DEFAULT_FAMILY
) -> DataFrame:
    """Import the cell dump as a typed table, and write corrupt rows' keys to a quarantine table."""
    output_dir = scratch_path(spark, "import")
    with cached(
        cells.validate_rows(read_table(spark, data_dir, "count_cells"), family)
    ) as validated_df:
        write_table(cells.filter_corrupt_rows(validated_df), f"{output_dir}/quarantine")
        return write_table(
            cells.filter_valid_rows(validated_df), f"{output_dir}/counts"
        )


DECODE_CELLS_SQL = f"WITH {CELLS_CTE} SELECT * FROM readable"


def _load_cell_store(spark: SparkSession, data_dir: str) -> CellStore:
    store = CellStore(spark, scratch_path(spark, "cell-store"))
    store.load(read_table(spark, data_dir, "count_cells"))
    return store.checked()


def scan_cell_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump into a cell store and export the latest cells in key order with row numbers."""
    latest_cells_df = _load_cell_store(spark, data_dir).scan()
    return export_in_key_order(
        latest_cells_df, scratch_path(spark, "export"), cells.CELL_KEY
    )


SCAN_CELL_STORE_SQL = """
SELECT row_number() OVER (ORDER BY row_key, column_family, qualifier) AS position,
    row_key, column_family, qualifier, arg_max_null(cell_value, version_ts) AS cell_value,
    make_timestamp(epoch_us(max(version_ts))) AS version_ts
FROM count_cells GROUP BY row_key, column_family, qualifier"""


def expire_cell_versions(
    spark: SparkSession, data_dir: str, cut: datetime = VERSION_CUT
) -> DataFrame:
    """Compact the cell store, dropping versions that were already superseded as of ``cut``."""
    store = _load_cell_store(spark, data_dir)
    return store.compact_into(scratch_path(spark, "cell-store"), cut).versions()


EXPIRE_CELL_VERSIONS_SQL = f"""
SELECT * FROM (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(version_ts)) AS version_ts) FROM count_cells)
QUALIFY coalesce(lead(version_ts) OVER (PARTITION BY row_key, column_family, qualifier
    ORDER BY version_ts) > TIMESTAMP '{VERSION_CUT:%F %T}', true)"""


def lost_update_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the cell version history for lost updates caused by concurrent writers."""
    return cells.find_lost_updates(read_table(spark, data_dir, "count_cells"))


LOST_UPDATE_AUDIT_SQL = f"""WITH {CELLS_CTE},
numbered AS (
    SELECT *, if(qualifier = 'Count', {parse_integer("cell_value")}, NULL) AS number FROM cells
), compared AS (
    SELECT *, number <= lag(number IGNORE NULLS)
        OVER (PARTITION BY row_key, qualifier ORDER BY version_ts) AS stalled
    FROM numbered
)
SELECT row_key, count(number) AS versions, count(*) FILTER (stalled) AS stalls,
    min(version_ts) FILTER (stalled) AS first_stall_at,
    count(DISTINCT cell_value) FILTER (qualifier = 'CreatedAt') AS created_values
FROM compared GROUP BY row_key HAVING stalls > 0 OR created_values > 1"""


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mismatches between the stored table and the cell dump of a second store."""
    counts_df = read_table(spark, data_dir, "stored_counts")
    return cells.reconcile(counts_df, read_table(spark, data_dir, "count_cells"))


RECONCILE_COUNTS_SQL = f"""WITH {COUNTS_CTE}, {CELLS_CTE},
paired AS (
    SELECT row_key, counts.event_count AS stored_count, readable.event_count AS cell_count
    FROM counts FULL JOIN readable USING (row_key)
)
SELECT row_key, CASE WHEN cell_count IS NULL THEN 'only_stored'
        WHEN stored_count IS NULL THEN 'only_cells' ELSE 'differs' END AS status,
    stored_count, cell_count, coalesce(cell_count, 0) - coalesce(stored_count, 0) AS difference
FROM paired
WHERE stored_count IS DISTINCT FROM cell_count AND row_key[:10] IN (
    SELECT bucket[:10] FROM counts INTERSECT SELECT bucket[:10] FROM readable)"""


def lookup_counts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time count for each lookup request, and how much it changed afterwards."""
    requests_df = read_table(spark, data_dir, "key_lookups")
    return lookups.lookup_counts_as_of(
        requests_df, read_table(spark, data_dir, "count_cells")
    )


LOOKUP_COUNTS_AS_OF_SQL = f"""WITH {CELLS_CTE},
versions AS (
    SELECT row_key, version_ts, {parse_integer("cell_value")} AS number
    FROM cells WHERE qualifier = 'Count'
), paired AS (
    SELECT lookup_id, version_ts, number, epoch_us(version_ts) <= epoch_us(asked_at) AS visible
    FROM key_lookups LEFT JOIN versions ON row_key = bucket || ':' || event_type
)
SELECT lookup_id, max(version_ts) FILTER (visible) AS seen_version,
    arg_max_null(number, version_ts) FILTER (visible) AS seen_count,
    arg_max_null(number, version_ts) AS final_count, final_count - seen_count AS later_change
FROM paired GROUP BY lookup_id"""
