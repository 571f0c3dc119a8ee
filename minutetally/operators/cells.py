"""Store and read counts as versioned text cells in a wide-column store.

A cell's *current* value is the one with the greatest ``version_ts``, even if it is null or cannot
be parsed: there is no fallback to an older version.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutetally.functions.cell_text import (
    format_audit_timestamp,
    parse_audit_timestamp,
    parse_count,
)
from minutetally.functions.keys import (
    DAY_LENGTH,
    is_row_key,
    key_bucket,
    key_type,
    row_key,
)
from minutetally.functions.times import SECOND, floor_time, add_micros
from minutetally.plans.running import with_running_aggregates
from minutetally.schemas import DEFAULT_FAMILY

# The qualifiers of the four cells that make up a row.
EVENT_TYPE = "EventType"
CREATED_AT = "CreatedAt"
UPDATED_AT = "UpdatedAt"
COUNT = "Count"

# The columns that identify a cell.
CELL_KEY = ["row_key", "column_family", "qualifier"]


def _build_cell_columns(
    family: str, created_text: Column, updated_text: Column, count: Column
) -> list[Column]:
    values_by_qualifier = {
        EVENT_TYPE: F.col("event_type"),
        CREATED_AT: created_text,
        UPDATED_AT: updated_text,
        COUNT: count.cast("string"),
    }
    cell_structs = [
        F.struct(F.lit(qualifier).alias("qualifier"), value.alias("cell_value"))
        for qualifier, value in values_by_qualifier.items()
    ]
    return [
        F.col("row_key"),
        F.lit(family).alias("column_family"),
        F.inline(F.array(*cell_structs)),
    ]


def encode_cells(table: DataFrame, family: str = DEFAULT_FAMILY) -> DataFrame:
    """Encode each row of a counts table as four text cells."""
    created_text = format_audit_timestamp("created_at")
    updated_text = format_audit_timestamp("updated_at")
    return table.select(
        *_build_cell_columns(family, created_text, updated_text, F.col("event_count"))
    )


def get_current_cells(cells: DataFrame, family: str = DEFAULT_FAMILY) -> DataFrame:
    """Return the current value of every cell in a column family."""
    return (
        cells.filter(F.col("column_family") == family)
        .groupBy("row_key", "qualifier")
        .agg(F.max_by("cell_value", "version_ts").alias("cell_value"))
    )


def get_latest_versions(cells: DataFrame, *extra_keys: Column) -> DataFrame:
    """Return the latest version per cell in all families, also grouping by any ``extra_keys``."""
    latest_version = F.max(F.struct("version_ts", "cell_value")).alias("newest")
    versions = cells.groupBy(*CELL_KEY, *extra_keys).agg(latest_version)
    return versions.select(*CELL_KEY, "newest.cell_value", "newest.version_ts")


def expire_versions(cells: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep each cell's versions after ``cutoff`` and the latest at or before it, deduplicated."""
    return get_latest_versions(cells, F.greatest("version_ts", F.lit(cutoff)))


def _latest_cell_value(qualifier: str, value: Column) -> Column:
    matches_qualifier = F.col("qualifier") == qualifier
    return F.max_by(
        F.when(matches_qualifier, value), F.when(matches_qualifier, F.col("version_ts"))
    )


def get_current_rows(cells: DataFrame, family: str = DEFAULT_FAMILY) -> DataFrame:
    """Return the four current text values, valid or not, of every row with a cell in ``family``."""
    prefixes = {
        EVENT_TYPE: "type",
        COUNT: "count",
        CREATED_AT: "created",
        UPDATED_AT: "updated",
    }
    text_columns = [
        _latest_cell_value(qualifier, F.col("cell_value")).alias(
            f"{prefixes[qualifier]}_text"
        )
        for qualifier in prefixes
    ]
    return (
        cells.filter(F.col("column_family") == family)
        .groupBy("row_key")
        .agg(*text_columns)
    )


def validate_rows(cells: DataFrame, family: str = DEFAULT_FAMILY) -> DataFrame:
    """Decode every row in a column family, setting ``reason`` to its first failed check, if any."""
    key = F.col("row_key")
    cell_value = F.col("cell_value")
    reason = (
        F.when(~is_row_key(key), "bad_key")
        .when(F.isnull("event_count"), "bad_count")
        .when(F.isnull("created_at"), "bad_created_at")
        .when(F.isnull("updated_at"), "bad_updated_at")
    )
    return (
        cells.filter(F.col("column_family") == family)
        .groupBy(key)
        .agg(
            _latest_cell_value(COUNT, parse_count(cell_value)).alias("event_count"),
            _latest_cell_value(CREATED_AT, parse_audit_timestamp(cell_value)).alias(
                "created_at"
            ),
            _latest_cell_value(UPDATED_AT, parse_audit_timestamp(cell_value)).alias(
                "updated_at"
            ),
        )
        .select(
            key,
            key_bucket(key).alias("bucket"),
            key_type(key).alias("event_type"),
            "event_count",
            "created_at",
            "updated_at",
            reason.alias("reason"),
        )
    )


def filter_valid_rows(validated_rows: DataFrame) -> DataFrame:
    """Return the rows that passed ``validate_rows`` as a counts table."""
    return validated_rows.filter(F.isnull("reason")).drop("reason")


def filter_corrupt_rows(validated_rows: DataFrame) -> DataFrame:
    """Return the key and reason for each row that failed ``validate_rows``."""
    return validated_rows.filter(F.isnotnull("reason")).select("row_key", "reason")


def decode_cells(cells: DataFrame, family: str = DEFAULT_FAMILY) -> DataFrame:
    """Decode cells into a typed counts table, dropping corrupt rows."""
    return filter_valid_rows(validate_rows(cells, family))


def plan_increments(
    cells: DataFrame, counts: DataFrame, family: str = DEFAULT_FAMILY
) -> DataFrame:
    """Join new counts to the current ``created_text`` and ``stored_count`` of their rows.

    ``damaged`` flags an existing row that lacks either value and so cannot be incremented.
    """
    increments = counts.select(row_key().alias("row_key"), "event_type", "event_count")
    cell_value = F.col("cell_value")
    stored_rows = (
        cells.filter(F.col("column_family") == family)
        .join(increments, "row_key", "left_semi")
        .groupBy("row_key")
        .agg(
            _latest_cell_value(CREATED_AT, cell_value).alias("created_text"),
            parse_count(_latest_cell_value(COUNT, cell_value)).alias("stored_count"),
            F.max("version_ts").alias("latest_version"),
        )
    )
    is_incomplete = F.isnull("created_text") | F.isnull("stored_count")
    return increments.join(stored_rows, "row_key", "left").withColumn(
        "damaged", F.isnotnull("latest_version") & is_incomplete
    )


def build_increment_versions(
    increments: DataFrame, now: Column, family: str = DEFAULT_FAMILY
) -> DataFrame:
    """Build new cell versions from the result of ``plan_increments``, skipping ``damaged`` rows.

    They are timestamped after every version of their row, so they become current despite clock skew.
    """
    now_text = format_audit_timestamp(now)
    new_count = F.zeroifnull("stored_count") + F.col("event_count")
    return increments.filter(~F.col("damaged")).select(
        *_build_cell_columns(
            family, F.coalesce("created_text", now_text), now_text, new_count
        ),
        F.greatest(now, add_micros("latest_version", 1)).alias("version_ts"),
    )


def get_count_versions(cells: DataFrame, family: str = DEFAULT_FAMILY) -> DataFrame:
    """Return the distinct versions of the Count cells; ``event_count`` is null if parsing fails."""
    return (
        cells.filter((F.col("column_family") == family) & (F.col("qualifier") == COUNT))
        .select(
            "row_key",
            "version_ts",
            parse_count(F.col("cell_value")).alias("event_count"),
        )
        .distinct()
    )


def find_lost_updates(cells: DataFrame, family: str = DEFAULT_FAMILY) -> DataFrame:
    """Find the rows where concurrent writers overwrote each other's updates.

    A correct write increases Count and preserves CreatedAt, so a *stall* (a count no greater than
    the previous one) or a second CreatedAt value indicates a race condition.
    """
    is_count = F.col("qualifier") == COUNT
    cell_value = F.col("cell_value")
    # One row per Count version and per CreatedAt value, so both checks share a single scan.
    writes = (
        cells.filter(
            (F.col("column_family") == family)
            & F.col("qualifier").isin(COUNT, CREATED_AT)
        )
        .groupBy(
            "row_key",
            F.when(is_count, F.col("version_ts")).alias("counted_at"),
            F.when(is_count, parse_count(cell_value)).alias("event_count"),
            F.when(~is_count, cell_value).alias("created_text"),
        )
        .agg(F.min("version_ts").alias("version_ts"))
    )
    valid_version = F.when(
        F.isnotnull("event_count"), F.struct("version_ts", "event_count")
    )
    writes_with_previous = with_running_aggregates(
        writes,
        ["row_key"],
        order=["version_ts"],
        block=floor_time("version_ts", SECOND),
        before={"previous": (F.max, valid_version)},
    )
    stalled_at = F.when(
        F.col("event_count") <= F.col("previous.event_count"), F.col("version_ts")
    )
    return (
        writes_with_previous.groupBy("row_key")
        .agg(
            F.count(valid_version["version_ts"]).alias("versions"),
            F.count(stalled_at).alias("stalls"),
            F.min(stalled_at).alias("first_stall_at"),
            F.count("created_text").alias("created_values"),
        )
        .filter((F.col("stalls") > 0) | (F.col("created_values") > 1))
    )


def reconcile(
    table: DataFrame, cells: DataFrame, family: str = DEFAULT_FAMILY
) -> DataFrame:
    """Return mismatches by key between a counts table and a cell dump, for the days both cover."""
    day = F.substring("row_key", 1, DAY_LENGTH).alias("day")
    stored_counts = table.select(
        "row_key", day, F.col("event_count").alias("stored_count")
    )
    cell_counts = decode_cells(cells, family).select(
        "row_key", day, F.col("event_count").alias("cell_count")
    )
    shared_days = (
        stored_counts.select("day")
        .distinct()
        .join(cell_counts.select("day").distinct(), "day")
    )
    status = (
        F.when(F.isnull("cell_count"), "only_stored")
        .when(F.isnull("stored_count"), "only_cells")
        .otherwise("differs")
    )
    return (
        stored_counts.unionByName(cell_counts, allowMissingColumns=True)
        # Safe to broadcast: buckets have four-digit years, so there are under four million days.
        .join(F.broadcast(shared_days), "day", "left_semi")
        .groupBy("row_key")
        .agg(
            F.max("stored_count").alias("stored_count"),
            F.max("cell_count").alias("cell_count"),
        )
        .filter(~F.col("stored_count").eqNullSafe(F.col("cell_count")))
        .select(
            "row_key",
            status.alias("status"),
            "stored_count",
            "cell_count",
            (F.zeroifnull("cell_count") - F.zeroifnull("stored_count")).alias(
                "difference"
            ),
        )
    )
