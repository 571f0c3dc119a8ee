"""Batched point lookups, range scans and as-of lookups over counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutetally.functions.keys import row_key
from minutetally.operators.cells import get_count_versions
from minutetally.plans.running import with_running_aggregates
from minutetally.schemas import DEFAULT_FAMILY, KEY_COLUMNS


def lookup_counts(lookups: DataFrame, table: DataFrame) -> DataFrame:
    """Fetch the stored row for each requested bucket and type. A miss sets ``found`` to false.

    Both join inputs are plain shuffles, which lets adaptive query execution split the requests
    for a hot key across many tasks.
    """
    stored_counts = table.select("row_key", "event_count", "created_at", "updated_at")
    return (
        lookups.select("lookup_id", *KEY_COLUMNS, row_key().alias("row_key"))
        .join(stored_counts, "row_key", "left")
        .select(
            "lookup_id",
            *KEY_COLUMNS,
            F.isnotnull("event_count").alias("found"),
            "event_count",
            "created_at",
            "updated_at",
        )
    )


def lookup_counts_as_of(
    lookups: DataFrame, cells: DataFrame, family: str = DEFAULT_FAMILY
) -> DataFrame:
    """Return each lookup's count as of ``asked_at`` and how much it has changed since.

    Lookups and versions are unioned into one timeline per key to avoid a many-to-many join.
    """
    versions = get_count_versions(cells, family).select(
        "row_key",
        F.col("version_ts").alias("at"),
        F.struct("version_ts", "event_count").alias("version"),
    )
    requests = lookups.select(
        row_key().alias("row_key"), F.col("asked_at").alias("at"), "lookup_id"
    )
    # Versions have a null lookup_id, so they sort before lookups with the same timestamp.
    timeline = with_running_aggregates(
        versions.unionByName(requests, allowMissingColumns=True),
        ["row_key"],
        order=["at", "lookup_id"],
        before={"seen": (F.max, F.col("version"))},
        after={"newest": (F.max, F.col("version"))},
    )
    return (
        timeline.filter(F.isnotnull("lookup_id"))
        .select(
            "lookup_id",
            F.col("seen.version_ts").alias("seen_version"),
            F.col("seen.event_count").alias("seen_count"),
            F.coalesce("newest", "seen")["event_count"].alias("final_count"),
        )
        .withColumn("later_change", F.col("final_count") - F.col("seen_count"))
    )


def compute_range_totals(scans: DataFrame, table: DataFrame) -> DataFrame:
    """Return the row count, event count, first key and last key for each row key range.

    ``start_key`` is inclusive and ``stop_key`` exclusive; null means unbounded, and a null
    ``event_type`` matches all types. The bounds are sorted together with the rows, and a range
    total is the difference of the prefix sums at its two bounds. The cost therefore scales with
    rows plus scans, regardless of range width or overlap.
    """
    # Emit each row twice: once for its own event type and once for the all-types group (null).
    exploded_rows = table.select(
        F.explode(F.array("event_type", F.lit(None))).alias("event_type"),
        F.col("row_key").alias("key"),
        "event_count",
    )
    # Every row key starts with a digit, so it sorts between these sentinels for unbounded ends.
    start_key = F.coalesce("start_key", F.lit(""))
    stop_key = F.coalesce("stop_key", F.lit("~"))
    bounds = scans.select(
        "scan_id",
        "event_type",
        F.posexplode(F.array(start_key, stop_key)).alias("side", "key"),
    )
    stored_key = F.when(F.isnull("scan_id"), F.col("key"))
    # A bound has a null event_count, so it sorts before the row with the same key.
    running_totals = with_running_aggregates(
        exploded_rows.unionByName(bounds, allowMissingColumns=True),
        ["event_type"],
        order=["key", "event_count", "scan_id"],
        before={
            "rows_before": (F.sum, F.isnull("scan_id").cast("bigint")),
            "events_before": (F.sum, F.col("event_count")),
            "key_before": (F.max, stored_key),
        },
        after={"key_after": (F.min, stored_key)},
    )
    is_stop = F.col("side") == 1
    sign = F.when(is_stop, 1).otherwise(-1)
    range_totals = (
        running_totals.filter(F.isnotnull("scan_id"))
        .groupBy("scan_id")
        .agg(
            F.greatest(F.sum(sign * F.col("rows_before")), F.lit(0)).alias("row_count"),
            F.sum(sign * F.col("events_before")).alias("event_count"),
            F.max(F.when(~is_stop, F.col("key_after"))).alias("first_key"),
            F.max(F.when(is_stop, F.col("key_before"))).alias("last_key"),
        )
    )
    has_rows = F.col("row_count") > 0
    return range_totals.withColumns(
        {
            "event_count": F.when(has_rows, F.col("event_count")).otherwise(0),
            "first_key": F.when(has_rows, F.col("first_key")),
            "last_key": F.when(has_rows, F.col("last_key")),
        }
    )
