"""The durable table of counts by minute and event type."""

import time
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutetally.functions.keys import BUCKET_LENGTH
from minutetally.operators.counts import to_counts_table
from minutetally.operators.deltas import find_unapplied_deltas
from minutetally.plans.caching import cached
from minutetally.schemas import KEY_COLUMNS
from minutetally.sources.flush_log import SNAPSHOT, FlushId, FlushLog

_ENTRY_SCHEMA = (
    "bucket STRING, event_type STRING, event_count BIGINT, created_at TIMESTAMP, "
    "updated_at TIMESTAMP, first_write BIGINT, last_write BIGINT, batch_id BIGINT"
)


def _merge_entries(entries: DataFrame) -> DataFrame:
    return (
        entries.filter(F.isnull("batch_id"))
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.sum("event_count").alias("event_count"),
            F.min_by("created_at", "first_write").alias("created_at"),
            F.max_by("updated_at", "last_write").alias("updated_at"),
            F.min("first_write").alias("first_write"),
            F.max("last_write").alias("last_write"),
        )
        .filter(F.col("event_count") != 0)
    )


class CountsTable:
    """Running totals per bucket and event type, with support for concurrent writers.

    A write appends one entry per key without reading, so its cost is independent of table size
    and it cannot conflict with other writes. Entries are summed on read, taking ``created_at`` from
    a key's first write and ``updated_at`` from its last. Entries with a ``batch_id`` are not
    counted: they are idempotency markers that record which deltas ``merge`` has applied.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._log = FlushLog(spark, path, _ENTRY_SCHEMA)

    def checked(self) -> "CountsTable":
        """Return this table, or raise ``ValueError`` if its path contains unrelated data."""
        if self._log.holds_other_data():
            raise ValueError(f"{self._log.path} is not a counts table")
        return self

    def read(self) -> DataFrame:
        """Return the current rows. ``bucket`` and ``event_type`` filters push down to Parquet."""
        return to_counts_table(_merge_entries(self._log.read()))

    def scan(
        self, start_key: str | None = None, stop_key: str | None = None
    ) -> DataFrame:
        """Return rows in ``[start_key, stop_key)``, pushing ``bucket`` bounds down to the scan."""
        df = self.read()
        key = F.col("row_key")
        bucket = F.col("bucket")
        if start_key is not None:
            df = df.filter((bucket >= start_key[:BUCKET_LENGTH]) & (key >= start_key))
        if stop_key is not None:
            df = df.filter((bucket < stop_key) & (key < stop_key))
        return df

    def get(self, row_key: str) -> DataFrame:
        """Return the row for ``row_key``, if it exists."""
        return self.scan(row_key, f"{row_key}\0")

    def additions(self) -> DataFrame:
        """Return each flush's increment per key, with its ``writer``."""
        return (
            self._log.read()
            .filter(F.isnull("batch_id"))
            .select(*KEY_COLUMNS, "event_count", "writer")
        )

    def _append(
        self, entries: DataFrame, flush_id: FlushId, replaces: bool = False
    ) -> bool:
        if "batch_id" not in entries.columns:
            entries = entries.withColumn("batch_id", F.lit(None).cast("bigint"))
        # A replacement sorts as both the first and last write so far, overriding both timestamps.
        now_ns = time.time_ns()
        write_order = {
            "first_write": F.lit(-now_ns if replaces else now_ns),
            "last_write": F.lit(now_ns),
        }
        return self._log.append(entries.withColumns(write_order), flush_id)

    def load(self, snapshot: DataFrame) -> bool:
        """Initialize the table from a snapshot of an existing one. Subsequent loads are no-ops."""
        return self._append(snapshot, SNAPSHOT)

    def add(
        self, counts: DataFrame, flush_id: FlushId, now: datetime | None = None
    ) -> bool:
        """Add one ``event_count`` per key, timestamped with ``now`` (default: the current time).

        Returns False without writing if this flush has already been committed.
        """
        write_ts = F.lit(now or datetime.now(UTC))
        entries = counts.select(
            *KEY_COLUMNS, "event_count", write_ts.alias("created_at")
        )
        return self._append(entries.withColumn("updated_at", write_ts), flush_id)

    def put(self, updates: DataFrame) -> None:
        """Upsert whole rows, one per key. Later increments apply to the new values.

        Appends the differences from the stored counts, so the operation is idempotent. Run only
        one put at a time; concurrent ``add`` calls are safe.
        """
        with cached(updates):
            first_bucket, last_bucket = updates.agg(
                F.min("bucket"), F.max("bucket")
            ).first()
            stored_counts = (
                self.additions()
                .filter(F.col("bucket").between(first_bucket, last_bucket))
                .join(updates, KEY_COLUMNS, "left_semi")
                .groupBy(*KEY_COLUMNS)
                .agg(F.sum("event_count").alias("stored"))
            )
            difference = F.col("event_count") - F.zeroifnull("stored")
            entries = updates.join(stored_counts, KEY_COLUMNS, "left").withColumn(
                "event_count", difference
            )
            self._append(entries, FlushId("put", time.time_ns()), replaces=True)

    def merge(self, delta_log: DataFrame) -> None:
        """Merge a log of count deltas, applying each exactly once even if it is replayed.

        If a delta was rewritten after being merged, only the difference is applied. Run only one
        merge at a time; concurrent ``add`` calls are safe.
        """
        markers = self._log.read().filter(F.isnotnull("batch_id"))
        unapplied = find_unapplied_deltas(
            delta_log, markers.withColumnRenamed("updated_at", "written_at")
        )
        totals = unapplied.groupBy(*KEY_COLUMNS).agg(
            F.sum("change").alias("event_count"),
            F.min("written_at").alias("created_at"),
            F.max("written_at").alias("updated_at"),
        )
        new_markers = unapplied.drop("change").withColumnRenamed(
            "written_at", "updated_at"
        )
        entries = totals.unionByName(new_markers, allowMissingColumns=True)
        self._append(entries, FlushId("merge", time.time_ns()))

    def replace_span(
        self,
        counts: DataFrame,
        first_bucket: str,
        last_bucket: str,
        now: datetime | None = None,
    ) -> None:
        """Overwrite an inclusive range of buckets with the ``counts`` in that range.

        Only the differences are appended, so rows outside the range are neither read nor rewritten.
        """
        negated_counts = (
            self.additions()
            .withColumn("event_count", -F.col("event_count"))
            .drop("writer")
        )
        differences = (
            counts.select(*KEY_COLUMNS, "event_count")
            .unionByName(negated_counts)
            .filter(F.col("bucket").between(first_bucket, last_bucket))
            .groupBy(*KEY_COLUMNS)
            .agg(F.sum("event_count").alias("event_count"))
            .filter(F.col("event_count") != 0)
        )
        self.add(differences, FlushId("recount", time.time_ns()), now)

    def compact_into(self, target: str) -> "CountsTable":
        """Compact into a few large, key-sorted files at ``target`` and return the new table."""

        def compact_entries(entries: DataFrame) -> DataFrame:
            markers = entries.filter(F.isnotnull("batch_id"))
            return (
                _merge_entries(entries)
                .unionByName(markers, allowMissingColumns=True)
                .orderBy(*KEY_COLUMNS)
            )

        self._log.compact_into(target, compact_entries)
        return CountsTable(self.spark, target)
