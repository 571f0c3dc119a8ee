"""Deduplicate, apply and compact a log of flushed counts.

A *delta* is the count that one batch flushed for one key. A replayed batch logs its deltas again,
possibly with different counts; only the latest row of each delta is used.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutetally.operators.counts import to_counts_table, merge_aggregates
from minutetally.plans.running import with_running_aggregates
from minutetally.schemas import KEY_COLUMNS

DELTA_KEY = ["batch_id", *KEY_COLUMNS]


def _latest_write() -> Column:
    return F.max(F.struct("written_at", "event_count"))


def deduplicate_deltas(log: DataFrame) -> DataFrame:
    """Keep the latest row per delta by ``written_at``, breaking ties by the highest count."""
    latest_writes = log.groupBy(*DELTA_KEY).agg(_latest_write().alias("latest"))
    return latest_writes.select(*DELTA_KEY, "latest.event_count", "latest.written_at")


def find_unapplied_deltas(log: DataFrame, applied_deltas: DataFrame) -> DataFrame:
    """Find the deltas in ``log`` that are new or supersede their row in ``applied_deltas``.

    ``change`` is the net increment to the key: the delta's count minus its previously applied count.
    """
    write_struct = F.struct("written_at", "event_count")
    incoming_writes = log.select(*DELTA_KEY, write_struct.alias("offered"))
    applied_writes = applied_deltas.select(*DELTA_KEY, write_struct.alias("applied"))
    change = F.col("offered.event_count") - F.zeroifnull("applied.event_count")
    return (
        incoming_writes.unionByName(applied_writes, allowMissingColumns=True)
        .groupBy(*DELTA_KEY)
        .agg(F.max("offered").alias("offered"), F.max("applied").alias("applied"))
        .filter(F.isnull("applied") | (F.col("offered") > F.col("applied")))
        .select(
            *DELTA_KEY,
            "offered.event_count",
            "offered.written_at",
            change.alias("change"),
        )
    )


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write for each key, using its write time for both audit timestamps."""
    return (
        writes.groupBy(*KEY_COLUMNS)
        .agg(F.max(F.struct("written_at", "batch_id", "event_count")).alias("winner"))
        .select(
            *KEY_COLUMNS,
            "winner.event_count",
            F.col("winner.written_at").alias("created_at"),
            F.col("winner.written_at").alias("updated_at"),
        )
    )


def put_counts(table: DataFrame, writes: DataFrame) -> DataFrame:
    """Upsert into ``table``, overwriting each key's entire row with its latest write."""
    latest_writes = get_latest_writes(writes)
    unchanged_rows = table.join(latest_writes, KEY_COLUMNS, "left_anti")
    return to_counts_table(unchanged_rows).unionByName(to_counts_table(latest_writes))


def as_log_entries(log: DataFrame) -> DataFrame:
    """Convert a raw log to the compacted log schema, with ``folded`` set to false."""
    return log.select(
        *DELTA_KEY,
        F.lit(False).alias("folded"),
        "event_count",
        F.col("written_at").alias("created_at"),
        F.col("written_at").alias("updated_at"),
    )


def compact_log(entries: DataFrame, cutoff: datetime) -> DataFrame:
    """Compact the deltas written before ``cutoff`` into one row per key, preserving totals.

    Later deltas keep their own rows so that replays can still be detected. The result has the
    same schema as the input and can be compacted again, alone or with newer entries.
    """
    latest_entries = (
        entries.groupBy(*DELTA_KEY, "folded")
        .agg(F.max(F.struct("updated_at", "event_count", "created_at")).alias("latest"))
        .select(*DELTA_KEY, "folded", "latest.*")
        .withColumn("folded", F.col("folded") | (F.col("updated_at") < cutoff))
    )
    uncompacted_batch_id = F.when(~F.col("folded"), F.col("batch_id")).alias(
        "own_batch"
    )
    return (
        latest_entries.groupBy(*KEY_COLUMNS, "folded", uncompacted_batch_id)
        .agg(F.max("batch_id").alias("batch_id"), *merge_aggregates())
        .select(*entries.columns)
    )


def build_change_feed(table: DataFrame, log: DataFrame) -> DataFrame:
    """Return an insert or update record per delta, with the key's total before and after."""
    # Stored rows have a null written_at, so they sort before the deltas for the same key.
    history = deduplicate_deltas(log).unionByName(
        table.select(*KEY_COLUMNS, "event_count").join(
            log.select(*KEY_COLUMNS).distinct(), KEY_COLUMNS, "left_semi"
        ),
        allowMissingColumns=True,
    )
    running_totals = with_running_aggregates(
        history,
        KEY_COLUMNS,
        order=["written_at", "batch_id"],
        before={"old_count": (F.sum, F.col("event_count"))},
    )
    return running_totals.filter(F.isnotnull("batch_id")).select(
        *DELTA_KEY,
        "written_at",
        F.when(F.isnull("old_count"), "insert")
        .otherwise("update")
        .alias("change_kind"),
        "old_count",
        (F.zeroifnull("old_count") + F.col("event_count")).alias("new_count"),
    )


def compute_replay_corrections(log: DataFrame) -> DataFrame:
    """Compute corrections for keys overcounted by a non-idempotent sink that adds every log row."""
    delta_stats = log.groupBy(*DELTA_KEY).agg(
        F.count("*").alias("writes"),
        F.sum("event_count").alias("added"),
        _latest_write()["event_count"].alias("due"),
    )
    return (
        delta_stats.groupBy(*KEY_COLUMNS)
        .agg(
            F.count_if(F.col("writes") > 1).alias("replayed_deltas"),
            F.sum("added").alias("added_count"),
            F.sum("due").alias("true_count"),
        )
        .filter(F.col("replayed_deltas") > 0)
        .withColumn("correction", F.col("true_count") - F.col("added_count"))
    )
