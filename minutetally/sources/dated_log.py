"""A date-partitioned flush log that lets a job read only the time slots affected by a batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from minutetally import storage
from minutetally.functions.times import DAY, MINUTE, floor_div, floor_time
from minutetally.sources.flush_log import FlushId, FlushLog

# Columns added on write: the UTC day since the epoch and the start of the time slot.
DATE_COLUMNS = ["day", "slot"]


class DatePartitionedLog(FlushLog):
    """A log with each flush partitioned by the day of ``ts_col`` and sorted by slot and ``order``.

    Reads prune day partitions and use file statistics to skip unneeded slots, so the amount of
    data scanned scales with the batch rather than the full history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        ts_col: Column,
        order: Sequence[str],
        slot: int = 10 * MINUTE,
    ):
        super().__init__(spark, path, schema)
        self._instant = ts_col
        self._order = order
        self._slot = slot

    def _slot_start(self, ts_col: Column) -> Column:
        """Return the slot start in epoch microseconds. Null timestamps map to slot 0."""
        return F.zeroifnull(F.unix_micros(floor_time(ts_col, self._slot)))

    def _write(self, df: DataFrame, folder: str) -> None:
        dated_df = df.withColumn("slot", self._slot_start(self._instant))
        dated_df = dated_df.withColumn("day", floor_div(F.col("slot"), DAY))
        sorted_df = dated_df.sortWithinPartitions(*DATE_COLUMNS, *self._order)
        storage.write_parquet(sorted_df, folder, partitionBy="day")

    def _read(self, folder: str, schema: str) -> DataFrame:
        return super()._read(folder, schema).drop("day")

    def append_noting_slots(self, df: DataFrame, flush_id: FlushId) -> list[int] | None:
        """Append a flush and return the slots written, or None if it was already committed."""
        observation = Observation()
        slot_starts = F.collect_set(self._slot_start(self._instant)).alias("starts")
        return (
            observation.get["starts"]
            if self.append(df.observe(observation, slot_starts), flush_id)
            else None
        )

    def touched_slots(
        self, df: DataFrame, reach: int = 0, noted: list[int] | None = None
    ) -> set[int]:
        """Return the slots within ``reach`` microseconds of any row's timestamp.

        The result size is bounded by the time range, not the row count. Pass the slots returned
        by ``append_noting_slots`` as ``noted`` to avoid scanning ``df``.
        """
        if noted is None:
            slot_rows = df.select(self._slot_start(self._instant)).distinct().collect()
            noted = [start for (start,) in slot_rows]
        max_offset = -(-reach // self._slot)
        return {
            start + offset * self._slot
            for start in noted
            for offset in range(-max_offset, max_offset + 1)
        }

    def read_slots(self, slots: set[int]) -> DataFrame:
        """Read the rows of all flushes in ``slots``, as returned by ``touched_slots``."""
        days = ",".join(map(str, {start // DAY for start in slots}))
        pattern = f"{storage.escape_glob(self.path)}/writer=*/flush=*/day={{{days}}}"
        paths = [pattern] if slots and storage.glob_exists(self.spark, pattern) else []
        reader = self.spark.read.schema(f"{self.schema}, slot BIGINT")
        # Build the IN list as a SQL string: one JVM call instead of several per element.
        predicate = (
            f"slot IN ({', '.join(f'{start}L' for start in sorted(slots)) or 'NULL'})"
        )
        return reader.parquet(*paths).filter(predicate).drop("slot")
