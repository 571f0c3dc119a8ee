"""An append-only Parquet table to which each flush is written exactly once."""

import copy
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from minutetally import storage


class FlushId(NamedTuple):
    """Identifies a write: a streaming query ID and batch ID, or any name chosen by a batch job."""

    writer: str
    number: int = 0

    def wrote(self) -> Column:
        """Return a predicate matching the log rows that belong to this flush."""
        return (F.col("writer") == self.writer) & (F.col("flush") == self.number)


SNAPSHOT = FlushId("snapshot")


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """List the values of the partition column ``column`` directly under ``path``."""
    names = storage.list_subfolders(spark, path) if storage.exists(spark, path) else []
    return [name.partition("=")[2] for name in names if name.startswith(f"{column}=")]


class FlushLog:
    """A Parquet table partitioned by ``writer`` and ``flush``, with immutable partitions.

    Appends are idempotent: a replayed flush is skipped because its partition exists. A query with
    a new checkpoint restarts at batch 0, but its new ID prevents collisions with earlier queries.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        if not path:
            raise ValueError("a table location is required")
        self.spark = spark
        self.path = path
        self.schema = schema
        self._columns = StructType.fromDDL(schema).names

    def _folder(self, flush_id: FlushId) -> str:
        return f"{self.path}/writer={flush_id.writer}/flush={flush_id.number}"

    def has(self, flush_id: FlushId) -> bool:
        """Return whether a flush has been committed."""
        return storage.exists(self.spark, self._folder(flush_id))

    def append(self, df: DataFrame, flush_id: FlushId) -> bool:
        """Atomically append ``df`` as one flush. Return False if the flush is already committed."""
        write_fn = partial(self._write, df.select(*self._columns))
        return storage.write_once(self.spark, self._folder(flush_id), write_fn)

    def _write(self, df: DataFrame, path: str) -> None:
        storage.write_parquet(df, path)

    def _read(self, path: str, schema: str) -> DataFrame:
        paths = [path] if storage.exists(self.spark, path) else []
        return self.spark.read.schema(schema).parquet(*paths)

    def holds_other_data(self) -> bool:
        """Return whether the path contains anything other than a log with the expected columns."""
        if not storage.exists(self.spark, self.path):
            return False
        names = storage.list_subfolders(self.spark, self.path) + storage.list_files(
            self.spark, self.path
        )
        if any(not name.startswith(("writer=", "_", ".")) for name in names):
            return True
        for flush_path in map(self._folder, [SNAPSHOT, *self.latest_flushes()]):
            if storage.glob_exists(
                self.spark, f"{storage.escape_glob(flush_path)}/[^_.]*"
            ):
                return not set(self._columns) <= set(
                    self.spark.read.parquet(flush_path).columns
                )
        return False

    def read(self) -> DataFrame:
        """Read all committed flushes, including the ``writer`` and ``flush`` partition columns."""
        return self._read(self.path, f"{self.schema}, writer STRING, flush BIGINT")

    def read_flush(self, flush_id: FlushId) -> DataFrame:
        """Read one flush, or return an empty DataFrame if it has not been committed."""
        return self._read(self._folder(flush_id), self.schema)

    def read_previous(self, flush_id: FlushId) -> DataFrame:
        """Read the same writer's flush immediately preceding ``flush_id``."""
        return self.read_flush(FlushId(flush_id.writer, flush_id.number - 1))

    def latest_flushes(self) -> list[FlushId]:
        """Return each writer's latest flush ID, excluding the compaction snapshot."""
        writers = set(list_partition_values(self.spark, self.path, "writer")) - {
            SNAPSHOT.writer
        }
        by_writer = {
            writer: list_partition_values(
                self.spark, f"{self.path}/writer={writer}", "flush"
            )
            for writer in writers
        }
        return [
            FlushId(writer, max(map(int, numbers)))
            for writer, numbers in by_writer.items()
            if numbers
        ]

    def require_sole_writer(self, flush_id: FlushId) -> None:
        """Reject a second writer, for logs whose flushes depend on state from earlier flushes."""
        if flush_id.number == 0 and any(
            latest.writer != flush_id.writer for latest in self.latest_flushes()
        ):
            raise ValueError(f"{self.path} was written from another checkpoint")

    def read_latest(self) -> DataFrame:
        """Read each writer's latest flush."""
        paths = map(self._folder, self.latest_flushes())
        return self.spark.read.schema(self.schema).parquet(*paths)

    def compact_into(
        self, target: str, compact_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Copy the log to ``target``, compacting its flushes into a single snapshot.

        Stop the writers first, then restart them on ``target`` with their existing checkpoints.
        Each writer's latest flush stays separate, as a query replays it after an unclean shutdown.
        """
        replayable_ids = self.latest_flushes()
        compactable_df = self.read()
        for flush_id in replayable_ids:
            compactable_df = compactable_df.filter(~flush_id.wrote())

        def write_compacted(staging_path: str) -> None:
            compacted_log = copy.copy(self)
            compacted_log.path = staging_path
            compacted_log.append(compact_fn(compactable_df), SNAPSHOT)
            for flush_id in replayable_ids:
                compacted_log.append(self.read_flush(flush_id), flush_id)

        if not storage.write_once(self.spark, target, write_compacted):
            raise FileExistsError(f"{target} already exists")
