"""A durable store of versioned string cells with a wide-column layout."""

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutetally import storage
from minutetally.functions.keys import bucket_start, key_bucket, row_key
from minutetally.operators.cells import (
    CELL_KEY,
    build_increment_versions,
    get_current_cells,
    get_current_rows,
    expire_versions,
    get_latest_versions,
    plan_increments,
)
from minutetally.plans.caching import cached
from minutetally.schemas import CELLS, DEFAULT_FAMILY
from minutetally.sources.dated_log import DatePartitionedLog
from minutetally.sources.flush_log import SNAPSHOT, FlushId, FlushLog

_PARTS = ("cells", "set_aside")

# Target number of cells per sort task. Cells compress so well that Spark's size-based partitioning
# would leave each task sorting gigabytes.
TASK_CELLS = 500_000


class CellStore:
    """Versioned cell storage for consumers that expect the wide-column layout.

    Increments are read-modify-write, so only one writer may run at a time. Cells are partitioned
    by the timestamp in their row key, so an increment reads only the affected time slots.
    """

    def __init__(self, spark: SparkSession, path: str, family: str = DEFAULT_FAMILY):
        self.spark = spark
        self.path = path
        self.family = family
        bucket_ts = bucket_start(key_bucket(F.col("row_key")))
        self._cells = DatePartitionedLog(
            spark, f"{path}/cells", CELLS, bucket_ts, ["row_key"]
        )
        self._set_aside = FlushLog(
            spark, f"{path}/set_aside", "row_key STRING, event_count BIGINT"
        )

    def checked(self) -> "CellStore":
        """Return this store, or raise ``ValueError`` if its path contains unrelated data."""
        if storage.exists(self.spark, self.path):
            names = storage.list_subfolders(self.spark, self.path) + storage.list_files(
                self.spark, self.path
            )
            unexpected_names = [
                name for name in names if name not in _PARTS and name[0] not in "_."
            ]
            if unexpected_names or self._cells.holds_other_data():
                raise ValueError(f"{self.path} is not a cell store")
        return self

    def load(self, cells: DataFrame) -> bool:
        """Initialize the store from a snapshot of cells. Subsequent loads are no-ops."""
        return self._cells.append(_repartition_by_key_range(cells), SNAPSHOT)

    def add(
        self, counts: DataFrame, flush_id: FlushId, now: datetime | None = None
    ) -> bool:
        """Apply one ``event_count`` increment per key, writing each row's four cells together.

        Increments for corrupt rows are quarantined, and those rows are left unchanged. Returns
        False without writing if this flush has already been committed.
        """
        if self._cells.has(flush_id):
            return False
        write_ts = F.lit(now or datetime.now(UTC))
        with cached(counts):
            stored_cells = self._near(counts.withColumn("row_key", F.col("bucket")))
            num_partitions = self._tasks(stored_cells.count() + 4 * counts.count())
            stored_cells = stored_cells.repartition(num_partitions, "row_key")
            increments = counts.repartition(num_partitions, row_key())
            with cached(
                plan_increments(stored_cells, increments, self.family)
            ) as updates:
                self._set_aside.append(updates.filter("damaged"), flush_id)
                return self._cells.append(
                    build_increment_versions(updates, write_ts, self.family), flush_id
                )

    def _near(self, keys: DataFrame) -> DataFrame:
        return self._cells.read_slots(self._cells.touched_slots(keys))

    def _tasks(self, num_cells: int) -> int:
        """Return the task count for ``num_cells``, using spare cores unless the input is small."""
        min_tasks = min(
            self.spark.sparkContext.defaultParallelism, 20 * num_cells // TASK_CELLS
        )
        return max(1, min_tasks, math.ceil(num_cells / TASK_CELLS))

    def _dealt(self, cells: DataFrame, *keys: str) -> DataFrame:
        """Repartition cells by ``keys`` to bound the per-task sort size when grouping by them."""
        return cells.repartition(self._tasks(cells.count()), *keys)

    def versions(self) -> DataFrame:
        """Return every version of every cell across all column families."""
        return self._cells.read().drop("writer", "flush")

    def scan(self) -> DataFrame:
        """Return the latest version of every cell across all column families."""
        return get_latest_versions(self._dealt(self.versions(), *CELL_KEY))

    def lookup(self, requests: DataFrame) -> DataFrame:
        """Look up each request's ``row_key``, adding a ``found`` flag and the four current values.

        The rows are materialized first so adaptive query execution can split skewed join keys.
        """
        matched_cells = self._near(requests).join(
            requests.select("row_key").distinct(), "row_key"
        )
        rows = get_current_rows(matched_cells, self.family).select(
            F.lit(True).alias("found"), "*"
        )
        results = requests.join(
            storage.materialize(rows, "cell-rows"), "row_key", "left"
        )
        columns = [*requests.columns, *rows.drop("row_key").columns]
        return results.fillna(False, "found").select(columns)

    def read(self) -> DataFrame:
        """Return the current value of every cell in the store's column family."""
        return get_current_cells(
            self._dealt(self.versions(), "row_key", "qualifier"), self.family
        )

    def set_aside(self) -> DataFrame:
        """Return the quarantined event count per corrupt row, to be applied after repair."""
        grouped = self._set_aside.read().groupBy("row_key")
        return grouped.agg(F.sum("event_count").alias("event_count"))

    def compact_into(self, target: str, cut: datetime | None = None) -> "CellStore":
        """Compact into a few large, key-sorted files at ``target`` and return the new store.

        If ``cut`` is given, drop the versions that were already superseded at that time.
        """

        def compact_cells(cells: DataFrame) -> DataFrame:
            versions = cells.drop("writer", "flush")
            if cut:
                versions = expire_versions(self._dealt(versions, *CELL_KEY), cut)
            return _repartition_by_key_range(versions)

        def write(output_dir: str) -> None:
            self._cells.compact_into(f"{output_dir}/cells", compact_cells)
            self._set_aside.compact_into(
                f"{output_dir}/set_aside", lambda df: df.hint("rebalance")
            )

        if not storage.write_once(self.spark, target, write):
            raise FileExistsError(f"{target} already exists")
        return CellStore(self.spark, target, self.family)


def _repartition_by_key_range(cells: DataFrame) -> DataFrame:
    return cells.repartitionByRange("row_key", "version_ts")
