"""Replay stored tables through streaming jobs to simulate live input."""

import math
from collections.abc import Callable, Iterator
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from minutetally import schemas, storage
from minutetally.session import get_shuffle_partitions
from minutetally.sources.topic import ANY_FILE_AGE, read_messages
from minutetally.streaming.runs import RunConfig

# Replay a table in a few batches, adding more as needed to limit each to a few hundred gigabytes.
_MIN_BATCHES, _MAX_BATCHES = 3, 300
_BATCH_ROWS = 4_000_000_000
_BATCH_FILES = 4_000

_MIN_FILE_ROWS = 10_000
_MIN_PARTITION_ROWS = 100_000

Job = Callable[[DataFrame, RunConfig], StreamingQuery]


def _get_count_and_split_points(
    rows: DataFrame, time_column: str
) -> tuple[int, list[int]]:
    """Return the row count and the timestamps (microseconds) that split the rows about evenly."""
    # Building the array in SQL takes one JVM call instead of several per element.
    percentages = F.expr(f"array{tuple(n / _MAX_BATCHES for n in range(_MAX_BATCHES))}")
    quantiles = F.percentile_approx(
        F.unix_micros(time_column), percentages, _MAX_BATCHES
    )
    row_count, bounds = rows.agg(F.count("*"), quantiles).first()
    num_batches = min(max(row_count // _BATCH_ROWS, _MIN_BATCHES), _MAX_BATCHES)
    return row_count, [
        bounds[n * _MAX_BATCHES // num_batches] if bounds else 0
        for n in range(1, num_batches)
    ]


class Replay:
    """Streams a table's rows, unchanged, in time-ordered batches.

    The rows are copied once, without a shuffle. Rows with a null timestamp go in the last batch.
    """

    def __init__(self, rows: DataFrame, time_column: str, staging_dir: str):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._waiting = f"{staging_dir}/waiting"
        self.inbox = f"{staging_dir}/inbox"
        row_count, split_points = _get_count_and_split_points(rows, time_column)
        self._parts = len(split_points) + 1
        self._part_rows = row_count // self._parts
        self._cores = self._spark.sparkContext.defaultParallelism

        micros = F.unix_micros(time_column)
        batch_cases = (
            F.when(micros <= bound, index) for index, bound in enumerate(split_points)
        )
        batched_df = rows.withColumn(
            "part", F.coalesce(*batch_cases, F.lit(len(split_points)))
        )
        # Write enough files per batch for all cores to read it in parallel.
        rows_per_file = max(self._part_rows // self._cores, _MIN_FILE_ROWS)
        storage.write_parquet(
            batched_df,
            self._waiting,
            partitionBy="part",
            maxRecordsPerFile=rows_per_file,
        )
        storage.make_folder(self._spark, self.inbox)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of the delivered rows."""
        reader = self._spark.readStream.schema(self._schema).options(**ANY_FILE_AGE)
        return reader.parquet(self.inbox, recursiveFileLookup=True)

    def following(self, checkpoint: str) -> RunConfig:
        """Return a run config that processes each batch as soon as it is delivered.

        Stateful shuffles are not coalesced at runtime, so their partition count is capped by batch
        size. Closed windows are emitted with the next batch, which avoids a no-data micro-batch.
        """
        max_partitions = max(self._cores, self._part_rows // _MIN_PARTITION_ROWS)
        settings = {
            "spark.sql.shuffle.partitions": str(
                min(max_partitions, get_shuffle_partitions(self._spark))
            ),
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        }
        return RunConfig(
            checkpoint, flush_interval="0 seconds", spark_settings=settings
        )

    def deliveries(self) -> Iterator[int]:
        """Move one batch into the source directory per iteration and yield its index."""
        for batch_index in range(self._parts):
            batch_dir = f"{self._waiting}/part={batch_index}"
            if storage.exists(self._spark, batch_dir):
                storage.move(self._spark, batch_dir, f"{self.inbox}/{batch_index}")
            yield batch_index


def replay_in_order(
    messages: DataFrame, job: Job, checkpoint: str, restart: bool = False
) -> None:
    """Stream messages through a job in arrival order, one time range per micro-batch.

    With ``restart``, the job is stopped after the first batch and resumed from its checkpoint.
    """
    with storage.temporary_folder(messages.sparkSession, "replay") as staging_dir:
        replay = Replay(messages, "arrival_ts", staging_dir)
        stream = replay.stream()
        config = replay.following(checkpoint)
        batches = replay.deliveries()
        if restart:
            _process_deliveries(job(stream, config), islice(batches, 1))
        _process_deliveries(job(stream, config), batches)


def _process_deliveries(query: StreamingQuery, deliveries: Iterator[int]) -> None:
    """Wait for the query to process each batch before delivering the next, then stop it."""
    try:
        for _ in deliveries:
            # The first call can return early on a file listing taken before the delivery.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()


def as_glob(spark: SparkSession, path: str) -> str:
    """Return a glob matching only ``path``. File streams accept a single file only as a glob.

    The path must exist, because a glob with no matches would look like an empty stream.
    """
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")
    parent, separator, name = storage.escape_glob(path).rpartition("/")
    return f"{parent}{separator}{{{name}}}"


def stream_in_place(
    spark: SparkSession, path: str, batch_files: int = _BATCH_FILES
) -> DataFrame:
    """Stream messages from a Parquet file or directory without copying them."""
    pattern = as_glob(spark, path)
    return read_messages(spark, pattern, "parquet", maxFilesPerTrigger=str(batch_files))


def replay_in_batches(
    spark: SparkSession, path: str, job: Job, checkpoint: str, in_place: bool
) -> None:
    """Stream a Parquet table of messages through a job in several batches.

    With ``in_place``, the files are read directly, in any order. This avoids a copy, but a
    single-file table becomes a single batch. Otherwise, the table is replayed in arrival order.
    """
    messages = spark.read.schema(schemas.MESSAGES).parquet(path)
    if in_place:
        batch_files = min(
            math.ceil(len(messages.inputFiles()) / _MIN_BATCHES), _BATCH_FILES
        )
        stream = stream_in_place(spark, path, max(batch_files, 1))
        job(stream, RunConfig(checkpoint, drain=True)).awaitTermination()
    else:
        replay_in_order(messages, job, checkpoint)
