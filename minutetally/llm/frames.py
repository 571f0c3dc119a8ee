"""DataFrame utilities shared by the operators: document keys, scratch tables and sizing."""

import math
import string
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutetally.session import configured
from minutetally.storage import temporary_folder, write_table

# Key columns that identify a document's text, as a list of names and as a DDL fragment.
DOC_KEY = ["doc_id", "version"]
DOC_KEY_SCHEMA = "doc_id BIGINT, version BIGINT"

_BROADCAST_THRESHOLD_BYTES = 16 << 20
_TASK_BYTES = 32 << 20
# Shuffle files are never read again once a pass has been materialized as a table.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Limit each task to a few megabytes of text in memory at a time.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    # The default of 4,096 rows can take hundreds of megabytes when long texts are clustered.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Project documents to the ``DOC_KEY`` columns and ``text``."""
    text = F.col("text").cast("string")
    return docs.select(
        F.col("doc_id").cast("long"), F.xxhash64(text).alias("version"), text
    )


def doc_join_condition(docs: DataFrame, results: DataFrame) -> Column:
    """Build the condition for joining documents to a table keyed by ``DOC_KEY``."""
    same_text = F.xxhash64(docs["text"]) == results["version"]
    return docs["doc_id"].eqNullSafe(results["doc_id"]) & same_text


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join documents against the materialized table ``rejected`` on ``DOC_KEY``."""
    keys = broadcast_if_small(rejected.select(*DOC_KEY))
    return docs.join(keys, doc_join_condition(docs, keys), "left_anti")


def broadcast_if_small(df: DataFrame, row_bytes: Column | int = 64) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small enough; otherwise joins shuffle."""
    total_bytes = df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(df) if total_bytes <= _BROADCAST_THRESHOLD_BYTES else df


def ascii_lower(text: Column | str) -> Column:
    """Lower-case A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), body)[0]


def partition_count(total: float, max_per_partition: float) -> int:
    """Return the number of partitions needed to hold ``total``, with a minimum of one."""
    return max(1, math.ceil(total / max_per_partition))


@dataclass(frozen=True)
class ScratchStore:
    """Materializes an operator's intermediate tables in a single scratch folder."""

    folder: str
    tasks: int

    def __call__(self, rows: DataFrame, heavy: bool = False) -> DataFrame:
        """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

        The output is coalesced to ``tasks`` partitions so that task and file counts scale with the
        operator's input size. Set ``heavy`` to skip coalescing when the final stage is expensive.
        """
        rows = rows if heavy else rows.coalesce(self.tasks)
        return write_table(rows, f"{self.folder}/{uuid.uuid4().hex}")


class RollingCheckpoint(ExitStack):
    """Retains only the latest checkpoint of a table that is rewritten on every iteration."""

    def __call__(self, rows: DataFrame) -> DataFrame:
        """Write a new checkpoint and read it back, invalidating the previous one."""
        with self.pop_all():
            folder = self.enter_context(temporary_folder(rows.sparkSession, "latest"))
            return write_table(rows, f"{folder}/table")


@contextmanager
def workspace(source: DataFrame, name: str) -> Iterator[ScratchStore]:
    """Yield a ``ScratchStore`` in the shared folder, sized for ``source`` and removed on exit."""
    spark = source.sparkSession
    size_bytes = int(source._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    # A source of unknown size reports a huge estimate, which makes coalescing a no-op.
    num_tasks = min(
        max(size_bytes // _TASK_BYTES, spark.sparkContext.defaultParallelism), 2**31 - 1
    )
    with temporary_folder(spark, name) as folder, configured(
        spark, SMALL_BATCH_CONF | _SHUFFLE_CLEANUP_CONF
    ):
        yield ScratchStore(folder, num_tasks)
