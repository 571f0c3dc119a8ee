"""Small-file compaction for any job's output."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from minutetally import storage
from minutetally.sources.dated_log import DATE_COLUMNS, DatePartitionedLog
from minutetally.sources.flush_log import FlushLog, list_partition_values


def compact_files(spark: SparkSession, path: str, target: str) -> None:
    """Compact the logs under ``path`` into ``target``, keeping all rows and date partitioning."""
    if not list_partition_values(spark, path, "writer"):
        subfolders = storage.list_subfolders(spark, path)
        if not subfolders:
            raise ValueError(f"{path} holds no flushes")
        for name in subfolders:
            compact_files(spark, f"{path}/{name}", f"{target}/{name}")
        return
    # A date-partitioned log with only empty flushes has no files to infer the schema from.
    has_data_files = storage.glob_exists(
        spark, f"{storage.escape_glob(path)}/writer=*/flush=*/[^_.]*"
    )
    reader = spark.read if has_data_files else spark.read.schema("slot BIGINT")
    source_df = reader.parquet(path).drop("writer", "flush", "day")
    if "slot" not in source_df.columns:
        log = FlushLog(spark, path, source_df.schema.toDDL())
        log.compact_into(target, lambda df: df.hint("rebalance"))
        return
    sort_columns = [name for name in source_df.columns if name not in DATE_COLUMNS]
    log = DatePartitionedLog(
        spark,
        path,
        source_df.schema.toDDL(),
        F.timestamp_micros("slot"),
        sort_columns,
        slot=1,
    )
    log.compact_into(target, lambda df: df.repartitionByRange("slot", *sort_columns))
