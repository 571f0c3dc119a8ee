"""Export a counts table in row-key order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutetally.storage import write_table


def export_in_key_order(
    df: DataFrame, path: str, key_columns: Sequence[str] = ("row_key",)
) -> DataFrame:
    """Write rows globally sorted by key in file-name order and return them with ``position``.

    A row's position is its index within its file plus the row count of all preceding files. This
    needs only one count per file and avoids shuffling every row into a single partition.
    """
    exported = write_table(df.orderBy(*key_columns), path).select(
        "*", "_metadata.file_name", "_metadata.row_index"
    )
    file_row_counts = exported.groupBy("file_name").count()
    partition_id = F.regexp_extract("file_name", r"^part-(\d+)", 1).cast("bigint")
    rows_before = F.sum("count").over(
        Window.orderBy(partition_id, "file_name")
    ) - F.col("count")
    offsets = file_row_counts.select("file_name", rows_before.alias("rows_before"))
    position = F.col("rows_before") + F.col("row_index") + 1
    return exported.join(offsets, "file_name", "left").select(
        position.alias("position"), *df.columns
    )
