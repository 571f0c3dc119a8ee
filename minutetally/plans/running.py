"""Running sums, minima and maxima that avoid shuffling all of a key's rows to one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutetally.storage import materialize

# An aggregate function that can merge its own partial results (sum, min or max), and its input.
RunningAggregate = tuple[Callable[[str], Column], Column]

# A range block has at most 2**16 rows.
_LOG_ROWS_PER_BLOCK = 16


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column | None = None,
    before: Mapping[str, RunningAggregate] | None = None,
    after: Mapping[str, RunningAggregate] | None = None,
) -> DataFrame:
    """Add aggregates over the rows of the same key strictly ``before`` or ``after`` each row.

    Equivalent to a window partitioned by ``keys`` and sorted by ``order``, but evaluated per key
    and block. The other blocks contribute through a single summary row, computed from map-side
    partial aggregates.

    By default the blocks come from ``with_range_blocks``. To skip its extra pass, provide a
    ``block`` expression that is non-decreasing in ``order`` and yields small blocks, such as the
    timestamp truncated to the second when each key's timestamps are distinct.
    """
    if block is None:
        range_blocks_df = with_range_blocks(df, [*keys, *order])
        return with_running_aggregates(
            range_blocks_df, keys, order, F.col("block"), before, after
        ).drop("block")
    before, after = before or {}, after or {}
    aggregates = {**before, **after}

    def build_running_cols(
        partition_cols: list[str], sort_prefix: list[Column], sort_cols: Sequence[str]
    ) -> dict[str, Column]:
        def build_window(direction: Callable[[str], Column]):
            window = Window.partitionBy(*partition_cols).orderBy(
                *sort_prefix, *map(direction, sort_cols)
            )
            return window.rowsBetween(Window.unboundedPreceding, -1)

        return {
            name: agg_fn(name).over(build_window(F.asc if name in before else F.desc))
            for name, (agg_fn, _) in aggregates.items()
        }

    input_cols = {name: value for name, (_, value) in aggregates.items()}
    blocks_df = df.withColumns(
        {"_block": block, "_summary": F.lit(False), **input_cols}
    )
    summaries_df = (
        blocks_df.groupBy(*keys, "_block")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()))
        .withColumns(
            {**build_running_cols([*keys], [], ["_block"]), "_summary": F.lit(True)}
        )
        .dropna(how="all", subset=list(aggregates))
    )
    return (
        blocks_df.unionByName(summaries_df, allowMissingColumns=True)
        .withColumns(build_running_cols([*keys, "_block"], [F.desc("_summary")], order))
        .filter(~F.col("_summary"))
        .drop("_block", "_summary")
    )


def with_range_blocks(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort by ``order`` and add a ``block`` id that splits the rows into ranges of bounded size.

    Range boundaries are sampled, so the result is materialized to keep blocks stable across reads.
    """
    block = F.shiftright(F.monotonically_increasing_id(), _LOG_ROWS_PER_BLOCK)
    return materialize(df.orderBy(*order).withColumn("block", block), "range-blocks")
