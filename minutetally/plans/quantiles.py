"""Exact quantiles per group, without holding or sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutetally.plans.running import with_running_aggregates


def with_cumulative_weights(
    frequencies_df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: Column,
    block: Column | None = None,
) -> DataFrame:
    """Prepare a table of distinct values and their weights for ``exact_quantile``.

    Adds ``last_place``, the cumulative weight within the group in ascending value order, and
    ``group_size``, the group's total weight. See ``with_running_aggregates`` for ``block``.
    """
    cumulative_df = with_running_aggregates(
        frequencies_df,
        keys,
        [value],
        block,
        before={"_below": (F.sum, weight)},
        after={"_above": (F.sum, weight)},
    )
    cumulative_weight = F.zeroifnull("_below") + weight
    return cumulative_df.withColumns(
        {
            "last_place": cumulative_weight,
            "group_size": cumulative_weight + F.zeroifnull("_above"),
        }
    ).drop("_below", "_above")


def exact_quantile(value: str, percent: int) -> Column:
    """Return an aggregate for the value at rank ``ceil(percent * n / 100)`` (nearest-rank method).

    Apply it to the output of ``with_cumulative_weights``.
    """
    reaches_rank = F.col("last_place") * 100 >= F.col("group_size") * percent
    return F.min(F.when(reaches_rank, F.col(value)))
