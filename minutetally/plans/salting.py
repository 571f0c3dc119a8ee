"""Add group-level aggregates to each row, using a salted join to handle skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutetally.session import get_shuffle_partitions

_MAX_SALT_BUCKETS = 1024


def salt(df: DataFrame, spread_by: str) -> Column:
    """Hash ``spread_by`` into salt buckets, capped at the number of shuffle partitions."""
    num_buckets = min(get_shuffle_partitions(df.sparkSession), _MAX_SALT_BUCKETS)
    # With a nullable salt, a join would add a null filter to one side and compute its input twice.
    return F.zeroifnull(F.pmod(F.xxhash64(spread_by), F.lit(num_buckets)))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], spread_by: str, **aggregates: Column
) -> DataFrame:
    """Compute ``aggregate.over(Window.partitionBy(keys))`` without sending a group to one task.

    The aggregates are combined map-side and joined back on the keys plus a salt derived from
    ``spread_by``. A group's result is replicated only for the salts that its rows use, so small
    groups add no overhead. The keys must not be null.
    """
    salted_df = df.withColumn("_salt", salt(df, spread_by))
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    aggregated_df = salted_df.groupBy(*keys).agg(
        *agg_exprs, F.collect_set("_salt").alias("_salt")
    )
    replicated_df = aggregated_df.withColumn("_salt", F.explode("_salt"))
    return salted_df.join(replicated_df, [*keys, "_salt"]).drop("_salt")
