"""Optimization barriers that prevent repeated evaluation of expensive expressions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prevent_filter_pushdown(df: DataFrame, *cols: str) -> DataFrame:
    """Prevent downstream filters on ``cols`` from being pushed below their projection.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which repeats
    any parsing for every reference. It does not push a filter through a generator that produces the
    filtered column, so this adds one that yields exactly one row per input row. ``cols`` move to
    the end of the schema.
    """
    other_cols = [name for name in df.columns if name not in cols]
    return df.select(*other_cols, F.inline(F.array(F.struct(*cols))))
