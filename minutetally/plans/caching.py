"""Context-managed DataFrame caching."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from minutetally.session import configured

_COALESCE_CACHED_PARTITIONS_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions, and unpersist on exit.

    Lineage is preserved, so lost blocks are recomputed.
    """
    with configured(rows.sparkSession, _COALESCE_CACHED_PARTITIONS_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
