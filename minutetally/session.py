"""SparkSession creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark's default, INT96, has no column statistics, which prevents data skipping on time filters.
PARQUET_DEFAULTS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

_SESSION_DEFAULTS = {
    **PARQUET_DEFAULTS,
    # The library works in any time zone; UTC only makes displayed timestamps match the buckets.
    "spark.sql.session.timeZone": "UTC",
    # Parsing costs far more than opening a file, so split small inputs into more partitions.
    "spark.sql.files.openCostInBytes": "1m",
}


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the ``defaults`` whose keys are not explicitly set in the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def build_session(master: str | None = None, **settings: str) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("minutetally")
    builder = builder.config(map={"spark.ui.enabled": "false", **settings})
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in get_unset_defaults(spark, _SESSION_DEFAULTS).items():
        spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
