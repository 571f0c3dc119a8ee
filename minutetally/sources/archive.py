"""Message archives in JSON Lines format: one envelope per line, with the payload as a string."""

from pyspark.sql import DataFrame, SparkSession

from minutetally import schemas

# Spark's default format would truncate arrival timestamps to milliseconds.
_ARRIVAL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_json_archive(messages: DataFrame, path: str) -> None:
    """Write messages to a new directory of JSON Lines files."""
    messages.write.option("timeZone", "UTC").json(path, timestampFormat=_ARRIVAL_FORMAT)


def read_archive(
    spark: SparkSession, path: str, archive_format: str = "json"
) -> DataFrame:
    """Read a JSON Lines or Parquet archive. Malformed lines become messages with a null payload."""
    return spark.read.load(
        path, archive_format, schemas.MESSAGES, recursiveFileLookup=True
    )
