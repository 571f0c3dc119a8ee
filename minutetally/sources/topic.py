"""Topic I/O: a directory of text files with one message per line, or a Kafka topic."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutetally import schemas, storage

SOURCE_FORMATS = ("text", "parquet", "json", "kafka")

# By default, Spark skips files over a week older than the newest, e.g. from a restored archive.
ANY_FILE_AGE = {"maxFileAge": "3650000d"}

# Cap the micro-batch size to limit the work lost to a crash while processing a backlog.
BATCH_BYTES = 256 << 30
_BATCH_RECORDS = 1_000_000_000


def create_topic(spark: SparkSession, topic: str) -> None:
    """Create an empty topic directory, raising an error if it already exists."""
    if storage.exists(spark, topic):
        raise FileExistsError(f"topic {topic} already exists")
    storage.make_folder(spark, topic)


def require_topic(spark: SparkSession, topic: str) -> None:
    """Raise if the topic directory is missing, so that a typo cannot silently lose messages."""
    if not storage.exists(spark, topic):
        raise FileNotFoundError(f"topic {topic} does not exist")


def publish_messages(messages: DataFrame, topic: str, name: str | None = None) -> None:
    """Append single-line payloads to a topic directory as UTF-8 text.

    The write is atomic and safe for concurrent publishers. Publishing again with the same
    ``name`` is a no-op, which makes retries idempotent.
    """
    spark = messages.sparkSession
    require_topic(spark, topic)
    batch_path = f"{topic}/{name or uuid.uuid4().hex}"
    storage.write_once(spark, batch_path, messages.select("payload").write.text)


def _lines_to_messages(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.col("value").alias("payload"),
        F.col("_metadata.file_modification_time").alias("arrival_ts"),
    )


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, replacing invalid UTF-8 bytes instead of failing."""
    return records.select(
        F.make_valid_utf8(F.col("value").cast("string")).alias("payload"),
        F.col("timestamp").alias("arrival_ts"),
    )


def read_topic_snapshot(spark: SparkSession, topic: str) -> DataFrame:
    """Batch-read all messages published to a topic directory so far."""
    return _lines_to_messages(spark.read.text(topic, recursiveFileLookup=True))


def read_messages(
    spark: SparkSession, source: str, source_format: str = "text", **options: str
) -> DataFrame:
    """Read a source as a streaming DataFrame of messages, passing ``options`` to Spark's reader.

    ``text`` reads a topic directory, using file modification time as the arrival time. ``parquet``
    and ``json`` read directories of messages with envelope columns. ``kafka`` subscribes to a topic
    and requires Spark's Kafka connector. Without an envelope, message and publisher IDs are null.

    Files of any age are read. A default batch size limit applies unless ``options`` sets another.
    """
    if source_format == "kafka":
        defaults = {"maxOffsetsPerTrigger": _BATCH_RECORDS}
    elif "maxfilespertrigger" in map(str.lower, options):
        defaults = ANY_FILE_AGE
    else:
        defaults = {**ANY_FILE_AGE, "maxBytesPerTrigger": BATCH_BYTES}
    reader = (
        spark.readStream.format(source_format).options(**defaults).options(**options)
    )
    if source_format in ("parquet", "json"):
        return reader.load(source, schema=schemas.MESSAGES, recursiveFileLookup=True)
    if source_format == "text":
        require_topic(spark, source)
        messages = _lines_to_messages(reader.load(source, recursiveFileLookup=True))
    elif source_format == "kafka":
        messages = kafka_records_to_messages(reader.load(subscribe=source))
    else:
        raise ValueError(f"source_format must be one of {', '.join(SOURCE_FORMATS)}")
    null_id = F.lit(None).cast("bigint")
    return messages.select(
        null_id.alias("message_id"), null_id.alias("publisher_id"), "*"
    )
