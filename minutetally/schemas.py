"""Schemas of the data that the jobs read and write."""

# The key columns that uniquely identify a count.
KEY_COLUMNS = ["bucket", "event_type"]

# The event types that producers are documented to send. Undocumented types are also counted.
DOCUMENTED_TYPES = ("Red", "Orange", "Yellow", "Green", "Blue")

# The default column family for counts in a wide-column store.
DEFAULT_FAMILY = "cf1"

MESSAGES = (
    "message_id BIGINT, publisher_id BIGINT, payload STRING, arrival_ts TIMESTAMP"
)
EVENTS = "event_id STRING, event_ts TIMESTAMP, event_type STRING"
COUNTS = (
    "row_key STRING, bucket STRING, event_type STRING, event_count BIGINT, "
    "created_at TIMESTAMP, updated_at TIMESTAMP"
)
DELTAS = "batch_id BIGINT, bucket STRING, event_type STRING, event_count BIGINT, written_at TIMESTAMP"
CELLS = (
    "row_key STRING, column_family STRING, qualifier STRING, cell_value STRING, "
    "version_ts TIMESTAMP"
)
