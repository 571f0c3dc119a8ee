"""Count JSON events by type and minute with PySpark, as a stream or in batch."""

__version__ = "0.1.0"
