"""Structured Streaming jobs. Each consumes a message stream and maintains a durable table."""
