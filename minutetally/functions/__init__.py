"""Column expressions for times, keys, cell text and JSON, independent of the session time zone."""
