"""Sources and sinks: topics, archives, input tables and the durable output tables."""
