"""Sources and sinks: input tables, file-backed and Kafka topics, and report tables."""
