"""Sources and sinks: event feeds, file systems, Kafka topics and tables."""
