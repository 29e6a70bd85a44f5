"""Sources and sinks: declared schemas, log readers, templated SQL, table writers, ingestion."""
