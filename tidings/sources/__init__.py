"""Sources and sinks: Parquet tables, file streams and the message queue."""
