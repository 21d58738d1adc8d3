"""Sources and sinks: the REST endpoint, Parquet and JSON-lines folders, versioned tables and databases."""
