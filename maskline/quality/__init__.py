"""Source data quality: API health, schema and format profiling, rejected records and duplicates."""
