"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

They run the library's jobs with the settings in `defaults`, writing to new folders under `spark.checkpoint.dir`.
Each module has a matching `*_sql` module with DuckDB reference queries, which the tests use to verify the results.
"""

MODULES = (
    "loads",
    "records",
    "steps",
    "reports",
    "measures",
    "quality",
    "linkage",
    "privacy",
    "streams",
    "estimates",
    "models",
)
