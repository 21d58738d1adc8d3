"""Read and write the persons table in a SQLite file that Spark tasks open directly.

Every node must mount the file's folder with working file locks. Reads run concurrently and writes are serialized.
"""

import math
import sqlite3
import sys
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, replace
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from maskline.schemas import PERSON_COLUMNS, PERSONS_SCHEMA

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COLUMNS = ["id", *PERSON_COLUMNS]
_LEAST_ID, _GREATEST_ID = -(2**63), 2**63 - 1

# SQLite does not queue lock waiters, so a task may have to wait until all other tasks finish.
_LOCK_WAIT_SECONDS = 3600


@dataclass(frozen=True)
class SqliteTable:
    """A table in the SQLite file at the absolute `path`. `connections` limits the number of concurrent connections."""

    path: str
    name: str
    batch_size: int
    connections: int


def replace_rows(persons: DataFrame, table: SqliteTable) -> int:
    """Overwrite `table` by loading a staging table and renaming it into place. Return the number of rows written."""
    staging_table = replace(table, name=f"{table.name}_{uuid.uuid4().hex[:12]}")
    column_defs = ", ".join(
        ["id BIGINT NOT NULL PRIMARY KEY", *(f"{name} TEXT" for name in PERSON_COLUMNS)]
    )
    with _write_transaction(table, create=True) as connection:
        for name in (table.name, staging_table.name):
            connection.execute(
                f'CREATE TABLE IF NOT EXISTS "{name}" ({column_defs}) WITHOUT ROWID'
            )
        existing_columns = connection.execute(
            "SELECT LOWER(name) FROM pragma_table_info(?) ORDER BY cid", [table.name]
        )
        if [name for (name,) in existing_columns] != _COLUMNS:
            raise ValueError(
                f"The database table {table.name} has other columns than a persons table."
            )
    try:
        row_count = _write_staging(persons, staging_table)
        _swap_tables(table, staging_table, row_count)
    finally:
        with _write_transaction(table) as connection:
            connection.execute(f'DROP TABLE IF EXISTS "{staging_table.name}"')
    return row_count


def read_rows(spark: SparkSession, table: SqliteTable) -> DataFrame:
    """Read the table in parallel, with one task per primary key range."""
    select_sql = f'SELECT {", ".join(_COLUMNS)} FROM "{table.name}" WHERE id BETWEEN :low AND :high'
    row_type = pa.struct(
        [("id", pa.int64()), *((name, pa.string()) for name in PERSON_COLUMNS)]
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(_open_connection(table)) as connection:
            for id_range in (row for batch in batches for row in batch.to_pylist()):
                cursor = connection.execute(select_sql, id_range)
                while rows := cursor.fetchmany(table.batch_size):
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    # Spark assumes an RDD is large. With a local list it would estimate only a few rows and might broadcast the table.
    ranges = _id_ranges(table)
    ranges_df = spark.createDataFrame(
        spark.sparkContext.parallelize(ranges, len(ranges)), "low long, high long"
    )
    return ranges_df.mapInArrow(read_partition, PERSONS_SCHEMA)


def _write_staging(persons: DataFrame, staging_table: SqliteTable) -> int:
    """Load the staging table and return the input row count. Retried tasks are idempotent and counted once."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(_open_connection(staging_table)) as connection:
            connection.execute("PRAGMA temp_store = MEMORY")
            connection.execute(f"CREATE TEMP TABLE pending ({', '.join(_COLUMNS)})")
            row_count = sum(
                _insert_rows(connection, batch, staging_table) for batch in batches
            )
        yield pa.record_batch({"sent": [row_count]})

    # Sorting by primary key lets each task traverse the table's pages once instead of once per transaction.
    # Range partitioning would require a shuffle, which writes another full copy of the data to disk.
    sorted_df = (
        persons.select(_COLUMNS)
        .coalesce(staging_table.connections)
        .sortWithinPartitions("id")
    )
    return sum(
        result.sent
        for result in sorted_df.mapInArrow(write_partition, "sent long").collect()
    )


def _insert_rows(
    connection: sqlite3.Connection, rows: pa.RecordBatch, staging_table: SqliteTable
) -> int:
    """Upsert `rows` via the connection's temp table `pending`, so the file is locked only while SQLite copies them."""
    buffer_sql = f"INSERT INTO temp.pending VALUES ({', '.join('?' * len(_COLUMNS))})"
    upsert_sql = f'INSERT OR REPLACE INTO "{staging_table.name}" SELECT * FROM temp.pending WHERE rowid BETWEEN ? AND ?'
    text_columns = (
        rows[name].to_numpy(zero_copy_only=False) for name in PERSON_COLUMNS
    )
    with connection:
        connection.execute("BEGIN")
        connection.execute("DELETE FROM temp.pending")
        connection.executemany(buffer_sql, zip(rows["id"].to_pylist(), *text_columns))
    with connection:
        connection.execute("BEGIN IMMEDIATE")
        for offset in range(0, len(rows), staging_table.batch_size):
            connection.execute(
                upsert_sql, [offset + 1, offset + staging_table.batch_size]
            )
    return len(rows)


def _swap_tables(
    table: SqliteTable, staging_table: SqliteTable, expected_rows: int
) -> None:
    """Atomically replace `table` with the staging table, preserving its indexes, triggers and views."""
    with _write_transaction(table) as connection:
        if (actual_rows := _row_count(connection, staging_table)) != expected_rows:
            raise ValueError(
                f"Ids must be unique, but {expected_rows} rows have only {actual_rows} different ones."
            )
        dependent_ddl = connection.execute(
            "SELECT sql FROM sqlite_master WHERE tbl_name = ? COLLATE NOCASE AND type <> 'table' AND sql IS NOT NULL",
            [table.name],
        ).fetchall()
        # Without this, the rename fails on views that reference the dropped table.
        connection.execute("PRAGMA legacy_alter_table = ON")
        connection.execute(f'DROP TABLE "{table.name}"')
        connection.execute(
            f'ALTER TABLE "{staging_table.name}" RENAME TO "{table.name}"'
        )
        for (statement,) in dependent_ddl:
            connection.execute(statement)


def _id_ranges(table: SqliteTable) -> list[tuple[int, int]]:
    """Split the full id space into inclusive ranges with balanced row counts, regardless of gaps between ids."""
    next_bound_sql = (
        f'SELECT id FROM "{table.name}" WHERE id >= ? ORDER BY id LIMIT 1 OFFSET ?'
    )
    lower_bounds = [_LEAST_ID]
    with closing(_open_connection(table)) as connection:
        rows_per_range = max(
            1, math.ceil(_row_count(connection, table) / table.connections)
        )
        while boundary_row := connection.execute(
            next_bound_sql, [lower_bounds[-1], rows_per_range]
        ).fetchone():
            lower_bounds.append(boundary_row[0])
    return list(
        zip(lower_bounds, [*(bound - 1 for bound in lower_bounds[1:]), _GREATEST_ID])
    )


def _row_count(connection: sqlite3.Connection, table: SqliteTable) -> int:
    return connection.execute(f'SELECT COUNT(*) FROM "{table.name}"').fetchone()[0]


def _open_connection(table: SqliteTable, create: bool = False) -> sqlite3.Connection:
    """Open the database. Unless `create` is set, a node that cannot see the file fails instead of creating its own."""
    db_uri = f"{Path(table.path).as_uri()}?mode={'rwc' if create else 'rw'}"
    return sqlite3.connect(
        db_uri, timeout=_LOCK_WAIT_SECONDS, isolation_level=None, uri=True
    )


@contextmanager
def _write_transaction(
    table: SqliteTable, create: bool = False
) -> Iterator[sqlite3.Connection]:
    """Yield a connection that holds the database write lock. Commit on success and roll back on error."""
    with closing(_open_connection(table, create)) as connection, connection:
        # Some SQLite builds would otherwise journal and overwrite every page of a dropped table.
        connection.execute("PRAGMA secure_delete = FAST")
        connection.execute("BEGIN IMMEDIATE")
        yield connection
