"""Read and write the persons table over JDBC or in a SQLite file accessible to all nodes."""

import logging
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskline.schemas import PERSON_COLUMNS
from maskline.session import is_local
from maskline.sources import sqlite_file
from maskline.sources.files import SharedPath
from maskline.sources.scratch import allocate_scratch_folder

logger = logging.getLogger(__name__)

_COLUMNS = ", ".join(f'"{name}"' for name in ("id", *PERSON_COLUMNS))
_SQLITE_URL_PREFIX = "sqlite:"


@dataclass(frozen=True)
class Database:
    """Connection settings. The database must support double-quoted column names and be reachable by executors.

    `url` is a JDBC URL, or `sqlite:` followed by a file path. `text_type` is the JDBC database's type for unbounded
    text, and `connections` is the maximum number of concurrent connections.
    """

    url: str = field(repr=False)
    table: str = "persons"
    text_type: str = "CLOB"
    batch_size: int = 1000
    connections: int = 8

    def __post_init__(self):
        if not re.fullmatch(r"\w+(\.\w+)?", self.table):
            raise ValueError(f"{self.table!r} is not a plain table name")


def create_embedded_database(spark: SparkSession) -> Database:
    """Configure a new database in the shared folder. Derby is single-process, so clusters use SQLite instead."""
    folder_uri = urlparse(
        SharedPath(spark, allocate_scratch_folder(spark, "database")).full_name()
    )
    if folder_uri.scheme != "file":
        raise RuntimeError(
            "An embedded database needs a mounted spark.checkpoint.dir; give a JDBC URL instead."
        )
    Path(folder_uri.path).parent.mkdir(parents=True, exist_ok=True)
    if not is_local(spark):
        return Database(f"{_SQLITE_URL_PREFIX}{folder_uri.path}.sqlite")
    # By default, Derby writes its error log to the working directory and syncs its transaction log every megabyte.
    derby_properties = {
        "derby.stream.error.file": f"{folder_uri.path}.log",
        "derby.storage.logBufferSize": str(2**20),
        "derby.storage.logSwitchInterval": str(2**26),
        "derby.storage.checkpointInterval": str(2**27),
    }
    for name, value in derby_properties.items():
        spark._jvm.java.lang.System.getProperties().putIfAbsent(name, value)
    return Database(f"jdbc:derby:{folder_uri.path};create=true", connections=2)


def replace_rows(persons: DataFrame, database: Database) -> int:
    """Overwrite the table with `persons`, creating it if needed, and return the number of rows written.

    Executors write batches to a staging table, and a single transaction then swaps the rows, so a failed refresh
    leaves the existing rows intact.
    """
    if database.url.startswith(_SQLITE_URL_PREFIX):
        row_count = sqlite_file.replace_rows(persons, _sqlite_table(database))
    else:
        row_count = _replace_over_jdbc(persons, database)
    logger.info("Stored %d rows in the database table %s", row_count, database.table)
    return row_count


def read_rows(spark: SparkSession, database: Database) -> DataFrame:
    """Read the table, partitioned by primary key range.

    Predicate pushdown is disabled because database collations can compare strings less strictly than Spark.
    """
    if database.url.startswith(_SQLITE_URL_PREFIX):
        return sqlite_file.read_rows(spark, _sqlite_table(database))
    with _transaction(spark, database) as execute:
        min_id, max_id = (
            execute(f'SELECT {agg_func}("id") FROM {database.table}')
            for agg_func in ("MIN", "MAX")
        )
    reader = spark.read.options(pushDownPredicate=False, fetchsize=database.batch_size)
    return reader.jdbc(
        database.url, database.table, "id", min_id, max_id, database.connections
    )


def _sqlite_table(database: Database) -> sqlite_file.SqliteTable:
    path = Path(database.url.removeprefix(_SQLITE_URL_PREFIX)).absolute()
    return sqlite_file.SqliteTable(
        str(path), database.table, database.batch_size, database.connections
    )


def _replace_over_jdbc(persons: DataFrame, database: Database) -> int:
    spark = persons.sparkSession
    staging_table = f"{database.table}_{uuid.uuid4().hex[:12]}"
    text_columns = ", ".join(
        f'"{name}" {database.text_type}' for name in PERSON_COLUMNS
    )
    table_missing = not _table_exists(spark, database)
    with _transaction(spark, database) as execute:
        if table_missing:
            execute(
                f'CREATE TABLE {database.table} ("id" BIGINT NOT NULL PRIMARY KEY, {text_columns})'
            )
        execute(
            f'CREATE TABLE {staging_table} ("id" BIGINT NOT NULL, {text_columns}, "sent_at" BIGINT NOT NULL)'
        )
    try:
        _write_staging(persons, database, staging_table)
        return _swap_rows(spark, database, staging_table, persons.count())
    finally:
        with _transaction(spark, database) as execute:
            execute(f"DROP TABLE {staging_table}")


def _write_staging(persons: DataFrame, database: Database, staging_table: str) -> None:
    """Append `persons` to the staging table. `sent_at` allows deduplication if a task is retried after committing."""
    sent_at = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
    writer = persons.select("id", *PERSON_COLUMNS, sent_at.alias("sent_at")).write
    writer.options(batchsize=database.batch_size, numPartitions=database.connections)
    writer.jdbc(database.url, staging_table, mode="append")


def _swap_rows(
    spark: SparkSession, database: Database, staging_table: str, expected_rows: int
) -> int:
    with _transaction(spark, database) as execute:
        source = staging_table
        if execute(f"SELECT COUNT(*) FROM {staging_table}") > expected_rows:
            latest_per_id_sql = f'SELECT "id" AS copy_id, MAX("sent_at") AS copy_at FROM {staging_table} GROUP BY "id"'
            source += f' JOIN ({latest_per_id_sql}) last_copies ON "id" = copy_id AND "sent_at" = copy_at'
        execute(f"DELETE FROM {database.table}")
        return execute(
            f"INSERT INTO {database.table} ({_COLUMNS}) SELECT {_COLUMNS} FROM {source}"
        )


def _table_exists(spark: SparkSession, database: Database) -> bool:
    try:
        with _transaction(spark, database) as execute:
            execute(f"SELECT COUNT(*) FROM {database.table} WHERE 1 = 0")
    except Py4JJavaError:
        return False
    return True


@contextmanager
def _transaction(
    spark: SparkSession, database: Database
) -> Iterator[Callable[[str], int]]:
    """Open a transaction and yield a function that runs SQL and returns its scalar result or affected row count."""
    connection = spark._jvm.java.sql.DriverManager.getConnection(database.url)
    connection.setAutoCommit(False)
    statement = connection.createStatement()

    def execute(sql: str) -> int:
        if not statement.execute(sql):
            return statement.getUpdateCount()
        result = statement.getResultSet()
        result.next()
        return result.getLong(1)

    try:
        yield execute
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.close()
