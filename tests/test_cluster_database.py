"""Tests for the embedded database on a cluster. Python workers are separate processes, so they share it as executors do."""

import sqlite3
from contextlib import closing
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from maskline.plans import reporting
from maskline.queries import loads, loads_sql, reports_sql
from maskline.queries.defaults import REPORT_CONFIG
from maskline.session import session_settings
from maskline.sources import database, scratch, sqlite_file
from maskline.sources.tables import read_table
from tests.builders import make_masked_row, make_persons_df, write_tables
from tests.comparison import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def cluster(spark, monkeypatch):
    """Return the session with a shared scratch directory and its master patched to simulate a cluster."""
    scratch.get_scratch_root(spark)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    return spark


@pytest.fixture
def target(cluster) -> database.Database:
    return replace(
        database.create_embedded_database(cluster), batch_size=2, connections=3
    )


def get_database_path(db_config: database.Database) -> Path:
    return Path(db_config.url.removeprefix("sqlite:"))


def run_sql(db_config: database.Database, statement: str) -> list[tuple]:
    with closing(
        sqlite3.connect(get_database_path(db_config), isolation_level=None)
    ) as connection:
        return connection.execute(statement).fetchall()


def test_cluster_reports_from_embedded_database(cluster, any_data_dir):
    assert_matches_sql(
        loads.report_from_database(cluster, any_data_dir),
        reports_sql.USAGE_REPORT,
        any_data_dir,
    )


def test_report_compares_strings_exactly_and_does_not_modify_database(
    spark, target, tmp_path
):
    countries = ("Germany", "Germany ", "germany", "")
    persons_df = make_persons_df(
        spark,
        [
            {"country": name, "email_provider": REPORT_CONFIG.provider}
            for name in countries
        ],
    )
    database.replace_rows(persons_df, target)
    bytes_before = get_database_path(target).read_bytes()
    summary_df = reporting.save_report(
        database.read_rows(spark, target), str(tmp_path), REPORT_CONFIG
    ).read("summary")
    assert collect_sorted_rows(
        summary_df, "total_users", "germany_gmail_percentage"
    ) == [(4, 25.0)]
    assert get_database_path(target).read_bytes() == bytes_before


def test_read_partitions_are_balanced_despite_id_gaps(spark, target):
    ids = [-(2**63), -1, 0, 1, 2, 3, 4, 5, 2**63 - 1]
    persons_df = make_persons_df(spark, [{}] * len(ids)).withColumn(
        "id", F.lit(ids)[F.col("id") - 1]
    )
    database.replace_rows(persons_df, target)
    stored_df = database.read_rows(spark, target).withColumn(
        "task", F.spark_partition_id()
    )
    assert collect_sorted_rows(stored_df, "id", "task") == [
        (row_id, position // 3) for position, row_id in enumerate(ids)
    ]


def test_rejects_unmounted_shared_directory(cluster, monkeypatch):
    monkeypatch.setattr(
        scratch.SharedPath, "full_name", lambda path: "hdfs://storage/scratch/database"
    )
    with pytest.raises(RuntimeError, match="mounted"):
        database.create_embedded_database(cluster)


def test_cluster_stores_all_rows_in_embedded_database(cluster, any_data_dir):
    assert_matches_sql(
        loads.store_in_database(cluster, any_data_dir),
        loads_sql.ALL_PERSONS,
        any_data_dir,
    )


def test_writes_only_to_configured_database_and_table(cluster, tmp_path):
    db_config = database.Database(f"sqlite:{tmp_path}/our people?.db", "members")
    settings = {
        "spark.maskline.database.url": db_config.url,
        "spark.maskline.database.table": db_config.table,
    }
    with session_settings(cluster, settings):
        loads.store_in_database(
            cluster,
            write_tables(
                tmp_path, {"persons": [make_masked_row(4), make_masked_row(9)]}
            ),
        )
    assert run_sql(db_config, "SELECT name FROM sqlite_master") == [("members",)]
    assert run_sql(
        db_config, "SELECT name FROM pragma_table_info('members') WHERE pk"
    ) == [("id",)]
    assert run_sql(db_config, "SELECT id FROM members ORDER BY id") == [(4,), (9,)]


def test_refresh_replaces_all_rows_and_preserves_edge_case_strings(spark, target):
    cities = (None, "", "007", "it's\n ", '"Ü😀"', "a\0b", "x" * 70_000)
    edge_case_df = make_persons_df(spark, [{"city": city} for city in cities])
    assert database.replace_rows(make_persons_df(spark, [{}] * 9), target) == 9
    assert database.replace_rows(edge_case_df, target) == 7
    assert collect_sorted_rows(
        database.read_rows(spark, target)
    ) == collect_sorted_rows(edge_case_df)


@pytest.mark.parametrize(
    "bad_id, error, message",
    [(None, PySparkException, "NOT NULL"), (1, ValueError, "unique")],
)
def test_refresh_with_null_or_duplicate_id_preserves_existing_rows(
    spark, target, bad_id, error, message
):
    persons_df = make_persons_df(spark, [{}] * 3)
    database.replace_rows(persons_df, target)
    with pytest.raises(error, match=message):
        database.replace_rows(persons_df.replace(2, bad_id, "id"), target)
    assert collect_sorted_rows(
        database.read_rows(spark, target)
    ) == collect_sorted_rows(persons_df)
    assert run_sql(target, "SELECT name FROM sqlite_master") == [("persons",)]


def test_staging_write_is_idempotent(spark, target, monkeypatch):
    original_write = sqlite_file._write_staging
    monkeypatch.setattr(
        sqlite_file,
        "_write_staging",
        lambda *args: [original_write(*args) for _ in range(2)][-1],
    )
    persons_df = make_persons_df(spark, [{}] * 3)
    assert database.replace_rows(persons_df, target) == 3
    assert collect_sorted_rows(
        database.read_rows(spark, target)
    ) == collect_sorted_rows(persons_df)


def test_refresh_preserves_indexes_and_views(spark, target):
    database.replace_rows(make_persons_df(spark, [{"city": "Bonn"}]), target)
    run_sql(target, "CREATE INDEX by_city ON persons (city)")
    run_sql(target, "CREATE VIEW cities AS SELECT city FROM persons INDEXED BY by_city")
    database.replace_rows(make_persons_df(spark, [{"city": "Lyon"}]), target)
    assert run_sql(target, "SELECT city FROM cities") == [("Lyon",)]


def test_refresh_rejects_table_with_mismatched_schema(spark, target):
    run_sql(target, "CREATE TABLE persons AS SELECT 7 AS amount")
    with pytest.raises(ValueError, match="other columns"):
        database.replace_rows(make_persons_df(spark, [{}]), target)
    assert run_sql(target, "SELECT amount FROM persons") == [(7,)]
    assert run_sql(target, "SELECT name FROM sqlite_master") == [("persons",)]


def test_refresh_leaves_no_shuffle_files_on_disk(spark, target, tmp_path):
    persons_df = read_table(
        spark,
        write_tables(tmp_path, {"persons": [make_masked_row(9), make_masked_row(4)]}),
        "persons",
    )
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*")
        }

    files_before = list_shuffle_files()
    assert [database.replace_rows(persons_df, target) for _ in range(2)] == [2, 2]
    assert list_shuffle_files() <= files_before


def test_partitions_with_interleaved_ids_write_each_row_once(spark, target):
    persons_df = make_persons_df(
        spark, [{"city": f"City {i}"} for i in range(50)]
    ).repartition(7, "city")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        assert database.replace_rows(persons_df, target) == 50
    assert collect_sorted_rows(
        database.read_rows(spark, target)
    ) == collect_sorted_rows(persons_df)
