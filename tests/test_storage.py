"""Test versioned tables, scratch space and the database sink."""

from dataclasses import replace
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from maskline.session import session_settings
from maskline.sources import database, scratch, store
from maskline.sources.files import SharedPath
from maskline.sources.store import Store
from maskline.sources.tables import INPUT_PARTITIONS, read_records, read_table
from tests.builders import make_df, make_persons_df
from tests.comparison import collect_sorted_rows


def test_changes_become_visible_atomically_on_commit(spark, tmp_path):
    writer = Store(spark, str(tmp_path))
    writer.replace("numbers", spark.range(3))
    writer.replace_document("note", {"é": 1})
    assert "numbers" not in Store(spark, str(tmp_path))
    writer.commit(mark=7)
    reader = Store(spark, str(tmp_path))
    assert (
        reader.read("numbers").count(),
        reader.read_document("note"),
        reader.facts,
    ) == (3, {"é": 1}, {"mark": 7})


def test_failed_write_preserves_existing_rows(spark, tmp_path):
    writer = Store(spark, str(tmp_path))
    writer.replace("numbers", spark.range(3))
    writer.commit()
    with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
        writer.replace(
            "numbers",
            spark.range(9).filter(
                F.when(F.col("id") == 8, F.raise_error("disk full")).isNull()
            ),
        )
    assert Store(spark, str(tmp_path)).read("numbers").count() == 3


def test_second_concurrent_writer_fails_to_commit(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.commit(writer="one")
    with pytest.raises(FileExistsError):
        second_writer.commit(writer="other")
    assert Store(spark, str(tmp_path)).facts == {"writer": "one"}


def test_finds_latest_commit_for_any_commit_count(spark, tmp_path):
    for commit_no in range(20):
        table_store = Store(spark, str(tmp_path))
        assert table_store.commit_no == commit_no
        table_store.commit()


def test_tiered_compaction_preserves_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "_VERSIONS_PER_MERGE", 3)
    folder_counts = []
    for batch_id in range(10):
        table_store = Store(spark, str(tmp_path))
        table_store.upsert(
            "rows",
            make_df(
                spark, [(0, batch_id), (batch_id + 1, batch_id)], "key int, value int"
            ),
            ["key"],
        )
        table_store.append("log", make_df(spark, [(batch_id // 2,)], "value int"))
        table_store.commit()
        assert collect_sorted_rows(table_store.read("rows")) == [
            (0, batch_id),
            *((n + 1, n) for n in range(batch_id + 1)),
        ]
        folder_counts.append(len(table_store.folders("rows")))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert collect_sorted_rows(table_store.read("log")) == [
        (batch_id // 2,) for batch_id in range(10)
    ]
    assert (
        table_store.unused_folders() == []
        and len(list((tmp_path / "rows").iterdir())) == folder_counts[-1]
    )


def test_previous_run_folders_are_retained_as_unused_for_replaced_and_dropped_tables(
    spark, tmp_path, monkeypatch
):
    table_store = Store(spark, str(tmp_path))
    for name in ("dropped", "kept"):
        table_store.replace(name, spark.range(3))
    table_store.commit()
    monkeypatch.setattr(scratch, "_own_folders", set())
    table_store.start_over()
    table_store.replace("kept", spark.range(1))
    table_store.commit()
    assert spark.read.parquet(str(tmp_path / "kept")).count() == 1
    assert [
        spark.read.parquet(folder).count() for folder in table_store.unused_folders()
    ] == [3, 3]


def test_deletes_only_folders_created_by_current_run(spark, tmp_path):
    assert not scratch.delete_owned_folder(spark, str(tmp_path)) and tmp_path.exists()
    with scratch.passing_table(spark.range(3)) as temp_df:
        files = [SharedPath(spark, path) for path in temp_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_multiple_upserts_in_one_commit_keep_latest_value(spark, tmp_path):
    table_store = Store(spark, str(tmp_path))
    for batch_id in range(6):
        table_store.upsert(
            "rows",
            make_df(
                spark,
                [(key, batch_id) for key in range(batch_id, 6)],
                "key int, value int",
            ),
            ["key"],
        )
    assert collect_sorted_rows(table_store.read("rows")) == [
        (key, key) for key in range(6)
    ]


def test_append_rejects_mismatched_columns(spark, tmp_path):
    table_store = Store(spark, str(tmp_path))
    table_store.append("numbers", spark.range(3))
    with pytest.raises(ValueError, match="columns"):
        table_store.append("numbers", spark.range(3).toDF("other"))


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="persons"):
        Store(spark, str(tmp_path)).read("persons")


def test_read_records_repartitions_only_when_configured(spark, small_dir):
    assert read_records(spark, small_dir, "raw_records").sameSemantics(
        read_table(spark, small_dir, "raw_records")
    )
    with session_settings(spark, {INPUT_PARTITIONS: "5"}):
        assert (
            read_records(spark, small_dir, "raw_records")
            .select(F.spark_partition_id())
            .distinct()
            .count()
            == 5
        )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_database_refresh_replaces_rows_and_round_trips_edge_case_strings(spark):
    target = replace(database.create_embedded_database(spark), batch_size=2)
    edge_case_df = make_persons_df(
        spark, [{"city": city} for city in (None, "", "it's\n ", '"Ü😀"', "x" * 70_000)]
    )
    assert database.replace_rows(make_persons_df(spark, [{}] * 9), target) == 9
    assert database.replace_rows(edge_case_df, target) == 5
    assert collect_sorted_rows(
        database.read_rows(spark, target)
    ) == collect_sorted_rows(edge_case_df)


def test_failed_database_refresh_preserves_existing_rows(spark):
    target = database.create_embedded_database(spark)
    persons_df = make_persons_df(spark, [{}] * 3)
    database.replace_rows(persons_df, target)
    with pytest.raises((PySparkException, Py4JJavaError)):
        database.replace_rows(
            persons_df.withColumn("id", F.nullif("id", F.lit(2))), target
        )
    assert collect_sorted_rows(
        database.read_rows(spark, target)
    ) == collect_sorted_rows(persons_df)


def test_database_refresh_deduplicates_rows_from_retried_tasks(spark, monkeypatch):
    original_write = database._write_staging
    monkeypatch.setattr(
        database,
        "_write_staging",
        lambda *args: [original_write(*args) for _ in range(2)],
    )
    target = database.create_embedded_database(spark)
    persons_df = make_persons_df(spark, [{}] * 3)
    assert database.replace_rows(persons_df, target) == 3
    assert collect_sorted_rows(
        database.read_rows(spark, target)
    ) == collect_sorted_rows(persons_df)
