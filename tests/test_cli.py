"""The command line, end to end. All people and the secret are made up for the tests."""

import json

import pytest

from maskline import cli
from maskline.plans import load, reporting
from maskline.sources import database
from maskline.sources.store import Store
from tests.builders import make_person, make_persons_df, make_raw_df, make_typed_df
from tests.comparison import collect_sorted_rows


@pytest.fixture
def command(spark, tmp_path):
    """Return a function that runs a CLI command, expanding '@' to the test's temporary directory."""
    return lambda line: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in line.split()]
    )


def test_run_command_fetches_loads_and_reports(spark, command, tmp_path, capsys):
    (tmp_path / "people?_quantity=2").write_text(
        json.dumps({"data": [make_person(email="a@gmail.example"), make_person()]})
    )
    (tmp_path / "people?_quantity=1").write_text(
        json.dumps({"data": [make_person(birthday="soon")]})
    )
    report_args = "--table @persons --reports @reports --provider gmail.example"
    fetch_args = "--url file://@people --total 5 --chunk-size 2 --landing @pages"
    command(f"run {fetch_args} --quarantine @bad --year 2025 {report_args}")
    assert '"total_records": 2' in capsys.readouterr().out
    command(f"report {report_args}")

    runs = reporting.list_report_runs(spark, f"{tmp_path}/reports")
    reports = (
        reporting.get_saved_report(spark, f"{tmp_path}/reports", run_at)
        for run_at in runs
    )
    summaries = [collect_sorted_rows(report.read("summary")) for report in reports]
    assert summaries == [[(2, 50.0, "Germany:1", 0, "[30-39]:1", 50.0)]] * 2


@pytest.mark.parametrize(
    "line, table, size",
    [
        ("load --records @raw --table @out --quarantine @bad", "persons", 2),
        ("load --typed @typed --table @out --quarantine @bad", "persons", 2),
        (
            "stream --records @raw --table @out --quarantine @bad --checkpoint @progress --until-drained",
            "persons",
            2,
        ),
        ("append --records @raw --table @out --load-no 1", "persons", 2),
        ("gate --records @raw --table @out --min-size-percent 80", "persons", 2),
        ("upsert --typed @typed --table @out --batch-name first", "current", 1),
        ("backfill --records @raw --reports @out --day 2025-03-01", "reports", 1),
        ("export --table @masked --output @out", "manifest", 1),
        ("release --table @masked --output @out --group-size 3", "release", 3),
    ],
)
def test_command_writes_output_table(spark, command, tmp_path, line, table, size):
    people = [make_person(), make_person(), make_person(firstname="Bo")]
    inputs = {
        "raw": make_raw_df(spark, people),
        "typed": make_typed_df(spark, people),
        "masked": make_persons_df(spark, [{}] * 3),
    }
    (name,) = (name for name in inputs if f"@{name}" in line)
    inputs[name].write.parquet(str(tmp_path / name))
    command(line)
    assert Store(spark, str(tmp_path / "out")).read(table).count() == size


def test_report_reads_merged_table_from_database_and_catalog(
    spark, command, tmp_path, capsys
):
    load.bootstrap_persons_table(
        make_persons_df(spark, [{}]), str(tmp_path / "persons")
    )
    make_raw_df(spark, [make_person()]).write.parquet(str(tmp_path / "raw"))
    db_config = database.create_embedded_database(spark)
    command("merge --records @raw --table @persons")
    command(f"database --table @persons --jdbc-url {db_config.url}")
    assert collect_sorted_rows(
        database.read_rows(spark, db_config), "id", "email_provider"
    ) == [(2, "mail.example")]
    command("publish --table @persons --catalog-table merged_persons --output @catalog")
    for source_args in (
        f"--jdbc-url {db_config.url}",
        "--catalog-table merged_persons",
    ):
        command(f"report {source_args} --reports @reports --provider mail.example")
        assert "Germany:1" in capsys.readouterr().out


def test_landed_records_can_be_appended_repaired_and_erased(spark, command, tmp_path):
    make_raw_df(
        spark,
        [make_person(), make_person(email="bo(at)mail.example"), make_person(phone=5)],
    ).write.parquet(f"{tmp_path}/raw")
    make_typed_df(spark, [make_person()]).write.parquet(str(tmp_path / "requests"))
    (tmp_path / "repairs.json").write_text(
        json.dumps([{"field": "email", "pattern": "[(]at[)]", "replacement": "@"}])
    )
    command("land --records @raw --landed @landed")
    command(
        "append --records @landed/records --table @persons --load-no 1 --rejects @bad"
    )
    command(
        "replay --table @persons --quarantine @bad --load-no 2 --repairs @repairs.json"
    )
    command(
        "erase --requests @requests --landed @landed --table @persons --output @receipt --rejects @bad"
    )
    assert Store(spark, str(tmp_path / "bad")).read("rejects").isEmpty()
    assert collect_sorted_rows(
        load.read_persons(spark, str(tmp_path / "persons")), "id", "seq"
    ) == [(2, 1)]


def test_mask_command_reads_policy_and_secret_from_files(spark, command, tmp_path):
    make_typed_df(spark, [make_person()]).write.parquet(str(tmp_path / "typed"))
    policy = {
        "area": {"action": "prefix", "source": "address.city", "size": 3},
        "lastname": {"action": "token"},
    }
    (tmp_path / "policy.json").write_text(json.dumps(policy))
    (tmp_path / "secret").write_text("not a real secret\n")
    command(
        "mask --typed @typed --policy @policy.json --secret-file @secret --output @out"
    )
    ((area, token),) = collect_sorted_rows(spark.read.parquet(str(tmp_path / "out")))
    assert (area, len(token)) == ("Low***", 64)


def test_query_command_saves_builtin_query_result(spark, command, small_dir, tmp_path):
    command(f"query --name table_size --data {small_dir} --save @out")
    row_count = spark.read.parquet(f"{small_dir}/persons.parquet").count()
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        (row_count,)
    ]


@pytest.mark.parametrize(
    "line",
    [
        "load --table @a --quarantine @b",
        "query --name nothing --data @",
        "fetch --url x",
    ],
)
def test_rejects_missing_or_invalid_arguments(command, line):
    with pytest.raises(SystemExit):
        command(line)
