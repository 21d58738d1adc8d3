"""Command-line interface with one subcommand per job."""

import argparse
import importlib
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskline import queries, schemas
from maskline.operators.masking import Policy, Rule, apply_policy
from maskline.operators.report import Questions
from maskline.plans import (
    catalog,
    erasure,
    export,
    fetch,
    gate,
    incremental,
    load,
    repair,
    reporting,
)
from maskline.privacy import anonymity
from maskline.session import build_session
from maskline.sources import database
from maskline.sources.rest import HttpTransport, RetryPolicy
from maskline.sources.store import Store
from maskline.streaming import ingest
from maskline.streaming.feeds import read_parquet_stream
from maskline.streaming.plumbing import drain

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("maskline").setLevel(logging.INFO)
    args.job(SparkSession.getActiveSession() or build_session(args.master), args)


def _fetch(spark: SparkSession, args: Arguments) -> Store:
    """Fetch pages from the REST source into a landing directory."""
    if not args.landing:
        raise SystemExit("--url needs --landing, a folder for the fetched pages")
    run_df = spark.range(1).select(
        F.lit(args.run_id).cast("long").alias("run_id"),
        F.lit(args.total).cast("long").alias("total_quantity"),
        F.lit(args.chunk_size).alias("chunk_size"),
    )
    retry_policy = RetryPolicy(retries=args.retries)
    transport = HttpTransport(
        args.url, args.timeout, page_parameter=args.page_parameter
    )
    source = fetch.create_live_source(
        transport, retry_policy, args.concurrency, args.wave_size
    )
    landing_store = fetch.fetch(
        run_df, source, f"{args.landing}/run-{args.run_id}", retry_policy
    )
    fetch.read_fetch_outcomes(landing_store).groupBy("run_id", "outcome").agg(
        F.count("*").alias("pages"), F.sum("record_count").alias("records")
    ).show()
    return landing_store


def _load(spark: SparkSession, args: Arguments) -> None:
    """Validate, clean, deduplicate and mask the input, then overwrite the persons table."""
    settings = _build_load_settings(args)
    if args.url:
        pages = fetch.require_landed_pages(_fetch(spark, args))
        load.load_responses(
            pages, settings, args.load_id, RetryPolicy(retries=args.retries)
        )
    elif args.responses:
        responses = spark.read.parquet(args.responses)
        load.load_responses(
            responses, settings, args.load_id, RetryPolicy(retries=args.retries)
        )
    elif args.records:
        load.load_json_records(spark.read.parquet(args.records), settings, args.load_id)
    elif args.typed:
        load.load_typed_records(spark.read.parquet(args.typed), settings, args.load_id)
    else:
        load.load_json_files(spark, args.json_lines, settings, args.load_id)
    store = Store(spark, settings.table)
    documents = {
        name: store.read_document(name) for name in ("stage_counts", "profile")
    }
    print(json.dumps(documents, indent=2, ensure_ascii=False))


def _report(spark: SparkSession, args: Arguments) -> None:
    """Build and save the usage report from the persons table in a store, catalog or database."""
    if args.table:
        persons = load.read_persons(spark, args.table)
    elif args.catalog_table:
        persons = spark.table(args.catalog_table)
    else:
        persons = database.read_rows(
            spark, database.Database(args.jdbc_url, args.jdbc_table)
        )
    report_store = reporting.save_report(persons, args.reports, _build_questions(args))
    report_store.read("summary").show(truncate=False, vertical=True)
    print(f"Saved in {report_store.location}")


def _run(spark: SparkSession, args: Arguments) -> None:
    """Load the persons table, then build the usage report."""
    _load(spark, args)
    _report(spark, args)


def _append(spark: SparkSession, args: Arguments) -> None:
    """Incrementally append people not already stored by an earlier load."""
    raw_records = spark.read.parquet(args.records)
    incremental.append_new_people(
        raw_records, args.table, args.year, args.load_no, args.rejects
    )


def _replay(spark: SparkSession, args: Arguments) -> None:
    """Repair the records quarantined by `append` and append the recovered people."""
    rule_specs = json.loads(args.repairs.read_text()) if args.repairs else None
    rules = (
        [repair.DOTTED_BIRTHDAY_REPAIR]
        if rule_specs is None
        else [repair.Repair(**spec) for spec in rule_specs]
    )
    quarantine = repair.replay_quarantine(
        spark, _build_load_settings(args), rules, args.load_no
    )
    quarantine.read("fates").groupBy("old_reason", "fate").count().show()


def _gate(spark: SparkSession, args: Arguments) -> None:
    """Run quality checks on each new day's full load and overwrite the persons table with the latest that passes."""
    thresholds = gate.Limits(args.max_dropped_percent, args.min_size_percent)
    gate.refresh_with_quality_gate(
        spark.read.parquet(args.records), args.table, args.year, thresholds
    )


def _land(spark: SparkSession, args: Arguments) -> None:
    """Add JSON records to a landing store that supports erasure requests."""
    erasure.land_records(spark.read.parquet(args.records), args.landed)


def _erase(spark: SparkSession, args: Arguments) -> None:
    """Apply erasure requests to the landed records and to a table loaded by `append`."""
    requests = spark.read.parquet(args.requests)
    receipt_store = erasure.erase(
        requests, args.landed, args.table, args.output, args.rejects
    )
    receipt_store.read("receipt").groupBy("status").count().show()


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Refresh the persons table by deleting and inserting as few rows as possible."""
    incremental.merge_refresh(spark.read.parquet(args.records), args.table, args.year)


def _upsert(spark: SparkSession, args: Arguments) -> None:
    """Upsert a batch into a table with one current row per email address."""
    typed_records = spark.read.parquet(args.typed)
    incremental.upsert_by_email(typed_records, args.table, args.year, args.batch_name)


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill the daily report for each fetch date."""
    raw_records = spark.read.parquet(args.records)
    reporting.backfill_daily_reports(
        raw_records, args.reports, args.year, _build_questions(args), args.day
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Ingest JSON records continuously as Parquet files arrive in a directory."""
    raw_stream = read_parquet_stream(spark, args.records, schemas.RAW_RECORDS_SCHEMA)
    streaming_load = ingest.start_load(
        raw_stream, _build_load_settings(args), args.checkpoint
    )
    if args.until_drained:
        drain(streaming_load)
    else:
        spark.streams.awaitAnyTermination()


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export the persons table partitioned by country."""
    export.export_by_country(load.read_persons(spark, args.table), args.output)


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish the persons table to the session catalog, overwriting any existing rows."""
    catalog.publish_table(
        load.read_persons(spark, args.table), args.catalog_table, args.output
    )


def _release(spark: SparkSession, args: Arguments) -> None:
    """Publish a k-anonymous release of the persons table."""
    anonymity.publish_release(
        load.read_persons(spark, args.table), args.output, args.group_size
    )


def _database(spark: SparkSession, args: Arguments) -> None:
    """Copy the persons table to a relational database over JDBC, overwriting any existing rows."""
    target = database.Database(args.jdbc_url, args.jdbc_table, args.text_type)
    database.replace_rows(load.read_persons(spark, args.table), target)


def _mask(spark: SparkSession, args: Arguments) -> None:
    """Mask typed records using a custom column masking policy."""
    rules = {
        name: Rule(**rule) for name, rule in json.loads(args.policy.read_text()).items()
    }
    secret = args.secret_file.read_text().strip() if args.secret_file else None
    masked = apply_policy(
        spark.read.parquet(args.typed), Policy(rules, args.year, secret)
    )
    masked.write.parquet(args.output)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a data directory and show or write the result."""
    result = discover_queries()[args.name](spark, args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the `maskline.queries` modules, keyed by name."""
    modules = (
        importlib.import_module(f"{queries.__name__}.{name}")
        for name in queries.MODULES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_load_settings(args: Arguments) -> load.LoadSettings:
    return load.LoadSettings(args.table, args.quarantine, args.year)


def _build_questions(args: Arguments) -> Questions:
    return Questions(
        args.provider, args.country, count_centenarians=args.count_centenarians
    )


def _get_option_specs() -> dict[str, dict]:
    """Return the `add_argument` keyword arguments for each option. Options without a default are required."""
    now = datetime.now(timezone.utc)
    flag_spec = {"action": "store_true", "default": False}
    return {
        "url": {"help": "the REST endpoint to fetch from"},
        "responses": {"help": "a logged fetch, as Parquet"},
        "records": {"help": "JSON records, as Parquet with seq, fetched_at and record"},
        "typed": {"help": "typed records, as Parquet"},
        "json-lines": {
            "help": "a folder of JSON-lines files in subfolders fetch_day=YYYY-MM-DD"
        },
        "landing": {
            "default": None,
            "help": "the folder for fetched pages, which are not masked",
        },
        "run-id": {
            "type": int,
            "default": int(f"{now:%Y%m%d%H%M%S}"),
            "help": "repeat one to resume its fetch",
        },
        "total": {"type": int, "default": 30_000, "help": "records to fetch"},
        "chunk-size": {"type": int, "default": 1_000, "help": "records per request"},
        "concurrency": {"type": int, "default": 5, "help": "requests in flight"},
        "retries": {
            "type": int,
            "default": RetryPolicy.retries,
            "help": "retries per request",
        },
        "timeout": {
            "type": float,
            "default": HttpTransport.timeout_seconds,
            "help": "seconds to wait for an answer",
        },
        "page-parameter": {
            "default": None,
            "help": "the query parameter for the page number, if there is one",
        },
        "wave-size": {
            "type": int,
            "default": None,
            "help": "requests landed together; twice the concurrency if unset",
        },
        "table": {"help": "the location of the masked table"},
        "quarantine": {
            "help": "the location for rejected records, which are not masked"
        },
        "year": {
            "type": int,
            "default": now.year,
            "help": "the year in which ages are taken",
        },
        "load-id": {
            "default": None,
            "help": "a name for this load; repeating the last one changes nothing",
        },
        "load-no": {"type": int, "help": "the number of this interval"},
        "rejects": {
            "default": None,
            "help": "a quarantine for the rejected records, which are not masked",
        },
        "repairs": {
            "type": Path,
            "default": None,
            "help": "a JSON list of objects with field, pattern, replacement",
        },
        "max-dropped-percent": {
            "type": int,
            "default": gate.Limits.max_dropped_percent,
            "help": "of a load's records",
        },
        "min-size-percent": {
            "type": int,
            "default": gate.Limits.min_size_percent,
            "help": "of the table's rows",
        },
        "landed": {
            "help": "the location of the landed JSON records, which are not masked"
        },
        "requests": {"help": "the people to erase, as Parquet with the column email"},
        "batch-name": {
            "help": "a name for this batch; one that was merged before is skipped"
        },
        "reports": {"help": "the folder for saved reports"},
        "provider": {
            "default": Questions.provider,
            "help": "the email provider that the report is about",
        },
        "country": {
            "default": Questions.country,
            "help": "the country that the report is about",
        },
        "count-centenarians": {
            **flag_spec,
            "help": "count people of 100 and over as seniors too",
        },
        "day": {
            "type": date.fromisoformat,
            "action": "append",
            "default": [],
            "help": "only this day; repeatable",
        },
        "checkpoint": {"help": "the folder in which the stream keeps its progress"},
        "until-drained": {
            **flag_spec,
            "help": "stop once the files that are there now are loaded",
        },
        "output": {"help": "the location to write to"},
        "group-size": {
            "type": int,
            "default": anonymity.MIN_GROUP_SIZE,
            "help": "rows that must look alike",
        },
        "jdbc-url": {"help": "the database"},
        "jdbc-table": {
            "default": database.Database.table,
            "help": "the table's name there",
        },
        "catalog-table": {"help": "the table's name in the catalog"},
        "text-type": {
            "default": database.Database.text_type,
            "help": "the database's type for text of any length",
        },
        "policy": {
            "type": Path,
            "help": 'a JSON file like {"email": {"action": "email_token"}}',
        },
        "secret-file": {
            "type": Path,
            "default": None,
            "help": "a file with the secret behind tokens",
        },
        "name": {
            "choices": discover_queries(),
            "metavar": "NAME",
            "help": "one of: %(choices)s",
        },
        "data": {"help": "the folder with the input tables"},
        "save": {
            "default": None,
            "help": "a new folder to write the result to, as Parquet",
        },
    }


def _build_parser() -> argparse.ArgumentParser:
    source_options = ("url", "responses", "records", "typed", "json-lines")
    fetch_options = "landing run-id total chunk-size concurrency retries timeout page-parameter wave-size".split()
    load_options = [
        source_options,
        "table",
        "quarantine",
        "year",
        "load-id",
        *fetch_options,
    ]
    report_options = ["reports", "provider", "country", "count-centenarians"]
    # Options in a tuple are mutually exclusive, and exactly one is required.
    commands = {
        "run": (_run, [*load_options, *report_options]),
        "fetch": (_fetch, ["url", *fetch_options]),
        "load": (_load, load_options),
        "report": (
            _report,
            [("table", "catalog-table", "jdbc-url"), "jdbc-table", *report_options],
        ),
        "append": (_append, ["records", "table", "year", "load-no", "rejects"]),
        "replay": (_replay, ["table", "quarantine", "year", "load-no", "repairs"]),
        "gate": (
            _gate,
            ["records", "table", "year", "max-dropped-percent", "min-size-percent"],
        ),
        "land": (_land, ["records", "landed"]),
        "erase": (_erase, ["requests", "landed", "table", "output", "rejects"]),
        "merge": (_merge, ["records", "table", "year"]),
        "upsert": (_upsert, ["typed", "table", "year", "batch-name"]),
        "backfill": (_backfill, ["records", "year", "day", *report_options]),
        "stream": (
            _stream,
            ["records", "table", "quarantine", "year", "checkpoint", "until-drained"],
        ),
        "export": (_export, ["table", "output"]),
        "publish": (_publish, ["table", "catalog-table", "output"]),
        "release": (_release, ["table", "output", "group-size"]),
        "database": (_database, ["table", "jdbc-url", "jdbc-table", "text-type"]),
        "mask": (_mask, ["typed", "policy", "secret-file", "year", "output"]),
        "query": (_query, ["name", "data", "save"]),
    }
    option_specs = _get_option_specs()
    parser = argparse.ArgumentParser(
        prog="maskline", description="Load, mask and report on person records."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default the one that spark-submit sets"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, (job, option_names) in commands.items():
        subparser = subparsers.add_parser(
            command, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in option_names:
            if isinstance(name, tuple):
                exclusive_group = subparser.add_mutually_exclusive_group(required=True)
                for alternative in name:
                    exclusive_group.add_argument(
                        f"--{alternative}", **option_specs[alternative]
                    )
            else:
                subparser.add_argument(
                    f"--{name}",
                    required="default" not in option_specs[name],
                    **option_specs[name],
                )
    return parser
