"""Small inputs for tests. All people, addresses and phone numbers here are made up for the tests."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from maskline import schemas

ABSENT = object()
START_TIME = datetime(2025, 3, 1, tzinfo=timezone.utc)


def at(**offset: float) -> datetime:
    return START_TIME + timedelta(**offset)


def place(**overrides) -> dict:
    return _apply_overrides(
        {"street": "7 Mill Lane", "city": "Lowford", "country": "Germany"}, overrides
    )


def make_person(**overrides) -> dict:
    """Build a person record with valid defaults. Fields set to `ABSENT` are omitted."""
    record = {
        "id": 1,
        "firstname": "Ada",
        "lastname": "Quill",
        "email": "ada@mail.example",
        "birthday": "1990-01-01",
        "address": place(),
    }
    return _apply_overrides(record, overrides)


def make_masked_row(row_id: int, **overrides) -> dict:
    row = {
        "city": "Lowford",
        "country": "Germany",
        "age_group": "[30-39]",
        "email_provider": "gmail.example",
    } | overrides
    masks = dict.fromkeys(schemas.SUPPRESSED_COLUMNS, schemas.MASK)
    return {"id": row_id, **masks, "email": f"****@{row['email_provider']}", **row}


def make_response(
    page_no: int, attempt: int = 1, status: int | None = 200, data=(), **overrides
) -> dict:
    row = {
        "run_id": 1,
        "page_no": page_no,
        "attempt": attempt,
        "received_at": at(seconds=page_no + attempt),
    }
    return {
        **row,
        "http_status": status,
        "elapsed_ms": 10,
        "body": json.dumps({"data": list(data)}),
        **overrides,
    }


def make_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_raw_df(
    spark: SparkSession,
    records: Iterable,
    first_seq: int = 0,
    fetched_at: datetime = START_TIME,
) -> DataFrame:
    """Build a DataFrame of JSON records with increasing `seq`. Strings and None pass through unchanged."""
    payloads = (
        record if isinstance(record, str | None) else json.dumps(record)
        for record in records
    )
    return make_df(
        spark,
        [(seq, fetched_at, payload) for seq, payload in enumerate(payloads, first_seq)],
        schemas.RAW_RECORDS_SCHEMA,
    )


def make_typed_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    rows = [
        {"seq": seq, "fetched_at": at(minutes=seq), **record}
        for seq, record in enumerate(records)
    ]
    return make_df(spark, rows, schemas.TYPED_RECORDS_SCHEMA)


def make_persons_df(spark: SparkSession, attributes: Iterable[dict]) -> DataFrame:
    return make_df(
        spark,
        [make_masked_row(row_id, **row) for row_id, row in enumerate(attributes, 1)],
        schemas.PERSONS_SCHEMA,
    )


def write_tables(data_dir: Path, rows_by_table: dict[str, list]) -> str:
    """Write all input tables as Parquet and return the directory. Tables missing from `rows_by_table` are empty."""
    for name, schema in schemas.TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def _apply_overrides(defaults: dict, overrides: dict) -> dict:
    return {
        key: value
        for key, value in (defaults | overrides).items()
        if value is not ABSENT
    }
