"""Incremental load strategies: append, upsert and merge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskline.functions.ages import is_birthday
from maskline.functions.text import is_email, sha256_hex
from maskline.operators.decoding import decode_json
from maskline.operators.masking import to_person_rows, extract_typed_attributes
from maskline.operators.ordering import with_global_row_number, with_group_positions
from maskline.operators.screening import validate_and_mask, deduplicate_persons
from maskline.operators.validation import is_valid
from maskline.plans.load import last_id
from maskline.schemas import ATTRIBUTES, PERSON_COLUMNS
from maskline.session import run_concurrently
from maskline.sources.scratch import passing_table, stash
from maskline.sources.store import Store


def append_new_people(
    raw: DataFrame, table: str, year: int, load_no: int, quarantine: str | None = None
) -> Store:
    """Append a row to `persons` for each identity in the JSON records that no earlier load has stored.

    The `identities` table tracks the hash and `id` of each stored identity and is committed together with the rows,
    so a load is idempotent and needs no earlier records. If `quarantine` is set, rejected records are upserted into
    its `rejects` table.
    """
    validated = validate_and_mask(decode_json(raw), year, ["seq"])
    if quarantine is None:
        return append_validated_records(validated, table, load_no)
    with passing_table(validated) as materialized:
        quarantine_store = Store(raw.sparkSession, quarantine)
        quarantine_store.upsert(
            "rejects",
            materialized.filter(~is_valid()).select("seq", "verdict", "record"),
            key=["seq"],
        )
        quarantine_store.commit()
        return append_validated_records(materialized, table, load_no)


def append_validated_records(validated: DataFrame, table: str, load_no: int) -> Store:
    """Like `append_new_people`, but for records that have already been through `validate_and_mask`."""
    store = Store(validated.sparkSession, table)
    incoming = deduplicate_persons(validated, ["seq"])
    if "identities" in store:
        # Semi-joining the history to this load first lets Spark broadcast a small load instead of shuffling the history.
        incoming = stash(incoming)
        incoming = incoming.join(
            store.read("identities").join(incoming, "identity", "semi"),
            "identity",
            "anti",
        )
    elif "persons" in store:
        raise ValueError(
            f"{table} was not loaded in intervals, so the identities of its rows are unknown"
        )
    incoming = with_global_row_number(
        incoming, ["seq"], "id", last_id(store) + 1
    ).withColumn("load_no", F.lit(load_no))
    inserted_count, *_ = run_concurrently(
        store.spark,
        incoming.count,
        lambda: store.append(
            "persons", to_person_rows(incoming, ["id", "load_no", "seq"])
        ),
        lambda: store.append("identities", incoming.select("identity", "id")),
    )
    store.commit(last_id=last_id(store) + inserted_count)
    return store


def upsert_by_email(typed: DataFrame, table: str, year: int, batch_name: str) -> Store:
    """Upsert typed records into the `current` table, which has one masked row per email address.

    The most recently fetched row is kept, so a late-arriving record never overwrites a newer one and batches may
    arrive in any order. Only the emails in the batch are written. An already merged `batch_name` is skipped.
    """
    store = Store(typed.sparkSession, table)
    merged_batches = store.facts.get("batches", [])
    if batch_name in merged_batches:
        return store
    records = typed.filter(is_email(F.col("email")) & is_birthday(F.col("birthday")))
    # Emails are hashed after the shuffle, since they are shorter than their digests.
    records = records.withColumn("email_key", F.lower("email"))
    rows = extract_typed_attributes(
        records, year, ["email_key", "seq", "fetched_at"]
    ).withColumns({"first_fetched_at": F.col("fetched_at"), "record_count": F.lit(1)})
    current = _get_latest_per_email(rows).withColumn(
        "email_key", sha256_hex(F.col("email_key"))
    )
    if "current" in store:
        batch = stash(current)
        current = _get_latest_per_email(
            store.read("current").join(batch, "email_key", "semi").unionByName(batch)
        )
    store.upsert("current", current, key=["email_key"])
    store.commit(batches=[*merged_batches, batch_name])
    return store


def merge_refresh(raw: DataFrame, table: str, year: int) -> Store:
    """Sync the stored table to match a full load of the JSON records, changing as few rows as possible.

    Masked rows with equal attributes are interchangeable. Each such group retains its existing rows, lowest ids
    first, up to the incoming row count. Besides `persons`, this commits `changes`, with counts for each changed
    group, and `changed_rows`, with the deleted and inserted ids, for downstream replicas.
    """
    store = Store(raw.sparkSession, table)
    existing = store.read("persons").select("id", *PERSON_COLUMNS)
    store.start_over()
    incoming = stash(
        deduplicate_persons(
            validate_and_mask(decode_json(raw), year, ["seq"]), ["seq"]
        ).drop("identity")
    )

    # Match existing and incoming rows by position within their group. Unmatched rows are deletes or inserts.
    def assign_positions(df: DataFrame, order_col: str) -> DataFrame:
        return with_group_positions(
            df.select(*ATTRIBUTES, order_col), ATTRIBUTES, [order_col]
        ).select(*ATTRIBUTES, "position", order_col)

    old_positions, new_positions = run_concurrently(
        store.spark,
        lambda: assign_positions(existing, "id"),
        lambda: assign_positions(incoming, "seq"),
    )
    by_position = old_positions.unionByName(
        new_positions, allowMissingColumns=True
    ).groupBy(*ATTRIBUTES, "position")
    pairs = stash(by_position.agg(F.max("id").alias("id"), F.max("seq").alias("seq")))
    is_deleted = F.col("seq").isNull()
    is_inserted = F.col("id").isNull()
    deleted = pairs.filter(is_deleted).select("id", F.lit("deleted").alias("change"))
    inserted = with_global_row_number(
        pairs.filter(is_inserted).drop("id"), ["seq"], "id", last_id(store) + 1
    )

    group_stats = pairs.groupBy(*ATTRIBUTES).agg(
        F.count("id").alias("old_count"),
        F.count("seq").alias("new_count"),
        F.count_if(is_inserted).alias("inserted"),
        F.count_if(is_deleted).alias("deleted"),
        F.max(F.when(~is_deleted, F.col("id"))).alias("last_kept_id"),
    )
    inserted_count, *_ = run_concurrently(
        store.spark,
        inserted.count,
        lambda: store.replace(
            "persons",
            existing.join(deleted, "id", "anti").unionByName(
                to_person_rows(inserted, ["id"])
            ),
        ),
        lambda: store.replace(
            "changes", group_stats.filter(F.col("old_count") != F.col("new_count"))
        ),
        lambda: store.replace(
            "changed_rows", deleted.union(inserted.select("id", F.lit("inserted")))
        ),
    )
    store.commit(last_id=last_id(store) + inserted_count, load_id=None)
    return store


def _get_latest_per_email(df: DataFrame) -> DataFrame:
    per_email = df.groupBy("email_key").agg(
        F.max(F.struct("fetched_at", "seq", *ATTRIBUTES)).alias("newest"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.sum("record_count").alias("record_count"),
    )
    latest_cols = (f"newest.{name}" for name in ("seq", "fetched_at", *ATTRIBUTES))
    return per_email.select(
        "email_key", *latest_cols, "first_fetched_at", "record_count"
    )
