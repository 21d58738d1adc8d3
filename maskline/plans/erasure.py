"""Apply erasure requests to the unmasked landing records and the stored table.

The sequence numbers and ids to delete are first saved as a plan alongside the receipt. Deletions follow that plan,
so rerunning an interrupted erasure completes it without removing anything else.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskline.functions.text import is_email, sha256_hex
from maskline.linkage.clusters import MAX_BIRTHDAYS_PER_CONTACT
from maskline.operators.decoding import decode_json
from maskline.operators.skew import salted_lookup_join
from maskline.sources.scratch import passing_table
from maskline.sources.store import Store

logger = logging.getLogger(__name__)


def land_records(raw_records: DataFrame, landing_path: str) -> Store:
    """Append unmasked JSON records to the `records` table, from which people can later be erased."""
    store = Store(raw_records.sparkSession, landing_path)
    store.append("records", raw_records)
    store.commit()
    return store


def erase(
    requests: DataFrame,
    landing_path: str,
    table_path: str,
    receipt_path: str,
    quarantine_path: str | None = None,
) -> Store:
    """Erase each `email` in `requests` from the landing records and from the table loaded from them.

    The table must be loaded in intervals so that its rows have a `seq`. An email with more than five distinct
    birthdays is treated as a shared placeholder, and none of its records are erased. `receipt_path` must be unique
    to this erasure; its `receipt` table has one row per requested email, identified only by its hash.

    The tables are rewritten, as is the loads' quarantine if `quarantine_path` is given. Replaced files are deleted
    if this run wrote them. Older ones are listed under `left_to_delete` in the receipt's metadata, and the erasure
    is complete only once their owner has deleted them.
    """
    spark = requests.sparkSession
    receipt_store = Store(spark, receipt_path)
    if "plan" not in receipt_store:
        _plan_erasure(
            requests,
            Store(spark, landing_path).read("records"),
            Store(spark, table_path).read("persons"),
            receipt_store,
        )
    targets = [
        (table_path, ["persons", "identities"], "id"),
        (landing_path, ["records"], "seq"),
    ]
    left_to_delete = []
    for location, table_names, key in (
        [*targets, (quarantine_path, ["rejects"], "seq")]
        if quarantine_path
        else targets
    ):
        store = Store(spark, location)
        for name in table_names:
            store.replace(
                name,
                _exclude_erased_rows(store.read(name), receipt_store.read("plan"), key),
            )
        store.commit()
        left_to_delete += store.unused_folders()
    receipt_store.commit(left_to_delete=left_to_delete)
    if left_to_delete:
        logger.warning(
            "These folders of earlier runs still hold erased people: %s",
            ", ".join(left_to_delete),
        )
    return receipt_store


def _plan_erasure(
    requests: DataFrame, records: DataFrame, persons: DataFrame, receipt_store: Store
) -> None:
    requested_keys = requests.select(_email_key()).dropna().distinct()
    valid_email_records = decode_json(records).filter(is_email(F.col("email")))
    # Hash birthdays with the email so they can be counted without being stored in plaintext.
    birthday_hash = F.when(
        F.col("birthday").isNotNull(), F.xxhash64(F.lower("email"), "birthday")
    )
    hashed_records = valid_email_records.select(
        "seq", _email_key(), birthday_hash.alias("birthday")
    )
    with passing_table(requested_keys) as keys, passing_table(
        hashed_records.join(keys, "email_key", "semi")
    ) as matches:
        matches_by_email = matches.unionByName(keys, allowMissingColumns=True).groupBy(
            "email_key"
        )
        is_shared = F.count_distinct("birthday") > MAX_BIRTHDAYS_PER_CONTACT
        statuses = matches_by_email.agg(
            F.when(is_shared, "shared").otherwise("erased").alias("status")
        )
        to_erase = salted_lookup_join(
            matches,
            statuses.filter(F.col("status") == "erased"),
            ["email_key"],
            ["seq"],
            "semi",
        )
        receipt_store.replace(
            "plan",
            to_erase.select("seq", "email_key").join(
                persons.select("seq", "id"), "seq", "left"
            ),
        )
        plan_by_email = (
            receipt_store.read("plan")
            .unionByName(statuses, allowMissingColumns=True)
            .groupBy("email_key")
        )
        receipt_store.replace(
            "receipt",
            plan_by_email.agg(
                F.max("status").alias("status"),
                F.count("seq").alias("records_erased"),
                F.count("id").alias("rows_erased"),
                F.min("id").alias("least_erased_id"),
            ),
        )
    receipt_store.commit()


def _email_key() -> Column:
    return sha256_hex(F.lower("email")).alias("email_key")


def _exclude_erased_rows(df: DataFrame, plan: DataFrame, key: str) -> DataFrame:
    return df.join(plan.select(key).dropna(), key, "anti").select(*df.columns)
