"""Reprocess quarantined records: repair and revalidate them, then append any persons not yet stored."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskline.operators.decoding import TEXT_FIELDS, decode_json
from maskline.operators.screening import validate_and_mask
from maskline.operators.skew import salted_lookup_join
from maskline.operators.validation import is_valid
from maskline.plans.incremental import append_validated_records
from maskline.plans.load import LoadSettings
from maskline.session import run_concurrently
from maskline.sources.scratch import passing_table
from maskline.sources.store import Store


@dataclass(frozen=True)
class Repair:
    """A regex replacement for one of a record's text fields. `pattern` uses Java regex syntax."""

    field: str
    pattern: str
    replacement: str

    def __post_init__(self):
        if self.field not in TEXT_FIELDS:
            raise ValueError(
                f"Cannot repair {self.field!r}; choose from {', '.join(TEXT_FIELDS)}"
            )


DOTTED_BIRTHDAY_REPAIR = Repair(
    "birthday", r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z", "$3-$2-$1"
)


def replay_quarantine(
    spark: SparkSession, settings: LoadSettings, rules: Sequence[Repair], load_no: int
) -> Store:
    """Apply repair `rules` to the rejects of an incrementally loaded table and append the recovered persons.

    Only quarantined records are reprocessed. Afterwards the quarantine's `rejects` table holds those that still fail,
    unmodified, with their new rejection reason. Its `fates` table holds each record's outcome (the rejection reason,
    'duplicate' or 'recovered') and matching stored row. Persons are committed first, so retries add no duplicates.
    """
    quarantine = Store(spark, settings.quarantine)
    records = decode_json(
        quarantine.read("rejects").withColumnRenamed("verdict", "old_reason")
    )
    for rule in rules:
        records = records.withColumn(
            rule.field, F.regexp_replace(rule.field, rule.pattern, rule.replacement)
        )
    with passing_table(
        validate_and_mask(records, settings.year, ["seq", "old_reason"])
    ) as validated:
        store = append_validated_records(validated, settings.table, load_no)
        run_concurrently(
            spark,
            lambda: quarantine.replace(
                "rejects",
                validated.filter(~is_valid()).select("seq", "verdict", "record"),
            ),
            lambda: quarantine.replace("fates", _get_replay_outcomes(validated, store)),
        )
    quarantine.commit()
    return quarantine


def _get_replay_outcomes(validated: DataFrame, store: Store) -> DataFrame:
    valid = validated.filter(is_valid()).select("seq", "old_reason", "identity")
    matched = (
        store.read("identities")
        .join(valid, "identity", "semi")
        .join(store.read("persons"), "id")
    )
    stored = matched.select(
        "identity",
        F.col("id").alias("stored_id"),
        F.col("seq").alias("stored_seq"),
        "age_group",
    )
    outcome = (
        F.when(F.col("seq") == F.col("stored_seq"), "recovered")
        .otherwise("duplicate")
        .alias("fate")
    )
    accepted = salted_lookup_join(valid, stored, ["identity"], ["seq"]).select(
        "seq", "old_reason", outcome, "stored_id", "age_group"
    )
    rejected = validated.filter(~is_valid()).select(
        "seq", "old_reason", F.col("verdict").alias("fate")
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)
