"""Daily full loads that must pass a data quality gate before replacing the persons table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskline.functions.counts import total
from maskline.functions.times import utc_day
from maskline.operators.decoding import decode_json
from maskline.operators.duplicates import deduplicate_records
from maskline.operators.masking import to_person_rows
from maskline.operators.ordering import with_global_row_number
from maskline.operators.screening import validate_and_mask
from maskline.plans.load import last_id
from maskline.schemas import ATTRIBUTES
from maskline.sources.scratch import passing_table
from maskline.sources.store import Store

logger = logging.getLogger(__name__)

PUBLISHED = "published"
_DECISIONS_SCHEMA = """
    fetch_day date, fetched_count bigint, dropped_count bigint, load_rows bigint,
    decision string, live_day date, live_rows bigint
"""


@dataclass(frozen=True)
class Limits:
    """The maximum percentage of records a load may drop, and its minimum size relative to the live table."""

    max_dropped_percent: int = 15
    min_size_percent: int = 50

    def decide(self, fetched: int, dropped: int, rows: int, live_rows: int) -> str:
        if 100 * dropped > self.max_dropped_percent * fetched:
            return "too_dirty"
        return (
            "too_small" if 100 * rows < self.min_size_percent * live_rows else PUBLISHED
        )


def refresh_with_quality_gate(
    raw: DataFrame, table: str, year: int, thresholds: Limits = Limits()
) -> Store:
    """Check each UTC day's JSON records as a full load, in date order, and publish the last passing day to `persons`.

    Each day gets a row in the `decisions` table, committed together with the data. Days up to and including the last
    evaluated one are skipped, so the job can run daily or catch up after an outage. However many days are pending,
    the records are read once and only the last passing day is written.
    """
    spark = raw.sparkSession
    store = Store(raw.sparkSession, table)
    history = (
        store.read("decisions")
        if "decisions" in store
        else spark.createDataFrame([], _DECISIONS_SCHEMA).limit(0)
    )
    dated = raw.withColumn("fetch_day", utc_day(F.col("fetched_at")))
    live_day = None
    live_rows = store.read("persons").count() if "persons" in store else 0
    if latest := history.orderBy(F.desc("fetch_day")).first():
        next_midnight = F.timestamp_seconds(
            (F.unix_date(F.lit(latest.fetch_day)).cast("long") + 1) * 86_400
        )
        dated = dated.filter(F.col("fetched_at") >= next_midnight)
        live_day = latest.live_day

    # Deduplication collapses each day's rejected records into one row with a null identity.
    dedup_key = ["fetch_day", "identity", *ATTRIBUTES]
    validated = validate_and_mask(
        decode_json(dated), year, ["fetch_day", "seq"]
    ).select(*dedup_key, "seq")
    with passing_table(deduplicate_records(validated, ["seq"], dedup_key)) as deduped:
        count_aggs = (
            total("copies"),
            total("copies", F.col("identity").isNull()),
            F.count("identity"),
        )
        decisions, previous_live_day = [], live_day
        for day, fetched, dropped, rows in sorted(
            deduped.groupBy("fetch_day").agg(*count_aggs).collect()
        ):
            decision = thresholds.decide(fetched, dropped, rows, live_rows)
            if decision == PUBLISHED:
                live_day, live_rows = day, rows
            decisions.append(
                (day, fetched, dropped, rows, decision, live_day, live_rows)
            )
            logger.info(
                "The load of %s is %s: %d fetched, %d dropped, %d rows",
                day,
                decision,
                fetched,
                dropped,
                rows,
            )

        inserted_count = live_rows if live_day != previous_live_day else 0
        if live_day != previous_live_day or "persons" not in store:
            snapshot = deduped.filter(
                (F.col("fetch_day") == live_day) & F.col("identity").isNotNull()
            ).drop("identity")
            store.start_over()
            store.replace(
                "persons",
                to_person_rows(
                    with_global_row_number(snapshot, ["seq"], "id", last_id(store) + 1),
                    ["id"],
                ),
            )
    store.replace(
        "decisions",
        history.union(spark.createDataFrame(decisions, _DECISIONS_SCHEMA)).repartition(
            1
        ),
    )
    store.commit(last_id=last_id(store) + inserted_count, load_id=None)
    return store
