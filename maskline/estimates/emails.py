"""Persisted HyperLogLog sketches and Bloom filters of ingested emails. Neither stores plaintext addresses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maskline.estimates.fields import build_hll_sketch
from maskline.functions.times import utc_day
from maskline.operators.skew import salted_lookup_join
from maskline.sources.store import Store

# Each email sets 6 bits in one 64-bit word. At 3 emails per word, the false positive rate is about 0.2%.
_BITS_PER_EMAIL = 6
_EMAILS_PER_WORD = 3


def save_daily_sketches(typed_records: DataFrame, location: str) -> Store:
    """Build one email sketch per UTC fetch date and upsert the sketches into the `days` table."""
    by_day = typed_records.filter(F.col("email").isNotNull()).groupBy(
        utc_day(F.col("fetched_at")).alias("fetch_day")
    )
    sketches = by_day.agg(
        F.count("*").alias("record_count"),
        build_hll_sketch(F.lower("email")).alias("sketch"),
    )
    store = Store(typed_records.sparkSession, location)
    store.upsert("days", sketches, key=["fetch_day"])
    store.commit()
    return store


def estimate_distinct_emails(sketch_store: Store) -> DataFrame:
    """Estimate the daily, trailing 7-day and cumulative distinct email counts for each day."""
    # Unpartitioned windows are safe here because there is only one row per calendar day.
    date_window = Window.orderBy(F.unix_date("fetch_day"))
    merged_sketch = F.hll_union_agg("sketch")
    return sketch_store.read("days").select(
        "fetch_day",
        "record_count",
        F.hll_sketch_estimate("sketch").alias("day_estimate"),
        F.hll_sketch_estimate(
            merged_sketch.over(date_window.rangeBetween(-6, 0))
        ).alias("week_estimate"),
        F.hll_sketch_estimate(merged_sketch.over(date_window)).alias("total_estimate"),
    )


def save_email_bloom_filter(history: DataFrame, location: str) -> Store:
    """Save a blocked Bloom filter of the emails in `history` as the `words` table.

    All bits for an email fall in one word, and each word is stored as a row. The filter therefore scales with
    the history without having to fit on one machine, and a lookup is a single equi-join.
    """
    emails = history.filter(F.col("email").isNotNull())
    distinct_estimate = emails.agg(
        F.hll_sketch_estimate(build_hll_sketch(F.lower("email")))
    ).first()[0]
    word_count = distinct_estimate // _EMAILS_PER_WORD + 1
    store = Store(history.sparkSession, location)
    store.replace(
        "words",
        emails.groupBy(_bloom_word_index(word_count)).agg(
            F.bit_or(_bloom_bit_mask()).alias("bits")
        ),
    )
    store.commit(word_count=word_count)
    return store


def flag_seen_emails(records: DataFrame, bloom_filter: Store) -> DataFrame:
    """Return `seq` and `maybe_seen` for each non-null email, with rare false positives and no false negatives."""
    probes = records.filter(F.col("email").isNotNull())
    probes = probes.select(
        "seq",
        _bloom_word_index(bloom_filter.facts["word_count"]),
        _bloom_bit_mask().alias("wanted"),
    )
    joined = salted_lookup_join(
        probes, bloom_filter.read("words"), ["word"], spread_by=["seq"]
    )
    probe_mask = F.col("wanted")
    return joined.select(
        "seq",
        probe_mask.bitwiseAND(F.col("bits")).eqNullSafe(probe_mask).alias("maybe_seen"),
    )


def _bloom_word_index(word_count: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("word"), F.lower("email")), word_count).alias("word")


def _bloom_bit_mask() -> Column:
    """Build the email's bit mask, using successive 6-bit slices of its hash as bit positions."""
    email_hash = F.xxhash64(F.lit("bits"), F.lower("email"))
    mask = F.lit(0).cast("long")
    for index in range(_BITS_PER_EMAIL):
        bit_position = F.shiftright(email_hash, 6 * index).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
        )
    return mask
