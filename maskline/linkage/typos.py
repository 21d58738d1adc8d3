"""Fuzzy matching of people with the same birthday and country whose names are at edit distance 1 or 2.

Comparing all pairs that share a birthday would be quadratic, and default birthdays produce very large blocks, so
oversized buckets are split. If a name is divided into three segments, two edits leave at least one intact, and
removing it from both names keeps them within two edits. Each name is therefore assigned to one smaller bucket per
segment, with that segment removed, until no bucket is oversized. Splitting never drops a matching pair.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskline.functions.ages import parse_birth_date
from maskline.functions.counts import integer_divide
from maskline.operators.skew import salted_lookup_join
from maskline.sources.scratch import stash, materialize_as_parquet

_MAX_EDIT_DISTANCE = 2
_NUM_SEGMENTS = 3

# Possible (segment, shift) alignments in the other name. If the first and last segments both contain an edit, the
# middle one shifts by at most one character. The last segment is aligned to the end of the name.
_SEGMENT_SHIFTS = ((0, 0), (1, -1), (1, 0), (1, 1), (2, 0))


def find_near_duplicate_pairs(typed_df: DataFrame) -> DataFrame:
    """Return near-duplicate pairs as `seq_a`, `seq_b` and `distance`.

    Records are first deduplicated on name, birthday and country, keeping the smallest `seq`.
    """
    full_name = F.lower(F.concat("firstname", F.lit(" "), "lastname"))
    blocking_key = F.concat(
        parse_birth_date(F.col("birthday")).cast("string"), "address.country"
    )
    names = typed_df.groupBy(blocking_key.alias("block"), full_name.alias("name")).agg(
        F.min("seq").alias("seq")
    )
    return find_similar_names(stash(names).dropna())


def find_similar_names(names: DataFrame, max_bucket_size: int = 48) -> DataFrame:
    """Find pairs within the maximum edit distance among the distinct `name` values of each `block`.

    A bucket contains indexed names of a single length (`is_resident`) and the probe names that may match them. It
    is split while it has more than `max_bucket_size` indexed names, which affects performance but not the result.
    """
    length_diff = F.col("growth")
    bucketed_df = names.withColumn(
        "growth", F.explode(F.lit(list(range(_MAX_EDIT_DISTANCE + 1))))
    ).withColumns(
        {
            "bucket": F.xxhash64("block", F.length("name") - length_diff),
            "rest": F.col("name"),
            "is_resident": length_diff == 0,
        }
    )
    completed_dfs = []
    while not (
        oversized_buckets := _find_oversized_buckets(bucketed_df, max_bucket_size)
    ).isEmpty():
        joined_df = salted_lookup_join(
            bucketed_df, oversized_buckets, ["bucket"], spread_by=["seq"]
        )
        completed_dfs.append(
            joined_df.filter(F.col("residents").isNull()).drop("residents")
        )
        bucketed_df = _split_buckets(
            materialize_as_parquet(
                joined_df.filter(F.col("residents").isNotNull())
                .drop("residents")
                .distinct()
            )
        )
    return _compare_within_buckets(
        reduce(DataFrame.unionByName, completed_dfs, bucketed_df)
    )


def _find_oversized_buckets(df: DataFrame, max_bucket_size: int) -> DataFrame:
    """Return the buckets with more than `max_bucket_size` indexed names.

    Indexed names with fewer remaining characters than segments all match each other, so they are not split.
    """
    splittable = df.filter(F.col("is_resident") & (F.length("rest") >= _NUM_SEGMENTS))
    bucket_sizes = splittable.groupBy("bucket").agg(F.count("*").alias("residents"))
    return materialize_as_parquet(
        bucket_sizes.filter(F.col("residents") > max_bucket_size)
    )


def _split_buckets(df: DataFrame) -> DataFrame:
    """Assign each row to sub-buckets by segment. Its `rest` is `growth` characters longer than an indexed name's."""
    remainder, length_diff, segment, shift = (
        F.col(name) for name in ("rest", "growth", "segment", "shift")
    )
    alignments = F.array(
        *(
            F.struct(F.lit(a).alias("segment"), F.lit(b).alias("shift"))
            for a, b in _SEGMENT_SHIFTS
        )
    )
    exploded_df = df.select("*", F.inline(alignments)).filter(
        (segment != 1) | (length_diff - shift <= 1)
    )

    base_start, base_end = (
        integer_divide(n * (F.length(remainder) - length_diff), _NUM_SEGMENTS).cast(
            "int"
        )
        for n in (segment, segment + 1)
    )
    start = (
        base_start
        + F.when(segment == _NUM_SEGMENTS - 1, length_diff).otherwise(shift)
        + 1
    )
    size = base_end - base_start
    updated_columns = {
        "bucket": F.xxhash64("bucket", segment, F.substr(remainder, start, size)),
        "rest": F.overlay(remainder, F.lit(""), start, size),
        "is_resident": F.col("is_resident") & (shift == 0),
    }
    return exploded_df.withColumns(updated_columns).drop("segment", "shift")


def _compare_within_buckets(df: DataFrame) -> DataFrame:
    """Compare each row with the indexed names in its bucket and return the distinct matching pairs."""
    indexed_names = df.filter("is_resident").select(
        "bucket", F.struct("block", "seq", "name").alias("other")
    )
    # Force a sort-merge join: Spark's size estimate ignores bucket splitting, so a broadcast is unsafe.
    candidates = df.join(indexed_names.hint("merge"), "bucket")
    seq, other_seq = F.col("seq"), F.col("other.seq")
    distance = F.levenshtein("name", "other.name", _MAX_EDIT_DISTANCE)
    # Equal-length pairs appear in both orders, so compare only one. The block check guards against hash collisions.
    should_compare = ((F.col("growth") > 0) | (seq < other_seq)) & (
        F.col("block") == F.col("other.block")
    )
    is_match = F.when(should_compare, distance) > 0
    pair_columns = (
        F.least(seq, other_seq).alias("seq_a"),
        F.greatest(seq, other_seq).alias("seq_b"),
    )
    return (
        candidates.filter(is_match)
        .select(*pair_columns, distance.alias("distance"))
        .distinct()
    )
