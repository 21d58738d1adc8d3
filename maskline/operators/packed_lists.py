"""Serialize and parse lists of counts in the report's single-line format, 'key:count; key:count'."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATOR = "; "
_TRAILING_COUNT_PATTERN = r":([0-9]{1,18})\z"


def packed(entries: Column, key_field: str, count_field: str) -> Column:
    """Serialize an array of structs to a delimited string, preserving order. Return null for an empty array."""
    items = F.transform(
        entries,
        lambda entry: F.concat(
            entry[key_field], F.lit(":"), entry[count_field].cast("string")
        ),
    )
    return F.when(F.size(entries) > 0, F.array_join(items, SEPARATOR))


def pack_counts(df: DataFrame, group_cols: Sequence[str], key_col: str) -> DataFrame:
    """Count each group's rows per non-null `key_col` and serialize the counts, sorted by key, as `packed`."""
    counts_df = (
        df.filter(F.col(key_col).isNotNull()).groupBy(*group_cols, key_col).count()
    )
    entries_df = counts_df.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(F.struct(key_col, "count"))).alias("entries")
    )
    return entries_df.select(
        *group_cols, packed(F.col("entries"), key_col, "count").alias("packed")
    )


def unpack_counts(df: DataFrame, packed_col: str = "packed") -> DataFrame:
    """Explode each packed list into one row per entry, with `list_position` (1-based), `item` and `item_count`.

    The count follows the entry's last colon, so a key may contain colons. An entry without a count, which occurs
    when a key contains the separator, is returned unchanged with a null count.
    """
    other_cols = [name for name in df.columns if name != packed_col]
    exploded_df = df.select(
        *other_cols,
        F.posexplode(F.split(packed_col, SEPARATOR)).alias("index", "piece"),
    )
    return exploded_df.select(
        *other_cols,
        (F.col("index") + 1).cast("long").alias("list_position"),
        F.regexp_replace("piece", _TRAILING_COUNT_PATTERN, "").alias("item"),
        F.regexp_extract("piece", _TRAILING_COUNT_PATTERN, 1)
        .try_cast("long")
        .alias("item_count"),
    )
