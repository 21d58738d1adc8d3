"""Profiling of masked data: row counts, distinct counts, most frequent values, and drift between two loads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maskline.functions.counts import total
from maskline.operators.ranking import top_n_per_group, top_n_with_ties
from maskline.operators.reshaping import unpivot_fields, create_label_rows
from maskline.operators.skew import join_null_safe
from maskline.schemas import ATTRIBUTES
from maskline.sources.scratch import stash

TOP_COUNT = 5

# Maps each column to the name of its frequency list in the profile.
_PROFILE_LIST_NAMES = {
    "country": "most_common_countries",
    "age_group": "age_group_distribution",
    "email_provider": "top_email_providers",
}
_TOP_N_LISTS = (_PROFILE_LIST_NAMES["country"], _PROFILE_LIST_NAMES["email_provider"])


def value_counts(
    df: DataFrame, fields: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rows per value of each field in one scan, returning `field`, `item` (including null) and `item_count`."""
    unpivoted = unpivot_fields(
        df, {name: F.col(name) for name in fields}, group_cols, value="item"
    )
    return unpivoted.groupBy(*group_cols, "field", "item").agg(
        F.count("*").alias("item_count")
    )


def distinct_counts(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row with each field's exact number of distinct non-null values."""
    return df.agg(*(F.count_distinct(name).alias(name) for name in fields))


def get_top_values(
    counts: DataFrame, group_cols: Sequence[str] = (), n: int = TOP_COUNT
) -> DataFrame:
    """Return each field's top `n` non-null items from `value_counts`, with `list_position`. Ties are broken by item."""
    order_by = [F.col("item").isNull(), F.desc("item_count"), "item"]
    return top_n_per_group(
        counts, [*group_cols, "field"], order_by, n, "list_position"
    ).filter(F.col("item").isNotNull())


def profile(persons: DataFrame, top_n: int = TOP_COUNT) -> DataFrame:
    """Profile the table in one scan, returning rows of `metric`, `item`, `item_count` and `list_position`."""
    field, item, item_count, metric = (
        F.col(name) for name in ("field", "item", "item_count", "metric")
    )
    zero_counts = create_label_rows(
        persons.sparkSession, "field", ATTRIBUTES
    ).withColumn("item_count", F.lit(0))
    counts = value_counts(persons, ATTRIBUTES).unionByName(
        zero_counts, allowMissingColumns=True
    )

    def build_entry(metric_name: Column, item_name: Column, amount: Column) -> Column:
        return F.struct(
            metric_name.alias("metric"),
            item_name.alias("item"),
            amount.cast("long").alias("amount"),
        )

    entries = F.array(
        build_entry(
            F.when(field == ATTRIBUTES[0], "total_records"), F.lit("all"), item_count
        ),
        build_entry(F.lit("unique_values"), field, item.isNotNull()),
        build_entry(
            F.coalesce(
                *(
                    F.when(field == name, title)
                    for name, title in _PROFILE_LIST_NAMES.items()
                )
            ),
            item,
            item_count,
        ),
    )
    metrics = counts.select(F.inline(entries)).dropna().groupBy("metric", "item")
    metrics = metrics.agg(F.sum("amount").alias("item_count"))

    # Metrics without a top-N limit have a null sort key, so all their rows tie at rank 1.
    sort_key = F.when(metric.isin(*_TOP_N_LISTS), F.struct(-item_count, item))
    top_items = top_n_with_ties(metrics, ["metric"], [sort_key], top_n, "_rank")
    position = (
        F.row_number()
        .over(Window.partitionBy("metric").orderBy(item_count.desc(), item))
        .cast("long")
    )
    is_list = metric.isin(*_PROFILE_LIST_NAMES.values())
    return top_items.select(
        metric, item, item_count, F.when(is_list, position).alias("list_position")
    )


def build_profile_document(profile_df: DataFrame) -> dict:
    """Collect the output of `profile` into a nested dict, preserving the order of each list."""
    document = {
        name: {}
        for name in ("total_records", "unique_values", *_PROFILE_LIST_NAMES.values())
    }
    for row in sorted(
        profile_df.collect(), key=lambda row: (row.list_position or 0, row.item)
    ):
        document[row.metric][row.item] = row.item_count
    return {**document, "total_records": document["total_records"]["all"]}


def profile_by(persons: DataFrame, group_col: str, fields: Sequence[str]) -> DataFrame:
    """Return each field's most frequent items, `distinct_values` and `group_rows` for each value of `group_col`."""
    counts = value_counts(persons, fields, [group_col])
    group_stats = counts.groupBy(group_col, "field").agg(
        F.count("item").alias("distinct_values"),
        F.sum("item_count").alias("group_rows"),
    )
    return join_null_safe(
        get_top_values(counts, [group_col]), group_stats, [group_col, "field"], "inner"
    )


def compute_drift(
    old_df: DataFrame, new_df: DataFrame, fields: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Compare each field's distribution between two tables. `distance` is the total variation distance."""
    combined = old_df.select(*fields, F.lit(False).alias("is_new")).unionByName(
        new_df.select(*fields, F.lit(True).alias("is_new"))
    )
    unpivoted = unpivot_fields(
        combined, {name: F.col(name) for name in fields}, ["is_new"]
    )
    count_exprs = (
        F.count_if(~F.col("is_new")).alias("old"),
        F.count_if("is_new").alias("new"),
    )
    counts = stash(unpivoted.groupBy("field", "value").agg(*count_exprs))
    # Safe to broadcast: one row per field.
    totals = F.broadcast(
        counts.groupBy("field").agg(
            total("old").alias("old_rows"), total("new").alias("new_rows")
        )
    )
    field_labels = create_label_rows(old_df.sparkSession, "field", fields)
    counts = counts.join(totals, "field").unionByName(
        field_labels, allowMissingColumns=True
    )

    in_old, in_new = (
        F.col("value").isNotNull() & (F.col(side) > 0) for side in ("old", "new")
    )
    share_diff = F.abs(
        F.try_divide("old", "old_rows") - F.try_divide("new", "new_rows")
    )
    return counts.groupBy("field").agg(
        F.count_if(in_old).alias("old_distinct"),
        F.count_if(in_new).alias("new_distinct"),
        F.count_if(in_new & ~in_old).alias("added_values"),
        F.count_if(in_old & ~in_new).alias("dropped_values"),
        F.when(F.sum(share_diff) > 2, 1.0)
        .otherwise(F.sum(share_diff) / 2)
        .alias("distance"),
    )
