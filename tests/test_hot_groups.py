"""Tests that skew-aware operators match plain sorts and joins while spreading hot keys across partitions."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from maskline.operators.ordering import (
    with_global_row_number,
    with_running_total,
    with_group_positions,
)
from maskline.operators.ranking import rank_groups, top_n_with_ties
from maskline.operators.skew import (
    repartition_with_salt,
    find_hot_keys,
    salted_lookup_join,
)
from maskline.session import session_settings
from tests.builders import make_df
from tests.comparison import collect_sorted_rows

SCHEMA = "key string, seq bigint, value int"


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark):
    """Disable auto-broadcast joins and AQE partition coalescing so small inputs stay spread across partitions."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


def generate_random_rows(keys: list) -> list[tuple]:
    rng = Random(3)
    seqs = rng.sample(range(-(2**61), 2**61), 3_000)
    return [(rng.choice(keys), seq, rng.choice([None, 1, 2, 3])) for seq in seqs]


UNIFORM_ROWS = generate_random_rows([f"key{i}" for i in range(60)])
SKEWED_ROWS = generate_random_rows(
    ["hot"] * 100 + [None] * 50 + [f"key{i}" for i in range(50)]
)


def test_find_hot_keys_returns_only_keys_above_per_task_threshold(spark):
    assert find_hot_keys(make_df(spark, UNIFORM_ROWS, SCHEMA), ["seq"]) == {}
    assert len(find_hot_keys(make_df(spark, SKEWED_ROWS, SCHEMA), ["key"])) == 2


def test_row_numbers_are_contiguous_across_partitions(spark):
    numbered_df = with_global_row_number(
        make_df(spark, UNIFORM_ROWS, SCHEMA), ["key", "seq"], "id", start=2**40
    )
    assert collect_sorted_rows(numbered_df, "id", "key", "seq") == [
        (2**40 + n, *row[:2]) for n, row in enumerate(sorted(UNIFORM_ROWS))
    ]
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1


def test_running_totals_accumulate_across_partitions(spark):
    rows = sorted((seq, value or 0) for _, seq, value in UNIFORM_ROWS)
    expected, running_total = [], 0
    for seq, value in rows:
        expected.append((seq, running_total))
        running_total += value
    totals_df = with_running_total(
        make_df(spark, rows[::-1], "seq bigint, value int"), ["seq"], "value", "before"
    )
    assert collect_sorted_rows(totals_df, "seq", "before") == expected


@pytest.mark.parametrize("rows", [UNIFORM_ROWS, SKEWED_ROWS], ids=["even", "skewed"])
def test_group_positions_match_per_group_sort(spark, rows):
    expected = []
    for key in {row[0] for row in rows}:
        group = [
            {"seq": seq, "value": value}
            for seq, value in sorted(row[1:] for row in rows if row[0] == key)
        ]
        for index, (prev_entry, entry, next_entry) in enumerate(
            zip([None, *group], group, [*group[1:], None])
        ):
            expected.append(
                (entry["seq"], index + 1, len(group), group[0], prev_entry, next_entry)
            )
    positions_df = with_group_positions(
        make_df(spark, rows, SCHEMA), ["key"], ["seq"], carry=["value"]
    )
    assert collect_sorted_rows(
        positions_df, "seq", "position", "group_size", "first", "previous", "next"
    ) == sorted(expected)


def test_salted_lookup_join_is_null_safe_and_spreads_hot_keys(spark):
    lookup = {"hot": 1, None: 2, "key7": 3, "unused": 4}
    joined_df = salted_lookup_join(
        make_df(spark, SKEWED_ROWS, SCHEMA),
        make_df(spark, lookup.items(), "key string, fact int"),
        ["key"],
        ["seq"],
    )
    assert collect_sorted_rows(joined_df, "seq", "fact") == sorted(
        (seq, lookup.get(key)) for key, seq, _ in SKEWED_ROWS
    )
    key_partitions = collect_sorted_rows(
        joined_df.select("key", F.spark_partition_id())
    )
    assert len({partition for key, partition in key_partitions if key == "hot"}) >= 4


def test_repartition_with_salt_spreads_only_hot_keys(spark):
    repartitioned_df = repartition_with_salt(
        make_df(spark, SKEWED_ROWS, SCHEMA), ["key"], ["seq"]
    )
    partitions_per_key = Counter(
        key
        for key, _ in set(
            collect_sorted_rows(repartitioned_df.select("key", F.spark_partition_id()))
        )
    )
    assert min(partitions_per_key.pop("hot"), partitions_per_key.pop(None)) >= 4
    assert set(partitions_per_key.values()) == {1}


@pytest.mark.parametrize(
    "sizes, ranks", [([5, 4, 3, 3, 1], [1, 2, 3, 3, 5]), ([5, 5, 5, 4], [1, 1, 1, 4])]
)
def test_ties_share_a_rank_and_leave_gaps(spark, sizes, ranks):
    groups_df = make_df(spark, enumerate(sizes), "name int, size bigint")
    assert collect_sorted_rows(
        rank_groups(groups_df, "size", "rank"), "name", "rank"
    ) == list(enumerate(ranks))
    top_df = top_n_with_ties(groups_df, [], [F.desc("size")], 3, "rank")
    assert collect_sorted_rows(top_df, "rank") == [
        (rank,) for rank in ranks if rank <= 3
    ]
