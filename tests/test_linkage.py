"""Typo pairs, connected components and clusters against brute force. All people here are made up for the tests."""

from itertools import combinations, pairwise
from random import Random

import pytest

from maskline.linkage.clusters import assign_clusters
from maskline.linkage.components import connected_components
from maskline.linkage.typos import find_near_duplicate_pairs, find_similar_names
from tests.builders import make_df, make_person, make_typed_df
from tests.comparison import collect_sorted_rows


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for index, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[index + 1] + 1,
                    prev_row[index] + (left_char != right_char),
                )
            )
    return row[-1]


def brute_force_close_pairs(names: list[str]) -> list[tuple]:
    distances = (
        (a, b, edit_distance(names[a], names[b]))
        for a, b in combinations(range(len(names)), 2)
    )
    return [pair for pair in distances if pair[2] <= 2]


def generate_misspellings(seed: int) -> list[str]:
    """Generate variants of random names of varying length, each at most three edits from its original."""
    rng = Random(seed)
    alphabet = "abcé😀"
    names = set()
    for length in (0, 1, 2, 3, 5, 8, 13, 31):
        original = rng.choices(alphabet, k=length)
        for _ in range(30):
            name = list(original)
            for _ in range(rng.randrange(4)):
                start = rng.randrange(len(name) + 1)
                name[start : start + rng.randrange(2)] = rng.choices(
                    alphabet, k=rng.randrange(2)
                )
            names.add("".join(name))
    return sorted(names)


@pytest.mark.parametrize("seed, crowd", [(3, 1), (4, 4), (6, 12), (9, 1_000)])
def test_finds_all_similar_names_regardless_of_bucket_splitting(spark, seed, crowd):
    names = generate_misspellings(seed)
    names_df = make_df(
        spark,
        [(1, seq, name) for seq, name in enumerate(names)],
        "block int, seq int, name string",
    )
    assert collect_sorted_rows(
        find_similar_names(names_df, crowd)
    ) == brute_force_close_pairs(names)


def test_finds_all_near_duplicates_in_large_birthday_block(spark):
    names = generate_misspellings(1)
    records = [
        make_person(lastname=name, birthday=["1970-01-01", "1970-1-1"][len(name) % 2])
        for name in names
    ]
    excluded_records = [
        make_person(lastname=names[5].upper(), birthday="1970-01-01"),
        make_person(lastname=names[5]),
    ]
    assert collect_sorted_rows(
        find_near_duplicate_pairs(make_typed_df(spark, records + excluded_records))
    ) == brute_force_close_pairs(names)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(5)
    edges = [
        *pairwise(range(300)),
        *pairwise(rng.sample(range(1_000, 1_200), 200)),
        *((2_999, leaf) for leaf in range(2_000, 2_400)),
        *((rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(150)),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        collect_sorted_rows(
            connected_components(make_df(spark, edges, "a bigint, b bigint"))
        )
        == expected
    )


def test_clusters_link_transitively_but_ignore_placeholders_and_short_phones(spark):
    linked_records = [
        make_person(email="a@mail.example", phone="111 1111"),
        make_person(email="b@mail.example", phone="111-1111"),
        make_person(email="B@mail.example", phone="222 2222"),
        make_person(email="broken", phone="2222222"),
    ]
    placeholder_records = [
        make_person(
            email="none@mail.example", phone="123456", birthday=f"199{year}-01-01"
        )
        for year in range(6)
    ]
    household_records = [
        make_person(email="home@mail.example", birthday=birthday)
        for birthday in [*"abcde", None]
    ]
    clusters = collect_sorted_rows(
        assign_clusters(
            make_typed_df(
                spark, linked_records + placeholder_records + household_records
            )
        )
    )
    assert [cluster for _, cluster in clusters] == [0] * 4 + list(range(4, 10)) + [
        10
    ] * 6
