"""Tests for the Jaccard join and its T-occurrence search against a brute-force all-pairs reference."""

from collections import Counter
from itertools import accumulate, combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from maskline.linkage.components import connected_components
from maskline.llm import jaccard_join, queries, queries_sql
from maskline.llm.divide_skip import InvertedIndex, merge_skip
from maskline.llm.jaccard_join import (
    SimilarityConfig,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    documents,
    generate_text,
    fetch_sql_rows,
    drop_null_ids,
)

SETS_STRATEGY = st.lists(
    st.sets(st.integers(0, 25), min_size=1), min_size=1, max_size=12
)
HYPOTHESIS_SETTINGS = settings(max_examples=300, deadline=None, derandomize=True)


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate near-duplicates by editing earlier texts, producing match chains and pairs just below the threshold."""
    rng = Random(seed)
    texts = [
        generate_text(seed + n, rng.choice([3, 9, 40, 90])).split() for n in range(8)
    ]
    for _ in range(250):
        words = list(rng.choice(texts))
        start = rng.randrange(len(words) + 1)
        words[start : start + rng.randint(0, 2)] = (
            generate_text(rng.random(), rng.randint(0, 2)).upper().split()
        )
        texts.append(words)
    return list(zip(rng.sample(range(10**12), len(texts)), map(" ".join, texts)))


def shingles_by_id(rows: list[tuple], width: int = 5) -> dict[int, frozenset]:
    def extract_shingles(words: list[bytes]) -> frozenset:
        return frozenset(
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        )

    return {
        i: extract_shingles(text.lower().split())
        for i, text in sorted((i, (t or "").encode()) for i, t in drop_null_ids(rows))
    }


def brute_force_similar_pairs(
    sets: dict[int, frozenset], min_percent: int = 75
) -> list[tuple]:
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    pairs = (
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in overlaps
        if overlap
    )
    return [pair for pair in pairs if 100 * pair[2] >= min_percent * pair[3]]


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    shingle_sets = shingles_by_id(rows)
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b, *_ in brute_force_similar_pairs(shingle_sets):
        merged = clusters[a] | clusters[b]
        clusters |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(clusters[doc_id]))
        for doc_id in sorted(shingle_sets)
    ]


@HYPOTHESIS_SETTINGS
@given(SETS_STRATEGY, st.integers(1, 6))
def test_merge_skip_matches_brute_force_counts(posting_lists, min_count):
    postings = [
        set_id for posting_list in posting_lists for set_id in sorted(posting_list)
    ]
    offsets = list(accumulate(map(len, posting_lists), initial=0))
    expected = sorted(
        entry for entry in Counter(postings).items() if entry[1] >= min_count
    )
    assert list(merge_skip(postings, offsets, min_count)) == expected


@HYPOTHESIS_SETTINGS
@given(SETS_STRATEGY, st.sets(st.integers(0, 30)), st.integers(1, 9))
def test_divide_skip_matches_set_intersection(sets, query, min_overlap):
    set_ids = np.arange(len(sets))
    thresholds = min_overlap + set_ids % 3
    eligible = set_ids % 5 > 0
    matches = InvertedIndex([np.array(list(tokens)) for tokens in sets]).search(
        np.array(list(query), int), thresholds, eligible
    )
    assert matches == [
        (n, len(sets[n] & query))
        for n in set_ids[eligible]
        if len(sets[n] & query) >= thresholds[n]
    ]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(3, 50, 600)],
    ids=["whole blocks", "sliced blocks"],
)
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, similarity):
    rows = generate_near_duplicates(1)
    shingle_sets = shingles_by_id(rows, similarity.width)
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingle_sets.items(), reverse=True)
    }
    exact_pairs = [
        (canonical_ids[shingles], i, len(shingles), len(shingles))
        for i, shingles in shingle_sets.items()
        if shingles and canonical_ids[shingles] != i
    ]
    similar_pairs = brute_force_similar_pairs(
        {doc_id: shingles for shingles, doc_id in canonical_ids.items()},
        similarity.min_percent,
    )
    assert exact_pairs and collect_sorted_rows(
        find_similar_pairs(documents(spark, rows), similarity)
    ) == sorted(exact_pairs + similar_pairs)


@pytest.mark.parametrize(
    "slice_shingles", [200_000, 400], ids=["whole blocks", "sliced blocks"]
)
def test_groups_match_brute_force_connected_components(
    spark, as_on_a_cluster, slice_shingles
):
    threshold_docs = [
        (10, "a b c d e f g"),
        (11, "A b\tc\nd e f g h"),
        (12, "i j k l m n"),
        (13, "i j k l m n o"),
    ]
    short_docs = [
        (20, "É b"),
        (21, "é b"),
        (22, " é  B "),
        (23, "é b é b é b é b é b"),
        (24, "x"),
        (24, "é b"),
    ]
    rows = [
        *generate_near_duplicates(2),
        *threshold_docs,
        *short_docs,
        *EDGE_CASE_ROWS,
        (30, VERY_LONG_TEXT[300_000:]),
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(slice_shingles=slice_shingles)
    )
    assert collect_sorted_rows(groups_df) == brute_force_clusters(rows)


def test_large_near_duplicate_group_produces_few_edges(spark):
    words = generate_text(3, 120).split()
    rows = [
        (n, " ".join([*words[: n % 120], f"edit{n}", *words[n % 120 + 1 :]]))
        for n in range(2_000)
    ]
    _, _, edges_df = jaccard_join._run_similarity_join(
        documents(spark, rows),
        SimilarityConfig(slice_shingles=20_000),
        every_link=False,
    )
    edges = collect_sorted_rows(edges_df, "a", "b")
    assert len(edges) < 10 * len(rows) and {
        doc_id for edge in edges for doc_id in edge
    } == set(range(len(rows)))


def test_excerpts_of_heavily_duplicated_text_do_not_cause_pair_explosion(spark):
    words = generate_text(4, 120).split()
    near_duplicates = [
        (n, " ".join([*words[: n % 120], f"edit{n}", *words[n % 120 + 1 :]]))
        for n in range(2_000)
    ]
    excerpts = [
        (2_000 + start, " ".join(words[start : start + 70])) for start in (0, 25, 50)
    ]
    docs_df = documents(spark, near_duplicates + excerpts)
    _, _, edges_df = jaccard_join._run_similarity_join(
        docs_df, SimilarityConfig(slice_shingles=10_000), every_link=False
    )
    edges = collect_sorted_rows(edges_df, "a", "b")
    assert len(edges) < 10 * len(near_duplicates)
    assert collect_sorted_rows(
        connected_components(make_df(spark, edges, "a bigint, b bigint"))
    ) == [(n, 0) for n, _ in near_duplicates[1:]]


def test_anchor_reassignment_preserves_connectivity(
    spark, as_on_a_cluster, monkeypatch
):
    words = generate_text(4, 120).split()
    near_duplicates = [
        (100 + n, " ".join([*words[: n % 120], f"edit{n}", *words[n % 120 + 1 :]]))
        for n in range(360)
    ]
    # Each excerpt matches the adjacent excerpts, but none of the full-length near-duplicates.
    excerpts = [
        (start, " ".join(words[start : start + 70])) for start in range(0, 51, 5)
    ]
    reassignments = []
    original_moved_anchors = jaccard_join._moved_anchors
    monkeypatch.setattr(
        jaccard_join,
        "_moved_anchors",
        lambda unmatched_df: reassignments.append(original_moved_anchors(unmatched_df))
        or reassignments[-1],
    )
    groups_df = find_near_duplicate_groups(
        documents(spark, near_duplicates + excerpts),
        SimilarityConfig(slice_shingles=5_000),
    )
    assert collect_sorted_rows(groups_df) == brute_force_clusters(
        near_duplicates + excerpts
    )
    assert not reassignments[0].isEmpty()


def test_empty_input_returns_no_groups(spark):
    assert collect_sorted_rows(find_near_duplicate_groups(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, medium_dir):
    expected = fetch_sql_rows(queries_sql.NEAR_DUPLICATE_GROUPS, medium_dir)
    assert (
        collect_sorted_rows(queries.near_duplicate_components(spark, medium_dir))
        == expected
    )
