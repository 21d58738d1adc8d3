"""Test top-k search against a brute-force reference."""

import math
from itertools import zip_longest
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from maskline.llm import queries, queries_sql, top_k
from maskline.llm.top_k import quantize, search_top_k
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import documents, fetch_sql_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"
METRIC_TERMS = {
    "inner_product": lambda x, y: x * y,
    "euclidean": lambda x, y: -((x - y) ** 2),
}


def brute_force_top_k(rows: list[tuple], metric: str, k: int) -> list[tuple]:
    vectors = {
        i: [math.floor(1024 * x) for x in embedding] for i, embedding in sorted(rows)
    }
    results = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 20 == 0):
        pairs = {
            i: zip_longest(vectors[query_id], candidate, fillvalue=0)
            for i, candidate in vectors.items()
            if i != query_id
        }
        ranked = sorted(
            (-sum(METRIC_TERMS[metric](x, y) for x, y in components), i)
            for i, components in pairs.items()
        )
        results += [
            (query_id, rank, vec_id, -cost)
            for rank, (cost, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def search(spark, rows: list[tuple], **options) -> list[tuple]:
    vectors_df = quantize(documents(spark, rows, EMBEDDINGS_SCHEMA))
    return collect_sorted_rows(
        search_top_k(
            vectors_df, vectors_df.filter(F.col("vec_id") % 20 == 0), **options
        )
    )


def search_tile(
    points: np.ndarray, num_queries: int, metric: str, floor=None, floor_id=None
) -> list[tuple]:
    """Search a single shard of `points`, using the first `num_queries` points as queries."""
    floor_columns = {
        "floor": pa.array([floor] * num_queries, pa.int64()),
        "floor_id": pa.array([floor_id] * num_queries, pa.int64()),
    }
    shard = pa.table({"vec_id": range(len(points)), "vector": points.tolist()})
    query_block = pa.table(
        {
            "query_id": range(num_queries),
            "vector": points[:num_queries].tolist(),
            **floor_columns,
        }
    )
    return list(
        zip(
            *top_k._search_tile(shard, query_block, points.shape[1], 10, metric)
            .to_pydict()
            .values()
        )
    )


@pytest.mark.parametrize("metric", METRIC_TERMS)
def test_matches_brute_force_across_shards_blocks_and_ties(
    spark, as_on_a_cluster, metric
):
    rng = Random(0)
    rows = [
        (n, [rng.randint(-40, 40) / 4096 for _ in range(3)] if n % 3 else [2**-7] * 3)
        for n in range(1_500)
    ]
    rows += [
        (-20, [0.0] * 3),
        (-40, []),
        (-60, [0.5]),
        (-1, [0.0, 0.0, 0.0, 1.0]),
        rows[20],
        (40, [1.0] * 3),
    ]
    invalid_rows = [
        (None, [9.0] * 3),
        (-80, None),
        (-2, [9.0, None]),
        (-3, [9.0, math.nan]),
        (-100, [-math.inf]),
    ]
    actual = search(
        spark,
        rows + invalid_rows,
        k=7,
        metric=metric,
        shard_values=2_000,
        block_values=120,
    )
    assert actual == brute_force_top_k(rows, metric, 7)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(0, [1.0])],
        [(0, [1.0]), (1, [-0.001]), (2, [0.5])],
        [(1, [1.0]), (2, [1.0])],
    ],
)
def test_returns_fewer_than_k_results_with_few_vectors_or_no_queries(spark, rows):
    assert search(spark, rows) == brute_force_top_k(rows, "inner_product", 10)


def test_scores_saturate_instead_of_overflowing(spark):
    rows = [
        (0, [2.0**30, 2.0**30, 1.0]),
        (1, [2.0**30, -(2.0**30), 1.0]),
        (2, [3e38] * 3),
        (3, [-(2.0**30)]),
    ]
    assert search(spark, rows) == [
        (0, 1, 2, 2**63 - 1),
        (0, 2, 1, 2**20),
        (0, 3, 3, -(2**63)),
    ]


@pytest.mark.parametrize("metric", METRIC_TERMS)
def test_bounding_boxes_and_score_floor_prune_most_of_tree(monkeypatch, metric):
    points = np.random.default_rng(0).integers(-1000, 1000, (50_000, 3))
    scored_counts = []
    score_fn = top_k._scores
    monkeypatch.setattr(
        top_k,
        "_scores",
        lambda *args: scored_counts.append(len(args[1])) or score_fn(*args),
    )
    assert (
        len(search_tile(points, 1, metric)) == 10
        and sum(scored_counts) < len(points) / 20
    )
    scored_counts.clear()
    assert (
        search_tile(points, 1, metric, floor=10**9, floor_id=0) == []
        and scored_counts == []
    )


@pytest.mark.parametrize("metric", METRIC_TERMS)
@pytest.mark.parametrize(
    "width, spread", [(1, 3), (4, 2), (40, 1000), (3, 2**24), (3, 2**29)]
)
def test_deep_tree_search_matches_brute_force(metric, width, spread):
    points = np.random.default_rng(width).integers(-spread, spread, (3_000, width))
    expected = []
    for query_id, query in enumerate(points[:40]):
        scores = METRIC_TERMS[metric](points, query).sum(axis=1).tolist()
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )
        expected += [(query_id, vec_id, -cost) for cost, vec_id in ranked[:10]]
    assert search_tile(points, 40, metric) == expected


def test_ties_with_score_floor_are_kept_only_for_smaller_ids():
    assert search_tile(
        np.ones((2_000, 2), int), 1, "inner_product", floor=2, floor_id=3
    ) == [(0, 1, 2), (0, 2, 2)]


def test_matches_brute_force_across_multiple_shard_batches(spark):
    rng = Random(1)
    rows = [(n, [rng.randint(-9, 9) / 1024 for _ in range(2)]) for n in range(400)]
    assert search(spark, rows, shard_values=12) == brute_force_top_k(
        rows, "inner_product", 10
    )


def test_query_matches_reference_sql(spark, medium_dir):
    expected = fetch_sql_rows(queries_sql.NEAREST_EMBEDDINGS, medium_dir)
    assert (
        collect_sorted_rows(queries.nearest_embeddings(spark, medium_dir)) == expected
    )
