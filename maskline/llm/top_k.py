"""Exact top-k search over integer vectors, using one KD-tree per shard.

Vectors are hash-partitioned into shards and queries into blocks, and a task searches one shard for one block. Shards
are searched in rounds that grow eightfold. A query's current kth result is a lower bound that prunes the trees in the
next round, so a round yields about 7 * k rows per query regardless of how many shards it covers.

Extra columns are ignored. The result is empty if there are no vectors or no queries.
"""

import math
from collections.abc import Iterable
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maskline.llm.arrays import (
    lookup_sorted,
    offsets_of,
    row_indices,
    positions_in_row,
    run_start_mask,
)
from maskline.sources.scratch import materialize_as_parquet

Metric = Literal["inner_product", "euclidean"]

_LEAF_SIZE = 256
_ROUND_GROWTH_FACTOR = 8
# Queries traverse a tree in batches that hold at most this many bounds and scores.
_QUERY_BATCH_VALUES = 2**20
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_SEARCH_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(("query_id", "vec_id", "score"), pa.int64())
)


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return `vec_id` and `vector`: floor(scale * x) for each component x of `embedding`, clamped to the long range.

    Drops rows with a null id, and vectors that are null or contain a null, NaN or infinity.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vector = F.transform(components, lambda x: F.floor(x * scale))
    valid_embeddings = embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    metric: Metric = "inner_product",
    shard_values: int = 2**19,
    block_values: int = 2**18,
) -> DataFrame:
    """Return up to `k` top-scoring vectors per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs use the output schema of `quantize`. The score is the inner product or the negated squared distance,
    clamped to the long range. Ties go to the smaller `vec_id`, and a query never matches its own id. Shorter vectors
    are zero-padded. Rows are deduplicated by id, keeping the lexicographically greatest vector.

    `shard_values` and `block_values` set how many vector and query components, respectively, one task holds.
    """
    if metric not in ("inner_product", "euclidean"):
        raise ValueError(f"Unknown metric: {metric}")
    if k < 1:
        raise ValueError("A search must ask for one vector at least.")
    vectors, queries = vectors.select("vec_id", "vector"), queries.groupBy(
        F.col("vec_id").alias("query_id")
    )
    queries = materialize_as_parquet(queries.agg(F.max("vector").alias("vector")))
    (vector_count, vector_width), (query_count, query_width) = (
        df.agg(F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))).first()
        for df in (vectors, queries)
    )
    width = max(vector_width, query_width)
    num_shards = vector_count * width // shard_values + 1
    num_blocks = query_count * width // block_values + 1
    vectors = vectors.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.lit(num_shards)).cast("int")
    )
    queries = queries.withColumn(
        "block", F.pmod(F.xxhash64("query_id"), F.lit(num_blocks)).cast("int")
    )

    def search_shards(first: int, last: int, bounded_queries: DataFrame) -> DataFrame:
        tile_vectors = vectors.filter(F.col("shard").between(first, last))
        tile_vectors = tile_vectors.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        tile_queries = bounded_queries.withColumn(
            "shard", F.explode(F.sequence(F.lit(first), F.lit(last)))
        )
        tiles = tile_vectors.groupBy("shard", "block").cogroup(
            tile_queries.groupBy("shard", "block")
        )
        schema = "query_id bigint, vec_id bigint, score bigint"
        return tiles.applyInArrow(
            lambda shard, block: _search_tile(shard, block, width, k, metric), schema
        )

    no_bound = F.lit(None).cast("long")
    top_k = _select_top_k(
        search_shards(
            0, 0, queries.withColumns({"floor": no_bound, "floor_id": no_bound})
        ),
        k,
    )
    next_shard = 1
    while next_shard < num_shards:
        top_k = materialize_as_parquet(top_k)
        end_shard = min(_ROUND_GROWTH_FACTOR * next_shard, num_shards)
        lower_bounds = top_k.filter(F.col("rank") == k).selectExpr(
            "query_id", "score AS floor", "vec_id AS floor_id"
        )
        candidates = search_shards(
            next_shard, end_shard - 1, queries.join(lower_bounds, "query_id", "left")
        )
        top_k = _select_top_k(top_k.drop("rank").unionByName(candidates), k)
        next_shard = end_shard
    return top_k


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class KDTree:
    """A balanced KD-tree with a tight bounding box per node. Inner nodes split their widest dimension at the median.

    Node n has children 2n + 1 and 2n + 2. Points are identified by row index, and ties go to the smaller index.
    """

    def __init__(self, points: np.ndarray, leaf_size: int = _LEAF_SIZE):
        self.inner_nodes = 2 ** ((len(points) - 1) // leaf_size).bit_length() - 1
        node_rows = [np.arange(len(points))]
        for node in range(self.inner_nodes):
            node_points = points[node_rows[node]]
            mid = len(node_rows[node]) // 2
            order = np.argpartition(
                node_points[:, np.argmax(np.ptp(node_points, axis=0))], mid
            )
            node_rows += np.split(node_rows[node][order], [mid])
        self.low = np.array([points[rows].min(axis=0) for rows in node_rows])
        self.high = np.array([points[rows].max(axis=0) for rows in node_rows])
        self.least_rows = np.array([rows.min() for rows in node_rows])
        self.leaves = [(rows, points[rows]) for rows in node_rows[self.inner_nodes :]]

    def search(
        self,
        queries: np.ndarray,
        self_rows: np.ndarray,
        scores: np.ndarray,
        rows: np.ndarray,
        metric: Metric,
    ) -> None:
        """Update each query's top-k `scores` and `rows` in place, keeping them sorted by descending score.

        Uses best-first search: at each step, a query expands the frontier node with the highest upper bound, or
        prunes it if it cannot beat the kth result. Each query has its own traversal order, and queries that reach
        the same leaf in a step share one matrix multiplication.
        """
        frontier = np.full((len(queries), len(self.low)), -math.inf, queries.dtype)
        active = np.arange(len(queries))
        frontier[:, 0] = self._bounds(np.zeros_like(active), queries, metric)
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            bounds, frontier[active, nodes] = frontier[active, nodes], -math.inf
            is_active = (bounds > -math.inf) & (bounds >= scores[active, -1])
            expand = is_active & _ranks_higher(
                bounds, self.least_rows[nodes], scores[active, -1], rows[active, -1]
            )
            at_inner = expand & (nodes < self.inner_nodes)
            at_leaf = expand & (nodes >= self.inner_nodes)
            for children in (2 * nodes[at_inner] + 1, 2 * nodes[at_inner] + 2):
                frontier[active[at_inner], children] = self._bounds(
                    children, queries[active[at_inner]], metric
                )
            if at_leaf.any():
                by_leaf = _group_by_key(
                    active[at_leaf], by=nodes[at_leaf] - self.inner_nodes
                )
                candidates = [
                    self._scan(leaf, group, queries, self_rows, scores, metric)
                    for leaf, group in by_leaf
                ]
                _merge_top_k(scores, rows, *map(np.concatenate, zip(*candidates)))
            active = active[is_active]

    def _bounds(
        self, nodes: np.ndarray, queries: np.ndarray, metric: Metric
    ) -> np.ndarray:
        """Return the upper bound on each query's score within its node's bounding box."""
        if metric == "euclidean":
            return _clip_scores(
                -(
                    (np.clip(queries, self.low[nodes], self.high[nodes]) - queries) ** 2
                ).sum(axis=1)
            )
        return _clip_scores(
            np.maximum(self.low[nodes] * queries, self.high[nodes] * queries).sum(
                axis=1
            )
        )

    def _scan(
        self,
        leaf: int,
        query_indices: np.ndarray,
        queries: np.ndarray,
        self_rows: np.ndarray,
        top_scores: np.ndarray,
        metric: Metric,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, score and row of each top-k candidate in a leaf."""
        (rows, points), k = self.leaves[leaf], top_scores.shape[1]
        scores = _scores(queries[query_indices], points, metric)
        thresholds = top_scores[query_indices, -1]
        # Allow k + 1 candidates, since one of them may be a self-match.
        over_limit = np.count_nonzero(scores >= thresholds[:, None], axis=1) > k + 1
        if over_limit.any():
            thresholds[over_limit] = np.partition(scores[over_limit], -k - 1, axis=1)[
                :, -k - 1
            ]
        query_pos, point_pos = np.nonzero(scores >= thresholds[:, None])
        not_self = rows[point_pos] != self_rows[query_indices[query_pos]]
        return (
            query_indices[query_pos][not_self],
            scores[query_pos, point_pos][not_self],
            rows[point_pos][not_self],
        )


def _scores(queries: np.ndarray, points: np.ndarray, metric: Metric) -> np.ndarray:
    products = queries @ points.T
    if metric == "euclidean":
        return _clip_scores(
            2 * products - (queries**2).sum(axis=1)[:, None] - (points**2).sum(axis=1)
        )
    return _clip_scores(products)


def _clip_scores(scores: np.ndarray) -> np.ndarray:
    return scores.clip(_LOWEST, _HIGHEST) if scores.dtype == object else scores


def _ranks_higher(
    scores: np.ndarray,
    rows: np.ndarray,
    other_scores: np.ndarray,
    other_rows: np.ndarray,
) -> np.ndarray:
    return (scores > other_scores) | ((scores == other_scores) & (rows < other_rows))


def _group_by_key(
    values: np.ndarray, by: np.ndarray
) -> Iterable[tuple[int, np.ndarray]]:
    order = np.argsort(by)
    starts = np.flatnonzero(run_start_mask(by[order]))
    return zip(by[order[starts]], np.split(values[order], starts[1:]))


def _merge_top_k(
    scores: np.ndarray,
    rows: np.ndarray,
    query_indices: np.ndarray,
    new_scores: np.ndarray,
    new_rows: np.ndarray,
):
    """Merge new candidates into each query's top-k results in place."""
    updated = np.unique(query_indices)
    k = scores.shape[1]
    query_indices = np.append(np.repeat(updated, k), query_indices)
    all_scores = np.append(scores[updated], new_scores)
    all_rows = np.append(rows[updated], new_rows)
    order = np.lexsort((all_rows, -all_scores, query_indices))
    top_indices = order[
        np.flatnonzero(run_start_mask(query_indices[order]))[:, None] + np.arange(k)
    ]
    scores[updated], rows[updated] = all_scores[top_indices], all_rows[top_indices]


def _search_tile(
    shard: pa.Table, block: pa.Table, width: int, k: int, metric: Metric
) -> pa.Table:
    """For each query in the block, return up to `k` vectors from the shard that rank above its lower bound."""
    if not len(shard) or not len(block):
        return _SEARCH_RESULT_SCHEMA.empty_table()
    shard = _deduplicate_by_id(shard).sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    query_ids = block["query_id"].to_numpy()
    points, queries = _to_matrix(shard["vector"], width), _to_matrix(
        block["vector"], width
    )
    # Doubles multiply fastest and are exact while every sum stays below 2^53. Otherwise, fall back to Python integers.
    max_abs = max(np.abs(matrix.astype(float)).max() for matrix in (points, queries))
    dtype = float if 4 * width * max_abs**2 < 2**52 else object
    tree, queries = KDTree(points.astype(dtype)), queries.astype(dtype)

    lower_bounds = np.array(
        [
            [-math.inf if bound is None else bound]
            for bound in block["floor"].to_pylist()
        ],
        dtype,
    )
    bound_rows = np.searchsorted(ids, block["floor_id"].fill_null(_LOWEST).to_numpy())[
        :, None
    ]
    scores = lower_bounds.repeat(k, axis=1)
    rows = bound_rows.repeat(k, axis=1)
    self_rows = lookup_sorted(ids, np.arange(len(ids)), query_ids, -1)
    batch_size = _QUERY_BATCH_VALUES // (len(tree.low) + _LEAF_SIZE) + 1
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(queries), batch_size)
    ):
        tree.search(
            queries[batch], self_rows[batch], scores[batch], rows[batch], metric
        )
    query_pos, ranks = np.nonzero(_ranks_higher(scores, rows, lower_bounds, bound_rows))
    return pa.table(
        [
            query_ids[query_pos],
            ids[rows[query_pos, ranks]],
            scores[query_pos, ranks].astype(np.int64),
        ],
        schema=_SEARCH_RESULT_SCHEMA,
    )


def _deduplicate_by_id(shard: pa.Table) -> pa.Table:
    """Keep the greatest vector for each id. Duplicate ids hash to the same shard, so no extra shuffle is needed."""
    if len(shard["vec_id"].unique()) == len(shard):
        return shard
    sorted_rows = sorted(
        zip(shard["vec_id"].to_pylist(), shard["vector"].to_pylist(), range(len(shard)))
    )
    return shard.take(list({vec_id: row for vec_id, _, row in sorted_rows}.values()))


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    vectors = vectors.combine_chunks()
    offsets = offsets_of(vectors.value_lengths().to_numpy())
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[row_indices(offsets), positions_in_row(offsets)] = (
        vectors.flatten().to_numpy()
    )
    return matrix
