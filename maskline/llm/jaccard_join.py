"""Exact Jaccard similarity self-join of documents on their word shingles, using T-occurrence search.

1. Count all shingles, prune documents with too many unique shingles to match, and deduplicate identical sets.
2. Block by prefix filtering: similar sets share one of their rarest shingles, so each set is assigned to the block
   keyed by the minimum id in each of those shingles' posting lists.
3. Within each block, run DivideSkip over the posting lists of all shingles to find sets with the required overlap.

A block that is too large for one task is split into slices, and its most representative set, the anchor, is
replicated to each slice. Sets connected to the anchor need not be compared with each other, so a huge group of near
duplicates takes linear time. The remaining sets, the outliers, then probe every other slice. If most of a block are
outliers, as when the anchor is an excerpt of a widely copied text, the anchor is first replaced by a set known to
have a match. No match is ever dropped because of a size limit.

Rows with a null id are dropped, null text is treated as empty, and texts are never truncated. Other columns may have
any name, and empty input produces an empty result.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from maskline.linkage.components import connected_components
from maskline.llm.divide_skip import InvertedIndex
from maskline.llm.documents import Batches, map_batches, select_texts, exclude_documents
from maskline.llm.shingles import profile_documents, build_shingle_sets
from maskline.operators.skew import salted_lookup_join
from maskline.sources.scratch import materialize_and_count, materialize_as_parquet

_ANCHOR, _RESIDENT, _VISITOR = range(3)
# Approximate fixed cost of processing one set, measured in shingles.
_SET_OVERHEAD = 64
_EDGE_COLUMNS = ("a", "b", "overlap", "union_size")
_OUTLIER_COLUMNS = ("block", "length", "slices", "doc_id", "size", "commonness", "tile")
_SEARCH_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(_EDGE_COLUMNS + _OUTLIER_COLUMNS, pa.int64())
    | {"commonness": pa.float64(), "in_crowd": pa.bool_()}
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if the Jaccard similarity of their `width`-word shingle sets is at least `min_percent`.

    Text is split on ASCII whitespace, A-Z is lowercased, and shingles are compared by 64-bit hash. A text shorter
    than `width` words is a single shingle, and a text with no words matches nothing. If an id has several texts, the
    lexicographically greatest is used. `slice_shingles` sets the index size per task and does not affect results.
    """

    width: int = 5
    min_percent: int = 75
    slice_shingles: int = 25_000

    def __post_init__(self):
        if self.width < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "Shingles need a word at least, and the similarity must be from 1 to 100 percent."
            )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per `doc_id` with `n_shingles` and `component_id`, the minimum id in its connected component."""
    profiles, duplicate_edges, similar_edges = _run_similarity_join(
        docs, similarity, every_link=False
    )
    roots = connected_components(
        materialize_as_parquet(
            duplicate_edges.unionByName(similar_edges).select("a", "b")
        )
    )
    labelled = profiles.select("doc_id", "size").join(
        roots, F.col("doc_id") == F.col("node"), "left"
    )
    component = F.coalesce("root", "doc_id").alias("component_id")
    return labelled.select("doc_id", F.col("size").alias("n_shingles"), component)


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all matching pairs of distinct shingle sets as `a` < `b`, with `overlap` and `union_size`.

    Each set is represented by its minimum id; other documents with the same set are paired only with that id.
    The number of pairs can be quadratic; `find_near_duplicate_groups` needs only enough to connect each group.
    """
    _, duplicate_edges, similar_edges = _run_similarity_join(
        docs, similarity, every_link=True
    )
    return duplicate_edges.unionByName(similar_edges.distinct())


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate group, breaking ties by the greatest text."""
    groups = find_near_duplicate_groups(docs, similarity)
    canonical_docs = exclude_documents(
        docs, groups.where(F.col("doc_id") != F.col("component_id"))
    )
    duplicate_ids, count = materialize_and_count(
        docs.groupBy("doc_id").count().dropna().where(F.col("count") > 1), F.lit(True)
    )
    if not count:
        return canonical_docs
    duplicates_by_id = (
        canonical_docs.select("doc_id", F.struct("*").alias("row"))
        .join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
    )
    deduplicated = duplicates_by_id.agg(
        F.max_by("row", F.coalesce("row.text", F.lit(""))).alias("row")
    ).select("row.*")
    return exclude_documents(canonical_docs, duplicate_ids).union(deduplicated)


def _run_similarity_join(
    docs: DataFrame, similarity: SimilarityConfig, every_link: bool
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return document profiles, edges from exact duplicates to their canonical ids, and edges between distinct sets."""
    profiles = materialize_as_parquet(
        profile_documents(select_texts(docs), similarity.width, similarity.min_percent),
        "zstd",
    )
    candidates = profiles.where(F.col("digest").isNotNull())
    canonical_ids = candidates.groupBy("digest").agg(F.min("doc_id").alias("a"))
    is_canonical = F.col("doc_id") == F.col("a")
    payload_columns = {
        name: F.when(is_canonical, F.col(name)) for name in ("rarest", "text")
    }
    with_canonical_id = materialize_as_parquet(
        salted_lookup_join(candidates, canonical_ids, ["digest"], ["doc_id"])
        .drop("digest")
        .withColumns(payload_columns)
    )
    duplicate_edges = (
        with_canonical_id.where(~is_canonical)
        .select("a", "doc_id", "size", "size")
        .toDF(*_EDGE_COLUMNS)
    )

    members = _assign_blocks(with_canonical_id.where(is_canonical), similarity)
    search = partial(
        _search_tiles,
        sets=with_canonical_id.where(is_canonical),
        similarity=similarity,
        every_link=every_link,
    )
    return (
        profiles,
        duplicate_edges,
        _search_blocks(members, search, similarity).select(*_EDGE_COLUMNS).dropna(),
    )


def _search_blocks(
    members: DataFrame,
    search: Callable[[DataFrame], DataFrame],
    similarity: SimilarityConfig,
) -> DataFrame:
    """Search every slice, retry poorly anchored blocks with a new anchor, then probe other slices with the outliers."""
    is_outlier = F.col("a").isNull()
    results, outlier_count = materialize_and_count(
        search(_build_home_tiles(members, _summarize_blocks(members, similarity))),
        is_outlier,
    )
    if not outlier_count:
        return results
    outliers = results.where(is_outlier)
    reanchored_blocks, reanchored_count = materialize_and_count(
        _moved_anchors(outliers), F.lit(True)
    )
    if reanchored_count:
        retry_results = materialize_as_parquet(
            search(_build_home_tiles(members, reanchored_blocks))
        )
        outliers = outliers.join(reanchored_blocks, "block", "left_anti").unionByName(
            retry_results.where(is_outlier)
        )
        results = results.unionByName(retry_results)
    return results.unionByName(
        search(_build_outlier_tiles(members, outliers, similarity))
    )


def _assign_blocks(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign sets to blocks by their rarest shingles, returning one row per block and set."""
    postings = sets.select(
        "doc_id",
        "size",
        "commonness",
        "shared",
        F.posexplode("rarest").alias("at", "shingle"),
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("doc_id").alias("block"),
        F.min("size").alias("least_size"),
        F.count("*").alias("length"),
    )
    shared_postings = salted_lookup_join(
        postings,
        shingle_stats.where(F.col("length") > 1),
        ["shingle"],
        ["doc_id"],
        "inner",
    )
    # Positional filter: if this is the rarest shingle two sets share, only it and more frequent ones can overlap.
    max_overlap = F.col("shared") - F.col("at")
    percent = similarity.min_percent
    can_match = (100 + percent) * max_overlap >= percent * (
        F.col("size") + F.col("least_size")
    )
    return materialize_as_parquet(
        shared_postings.where(can_match)
        .select("block", "doc_id", "size", "commonness")
        .distinct()
    )


def _num_partitions(similarity: SimilarityConfig) -> Column:
    """Return an aggregate expression for the number of task-sized partitions a group of sets needs."""
    return F.least(
        F.ceil(F.sum(F.col("size") + _SET_OVERHEAD) / similarity.slice_shingles),
        F.count("*"),
    )


def _index_range(count: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)


def _home_slice_id() -> Column:
    return F.pmod(F.xxhash64("doc_id"), "slices")


def _summarize_blocks(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the set count (`length`), `slices` and most representative set (`anchor`) of each multi-set block."""
    blocks = members.groupBy("block").agg(
        F.count("*").alias("length"),
        _num_partitions(similarity).alias("slices"),
        F.max(F.struct("commonness", "doc_id"))["doc_id"].alias("anchor"),
    )
    return blocks.where(F.col("length") > 1)


def _moved_anchors(strays: DataFrame) -> DataFrame:
    """Re-anchor majority-outlier blocks on the most representative outlier in any slice's largest component."""
    blocks = strays.groupBy("block", "length", "slices").agg(
        F.count("*").alias("strays"),
        F.max(F.when(F.col("in_crowd"), F.struct("commonness", "doc_id")))[
            "doc_id"
        ].alias("anchor"),
    )
    return blocks.where(2 * F.col("strays") > F.col("length")).drop("strays").dropna()


def _build_home_tiles(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Build one tile per slice of `blocks`, containing the slice's members and the block's anchor."""
    members = salted_lookup_join(members, blocks, ["block"], ["doc_id"], "inner")
    is_anchor = F.col("doc_id") == F.col("anchor")
    tiles = F.when(is_anchor, _index_range("slices")).otherwise(
        F.array(_home_slice_id())
    )
    role = F.when(is_anchor, _ANCHOR).otherwise(_RESIDENT)
    return members.withColumn("tile", F.explode(tiles)).select(
        *_OUTLIER_COLUMNS, role.alias("role")
    )


def _build_outlier_tiles(
    members: DataFrame, strays: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build one tile per slice and outlier partition, with the slice's members and the outliers from other slices."""
    partition_counts = materialize_as_parquet(
        strays.groupBy("block", "slices").agg(
            _num_partitions(similarity).alias("parties")
        )
    )
    build_side = members.join(partition_counts, "block").withColumn(
        "party", F.explode(_index_range("parties"))
    )
    build_side = build_side.withColumns(
        {"slice": _home_slice_id(), "role": F.lit(_RESIDENT)}
    )
    other_slices = F.array_except(_index_range("slices"), F.array("tile"))
    probe_side = strays.join(partition_counts.drop("slices"), "block").withColumn(
        "slice", F.explode(other_slices)
    )
    probe_side = probe_side.withColumns(
        {"party": F.pmod(F.hash("doc_id"), "parties"), "role": F.lit(_VISITOR)}
    )
    columns = (
        "block",
        "doc_id",
        "size",
        "slices",
        "role",
        F.expr("party * slices + slice AS tile"),
    )
    return build_side.select(*columns).union(probe_side.select(*columns))


def _search_tiles(
    tiles: DataFrame, sets: DataFrame, similarity: SimilarityConfig, every_link: bool
) -> DataFrame:
    """Search each tile and return one row per edge and per outlier. Columns of the other row type are null."""

    def iter_members(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            shingles, offsets = build_shingle_sets(batch["text"], similarity.width)
            for member, member_shingles in zip(
                batch.drop_columns("text").to_pylist(),
                np.split(shingles, offsets[1:-1]),
            ):
                yield {**member, "shingles": member_shingles}

    def search_partition(batches: Batches) -> Batches:
        by_tile = (
            list(tile)
            for _, tile in groupby(iter_members(batches), itemgetter("block", "tile"))
        )
        results = (
            row
            for tile in by_tile
            for row in _search_tile(tile, similarity.min_percent, every_link)
        )
        for rows in batched(results, 10_000):
            yield pa.RecordBatch.from_pylist(rows, _SEARCH_RESULT_SCHEMA)

    with_texts = tiles.join(sets.select("doc_id", "text"), "doc_id").repartition(
        "block", "tile"
    )
    sorted_tiles = with_texts.sortWithinPartitions("block", "tile", "role", "doc_id")
    return map_batches(
        sorted_tiles, search_partition, from_arrow_schema(_SEARCH_RESULT_SCHEMA).toDDL()
    )


def _search_tile(
    tile: list[dict], min_percent: int, every_link: bool
) -> Iterator[dict]:
    num_indexed = sum(member["role"] != _VISITOR for member in tile)
    is_home_tile = tile[0]["role"] == _ANCHOR
    if not num_indexed:
        return
    index = InvertedIndex([member["shingles"] for member in tile[:num_indexed]])
    components = np.arange(len(tile))
    for query_idx in range(0 if is_home_tile else num_indexed, len(tile)):
        # Skip sets in the anchor's component: any match outside it finds the same edge with its own query.
        if query_idx and components[query_idx] == components[0]:
            continue
        query = tile[query_idx]["shingles"]
        min_overlaps = -(
            -min_percent * (index.sizes + len(query)) // (100 + min_percent)
        )
        eligible = (
            np.arange(num_indexed) < query_idx
            if every_link
            else components[:num_indexed] != components[query_idx]
        )
        for match_idx, overlap in index.search(query, min_overlaps, eligible):
            if components[match_idx] != components[query_idx]:
                endpoints = sorted(
                    (tile[query_idx]["doc_id"], tile[match_idx]["doc_id"])
                )
                yield dict(
                    zip(
                        _EDGE_COLUMNS,
                        (
                            *endpoints,
                            overlap,
                            len(query) + index.sizes[match_idx] - overlap,
                        ),
                    )
                )
                if not every_link:
                    components[components == components[match_idx]] = components[
                        query_idx
                    ]
    if is_home_tile and tile[0]["slices"] > 1:
        component_sizes = np.bincount(components)[components]
        in_largest_component = (
            component_sizes == max(component_sizes.max(), 2)
        ).tolist()
        for outlier_idx in np.flatnonzero(components != components[0]):
            yield {
                **{name: tile[outlier_idx][name] for name in _OUTLIER_COLUMNS},
                "in_crowd": in_largest_component[outlier_idx],
            }
