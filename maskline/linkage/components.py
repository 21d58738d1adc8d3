"""Connected components of a graph represented as an edge DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskline.sources.scratch import materialize_and_count, materialize_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` in columns `a` and `b` to its `root`, the smallest node in its component.

    Each iteration links every node to its smallest neighbour, if that is smaller than the node, and contracts the
    resulting trees. The node count at least halves every two iterations, and a tree of depth d is flattened in
    log(d) steps, so long chains do not need one step per edge. No component is ever collected into a single task.
    `edges` is read twice.
    """
    edges, roots = _orient_edges(edges), None
    while True:
        trees = _compress_paths(
            edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        )
        roots = (
            trees
            if roots is None
            else _resolve_pointers(roots, "root", trees).unionByName(trees)
        )
        contracted_edges = _orient_edges(
            _resolve_pointers(_resolve_pointers(edges, "a", trees), "b", trees)
        ).distinct()
        edges, edge_count = materialize_and_count(contracted_edges, F.lit(True))
        if not edge_count:
            return roots.select("node", "root")


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and orient each edge from its larger endpoint `a` to its smaller endpoint `b`."""
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node at its tree's root by pointer jumping. Each iteration triples the distance covered."""
    parents = materialize_as_parquet(parents)
    changed = True
    while changed:
        grandparents = _resolve_pointers(
            parents.select("node", "root"), "root", parents
        ).withColumn("halfway", F.col("root"))
        parents, changed = materialize_and_count(
            _resolve_pointers(grandparents, "root", parents),
            F.col("root") != F.col("halfway"),
        )
    return parents.select("node", "root")


def _resolve_pointers(df: DataFrame, column: str, pointers: DataFrame) -> DataFrame:
    """Replace each node in `column` with its target in `pointers`, leaving unmatched nodes unchanged.

    `pointers` is materialized, so both sides of the join get a new shuffle and AQE can split skewed partitions.
    """
    targets = pointers.select(
        F.col("node").alias(column), F.col("root").alias("_target")
    )
    return (
        df.join(targets, column, "left")
        .withColumn(column, F.coalesce("_target", column))
        .drop("_target")
    )
