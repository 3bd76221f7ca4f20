"""Distributed connected components. Skew from high-degree nodes is handled by pre-aggregation or salting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least

from movescore.operators.skew import join_salted
from movescore.runtime import scratch_table


def replace_with_parent(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each `column` value that matches a `node` in `parents` with its `parent`, and flag the row as `moved`."""
    parent_lookup = parents.select(
        col("node").alias(column), col("parent").alias("step")
    )
    joined = join_salted(df, parent_lookup, [column])
    return joined.withColumns(
        {column: coalesce("step", column), "moved": isnotnull("step")}
    ).drop("step")


def compress_paths(forest: DataFrame) -> DataFrame:
    """Set the `parent` of each `node` to its root by pointer jumping. Each iteration halves the tree depth."""
    forest = scratch_table(forest, "forest")
    while True:
        forest = scratch_table(replace_with_parent(forest, "parent", forest), "forest")
        if forest.filter("moved").isEmpty():
            return forest.select("node", "parent")


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges between `node` and `other`, return each node with its component's minimum node as `parent`.

    The minimum nodes themselves are omitted. Each iteration attaches nodes to their smallest neighbour and contracts
    the resulting trees, which at least halves the number of nodes with edges every two iterations.
    """
    parents = edges.select("node", col("other").alias("parent")).limit(0)
    while True:
        oriented_edges = edges.select(
            greatest("node", "other").alias("node"),
            least("node", "other").alias("other"),
        )
        edges = scratch_table(oriented_edges.filter("node > other").distinct(), "links")
        if edges.isEmpty():
            return parents
        trees = compress_paths(
            edges.groupBy("node").agg(F.min("other").alias("parent"))
        )
        parents = scratch_table(
            replace_with_parent(parents, "parent", trees)
            .select("node", "parent")
            .union(trees),
            "components",
        )
        edges = replace_with_parent(
            scratch_table(replace_with_parent(edges, "node", trees), "links"),
            "other",
            trees,
        )
