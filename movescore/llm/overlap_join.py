"""Exact similarity join that finds edges between components that share an LSH bucket but remain unmerged.

Shingles unique to one component cannot contribute to such an edge, and the rest are grouped into weighted passages. A
prefix filter then prunes most nodes: the overlap of two nodes is bounded by each one's remaining weight, starting at
their rarest shared passage. The remaining nodes are compared in block pairs within tasks, which emit a spanning set
of edges instead of every matching pair.

Many block pairs are compared only when large numbers of texts all fall just below the threshold.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from movescore.llm.arrays import to_list_array
from movescore.llm.bag_minhash import ShingleBags
from movescore.llm.tasks import map_rows
from movescore.operators.skew import join_salted
from movescore.runtime import scratch_table

# Approximate maximum passages per block, and the minimum passages counted per node when sizing blocks.
PASSAGES_PER_BLOCK = 1_000_000
PASSAGES_PER_NODE = 500
# Below that limit, a blocking key split into n blocks has n times this many nodes per block, to keep parallelism high.
NODES_PER_SIBLING = 8
PASSAGE_BATCH_SIZE = 2_048
NODE_COLUMNS = ["node", "component", "circle", "size"]


def find_cross_component_edges(
    texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return (`node`, `other`) edges that connect the same components as the full set of similar pairs would.

    `texts` has the columns `node`, `component`, `text` and `circle`, a blocking key for nodes that are likely to be
    similar. The blocking key only controls block assignment and never affects the result.
    """
    profiles = scratch_table(
        _build_prefix_profiles(_find_shared_passages(texts, shingle_words), threshold),
        "profiles",
    )
    passage_load = F.sum(greatest("passage_count", lit(PASSAGES_PER_NODE)))
    num_blocks = greatest(
        passage_load / PASSAGES_PER_BLOCK, sqrt(count("*") / NODES_PER_SIBLING)
    )
    block_counts = profiles.groupBy("circle").agg(ceil(num_blocks).alias("blocks"))
    block_id = xxhash64("circle", pmod(F.hash("node"), "blocks"))
    blocked = join_salted(profiles, block_counts, ["circle"]).withColumn(
        "block", block_id
    )

    def compare_blocks(nodes: pa.Table) -> pa.Table:
        left, right = (
            nodes.filter(pc.field("block") == pc.field(side))
            for side in ("first", "second")
        )
        left_components = left["component"].to_numpy()
        right_components = right["component"].to_numpy()
        overlaps = _compute_overlap_matrix(left, right)
        jaccard = overlaps / (
            left["size"].to_numpy()[:, None] + right["size"].to_numpy() - overlaps
        )
        pairs = spanning_pairs(
            (jaccard >= threshold) & (left_components[:, None] != right_components)
        )
        rows, columns = np.array(list(pairs), np.int64).reshape(-1, 2).T
        return pa.table(
            {"node": left_components[rows], "other": right_components[columns]}
        )

    block_pairs = _meetings(blocked).withColumn(
        "block", explode(array_distinct(array("first", "second")))
    )
    block_pair_nodes = blocked.select("block", "component", "size", "passages").join(
        block_pairs, "block"
    )
    return block_pair_nodes.groupBy("first", "second").applyInArrow(
        compare_blocks, "node long, other long"
    )


def spanning_pairs(adjacency: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the (row, column) edges of a spanning forest of the bipartite graph given by a boolean matrix."""
    labels = np.arange(adjacency.shape[1])
    for row in np.flatnonzero(adjacency.any(axis=1)):
        columns = np.flatnonzero(adjacency[row])
        adjacent_labels, first_indices = np.unique(labels[columns], return_index=True)
        yield from ((row, column) for column in columns[first_indices])
        labels[np.isin(labels, adjacent_labels)] = adjacent_labels[0]


def _find_shared_passages(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each `passage` a node shares with other components, with its `weight` and node frequency (`holders`).

    A passage is the set of all shingles that occur in exactly the same nodes.
    """

    def build_shingle_sets(texts: pa.Array) -> list[pa.Array]:
        elements, sizes = ShingleBags.of(texts, shingle_words).as_sets()
        return [to_list_array(elements, sizes), pa.array(sizes)]

    bags = map_rows(
        texts,
        [col("text")],
        build_shingle_sets,
        "elements array<long>, size long",
        NODE_COLUMNS[:-1],
    )
    node_shingles = scratch_table(bags, "bags").select(
        *NODE_COLUMNS, explode("elements").alias("element")
    )
    shingle_stats = node_shingles.groupBy("element").agg(
        (F.min("component") < F.max("component")).alias("shared"),
        count("*").alias("holders"),
        bit_xor(xxhash64("node")).alias("passage"),
    )
    shared = join_salted(
        node_shingles, shingle_stats.filter("shared"), ["element"]
    ).filter("shared")
    return shared.groupBy(*NODE_COLUMNS, "passage", "holders").agg(
        count("*").alias("weight")
    )


def _build_prefix_profiles(passages: DataFrame, threshold: float) -> DataFrame:
    """Return one row per node that could have a match, with its `passages` and the `prefix` used to find candidates.

    A passage's `reach` is the maximum size of a matching node for which it can be the rarest shared passage.
    """
    suffix_weight = F.sum("weight").over(
        Window.partitionBy("node").orderBy(desc("holders"), desc("passage"))
    )
    bounded = passages.withColumn(
        "reach", ceil(suffix_weight * (1 + threshold) / threshold) - col("size")
    )
    in_prefix = col("reach") >= floor(col("size") * threshold)
    profiles = bounded.groupBy(NODE_COLUMNS).agg(
        count("*").alias("passage_count"),
        collect_list(struct("passage", "weight")).alias("passages"),
        collect_list(when(in_prefix, struct("passage", "reach"))).alias("prefix"),
    )
    return profiles.filter(size("prefix") > 0)


def _meetings(blocked: DataFrame) -> DataFrame:
    """Return the candidate block pairs to compare, as `first` and `second`.

    A pair qualifies if nodes of different components share a prefix passage within each other's size bound (`reach`).
    The smaller node of an edge always has `reach >= size`, so one side of the join only needs those entries.
    """
    prefixes = blocked.select("block", "component", "size", inline("prefix"))
    prefix_index = prefixes.groupBy("passage", "block").agg(
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        F.min("component").alias("lowest"),
        F.max("component").alias("highest"),
    )
    prefix_index = scratch_table(prefix_index, "prefixes")
    right = prefix_index.filter("reach >= size").select(
        "passage", struct("*").alias("other")
    )
    within_size_bounds = expr("size <= other.reach AND other.size <= reach")
    is_cross_component = least("lowest", "other.lowest") < greatest(
        "highest", "other.highest"
    )
    pairs = join_salted(prefix_index, right, ["passage"]).filter(
        within_size_bounds & is_cross_component
    )
    return pairs.selectExpr(
        "least(block, other.block) AS first", "greatest(block, other.block) AS second"
    ).distinct()


def _compute_overlap_matrix(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Return the total weight of shared passages for every pair of nodes across two blocks."""
    sides = []
    for nodes in (left, right):
        lists = nodes["passages"].combine_chunks()
        sides.append(
            [
                column.to_numpy()
                for column in (lists.value_parent_indices(), *lists.flatten().flatten())
            ]
        )
    shared_passages = np.intersect1d(sides[0][1], sides[1][1])
    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, len(shared_passages), PASSAGE_BATCH_SIZE):
        batch = shared_passages[start : start + PASSAGE_BATCH_SIZE]
        weights = np.zeros((len(left), len(batch))), np.zeros((len(right), len(batch)))
        for matrix, (node, passage, weight) in zip(weights, sides):
            indices = np.searchsorted(batch, passage) % len(batch)
            in_batch = batch[indices] == passage
            matrix[node[in_batch], indices[in_batch]] = weight[in_batch]
        overlaps += weights[0] @ np.sign(weights[1]).T
    return overlaps
