"""Exact top-k inner product search, implemented as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

An extra coordinate lifts all vectors onto a unit sphere, where a higher inner product means a shorter distance.
Queries and items are partitioned into cells by nearest pivot. Per-cell statistics bound the distance from a query
cell's pivot to its results, each item is replicated only to the cell groups that may need it, and each group is
searched locally in blocks. Only the statistics and a bounded sample for pivot selection are collected to the driver.

Pruning effectiveness depends on the data. Without any cluster structure, every item is replicated to every group.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
)

from movescore.llm.arrays import to_list_array, get_segment_ids, get_segment_positions
from movescore.llm.tasks import map_rows, broadcast_object
from movescore.operators.skew import deduplicate_by_key
from movescore.runtime import create_local_dataframe, get_parallelism, scratch_table

MAX_PIVOTS = 1_024
SAMPLES_PER_PIVOT = 16
KMEANS_ITERATIONS = 4
QUERIES_PER_BLOCK = (256, 8_192)
VALUES_PER_ITEM_BLOCK = 1 << 20
SCORE_BATCH_SIZE = 1 << 22
# Squared-norm limits below which inner products are exact in a double and fit in a long, respectively.
MAX_SAFE_DOUBLE = 2.0**52
MAX_SAFE_LONG = 2.0**62
# Well above the rounding error of a distance on the unit sphere, so ties are never pruned.
DISTANCE_MARGIN = 1e-5
BLOCK_KEYS = ["group", "query_block", "item_block"]


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return `vec_id` and an integer `vector` of floor(scale * x) for each component x of `embedding`.

    Drops rows with a null id, vectors that are null or contain a null, NaN or infinity, and vectors whose norm is so
    large that their inner products could overflow 64 bits.
    """
    scaled_df = embeddings.select(
        "vec_id",
        transform("embedding", lambda x: x.cast("double") * scale).alias("vector"),
    )
    valid_df = scaled_df.filter(isnotnull("vec_id") & (_squared_norm() < MAX_SAFE_LONG))
    return valid_df.withColumn("vector", transform("vector", lambda x: floor(x)))


@dataclass(frozen=True)
class Sphere:
    """The lifted vector space. `radius` is the largest item norm, and `pivots` are points in the lifted space."""

    dimensions: int
    radius: float
    pivots: np.ndarray | None = None

    def lift_items(self, vectors: pa.ListArray) -> np.ndarray:
        """Divide all items by `radius` and append a coordinate that gives each unit norm."""
        scaled = _to_matrix(vectors, self.dimensions) / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def lift_queries(self, vectors: pa.ListArray) -> np.ndarray:
        """Normalize each query, preserving its ranking. A zero vector stays zero, equidistant from all items."""
        padded = _to_matrix(vectors, self.dimensions + 1).astype(float)
        return padded / np.maximum(np.linalg.norm(padded, axis=1, keepdims=True), 1)


def top_k_inner_products(
    queries: DataFrame, items: DataFrame, k: int, queries_per_block: int | None = None
) -> DataFrame:
    """Return each query's top k items, excluding itself, as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have a `vec_id` and an integer `vector`, as produced by `quantize`. Ties are broken by lowest id, and a
    query with fewer than k candidates returns all of them. Short vectors are zero-padded. Rows are deduplicated by id,
    keeping the vector that sorts first.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, items = partition_into_blocks(queries, items, k, queries_per_block)
    blocks = queries.groupBy(BLOCK_KEYS).cogroup(items.groupBy(BLOCK_KEYS))
    candidates_df = blocks.applyInArrow(
        lambda query_block, item_block: _compute_block_top_k(
            query_block, item_block, k
        ),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def partition_into_blocks(
    queries: DataFrame, items: DataFrame, k: int, queries_per_block: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Replicate queries and items so that each candidate pair shares exactly one block, keyed by `BLOCK_KEYS`.

    Blocks are hash-partitioned by id, so they stay small even when the data is skewed toward one cell or vector.
    """
    spark = items.sparkSession
    queries, items = (
        scratch_table(
            deduplicate_by_key(
                df.select("vec_id", "vector"), ["vec_id"], col("vector")
            ),
            "vectors",
        )
        for df in (queries, items)
    )
    sphere = _choose_pivots(queries, items)
    sphere_bc = broadcast_object(spark, sphere)
    queries = scratch_table(
        _with_cells(queries, sphere_bc, Sphere.lift_queries, queries.columns), "queries"
    )
    cell_stats = (
        queries.groupBy("cell")
        .agg(count("*").alias("queries"), F.max("distance").alias("radius"))
        .toArrow()
    )
    cell_ids, cell_sizes, radii = (
        column.to_numpy() for column in cell_stats.sort_by("cell").columns
    )

    centres = sphere.pivots[cell_ids]
    # Triangle inequality: a query is within the cell radius of its pivot, so k + 1 items (one may be the query itself)
    # lie within radius + bound of it. Its top k are no farther, so they lie within 2 * radius + bound of the pivot.
    search_radii = (
        2 * radii
        + _knn_distance_bound(centres, items, sphere_bc, k + 1)
        + DISTANCE_MARGIN
    )
    block_size = queries_per_block or int(
        np.clip(cell_sizes.sum() // get_parallelism(spark), *QUERIES_PER_BLOCK)
    )
    groups = _group_query_cells(centres, cell_sizes, block_size)

    routed_df = scratch_table(
        _with_groups(items, sphere_bc, cell_ids, search_radii, groups), "routed"
    )
    items = routed_df.select("vec_id", "vector", explode("groups").alias("group"))
    items_per_block = max(VALUES_PER_ITEM_BLOCK // sphere.dimensions, 1)
    layout = [
        (
            group,
            cell_ids[groups == group].tolist(),
            math.ceil(cell_sizes[groups == group].sum() / block_size),
            item_blocks,
        )
        for group, item_blocks in items.groupBy("group")
        .agg(ceil(count("*") / items_per_block))
        .collect()
    ]
    # Safe to broadcast: at most one row per pivot.
    layout = create_local_dataframe(
        spark,
        layout,
        "group long, cells array<long>, query_blocks int, item_blocks int",
    )
    queries = queries.join(
        broadcast(layout.withColumn("cell", explode("cells"))), "cell"
    )
    items = items.join(broadcast(layout.drop("cells")), "group")
    return _replicate_across_blocks(
        queries, "query_block", "item_block"
    ), _replicate_across_blocks(items, "item_block", "query_block")


def _replicate_across_blocks(
    df: DataFrame, block_col: str, other_block_col: str
) -> DataFrame:
    """Hash each row into one block on its side of the join and replicate it across all blocks of the other side."""
    block_columns = {
        block_col: pmod(F.hash("vec_id"), col(f"{block_col}s")),
        other_block_col: explode(sequence(lit(0), col(f"{other_block_col}s") - 1)),
    }
    return df.withColumns(block_columns).select(*BLOCK_KEYS, "vec_id", "vector")


def _squared_norm() -> Column:
    return aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    matrix[get_segment_ids(lengths), get_segment_positions(lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared = (
        (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(squared, 0))


def _choose_pivots(queries: DataFrame, items: DataFrame) -> Sphere:
    """Choose about sqrt(item count) pivots by running k-means on a sample. The choice never affects the results."""
    num_items, max_squared_norm, item_dim = items.agg(
        count("*"), F.max(_squared_norm()), F.max(size("vector"))
    ).first()
    query_dim = queries.agg(F.max(size("vector"))).first()[0]
    sphere = Sphere(
        max(item_dim or 1, query_dim or 1), math.sqrt(max_squared_norm or 1)
    )
    num_pivots = min(math.isqrt(num_items) + 1, MAX_PIVOTS)
    sample = (
        items.sample(
            min(1.0, SAMPLES_PER_PIVOT * num_pivots / max(num_items, 1)), seed=0
        )
        .select("vector")
        .toArrow()
    )
    points = sphere.lift_items(sample["vector"].combine_chunks())
    pivots = np.random.default_rng(0).permutation(np.unique(points, axis=0))[
        :num_pivots
    ]
    if not len(pivots):
        pivots = np.zeros((1, sphere.dimensions + 1))
    for _ in range(KMEANS_ITERATIONS):
        assignments = _pairwise_distances(points, pivots).argmin(axis=1)
        for cell in np.unique(assignments):
            pivots[cell] = points[assignments == cell].mean(axis=0)
    return Sphere(sphere.dimensions, sphere.radius, pivots)


def _with_cells(
    df: DataFrame, sphere_bc: Broadcast, lift: Callable, keep: list[str]
) -> DataFrame:
    """Return the `keep` columns, each vector's nearest pivot as `cell`, and the `distance` to that pivot."""

    def find_nearest_pivots(vectors: pa.ListArray) -> list[pa.Array]:
        distances = _pairwise_distances(
            lift(sphere_bc.value, vectors), sphere_bc.value.pivots
        )
        return [pa.array(distances.argmin(axis=1)), pa.array(distances.min(axis=1))]

    return map_rows(
        df, [col("vector")], find_nearest_pivots, "cell long, distance double", keep
    )


def _knn_distance_bound(
    centres: np.ndarray, items: DataFrame, sphere_bc: Broadcast, min_items: int
) -> np.ndarray:
    """Return a radius around each centre covering at least `min_items` items, using those nearest each cell's pivot."""
    distance_rank = row_number().over(Window.partitionBy("cell").orderBy("distance"))
    ranked_df = _with_cells(items, sphere_bc, Sphere.lift_items, []).withColumn(
        "rank", distance_rank
    )
    nearest_items = ranked_df.filter(col("rank") <= min_items).toArrow()
    if len(nearest_items) < min_items:
        return np.full(len(centres), np.inf)
    cell_ids = nearest_items["cell"].to_numpy()
    item_distances = nearest_items["distance"].to_numpy()
    pivot_distances = _pairwise_distances(centres, sphere_bc.value.pivots)
    return np.array(
        [
            np.partition(row[cell_ids] + item_distances, min_items - 1)[min_items - 1]
            for row in pivot_distances
        ]
    )


def _group_query_cells(
    centres: np.ndarray, cell_sizes: np.ndarray, block_size: int
) -> np.ndarray:
    """Group query cells greedily: take the first unassigned cell and as many of its nearest as fit in one block."""
    groups = np.full(len(centres), -1)
    distances = _pairwise_distances(centres, centres)
    while len(unassigned := np.flatnonzero(groups < 0)):
        nearest_first = unassigned[np.argsort(distances[unassigned[0], unassigned])]
        num_cells = np.searchsorted(
            np.cumsum(cell_sizes[nearest_first]), block_size, side="right"
        )
        groups[nearest_first[: max(num_cells, 1)]] = groups.max() + 1
    return groups


def _with_groups(
    items: DataFrame,
    sphere_bc: Broadcast,
    cell_ids: np.ndarray,
    search_radii: np.ndarray,
    groups: np.ndarray,
) -> DataFrame:
    """Add a `groups` column listing the groups with a query cell whose search radius covers the item."""

    def find_target_groups(vectors: pa.ListArray) -> list[pa.Array]:
        item_idx, cell_idx = np.nonzero(
            _pairwise_distances(
                sphere_bc.value.lift_items(vectors), sphere_bc.value.pivots[cell_ids]
            )
            <= search_radii
        )
        group_mask = np.zeros((len(vectors), len(groups)), bool)
        group_mask[item_idx, groups[cell_idx]] = True
        return [to_list_array(np.nonzero(group_mask)[1], group_mask.sum(axis=1))]

    return map_rows(
        items, [col("vector")], find_target_groups, "groups array<long>", items.columns
    )


def _compute_block_top_k(queries: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """Return the top k items for each query within one block."""
    results = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(items):
        items = items.sort_by("vec_id")
        query_ids = queries["vec_id"].to_numpy()
        item_ids = items["vec_id"].to_numpy()
        vectors = [table["vector"].combine_chunks() for table in (queries, items)]
        dimensions = max(array.value_lengths().to_numpy().max() for array in vectors)
        query_matrix, item_matrix = (_to_matrix(array, dimensions) for array in vectors)
        if all(
            (matrix.astype(float) ** 2).sum(axis=1).max() < MAX_SAFE_DOUBLE
            for matrix in (query_matrix, item_matrix)
        ):
            query_matrix, item_matrix = query_matrix.astype(float), item_matrix.astype(
                float
            )
        mask_value = np.iinfo(np.int64).min
        batch_size = max(SCORE_BATCH_SIZE // len(items), 1)
        for start in range(0, len(queries), batch_size):
            batch_ids = query_ids[start : start + batch_size]
            scores = query_matrix[start : start + batch_size] @ item_matrix.T
            scores[batch_ids[:, None] == item_ids] = mask_value
            for _ in range(min(k, len(items))):
                # Items are sorted by id, so argmax breaks ties by lowest id.
                best_idx = np.arange(len(batch_ids)), scores.argmax(axis=1)
                results.append(
                    np.stack(
                        [
                            batch_ids,
                            item_ids[best_idx[1]],
                            scores[best_idx].astype(np.int64),
                        ]
                    )[:, scores[best_idx] > mask_value]
                )
                scores[best_idx] = mask_value
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])
