"""Near-duplicate document clustering using BagMinHash, LSH banding and exact verification of multiset overlap.

Two texts share an edge if the weighted Jaccard similarity of their shingle bags meets the threshold. Each cluster
(duplicate class) is a connected component of that graph. All-pairs comparison within a bucket is avoided as follows:

1. Identical texts are deduplicated into one node, and nodes with a matching signature band share a bucket.
2. Each node is verified against a single leader, the most central node in most of its buckets. This resolves
   duplicate groups of any size in linear time.
3. A bucket that still spans multiple components may contain a missed edge. Nodes in these buckets go through the
   exact similarity join in `overlap_join`, whose prefix filter prunes documents that only share a passage.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from movescore.llm.arrays import to_list_array
from movescore.llm.bag_minhash import ShingleBags, compute_band_keys
from movescore.llm.columns import (
    restore_passthrough_columns,
    alias_passthrough_columns,
    sanitize_text,
)
from movescore.llm.components import (
    connected_components,
    replace_with_parent,
    compress_paths,
)
from movescore.llm.overlap_join import find_cross_component_edges
from movescore.llm.tasks import map_rows
from movescore.operators.skew import broadcast_if_small, deduplicate_by_key, join_salted
from movescore.runtime import scratch_table

BAND_SLOTS = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """When two texts are near duplicates, and how rarely banding may miss a pair that just reaches the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0.5 <= self.threshold < 1
            and self.shingle_words >= 1
            and 0 < self.miss_chance < 1
        ):
            raise ValueError(
                f"Out of range, with a threshold from 0.5 to under 1: {self}"
            )

    @property
    def bands(self) -> int:
        """The minimum number of bands that keeps the false negative rate within `miss_chance`."""
        return math.ceil(
            math.log(self.miss_chance) / math.log(1 - self.threshold**BAND_SLOTS)
        )


def duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id` with its cluster's minimum id (`class_id`) and row count (`class_size`).

    Case and whitespace differences are ignored. A text shorter than one shingle only matches the same words, so null,
    empty and blank texts form one cluster. Rows are clustered by text alone, even if their ids are duplicated or null.
    """
    doc_digests, nodes = _find_components(docs, similarity)
    clusters = nodes.groupBy("component").agg(
        F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size")
    )
    digest_clusters = join_salted(
        nodes.select("digest", "component"), clusters, ["component"]
    )
    return join_salted(doc_digests, digest_clusters, ["digest"]).select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the lowest id (nulls last), unchanged, from each `duplicate_classes` cluster."""
    _, nodes = _find_components(docs, similarity)
    id_order = asc_nulls_last("doc_id")
    canonical_digests = deduplicate_by_key(
        nodes, ["component"], id_order, col("digest")
    ).select("digest")
    deduped = deduplicate_by_key(
        docs.select(*alias_passthrough_columns(docs.columns), "doc_id", _digest()),
        ["digest"],
        id_order,
    )
    return deduped.join(canonical_digests, "digest", "left_semi").select(
        *restore_passthrough_columns(docs.columns)
    )


def _digest() -> Column:
    return unhex(sha2(sanitize_text(), 256)).alias("digest")


def _find_components(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return `doc_id` and `digest` per row, and the minimum `doc_id`, `copies` count and `component` per digest."""
    docs = docs.select("doc_id", sanitize_text().alias("text"))
    sketches = scratch_table(_compute_lsh_buckets(docs, similarity), "sketches")
    deduped = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        first("buckets").alias("buckets"),
    )
    nodes = scratch_table(
        deduped.withColumn("node", monotonically_increasing_id()), "nodes"
    )
    members = scratch_table(_find_shared_buckets(nodes), "buckets")
    texts = scratch_table(
        _get_node_texts(nodes.join(members, "node", "left_semi"), docs), "candidates"
    )

    leaders = scratch_table(_pair_with_bucket_leaders(members), "leaders")
    forest = compress_paths(
        _verify_candidate_pairs(leaders, texts, similarity).withColumnRenamed(
            "other", "parent"
        )
    )
    # Nodes that failed verification are grouped by leader, under a different blocking key from those that passed.
    block_key = when(col("component") != col("node"), col("component")).otherwise(
        -1 - coalesce("other", "node")
    )
    unresolved = (
        _find_unresolved_nodes(members, forest)
        .join(leaders, "node", "left")
        .withColumn("circle", block_key)
    )
    edges = find_cross_component_edges(
        texts.join(unresolved, "node"), similarity.threshold, similarity.shingle_words
    )
    merged = connected_components(edges)

    labeled = scratch_table(_with_component(nodes.drop("buckets"), forest), "nodes")
    return sketches.select("doc_id", "digest"), scratch_table(
        replace_with_parent(labeled, "component", merged), "nodes"
    )


def _compute_lsh_buckets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def hash_bands(texts: pa.Array) -> list[pa.Array]:
        band_keys = compute_band_keys(
            ShingleBags.of(texts, similarity.shingle_words),
            similarity.bands,
            BAND_SLOTS,
        )
        return [to_list_array(band_keys.ravel(), np.full(len(texts), similarity.bands))]

    return map_rows(
        docs.select("*", _digest()),
        [col("text")],
        hash_bands,
        "buckets array<long>",
        ["doc_id", "digest"],
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return one row per `node` and shared `bucket`. `centrality` is the total size of the node's shared buckets."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    shared = join_salted(
        members, members.groupBy("bucket").count().filter("count > 1"), ["bucket"]
    ).filter("count > 1")
    return shared.select(
        "node",
        "bucket",
        F.sum("count").over(Window.partitionBy("node")).alias("centrality"),
    )


def _get_node_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Look up each node's text by its lowest `doc_id`. A small node set is broadcast to avoid shuffling other texts."""
    id_hashes = broadcast_if_small(nodes.select(xxhash64("doc_id").alias("id_hash")))
    matched = docs.withColumn("id_hash", xxhash64("doc_id")).join(
        id_hashes, "id_hash", "left_semi"
    )
    return (
        deduplicate_by_key(matched.select("text", _digest()), ["digest"])
        .join(nodes, "digest")
        .select("node", "text")
    )


def _pair_with_bucket_leaders(members: DataFrame) -> DataFrame:
    """Pair each `node` with its most frequent bucket leader (`other`). Leaders rank higher, so pairs form a forest."""
    leaders = members.groupBy("bucket").agg(
        F.max(struct("centrality", "node")).alias("leader")
    )
    votes = (
        join_salted(members, leaders, ["bucket"])
        .filter("leader.node <> node")
        .groupBy("node", "leader")
        .count()
    )
    top_leaders = deduplicate_by_key(votes, ["node"], desc("count"), desc("leader"))
    return top_leaders.select("node", col("leader.node").alias("other"))


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (`node`, `other`) pairs whose exact weighted Jaccard similarity meets the threshold."""

    def compute_jaccard(left_texts: pa.Array, right_texts: pa.Array) -> list[pa.Array]:
        encoded = pa.concat_arrays([left_texts, right_texts]).dictionary_encode()
        elements, sizes = ShingleBags.of(
            encoded.dictionary, similarity.shingle_words
        ).as_sets()
        sets, (left, right) = np.split(
            elements, np.cumsum(sizes)
        ), encoded.indices.to_numpy().reshape(2, -1)
        overlaps = np.array(
            [
                len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                for i, j in zip(left, right)
            ]
        )
        return [pa.array(overlaps / (sizes[left] + sizes[right] - overlaps))]

    other_texts = texts.selectExpr("node AS other", "text AS other_text")
    joined = join_salted(
        join_salted(pairs, texts, ["node"]), other_texts, ["other"], keys_like=pairs
    )
    scored = map_rows(
        joined,
        [col("text"), col("other_text")],
        compute_jaccard,
        "likeness double",
        pairs.columns,
    )
    return scored.filter(col("likeness") >= similarity.threshold).drop("likeness")


def _with_component(df: DataFrame, forest: DataFrame) -> DataFrame:
    return (
        df.join(forest, "node", "left")
        .withColumn("component", coalesce("parent", "node"))
        .drop("parent")
    )


def _find_unresolved_nodes(members: DataFrame, forest: DataFrame) -> DataFrame:
    """Return `node` and `component` for every node in a bucket that spans multiple components."""
    labeled = _with_component(members, forest)
    buckets = labeled.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    flagged = join_salted(
        labeled, buckets.filter("mixed"), ["bucket"], keys_like=members
    )
    return flagged.filter("mixed").select("node", "component").distinct()
