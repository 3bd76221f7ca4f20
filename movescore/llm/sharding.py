"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a hash ring, and a document maps to the first node clockwise from the hash of its
id. When a shard reaches capacity, the overflow moves clockwise to the next shard with spare capacity. Only the row
count of each arc is collected to the driver; these counts determine which row range of each arc goes to which shard.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from movescore.llm.columns import restore_passthrough_columns, alias_passthrough_columns
from movescore.llm.positions import hash_range_bucket, with_skew_salt, with_positions
from movescore.runtime import create_local_dataframe, materialize

VIRTUAL_NODES = 256
MAX_RING_NODES = 1 << 20
ROWS_PER_FILE = 100_000
# Ring positions use the leading 53 bits of a hash, which a double can represent exactly.
DROPPED_BITS = 11


class VirtualNode(NamedTuple):
    """A virtual node on the hash ring. Its index in the ring identifies the arc that ends at it."""

    point: int
    shard: int
    replica: int


class ArcAssignment(NamedTuple):
    """Maps an arc's rows at positions [`start`, `stop`) to a shard, beginning at `first_slot`."""

    arc: int
    start: int
    stop: int
    shard: int
    first_slot: int


def build_ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[VirtualNode]:
    """Return all virtual nodes in clockwise order. Adding a shard never moves existing nodes."""
    if min(shards, virtual_nodes) < 1 or shards * virtual_nodes > MAX_RING_NODES:
        raise ValueError(
            f"Shards times virtual nodes must be between 1 and {MAX_RING_NODES}"
        )
    return sorted(
        VirtualNode(
            xxhash.xxh3_64_intdigest(f"{shard}/{replica}".encode()) >> DROPPED_BITS,
            shard,
            replica,
        )
        for shard in range(shards)
        for replica in range(virtual_nodes)
    )


def compute_shard_capacities(row_count: int, shards: int, slack: float) -> list[int]:
    """Return each shard's row capacity. Without slack, capacities sum to `row_count` and differ by at most one."""
    if slack < 0:
        raise ValueError("The slack cannot be negative")
    if slack:
        return [math.ceil((1 + slack) * row_count / shards)] * shards
    return [
        row_count // shards + (shard < row_count % shards) for shard in range(shards)
    ]


def assign_arcs(
    ring: Sequence[VirtualNode], arc_counts: dict[int, int], capacities: Sequence[int]
) -> Iterator[ArcAssignment]:
    """Fill each shard from its own arcs first, then assign each arc's overflow to the next shards clockwise."""
    loads = [0] * len(capacities)
    assigned = dict.fromkeys(arc_counts, 0)
    arcs = sorted(arc_counts, key=lambda arc: (ring[arc].replica, ring[arc].shard))
    for offsets in (range(1), range(1, len(ring))):
        for arc in arcs:
            for offset in offsets:
                if assigned[arc] == arc_counts[arc]:
                    break
                shard = ring[(arc + offset) % len(ring)].shard
                if row_count := min(
                    arc_counts[arc] - assigned[arc], capacities[shard] - loads[shard]
                ):
                    yield ArcAssignment(
                        arc,
                        assigned[arc],
                        assigned[arc] + row_count,
                        shard,
                        loads[shard],
                    )
                    assigned[arc] += row_count
                    loads[shard] += row_count


def assign_shards(
    docs: DataFrame, shards: int, slack: float = 0.0, virtual_nodes: int = VIRTUAL_NODES
) -> DataFrame:
    """Add each row's `shard` and `slot`, its consecutive index within that shard. Both are zero-based.

    No shard exceeds (1 + `slack`) times the mean row count, rounded up; without slack, counts differ by at most one.
    Slack reduces reassignment when shards or documents are added. Assignment depends only on `doc_id`.
    Rows with duplicate ids, including null, each get a unique slot, in unspecified relative order.
    """
    ring = build_ring(shards, virtual_nodes)
    row_count = docs.count()
    salted = with_skew_salt(
        docs.select(
            *alias_passthrough_columns(docs.columns),
            xxhash64("doc_id").alias("id_hash"),
        ),
        row_count,
    )
    bucketed = (
        _with_arcs(salted, ring)
        .withColumn("turn", xxhash64("id_hash"))
        .withColumn(
            "cell", hash_range_bucket(col("turn"), docs, row_count // len(ring))
        )
    )
    bucket_counts = materialize(bucketed.groupBy("arc", "cell", "lane").count())
    arc_counts = dict(bucket_counts.groupBy("arc").sum("count").collect())
    assignments = create_local_dataframe(
        docs.sparkSession,
        assign_arcs(
            ring, arc_counts, compute_shard_capacities(row_count, shards, slack)
        ),
        "on_arc int, start long, stop long, shard int, first_slot long",
    )
    # Small enough to broadcast: at most one assignment per arc plus one per shard.
    return (
        with_positions(bucketed, bucket_counts, "arc", ["cell", "lane"], ["turn"])
        .join(
            broadcast(assignments),
            expr("arc = on_arc AND start <= position AND position < stop"),
        )
        .withColumn("slot", expr("first_slot + position - start"))
        .select(*restore_passthrough_columns(docs.columns, ["shard", "slot"]))
    )


def _with_arcs(df: DataFrame, ring: Sequence[VirtualNode]) -> DataFrame:
    """Add `arc`, the index of the first node clockwise from each `id_hash`, using binary search in the JVM."""
    splits = [-math.inf, *(float(node.point) for node in ring), math.inf]
    points = df.withColumn(
        "point", shiftrightunsigned("id_hash", DROPPED_BITS).cast("double")
    )
    arcs = Bucketizer(splits=splits, inputCol="point", outputCol="arc").transform(
        points
    )
    return arcs.withColumn("arc", coalesce(col("arc").cast("int") % len(ring), lit(0)))


def write_shards(
    sharded: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write the output of `assign_shards` to a new directory, partitioned as `shard=<n>/part=<m>` and sorted by slot.

    Each part holds a contiguous slot range, so multiple tasks can write the same shard in parallel.
    """
    if "part" in map(str.lower, sharded.columns):
        raise ValueError("The column name `part` is needed for the folders of a shard")
    partitioned = sharded.withColumn(
        "part", expr(f"slot div {rows_per_file}")
    ).repartition("shard", "part")
    partitioned.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(path)
