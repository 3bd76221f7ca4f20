"""Exchange clustering over a full vocabulary, backed by a sparse Spark table of bigram counts.

Units have integer IDs, and unit u belongs to block u % blocks. Each block is one packed row with the counts of all
bigrams that start or end with its units, so a task has their full contexts and sweeps need no shuffle to aggregate them.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from movescore.llm.arrays import lengths_to_offsets
from movescore.llm.tasks import map_slices, broadcast_object
from movescore.llm.word_classes import (
    BOUNDARY_ID,
    MOST_SWEEPS,
    find_best_classes,
    log_likelihood,
)
from movescore.operators import skew
from movescore.runtime import scratch_table

TOKENS_PER_BLOCK = 1_000_000
BIGRAMS_AT_ONCE = 1_000_000
UNIT_BATCH_SIZE = 4_096
BATCH_GROWTH_FACTOR = 4
# A packed key holds the unit's index within its block, a direction bit, and the neighbour ID in this many low bits.
NEIGHBOUR_BITS = 40
BLOCK_SCHEMA = "block long, keys binary, counts binary"
# A class ID takes one byte in an array, whereas a value in a broadcast join takes roughly this many bytes.
CLASSES_PER_BROADCAST_VALUE = 32

_ADJACENCY_SCHEMA = (
    "block long, units binary, lengths binary, neighbours binary, counts binary"
)


class AdjacencyBlock(NamedTuple):
    """Adjacency lists for one block: its `units` in ascending order, their `neighbours` and the bigram `counts`.

    Each unit has two runs of neighbours, sized by `lengths`: its successors, then its predecessors.
    """

    units: np.ndarray
    lengths: np.ndarray
    neighbours: np.ndarray
    counts: np.ndarray

    def after(self, unit_mask: np.ndarray | bool = True) -> np.ndarray:
        """Return a boolean mask over `neighbours` that selects the successors of the units in `unit_mask`."""
        run_mask = np.zeros(len(self.lengths), bool)
        run_mask[::2] = unit_mask
        return np.repeat(run_mask, self.lengths)


def pack_bigrams(
    bigrams: Iterable[np.ndarray], blocks: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate (2, n) arrays of left and right unit IDs into `BLOCK_SCHEMA` batches for `BigramTable` to merge."""
    for left_units, right_units in _concat_into_batches(bigrams):
        local_indices, block_ids = np.divmod(
            np.concatenate([left_units, right_units]), blocks
        )
        keys = (
            2 * local_indices + np.repeat([0, 1], len(left_units))
        ) << NEIGHBOUR_BITS | np.concatenate([right_units, left_units])
        order = np.argsort(block_ids.astype(np.min_scalar_type(blocks)), kind="stable")
        block_ids = block_ids[order]
        starts = _run_starts(block_ids)
        key_counts = [
            np.unique(block_keys, return_counts=True)
            for block_keys in np.split(keys[order], starts[1:])
        ]
        yield pa.record_batch(
            {
                "block": block_ids[starts],
                "keys": [_delta_encode(block_keys) for block_keys, _ in key_counts],
                "counts": [_pack(counts) for _, counts in key_counts],
            }
        )


class BigramTable:
    """Distributed bigram counts. Class assignments are passed and returned as DataFrames of `unit` and `word_class`."""

    def __init__(self, packed_df: DataFrame, blocks: int):
        def merge_block_counts(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, rows in groupby(
                (row for batch in batches for row in batch.to_pylist()),
                itemgetter("block"),
            ):
                partial_counts = (
                    np.stack([_delta_decode(row["keys"]), _unpack(row["counts"])])
                    for row in rows
                )
                links = _build_adjacency(*_sum_by_key(partial_counts), block, blocks)
                yield pa.record_batch(
                    {
                        "block": [block],
                        "units": [_delta_encode(links.units)],
                        "lengths": [_pack(links.lengths)],
                        "neighbours": [_delta_encode(links.neighbours)],
                        "counts": [_pack(links.counts)],
                    }
                )

        self._blocks = blocks
        partitioned_df = packed_df.repartition("block").sortWithinPartitions("block")
        self._rows = scratch_table(
            map_slices(partitioned_df, merge_block_counts, _ADJACENCY_SCHEMA), "bigrams"
        )

    def among(self, units: np.ndarray) -> np.ndarray:
        """Return the dense bigram count matrix for a small subset of units, which must be in ascending order."""

        def select_bigrams(_: int, links: AdjacencyBlock) -> dict:
            unit_mask = np.isin(links.units, units)
            successor_mask = links.after(unit_mask)
            row_indices = np.repeat(
                np.searchsorted(units, links.units), links.lengths[::2] * unit_mask
            )
            in_subset = np.isin(links.neighbours[successor_mask], units)
            col_indices = np.searchsorted(
                units, links.neighbours[successor_mask][in_subset]
            )
            return {
                "cell": row_indices[in_subset] * len(units) + col_indices,
                "count": links.counts[successor_mask][in_subset],
            }

        return _to_dense_matrix(
            self._map(self._rows, select_bigrams, "cell long, count long"), len(units)
        )

    def exchange(
        self, assignments_df: DataFrame, classes: int
    ) -> tuple[DataFrame, np.ndarray]:
        """Run the exchange algorithm and return the refined assignments and the class bigram count matrix.

        In each sweep, every unit except the boundary picks its best class. Blocks are processed independently, so their
        moves can conflict. If so, the moves are downsampled until the likelihood improves, deferring the rest a sweep.
        """
        vocab_size = assignments_df.agg(F.max("unit")).first()[0] + 1
        block_mapper = self._with_classes(assignments_df, vocab_size, classes)
        pair_counts = _count_class_pairs(block_mapper, classes)
        for sweep in range(MOST_SWEEPS):
            propose_moves = partial(
                _sweep_block, pairs=pair_counts, blocks=self._blocks
            )
            proposals_df = scratch_table(
                block_mapper(propose_moves, "unit long, word_class long, best long"),
                "classes",
            )
            num_moves = proposals_df.filter("best <> word_class").count()
            if not num_moves:
                break
            for halvings in range(num_moves.bit_length()):
                is_sampled = xxhash64("unit", lit(sweep)) % 2**halvings == 0
                new_class = when(is_sampled, col("best")).otherwise(col("word_class"))
                candidate_df = proposals_df.select(
                    "unit", new_class.alias("word_class")
                )
                candidate_mapper = self._with_classes(candidate_df, vocab_size, classes)
                candidate_counts = _count_class_pairs(candidate_mapper, classes)
                if log_likelihood(candidate_counts) > log_likelihood(pair_counts):
                    assignments_df = candidate_df
                    block_mapper = candidate_mapper
                    pair_counts = candidate_counts
                    break
        return assignments_df, pair_counts

    def _with_classes(
        self, assignments_df: DataFrame, size: int, classes: int
    ) -> Callable[[Callable, str], DataFrame]:
        """Return a mapper that applies `func(links, unit_classes, neighbour_classes)` to every block.

        The classes of all `size` units are broadcast as one byte array if it is small enough. Otherwise each block is
        joined to the assignments it needs, which shuffles one row per block and neighbour in every sweep.
        """
        if size <= CLASSES_PER_BROADCAST_VALUE * skew.BROADCAST_VALUES:
            blocks_df, broadcast_classes = self._rows, broadcast_object(
                assignments_df.sparkSession,
                _collect_class_array(assignments_df, size, classes),
            )
        else:
            ordered_classes = sort_array(collect_list(struct("unit", "word_class")))[
                "word_class"
            ]
            block_classes_df = (
                self._needs.join(assignments_df, "unit")
                .groupBy("block")
                .agg(ordered_classes.alias("classes"))
            )
            blocks_df, broadcast_classes = (
                self._rows.join(block_classes_df.hint("merge"), "block"),
                None,
            )

        def look_up_classes(
            links: AdjacencyBlock, joined_classes: pa.ListScalar | None = None
        ) -> list[np.ndarray]:
            id_arrays = [links.units, links.neighbours]
            if joined_classes is None:
                return [broadcast_classes.value.take(units) for units in id_arrays]
            indices = np.unique(np.concatenate(id_arrays), return_inverse=True)[1]
            return np.split(
                joined_classes.values.to_numpy()[indices], [len(links.units)]
            )

        def map_blocks(func: Callable, schema: str) -> DataFrame:
            return self._map(
                blocks_df,
                lambda _, links, *extra_cols: func(
                    links, *look_up_classes(links, *extra_cols)
                ),
                schema,
            )

        return map_blocks

    @cached_property
    def _needs(self) -> DataFrame:
        """Distinct (`block`, `unit`) pairs covering each block's units and their neighbours."""

        def get_referenced_units(block: int, links: AdjacencyBlock) -> dict:
            units = np.union1d(links.units, links.neighbours)
            return {"block": np.full(len(units), block), "unit": units}

        return scratch_table(
            self._map(self._rows, get_referenced_units, "block long, unit long"),
            "needs",
        )

    def _map(
        self, rows: DataFrame, func: Callable[..., dict], schema: str
    ) -> DataFrame:
        def decode_and_apply(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, *columns in zip(
                    batch["block"].to_pylist(), *batch.columns[1:]
                ):
                    units, lengths, neighbours, counts = (
                        packed.as_py() for packed in columns[:4]
                    )
                    links = AdjacencyBlock(
                        _delta_decode(units),
                        _unpack(lengths),
                        _delta_decode(neighbours),
                        _unpack(counts),
                    )
                    yield pa.record_batch(func(block, links, *columns[4:]))

        return map_slices(rows, decode_and_apply, schema)


def _sum_by_key(chunks: Iterable[np.ndarray]) -> np.ndarray:
    """Sum counts by key. Chunks are buffered until they reach the size of the merged result, keeping the cost linear."""

    def merge(arrays: list[np.ndarray]) -> np.ndarray:
        keys, counts = np.concatenate(arrays, axis=1)
        order = np.argsort(keys, kind="stable")
        starts = _run_starts(keys[order])
        return np.stack([keys[order[starts]], np.add.reduceat(counts[order], starts)])

    buffer = [np.empty((2, 0), np.int64)]
    pending_size = 0
    for chunk in chunks:
        buffer.append(chunk)
        pending_size += chunk.shape[1]
        if pending_size >= max(BIGRAMS_AT_ONCE, buffer[0].shape[1]):
            buffer, pending_size = [merge(buffer)], 0
    return merge(buffer)


def _build_adjacency(
    keys: np.ndarray, counts: np.ndarray, block: int, blocks: int
) -> AdjacencyBlock:
    run_ids = keys >> NEIGHBOUR_BITS
    lengths = np.bincount(run_ids, minlength=(run_ids[-1] | 1) + 1).reshape(-1, 2)
    local_indices = np.flatnonzero(lengths.any(axis=1))
    return AdjacencyBlock(
        local_indices * blocks + block,
        lengths[local_indices].ravel(),
        keys & (1 << NEIGHBOUR_BITS) - 1,
        counts,
    )


def _collect_class_array(
    assignments_df: DataFrame, size: int, classes: int
) -> np.ndarray:
    """Collect class IDs into an array indexed by unit. Tasks pack them, so the driver receives about a byte per unit."""

    def pack_assignments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for units, class_ids in _concat_into_batches(
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ):
            yield pa.record_batch(
                {"units": [_delta_encode(units)], "classes": [_pack(class_ids)]}
            )

    packed_df = map_slices(
        assignments_df.select("unit", "word_class"),
        pack_assignments,
        "units binary, classes binary",
    )
    class_by_unit = np.zeros(size, np.min_scalar_type(classes - 1))
    for units, class_ids in packed_df.collect():
        class_by_unit[_delta_decode(units)] = _unpack(class_ids)
    return class_by_unit


def _count_class_pairs(block_mapper: Callable, classes: int) -> np.ndarray:
    def count_block_pairs(
        links: AdjacencyBlock, own: np.ndarray, theirs: np.ndarray
    ) -> dict:
        successor_mask = links.after()
        flat_indices = (
            np.repeat(own.astype(np.int64) * classes, links.lengths[::2])
            + theirs[successor_mask]
        )
        counts = np.bincount(flat_indices, links.counts[successor_mask]).astype(
            np.int64
        )
        return {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts_df = block_mapper(count_block_pairs, "cell long, count long")
    return _to_dense_matrix(
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")), classes
    )


def _sweep_block(
    links: AdjacencyBlock,
    own: np.ndarray,
    theirs: np.ndarray,
    pairs: np.ndarray,
    blocks: int,
) -> dict:
    """Run one exchange sweep over a block and return each `unit` with its current `word_class` and `best` class.

    Units are reassigned in batches, each of which sees earlier updates. The most frequent units come first and carry
    the most weight, so batches start small. Otherwise they could all be assigned to the same empty class.
    """
    num_classes = len(pairs)
    pairs = pairs.copy()
    theirs = theirs.copy()
    offsets = lengths_to_offsets(links.lengths)
    units = links.units
    assignments = own.astype(np.int64)
    one_hot = np.eye(len(pairs))
    # Only neighbours in this block can change class during this pass.
    local_edges = np.flatnonzero(links.neighbours % blocks == units[0] % blocks)
    start = 0
    while start < len(units):
        stop = min(BATCH_GROWTH_FACTOR * start + 1, start + UNIT_BATCH_SIZE, len(units))
        edge_slice = slice(offsets[2 * start], offsets[2 * stop])
        old_classes = assignments[start:stop].copy()
        batch_edges = local_edges[
            np.searchsorted(local_edges, edge_slice.start) : np.searchsorted(
                local_edges, edge_slice.stop
            )
        ]
        rows, directions = np.divmod(
            np.searchsorted(offsets, batch_edges, "right") - 1 - 2 * start, 2
        )
        neighbour_indices = np.searchsorted(units, links.neighbours[batch_edges])
        counts = links.counts[batch_edges]
        theirs[batch_edges] = old_neighbour_classes = assignments[neighbour_indices]
        is_self_loop = neighbour_indices == start + rows

        flat_indices = (
            np.repeat(
                np.arange(2 * len(old_classes)) * num_classes,
                links.lengths[2 * start : 2 * stop],
            )
            + theirs[edge_slice]
        )
        contexts = np.bincount(
            flat_indices, links.counts[edge_slice], 2 * num_classes * len(old_classes)
        ).reshape(-1, 2, num_classes)
        self_loop_counts = (
            np.bincount(rows[is_self_loop], counts[is_self_loop], len(old_classes)) / 2
        )
        contexts[np.arange(len(old_classes)), :, old_classes] -= self_loop_counts[
            :, None
        ]
        best_classes = find_best_classes(
            pairs, old_classes, contexts.reshape(len(old_classes), -1), self_loop_counts
        )
        assignments[start:stop] = new_classes = np.where(
            units[start:stop] == BOUNDARY_ID, old_classes, best_classes
        )

        moved = np.flatnonzero(new_classes != old_classes)
        deltas = one_hot[new_classes[moved]] - one_hot[old_classes[moved]]
        pairs += (
            deltas.T @ contexts[moved, 0]
            + contexts[moved, 1].T @ deltas
            + np.diag(self_loop_counts[moved] @ deltas)
        )
        # Correct bigrams whose units both moved: each unit's update above assumed that the other kept its class.
        new_neighbour_classes = assignments[neighbour_indices]
        stale_edges = np.flatnonzero(
            (directions == 0)
            & ~is_self_loop
            & (new_neighbour_classes != old_neighbour_classes)
        )
        for unit_classes, weights in (
            (new_classes, counts[stale_edges]),
            (old_classes, -counts[stale_edges]),
        ):
            np.add.at(
                pairs,
                (unit_classes[rows[stale_edges]], new_neighbour_classes[stale_edges]),
                weights,
            )
            np.subtract.at(
                pairs,
                (unit_classes[rows[stale_edges]], old_neighbour_classes[stale_edges]),
                weights,
            )
        start = stop
    return {"unit": units, "word_class": own.astype(np.int64), "best": assignments}


def _to_dense_matrix(cells: DataFrame, size: int) -> np.ndarray:
    matrix = np.zeros(size * size)
    for batch in cells.toArrow().to_batches():
        matrix[batch["cell"].to_numpy()] = batch["count"].to_numpy()
    return matrix.reshape(size, size)


def _concat_into_batches(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate (2, n) arrays into batches of at least `BIGRAMS_AT_ONCE` columns. The last may be smaller."""
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += chunk.shape[1]
        if size >= BIGRAMS_AT_ONCE:
            yield np.concatenate(buffer, axis=1)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer, axis=1)


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=-1))


def _pack(values: np.ndarray) -> bytes:
    return _compress(values.astype(np.min_scalar_type(values.max())))


def _unpack(packed: bytes) -> np.ndarray:
    return _decompress(packed).astype(np.int64)


def _delta_encode(values: np.ndarray) -> bytes:
    """Delta-encode and compress mostly increasing values. Negative deltas wrap around, as does the decoding sum."""
    return _compress(
        np.diff(values, prepend=0).astype(np.min_scalar_type(values.max()))
    )


def _delta_decode(packed: bytes) -> np.ndarray:
    deltas = _decompress(packed)
    return np.cumsum(deltas, dtype=deltas.dtype).astype(np.int64)


def _compress(values: np.ndarray) -> bytes:
    """Compress unsigned integers, byte-shuffled so that small values compress well. The first byte is the item size."""
    byte_planes = np.ascontiguousarray(
        values.view(np.uint8).reshape(-1, values.itemsize).T
    )
    return bytes([values.itemsize]) + zstandard.compress(byte_planes, 1)


def _decompress(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(
        zstandard.decompress(memoryview(packed)[1:]), np.uint8
    ).reshape(packed[0], -1)
    return np.stack(byte_planes, axis=1).view(f"u{len(byte_planes)}").ravel()
