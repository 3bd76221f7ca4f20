"""Vectorized word shingling and BagMinHash signatures (Ertl, 2018) for batches of text.

A shingle's weight is its frequency in the text. Weights are discretized into unit levels, which is exact for counts.
Each level of each shingle is a unit-rate Poisson process whose points are assigned to random signature slots. A slot
stores the minimum arrival time over all levels up to each shingle's weight. Two signatures match in a slot when the
level producing that minimum is in both bags, so the collision probability equals their weighted Jaccard similarity.

To avoid enumerating levels, they are grouped into power-of-two buckets (1, 2, 3-4, 5-8, ...). Each bucket runs one
process at the combined rate, and random bits select a path through its binary tree to a point's level. A process stops
once it passes the signature's maximum arrival time. The cost per bag is therefore the number of distinct shingles
times the logarithm of their weights, plus about m log m points for m slots.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from movescore.llm.arrays import (
    SPLITMIX_GAMMA,
    lengths_to_offsets,
    get_segment_ids,
    get_segment_positions,
    sum_segments,
    hash_uint64,
    split_words,
)

# Arrival times are integer ticks so that they do not depend on the other texts in the batch.
TICKS_PER_UNIT = 2.0**44
MAX_ARRIVAL_TIME = np.iinfo(np.int64).max
POINTS_PER_ROUND = 1 << 15
MAX_POINTS_PER_PROCESS_PER_ROUND = 256


class ShingleBags(NamedTuple):
    """Shingle multisets for a batch: flattened distinct hashes, their weights and the distinct count per text."""

    shingles: np.ndarray
    weights: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleBags:
        """Build bags of lowercased word shingles. A text that is empty or too short yields a single shingle."""
        words, word_counts = split_words(texts, ascii_only=False)
        words = words.dictionary_encode()
        vocab = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64)

        padded_lengths = np.maximum(word_counts, shingle_size)
        word_hashes = np.zeros(padded_lengths.sum(), np.uint64)
        starts = lengths_to_offsets(padded_lengths)[:-1]
        word_hashes[
            np.repeat(starts, word_counts) + get_segment_positions(word_counts)
        ] = vocab_hashes[words.indices.to_numpy()]
        window_hashes = word_hashes
        for shift in range(1, shingle_size):
            window_hashes = hash_uint64(window_hashes[:-1]) + word_hashes[shift:]
        shingle_counts = padded_lengths - shingle_size + 1
        shingles = window_hashes[
            np.repeat(starts, shingle_counts) + get_segment_positions(shingle_counts)
        ]

        offsets = lengths_to_offsets(shingle_counts)
        for start, stop in pairwise(offsets):
            shingles[start:stop].sort()
        is_first = shingles != np.roll(shingles, 1)
        is_first[offsets[:-1]] = True
        return cls(
            shingles[is_first],
            np.diff(np.flatnonzero(is_first), append=len(shingles)),
            sum_segments(is_first, shingle_counts),
        )

    def as_sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return one set element per shingle occurrence and each text's set size, preserving overlap between bags."""
        elements = np.repeat(self.shingles, self.weights).view(
            np.int64
        ) + get_segment_positions(self.weights)
        return elements, sum_segments(self.weights, self.lengths)


def compute_signatures(bags: ShingleBags, num_slots: int) -> np.ndarray:
    """Compute BagMinHash signatures as one row of `num_slots` minimum arrival times per bag."""
    bucket_counts = np.frexp(bags.weights - 1)[1] + 1
    shingle_idx = get_segment_ids(bucket_counts)
    bucket_idx = get_segment_positions(bucket_counts)
    # One entry per active process. Its bucket has 2^depth levels, and the bag contains those below `level_limit`.
    bag_idx = get_segment_ids(bags.lengths)[shingle_idx]
    depth = np.maximum(bucket_idx - 1, 0)
    level_limit = bags.weights[shingle_idx] - ((1 << bucket_idx) >> 1)
    rng_state = hash_uint64(
        hash_uint64(bags.shingles[shingle_idx]) + bucket_idx.astype(np.uint64)
    )
    current_time = np.zeros(len(rng_state), np.int64)

    signatures = np.full((len(bags.lengths), num_slots), MAX_ARRIVAL_TIME)
    while len(rng_state):
        num_points = np.clip(
            POINTS_PER_ROUND // len(rng_state), 1, MAX_POINTS_PER_PROCESS_PER_ROUND
        )
        next_states = (
            rng_state
            + SPLITMIX_GAMMA * np.arange(1, num_points + 1, dtype=np.uint64)[:, None]
        )
        bits = hash_uint64(next_states)
        interarrival_times = (
            np.log(((bits >> 11) + 1) * 2.0**-53) * -TICKS_PER_UNIT
        ).astype(np.int64) >> depth
        times = current_time + np.cumsum(interarrival_times, axis=0)
        index_bits = (hash_uint64(bits) >> 1).view(np.int64)
        level = (index_bits >> 32) & ((1 << depth) - 1)
        slot = ((index_bits & 0xFFFFFFFF) * num_slots) >> 32
        np.minimum.at(
            signatures.ravel(),
            (bag_idx * num_slots + slot).ravel(),
            np.where(level < level_limit, times, MAX_ARRIVAL_TIME).ravel(),
        )
        active_idx = np.flatnonzero(times[-1] < signatures.max(axis=1)[bag_idx])
        bag_idx, depth, level_limit, rng_state, current_time = (
            arr[active_idx]
            for arr in (bag_idx, depth, level_limit, next_states[-1], times[-1])
        )
    return signatures


def compute_band_keys(bags: ShingleBags, num_bands: int, band_size: int) -> np.ndarray:
    """Compute one row of LSH keys per bag by hashing each signature band together with its band index."""
    signatures = (
        compute_signatures(bags, num_bands * band_size)
        .view(np.uint64)
        .reshape(-1, num_bands, band_size)
    )
    keys = np.arange(num_bands, dtype=np.uint64) * SPLITMIX_GAMMA
    for slot in range(band_size):
        keys = hash_uint64(keys + signatures[:, :, slot])
    return keys.view(np.int64)
