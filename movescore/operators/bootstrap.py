"""Bootstrap confidence intervals for ROC AUC, computed without materializing the resampled rows."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from movescore.functions.draws import SEED, random_bits
from movescore.operators.evaluation import (
    compute_auc_from_counts,
    aggregate_score_counts,
    score_ranges,
)
from movescore.operators.ranking import RANGE
from movescore.runtime import get_parallelism
from movescore.schemas import MODEL_KEY

# Pickle this module by value, so executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_RESAMPLES = 200
# Sized so that the random draws for one chunk fit in the CPU cache.
SCORES_PER_CHUNK = 256
# Scores with up to this many rows are resampled row by row, which is faster than seeding a generator per score.
SMALL_COUNT_THRESHOLD = 8

_CLASS_COLUMNS = ("executed", "unexecuted")

# Inverse-CDF lookup table that maps a random 16-bit value to a Poisson(1) draw.
_POISSON_1_CDF = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 12)]))
_POISSON_1_LOOKUP = np.searchsorted(
    _POISSON_1_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)


def compute_auc_interval(
    scores: DataFrame,
    keys: Sequence[str] = MODEL_KEY,
    num_resamples: int = NUM_RESAMPLES,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Compute the exact ROC AUC and its Poisson bootstrap percentile interval for groups with both classes.

    Each task resamples its sorted score segments and emits three sums per segment and resample.
    Resample 0 is the original data. Draws are seeded per score, so they do not depend on partitioning.
    """
    ranges = score_ranges(scores)
    range_keys = [*keys, RANGE]
    seed_columns = {
        f"{name}_seed": random_bits(name, *keys, "probability", seed=seed)
        for name in _CLASS_COLUMNS
    }
    counts = aggregate_score_counts(scores, keys)

    def resample_segment(segment: pd.DataFrame) -> pd.DataFrame:
        segment_key = {
            column: segment[column].iloc[0] for column in (*keys, "probability")
        }
        return pd.DataFrame(
            segment_key | _compute_bootstrap_sums(segment, num_resamples)
        )

    def resample_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.concat(
                resample_segment(segment)
                for _, segment in batch.groupby(range_keys, sort=False)
            )

    # Set the partition count explicitly: Spark sizes partitions by bytes, and this data is small but CPU-intensive.
    segments = (
        ranges.assign(counts)
        .repartition(
            min(get_parallelism(scores.sparkSession), len(ranges.cuts) + 1), *range_keys
        )
        .sortWithinPartitions(*range_keys, "probability")
        .withColumns(seed_columns)
        .mapInPandas(
            resample_partition,
            counts.selectExpr("*", "0D AS ordered_pairs", "0L AS resample").schema,
        )
    )
    tail = (1 - confidence) / 2
    return (
        compute_auc_from_counts(segments, [*keys, "resample"], ranges)
        .groupBy(*keys)
        .agg(
            expr("max(executed + unexecuted) FILTER (WHERE resample = 0) AS row_count"),
            expr("max(auc_roc) FILTER (WHERE resample = 0) AS auc_roc"),
            expr(
                f"percentile(auc_roc, {tail}D) FILTER (WHERE resample > 0) AS auc_low"
            ),
            expr(
                f"percentile(auc_roc, {1 - tail}D) FILTER (WHERE resample > 0) AS auc_high"
            ),
        )
        .where("auc_roc IS NOT NULL")
    )


def _compute_bootstrap_sums(
    segment: pd.DataFrame, num_resamples: int
) -> dict[str, np.ndarray]:
    """Compute class totals and concordant pairs per resample for a segment sorted by ascending score."""
    class_arrays = [
        (segment[name].to_numpy(), segment[f"{name}_seed"].to_numpy().astype(np.uint64))
        for name in _CLASS_COLUMNS
    ]
    total_executed, total_unexecuted, concordant_pairs = np.zeros(
        (3, num_resamples + 1)
    )
    for start in range(0, len(segment), SCORES_PER_CHUNK):
        chunk = slice(start, start + SCORES_PER_CHUNK)
        executed, unexecuted = (
            _resample_counts(counts[chunk], seeds[chunk], num_resamples)
            for counts, seeds in class_arrays
        )
        has_executed = executed[:, 0] > 0
        unexecuted_below = (
            total_unexecuted
            + unexecuted.cumsum(axis=0)[has_executed]
            - unexecuted[has_executed] / 2
        )
        concordant_pairs += (executed[has_executed] * unexecuted_below).sum(axis=0)
        total_executed += executed.sum(axis=0)
        total_unexecuted += unexecuted.sum(axis=0)
    return {
        "executed": total_executed.astype(np.int64),
        "unexecuted": total_unexecuted.astype(np.int64),
        "ordered_pairs": concordant_pairs,
        "resample": np.arange(num_resamples + 1),
    }


def _resample_counts(
    counts: np.ndarray, seeds: np.ndarray, num_resamples: int
) -> np.ndarray:
    """Return one row per score: its original count, followed by a Poisson(count) draw for each resample."""
    small_counts = np.where(counts <= SMALL_COUNT_THRESHOLD, counts, 0)
    small_draws = np.zeros((len(counts), num_resamples), dtype=np.uint8)
    for i in range(small_counts.max()):
        small_draws[small_counts > i] += _POISSON_1_LOOKUP.take(
            _generate_random_uint16(seeds[small_counts > i] + i, num_resamples)
        )
    resampled = np.column_stack([counts.astype(float), small_draws])
    for score_idx in np.flatnonzero(counts > SMALL_COUNT_THRESHOLD):
        resampled[score_idx, 1:] = np.random.default_rng(seeds[score_idx]).poisson(
            counts[score_idx], num_resamples
        )
    return resampled


def _generate_random_uint16(seeds: np.ndarray, length: int) -> np.ndarray:
    """Generate a row of random uint16 values per seed, four per SplitMix64 output (using the published constants)."""
    state = seeds[:, None] + np.arange(1, length // 4 + 2, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (state ^ (state >> np.uint64(31))).view(np.uint16)[:, :length]
