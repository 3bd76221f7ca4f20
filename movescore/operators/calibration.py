"""Measure probability calibration and map predicted probabilities to observed execution rates."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    count,
    explode,
    expr,
    lead,
    sequence,
)

from movescore.operators.evaluation import (
    get_evaluable_scores,
    aggregate_score_counts,
    score_ranges,
)
from movescore.operators.ranking import RANGE
from movescore.schemas import MODEL_KEY

# Pickle this module by value, so executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGES_PER_MERGE = 64


def compute_calibration_bins(
    scores: DataFrame, keys: Sequence[str] = MODEL_KEY, num_bins: int = 10
) -> DataFrame:
    """Compute mean probability and execution rate per equal-width bin, plus each group's expected calibration error."""
    bin_stats = (
        get_evaluable_scores(scores)
        .groupBy(
            *keys,
            expr(
                f"int(least(floor(probability * {num_bins}), {num_bins - 1})) AS bin_no"
            ),
        )
        .agg(
            count("*").alias("row_count"),
            F.sum("executed").alias("executed_rows"),
            avg("probability").alias("mean_probability"),
            avg("executed").alias("execution_rate"),
        )
    )
    group_window = Window.partitionBy(*keys)
    weighted_error = F.sum(expr("row_count * abs(mean_probability - execution_rate)"))
    return bin_stats.withColumn(
        "calibration_error",
        weighted_error.over(group_window) / F.sum("row_count").over(group_window),
    )


def fit_isotonic_mapping(
    scores: DataFrame, keys: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Fit an exact least-squares isotonic regression that maps each distinct probability to an execution rate.

    The pool adjacent violators algorithm (PAVA) gives the same result in any merge order. Each
    probability range is therefore pooled independently, and only its few resulting blocks are
    merged with those of adjacent ranges in a tree reduction.
    """
    ranges = score_ranges(scores)
    counts = aggregate_score_counts(scores, keys).selectExpr(
        *keys,
        "probability",
        "executed + unexecuted AS row_count",
        "executed AS executed_rows",
    )
    counts_with_range = ranges.assign(counts)
    last_range = len(ranges.cuts) + 1

    blocks = _pool_within_spans(counts_with_range, keys, 1)
    width = 1
    while width <= last_range:
        width *= RANGES_PER_MERGE
        blocks = _pool_within_spans(blocks, keys, width)

    # Replicate each block's rate to every range it covers, so that each range can be forward-filled independently.
    end_range = lead(RANGE, default=last_range).over(
        Window.partitionBy(*keys).orderBy("probability")
    )
    block_rates = blocks.withColumn("reach", end_range).select(
        *keys,
        "probability",
        explode(sequence(RANGE, "reach")).alias(RANGE),
        expr("executed_rows / row_count AS calibrated"),
    )
    fill_window = (
        Window.partitionBy(*keys, RANGE)
        .orderBy("probability", asc_nulls_last("calibrated"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        counts_with_range.unionByName(block_rates, allowMissingColumns=True)
        .select(
            *counts.columns, F.max("calibrated").over(fill_window).alias("calibrated")
        )
        .where("row_count IS NOT NULL")
    )


def _pool_within_spans(blocks: DataFrame, keys: Sequence[str], width: int) -> DataFrame:
    """Run PAVA within each span of `width` adjacent ranges. A task holds only one batch and its pending blocks."""
    spans = blocks.withColumn("span", expr(f"{RANGE} div {width}"))
    span_keys = [*keys, "span"]

    def pool_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = []
        for batch in batches:
            by_span = pd.concat([*pending, batch]).groupby(span_keys, sort=False)
            *completed, last_span = (
                _pool_adjacent_violators(span) for _, span in by_span
            )
            if completed:
                yield pd.concat(completed)
            pending = [last_span]
        yield from pending

    sorted_spans = spans.repartition(*span_keys).sortWithinPartitions(
        *span_keys, "probability"
    )
    return sorted_spans.mapInPandas(pool_batches, spans.schema).drop("span")


def _pool_adjacent_violators(blocks: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent sorted blocks until rates strictly increase. Return each block's first row with summed counts."""
    stack = []
    for start, rows, executed in pool_non_increasing_runs(
        blocks["row_count"].to_numpy(), blocks["executed_rows"].to_numpy()
    ):
        while stack and stack[-1][2] * rows >= executed * stack[-1][1]:
            start, prev_rows, prev_executed = stack.pop()
            rows = rows + prev_rows
            executed = executed + prev_executed
        stack.append((start, rows, executed))
    block_starts, row_counts, executed_rows = np.array(stack).T
    return blocks.iloc[block_starts].assign(
        row_count=row_counts, executed_rows=executed_rows
    )


def pool_non_increasing_runs(rows: np.ndarray, executed: np.ndarray) -> list[list[int]]:
    """Pool runs of non-increasing rates in vectorized passes, as long as a pass removes over 10% of the blocks.

    Return the start index, row count and executed count of each block.
    """
    block_starts = np.arange(len(rows))
    while len(
        run_starts := np.flatnonzero(np.diff(executed / rows, prepend=-1) > 0)
    ) < 0.9 * len(rows):
        block_starts = block_starts[run_starts]
        rows = np.add.reduceat(rows, run_starts)
        executed = np.add.reduceat(executed, run_starts)
    return np.column_stack([block_starts, rows, executed]).tolist()
