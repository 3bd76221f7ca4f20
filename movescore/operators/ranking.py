"""Exact running totals over ordered values, without sorting a whole group in one task.

Rows are first counted per distinct value, which collapses ties. The values are then bucketed into
ranges of similar size. Each range is summed independently and offset by the totals of the preceding ranges.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, expr, lit

from movescore.operators.probing import estimate_quantiles

RANGE = "value_range"
LEAST_ROWS_PER_RANGE = 2_000


@dataclass(frozen=True)
class ValueRanges:
    """Boundaries that bucket a double column into ordered ranges. They affect performance only, not results."""

    column: str
    cuts: Sequence[float]

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> ValueRanges:
        """Build ranges with similar row counts regardless of the value distribution, in one pass without a shuffle."""
        return cls(column, estimate_quantiles(rows, col(column), LEAST_ROWS_PER_RANGE))

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's zero-based range index, or -1 for a null value."""
        splits = sorted({-math.inf, 0.0, *self.cuts, math.inf})
        bucketed_df = Bucketizer(
            splits=splits, inputCol=self.column, outputCol=RANGE, handleInvalid="keep"
        ).transform(rows)
        # A non-nullable index stops joins from pushing down a null filter, which would prevent scan reuse.
        return bucketed_df.withColumn(RANGE, coalesce(col(RANGE).cast("int"), lit(-1)))


def cumulative_window(
    keys: Sequence[str], order_by: str, descending: bool = False
) -> WindowSpec:
    """Return a window from the start of the partition through the current row."""
    ordering = desc(order_by) if descending else asc(order_by)
    return (
        Window.partitionBy(*keys)
        .orderBy(ordering)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def with_running_totals(
    counts_df: DataFrame,
    keys: Sequence[str],
    ranges: ValueRanges,
    amounts: Sequence[str],
    descending: bool = False,
    only_ranges: Column | None = None,
) -> DataFrame:
    """Add `running_<amount>` and `total_<amount>` to a DataFrame with one row per non-null key and value.

    `only_ranges` is a predicate on a range's `before_<amount>`, `through_<amount>` and `total_<amount>`.
    Callers that need only a few ranks can use it to prune the other ranges before sorting.
    """
    range_keys = [*keys, RANGE]
    bucketed_df = ranges.assign(
        counts_df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    )
    group_window = cumulative_window(keys, RANGE, descending)
    range_window = cumulative_window(range_keys, ranges.column, descending)
    offset_columns = []
    for amount in amounts:
        running_total = F.sum(amount).over(group_window)
        offset_columns += [
            running_total.alias(f"through_{amount}"),
            (running_total - col(amount)).alias(f"before_{amount}"),
            F.sum(amount).over(Window.partitionBy(*keys)).alias(f"total_{amount}"),
        ]
    range_sums_df = bucketed_df.groupBy(range_keys).agg(
        *(F.sum(amount).alias(amount) for amount in amounts)
    )
    offsets_df = range_sums_df.select(*range_keys, *offset_columns)
    if only_ranges is not None:
        offsets_df = offsets_df.filter(only_ranges)
    return bucketed_df.join(offsets_df, range_keys).select(
        *counts_df.columns,
        *(
            (col(f"before_{amount}") + F.sum(amount).over(range_window)).alias(
                f"running_{amount}"
            )
            for amount in amounts
        ),
        *(f"total_{amount}" for amount in amounts),
    )


def compute_exact_percentiles(
    counts_df: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Compute nearest-rank percentiles of `value` per group, weighted by `count`, as `p<percent>` columns."""
    range_filter = " OR ".join(
        f"(100 * before_count < {percent} * total_count AND {percent} * total_count <= 100 * through_count)"
        for percent in percents
    )
    ranked_df = with_running_totals(
        counts_df,
        keys,
        ValueRanges.of(counts_df, "value"),
        ["count"],
        only_ranges=expr(range_filter),
    )
    return ranked_df.groupBy(*keys).agg(
        *(
            expr(
                f"min(value) FILTER (WHERE 100 * running_count >= {k} * total_count) AS p{k}"
            )
            for k in percents
        )
    )
