"""Assign rows to grid cells using per-group bin edges.

A tree model gives all rows in a cell the same score. Counting and scoring cells instead of rows
keeps the cost of training and scoring independent of table size.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    lead,
    lit,
    log2,
    row_number,
    signum,
    when,
)
from pyspark.sql.types import ArrayType, LongType

from movescore.functions.values import explode_constants, is_finite
from movescore.operators.features import unpivot_features
from movescore.operators.ranking import cumulative_window
from movescore.operators.skew import join_lookup
from movescore.runtime import create_local_dataframe, materialize

CELL = "cell"
NO_CELL = -1

# Number of bins per feature used by Spark ML tree learners.
NUM_BINS = 32
# Histogram buckets per power of two, and the number of sub-buckets an oversized bucket is split into.
BUCKETS_PER_OCTAVE = 256


def just_above(edge: float) -> float:
    """Return the Bucketizer split that puts a value equal to `edge` in the lower bin, matching tree splits."""
    return math.nextafter(edge, math.inf)


@dataclass(frozen=True)
class FeatureGrid:
    """Ascending bin edges for each group and feature. A value equal to an edge falls in the lower bin.

    A group is a tuple of values of the `keys` columns and corresponds to one model.
    """

    keys: Sequence[str]
    features: Sequence[str]
    edges: Mapping[tuple, Sequence[Sequence[float]]]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        features: Sequence[str],
        weight_col: str,
    ) -> FeatureGrid:
        """Build up to `NUM_BINS` quantile bins per group and feature from finite values, weighted by `weight_col`."""
        weighted_df = df.withColumn("weight", col(weight_col)).filter("weight > 0")
        values = unpivot_features(weighted_df, features, [*keys, "weight"])
        return cls._of_steps(
            _refine_buckets(_to_buckets(values), values, [*keys, "feature"], lit(True)),
            keys,
            features,
        )

    @classmethod
    def of_trials(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        features: Sequence[str],
        trials: Iterable,
        in_trial: Column,
    ) -> FeatureGrid:
        """Build bins for each trial (a value of the last key) from the rows whose `part` satisfies `in_trial`."""
        *base_keys, trial_key = keys
        values = unpivot_features(df, features, [*base_keys, "part"]).withColumn(
            "weight", lit(1)
        )
        buckets_by_part = _merge_buckets(
            _to_buckets(values), [*base_keys, "part", "feature"], *_log_bucket_key()
        )
        buckets = buckets_by_part.withColumn(
            trial_key, explode_constants(trials)
        ).filter(in_trial)
        return cls._of_steps(
            _refine_buckets(buckets, values, [*keys, "feature"], in_trial),
            keys,
            features,
        )

    @classmethod
    def _of_steps(
        cls, buckets: DataFrame, keys: Sequence[str], features: Sequence[str]
    ) -> FeatureGrid:
        edges = defaultdict(lambda: {feature: set() for feature in features})
        for *group, feature, edge in _compute_upper_edges(
            buckets, [*keys, "feature"]
        ).collect():
            edges[tuple(group)][feature].add(edge)
        return cls(
            keys,
            features,
            {
                g: [sorted(edge_set - {None}) for edge_set in edges[g].values()]
                for g in sorted(edges)
            },
        )

    def for_each(self, key: str, values: Iterable) -> FeatureGrid:
        """Add a grouping key and replicate the edges for each of its values."""
        edges = {
            (*group, value): group_edges
            for value in values
            for group, group_edges in self.edges.items()
        }
        return FeatureGrid([*self.keys, key], self.features, edges)

    def overlaid(self) -> FeatureGrid:
        """Drop the last key and union the edges across its values. Each new cell lies within one cell of each grid."""
        grids_by_group = defaultdict(list)
        for group, group_edges in self.edges.items():
            grids_by_group[group[:-1]].append(group_edges)
        edges = {
            group: [sorted(set().union(*axis)) for axis in zip(*grids)]
            for group, grids in grids_by_group.items()
        }
        return FeatureGrid(self.keys[:-1], self.features, edges)

    def over(self, features: Sequence[str]) -> FeatureGrid:
        """Project the grid onto a subset of its features."""
        axes = [self.features.index(feature) for feature in features]
        return FeatureGrid(
            self.keys,
            features,
            {g: [edges[axis] for axis in axes] for g, edges in self.edges.items()},
        )

    def size(self, group: tuple) -> int:
        """Return the number of cells in a group."""
        return math.prod(len(edges) + 1 for edges in self.edges[group])

    @property
    def cell_count(self) -> int:
        return sum(map(self.size, self.edges))

    @cached_property
    def first_cells(self) -> dict[tuple, int]:
        """The first cell ID of each group. Cells within a group are numbered in row-major order."""
        return {
            group: group_idx * self._stride
            for group_idx, group in enumerate(self.edges)
        }

    def place_in_group(self) -> Column:
        """Return the cell's index within its group, which is independent of other groups' data."""
        return col(CELL) % self._stride

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the `cell` column, set to `NO_CELL` for unknown groups or non-finite feature values.

        A single Bucketizer splits each feature on the edges of all groups. A per-group lookup then
        maps each bucket to a cell offset.
        """
        bucket_cols, offset_cols = (
            [f"_{prefix}_{feature}" for feature in self.features]
            for prefix in ("bucket", "offsets")
        )
        splits = [[*lower_bounds, math.inf] for lower_bounds in self._bucket_lows]
        bucketizer = Bucketizer(
            inputCols=list(self.features),
            outputCols=bucket_cols,
            splitsArray=splits,
            handleInvalid="keep",
        )

        schema = df.select(*self.keys).schema.add("_first_cell", LongType())
        for name in offset_cols:
            schema.add(name, ArrayType(LongType()))
        lookup_rows = [
            (*group, self.first_cells[group], *self._bucket_offsets(group))
            for group in self.edges
        ]
        lookup_df = create_local_dataframe(df.sparkSession, lookup_rows, schema)
        lookup_size = len(lookup_rows) * sum(map(len, splits))

        offset_sql = " + ".join(
            f"get({offsets}, int({bucket}))"
            for offsets, bucket in zip(offset_cols, bucket_cols)
        )
        cell = coalesce(
            when(is_finite(*self.features), expr(f"_first_cell + {offset_sql}")),
            lit(NO_CELL),
        )
        bucketed_df = bucketizer.transform(
            join_lookup(df, lookup_df, self.keys, lookup_size)
        )
        return bucketed_df.select(*df.columns, cell.alias(CELL))

    def condense(
        self, df: DataFrame, *aggregates: Column, by: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate to one row per non-empty cell and `by` columns, with representative feature values for the cell."""
        representative_values = (
            F.min(feature).alias(feature) for feature in self.features
        )
        return (
            self.locate(df)
            .groupBy(*self.keys, CELL, *by)
            .agg(*representative_values, *aggregates)
        )

    @cached_property
    def _bucket_lows(self) -> list[list[float]]:
        """Lower bounds of the buckets formed by all groups' edges; always at least two per feature."""
        lower_bounds = [{-math.inf, 1.0} for _ in self.features]
        for group_edges in self.edges.values():
            for feature_bounds, edges in zip(lower_bounds, group_edges):
                feature_bounds.update(
                    low for low in map(just_above, edges) if low < math.inf
                )
        return [sorted(feature_bounds) for feature_bounds in lower_bounds]

    def _bucket_offsets(self, group: tuple) -> Iterator[np.ndarray]:
        cells_per_bin = self.size(group)
        for edges, lower_bounds in zip(self.edges[group], self._bucket_lows):
            cells_per_bin //= len(edges) + 1
            yield np.searchsorted(edges, lower_bounds) * cells_per_bin

    @cached_property
    def _stride(self) -> int:
        return max(map(self.size, self.edges), default=1)


def _log_bucket_key() -> tuple[Column, Column]:
    return signum("low"), floor(log2(F.abs("low")) * BUCKETS_PER_OCTAVE)


def _to_buckets(values: DataFrame) -> DataFrame:
    return values.withColumns({"low": col("value"), "high": col("value")})


def _merge_buckets(
    buckets: DataFrame, keys: Sequence[str], *bucket_keys: Column | str
) -> DataFrame:
    aggregates = (
        F.sum("weight").alias("weight"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    return (
        buckets.groupBy(*keys, *bucket_keys)
        .agg(*aggregates)
        .select(*keys, "weight", "low", "high")
    )


def _refine_buckets(
    buckets: DataFrame, values: DataFrame, keys: Sequence[str], group_filter: Column
) -> DataFrame:
    """Build per-group histogram buckets [`low`, `high`], each with at most one bin's `weight` or one distinct value.

    A log-scale histogram is usually sufficient. Oversized buckets are repeatedly subdivided, however narrow they
    are. Unlike a sample or a quantile sketch, these few thousand counts are independent of row order, so the
    resulting edges and models are deterministic.

    `buckets` holds the `values`, either unaggregated or pre-aggregated. If `values` lacks a key column, each value
    counts towards every group that satisfies `group_filter`.
    """
    value = col("value")
    low = col("low")
    high = col("high")
    is_oversized = (low < high) & (
        NUM_BINS * col("weight") > F.sum("weight").over(Window.partitionBy(*keys))
    )
    sub_bucket_keys = {
        "within": low,
        "place": floor((value - low) / (high - low) * BUCKETS_PER_OCTAVE),
    }
    buckets = _merge_buckets(buckets, keys, *_log_bucket_key())
    join_keys = [key for key in keys if key in values.columns]
    while True:
        buckets = materialize(buckets.withColumn("crowded", is_oversized))
        oversized_df = buckets.filter("crowded").select(*keys, "low", "high")
        if not (oversized_count := oversized_df.count()):
            return buckets
        joined_df = join_lookup(
            values, oversized_df, join_keys, oversized_count * len(oversized_df.columns)
        )
        matched_df = joined_df.filter(
            value.between(low, high) & group_filter
        ).withColumns(sub_bucket_keys)
        sub_buckets = _merge_buckets(_to_buckets(matched_df), keys, *sub_bucket_keys)
        buckets = buckets.filter("NOT crowded").drop("crowded").union(sub_buckets)


def _compute_upper_edges(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's upper bin edges as the midpoints between adjacent bins; null for the last bin."""
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy("low")
    midpoint_rank = (
        F.sum("weight").over(cumulative_window(keys, "low")) - col("weight") / 2
    )
    bin_no = when(
        count("*").over(group_window) <= NUM_BINS, row_number().over(ordered_window)
    ).otherwise(floor(NUM_BINS * midpoint_rank / F.sum("weight").over(group_window)))
    return (
        buckets.withColumn("bin_no", bin_no)
        .withColumns(
            {
                "next_bin_no": lead("bin_no").over(ordered_window),
                "next_low": lead("low").over(ordered_window),
            }
        )
        .filter("NOT next_bin_no <=> bin_no")
        .selectExpr(*keys, "high / 2 + next_low / 2")
    )
