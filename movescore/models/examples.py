"""Sufficient statistics for training tree models, in a table whose size is independent of the input row count.

Tree learners discretize each feature into 32 bins, so rows with the same grid cell and label are
interchangeable. Two scans, one for the bins and one for the counts, therefore summarize the full
history without sampling. Resampling, training, evaluation and reporting all run on these counts.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, when

from movescore.functions.decision import is_executed, is_labelled, is_unexecuted
from movescore.functions.draws import SEED
from movescore.functions.values import explode_constants, alias_columns, sum_if
from movescore.operators.binning import CELL, FeatureGrid
from movescore.operators.features import is_usable
from movescore.operators.sampling import REBALANCE_DIVISOR, rebalance
from movescore.runtime import materialize
from movescore.schemas import BY_NETWORK, LABEL


def with_split_counts(
    df: DataFrame, is_train: Column, weight: int | Column = 1
) -> DataFrame:
    """Add `train` and `test` count columns: `weight` for the split selected by `is_train`, otherwise 0."""
    split_conditions = {"train": is_train, "test": ~is_train}
    return df.withColumns(
        {
            split: when(condition, weight).otherwise(0)
            for split, condition in split_conditions.items()
        }
    )


@dataclass(frozen=True)
class Examples:
    """Row counts aggregated by group, grid cell and label.

    `train` and `test` hold the row count of each split. `copies` is the training sample weight and
    initially equals `train`. Rows that are unusable for modelling are counted under a null label.
    """

    grid: FeatureGrid
    cells: DataFrame

    @classmethod
    def of(
        cls, prepared_df: DataFrame, features: Sequence[str], is_train: Column
    ) -> Examples:
        """Build examples from prepared rows, split by `is_train`: true for train, false for test, null for neither."""
        return cls.of_counts(with_split_counts(prepared_df, is_train), features)

    @classmethod
    def of_trials(
        cls,
        usable_df: DataFrame,
        features: Sequence[str],
        trial_col: str,
        trials: Collection,
        is_train: Column,
    ) -> Examples:
        """Build examples for several trials per network, where `is_train` compares a row's `part` with `trial_col`.

        Both scans count each row once, grouped by `part`. Only the aggregated counts are replicated per trial.
        """
        grid = FeatureGrid.of_trials(
            usable_df, [*BY_NETWORK, trial_col], features, trials, is_train
        )
        part_counts_df = (
            grid.overlaid()
            .condense(usable_df, count("*").alias("rows"), by=["part", LABEL])
            .drop(CELL)
        )
        counts_df = with_split_counts(
            part_counts_df.withColumn(trial_col, explode_constants(trials)),
            is_train,
            col("rows"),
        )
        return cls.of_counts(counts_df, features, grid.keys, grid)

    @classmethod
    def of_counts(
        cls,
        counts_df: DataFrame,
        features: Sequence[str],
        keys: Sequence[str] = BY_NETWORK,
        grid: FeatureGrid | None = None,
    ) -> Examples:
        """Sum `train` and `test` by group, cell and label. If `grid` is omitted, fit one on the training rows only."""
        usable_filter = is_usable(features)
        grid = grid or FeatureGrid.of(
            counts_df.filter(usable_filter), keys, features, "train"
        )
        masked_df = counts_df.withColumn(LABEL, when(usable_filter, col(LABEL)))
        cells_df = materialize(
            grid.condense(
                masked_df,
                *alias_columns({split: F.sum(split) for split in ("train", "test")}),
                by=[LABEL],
            )
        )
        return cls(grid, cells_df.withColumn("copies", col("train")))

    def rebalanced(
        self, divisor: float | Column = REBALANCE_DIVISOR, seed: int = SEED
    ) -> Examples:
        """Resample each group's executed training rows. One draw per cell is equivalent to summing per-row draws."""
        resampled_df = rebalance(
            self.cells, self.grid.place_in_group(), self.grid.keys, divisor, seed
        )
        return replace(self, cells=materialize(resampled_df.select(self.cells.columns)))

    def for_each(self, key: str, values: Collection) -> Examples:
        """Replicate the examples for each value of an extra grouping key, to train several models on the same data."""
        return Examples(
            self.grid.for_each(key, values),
            self.cells.withColumn(key, explode_constants(values)),
        )

    def over(self, features: Sequence[str]) -> Examples:
        """Re-aggregate over a subset of the features, preserving the train/test split and sample weights."""
        grid = self.grid.over(features)
        sums = {name: F.sum(name) for name in ("train", "test", "copies")}
        return Examples(
            grid,
            materialize(
                grid.condense(self.cells.drop(CELL), *alias_columns(sums), by=[LABEL])
            ),
        )

    def sizes(self) -> DataFrame:
        """Return row counts per group: total, usable, and by split and class, before and after resampling."""
        usable_filter = is_labelled()
        count_exprs = {
            "input_rows": F.sum("rows"),
            "left_out_rows": sum_if(isnull(LABEL), "rows"),
            "usable_rows": sum_if(usable_filter, "rows"),
            "executed_rows": sum_if(is_executed(), "rows"),
            "train_rows": sum_if(usable_filter, "train"),
            "train_executed": sum_if(is_executed(), "train"),
            "train_unexecuted": sum_if(is_unexecuted(), "train"),
            "test_rows": sum_if(usable_filter, "test"),
            "test_executed": sum_if(is_executed(), "test"),
            "balanced_rows": sum_if(usable_filter, "copies"),
            "balanced_executed": sum_if(is_executed(), "copies"),
        }
        return (
            self.cells.withColumn("rows", expr("train + test"))
            .groupBy(*self.grid.keys)
            .agg(*alias_columns(count_exprs))
        )
