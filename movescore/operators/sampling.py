"""Reproducible train/test splits, cross-validation folds and class rebalancing for recommendations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    try_divide,
    when,
)

from movescore.functions.decision import is_executed, is_labelled, is_unexecuted
from movescore.functions.draws import (
    SEED,
    sample_fair_binomial,
    poisson,
    random_bits,
    random_index,
    uniform,
)
from movescore.functions.values import sum_if
from movescore.operators.skew import join_summary
from movescore.runtime import scratch_table
from movescore.schemas import BY_NETWORK, LABEL

# Target ratio of unexecuted to executed rows after resampling; the actual ratio is approximate.
REBALANCE_DIVISOR = 3
TRAIN, TEST = "train", "test"


def in_train_split(seed: int = SEED) -> Column:
    """Return a predicate that is true with probability 0.5 and consistent across duplicates of a recommendation."""
    return random_index("half", 2, "rec_id", seed=seed) == 0


def assign_split(seed: int = SEED) -> Column:
    """Assign each recommendation to the 'train' or 'test' split."""
    return when(in_train_split(seed), TRAIN).otherwise(TEST)


def assign_fold(num_folds: int, seed: int = SEED) -> Column:
    """Assign one of `num_folds` cross-validation folds, keeping duplicates of a recommendation in the same fold."""
    return random_index("fold", num_folds, "rec_id", seed=seed).cast("int")


def halves(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Return one row per recommendation, with its row count in `copies` and its split in `half`."""
    return (
        rows.groupBy("rec_id", "network")
        .agg(count("*").alias("copies"))
        .withColumn("half", assign_split(seed))
    )


def split_copies_randomly(
    rows: DataFrame, columns: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Split rows 50/50 independently and return the `train` and `test` row counts for each recommendation.

    The first copy follows `in_train_split`. Only the given columns are shuffled. The result is written to a scratch table.
    """
    counts_df = rows.groupBy("rec_id", *columns).agg(count("*").alias("copies"))
    train_count = in_train_split(seed).cast("long") + sample_fair_binomial(
        col("copies") - 1, random_bits("toss", "rec_id", seed=seed)
    )
    splits_df = counts_df.withColumn("train", train_count).select(
        *columns, "train", expr("copies - train AS test")
    )
    return scratch_table(splits_df, "halves")


def count_split_rows(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Count rows per network and split."""
    return rows.groupBy("network", assign_split(seed).alias("half")).agg(
        count("*").alias("row_count")
    )


def compute_class_ratios(
    typed_rows: DataFrame, divisor: float = REBALANCE_DIVISOR
) -> DataFrame:
    """Compute class counts, class ratio and resampling rate per network, and flag downsampling of executed rows."""
    counts_df = typed_rows.groupBy("network").agg(
        count_if(is_executed()).alias("executed_rows"),
        count_if(is_unexecuted()).alias("unexecuted_rows"),
        count("*").alias("all_rows"),
    )
    ratio = try_divide("unexecuted_rows", "executed_rows")
    return counts_df.select(
        "network",
        "executed_rows",
        "unexecuted_rows",
        expr("all_rows - executed_rows - unexecuted_rows AS other_rows"),
        ratio.alias("class_ratio"),
        (ratio / divisor).alias("sample_rate"),
        (ratio / divisor < 1).alias("shrinks"),
    )


def rebalance(
    counts_df: DataFrame,
    row_id: str | Column,
    keys: Sequence[str] = BY_NETWORK,
    divisor: float | Column = REBALANCE_DIVISOR,
    seed: int = SEED,
) -> DataFrame:
    """Keep all unexecuted rows and sample executed rows with replacement at rate (unexecuted / executed) / divisor.

    Each row of `counts_df` represents `copies` input rows and is identified within its group by `row_id`.
    Sampled counts overwrite `copies`, so no rows are replicated, and the group's `sample_rate` is added.
    A divisor of 0 leaves a group unchanged. A very small group may end up with no executed rows sampled.
    """
    ratio = try_divide(
        sum_if(is_unexecuted(), "copies"), sum_if(is_executed(), "copies")
    )
    rates_df = counts_df.groupBy(*keys).agg(
        try_divide(ratio, lit(divisor)).alias("sample_rate")
    )
    sampled_count = poisson(
        col("sample_rate") * col("copies"), uniform("resample", row_id, seed=seed)
    )
    copies = when(is_executed() & isnotnull("sample_rate"), sampled_count).otherwise(
        col("copies")
    )
    return (
        join_summary(counts_df, rates_df, keys)
        .withColumn("copies", copies)
        .select(*counts_df.columns, "sample_rate")
    )


def rebalance_recommendations(
    typed_rows: DataFrame, divisor: float = REBALANCE_DIVISOR, seed: int = SEED
) -> DataFrame:
    """Return one row per labelled recommendation, with its rebalanced row count in `copies`."""
    counts_df = (
        typed_rows.filter(is_labelled())
        .groupBy("rec_id", "network", LABEL)
        .agg(count("*").alias("copies"))
    )
    return rebalance(
        scratch_table(counts_df, "labelled"), "rec_id", BY_NETWORK, divisor, seed
    )


def count_balanced_rows(balanced_df: DataFrame) -> DataFrame:
    """Return the resampling rate and class counts per network after `rebalance`."""
    return balanced_df.groupBy("network", "sample_rate").agg(
        F.sum("copies").alias("balanced_rows"),
        sum_if(is_executed(), "copies").alias("balanced_executed"),
        sum_if(is_unexecuted(), "copies").alias("balanced_unexecuted"),
    )


def seeded_random_split(rows: DataFrame, seed: int = SEED) -> list[DataFrame]:
    """Split 50/50 into train and test with `randomSplit`. The result depends on row order within partitions."""
    return rows.randomSplit([0.5, 0.5], seed)


def seeded_rebalance(
    typed_rows: DataFrame, sample_rate: float, seed: int = SEED
) -> DataFrame:
    """Return one network's unexecuted rows, followed by executed rows sampled with replacement by `DataFrame.sample`."""
    return typed_rows.filter(is_unexecuted()).union(
        typed_rows.filter(is_executed()).sample(True, sample_rate, seed)
    )
