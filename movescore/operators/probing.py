"""Sample value distributions to balance partitions. This affects only performance, never results."""

import numpy as np
from pyspark.sql import Column, DataFrame

from movescore.runtime import get_parallelism

SAMPLE_ROWS_PER_PARTITION = 32
PARTITIONS_PER_TASK = 4
MAX_PARTITIONS = 2**15


def choose_partition_count(df: DataFrame) -> int:
    """Choose enough logical partitions to roughly balance the load when they are hashed to tasks."""
    return min(PARTITIONS_PER_TASK * get_parallelism(df.sparkSession), MAX_PARTITIONS)


def sample_sorted_values(
    df: DataFrame, column: Column, num_partitions: int, row_count: int
) -> np.ndarray:
    """Sample a few dozen rows per partition, regardless of input size, and return their sorted non-null values."""
    fraction = min(1.0, SAMPLE_ROWS_PER_PARTITION * num_partitions / row_count)
    sample = df.select(column.alias("value")).sample(fraction, seed=0).dropna()
    return np.sort(sample.toArrow()["value"].to_numpy())


def estimate_quantiles(df: DataFrame, column: Column, min_partition_rows: int) -> list:
    """Estimate boundaries that split the rows into partitions of similar size.

    Uses `choose_partition_count` partitions, or fewer if needed to give each about `min_partition_rows` rows.
    """
    row_count = df.count()
    num_partitions = min(choose_partition_count(df), row_count // min_partition_rows)
    if num_partitions < 2:
        return []
    values = sample_sorted_values(df, column, num_partitions, row_count)
    return (
        values[np.arange(1, num_partitions) * len(values) // num_partitions].tolist()
        if len(values)
        else []
    )
