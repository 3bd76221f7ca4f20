"""Distributed row numbering for large groups, without sending a whole group to one task.

Each group is range-partitioned into buckets. Rows are numbered within their bucket, then offset by the total row count
of the preceding buckets.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
)

from movescore.operators.probing import choose_partition_count
from movescore.runtime import scratch_table

LEAST_ROWS_PER_CELL = 2_000
MAX_HOT_IDS = 10_000


def hash_range_bucket(key_hash: Column, df: DataFrame, row_count: int) -> Column:
    """Return an order-preserving bucket id from a hash's leading bits, using enough bits to split `row_count` rows."""
    num_buckets = min(choose_partition_count(df), row_count // LEAST_ROWS_PER_CELL)
    return (
        shiftright(key_hash, 64 - math.ceil(math.log2(num_buckets)))
        if num_buckets > 1
        else lit(0)
    )


def with_skew_salt(df: DataFrame, row_count: int) -> DataFrame:
    """Add a salt column, `lane`, that splits any `id_hash` frequent enough to skew its bucket.

    Rows with a hot key may be identical, so they are salted with their input partition id and materialized to keep
    the salt stable. All other rows get a salt of 0.
    """
    skew_threshold = max(LEAST_ROWS_PER_CELL, row_count // MAX_HOT_IDS)
    hot_keys = [
        row.id_hash
        for row in df.groupBy("id_hash")
        .count()
        .filter(col("count") > skew_threshold)
        .collect()
    ]
    if not hot_keys:
        return df.withColumn("lane", lit(0))
    is_hot_key = col("id_hash").isin(hot_keys)
    salted = scratch_table(
        df.filter(is_hot_key).withColumn("lane", spark_partition_id() + 1), "repeats"
    )
    return df.filter(~is_hot_key).withColumn("lane", lit(0)).unionByName(salted)


def with_positions(
    df: DataFrame,
    bucket_counts: DataFrame,
    group_col: str,
    bucket_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Add `position`, the zero-based row number within each group, ordered by `bucket_cols` and then `order_cols`.

    `bucket_counts` holds the row `count` per group and bucket. These keys must not be null. `df` is shuffled once.
    """
    keys = [group_col, *bucket_cols]
    preceding = (
        Window.partitionBy(group_col)
        .orderBy(*bucket_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = bucket_counts.select(
        *keys, coalesce(F.sum("count").over(preceding), lit(0)).alias("position")
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy(*keys).orderBy(*order_cols)) - 1
    )
    return df.join(offsets, keys).withColumn(
        "position", col("position") + index_in_bucket
    )
