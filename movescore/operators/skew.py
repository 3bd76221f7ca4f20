"""Skew-resistant joins and row expansion for data where one key accounts for a large share of the rows."""

from collections import Counter
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from movescore.operators.probing import choose_partition_count, estimate_quantiles
from movescore.runtime import materialize, get_parallelism

BROADCAST_VALUES = 4_000_000
LEAST_HOT_ROWS = 1_000
COPIES_PER_BLOCK = 10_000
BLOOM_BITS_PER_KEY = 3


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if its cell count is small. Assumes short column values."""
    df = materialize(df)
    return broadcast(df) if _count_values(df) <= BROADCAST_VALUES else df


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], lookup_value_count: int
) -> DataFrame:
    """Left join a lookup table of `lookup_value_count` values, using a broadcast join if small, else a salted join."""
    if lookup_value_count <= BROADCAST_VALUES:
        return rows.join(broadcast(lookup_df), list(on), "left")
    return join_salted(rows, lookup_df, on)


def join_summary(
    rows: DataFrame, summary_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join an aggregate that is likely to be small, materializing it first to check its size."""
    summary_df = materialize(summary_df)
    return join_lookup(rows, summary_df, on, _count_values(summary_df))


def join_isolating_hot_keys(
    rows: DataFrame, other: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join data that may contain many exact duplicates, which a value-based salt cannot distribute.

    Matching rows of `other` are broadcast so that hot-key rows are not shuffled.
    If they exceed the broadcast limit, hot-key rows are repartitioned round-robin and salted by partition ID.
    """
    is_hot = _hot_key_condition(rows, on)
    if is_hot is None:
        return rows.join(other, list(on), "left")
    hot_left_df = rows.filter(is_hot)
    hot_right_df = materialize(other.filter(is_hot))
    if _count_values(hot_right_df) <= BROADCAST_VALUES:
        hot_joined_df = hot_left_df.join(broadcast(hot_right_df), list(on), "left")
    else:
        hot_joined_df = join_salted(
            hot_left_df.repartition(choose_partition_count(rows)),
            hot_right_df,
            on,
            keys_like=hot_left_df,
        )
    return rows.filter(~is_hot).join(other, list(on), "left").unionByName(hot_joined_df)


def join_salted(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    condition: Column | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Left join with salting to distribute each hot key across many tasks.

    Only hot keys are salted, so only their matches in `other` are replicated. The salt is independent of row order,
    so task retries partition rows identically. `condition` is an additional join predicate. `keys_like`
    is a DataFrame with the same keys as `rows` that is cheaper to scan for hot keys.
    """
    join_keys = list(on)
    is_hot = _hot_key_condition(rows if keys_like is None else keys_like, on)
    if is_hot is not None:
        num_salts = choose_partition_count(rows)
        salt = pmod(F.hash(spark_partition_id(), *rows.columns), lit(num_salts))
        rows = rows.withColumn("_salt", when(is_hot, salt).otherwise(0))
        other = other.withColumn(
            "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
        )
        join_keys.append("_salt")
    right_keys = {key: f"_other_{key}" for key in join_keys}
    predicates = [col(key) == col(right_key) for key, right_key in right_keys.items()]
    joined_df = rows.join(
        other.withColumnsRenamed(right_keys),
        predicates if condition is None else [*predicates, condition],
        "left",
    )
    return joined_df.drop("_salt", *right_keys.values())


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` without shuffling them into those whose integer key is definitely not in `keys`, and possible matches.

    The Bloom filter has a bounded size, so it can be broadcast regardless of the number of keys.
    """
    word_index = pmod(
        xxhash64(col(on).cast("long")), lit(max(BROADCAST_VALUES // 2, 1))
    )
    hash_bits = (
        expr(f"shiftleft(1L, hash(bigint(`{on}`), {seed}) & 63)")
        for seed in range(BLOOM_BITS_PER_KEY)
    )
    bitmask = reduce(lambda acc, bit: acc.bitwiseOR(bit), hash_bits)
    bloom_filter_df = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    joined_df = rows.join(
        broadcast(materialize(bloom_filter_df)), word_index == col("_word"), "left"
    )
    may_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined_df.filter(~may_match).select(rows.columns), joined_df.filter(
        may_match
    ).select(rows.columns)


def _count_values(df: DataFrame) -> int:
    return df.count() * len(df.columns)


def _hot_key_condition(rows: DataFrame, on: Sequence[str]) -> Column | None:
    """Return a predicate for keys with roughly one task's share of the rows or more, or None if there are none.

    A hot key spans several adjacent quantiles of the key hashes, so it can be detected without a shuffle.
    """
    quantiles = estimate_quantiles(rows, F.hash(*on), LEAST_HOT_ROWS)
    hot_hashes = [
        int(key_hash) for key_hash, count in Counter(quantiles).items() if count > 1
    ]
    return F.hash(*on).isin(hot_hashes) if hot_hashes else None


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], *order_by: Column
) -> DataFrame:
    """Keep the first row per key by `order_by`. With no ordering, keep an arbitrary row (for exact duplicates).

    Rows are deduplicated map-side, so a hot key shuffles only one row per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*(order_by or keys))
    )
    return (
        rows.withColumn("_position", row_number)
        .filter("_position = 1")
        .drop("_position")
    )


def expand_copies(rows: DataFrame) -> DataFrame:
    """Explode each row into `copies` rows, numbered from 1 in `copy_no`.

    Large counts are split into blocks and repartitioned across all tasks before being exploded.
    """
    num_tasks = get_parallelism(rows.sparkSession)
    block_size = COPIES_PER_BLOCK
    data_columns = [column for column in rows.columns if column != "copies"]
    last_block = f"(copies - 1) div {block_size}"
    single_block_df = rows.filter(f"copies BETWEEN 1 AND {block_size}").withColumn(
        "copy_no", expr("explode(sequence(1L, copies))")
    )
    multi_block_df = (
        rows.filter(f"copies > {block_size}")
        .withColumn(
            "task", expr(f"explode(sequence(0L, least({last_block}, {num_tasks - 1})))")
        )
        .repartition(num_tasks, *data_columns, "task")
        .withColumn(
            "block", expr(f"explode(sequence(task, {last_block}, {num_tasks}L))")
        )
        .withColumn(
            "copy_no",
            expr(
                f"explode(sequence(block * {block_size} + 1, least((block + 1) * {block_size}, copies)))"
            ),
        )
    )
    return single_block_df.select(*data_columns, "copy_no").union(
        multi_block_df.select(*data_columns, "copy_no")
    )
