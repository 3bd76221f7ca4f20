"""Mix sources to target weights using systematic sampling.

Each source's documents are mapped to consecutive intervals whose length is their expected number of copies. The
intervals are shifted by a single random offset, and a document is sampled once for each integer in its interval.
Documents are ordered by size, so long and short ones are sampled evenly and the sampled word count is within about
one document of the target.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    isnotnull,
    least,
    lit,
    log2,
    pmod,
    row_number,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from movescore.llm.columns import (
    restore_passthrough_columns,
    alias_passthrough_columns,
    word_count,
)
from movescore.llm.positions import hash_range_bucket, with_skew_salt, with_positions
from movescore.operators.skew import join_summary
from movescore.runtime import materialize

# Fixed-point scale for expected copy counts, so that their sums are exact.
COPY_SCALE = 1 << 24
SIZE_BINS_PER_DOUBLING = 16
PLAN_COLUMNS = ["size", "source_size", "target", "copies"]


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the sources in code point order, with the null source last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = get(
        lit([float(weight) for weight in weight_cycle]),
        source_index % len(weight_cycle),
    )
    return docs.select("source").distinct().withColumn("weight", weight)


def with_source_targets(
    source_sizes: DataFrame, weights: DataFrame, total_share: float, max_repeats: float
) -> DataFrame:
    """Add a `target` column to `source_sizes`, which has one row per `source` with its `source_size`.

    A budget of `total_share` times the total size is allocated by weight. Each target is capped at `max_repeats` times
    the source's size, and the excess is redistributed by weight. Sources without a positive weight get a target of 0.
    This runs in a single task, but only over the small per-source table.
    """
    source_weights = weights.groupBy(col("source").alias("weighted")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = source_sizes.join(
        source_weights.filter("weight > 0"), expr("source <=> weighted"), "left"
    ).withColumn(
        "cap", when(isnotnull("weight"), col("source_size") * float(max_repeats))
    )
    # Water-filling: sources reach their caps in this order. Each row computes the words per unit of weight assuming
    # only the preceding sources are capped. A wrong assumption always underestimates, so the maximum is correct.
    fill_window = Window.orderBy(col("cap") / col("weight"), "source")
    full_window = fill_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = fill_window.rowsBetween(Window.unboundedPreceding, -1)
    reverse_window = Window.orderBy((col("cap") / col("weight")).desc(), desc("source"))
    remaining_budget = F.sum("source_size").over(full_window) * float(
        total_share
    ) - zeroifnull(F.sum("cap").over(preceding_window))
    levels = sources.withColumn(
        "level",
        when(
            isnotnull("weight"), remaining_budget / F.sum("weight").over(reverse_window)
        ),
    )
    target = least("cap", col("weight") * F.max("level").over(full_window))
    return levels.select(
        *source_sizes.columns, coalesce(target, lit(0.0)).alias("target")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Add each row's `size` in words, its source's `source_size` and `target`, and the number of `copies` to sample.

    `weights` has a `weight` per `source`; see `with_source_targets` for how targets are derived. Null is treated as a
    regular source, a null text has size 0, and a source with no words yields no copies. Duplicate rows are sampled
    separately. `copies` is `target / source_size`, rounded up or down. It does not depend on partitioning, except
    when thousands of rows share the same ID.
    """
    sampled = _sample_copies(docs, weights, total_share, max_repeats, seed)
    return sampled.select(*restore_passthrough_columns(docs.columns, PLAN_COLUMNS))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed dataset, with each row repeated unchanged according to its `copies` in `plan_mix`."""
    sampled = _sample_copies(docs, weights, total_share, max_repeats, seed)
    repeated = sampled.withColumn("copy", explode(array_repeat(lit(0), col("copies"))))
    return repeated.select(*restore_passthrough_columns(docs.columns))


def _sample_copies(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float,
    max_repeats: float,
    seed: int,
) -> DataFrame:
    row_count = docs.count()
    bucket_cols = ["size_class", "cell", "lane"]
    sized_docs = docs.select(
        *alias_passthrough_columns(docs.columns),
        "source",
        _source_key().alias("source_key"),
        word_count().alias("size"),
        xxhash64("doc_id", lit(seed)).alias("id_hash"),
        xxhash64("text").alias("text_hash"),
    )
    bucketed_docs = with_skew_salt(sized_docs, row_count).withColumns(
        {
            "size_class": zeroifnull(
                floor(log2(col("size") + 1) * SIZE_BINS_PER_DOUBLING)
            ),
            "cell": hash_range_bucket(col("id_hash"), docs, row_count),
        }
    )
    bucket_totals = materialize(
        bucketed_docs.groupBy("source", "source_key", *bucket_cols).agg(
            count("*").alias("count"), F.sum("size").alias("size")
        )
    )
    source_sizes = bucket_totals.groupBy("source", "source_key").agg(
        F.sum("size").alias("source_size")
    )
    sources = with_source_targets(
        source_sizes, weights, total_share, max_repeats
    ).select(
        "source_key",
        "source_size",
        "target",
        F.round(zeroifnull(try_divide("target", "source_size")) * COPY_SCALE)
        .cast("long")
        .alias("expected"),
        pmod(xxhash64("source_key", lit(seed)), lit(COPY_SCALE)).alias("shift"),
    )
    indexed_docs = with_positions(
        bucketed_docs,
        bucket_totals,
        "source_key",
        bucket_cols,
        ["id_hash", "text_hash"],
    )
    # All documents in a source have the same expected copy count, so the prefix sum reduces to a product.
    interval_start = "shift + position * expected"
    num_copies = expr(
        f"({interval_start} + expected) div {COPY_SCALE} - ({interval_start}) div {COPY_SCALE}"
    )
    return join_summary(indexed_docs, sources, ["source_key"]).withColumn(
        "copies", num_copies.cast("int")
    )


def _source_key() -> Column:
    """Encode `source` as a non-null join key."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))
