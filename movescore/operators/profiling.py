"""Profile the training data: feature distributions, drift, label conflicts and coverage.

All functions expect DataFrames returned by `prepare`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    ln,
    percentile_approx,
    posexplode,
    trunc,
    try_divide,
    when,
    zip_with,
)

from movescore.functions.decision import is_executed, is_labelled, is_unexecuted
from movescore.functions.text import normalize_code
from movescore.functions.values import is_finite, alias_columns
from movescore.operators.features import (
    union_training_and_daily,
    unpivot_features,
    is_usable,
)
from movescore.operators.ranking import (
    ValueRanges,
    compute_exact_percentiles,
    with_running_totals,
    cumulative_window,
)
from movescore.operators.skew import join_summary
from movescore.runtime import scratch_table
from movescore.schemas import (
    DAILY,
    FEATURES,
    FEATURES_WITH_LEAD_TIME,
    LABEL,
    LEAD_TIME,
    MOVE_CODES,
    TRAINING,
)

DRIFT_BINS = 10
# HyperLogLog sketches with 2^14 registers have a standard error below 1%.
SKETCH_BITS = 14


def compute_feature_statistics(
    prepared_df: DataFrame,
    features: Sequence[str] = FEATURES_WITH_LEAD_TIME,
    percents: Sequence[int] = (25, 50, 75, 99),
) -> DataFrame:
    """Compute counts, summary statistics and exact percentiles for each feature per network and class."""
    keys = ["network", LABEL, "feature"]
    values_df = unpivot_features(
        prepared_df.filter(is_labelled()), features, ["network", LABEL]
    )
    finite_value = when(is_finite("value"), col("value")).alias("value")
    counts_df = scratch_table(
        values_df.groupBy(*keys, finite_value).count(), "value-counts"
    )
    percentiles_df = compute_exact_percentiles(
        counts_df.filter("value IS NOT NULL"), keys, sorted({*percents, 50})
    )

    # Centre on the median to keep the variance numerically stable for values far from zero.
    value_count = "sum(IF(value IS NULL, 0, count))"
    sum_deviations = "sum(count * (value - p50))"
    sum_squares = f"sum(count * (value - p50) * (value - p50)) - {sum_deviations} * try_divide({sum_deviations}, {value_count})"
    return (
        join_summary(counts_df, percentiles_df, keys)
        .groupBy(keys)
        .agg(
            expr(f"{value_count} AS value_count"),
            expr("sum(IF(value IS NULL, count, 0)) AS missing_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            expr(f"try_divide(sum(count * value), {value_count}) AS mean_value"),
            expr(f"sqrt(try_divide({sum_squares}, {value_count} - 1)) AS std_value"),
            *(F.max(f"p{percent}").alias(f"p{percent}") for percent in percents),
        )
    )


def approximate_bin_edges(
    prepared_df: DataFrame, features: Sequence[str] = FEATURES, num_bins: int = 32
) -> DataFrame:
    """Estimate equal-frequency bin edges per network and feature in a single pass, using mergeable sketches."""
    edges = percentile_approx(
        "value", [edge_no / num_bins for edge_no in range(1, num_bins)]
    )
    return (
        unpivot_features(prepared_df, features)
        .filter(is_finite("value"))
        .groupBy("network", "feature")
        .agg(count("*").alias("value_count"), edges.alias("edges"))
        .select(
            "network",
            "feature",
            "value_count",
            posexplode("edges").alias("position", "edge_value"),
        )
        .selectExpr(
            "network", "feature", "position + 1 AS edge_no", "value_count", "edge_value"
        )
    )


def compute_drift(
    history_df: DataFrame, daily_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the population stability index over historical deciles and the exact Kolmogorov-Smirnov distance."""
    keys = ["network", "feature"]
    combined_df = union_training_and_daily(
        history_df.select("network", *features), daily_df.select("network", *features)
    )
    values_df = unpivot_features(combined_df, features, ["network", "kind"]).filter(
        is_finite("value")
    )
    count_exprs = {
        "history": count_if(col("kind") == TRAINING),
        "daily": count_if(col("kind") == DAILY),
    }
    counts_df = scratch_table(
        values_df.groupBy(*keys, "value").agg(*alias_columns(count_exprs)),
        "value-counts",
    )

    def cumulative_counts_at_edges(source: str) -> Column:
        edge_counts = (
            expr(
                f"min(running_{source}) FILTER (WHERE {DRIFT_BINS} * running_history >= {edge_no} * total_history)"
            )
            for edge_no in range(1, DRIFT_BINS)
        )
        return array(lit(0), *edge_counts, F.max(f"total_{source}")).alias(
            f"{source}_up_to_edge"
        )

    def bin_proportions(source: str) -> Column:
        return expr(
            f"""transform(sequence(1, {DRIFT_BINS}), edge ->
            ({source}_up_to_edge[edge] - {source}_up_to_edge[edge - 1] + 0.5D) / ({source}_values + 0.5D * {DRIFT_BINS}))"""
        )

    psi_terms = zip_with(
        bin_proportions("daily"),
        bin_proportions("history"),
        lambda p, q: (p - q) * ln(p / q),
    )
    in_both_sources = expr("total_history > 0 AND total_daily > 0")
    return (
        with_running_totals(
            counts_df,
            keys,
            ValueRanges.of(counts_df, "value"),
            list(count_exprs),
            only_ranges=in_both_sources,
        )
        .groupBy(keys)
        .agg(
            F.max("total_history").alias("history_values"),
            F.max("total_daily").alias("daily_values"),
            cumulative_counts_at_edges("history"),
            cumulative_counts_at_edges("daily"),
            expr(
                "max(abs(running_history / total_history - running_daily / total_daily)) AS ks_distance"
            ),
        )
        .withColumn("psi", aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term))
        .select(*keys, "history_values", "daily_values", "psi", "ks_distance")
    )


def count_label_conflicts(
    prepared_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Count feature vectors with conflicting labels per network and compute the resulting upper bound on accuracy."""
    groups_df = (
        prepared_df.filter(is_usable(features))
        .groupBy("network", *features)
        .agg(
            count("*").alias("group_rows"),
            least(count_if(is_executed()), count_if(is_unexecuted())).alias("outvoted"),
        )
    )
    return groups_df.groupBy("network").agg(
        F.sum("group_rows").alias("usable_rows"),
        count("*").alias("feature_groups"),
        expr("count_if(outvoted > 0) AS mixed_groups"),
        expr("sum(IF(outvoted > 0, group_rows, 0)) AS mixed_rows"),
        F.max("group_rows").alias("largest_group"),
        F.sum("outvoted").alias("unavoidable_errors"),
        expr("1 - sum(outvoted) / sum(group_rows) AS accuracy_ceiling"),
    )


def compute_execution_by_lead_time(prepared_df: DataFrame) -> DataFrame:
    """Compute the execution rate and cumulative share of executions per network and days from run to dispatch."""
    counts_df = (
        prepared_df.filter(is_labelled())
        .groupBy("network", col(LEAD_TIME).alias("lead_days"))
        .agg(
            count("*").alias("row_count"),
            count_if(is_executed()).alias("executed_rows"),
        )
    )
    dated_executions = F.sum(when(isnotnull("lead_days"), col("executed_rows")))
    cumulative_share = try_divide(
        dated_executions.over(cumulative_window(["network"], "lead_days")),
        dated_executions.over(Window.partitionBy("network")),
    )
    return counts_df.select(
        "*",
        expr("executed_rows / row_count AS execution_rate"),
        cumulative_share.alias("cumulative_executed_share"),
    )


def approximate_coverage(prepared_df: DataFrame) -> DataFrame:
    """Estimate distinct materials, batches, lanes and cumulative batches per network and month using HyperLogLog."""

    def build_sketch(*code_columns: str) -> Column:
        length_prefixed_codes = ", ".join(
            f"string(octet_length({column})), ':', {column}" for column in code_columns
        )
        return hll_sketch_agg(expr(f"concat({length_prefixed_codes})"), SKETCH_BITS)

    def estimate_cardinality(column: str) -> Column:
        # The self-union makes the estimate use only the registers, which are independent of row order.
        return hll_sketch_estimate(hll_union(column, column)).alias(column)

    monthly_df = (
        prepared_df.withColumns(
            {column: normalize_code(column) for column in MOVE_CODES}
        )
        .filter("report_run_date IS NOT NULL")
        .groupBy("network", trunc("report_run_date", "month").alias("run_month"))
        .agg(
            count("*").alias("row_count"),
            build_sketch("materialid_batchoutput").alias("materials"),
            build_sketch("materialid_batchoutput", "batch").alias("batches"),
            build_sketch("sourcedc", "destinationdc").alias("lanes"),
        )
        .withColumn(
            "batches_so_far",
            hll_union_agg("batches").over(cumulative_window(["network"], "run_month")),
        )
    )
    estimates = map(
        estimate_cardinality, ("materials", "batches", "lanes", "batches_so_far")
    )
    return monthly_df.select("network", "run_month", "row_count", *estimates)
