"""Metrics across all cutoffs: ROC and precision-recall curves, cumulative gains and cutoff selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    count,
    expr,
    lit,
    percentile_approx,
    sort_array,
    try_divide,
    when,
)

from movescore.functions.decision import is_executed, is_unexecuted
from movescore.functions.values import doubles, explode_constants
from movescore.operators.evaluation import (
    class_sums,
    get_evaluable_scores,
    merge_score_segments,
    aggregate_score_counts,
    score_ranges,
)
from movescore.operators.ranking import ValueRanges, with_running_totals
from movescore.operators.skew import join_lookup
from movescore.runtime import materialize
from movescore.schemas import MODEL_KEY

# With this many quantiles per class, a binned curve has about 1,000 points and an AUC error below 0.002.
EDGES_PER_CLASS = 300


def _compute_cumulative_tp_fp(
    scores: DataFrame, keys: Sequence[str], ranges: ValueRanges
) -> DataFrame:
    """Return score counts with the number of executed (`tp`) and unexecuted (`fp`) rows at or above each probability."""
    totals = with_running_totals(
        aggregate_score_counts(scores, keys),
        keys,
        ranges,
        ["executed", "unexecuted"],
        descending=True,
    )
    return totals.withColumnsRenamed(
        {"running_executed": "tp", "running_unexecuted": "fp"}
    )


def compute_cutoff_curve(
    scores: DataFrame, keys: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Return one curve point per group and distinct probability, with the cumulative precision-recall AUC."""
    ranges = score_ranges(scores)
    points = _compute_cumulative_tp_fp(scores, keys, ranges).withColumn(
        "gain", expr("executed * (tp / (tp + fp))")
    )
    return with_running_totals(
        points, keys, ranges, ["gain"], descending=True
    ).selectExpr(
        *keys,
        "probability AS cutoff",
        "tp",
        "fp",
        "try_divide(tp, total_executed) AS recall_rate",
        "try_divide(fp, total_unexecuted) AS false_positive_rate",
        "tp / (tp + fp) AS precision_rate",
        "try_divide(running_gain, total_executed) AS pr_area",
    )


def find_lowest_cutoffs(
    scores: DataFrame,
    keys: Sequence[str] = MODEL_KEY,
    target_percents: Sequence[int] = (70, 80, 90),
) -> DataFrame:
    """Find the lowest cutoff that meets each target precision per group, or null if none does."""
    precision_filter = "FILTER (WHERE 100 * tp >= target_percent * (tp + fp))"
    return (
        _compute_cumulative_tp_fp(scores, keys, score_ranges(scores))
        .withColumn("target_percent", explode_constants(target_percents))
        .groupBy(*keys, "target_percent")
        .agg(
            expr(f"min(probability) {precision_filter} AS cutoff"),
            expr(f"max(tp + fp) {precision_filter} AS flagged_rows"),
            expr(f"max(tp) {precision_filter} AS flagged_executed"),
            F.max("total_executed").alias("total_executed"),
        )
        .withColumn("precision_rate", try_divide("flagged_executed", "flagged_rows"))
        .withColumn("recall_rate", try_divide("flagged_executed", "total_executed"))
        .drop("total_executed")
    )


def compute_decile_gains(
    scores: DataFrame, keys: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Compute cumulative gain and lift per score decile, highest scores first. Tied scores share a decile."""
    rows_above = "(tp + fp - executed - unexecuted)"
    total_rows = "(total_executed + total_unexecuted)"
    deciles = (
        _compute_cumulative_tp_fp(scores, keys, score_ranges(scores))
        .withColumn("decile", expr(f"int(1 + 10 * {rows_above} div {total_rows})"))
        .groupBy(*keys, "decile", "total_executed", "total_unexecuted")
        .agg(
            expr("sum(executed + unexecuted) AS row_count"),
            F.sum("executed").alias("executed_rows"),
            F.min("probability").alias("min_probability"),
            F.max("tp").alias("tp"),
        )
    )
    return deciles.selectExpr(
        *keys,
        "decile",
        "row_count",
        "executed_rows",
        "min_probability",
        "try_divide(tp, total_executed) AS cumulative_gain",
        f"try_divide(executed_rows / row_count, total_executed / {total_rows}) AS lift",
    )


def compute_binned_auc(scores: DataFrame, keys: Sequence[str] = MODEL_KEY) -> DataFrame:
    """Estimate each group's ROC AUC in two scans that shuffle only quantile sketches and bin counts.

    Bin edges are per-class quantiles. A probability equal to an edge gets its own bin, so even with
    skewed scores, a bin with several distinct probabilities holds only a small fraction of either class.
    """
    evaluable_scores = get_evaluable_scores(scores)
    quantiles = doubles(k / EDGES_PER_CLASS for k in range(1, EDGES_PER_CLASS))
    class_edges = [
        coalesce(
            percentile_approx(when(in_class, col("probability")), quantiles), array()
        )
        for in_class in (is_executed(), is_unexecuted())
    ]
    edges = materialize(
        evaluable_scores.groupBy(*keys).agg(
            sort_array(array_union(*class_edges)).alias("edges")
        )
    )
    max_edges = 2 * EDGES_PER_CLASS
    scores_with_edges = join_lookup(
        evaluable_scores, edges, keys, edges.count() * max_edges
    )
    bins = (
        _count_edges_below(scores_with_edges, max_edges)
        .groupBy(
            *keys, expr("2 * below + int(get(edges, below) <=> probability) AS bin_no")
        )
        .agg(*class_sums())
    )
    return merge_score_segments(
        bins, keys, "bin_no", {"bins_used": count("*").cast("int")}
    ).selectExpr(
        *keys,
        "executed AS executed_rows",
        "unexecuted AS unexecuted_rows",
        "bins_used",
        "auc_roc AS auc_estimate",
    )


def _count_edges_below(df: DataFrame, max_edges: int) -> DataFrame:
    """Add `below`, the number of a row's sorted `edges` that are less than its probability.

    The binary search uses one projection per step, so it runs as generated code and reads the array in place.
    """
    df = df.withColumn("below", lit(0))
    for step in (1 << bit for bit in reversed(range(max_edges.bit_length()))):
        step_expr = (
            f"IF(get(edges, below | {step - 1}) < probability, below | {step}, below)"
        )
        df = df.withColumn("below", expr(step_expr))
    return df
