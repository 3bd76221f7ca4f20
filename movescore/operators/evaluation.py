"""Evaluate scores against labels: ROC AUC, confusion matrix and derived metrics.

Most functions take *score counts*: rows with a `probability` and the numbers of `executed` and
`unexecuted` recommendations with that probability.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    posexplode,
    struct,
    trunc,
    when,
)

from movescore.functions.decision import (
    DEFAULT_CUTOFF,
    has_probability,
    is_executed,
    is_flagged,
    is_labelled,
    is_unexecuted,
)
from movescore.functions.values import explode_constants, alias_columns, sum_if, utc_day
from movescore.operators.attach import CHALLENGER, CHAMPION
from movescore.operators.ranking import RANGE, ValueRanges, cumulative_window
from movescore.schemas import LABEL, MODEL_KEY

MIN_LIKELIHOOD = 1e-15
CONFUSION_CELLS = ("tp", "fp", "fn", "tn")

_METRIC_EXPRESSIONS = {
    "accuracy": "try_divide(tp + tn, tp + fp + fn + tn)",
    "precision_rate": "try_divide(tp, tp + fp)",
    "recall_rate": "try_divide(tp, tp + fn)",
    "specificity": "try_divide(tn, tn + fp)",
    "f1": "try_divide(2 * tp, 2 * tp + fp + fn)",
}


def is_evaluable() -> Column:
    """Return a predicate for rows with a probability in [0, 1] and a label of 0 or 1."""
    return has_probability() & is_labelled()


def with_class_counts(df: DataFrame, weight: str = "1L") -> DataFrame:
    """Add `executed` and `unexecuted`, set to the row's weight for its own class and 0 for the other."""
    classes = {"executed": 1, "unexecuted": 0}
    return df.withColumns(
        {
            name: expr(f"IF({LABEL} = {label}, {weight}, 0L)")
            for name, label in classes.items()
        }
    )


def get_evaluable_scores(scores: DataFrame) -> DataFrame:
    """Filter to evaluable rows and add class counts with a weight of one."""
    return with_class_counts(scores.filter(is_evaluable()))


def class_sums() -> list[Column]:
    """Return aggregate expressions that sum the `executed` and `unexecuted` counts."""
    return [
        F.sum("executed").alias("executed"),
        F.sum("unexecuted").alias("unexecuted"),
    ]


def aggregate_score_counts(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count executed and unexecuted rows per group and distinct probability."""
    return get_evaluable_scores(scores).groupBy(*keys, "probability").agg(*class_sums())


def score_ranges(scores: DataFrame) -> ValueRanges:
    """Split the valid probabilities into ranges with roughly equal row counts."""
    return ValueRanges.of(scores.filter(has_probability()), "probability")


def confusion_sums(cutoff: float | Column) -> dict[str, Column]:
    """Return aggregate expressions over score counts for the four confusion matrix cells at a cutoff."""
    flagged = is_flagged(cutoff)
    return {
        "tp": sum_if(flagged, "executed"),
        "fp": sum_if(flagged, "unexecuted"),
        "fn": sum_if(~flagged, "executed"),
        "tn": sum_if(~flagged, "unexecuted"),
    }


def metric_columns(*names: str) -> list[Column]:
    """Derive the named metrics (all by default) from `tp`, `fp`, `fn` and `tn`. A zero denominator yields null."""
    return [
        expr(_METRIC_EXPRESSIONS[name]).alias(name)
        for name in names or _METRIC_EXPRESSIONS
    ]


def squared_error() -> Column:
    """Return the squared difference between a row's probability and its label. Its mean is the Brier score."""
    error = col("probability") - col(LABEL)
    return error * error


def squared_error_sum() -> Column:
    """Return the sum of squared errors over score counts. Dividing it by the row count gives the Brier score."""
    return expr(
        "sum(executed * (1 - probability) * (1 - probability) + unexecuted * probability * probability)"
    )


def compute_auc_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    ranges: ValueRanges,
    extra_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute `executed`, `unexecuted`, the exact `auc_roc` and any extra additive aggregates per group.

    AUC is the fraction of executed/unexecuted pairs that are concordant, with ties counting as half.
    Pairs are never materialized: score counts are merged within each range, then across the group's ranges.
    `counts` has one row per group and probability, or per segment as in `merge_score_segments`.
    """
    extra_aggs = extra_aggs or {}
    range_totals = merge_score_segments(
        ranges.assign(counts), [*keys, RANGE], ranges.column, extra_aggs
    )
    return merge_score_segments(
        range_totals, keys, RANGE, {name: F.sum(name) for name in extra_aggs}
    ).drop("ordered_pairs")


def merge_score_segments(
    segments: DataFrame,
    keys: Sequence[str],
    order_by: str,
    extra_aggs: Mapping[str, Column],
) -> DataFrame:
    """Merge each group's ordered score segments into class totals, concordant pairs and ROC AUC.

    Executed rows rank above all unexecuted rows in earlier segments. `ordered_pairs` holds the concordant
    pair count within a segment; if that column is missing, all rows in a segment are treated as tied.
    """
    if "ordered_pairs" not in segments.columns:
        segments = segments.withColumn(
            "ordered_pairs", expr("0.5D * executed * unexecuted")
        )
    unexecuted_below = F.sum("unexecuted").over(
        cumulative_window(keys, order_by)
    ) - col("unexecuted")
    concordant_pairs = expr(
        "sum(ordered_pairs + double(executed) * unexecuted_below) AS ordered_pairs"
    )
    return (
        segments.withColumn("unexecuted_below", unexecuted_below)
        .groupBy(*keys)
        .agg(*class_sums(), concordant_pairs, *alias_columns(extra_aggs))
        .withColumn(
            "auc_roc", expr("try_divide(ordered_pairs, double(executed) * unexecuted)")
        )
    )


def compute_model_metrics(
    scored_cells: DataFrame, keys: Sequence[str], cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute ROC AUC, Brier score, confusion counts and derived metrics from the score counts of a model's grid cells.

    The grid is small and its size does not depend on the row count, so a single task can rank its cells.
    """
    counts = (
        scored_cells.repartition(*keys).groupBy(*keys, "probability").agg(*class_sums())
    )
    extra_aggs = {"squared_error": squared_error_sum(), **confusion_sums(cutoff)}
    return merge_score_segments(counts, keys, "probability", extra_aggs).select(
        *keys,
        "auc_roc",
        expr("squared_error / (executed + unexecuted) AS brier"),
        *CONFUSION_CELLS,
        *metric_columns(),
    )


def compute_exact_auc(scores: DataFrame, keys: Sequence[str] = MODEL_KEY) -> DataFrame:
    """Compute the exact ROC AUC per group, with counts of evaluated and skipped rows."""
    evaluable = is_evaluable()
    counts = scores.groupBy(
        *keys, when(evaluable, col("probability")).alias("probability")
    ).agg(
        count_if(evaluable & is_executed()).alias("executed"),
        count_if(evaluable & is_unexecuted()).alias("unexecuted"),
        count("*").alias("row_count"),
    )
    extra_aggs = {"skipped_rows": expr("sum(row_count - executed - unexecuted)")}
    return compute_auc_from_counts(
        counts, keys, score_ranges(scores), extra_aggs
    ).selectExpr(
        *keys,
        "executed AS executed_rows",
        "unexecuted AS unexecuted_rows",
        "skipped_rows",
        "auc_roc",
    )


def compute_confusion_matrix(
    scores: DataFrame, keys: Sequence[str] = MODEL_KEY, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Count rows by `actual` and `predicted` class. Each group gets all four combinations, even if a class is absent."""
    predicted_class = when(has_probability(), is_flagged(cutoff).cast("int"))
    cells = [
        struct(
            lit(actual).alias("actual"),
            lit(predicted).alias("predicted"),
            count_if((col(LABEL) == actual) & (predicted_class == predicted)).alias(
                "row_count"
            ),
        )
        for actual in (0, 1)
        for predicted in (0, 1)
    ]
    return (
        scores.groupBy(*keys)
        .agg(array(*cells).alias("cells"))
        .select(*keys, inline("cells"))
    )


def compute_metrics_at_cutoffs(
    scores: DataFrame,
    keys: Sequence[str] = MODEL_KEY,
    cutoff_percents: Sequence[int] = (50, 80),
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall, specificity and F1 per group and cutoff."""
    return (
        get_evaluable_scores(scores)
        .withColumn("cutoff_percent", explode_constants(cutoff_percents))
        .groupBy(*keys, "cutoff_percent")
        .agg(*alias_columns(confusion_sums(col("cutoff_percent") / 100)))
        .select("*", *metric_columns())
    )


def compute_monthly_metrics(
    scores: DataFrame, keys: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Compute calibration, loss and ROC AUC per group and UTC month, plus the best AUC of any earlier month."""
    month_keys = [*keys, "score_month"]
    counts = aggregate_score_counts(
        scores.withColumn("score_month", trunc(utc_day("scored_at"), "month")),
        month_keys,
    )
    extra_aggs = {
        "row_count": expr("sum(executed + unexecuted)"),
        "probability_sum": expr("sum((executed + unexecuted) * probability)"),
        "squared_error": squared_error_sum(),
        "log_likelihood": expr(
            f"""sum(executed * ln(greatest(probability, {MIN_LIKELIHOOD}))
            + unexecuted * ln(greatest(1 - probability, {MIN_LIKELIHOOD})))"""
        ),
    }
    prior_months_window = (
        Window.partitionBy(*keys)
        .orderBy("score_month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return compute_auc_from_counts(
        counts, month_keys, score_ranges(scores), extra_aggs
    ).select(
        *month_keys,
        "row_count",
        expr("executed / row_count AS execution_rate"),
        expr("probability_sum / row_count AS mean_probability"),
        expr("squared_error / row_count AS brier"),
        expr("abs(log_likelihood) / row_count AS log_loss"),
        "auc_roc",
        F.max("auc_roc").over(prior_months_window).alias("best_earlier_auc"),
    )


def compare_models(
    score_log: DataFrame, champion: str = CHAMPION, challenger: str = CHALLENGER
) -> DataFrame:
    """Compare two models per network by McNemar's statistic and ROC AUC on the recommendations both scored."""

    def get_latest_score(model_name: str) -> Column:
        scored_at = when(col("model_name") == model_name, col("scored_at"))
        return max_by(struct("network", LABEL, "probability", "is_right"), scored_at)

    paired_scores = (
        score_log.filter(is_evaluable() & col("model_name").isin(champion, challenger))
        .withColumn("is_right", is_flagged(DEFAULT_CUTOFF) == is_executed())
        .groupBy("rec_id")
        .agg(
            get_latest_score(champion).alias("a"),
            get_latest_score(challenger).alias("b"),
        )
        .filter(f"a.network = b.network AND a.{LABEL} = b.{LABEL}")
    )
    conditions = {
        "paired_recs": "true",
        "both_right": "a.is_right AND b.is_right",
        "only_champion": "a.is_right AND NOT b.is_right",
        "only_challenger": "b.is_right AND NOT a.is_right",
        "both_wrong": "NOT a.is_right AND NOT b.is_right",
    }
    exploded_scores = paired_scores.select("a", "b", "a.network", f"a.{LABEL}").select(
        "*",
        posexplode(array("a.probability", "b.probability")).alias(
            "side", "probability"
        ),
    )
    counts = (
        get_evaluable_scores(exploded_scores)
        .groupBy("network", "side", "probability")
        .agg(
            *class_sums(),
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )
    model_aucs = compute_auc_from_counts(
        counts,
        ["network", "side"],
        score_ranges(score_log),
        {name: F.sum(name) for name in conditions},
    )
    return model_aucs.groupBy("network", *conditions).agg(
        expr(
            "try_divide(pow(only_champion - only_challenger, 2), only_champion + only_challenger) AS mcnemar"
        ),
        expr("max(auc_roc) FILTER (WHERE side = 0) AS champion_auc"),
        expr("max(auc_roc) FILTER (WHERE side = 1) AS challenger_auc"),
    )
