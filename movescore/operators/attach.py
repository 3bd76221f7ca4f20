"""Join predictions, scores and outcomes to their business records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, isnotnull, lit, max_by

from movescore.functions.decision import (
    DEFAULT_CUTOFF,
    has_probability,
    is_labelled,
    prediction,
)
from movescore.operators.skew import deduplicate_by_key, join_isolating_hot_keys
from movescore.schemas import BUSINESS_COLUMNS, FEATURES, LABEL

CHAMPION, CHALLENGER = "champion", "challenger"


def select_published_columns(
    scored_df: DataFrame, *extra_columns, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Select the prediction table schema: the 21 business columns in order, `prediction`, then any extra columns."""
    return scored_df.select(
        *BUSINESS_COLUMNS, prediction(cutoff).alias("prediction"), *extra_columns
    )


def get_latest_deliveries(daily_df: DataFrame) -> DataFrame:
    """Return the latest delivery of each recommendation."""
    return deduplicate_by_key(daily_df, ["rec_id"], desc("delivered_at"))


def get_latest_scores(score_log: DataFrame, model_name: str = CHAMPION) -> DataFrame:
    """Return each recommendation's latest valid `probability` from the given model, with its `scored_at`."""
    return (
        score_log.filter((col("model_name") == model_name) & has_probability())
        .groupBy("rec_id")
        .agg(
            max_by("probability", "scored_at").alias("probability"),
            F.max("scored_at").alias("scored_at"),
        )
    )


def filter_valid_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return outcomes with a non-null `rec_id` and a label of 0 or 1."""
    return outcomes.filter(isnotnull("rec_id") & is_labelled()).select(
        "rec_id", "outcome_id", LABEL, "confirmed_at"
    )


def get_latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return each recommendation's latest valid outcome by `confirmed_at`, breaking ties by highest `outcome_id`."""
    return deduplicate_by_key(
        filter_valid_outcomes(outcomes),
        ["rec_id"],
        desc("confirmed_at"),
        desc("outcome_id"),
    )


def attach_scores(
    df: DataFrame, score_log: DataFrame, model_name: str = CHAMPION
) -> DataFrame:
    """Join a model's latest stored score to each row on `rec_id`, without duplicating or dropping rows."""
    return join_isolating_hot_keys(
        df, get_latest_scores(score_log, model_name), ["rec_id"]
    )


def count_distinct_combinations(prepared: DataFrame) -> DataFrame:
    """Count the rows for each distinct combination of network, features and label."""
    return prepared.groupBy("network", *FEATURES, LABEL).agg(
        count("*").alias("source_rows")
    )


def join_on_features(prepared: DataFrame, scored_combinations: DataFrame) -> DataFrame:
    """Join on network and features to add the label and `probability` of every matching combination.

    A row whose features occur with k label values fans out to k rows. Tables published without row
    IDs were built this way; for one-to-one scoring, apply the model directly to the rows.
    """
    join_keys = ["network", *FEATURES]
    return join_isolating_hot_keys(
        prepared.drop(LABEL),
        scored_combinations.select(*join_keys, LABEL, "probability"),
        join_keys,
    )


def reconcile(published_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Compare two sets of prediction tables on the business columns and `prediction`, including duplicates.

    Return per-network counts of each side's total, shared and unmatched rows. Row IDs are not required.
    """
    columns = ["network", *BUSINESS_COLUMNS, "prediction"]
    combined_df = published_df.select(*columns, lit(True).alias("is_new")).union(
        previous_df.select(*columns, lit(False))
    )
    row_counts = combined_df.groupBy(columns).agg(
        expr("count_if(is_new) AS new"), expr("count_if(NOT is_new) AS old")
    )
    return row_counts.groupBy("network").agg(
        F.sum("new").alias("published_rows"),
        F.sum("old").alias("earlier_rows"),
        expr("sum(least(new, old)) AS shared_rows"),
        expr("sum(greatest(new - old, 0)) AS only_published"),
        expr("sum(greatest(old - new, 0)) AS only_earlier"),
    )


def merge_with_history(typed_history: DataFrame, scored_daily: DataFrame) -> DataFrame:
    """Union history and daily rows, tagging each with its `origin`. Missing columns are filled with nulls."""
    history = typed_history.withColumn("origin", lit("history"))
    return history.unionByName(
        scored_daily.withColumn("origin", lit("daily")), allowMissingColumns=True
    )
