"""Data quality checks on input rows, applied before training or scoring."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from movescore.functions.decision import is_executed, is_labelled, is_unexecuted
from movescore.functions.text import read_date, read_integer
from movescore.functions.values import is_finite, utc_day
from movescore.operators.features import (
    union_training_and_daily,
    days_late,
    prepare,
    value_of_move,
)
from movescore.schemas import DELIVERY_KEY, FEATURES, LABEL


def summarize_input_quality(history_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Union the `count_quality_issues` results for the training and daily inputs."""
    return union_training_and_daily(
        count_quality_issues(history_df, ["rec_id"]),
        count_quality_issues(daily_df, DELIVERY_KEY),
    )


def count_quality_issues(df: DataFrame, dedup_keys: Sequence[str]) -> DataFrame:
    """Count rows with each quality issue per network, and flag whether both classes have usable training rows.

    Rows that share the same `dedup_keys` values are counted as duplicates.
    """
    prepared_df = prepare(df.withColumn("has_label_text", col(LABEL).isNotNull()))
    is_complete = is_finite(*FEATURES)
    counts_df = prepared_df.groupBy("network").agg(
        count("*").alias("row_count"),
        (count("*") - count_distinct(*dedup_keys)).alias("repeated_rows"),
        count_if(isnull("report_run_date")).alias("bad_run_dates"),
        count_if(isnull("dispatchdate")).alias("bad_dispatch_dates"),
        count_if(~is_complete).alias("incomplete_rows"),
        count_if(~col("has_label_text")).alias("null_labels"),
        (count_if("has_label_text") - count_if(is_labelled())).alias("bad_labels"),
        count_if(is_complete & is_executed()).alias("usable_executed"),
        count_if(is_complete & is_unexecuted()).alias("usable_unexecuted"),
    )
    return counts_df.withColumn(
        "trainable", expr("usable_executed > 0 AND usable_unexecuted > 0")
    )


def count_incomplete_rows(
    prepared_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Count total rows and rows that are unusable due to a non-finite feature, per network."""
    incomplete_count = count_if(~is_finite(*features))
    return prepared_df.groupBy("network").agg(
        count("*").alias("input_rows"), incomplete_count.alias("incomplete_rows")
    )


def compute_feed_metrics(daily_df: DataFrame) -> DataFrame:
    """Count total, late and invalid rows per network and UTC delivery date. Supports batch and streaming input."""
    return (
        prepare(daily_df)
        .groupBy("network", utc_day("delivered_at").alias("delivery_date"))
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("report_run_date") | isnull("dispatchdate")).alias(
                "bad_date_rows"
            ),
            count_if(days_late() > 0).alias("late_rows"),
            count_if(~is_finite(*FEATURES)).alias("incomplete_rows"),
            count_if(is_labelled()).alias("labelled_rows"),
            count_if(is_executed()).alias("executed_rows"),
        )
    )


def with_training_rejection_reasons(df: DataFrame) -> DataFrame:
    """Add `reasons`, a comma-separated list of the training checks each row fails (empty for valid rows)."""
    return _with_reasons(
        df,
        {
            "run_date": isnull(read_date("report_run_date")),
            "dispatch_date": isnull(read_date("dispatchdate")),
            **_invalid_feature_conditions(),
            "label": ~coalesce(read_integer(LABEL).isin(0, 1), lit(False)),
        },
    )


def get_unscorable_rows(df: DataFrame, networks_with_model: Sequence[str]) -> DataFrame:
    """Return the raw input rows that cannot be scored, with every failed check listed in `reasons`."""
    failure_conditions = {
        "no_model": ~col("network").isin(list(networks_with_model)),
        **_invalid_feature_conditions(),
    }
    return _with_reasons(df, failure_conditions).filter("reasons != ''")


def _invalid_feature_conditions() -> dict[str, Column]:
    return {feature: ~is_finite(feature) for feature in FEATURES}


def _with_reasons(df: DataFrame, failure_conditions: Mapping[str, Column]) -> DataFrame:
    reasons = concat_ws(
        ",",
        *(when(condition, reason) for reason, condition in failure_conditions.items())
    )
    return df.withColumn("value_of_move", value_of_move()).select(
        *df.columns, reasons.alias("reasons")
    )
