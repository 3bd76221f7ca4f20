"""Input validation, type casting, train/test splitting and class rebalancing queries."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from movescore.functions.decision import is_executed, is_unexecuted
from movescore.operators import sampling
from movescore.operators.features import (
    assemble,
    union_training_and_daily,
    prepare,
    cast_columns,
)
from movescore.operators.quality import count_incomplete_rows, summarize_input_quality
from movescore.operators.skew import expand_copies
from movescore.plans.quarantine import quarantine_invalid_rows
from movescore.queries import sql_parts as sql
from movescore.runtime import log_report, new_scratch_folder
from movescore.schemas import FEATURES, LABEL, LEAD_TIME
from movescore.sources.datasets import load

_PREPARED_COLUMNS = (
    "rec_id",
    "network",
    "report_run_date",
    "dispatchdate",
    LEAD_TIME,
    *FEATURES,
    LABEL,
)


def _build_model_input(prepared_df: DataFrame) -> DataFrame:
    return assemble(prepared_df).select(
        "rec_id", "network", vector_to_array("features").alias("features"), LABEL
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check data quality per input and network before fitting, and report whether a model can be trained."""
    return summarize_input_quality(
        load(spark, data_dir, "move_history"), load(spark, data_dir, "move_daily")
    )


QUALITY_REPORT_SQL = f"""
    SELECT kind, network, count(*) AS row_count, count(*) - count(DISTINCT delivered) AS repeated_rows,
           {sql.count_where("report_run_date IS NULL")} AS bad_run_dates,
           {sql.count_where("dispatchdate IS NULL")} AS bad_dispatch_dates,
           {sql.count_where(f"NOT {sql.FEATURES_ARE_FINITE}")} AS incomplete_rows,
           {sql.count_where("raw_label IS NULL")} AS null_labels,
           {sql.count_where("raw_label IS NOT NULL AND coalesce(isexecuted, 2) NOT IN (0, 1)")} AS bad_labels,
           {sql.count_where(f"{sql.FEATURES_ARE_FINITE} AND isexecuted = 1")} AS usable_executed,
           {sql.count_where(f"{sql.FEATURES_ARE_FINITE} AND isexecuted = 0")} AS usable_unexecuted,
           usable_executed > 0 AND usable_unexecuted > 0 AS trainable
    FROM (SELECT 'training' AS kind, * FROM {sql.HISTORY}
          UNION ALL BY NAME SELECT 'daily' AS kind, * FROM {sql.DAILY}) delivered
    GROUP BY kind, network"""


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid history rows separately, and return each invalid recommendation with its reasons."""
    output_dir = new_scratch_folder(spark, "quarantine")
    history_df = load(spark, data_dir, "move_history")
    _, invalid_df = quarantine_invalid_rows(
        history_df, f"{output_dir}/training", f"{output_dir}/quarantine"
    )
    counts_df = invalid_df.groupBy("rec_id", "network", "reasons", LABEL).count()
    return counts_df.selectExpr(
        "rec_id", "network", "reasons", "count AS copies", f"{LABEL} AS raw_label"
    )


QUARANTINE_BAD_ROWS_SQL = f"""
    SELECT rec_id, network, reasons, count(*) AS copies, raw_label
    FROM (SELECT *, concat_ws(',',
              if(report_run_date IS NULL, 'run_date', NULL), if(dispatchdate IS NULL, 'dispatch_date', NULL),
              if(daystosalvage IS NULL, 'daystosalvage', NULL), if(isfinite(distance), NULL, 'distance'),
              if(isfinite(value_of_move), NULL, 'value_of_move'), if(isexecuted IN (0, 1), NULL, 'label')) AS reasons
          FROM {sql.HISTORY})
    WHERE reasons <> '' GROUP BY ALL"""


def feature_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all training and daily rows with parsed dates and labels, plus the derived lead time and move value."""
    input_dfs = (
        load(spark, data_dir, table) for table in ("move_history", "move_daily")
    )
    return union_training_and_daily(
        *(prepare(df).select(*_PREPARED_COLUMNS) for df in input_dfs)
    )


FEATURE_PREP_SQL = f"""
    SELECT 'training' AS kind, {", ".join(_PREPARED_COLUMNS)} FROM {sql.HISTORY}
    UNION ALL SELECT 'daily', {", ".join(_PREPARED_COLUMNS)} FROM {sql.DAILY}"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input for history rows with finite features, and log the number of excluded rows."""
    history_df = prepare(load(spark, data_dir, "move_history"))
    log_report("feature assembly", count_incomplete_rows(history_df))
    return _build_model_input(history_df)


ASSEMBLE_FEATURES_SQL = f"""
    SELECT rec_id, network, [daystosalvage::DOUBLE, distance, value_of_move] AS features, isexecuted
    FROM {sql.HISTORY} WHERE {sql.FEATURES_ARE_FINITE}"""


def class_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count executed and unexecuted recommendations per network, and derive the resampling rate."""
    return sampling.compute_class_ratios(
        cast_columns(load(spark, data_dir, "move_history"))
    )


CLASS_RATIO_SQL = f"""
    SELECT network, {sql.count_where("isexecuted = 1")} AS executed_rows,
           {sql.count_where("isexecuted = 0")} AS unexecuted_rows,
           count(*) - executed_rows - unexecuted_rows AS other_rows,
           unexecuted_rows / nullif(executed_rows, 0) AS class_ratio,
           class_ratio / 3 AS sample_rate, sample_rate < 1 AS shrinks
    FROM {sql.HISTORY} GROUP BY network"""


def minority_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input for the minority class (executed history rows), which rebalancing resamples."""
    return _build_model_input(
        prepare(load(spark, data_dir, "move_history")).filter(is_executed())
    )


MINORITY_ROWS_SQL = f"{ASSEMBLE_FEATURES_SQL} AND isexecuted = 1"


def majority_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input for the majority class (unexecuted history rows), which rebalancing leaves unchanged."""
    return _build_model_input(
        prepare(load(spark, data_dir, "move_history")).filter(is_unexecuted())
    )


MAJORITY_ROWS_SQL = f"{ASSEMBLE_FEATURES_SQL} AND isexecuted = 0"


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the history rows in each network's train and test splits."""
    return sampling.count_split_rows(load(spark, data_dir, "move_history"))


def split_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each recommendation to the train or test split, and log the row count of each split."""
    history_df = load(spark, data_dir, "move_history")
    log_report("split", sampling.count_split_rows(history_df))
    return sampling.halves(history_df)


def balanced_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network's resampling rate and class counts after rebalancing the labelled history."""
    return sampling.count_balanced_rows(
        sampling.rebalance_recommendations(
            cast_columns(load(spark, data_dir, "move_history"))
        )
    )


def rebalance_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance the labelled history, returning one row per retained or sampled copy, and log rates and counts."""
    balanced_df = sampling.rebalance_recommendations(
        cast_columns(load(spark, data_dir, "move_history"))
    )
    log_report("rebalancing", sampling.count_balanced_rows(balanced_df))
    return expand_copies(balanced_df).select("rec_id", "copy_no", "network", LABEL)
