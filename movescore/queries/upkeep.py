"""Maintenance queries that upsert and backfill the stored training and score tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from movescore.plans.backfill import HistoryScores
from movescore.plans.training_table import TrainingTable
from movescore.queries import sql_parts as sql
from movescore.queries.shared import load_saved_forests
from movescore.runtime import run_in_parallel, new_scratch_folder
from movescore.schemas import MOVE_DAILY
from movescore.sources.datasets import load
from movescore.sources.tables import replace_table


def upsert_daily_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the training table from the history, upsert the daily deliveries and return the result."""
    table = TrainingTable(spark, new_scratch_folder(spark, "training-table"))
    table.store(load(spark, data_dir, "move_history"))
    table.merge_deliveries(load(spark, data_dir, "move_daily"))
    return table.read().select(*MOVE_DAILY.names, "merge_action")


UPSERT_DAILY_INTO_HISTORY_SQL = f"""
    SELECT rec_id, network, {sql.BUSINESS_SELECT_LIST}, delivered_at,
           if(rec_id IN (SELECT rec_id FROM move_history), 'updated', 'inserted') AS merge_action
    FROM {sql.select_latest_deliveries(sql.DAILY)}
    UNION ALL
    SELECT rec_id, network, {sql.BUSINESS_SELECT_LIST}, NULL, 'kept'
    FROM {sql.DISTINCT_HISTORY} ANTI JOIN move_daily USING (rec_id)"""


def apply_late_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill and correct the stored history's labels from late-arriving outcomes, and quarantine unusable reports."""
    scratch_dir = new_scratch_folder(spark, "late-outcomes")
    outcomes_df = load(spark, data_dir, "move_outcomes")
    table = TrainingTable(spark, f"{scratch_dir}/training")
    table.store(load(spark, data_dir, "move_history"))
    table.merge_outcomes(outcomes_df)
    replace_table(
        table.unusable_reports(outcomes_df), f"{scratch_dir}/unusable_reports"
    )
    return table.label_changes()


APPLY_LATE_OUTCOMES_SQL = f"""
    SELECT rec_id, network, if(isexecuted IN (0, 1), isexecuted, NULL) AS old_label,
           coalesce(outcome, old_label) AS new_label, outcome_id,
           CASE WHEN outcome IS NULL THEN 'untouched' WHEN old_label IS NULL THEN 'filled'
                WHEN old_label = outcome THEN 'confirmed' ELSE 'corrected' END AS label_change
    FROM {sql.DISTINCT_HISTORY} LEFT JOIN {sql.LATEST_OUTCOMES} USING (rec_id)"""


def backfill_history_scores(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2024, 1, 1),
    last_month: date = date(2024, 12, 1),
) -> DataFrame:
    """Write the history's logged scores partitioned by month, rescore a range of months and return the full table."""
    history_df = load(spark, data_dir, "move_history")
    table = HistoryScores(spark, new_scratch_folder(spark, "scores"))
    forests, _ = run_in_parallel(
        spark,
        lambda: load_saved_forests(spark, data_dir),
        lambda: table.store_logged(history_df, load(spark, data_dir, "score_log")),
    )
    table.rescore(history_df, forests, first_month, last_month)
    return table.read()


BACKFILL_HISTORY_SCORES_SQL = f"""
    SELECT rec_id, network, date_trunc('month', report_run_date)::DATE AS run_month,
           if(year(report_run_date) = 2024, 'forest', 'log') AS origin,
           if(origin = 'forest', rescored.probability, logged.probability) AS probability
    FROM {sql.score_rows(sql.DISTINCT_HISTORY, "LEFT JOIN")} rescored
    LEFT JOIN {sql.LATEST_CHAMPION_SCORES} logged USING (rec_id)"""
