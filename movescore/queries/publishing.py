"""Queries that score daily recommendations with the saved forests and publish the predictions."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from movescore.functions.decision import confidence_flag, has_probability, prediction
from movescore.functions.values import utc_day
from movescore.models.forests import Forests
from movescore.operators import moves
from movescore.operators.attach import (
    attach_scores,
    select_published_columns,
    reconcile,
)
from movescore.operators.features import prepare, cast_columns
from movescore.plans import handover, scoring
from movescore.queries import sql_parts as sql
from movescore.queries.shared import create_scratch_output, load_saved_forests
from movescore.runtime import new_scratch_folder
from movescore.schemas import BUSINESS_COLUMNS, DAILY, FEATURES, LABEL, PUBLISHED
from movescore.sources.datasets import load, table_path
from movescore.sources.inputs import InputSource
from movescore.sources.network_tables import NetworkTables


def _build_daily_input(data_dir: str) -> InputSource:
    return InputSource(DAILY, table_path(data_dir, "move_daily"))


def _build_published_input(data_dir: str, location: str | None) -> InputSource:
    return InputSource(
        PUBLISHED, location or table_path(data_dir, "published_predictions")
    )


def _publish(spark: SparkSession, data_dir: str, publish: Callable) -> DataFrame:
    nodes_path = table_path(data_dir, "forest_nodes")
    return scoring.score_and_publish(
        spark,
        _build_daily_input(data_dir),
        nodes_path,
        create_scratch_output(spark),
        publish,
    )


def daily_score_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one prediction per scorable daily row, and quarantine unscorable rows with a reason."""
    return _publish(spark, data_dir, scoring.publish_predictions)


DAILY_SCORE_PUBLISH_SQL = f"""
    SELECT {sql.BUSINESS_SELECT_LIST}, {sql.PREDICTION}, probability, {sql.CONFIDENT}, rec_id, network, delivered_at
    FROM {sql.score_rows(sql.DAILY)}"""


def publish_by_feature_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish predictions using feature values as the join key, as in the legacy tables without row IDs."""
    return _publish(spark, data_dir, scoring.publish_matched_by_features)


PUBLISH_BY_FEATURE_MATCH_SQL = f"""
    SELECT {sql.BUSINESS_SELECT_LIST}, {sql.PREDICTION}, rec_id, network
    FROM (SELECT * EXCLUDE (isexecuted) FROM {sql.score_rows(sql.DAILY)})
    JOIN (SELECT DISTINCT {sql.FEATURE_KEY}, isexecuted FROM {sql.DAILY}) USING ({sql.FEATURE_KEY})"""


def publication_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the downstream impact of replacing the legacy tables without IDs with one prediction per daily row."""
    daily_df = load(spark, data_dir, "move_daily")
    forests = load_saved_forests(spark, data_dir)
    return reconcile(
        scoring.build_prediction_rows(daily_df, forests),
        load(spark, data_dir, "published_predictions"),
    )


PUBLICATION_AUDIT_SQL = f"""
    WITH published AS MATERIALIZED (SELECT network, {sql.BUSINESS_SELECT_LIST}, prediction FROM ({DAILY_SCORE_PUBLISH_SQL})),
    earlier AS MATERIALIZED (SELECT network, {sql.BUSINESS_SELECT_LIST}, prediction FROM published_predictions)
    SELECT network, {sql.count_where("side <> 'earlier'")} AS published_rows,
           {sql.count_where("side <> 'published'")} AS earlier_rows, {sql.count_where("side = 'both'")} AS shared_rows,
           {sql.count_where("side = 'published'")} AS only_published,
           {sql.count_where("side = 'earlier'")} AS only_earlier
    FROM (SELECT network, 'both' AS side FROM (FROM published INTERSECT ALL FROM earlier)
          UNION ALL SELECT network, 'published' FROM (FROM published EXCEPT ALL FROM earlier)
          UNION ALL SELECT network, 'earlier' FROM (FROM earlier EXCEPT ALL FROM published))
    GROUP BY network"""


def reconcile_published_tables(
    spark: SparkSession, data_dir: str, published: str | None = None
) -> DataFrame:
    """Find legacy rows that are missing, extra, duplicated or inconsistent with the saved forests' predictions."""
    forests = scoring.read_forests(spark, table_path(data_dir, "forest_nodes"))
    inputs = _build_published_input(data_dir, published), _build_daily_input(data_dir)
    return handover.reconcile_tables(
        spark, *inputs, forests, new_scratch_folder(spark, "reconciliation")
    ).rows


RECONCILE_PUBLISHED_TABLES_SQL = f"""
    SELECT network, {sql.BUSINESS_SELECT_LIST}, max(expected) AS expected_prediction, count(expected) AS expected_rows,
           count(row_id) AS published_rows,
           CASE WHEN expected_rows = 0 THEN 'only_published' WHEN published_rows = 0 THEN 'only_expected'
                WHEN count(prediction) < published_rows OR min(prediction) <> expected_prediction
                    OR max(prediction) <> expected_prediction THEN 'prediction'
                WHEN expected_rows <> published_rows THEN 'copies' END AS difference
    FROM (SELECT network, {sql.BUSINESS_SELECT_LIST}, prediction AS expected FROM ({PUBLISH_BY_FEATURE_MATCH_SQL})
          UNION ALL BY NAME FROM published_predictions)
    GROUP BY network, {sql.BUSINESS_SELECT_LIST}
    HAVING difference IS NOT NULL"""


def migrate_published_tables(
    spark: SparkSession, data_dir: str, published: str | None = None
) -> DataFrame:
    """Migrate the legacy tables to one row per published delivery with its own ID and label, without rescoring."""
    return handover.migrate_tables(
        spark,
        _build_published_input(data_dir, published),
        _build_daily_input(data_dir),
        create_scratch_output(spark),
    ).rows


_CONTENT_COLUMNS = [name for name in ("network", *BUSINESS_COLUMNS) if name != LABEL]
MIGRATE_PUBLISHED_TABLES_SQL = f"""
    WITH deliveries AS (
        SELECT DISTINCT ON (rec_id, delivered_at)
               *, count(DISTINCT rec_id) OVER (PARTITION BY {", ".join(_CONTENT_COLUMNS)}) AS candidate_recs
        FROM {sql.DAILY}
    ), matches AS (
        SELECT rec_id, delivered_at, count(*) AS matched_rows,
               {sql.count_where("own.isexecuted IS DISTINCT FROM earlier.isexecuted")} AS foreign_labels,
               {sql.count_where("prediction = 0")} > 0 AS has_0, {sql.count_where("prediction = 1")} > 0 AS has_1
        FROM deliveries own JOIN published_predictions earlier
            ON {" AND ".join(f"own.{name} IS NOT DISTINCT FROM earlier.{name}" for name in _CONTENT_COLUMNS)}
        GROUP BY rec_id, delivered_at
    )
    SELECT {sql.BUSINESS_SELECT_LIST}, if(has_0 <> has_1, has_1::DOUBLE, NULL) AS prediction, rec_id, network, delivered_at,
           matched_rows, foreign_labels, candidate_recs
    FROM deliveries JOIN matches USING (rec_id, delivered_at)"""


def overwrite_daily_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish earlier deliveries, overwrite them with the latest day's deliveries, and return the resulting rows."""

    def publish_then_overwrite(
        daily_df: DataFrame, forests: Forests, output: NetworkTables
    ) -> DataFrame:
        is_latest_day = utc_day("delivered_at") == lit(
            scoring.get_latest_delivery_day(daily_df)
        )
        scoring.publish_predictions(daily_df.filter(~is_latest_day), forests, output)
        return scoring.publish_predictions(
            daily_df.filter(is_latest_day), forests, output
        )

    published_df = _publish(spark, data_dir, publish_then_overwrite)
    return published_df.select(
        "rec_id", "network", "delivered_at", "probability", "prediction"
    )


OVERWRITE_DAILY_TABLES_SQL = f"""
    SELECT rec_id, network, delivered_at, probability, {sql.PREDICTION} FROM {sql.score_rows(sql.DAILY)}
    WHERE {sql.utc_day("delivered_at")} = (SELECT {sql.utc_day("max(delivered_at)")} FROM move_daily)"""


def merge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full history and the scored daily recommendations to a single table."""
    history_df = load(spark, data_dir, "move_history")
    daily_df = load(spark, data_dir, "move_daily")
    path = f"{new_scratch_folder(spark, 'merged')}/recommendations"
    return scoring.save_merged_with_history(
        history_df, daily_df, load_saved_forests(spark, data_dir), path
    )


MERGE_HISTORY_SQL = f"""
    SELECT {sql.BUSINESS_SELECT_LIST}, {sql.PREDICTION}, rec_id, network, origin, probability IS NOT NULL AS is_scored
    FROM (SELECT *, 'history' AS origin FROM {sql.HISTORY}
          UNION ALL BY NAME SELECT *, 'daily' AS origin FROM {sql.score_rows(sql.DAILY, "LEFT JOIN")})"""


def dedup_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of features, label and prediction in the daily rows."""
    combinations_df = scoring.score_distinct_combinations(
        load(spark, data_dir, "move_daily"), load_saved_forests(spark, data_dir)
    )
    prediction_column = prediction().alias("prediction")
    return combinations_df.select(
        "network", *FEATURES, LABEL, "probability", prediction_column, "source_rows"
    )


DEDUP_PREDICTIONS_SQL = f"""
    SELECT {sql.FEATURE_KEY}, isexecuted, probability, {sql.PREDICTION}, count(*) AS source_rows
    FROM {sql.score_rows(sql.DAILY)} GROUP BY ALL"""


def attach_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each history row to its latest logged champion score."""
    scored_df = attach_scores(
        cast_columns(load(spark, data_dir, "move_history")),
        load(spark, data_dir, "score_log"),
    )
    return select_published_columns(
        scored_df, "probability", "scored_at", "rec_id", "network"
    )


ATTACH_BY_KEY_SQL = f"""
    SELECT {sql.BUSINESS_SELECT_LIST}, {sql.PREDICTION}, probability, scored_at, rec_id, network
    FROM {sql.HISTORY} LEFT JOIN {sql.LATEST_CHAMPION_SCORES} USING (rec_id)"""


def threshold_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the default-threshold prediction and the 80% confidence flag to each logged score."""
    scores_df = load(spark, data_dir, "score_log").drop(LABEL)
    cleaned_df = scores_df.withColumn(
        "probability", when(has_probability(), col("probability"))
    )
    return cleaned_df.withColumns(
        {"prediction": prediction(), "confident": confidence_flag()}
    )


THRESHOLD_RULE_SQL = f"""
    SELECT *, {sql.PREDICTION}, {sql.CONFIDENT}
    FROM (SELECT rec_id, network, model_name, scored_at,
                 if(probability BETWEEN 0 AND 1, probability, NULL) AS probability FROM score_log)"""


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predicted and actual executions of daily recommendations per network."""
    return scoring.count_predicted_and_executed(
        load(spark, data_dir, "move_daily"), load_saved_forests(spark, data_dir)
    )


OUTCOME_COUNTS_SQL = f"""
    SELECT network, count(*) AS input_rows, count(probability) AS scored_rows,
           {sql.count_where("probability > 0.5")} AS predicted_rows,
           {sql.count_where("probability > 0.8")} AS confident_rows,
           {sql.count_where("probability IS NOT NULL AND isexecuted = 1")} AS executed_rows,
           {sql.count_where("probability > 0.5 AND isexecuted = 1")} AS predicted_executed_rows
    FROM {sql.score_rows(sql.DAILY, "LEFT JOIN")} GROUP BY network"""


def top_moves_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five recommendations by expected value per source site and planning run."""
    daily_df = prepare(load(spark, data_dir, "move_daily"))
    return moves.get_top_moves_per_site(
        load_saved_forests(spark, data_dir).score(daily_df)
    )


TOP_MOVES_PER_SITE_SQL = f"""
    SELECT network, site AS sourcedc, run_date,
           (row_number() OVER (PARTITION BY network, site, run_date
                               ORDER BY round(expected_value, 6) DESC, rec_id))::INT AS rank_no,
           rec_id, probability, expected_value
    FROM (SELECT *, {sql.normalize_code("sourcedc")} AS site, report_run_date AS run_date,
                 probability * value_of_move AS expected_value FROM {sql.score_rows(sql.select_latest_deliveries(sql.DAILY))})
    WHERE site IS NOT NULL AND run_date IS NOT NULL QUALIFY rank_no <= 5"""


def salvage_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the value of recommended stock that will not be moved, per site and salvage week."""
    daily_df = prepare(load(spark, data_dir, "move_daily"))
    return moves.compute_salvage_exposure(
        load_saved_forests(spark, data_dir).score(daily_df)
    )


SALVAGE_EXPOSURE_SQL = f"""
    SELECT network, sourcedc, date_trunc('week', salvagedate)::DATE AS salvage_week, count(*) AS move_count,
           sum(value_of_move) AS recommended_value, sum((1 - probability) * value_of_move) AS expected_unmoved_value
    FROM (SELECT * FROM {sql.with_normalized_codes(sql.score_rows(sql.select_latest_deliveries(sql.DAILY), "LEFT JOIN"))} WHERE {sql.MOVE_IS_COMPLETE}
          QUALIFY row_number() OVER (PARTITION BY {sql.MOVE_KEY} ORDER BY run_date DESC, rec_id DESC) = 1)
    WHERE probability IS NOT NULL GROUP BY ALL"""


def live_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure production accuracy at the 80% threshold against outcomes reported later."""
    scored_df = load_saved_forests(spark, data_dir).score_scorable(
        prepare(load(spark, data_dir, "move_daily"))
    )
    return moves.compute_live_accuracy(
        scored_df, load(spark, data_dir, "move_outcomes")
    )


LIVE_ACCURACY_SQL = f"""
    SELECT network, count(*) AS scored_recs, {sql.count_where("outcome IS NULL")} AS open_recs,
           {sql.confusion_counts("probability > 0.8", "outcome")},
           (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy, tp / nullif(tp + fp, 0) AS precision_rate
    FROM (SELECT * FROM {sql.score_rows(sql.DAILY)}
          QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY delivered_at) = 1)
    LEFT JOIN {sql.LATEST_OUTCOMES} USING (rec_id) GROUP BY network"""
