"""Model evaluation queries over the score log."""

from pyspark.sql import DataFrame, SparkSession

from movescore.operators import bootstrap, calibration, curves, evaluation, moves
from movescore.operators.features import prepare
from movescore.queries import sql_parts as sql
from movescore.sources.datasets import load

_MODEL_KEY = "network, model_name"

_CURVE_POINTS = f"""(
    SELECT {_MODEL_KEY}, probability AS cutoff, sum(isexecuted) AS executed,
           (sum(sum(isexecuted)) OVER from_the_top)::BIGINT AS tp,
           (sum(sum(1 - isexecuted)) OVER from_the_top)::BIGINT AS fp,
           nullif(sum(sum(isexecuted)) OVER (PARTITION BY {_MODEL_KEY}), 0) AS all_executed,
           nullif(sum(sum(1 - isexecuted)) OVER (PARTITION BY {_MODEL_KEY}), 0) AS all_unexecuted
    FROM {sql.EVALUABLE_SCORES} GROUP BY {_MODEL_KEY}, probability
    WINDOW from_the_top AS (PARTITION BY {_MODEL_KEY} ORDER BY probability DESC))"""


def auc_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per network and model."""
    return evaluation.compute_exact_auc(load(spark, data_dir, "score_log"))


AUC_ROC_SQL = f"""
    SELECT {_MODEL_KEY}, {sql.count_where("probability BETWEEN 0 AND 1 AND isexecuted = 1")} AS executed_rows,
           {sql.count_where("probability BETWEEN 0 AND 1 AND isexecuted = 0")} AS unexecuted_rows,
           count(*) - executed_rows - unexecuted_rows AS skipped_rows, auc_roc
    FROM score_log LEFT JOIN {sql.rank_sum_auc(sql.EVALUABLE_SCORES, _MODEL_KEY)} USING ({_MODEL_KEY}) GROUP BY {_MODEL_KEY}, auc_roc"""


def auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC from about 1,000 bins, for score tables too large to rank."""
    return curves.compute_binned_auc(load(spark, data_dir, "score_log"))


def auc_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each model's ROC AUC from 200 bootstrap resamples."""
    return bootstrap.compute_auc_interval(load(spark, data_dir, "score_log"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full 2x2 confusion matrix per network and model."""
    return evaluation.compute_confusion_matrix(load(spark, data_dir, "score_log"))


CONFUSION_MATRIX_SQL = f"""
    SELECT {_MODEL_KEY}, actual, predicted, count(rec_id) AS row_count
    FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted
          FROM (SELECT DISTINCT {_MODEL_KEY} FROM score_log))
    LEFT JOIN (SELECT *, isexecuted AS actual, (probability > 0.5)::INT AS predicted FROM {sql.EVALUABLE_SCORES})
        USING ({_MODEL_KEY}, actual, predicted)
    GROUP BY ALL"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, specificity and F1 at the default and 80% cutoffs."""
    return evaluation.compute_metrics_at_cutoffs(load(spark, data_dir, "score_log"))


CLASSIFICATION_METRICS_SQL = f"""
    SELECT {_MODEL_KEY}, cutoff_percent, {sql.confusion_counts("probability > cutoff_percent / 100")},
           (tp + tn) / count(*) AS accuracy, tp / nullif(tp + fp, 0) AS precision_rate,
           tp / nullif(tp + fn, 0) AS recall_rate, tn / nullif(tn + fp, 0) AS specificity,
           2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
    FROM (SELECT *, unnest([50, 80]) AS cutoff_percent FROM {sql.EVALUABLE_SCORES}) GROUP BY {_MODEL_KEY}, cutoff_percent"""


def roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves, with one point per distinct probability."""
    return curves.compute_cutoff_curve(load(spark, data_dir, "score_log"))


ROC_PR_CURVE_SQL = f"""
    SELECT {_MODEL_KEY}, cutoff, tp, fp, tp / all_executed AS recall_rate, fp / all_unexecuted AS false_positive_rate,
           tp / (tp + fp) AS precision_rate,
           sum(tp / (tp + fp) * executed / all_executed) OVER (PARTITION BY {_MODEL_KEY} ORDER BY cutoff DESC) AS pr_area
    FROM {_CURVE_POINTS}"""


def cutoff_for_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's lowest cutoffs that reach 70%, 80% and 90% precision."""
    return curves.find_lowest_cutoffs(load(spark, data_dir, "score_log"))


CUTOFF_FOR_PRECISION_SQL = f"""
    WITH candidates AS (SELECT *, unnest([70, 80, 90]) AS target_percent FROM {_CURVE_POINTS})
    SELECT {_MODEL_KEY}, target_percent, cutoff, tp + fp AS flagged_rows, tp AS flagged_executed,
           tp / (tp + fp) AS precision_rate, tp / all_executed AS recall_rate
    FROM (SELECT DISTINCT {_MODEL_KEY}, target_percent FROM candidates)
    LEFT JOIN (SELECT * FROM candidates WHERE 100 * tp >= target_percent * (tp + fp)
               QUALIFY row_number() OVER (PARTITION BY {_MODEL_KEY}, target_percent ORDER BY cutoff) = 1)
        USING ({_MODEL_KEY}, target_percent)"""


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probability with the observed execution rate in ten bins."""
    return calibration.compute_calibration_bins(load(spark, data_dir, "score_log"))


CALIBRATION_TABLE_SQL = f"""
    SELECT *, sum(row_count * abs(mean_probability - execution_rate)) OVER model / sum(row_count) OVER model
                  AS calibration_error
    FROM (SELECT {_MODEL_KEY}, least(floor(probability * 10), 9)::INT AS bin_no, count(*) AS row_count,
                 sum(isexecuted)::BIGINT AS executed_rows, avg(probability) AS mean_probability,
                 avg(isexecuted) AS execution_rate
          FROM {sql.EVALUABLE_SCORES} GROUP BY ALL)
    WINDOW model AS (PARTITION BY {_MODEL_KEY})"""


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a non-decreasing mapping from each model's scores to observed execution rates."""
    return calibration.fit_isotonic_mapping(load(spark, data_dir, "score_log"))


def gain_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gain and lift for executed moves by score decile, highest scores first."""
    return curves.compute_decile_gains(load(spark, data_dir, "score_log"))


GAIN_DECILES_SQL = f"""
    SELECT *, sum(executed_rows) OVER (model ORDER BY decile) / nullif(sum(executed_rows) OVER model, 0)
                  AS cumulative_gain,
           executed_rows / row_count / nullif(sum(executed_rows) OVER model / sum(row_count) OVER model, 0) AS lift
    FROM (SELECT {_MODEL_KEY}, (1 + 10 * higher // all_rows)::INT AS decile, count(*) AS row_count,
                 sum(isexecuted)::BIGINT AS executed_rows, min(probability) AS min_probability
          FROM (SELECT *, rank() OVER (PARTITION BY {_MODEL_KEY} ORDER BY probability DESC) - 1 AS higher,
                       count(*) OVER (PARTITION BY {_MODEL_KEY}) AS all_rows FROM {sql.EVALUABLE_SCORES})
          GROUP BY ALL)
    WINDOW model AS (PARTITION BY {_MODEL_KEY})"""


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the champion and challenger models on the recommendations that both scored."""
    return evaluation.compare_models(load(spark, data_dir, "score_log"))


PAIRED_MODEL_COMPARISON_SQL = f"""
    WITH kept AS (
        SELECT *, (probability > 0.5) = (isexecuted = 1) AS is_right FROM {sql.EVALUABLE_SCORES}
        QUALIFY row_number() OVER (PARTITION BY rec_id, model_name ORDER BY scored_at DESC) = 1),
    pairs AS (
        SELECT rec_id, network, a.is_right AS a_right, b.is_right AS b_right
        FROM kept a JOIN kept b USING (rec_id, network, isexecuted)
        WHERE a.model_name = 'champion' AND b.model_name = 'challenger'),
    areas AS {sql.rank_sum_auc("(SELECT * FROM kept SEMI JOIN pairs USING (rec_id))", _MODEL_KEY)}
    SELECT network, count(*) AS paired_recs, {sql.count_where("a_right AND b_right")} AS both_right,
           {sql.count_where("a_right AND NOT b_right")} AS only_champion,
           {sql.count_where("b_right AND NOT a_right")} AS only_challenger,
           {sql.count_where("NOT a_right AND NOT b_right")} AS both_wrong,
           (only_champion - only_challenger) ** 2 / nullif(only_champion + only_challenger, 0) AS mcnemar,
           (SELECT auc_roc FROM areas WHERE network = pairs.network AND model_name = 'champion') AS champion_auc,
           (SELECT auc_roc FROM areas WHERE network = pairs.network AND model_name = 'challenger') AS challenger_auc
    FROM pairs GROUP BY network"""


def monthly_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly metrics for each model, to show when it needs retraining."""
    return evaluation.compute_monthly_metrics(load(spark, data_dir, "score_log"))


MONTHLY_MODEL_QUALITY_SQL = f"""
    WITH monthly AS (SELECT *, date_trunc('month', {sql.utc_day("scored_at")})::DATE AS score_month FROM {sql.EVALUABLE_SCORES})
    SELECT {_MODEL_KEY}, score_month, count(*) AS row_count, avg(isexecuted) AS execution_rate,
           avg(probability) AS mean_probability, avg((probability - isexecuted) ** 2) AS brier,
           avg(-ln(greatest(if(isexecuted = 1, probability, 1 - probability), 1e-15))) AS log_loss, auc_roc,
           max(auc_roc) OVER (PARTITION BY {_MODEL_KEY} ORDER BY score_month
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_earlier_auc
    FROM monthly JOIN {sql.rank_sum_auc("monthly", f"{_MODEL_KEY}, score_month")} USING ({_MODEL_KEY}, score_month)
    GROUP BY {_MODEL_KEY}, score_month, auc_roc"""


def lane_error_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stock value caught, missed or wrongly flagged at the 80% cutoff by lane, source site and network."""
    history = load(spark, data_dir, "move_history")
    score_log = load(spark, data_dir, "score_log")
    return moves.compute_error_value_by_lane(prepare(history), score_log)


LANE_ERROR_VALUE_SQL = f"""
    SELECT CASE grouping(sourcedc, destinationdc) WHEN 0 THEN 'lane' WHEN 1 THEN 'source' ELSE 'network' END AS grain,
           network, sourcedc, destinationdc, count(*) AS rec_count,
           {sql.count_where("flagged <> executed")} AS wrong_recs,
           sum(if(flagged AND executed, value_of_move, 0)) AS caught_value,
           sum(if(executed AND NOT flagged, value_of_move, 0)) AS missed_value,
           sum(if(flagged AND NOT executed, value_of_move, 0)) AS false_value
    FROM (SELECT network, coalesce({sql.normalize_code("sourcedc")}, 'UNKNOWN') AS sourcedc,
                 coalesce({sql.normalize_code("destinationdc")}, 'UNKNOWN') AS destinationdc,
                 value_of_move, probability > 0.8 AS flagged, isexecuted = 1 AS executed
          FROM {sql.DISTINCT_HISTORY} JOIN {sql.LATEST_CHAMPION_SCORES} USING (rec_id)
          WHERE isexecuted IN (0, 1) AND isfinite(value_of_move))
    GROUP BY network, ROLLUP (sourcedc, destinationdc)"""
