"""Exploratory analysis of recommendations and their features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, rint

from movescore.operators import moves, profiling
from movescore.operators.features import prepare
from movescore.queries import sql_parts as sql
from movescore.queries.shared import load_saved_forests
from movescore.schemas import FEATURES, FEATURES_WITH_LEAD_TIME
from movescore.sources.datasets import load


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare(load(spark, data_dir, "move_history"))


def _unpivot_features_sql(rows: str, features: tuple[str, ...]) -> str:
    values = ", ".join(
        f"if(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL)" for name in features
    )
    return f"(SELECT network, isexecuted, unnest({list(features)}) AS feature, unnest([{values}]) AS x FROM {rows})"


def _percentile_sql(percentile: int) -> str:
    return f"list(x ORDER BY x)[({percentile} * count(x) + 99) // 100]"


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact percentiles of the four candidate features per network and class."""
    return profiling.compute_feature_statistics(_load_history(spark, data_dir))


FEATURE_PROFILE_SQL = f"""
    SELECT network, isexecuted, feature, count(x) AS value_count, count(*) - count(x) AS missing_count,
           min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, stddev_samp(x) AS std_value,
           {", ".join(f"{_percentile_sql(k)} AS p{k}" for k in (25, 50, 75, 99))}
    FROM {_unpivot_features_sql(sql.HISTORY, FEATURES_WITH_LEAD_TIME)} WHERE isexecuted IN (0, 1)
    GROUP BY network, isexecuted, feature"""


def feature_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the edges of 32 equal-frequency bins per feature and network."""
    return profiling.approximate_bin_edges(_load_history(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift (PSI and KS distance) between the training and daily data."""
    return profiling.compute_drift(
        _load_history(spark, data_dir), prepare(load(spark, data_dir, "move_daily"))
    )


def _drift_sql(history: str, daily: str, columns: tuple[str, ...]) -> str:
    return f"""
    WITH observed AS (
        SELECT network, feature, x, 1 AS h, 0 AS d FROM {_unpivot_features_sql(history, columns)} WHERE x IS NOT NULL
        UNION ALL SELECT network, feature, x, 0, 1 FROM {_unpivot_features_sql(daily, columns)} WHERE x IS NOT NULL),
    sizes AS (
        SELECT * EXCLUDE (sorted), [sorted[(k * history_values + 9) // 10] FOR k IN range(1, 10)] AS edges
        FROM (SELECT network, feature, sum(h)::BIGINT AS history_values, sum(d)::BIGINT AS daily_values,
                     list(x ORDER BY x) FILTER (WHERE h = 1) AS sorted FROM observed GROUP BY ALL)
        WHERE history_values > 0 AND daily_values > 0),
    binned AS (
        SELECT network, feature, len([edge FOR edge IN edges IF edge < x]) AS bin_no, h, d
        FROM observed JOIN sizes USING (network, feature)
        UNION ALL SELECT network, feature, unnest(range(10)), 0, 0 FROM sizes),
    shares AS (
        SELECT network, feature, (sum(h) + 0.5) / (any_value(history_values) + 5) AS h_share,
               (sum(d) + 0.5) / (any_value(daily_values) + 5) AS d_share
        FROM binned JOIN sizes USING (network, feature) GROUP BY network, feature, bin_no),
    gaps AS (
        SELECT network, feature, history_values, daily_values,
               abs(sum(h) OVER so_far / history_values - sum(d) OVER so_far / daily_values) AS gap
        FROM observed JOIN sizes USING (network, feature) WINDOW so_far AS (PARTITION BY network, feature ORDER BY x))
    SELECT network, feature, history_values, daily_values, psi, max(gap) AS ks_distance
    FROM gaps JOIN (SELECT network, feature, sum((d_share - h_share) * ln(d_share / h_share)) AS psi
                    FROM shares GROUP BY ALL) USING (network, feature)
    GROUP BY ALL"""


FEATURE_DRIFT_SQL = _drift_sql(sql.HISTORY, sql.DAILY, FEATURES)


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the saved forests' scores between the historical and daily data.

    Unlike feature drift, this shows whether a shift affects model output. Scores are rounded to nine decimal places.
    """
    forests = load_saved_forests(spark, data_dir)
    tables = ("move_history", "move_daily")
    scored_dfs = (
        forests.score_scorable(prepare(load(spark, data_dir, table)))
        for table in tables
    )
    history_df, daily_df = (
        df.withColumn("score", rint(col("probability") * 1e9)) for df in scored_dfs
    )
    return profiling.compute_drift(history_df, daily_df, ["score"]).drop("feature")


_SCORES = [
    f"(SELECT *, round(probability * 1e9) AS score FROM {sql.score_rows(t)})"
    for t in (sql.HISTORY, sql.DAILY)
]
SCORE_DRIFT_SQL = (
    f"SELECT * EXCLUDE (feature) FROM ({_drift_sql(*_SCORES, ('score',))})"
)


def feature_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count identical feature vectors with conflicting labels, which limit any model's accuracy."""
    return profiling.count_label_conflicts(_load_history(spark, data_dir))


FEATURE_LABEL_CONFLICTS_SQL = f"""
    SELECT network, sum(yes + no)::BIGINT AS usable_rows, count(*) AS feature_groups,
           {sql.count_where("yes * no > 0")} AS mixed_groups, sum(if(yes * no > 0, yes + no, 0))::BIGINT AS mixed_rows,
           max(yes + no)::BIGINT AS largest_group, sum(least(yes, no))::BIGINT AS unavoidable_errors,
           1 - unavoidable_errors / usable_rows AS accuracy_ceiling
    FROM (SELECT network, sum(isexecuted) AS yes, sum(1 - isexecuted) AS no FROM {sql.HISTORY}
          WHERE {sql.FEATURES_ARE_FINITE} AND isexecuted IN (0, 1) GROUP BY {sql.FEATURE_KEY})
    GROUP BY network"""


def lead_time_execution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the execution rate by lead time (days from recommendation to dispatch)."""
    return profiling.compute_execution_by_lead_time(_load_history(spark, data_dir))


LEAD_TIME_EXECUTION_SQL = f"""
    SELECT *, if(lead_days IS NULL, NULL,
                 sum(executed_rows) OVER (dated ORDER BY lead_days) / nullif(sum(executed_rows) OVER dated, 0))
                  AS cumulative_executed_share
    FROM (SELECT network, time_duration_before_move AS lead_days, count(*) AS row_count,
                 sum(isexecuted)::BIGINT AS executed_rows, avg(isexecuted) AS execution_rate
          FROM {sql.HISTORY} WHERE isexecuted IN (0, 1) GROUP BY ALL)
    WINDOW dated AS (PARTITION BY network, lead_days IS NULL)"""


def approx_history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of materials, batches and lanes in the training data."""
    return profiling.approximate_coverage(_load_history(spark, data_dir))


def lane_prior_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lane and material execution rates over the 90 days before each recommendation."""
    return moves.compute_prior_rates(_load_history(spark, data_dir))


LANE_PRIOR_RATE_SQL = f"""
    SELECT rec_id, network, run_date, count(lane_label) OVER lane AS lane_recs, avg(lane_label) OVER lane AS lane_rate,
           count(material_label) OVER material AS material_recs, avg(material_label) OVER material AS material_rate
    FROM (SELECT *, if(run_date IS NOT NULL AND isexecuted IN (0, 1), isexecuted, NULL) AS dated_label,
                 if(sourcedc IS NULL OR destinationdc IS NULL, NULL, dated_label) AS lane_label,
                 if(materialid_batchoutput IS NULL, NULL, dated_label) AS material_label
          FROM {sql.with_normalized_codes(sql.DISTINCT_HISTORY)})
    WINDOW lane AS (PARTITION BY network, sourcedc, destinationdc ORDER BY run_date
                    RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING),
           material AS (PARTITION BY network, materialid_batchoutput ORDER BY run_date
                        RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)"""


def recommendation_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find moves recommended on consecutive days; these near-duplicates leak across a random train/test split."""
    return moves.find_streaks(_load_history(spark, data_dir))


RECOMMENDATION_STREAKS_SQL = f"""
    SELECT {sql.MOVE_KEY}, min(run_date) AS first_date, max(run_date) AS last_date,
           count(DISTINCT run_date)::INT AS day_count, count(*) AS rec_count,
           {sql.count_where("isexecuted = 1")} AS executed_recs,
           min(run_date) FILTER (WHERE isexecuted = 1) AS first_executed_date
    FROM (SELECT *, run_date - (dense_rank() OVER (PARTITION BY {sql.MOVE_KEY} ORDER BY run_date))::INT AS streak
          FROM {sql.with_normalized_codes(sql.DISTINCT_HISTORY)} WHERE {sql.MOVE_IS_COMPLETE})
    GROUP BY {sql.MOVE_KEY}, streak"""


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each network's test split repeats moves from its training split."""
    return moves.compute_split_leakage(_load_history(spark, data_dir))


def daily_output_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, continued and dropped moves that downstream consumers see in each planning run."""
    return moves.compare_consecutive_runs(prepare(load(spark, data_dir, "move_daily")))


DAILY_OUTPUT_CHANGES_SQL = f"""
    WITH moves AS (
        SELECT DISTINCT {sql.MOVE_KEY}, run_date FROM {sql.with_normalized_codes(sql.select_latest_deliveries(sql.DAILY))} WHERE {sql.MOVE_IS_COMPLETE}),
    runs AS (
        SELECT network, run_date, lag(run_date) OVER in_order AS previous_run_date,
               lag(count(*), 1, 0) OVER in_order AS previous_moves
        FROM moves GROUP BY network, run_date WINDOW in_order AS (PARTITION BY network ORDER BY run_date))
    SELECT network, run_date, previous_run_date, count(*) AS move_count, count(seen) AS continued_moves,
           count(*) - count(seen) AS new_moves, previous_moves - count(seen) AS dropped_moves
    FROM moves JOIN runs USING (network, run_date)
    LEFT JOIN (SELECT {sql.MOVE_KEY}, run_date AS previous_run_date, true AS seen FROM moves)
        USING ({sql.MOVE_KEY}, previous_run_date)
    GROUP BY network, run_date, previous_run_date, previous_moves"""


def outcome_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label delay, which determines the cutoff date for training and test data."""
    return moves.compute_label_delay(
        load(spark, data_dir, "move_daily"), load(spark, data_dir, "move_outcomes")
    )


OUTCOME_DELAY_SQL = f"""
    SELECT network, count(*) AS rec_count, count(x) AS reported_recs,
           {", ".join(f"{_percentile_sql(k)} AS p{k}_hours" for k in (50, 90, 99))}
    FROM (SELECT arg_min(network, delivered_at) AS network,
                 trunc((epoch_us(min(received_at)) - epoch_us(min(delivered_at))) / 3.6e9) AS x
          FROM move_daily LEFT JOIN (SELECT * FROM move_outcomes WHERE isexecuted IN (0, 1)) USING (rec_id)
          GROUP BY rec_id)
    GROUP BY network"""
