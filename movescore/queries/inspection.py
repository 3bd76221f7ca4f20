"""Explainability and diagnostic queries for the saved forests."""

from pyspark.sql import DataFrame, SparkSession

from movescore.models import inspection
from movescore.operators.features import prepare
from movescore.queries import sql_parts as sql
from movescore.schemas import DELIVERY_KEY, FEATURES
from movescore.sources.datasets import load

_LABELLED_HISTORY = f"(SELECT * FROM {sql.HISTORY} WHERE isexecuted IN (0, 1))"


def _load_rows_and_nodes(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, DataFrame]:
    return prepare(load(spark, data_dir, table)), load(spark, data_dir, "forest_nodes")


def prediction_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each daily delivery's score into the forest's base rate and per-feature contributions."""
    daily_df, nodes_df = _load_rows_and_nodes(spark, data_dir, "move_daily")
    return inspection.compute_feature_contributions(
        daily_df.select(*DELIVERY_KEY, "network", *FEATURES).distinct(), nodes_df
    ).drop(*FEATURES)


_CONTRIBUTION_COLUMNS = ", ".join(
    f"sum(if(asked = '{name}', share - share_before, 0)) / count(DISTINCT tree_no) AS from_{name}"
    for name in FEATURES
)
PREDICTION_CONTRIBUTIONS_SQL = f"""
    SELECT DISTINCT rec_id, delivered_at, parts.* EXCLUDE ({", ".join(FEATURES)})
    FROM {sql.DAILY}
    JOIN (SELECT {sql.FEATURE_KEY}, avg(share) FILTER (WHERE split_feature = 'leaf') AS probability,
                 avg(share) FILTER (WHERE asked IS NULL) AS base_rate, {_CONTRIBUTION_COLUMNS}
          FROM {sql.paths(sql.DAILY)} GROUP BY ALL) parts USING ({sql.FEATURE_KEY})"""


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial dependence of the daily scores on each feature."""
    return inspection.compute_partial_dependence(
        *_load_rows_and_nodes(spark, data_dir, "move_daily")
    )


_WHAT_IF_ROWS = " UNION ALL ".join(
    f"""SELECT * REPLACE (grid_value AS {feature}), '{feature}' AS feature
        FROM (SELECT {sql.FEATURE_KEY}, unnest({list(values)}) AS grid_value FROM {sql.DAILY} WHERE {sql.FEATURES_ARE_FINITE})"""
    for feature, values in inspection.PARTIAL_DEPENDENCE_GRID.items()
)
PARTIAL_DEPENDENCE_SQL = f"""
    SELECT network, feature, grid_value, count(*) AS row_count, avg(probability) AS mean_probability,
           {sql.count_where("probability > 0.8")} AS confident_rows
    FROM {sql.score_rows(f"({_WHAT_IF_ROWS})")} GROUP BY ALL"""


def forest_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Brier score on the history using only the first N trees, to check whether all 70 are needed."""
    return inspection.compute_error_by_tree_count(
        *_load_rows_and_nodes(spark, data_dir, "move_history")
    )


FOREST_SIZE_CURVE_SQL = f"""
    SELECT network, tree_limit, count(*) AS row_count, avg(probability) AS mean_probability,
           avg((probability - isexecuted) ** 2) AS brier
    FROM {_LABELLED_HISTORY}
    JOIN (SELECT {sql.FEATURE_KEY}, tree_limit, list_avg(votes[:tree_limit]) AS probability
          FROM (SELECT {sql.FEATURE_KEY}, list(share ORDER BY tree_no) AS votes,
                       unnest({list(inspection.TREE_LIMITS)}) AS tree_limit
                FROM {sql.paths(_LABELLED_HISTORY)} WHERE split_feature = 'leaf' GROUP BY {sql.FEATURE_KEY}))
        USING ({sql.FEATURE_KEY})
    GROUP BY ALL"""


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gini feature importance for the saved forests, both as fitted and on the current history."""
    return inspection.compute_impurity_importance(
        *_load_rows_and_nodes(spark, data_dir, "move_history")
    )


FOREST_FEATURE_IMPORTANCE_SQL = f"""
    WITH impure AS (
        SELECT *, 2 * weight_0::DOUBLE * weight_1 / (weight_0 + weight_1) AS fitted, coalesce(reached, 0) AS history
        FROM forest_nodes
        LEFT JOIN (SELECT node_id, 2 * sum(isexecuted) * sum(1 - isexecuted) / count(*) AS reached
                   FROM {_LABELLED_HISTORY} JOIN {sql.paths(_LABELLED_HISTORY)} USING ({sql.FEATURE_KEY}) GROUP BY node_id)
            USING (node_id)),
    gains AS (
        SELECT node.network, node.tree_no, unnest({list(FEATURES)}) AS feature, node.split_feature,
               node.fitted - l.fitted - r.fitted AS fitted, node.history - l.history - r.history AS history
        FROM impure node JOIN impure l ON l.node_id = node.left_id JOIN impure r ON r.node_id = node.right_id),
    trees AS (
        SELECT network, feature, {sql.count_where("split_feature = feature")} AS splits,
               sum(if(split_feature = feature, fitted, 0)) AS own_fitted,
               sum(if(split_feature = feature, history, 0)) AS own_history,
               sum(if(split_feature = 'leaf', 0, fitted)) AS all_fitted,
               sum(if(split_feature = 'leaf', 0, history)) AS all_history
        FROM gains GROUP BY network, tree_no, feature)
    SELECT network, feature, sum(splits)::BIGINT AS split_count,
           avg(own_fitted / all_fitted) FILTER (WHERE all_fitted > 1e-9) AS fitted_importance,
           avg(own_history / all_history) FILTER (WHERE all_history > 1e-9) AS history_importance
    FROM trees GROUP BY ALL"""


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in the saved forests' error on the history when each feature is permuted."""
    return inspection.compute_permutation_importance(
        *_load_rows_and_nodes(spark, data_dir, "move_history")
    )
