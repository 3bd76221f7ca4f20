"""Model training, comparison and deployment queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from movescore.functions.draws import SEED
from movescore.functions.values import is_finite
from movescore.models.fitted import FittedModels, load_models, save_models
from movescore.models.learners import BoostedTrees
from movescore.models.logistic import fit_logistic
from movescore.models.registry import ModelRegistry
from movescore.operators.features import prepare
from movescore.plans import promotion, studies, training
from movescore.plans.full_run import CONFIDENT_SETTINGS, train_and_publish
from movescore.plans.handover import audit_seeded_run
from movescore.queries.shared import create_scratch_output
from movescore.runtime import run_in_parallel, new_scratch_folder
from movescore.schemas import DAILY, DELIVERY_KEY, FEATURES, TRAINING
from movescore.sources.datasets import load, table_path
from movescore.sources.inputs import InputSource
from movescore.sources.tables import replace_table

SCORE_TOLERANCE = 1e-12


def _build_inputs(data_dir: str) -> tuple[InputSource, InputSource]:
    return InputSource(TRAINING, table_path(data_dir, "move_history")), InputSource(
        DAILY, table_path(data_dir, "move_daily")
    )


def train_score_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: train and evaluate a forest per network, then score and publish the daily rows."""
    return train_and_publish(
        spark, *_build_inputs(data_dir), create_scratch_output(spark)
    ).published


def confident_merge_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline with the lead time feature and the 80% threshold, including history in the output."""
    output = create_scratch_output(spark)
    return train_and_publish(
        spark, *_build_inputs(data_dir), output, CONFIDENT_SETTINGS, with_history=True
    ).published


def train_evaluate_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a forest per network, and report row counts, ROC AUC and the confusion matrix."""
    report_df = training.train_and_save(
        spark, _build_inputs(data_dir)[0], new_scratch_folder(spark, "models")
    )
    count_columns = (
        f"{prefix}_rows" for prefix in ("input", "usable", "executed", "train", "test")
    )
    return report_df.select(
        "network",
        *count_columns,
        "train_unexecuted",
        "balanced_rows",
        "auc_roc",
        "tn",
        "fp",
        "fn",
        "tp",
    )


def seeded_run_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows published by a run using Spark's built-in samplers (seed 42); save its counts and metrics."""
    return audit_seeded_run(
        spark, *_build_inputs(data_dir), new_scratch_folder(spark, "replay"), SEED
    ).rows


def forest_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every training and holdout recommendation with the forests, to inspect errors and overfitting."""
    return training.score_both_splits(load(spark, data_dir, "move_history"))


def boosted_trees_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every recommendation with gradient-boosted trees, using the same split and rebalancing as the forests."""
    settings = training.TrainingSettings(learner=BoostedTrees())
    return training.score_both_splits(load(spark, data_dir, "move_history"), settings)


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression baseline per network on the same three features as the forests."""
    return fit_logistic(prepare(load(spark, data_dir, "move_history")))


def fit_export_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each network's forest on the full history and export its trees as a node table."""
    nodes_df = training.fit_forests(prepare(load(spark, data_dir, "move_history")))
    return replace_table(
        nodes_df, table_path(new_scratch_folder(spark, "forests"), "forest_nodes")
    )


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload each network's model, and compare each daily delivery's score before and after."""
    training_run = training.train(load(spark, data_dir, "move_history"))
    model_dir = new_scratch_folder(spark, "models")
    daily_df = prepare(load(spark, data_dir, "move_daily")).filter(is_finite(*FEATURES))
    features_df = daily_df.select(*DELIVERY_KEY, "network", *FEATURES)

    def save_and_reload() -> FittedModels:
        save_models(
            spark, training_run.models, model_dir, training_run.settings.as_record()
        )
        return load_models(spark, model_dir)

    fitted_scores_df, loaded_models = run_in_parallel(
        spark, lambda: training_run.models.score(features_df), save_and_reload
    )
    rescored_df = loaded_models.score(
        fitted_scores_df.withColumnRenamed("probability", "fitted_probability"),
        like=features_df,
    )
    comparison_df = rescored_df.withColumnRenamed("probability", "loaded_probability")
    same_score = expr(
        f"""coalesce(abs(fitted_probability - loaded_probability) <= {SCORE_TOLERANCE},
        fitted_probability <=> loaded_probability)"""
    )
    return comparison_df.drop(*FEATURES).distinct().withColumn("same_score", same_score)


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cross-validated ROC AUC for four forest sizes per network; refit and save each network's best model."""
    settings = training.TrainingSettings()
    tuning = studies.tune_forests(
        load(spark, data_dir, "move_history"), settings=settings
    )
    save_models(
        spark,
        tuning.best_models,
        new_scratch_folder(spark, "models"),
        settings.as_record(),
    )
    return tuning.results


def lead_time_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forests trained with and without the lead time feature."""
    return studies.compare_feature_sets(load(spark, data_dir, "move_history"))


def rebalance_divisor_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a resampling divisor of 3 with stronger, weaker and no rebalancing."""
    return studies.compare_divisors(load(spark, data_dir, "move_history"))


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Backtest each quarter with a model trained only on earlier data, as in production."""
    return studies.backtest_by_quarter(load(spark, data_dir, "move_history"), year)


def cross_network_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate per-network and pooled forests on every network, to check whether separate models are needed."""
    return studies.transfer_between_networks(load(spark, data_dir, "move_history"))


def retrain_and_promote(
    spark: SparkSession, data_dir: str, test_from: date = date(2024, 10, 1)
) -> DataFrame:
    """Initialize a registry with the saved forests, retrain, and promote the candidates that outperform them."""
    registry = ModelRegistry(spark, new_scratch_folder(spark, "registry"))
    registry.promote(registry.add(load(spark, data_dir, "forest_nodes")))
    return promotion.retrain(load(spark, data_dir, "move_history"), registry, test_from)
