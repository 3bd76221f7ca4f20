"""Retrain the forests and promote each candidate only if it outperforms the serving model."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr

from movescore.models.examples import Examples
from movescore.models.export import build_node_table
from movescore.models.forests import load_forests
from movescore.models.registry import ModelRegistry
from movescore.operators.evaluation import squared_error
from movescore.operators.features import is_usable, prepare
from movescore.plans.training import TrainingSettings
from movescore.runtime import log_report, run_in_parallel


def retrain(
    history: DataFrame,
    registry: ModelRegistry,
    test_start_date: date,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Fit candidates on runs before `test_start_date` and promote those that perform better on the remaining runs."""
    usable_df = prepare(history).filter(is_usable())
    is_train = col("report_run_date") < test_start_date
    examples = Examples.of(usable_df, settings.features, is_train)
    return promote_if_better(examples, usable_df.filter(~is_train), registry, settings)


def promote_if_better(
    examples: Examples,
    test_df: DataFrame,
    registry: ModelRegistry,
    settings: TrainingSettings,
) -> DataFrame:
    """Fit candidates and compare them with the serving forests on the test split of `examples`.

    All candidates are registered with their metrics. Those with a lower Brier score, or with no serving model to
    compare against, are then promoted in a single step. Returns one row per network that has both train and test rows.
    """
    spark, examples = test_df.sparkSession, settings.rebalance(examples)
    models = settings.fit(examples)
    candidate_nodes, candidate_metrics, serving_scores = run_in_parallel(
        spark,
        lambda: build_node_table(spark, models),
        lambda: models.evaluate(examples).selectExpr(
            "network", "brier AS candidate_brier", "auc_roc AS candidate_auc"
        ),
        lambda: load_forests(registry.serving_nodes()).score_scorable(test_df),
    )
    serving_metrics = serving_scores.groupBy("network").agg(
        avg(squared_error()).alias("saved_brier")
    )
    results = (
        examples.sizes()
        .select("network", "train_rows", "test_rows")
        .filter("train_rows > 0 AND test_rows > 0")
        .join(serving_metrics, "network", "left")
        .join(candidate_metrics, "network", "left")
        .withColumn(
            "promoted",
            expr(
                "coalesce(candidate_brier < saved_brier, candidate_brier IS NOT NULL)"
            ),
        )
    )

    version = registry.add(candidate_nodes, results)
    stored_df = registry.test_results(version)
    registry.promote(
        version,
        [
            row.network
            for row in log_report(f"candidates {version}", stored_df)
            if row.promoted
        ],
    )
    return stored_df
