"""Replay a run that used Spark's seeded samplers, to audit the tables it published.

Seeded sampling depends on row order within partitions. A replay therefore reproduces the exact
samples only if it reads the same files with the same split settings, and it must not aggregate or
repartition them. New runs should use `plans.full_run`, whose sampling is independent of partitioning.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from movescore.functions.decision import (
    DEFAULT_CUTOFF,
    is_executed,
    is_labelled,
    is_unexecuted,
)
from movescore.functions.draws import SEED
from movescore.functions.values import is_finite, alias_columns
from movescore.models.learners import RandomForest
from movescore.operators.attach import (
    count_distinct_combinations,
    join_on_features,
    select_published_columns,
)
from movescore.operators.evaluation import confusion_sums, with_class_counts
from movescore.operators.features import assemble, list_networks, prepare
from movescore.operators.sampling import (
    REBALANCE_DIVISOR,
    seeded_random_split,
    seeded_rebalance,
)
from movescore.runtime import (
    cached,
    map_in_parallel,
    create_local_dataframe,
    materialize,
    run_in_parallel,
)
from movescore.schemas import FEATURES, LABEL

_REPORT_COLUMNS = {
    "network": "string",
    "train_rows": "bigint",
    "test_rows": "bigint",
    "balanced_rows": "bigint",
    "auc_estimate": "double",
    **dict.fromkeys(("tn", "fp", "fn", "tp"), "bigint"),
}


@dataclass(frozen=True)
class ReplayResult:
    """The rows published by the replayed run, and its row counts and test metrics per network."""

    rows: DataFrame
    report: DataFrame


def replay_seeded_run(
    history: DataFrame, daily: DataFrame, seed: int = SEED
) -> ReplayResult:
    """Reproduce the train/test split, resampling, forest training and join of predictions on feature values.

    If the history is a union of one folder per network, each network's rows come only from its folder's input splits.
    Rows with non-finite features, which the original run could not process, are filtered out first.
    A network whose training split is missing a class gets no forest and publishes nothing.
    """
    spark = history.sparkSession
    prepared_history = prepare(history)
    scorable_df = prepare(daily).filter(is_finite(*FEATURES))
    combinations = materialize(count_distinct_combinations(scorable_df))

    def replay_network(network: str) -> tuple[dict, DataFrame | None]:
        in_network = col("network") == network
        features_df = assemble(prepared_history.filter(in_network)).select(
            "features", LABEL
        )
        train_df, test_df = seeded_random_split(features_df, seed)
        train_counts, forest = _fit_forest(train_df, seed)
        if forest is None:
            return {
                "network": network,
                "test_rows": test_df.count(),
                **train_counts,
            }, None
        test_metrics, scored_df = run_in_parallel(
            spark,
            lambda: _evaluate_forest(forest, test_df),
            lambda: materialize(
                _score_vectors(
                    forest,
                    assemble(combinations.filter(in_network)),
                    *combinations.columns,
                )
            ),
        )
        return {"network": network, **train_counts, **test_metrics}, scored_df

    networks = list_networks(history)
    results = dict(zip(networks, map_in_parallel(spark, replay_network, networks)))
    scores_by_network = {
        network: scores
        for network, (_, scores) in results.items()
        if scores is not None
    }
    empty_df = combinations.filter(lit(False)).withColumn("probability", lit(0.0))
    joined_df = join_on_features(
        scorable_df.filter(col("network").isin(list(scores_by_network))),
        reduce(DataFrame.union, scores_by_network.values(), empty_df),
    )
    report = create_local_dataframe(
        spark,
        [
            [metrics.get(name) for name in _REPORT_COLUMNS]
            for metrics, _ in results.values()
        ],
        ", ".join(f"{name} {data_type}" for name, data_type in _REPORT_COLUMNS.items()),
    )
    return ReplayResult(
        select_published_columns(joined_df, "probability", "rec_id", "network"), report
    )


def _fit_forest(
    train_df: DataFrame, seed: int
) -> tuple[dict, RandomForestClassificationModel | None]:
    with cached(train_df):
        train_count, executed_count, unexecuted_count = train_df.agg(
            count("*"), count_if(is_executed()), count_if(is_unexecuted())
        ).first()
        if not (executed_count and unexecuted_count):
            return {"train_rows": train_count}, None
        balanced_df = seeded_rebalance(
            train_df, unexecuted_count / executed_count / REBALANCE_DIVISOR, seed
        )
        balanced_count = balanced_df.count()
        # Disable node id caching: these partitions cannot be split further, and caching each row's node in every tree
        # would more than double what a task stores and reads at each level. The fitted trees are unaffected.
        estimator = RandomForest(seed=seed).estimator().setCacheNodeIds(False)
        forest = (
            estimator.fit(balanced_df) if balanced_count > unexecuted_count else None
        )
    return {"train_rows": train_count, "balanced_rows": balanced_count}, forest


def _evaluate_forest(
    forest: RandomForestClassificationModel, test_df: DataFrame
) -> dict:
    """Return the confusion counts and the ROC AUC, which Spark ML's evaluator estimates from 1,000 bins."""
    with cached(_score_vectors(forest, test_df, LABEL)) as scored_df:
        counts = with_class_counts(scored_df).agg(
            count("*").alias("test_rows"),
            *alias_columns(confusion_sums(DEFAULT_CUTOFF)),
        )
        metrics = counts.fillna(0).first().asDict()
        if metrics["tp"] + metrics["fn"] and metrics["fp"] + metrics["tn"]:
            evaluator = BinaryClassificationEvaluator(
                rawPredictionCol="probability", labelCol=LABEL
            )
            metrics["auc_estimate"] = evaluator.evaluate(
                scored_df.filter(is_labelled())
            )
    return metrics


def _score_vectors(
    forest: RandomForestClassificationModel,
    features_df: DataFrame,
    *passthrough_columns: str,
) -> DataFrame:
    return forest.transform(features_df).select(
        *passthrough_columns, vector_to_array("probability")[1].alias("probability")
    )
