"""End-to-end pipeline from the training and daily inputs to one published table per network."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from movescore.errors import InputError
from movescore.functions.decision import CONFIDENT_CUTOFF, DEFAULT_CUTOFF
from movescore.functions.values import is_finite
from movescore.models.fitted import FittedModels, load_models
from movescore.operators.attach import merge_with_history, select_published_columns
from movescore.operators.features import prepare, cast_columns
from movescore.plans.scoring import count_published_rows, write_reports
from movescore.plans.training import TrainingSettings, train
from movescore.runtime import run_in_parallel
from movescore.schemas import FEATURES_WITH_LEAD_TIME
from movescore.sources.inputs import InputSource, read_inputs
from movescore.sources.network_tables import NetworkTables

# Use lead time as a fourth feature, and predict execution only when the probability exceeds 80%.
CONFIDENT_SETTINGS = TrainingSettings(
    features=FEATURES_WITH_LEAD_TIME, cutoff=CONFIDENT_CUTOFF
)


@dataclass(frozen=True)
class FullRunResult:
    """The fitted models, their row counts and test metrics per network, and the published tables as written."""

    models: FittedModels
    training_report: DataFrame
    published: DataFrame


def train_and_publish(
    spark: SparkSession,
    training: InputSource,
    daily: InputSource,
    output: NetworkTables,
    settings: TrainingSettings = TrainingSettings(),
    with_history: bool = False,
) -> FullRunResult:
    """Validate the inputs, train and evaluate a model per network, then score and publish the daily rows.

    The output contains each daily row with finite features or, if `with_history` is set, all historical
    and daily rows. `training_report` and `publication_report` are logged and written alongside the tables.
    """
    output.refuse_to_overwrite([*training.paths.values(), *daily.paths.values()])
    history_df, daily_df = read_inputs(spark, training, daily)
    with training.naming_networks():
        run = train(history_df, settings)
        report_df, published_df = run_in_parallel(
            spark,
            run.evaluate,
            lambda: _publish(
                run.models,
                daily,
                daily_df,
                output,
                settings.cutoff,
                history_df if with_history else None,
            ),
        )
    write_reports(output, training_report=report_df)
    return FullRunResult(run.models, report_df, published_df)


def publish_with_saved_models(
    spark: SparkSession,
    daily: InputSource,
    models_dir: str,
    output: NetworkTables,
    cutoff: float = DEFAULT_CUTOFF,
) -> DataFrame:
    """Score and publish the daily rows using previously saved models, and return the published tables."""
    output.refuse_to_overwrite([*daily.paths.values(), models_dir])
    (daily_df,) = read_inputs(spark, daily)
    models = load_models(spark, models_dir)
    if not models.pipelines:
        raise InputError(f"{models_dir} holds no saved model")
    return _publish(models, daily, daily_df, output, cutoff)


def _publish(
    models: FittedModels,
    daily: InputSource,
    daily_df: DataFrame,
    output: NetworkTables,
    cutoff: float,
    history_df: DataFrame | None = None,
) -> DataFrame:
    with daily.naming_networks():
        scored_df = models.score(prepare(daily_df))
        if history_df is None:
            df, last_column = (
                scored_df.filter(is_finite(*models.features)),
                "delivered_at",
            )
        else:
            df, last_column = (
                merge_with_history(cast_columns(history_df), scored_df),
                "origin",
            )
        output_df = select_published_columns(
            df, "probability", "rec_id", "network", last_column, cutoff=cutoff
        )
        published_df = output.replace(
            output_df, [*daily.networks, *(network for (network,) in models.pipelines)]
        )
    published_daily_df = (
        published_df if history_df is None else published_df.filter("origin = 'daily'")
    )
    write_reports(
        output, publication_report=count_published_rows(daily_df, published_daily_df)
    )
    return published_df
