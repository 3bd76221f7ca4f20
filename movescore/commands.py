"""Job entry points for schedulers. Each takes a SparkSession and a config, and may return a report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from movescore.config import Config
from movescore.errors import InputError
from movescore.models.forests import Forests, load_forests
from movescore.models.registry import ModelRegistry
from movescore.operators.quality import summarize_input_quality
from movescore.plans import full_run, handover, promotion, scoring
from movescore.plans.backfill import HistoryScores
from movescore.plans.resumable import ResumableRun
from movescore.plans.training import train_and_save
from movescore.plans.training_table import TrainingTable
from movescore.schemas import DAILY, MOVE_OUTCOMES, PUBLISHED, SCORE_LOG, TRAINING
from movescore.sources.datasets import read_table_stream
from movescore.sources.inputs import InputSource, read_inputs, read_delivery_stream
from movescore.sources.network_tables import NetworkTables
from movescore.sources.storage import Location
from movescore.sources.tables import replace_table
from movescore.streaming import cycle, monitors, tracking

STREAMS = ("score", "retrain", "latest", "outcomes", "feed", "confusion")


def check(spark: SparkSession, config: Config) -> DataFrame:
    """Count data quality issues in the inputs. Fail if an input directory is missing or has the wrong columns."""
    return summarize_input_quality(
        *read_inputs(spark, config.input(TRAINING), config.input(DAILY))
    )


def run(spark: SparkSession, config: Config, with_history: bool = False) -> DataFrame:
    """Train and evaluate a forest per network, score the daily rows and publish them."""
    inputs = (config.input(TRAINING), config.input(DAILY))
    output = _output(spark, config)
    return full_run.train_and_publish(
        spark, *inputs, output, config.settings, with_history
    ).training_report


def train(spark: SparkSession, config: Config) -> DataFrame:
    """Train and evaluate a forest per network, and save the models for `score`."""
    return train_and_save(
        spark, config.input(TRAINING), config.state("models"), config.settings
    )


def score(spark: SparkSession, config: Config, day: date | None = None) -> None:
    """Score the daily rows with the models saved by `train` and publish the predictions."""
    daily_source = _get_daily_input(spark, config, day)
    output = _output(spark, config)
    full_run.publish_with_saved_models(
        spark, daily_source, config.state("models"), output, config.settings.cutoff
    )


def retrain(spark: SparkSession, config: Config, test_from: date) -> DataFrame:
    """Train new forests and promote those that outperform the serving models on the latest planning runs."""
    (history_df,) = read_inputs(spark, config.input(TRAINING))
    return promotion.retrain(
        history_df, _registry(spark, config), test_from, config.settings
    )


def promote(
    spark: SparkSession, config: Config, version: str, networks: list[str] | None = None
) -> None:
    """Promote a registered model version to serving, for example to roll back."""
    _registry(spark, config).promote(version, networks)


def publish(
    spark: SparkSession,
    config: Config,
    day: date | None = None,
    run_id: str | None = None,
    match_features: bool = False,
) -> None:
    """Score the daily rows with the serving models and publish the predictions."""
    source = _get_daily_input(spark, config, day)
    output = _output(spark, config)
    forests = _load_serving_forests(spark, config)
    output.refuse_to_overwrite(source.paths.values())
    (daily_df,) = read_inputs(spark, source)
    with source.naming_networks():
        if run_id:
            scoring.quarantine_unscorable_rows(daily_df, forests, output)
            ResumableRun(output, run_id).attempt(
                scoring.build_prediction_rows(daily_df, forests), forests.networks
            )
        elif match_features:
            scoring.publish_matched_by_features(daily_df, forests, output)
        else:
            scoring.publish_predictions(daily_df, forests, output)


def replay(spark: SparkSession, config: Config) -> DataFrame:
    """Replay a run that used Spark's seeded samplers and compare it with its published tables, if configured."""
    published_source = (
        config.input(PUBLISHED) if PUBLISHED in config.locations else None
    )
    inputs = (config.input(TRAINING), config.input(DAILY))
    replay_dir = config.state("replay")
    return handover.audit_seeded_run(
        spark, *inputs, replay_dir, config.settings.seed, published_source
    ).report


def reconcile(spark: SparkSession, config: Config) -> DataFrame:
    """Report differences between tables published without ids and the serving models' current predictions."""
    inputs = (config.input(PUBLISHED), config.input(DAILY))
    forests = _load_serving_forests(spark, config)
    return handover.reconcile_tables(
        spark, *inputs, forests, config.state("reconciliation")
    ).report


def migrate(spark: SparkSession, config: Config) -> DataFrame:
    """Carry tables that were published without ids over to the output folder, without rescoring."""
    return handover.migrate_tables(
        spark, config.input(PUBLISHED), config.input(DAILY), _output(spark, config)
    ).report


def merge(spark: SparkSession, config: Config) -> DataFrame:
    """Merge daily rows and outcome reports into the training table, initializing it from history if empty."""
    (daily_df,) = read_inputs(spark, config.input(DAILY))
    outcomes_df = (
        _read(spark, config, "outcomes", MOVE_OUTCOMES)
        if "outcomes" in config.locations
        else None
    )
    table = TrainingTable(spark, config.state("training_table"))
    if table.read().isEmpty():
        table.store(*read_inputs(spark, config.input(TRAINING)))
    table.merge_deliveries(daily_df)
    if outcomes_df is not None:
        table.merge_outcomes(outcomes_df)
        replace_table(
            table.unusable_reports(outcomes_df), config.state("unusable_reports")
        )
    return table.label_changes().groupBy("network", "label_change").count()


def backfill(
    spark: SparkSession, config: Config, first_month: date, last_month: date
) -> DataFrame:
    """Rescore a range of historical months with the serving models. Other months keep their logged scores."""
    table = HistoryScores(spark, config.state("history_scores"))
    forests = _load_serving_forests(spark, config)
    (history_df,) = read_inputs(spark, config.input(TRAINING))
    if table.read().isEmpty():
        table.store_logged(history_df, _read(spark, config, "score_log", SCORE_LOG))
    table.rescore(history_df, forests, first_month, last_month)
    return table.read().groupBy("network", "origin").count()


def stream(
    spark: SparkSession, config: Config, name: str, every: str | None = None
) -> None:
    """Start or resume a streaming job. Its tables are stored under `streams/<name>` in the state directory."""
    stream_dir = config.state(f"streams/{name}")

    def read_deliveries() -> DataFrame:
        return read_delivery_stream(spark, config.input(DAILY))

    def read_outcomes() -> DataFrame:
        return read_table_stream(spark, config.location("outcomes"), "move_outcomes")

    match name:
        case "score":
            job = cycle.HotSwapScorer(
                read_deliveries(), _get_serving_registry(spark, config), stream_dir
            )
        case "retrain":
            (history_df,) = read_inputs(spark, config.input(TRAINING))
            job = cycle.Retrainer(
                history_df,
                read_deliveries(),
                read_outcomes(),
                _registry(spark, config),
                stream_dir,
                config.settings,
            )
        case "latest":
            job = tracking.track_current_state(read_deliveries(), stream_dir)
        case "outcomes":
            job = tracking.track_outcome_matches(
                read_deliveries(), read_outcomes(), stream_dir
            )
        case "feed":
            job = monitors.monitor_feed(read_deliveries(), stream_dir)
        case "confusion":
            job = monitors.monitor_confusion(
                read_table_stream(spark, config.location("score_log"), "score_log"),
                stream_dir,
            )
        case _:
            raise ValueError(f"{name!r} is not one of {STREAMS}")
    job.start(every).awaitTermination()


def _read(
    spark: SparkSession, config: Config, name: str, schema: StructType
) -> DataFrame:
    path = config.location(name)
    if not Location(spark, path).exists():
        raise InputError(f"locations.{name} names {path}, which does not exist")
    return spark.read.schema(schema).parquet(path)


def _get_daily_input(
    spark: SparkSession, config: Config, day: date | None
) -> InputSource:
    daily_source = (
        config.input(DAILY)
        if day is None
        else config.input(DAILY).delivered_on(spark, day)
    )
    if not daily_source.paths:
        raise InputError(
            f"No network has a folder for {day}, so publishing would empty every table"
        )
    return daily_source


def _output(spark: SparkSession, config: Config) -> NetworkTables:
    return NetworkTables(spark, config.location("output"), config.fmt)


def _registry(spark: SparkSession, config: Config) -> ModelRegistry:
    return ModelRegistry(spark, config.state("registry"))


def _get_serving_registry(spark: SparkSession, config: Config) -> ModelRegistry:
    registry = _registry(spark, config)
    if not registry.in_service():
        raise InputError("No forest is in service yet; run `retrain` first")
    return registry


def _load_serving_forests(spark: SparkSession, config: Config) -> Forests:
    return load_forests(_get_serving_registry(spark, config).serving_nodes())
