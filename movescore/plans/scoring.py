"""Scoring jobs: apply the serving forests to daily rows and publish the predictions."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull

from movescore.errors import naming_networks, naming_table
from movescore.functions.decision import (
    CONFIDENT_CUTOFF,
    DEFAULT_CUTOFF,
    confidence_flag,
    is_executed,
    is_flagged,
)
from movescore.functions.values import utc_day
from movescore.models.forests import Forests, load_forests
from movescore.operators.attach import (
    count_distinct_combinations,
    join_on_features,
    merge_with_history,
    select_published_columns,
)
from movescore.operators.features import prepare, cast_columns
from movescore.operators.quality import get_unscorable_rows
from movescore.runtime import map_in_parallel, log_report, run_in_parallel
from movescore.schemas import FOREST_NODES
from movescore.sources.inputs import InputSource, read_inputs
from movescore.sources.network_tables import NetworkTables
from movescore.sources.tables import replace_table

QUARANTINE_FOLDER = "set_aside"


def build_prediction_rows(daily: DataFrame, forests: Forests) -> DataFrame:
    """Return exactly one row in the output schema for each scorable daily row."""
    extra_columns = [
        "probability",
        confidence_flag().alias("confident"),
        "rec_id",
        "network",
        "delivered_at",
    ]
    return select_published_columns(
        forests.score_scorable(prepare(daily)), *extra_columns
    )


def publish_predictions(
    daily: DataFrame, forests: Forests, output: NetworkTables
) -> DataFrame:
    """Overwrite the prediction tables with the scorable rows, and `set_aside` with the rejected rows and reasons."""
    published_df, _ = run_in_parallel(
        daily.sparkSession,
        lambda: output.replace(build_prediction_rows(daily, forests), forests.networks),
        lambda: quarantine_unscorable_rows(daily, forests, output),
    )
    return published_df


def quarantine_unscorable_rows(
    daily: DataFrame, forests: Forests, output: NetworkTables
) -> None:
    """Overwrite the `set_aside` quarantine table with the unscorable rows and their rejection reasons."""
    with naming_table("write", output.beside(QUARANTINE_FOLDER)):
        replace_table(
            get_unscorable_rows(daily, forests.networks),
            output.beside(QUARANTINE_FOLDER),
        )


def read_forests(spark: SparkSession, nodes_path: str, *networks: str) -> Forests:
    """Load the forests from a stored node table. `networks` is only used to add context to errors."""
    with naming_networks(f"read the forests {nodes_path}", *networks):
        return load_forests(spark.read.schema(FOREST_NODES).parquet(nodes_path))


def score_and_publish(
    spark: SparkSession,
    daily: InputSource,
    nodes_path: str,
    output: NetworkTables,
    publish_fn: Callable[
        [DataFrame, Forests, NetworkTables], DataFrame
    ] = publish_predictions,
) -> DataFrame:
    """Validate the daily input, pass it to `publish_fn` with the stored forests and return the published tables."""
    output.refuse_to_overwrite([*daily.paths.values(), nodes_path])
    (daily_df,) = read_inputs(spark, daily)
    forests = read_forests(spark, nodes_path, *daily.networks)
    with daily.naming_networks():
        return publish_fn(daily_df, forests, output)


def get_latest_delivery_day(daily: DataFrame) -> date | None:
    """Return the UTC date of the latest delivery, or None if there are no deliveries."""
    return daily.agg(F.max(utc_day("delivered_at"))).first()[0]


def score_distinct_combinations(daily: DataFrame, forests: Forests) -> DataFrame:
    """Score each distinct combination of network, features and label in the scorable rows once."""
    return forests.score(
        count_distinct_combinations(prepare(daily).filter(forests.is_scorable()))
    )


def build_feature_matched_rows(daily: DataFrame, forests: Forests) -> DataFrame:
    """Return each scorable row in the output schema, once per distinct label that occurs with its features."""
    joined_df = join_on_features(
        prepare(daily).filter(forests.is_scorable()),
        score_distinct_combinations(daily, forests),
    )
    return select_published_columns(joined_df, "rec_id", "network")


def publish_matched_by_features(
    daily: DataFrame, forests: Forests, output: NetworkTables
) -> DataFrame:
    """Publish predictions joined to rows on feature values, for reconciliation with tables built the same way.

    The join fans out rows whose features occur with multiple labels; `publication_report` shows by how much.
    """
    published_df = output.replace(
        build_feature_matched_rows(daily, forests), forests.networks
    )
    write_reports(output, publication_report=count_published_rows(daily, published_df))
    return published_df


def save_merged_with_history(
    history: DataFrame, daily: DataFrame, forests: Forests, path: str
) -> DataFrame:
    """Score the daily rows and overwrite a single table, partitioned by network, with all history and daily rows."""
    merged_df = merge_with_history(cast_columns(history), forests.score(prepare(daily)))
    output_df = select_published_columns(
        merged_df,
        "rec_id",
        "network",
        "origin",
        isnotnull("probability").alias("is_scored"),
    )
    # Spark reads an empty-string partition value back as null. Networks are never null, so restore the empty string.
    return replace_table(output_df, path, partition_by=["network"]).fillna(
        "", ["network"]
    )


def count_predicted_and_executed(daily: DataFrame, forests: Forests) -> DataFrame:
    """Count predicted and actual executions among the scorable rows of each network."""
    is_scored = isnotnull("probability")
    is_predicted = is_flagged(DEFAULT_CUTOFF)
    return (
        forests.score(prepare(daily))
        .groupBy("network")
        .agg(
            count("*").alias("input_rows"),
            count_if(is_scored).alias("scored_rows"),
            count_if(is_predicted).alias("predicted_rows"),
            count_if(is_flagged(CONFIDENT_CUTOFF)).alias("confident_rows"),
            count_if(is_scored & is_executed()).alias("executed_rows"),
            count_if(is_predicted & is_executed()).alias("predicted_executed_rows"),
        )
    )


def count_published_rows(daily: DataFrame, published_df: DataFrame) -> DataFrame:
    """Count input and published rows per network, with predicted and executed counts for the published rows."""
    input_counts = daily.groupBy("network").agg(count("*").alias("rows_in"))
    output_counts = published_df.groupBy("network").agg(
        count("*").alias("rows_out"),
        count_if(col("prediction") == 1).alias("predicted_rows"),
        count_if(is_executed()).alias("executed_rows"),
    )
    return input_counts.join(output_counts, "network", "left").fillna(0)


def write_reports(output: NetworkTables, **reports: DataFrame) -> None:
    """Write small reports as named tables alongside the prediction tables, and log them."""
    map_in_parallel(
        output.spark,
        lambda name: log_report(
            name, replace_table(reports[name], output.beside(name))
        ),
        reports,
    )
