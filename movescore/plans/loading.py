"""Load the per-network input directories as typed DataFrames."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from movescore.operators.features import days_late, cast_columns
from movescore.schemas import DAILY, TRAINING
from movescore.sources.inputs import InputSource, read_inputs


def load_training(
    spark: SparkSession, network_paths: Mapping[str, str], fmt: str = "parquet"
) -> DataFrame:
    """Load all networks' training data into one DataFrame. An unreadable input raises an error that identifies it."""
    (history_df,) = read_inputs(spark, InputSource(TRAINING, network_paths, fmt))
    return cast_columns(history_df)


def load_day(
    spark: SparkSession,
    network_paths: Mapping[str, str],
    day: date,
    day_dir_template: str = "{day}",
    fmt: str = "parquet",
) -> DataFrame:
    """Load one day's deliveries for all networks and add `days_late`, without listing other days' directories."""
    (daily_df,) = read_inputs(
        spark,
        InputSource(DAILY, network_paths, fmt).delivered_on(
            spark, day, day_dir_template
        ),
    )
    return cast_columns(daily_df).withColumn("days_late", days_late())
