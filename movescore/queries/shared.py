"""Helpers shared by the built-in queries."""

from pyspark.sql import SparkSession

from movescore.models.forests import Forests, load_forests
from movescore.runtime import new_scratch_folder
from movescore.sources.datasets import load
from movescore.sources.network_tables import NetworkTables


def load_saved_forests(spark: SparkSession, data_dir: str) -> Forests:
    """Load the forests from the node table in the data directory."""
    return load_forests(load(spark, data_dir, "forest_nodes"))


def create_scratch_output(spark: SparkSession) -> NetworkTables:
    """Return prediction tables backed by a new scratch directory on shared storage."""
    return NetworkTables(spark, new_scratch_folder(spark, "predictions"))
