"""Readers that apply the declared schemas to tables stored as `<table>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from movescore import schemas

TABLE_SCHEMAS = {
    "move_history": schemas.MOVE_HISTORY,
    "move_daily": schemas.MOVE_DAILY,
    "move_outcomes": schemas.MOVE_OUTCOMES,
    "score_log": schemas.SCORE_LOG,
    "forest_nodes": schemas.FOREST_NODES,
    "published_predictions": schemas.PUBLISHED_PREDICTIONS,
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_table_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files arriving in a directory, using the schema of an input table."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.option("recursiveFileLookup", True).parquet(input_dir)
