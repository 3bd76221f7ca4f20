"""Session-level helpers for shared scratch storage, caching, concurrent jobs and report logging."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from movescore.errors import ConfigError

log = logging.getLogger("movescore")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names in `spark.checkpoint.dir`.

    Only a local session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise ConfigError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="movescore-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage for intermediate tables."""
    return f"{get_checkpoint_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage. The checkpoint survives executor loss."""
    get_checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def scratch_table(frame: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    Prefer this to `materialize` for large DataFrames: Parquet is smaller and allows column pruning downstream.
    """
    path = new_scratch_folder(frame.sparkSession, prefix)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a `with` block. Lost partitions are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def get_parallelism(spark: SparkSession) -> int:
    """Return the session's target number of tasks for a large stage."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return max(
        int(shuffle_partitions) if shuffle_partitions.isdigit() else 1,
        spark.sparkContext.defaultParallelism,
    )


def map_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently and return the results in input order.

    The jobs inherit the caller's job group and scheduler pool. Pending jobs are cancelled on failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently."""
    return map_in_parallel(spark, lambda job: job(), jobs)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, e.g. of settings or model parameters, using Arrow to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def log_report(title: str, report_df: DataFrame) -> list[Row]:
    """Collect and log a report with one row per network or model, and return its rows."""
    rows = sorted(report_df.collect(), key=str)
    for row in rows:
        log.info(
            "%s: %s",
            title,
            ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
        )
    return rows
