"""Shared test helpers for creating a local SparkSession, querying test data with DuckDB and comparing rows."""

import math
import os
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, raise_error, when

from movescore.models.learners import RandomForest
from movescore.plans.training import TrainingSettings
from movescore.sources.datasets import TABLE_SCHEMAS, table_path

# For tests that train a model but do not depend on the forest size.
SMALL_FOREST = TrainingSettings(learner=RandomForest(num_trees=8, max_depth=4))


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_local_session(cores: str = "*", **settings: str) -> SparkSession:
    builder = SparkSession.builder.master(f"local[{cores}]").appName("movescore")
    defaults = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "12g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = builder.config(map=defaults | settings).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def run_sql(statement: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(table_path(folder, table))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def records(frame: DataFrame) -> list[dict]:
    return frame.toArrow().to_pylist()


def collect_by_key(frame: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that each key is unique."""
    rows = records(frame)
    rows_by_key = {itemgetter(*keys)(row): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def with_failing_column(df: DataFrame, column: str) -> DataFrame:
    """Replace `column` with an expression that fails the task evaluating it."""
    return df.withColumn(
        column, when(isnull("rec_id"), col(column)).otherwise(raise_error("broken"))
    )


def get_physical_plan(frame: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        frame.explain("formatted")
    return output.getvalue()


def get_file_mtimes(folder: Path) -> dict[str, int]:
    """Return the modification time of each Parquet file under `folder`, keyed by relative path."""
    return {
        str(file.relative_to(folder)): file.stat().st_mtime_ns
        for file in folder.rglob("*.parquet")
    }


def _sort_key(row: dict) -> tuple:
    values = list(row.values())
    exact_keys = [
        (v is None, v.timestamp() if isinstance(v, datetime) else v)
        for v in values
        if not isinstance(v, float)
    ]
    float_keys = [
        (math.isnan(v), 0 if math.isnan(v) else float(f"{v:.9g}"))
        for v in values
        if isinstance(v, float)
    ]
    return repr(exact_keys), float_keys


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(frame: DataFrame, statement: str, folder: str) -> None:
    actual = frame.toArrow()
    expected = run_sql(statement, folder)
    assert [(f.name, f.type.id) for f in actual.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
