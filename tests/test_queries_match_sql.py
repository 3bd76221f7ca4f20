"""Test that each query with a DuckDB reference statement returns the same columns, types and rows as that statement."""

import re

import pytest

from movescore.queries import (
    evaluation,
    exploration,
    inspection,
    preparation,
    publishing,
    upkeep,
)
from movescore.sources.datasets import TABLE_SCHEMAS
from tests.builders import write_data_folder
from tests.support import assert_matches_sql, get_physical_plan

QUERY_SQL_PAIRS = [
    pytest.param(
        getattr(module, name.removesuffix("_SQL").lower()),
        statement,
        id=name.removesuffix("_SQL").lower(),
    )
    for module in (preparation, publishing, upkeep, evaluation, exploration, inspection)
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, [])
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize(("query", "statement"), QUERY_SQL_PAIRS)
def test_query_matches_sql(spark, request, query, statement, tables):
    data_dir = request.getfixturevalue(tables)
    result = query(spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )
    assert_matches_sql(result, statement, data_dir)
