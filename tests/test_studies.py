"""Experiments count the correct rows, exclude test rows from training and detect injected effects."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, expr

from movescore.functions.values import explode_constants
from movescore.models.examples import Examples, with_split_counts
from movescore.operators.features import is_usable, prepare
from movescore.schemas import FEATURES
from tests.builders import make_df, make_learnable_moves, move
from tests.support import assert_same_rows, records


@pytest.fixture(scope="module")
def moves():
    """Return moves whose `frozen` labels invert the `npw` labelling rule, plus a few edge cases."""
    inverted_moves = [
        row | {"isexecuted": str(1 - int(row["isexecuted"]))}
        for row in make_learnable_moves(3000, "frozen", 4000)
    ]
    edge_cases = [
        move(9000, "one class"),
        move(9001, "unusable", isexecuted="Y"),
        move(9002, report_run_date="2024-02-30"),
    ]
    return make_learnable_moves(4000) + inverted_moves + edge_cases


@pytest.fixture(scope="module")
def history(spark, moves):
    return make_df(spark, "move_history", moves)


def test_preaggregated_counts_match_exploding_rows_per_trial(history):
    # One part's distances all fall within a single quantization step, and the first trial has no training rows.
    narrow_distance = expr("IF(rec_id % 3 = 1, 1024 + rec_id / 1e4, distance)")
    df = (
        prepare(history)
        .filter(is_usable(FEATURES))
        .withColumns({"part": col("rec_id") % 3, "distance": narrow_distance})
    )
    trials = range(3)
    in_train = expr("CASE WHEN part <= trial THEN part < trial END")
    actual = Examples.of_trials(df, FEATURES, "trial", trials, in_train)
    exploded_df = with_split_counts(
        df.withColumn("trial", explode_constants(trials)), in_train
    )
    expected = Examples.of_counts(exploded_df, FEATURES, ["network", "trial"])
    assert (
        actual.grid == expected.grid
        and actual.grid.edges["npw", 1] != actual.grid.edges["npw", 2]
    )
    assert_same_rows(records(actual.cells), records(expected.cells))
