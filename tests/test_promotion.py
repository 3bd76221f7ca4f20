"""Test that candidate forests are promoted only if they outperform the serving models, and can be rolled back."""

from datetime import date

import numpy as np
import pytest

from movescore.errors import JobError
from movescore.models.registry import ModelRegistry
from movescore.operators.features import prepare
from movescore.plans.promotion import retrain
from movescore.sources.storage import Location
from tests.brute_force import ReferenceForestScorer
from tests.builders import forest_nodes, make_df, make_learnable_moves, move
from tests.support import SMALL_FOREST, collect_by_key, records

TEST_START_DATE = date(2024, 10, 1)


@pytest.fixture(scope="module")
def history(spark):
    """Build a history where every `frozen` move in the test period is executed, as its serving forest predicts."""
    frozen = make_learnable_moves(1500, "frozen", 2000)
    relabelled = [
        (
            row | {"isexecuted": "1"}
            if row["report_run_date"] >= f"{TEST_START_DATE}"
            else row
        )
        for row in frozen
    ]
    single_class = [
        move(9000, "ambient"),
        move(9001, "ambient", report_run_date="2024-11-01"),
        move(9002, "only old"),
    ]
    return make_df(
        spark,
        "move_history",
        make_learnable_moves(1500)
        + relabelled
        + make_learnable_moves(500, "new", 4000)
        + single_class,
    )


@pytest.fixture
def registry(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    nodes = forest_nodes(
        {"npw": {1: (1, 1)}, "frozen": {1: (0, 1)}, "ambient": {1: (1, 1)}}
    )
    registry.promote(registry.add(make_df(spark, "forest_nodes", nodes)))
    return registry


def test_only_better_candidates_are_promoted_and_can_be_rolled_back(history, registry):
    results = collect_by_key(
        retrain(history, registry, TEST_START_DATE, SMALL_FOREST), "network"
    )
    assert {network: result["promoted"] for network, result in results.items()} == dict(
        npw=True, new=True, frozen=False, ambient=False
    )
    assert [
        results[network]["saved_brier"] for network in ("npw", "frozen", "new")
    ] == [0.25, 0.0, None]
    old_version, new_version = "00000001", "00000002"
    assert registry.in_service() == dict(
        npw=new_version, new=new_version, frozen=old_version, ambient=old_version
    )

    scorer = ReferenceForestScorer(
        records(registry.serving_nodes().filter("network = 'npw'"))
    )
    test_rows = records(
        prepare(history).filter(
            f"network = 'npw' AND report_run_date >= '{TEST_START_DATE}'"
        )
    )
    expected_brier = np.mean(
        [(scorer.probability(row) - row["isexecuted"]) ** 2 for row in test_rows]
    )
    assert (results["npw"]["test_rows"], results["npw"]["candidate_brier"]) == (
        len(test_rows),
        pytest.approx(expected_brier),
    )

    registry.promote(old_version, ["npw"])
    assert registry.serving_nodes().filter("network = 'npw'").count() == 1
    with pytest.raises(JobError, match="new"):
        registry.promote(old_version, ["new"])


def test_failure_before_promotion_preserves_serving_models(
    history, registry, monkeypatch
):
    def fail_write(*_) -> None:
        raise OSError("broken")

    versions_before = registry.in_service()
    monkeypatch.setattr(Location, "write_record", fail_write)
    with pytest.raises(OSError, match="broken"):
        retrain(history, registry, TEST_START_DATE, SMALL_FOREST)
    assert (
        registry.in_service() == versions_before
        and registry.serving_nodes().count() == 3
    )
