"""Test that a replay exactly reproduces Spark's seeded split, sampling and random forest."""

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array

from movescore.operators.features import assemble, prepare
from movescore.plans.seeded_replay import _fit_forest, replay_seeded_run
from movescore.sources.datasets import load
from tests import brute_force
from tests.builders import (
    make_deliveries,
    make_df,
    make_learnable_moves,
    move,
    write_data_folder,
)
from tests.support import collect_by_key, records


def test_replay_reproduces_splits_samples_and_scores(spark, tmp_path):
    history_rows = make_learnable_moves(600) + [
        move(700, isexecuted=None),
        move(701, distance=None),
        move(702, "one class"),
    ]
    daily_rows = make_deliveries(
        [*make_learnable_moves(50, first_id=1000), move(2000, "one class")]
    )
    data_dir = write_data_folder(
        tmp_path, move_history=history_rows, move_daily=daily_rows
    )
    history = load(spark, data_dir, "move_history")
    daily = load(spark, data_dir, "move_daily")

    features_df = assemble(prepare(history.filter("network = 'npw'"))).select(
        "features", "isexecuted"
    )
    splits = features_df.randomSplit([1.0, 1.0], 42)
    majority_df, minority_df = (
        splits[0].filter(f"isexecuted = {label}") for label in (0, 1)
    )
    balanced_df = majority_df.union(
        minority_df.sample(True, majority_df.count() / minority_df.count() / 3, 42)
    )
    forest = (
        RandomForestClassifier(labelCol="isexecuted", seed=42)
        .setNumTrees(70)
        .setMaxDepth(10)
        .fit(balanced_df)
    )

    def collect_scores(df, column: str) -> list[dict]:
        return records(
            forest.transform(df).select(
                column, vector_to_array("probability")[1].alias("probability")
            )
        )

    replay = replay_seeded_run(history, daily)
    report = collect_by_key(replay.report, "network")
    assert [
        report["npw"][f"{subset}_rows"] for subset in ("train", "test", "balanced")
    ] == [df.count() for df in (*splits, balanced_df)]
    assert report["npw"]["auc_estimate"] == pytest.approx(
        brute_force.auc(collect_scores(splits[1], "isexecuted"))
    )
    assert report["one class"]["balanced_rows"] is None
    expected = {
        row["rec_id"]: row
        for row in collect_scores(
            assemble(prepare(daily.filter("network = 'npw'"))), "rec_id"
        )
    }
    assert (
        collect_by_key(replay.rows.select("rec_id", "probability"), "rec_id")
        == expected
    )


def test_replay_fit_disables_node_id_caching(spark):
    features_df = assemble(
        prepare(make_df(spark, "move_history", make_learnable_moves(100)))
    ).select("features", "isexecuted")
    _, forest = _fit_forest(features_df.coalesce(1), 42)
    assert (forest.getNumTrees, forest.getMaxDepth(), forest.getCacheNodeIds()) == (
        70,
        10,
        False,
    )
