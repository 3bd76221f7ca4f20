"""Tests for replaying, reconciling and migrating the output of a legacy job that read one folder per network."""

from pathlib import Path

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql.functions import expr

from movescore import commands
from movescore.config import Config
from movescore.errors import ConfigError, InputError
from movescore.models.registry import ModelRegistry
from movescore.operators.features import assemble, prepare
from movescore.schemas import BUSINESS_COLUMNS
from tests.builders import (
    make_deliveries,
    forest_nodes,
    make_df,
    make_learnable_moves,
    write_file,
)
from tests.support import collect_by_key, get_file_mtimes, records

DAILY_ROWS = 60
CHANGED_BATCH = "batch 1007"
LOST_BATCH = "batch 5003"


@pytest.fixture(scope="module")
def earlier(spark, tmp_path_factory) -> tuple[Path, dict]:
    """Simulate the legacy Spark ML job on several files per network and return its root path and row counts.

    The output includes two manual edits: one flipped `npw` prediction and one changed `movedweight` in `frozen`.
    """
    root = tmp_path_factory.mktemp("earlier")
    counts = {}
    for network, first_id in (("npw", 0), ("frozen", 4000)):
        for part in range(3):
            history = make_learnable_moves(
                150 + 40 * part, network, first_id + 300 * part
            )
            write_file(
                root / f"training/{network}/{part}.parquet",
                "move_history",
                history,
                ["network", "rec_id"],
            )
        daily = make_learnable_moves(DAILY_ROWS, network, first_id + 1000)
        daily = [row | {"batch": f"batch {row['rec_id']}"} for row in daily]
        write_file(
            root / f"daily/{network}/a.parquet",
            "move_daily",
            make_deliveries(daily),
            ["network"],
        )

        input_dfs = (
            spark.read.parquet(f"{root}/{kind}/{network}")
            for kind in ("training", "daily")
        )
        history, daily = (assemble(prepare(df)) for df in input_dfs)
        splits = history.select("features", "isexecuted").randomSplit([1.0, 1.0], 42)
        majority_df, minority_df = (
            splits[0].filter(f"isexecuted = {label}") for label in (0, 1)
        )
        balanced_df = majority_df.union(
            minority_df.sample(True, majority_df.count() / minority_df.count() / 3, 42)
        )
        counts[network] = [df.count() for df in (*splits, balanced_df)]
        forest = (
            RandomForestClassifier(labelCol="isexecuted", seed=42)
            .setNumTrees(70)
            .setMaxDepth(10)
            .fit(balanced_df)
        )
        manual_edits = {
            "prediction": expr(
                f"IF(batch = '{CHANGED_BATCH}', 1 - prediction, prediction)"
            ),
            "movedweight": expr(f"IF(batch = '{LOST_BATCH}', 1, movedweight)"),
        }
        published_df = (
            forest.transform(daily)
            .withColumns(manual_edits)
            .select(*BUSINESS_COLUMNS, "prediction")
        )
        published_df.write.parquet(f"{root}/published/{network}_prediction")
    return root, counts


@pytest.fixture
def config(earlier, tmp_path):
    inputs = {
        kind: f"{earlier[0]}/{kind}/{{network}}" for kind in ("training", "daily")
    }
    outputs = {"output": f"{tmp_path}/out", "state": f"{tmp_path}/state"}
    return Config(
        inputs
        | outputs
        | {"published": f"{earlier[0]}/published/{{network}}_prediction"},
        ("npw", "frozen"),
    )


def test_replay_reproduces_legacy_sampling_and_detects_edited_rows(
    spark, earlier, config
):
    commands.replay(spark, config)
    report = collect_by_key(
        spark.read.parquet(config.state("replay/replay_report")), "network"
    )
    for network, counts in earlier[1].items():
        assert [
            report[network][f"{subset}_rows"]
            for subset in ("train", "test", "balanced")
        ] == counts
        assert (
            report[network]["agree"] == DAILY_ROWS - 1
            and report[network]["auc_estimate"] > 0.7
        )
    differences = (
        spark.read.parquet(config.state("replay/differences"))
        .select("batch", "difference")
        .collect()
    )
    expected = [
        (CHANGED_BATCH, "prediction"),
        (LOST_BATCH, "only_expected"),
        (LOST_BATCH, "only_published"),
    ]
    assert sorted(differences) == expected


def test_reconcile_compares_against_promoted_models(spark, earlier, config):
    registry = ModelRegistry(spark, config.state("registry"))
    registry.promote(
        registry.add(make_df(spark, "forest_nodes", forest_nodes({"npw": {1: (1, 0)}})))
    )
    report = collect_by_key(commands.reconcile(spark, config), "network")
    positive_count = (
        spark.read.parquet(f"{earlier[0]}/published/npw_prediction")
        .filter("prediction = 1")
        .count()
    )
    assert (report["npw"]["prediction"], report["npw"]["agree"]) == (
        positive_count,
        DAILY_ROWS - positive_count,
    )
    assert report["frozen"]["only_published"] == DAILY_ROWS


def test_migrate_restores_ids_quarantines_unmatched_rows_and_preserves_legacy_tables(
    spark, earlier, config
):
    original_mtimes = get_file_mtimes(earlier[0])
    output_dir = config.location("output")
    counts = collect_by_key(commands.migrate(spark, config), "network")["frozen"]
    assert [
        counts[f"{metric}_rows"]
        for metric in ("read", "matched", "set_aside", "written")
    ] == [60, 59, 1, 59]
    rows = records(spark.read.parquet(f"{output_dir}/npw_prediction"))
    assert len(rows) == DAILY_ROWS and all(
        row["batch"] == f"batch {row['rec_id']}" for row in rows
    )
    assert spark.read.parquet(f"{output_dir}/set_aside").first().batch == LOST_BATCH
    assert get_file_mtimes(earlier[0]) == original_mtimes


def test_migrate_fails_on_overlapping_output_or_missing_legacy_table(
    spark, earlier, config
):
    with pytest.raises(ConfigError, match="overlaps"):
        commands.migrate(
            spark,
            Config(
                config.locations | {"output": f"{earlier[0]}/published"},
                config.networks,
            ),
        )
    with pytest.raises(InputError, match="chilled_prediction"):
        commands.migrate(spark, Config(config.locations, ("npw", "chilled")))
