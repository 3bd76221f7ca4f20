"""Test that physical plans scale to large inputs."""

import re
from types import SimpleNamespace

import numpy as np
import pytest

from movescore.errors import ConfigError
from movescore.models.fitted import join_cell_scores
from movescore.operators.binning import NUM_BINS
from movescore.operators.calibration import pool_non_increasing_runs
from movescore.plans.scoring import build_prediction_rows
from movescore.queries import evaluation, exploration, preparation, publishing
from movescore.queries.shared import load_saved_forests
from movescore.runtime import get_checkpoint_root, materialize
from movescore.schemas import NETWORKS
from movescore.sources.datasets import load
from tests.support import get_physical_plan


def test_stored_forest_scoring_avoids_shuffles_and_python_udfs(spark, small_dir):
    plan = get_physical_plan(
        build_prediction_rows(
            load(spark, small_dir, "move_daily"), load_saved_forests(spark, small_dir)
        )
    )
    assert not re.search(r"\bExchange|Python|Pandas", plan)


def test_full_four_feature_grid_scoring_uses_broadcast_join_without_shuffle(spark):
    scores = spark.range(len(NETWORKS) * NUM_BINS**4).selectExpr(
        "id AS cell", "0.5D AS probability"
    )
    plan = get_physical_plan(join_cell_scores(spark.range(10**9).toDF("cell"), scores))
    assert "BroadcastHashJoin" in plan and not re.search(r"\bExchange", plan)


def test_pooling_reduces_isotonic_regression_input_size():
    scores = np.linspace(0, 1, 200_000)
    executed = (np.random.default_rng(0).random(len(scores)) < scores).astype(int)
    assert len(pool_non_increasing_runs(np.ones_like(executed), executed)) < 500


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (preparation.class_ratio, "network:string,isexecuted:string"),
        (
            evaluation.auc_roc,
            "network:string,model_name:string,probability:double,isexecuted:int",
        ),
    ],
)
def test_scan_prunes_unused_columns(spark, small_dir, query, columns):
    assert set(
        re.findall(
            "ReadSchema: struct<(.*)>", get_physical_plan(query(spark, small_dir))
        )
    ) == {columns}


def test_model_filter_is_pushed_down_to_score_log_scan(spark, small_dir):
    assert "EqualTo(model_name,champion)" in get_physical_plan(
        publishing.attach_by_key(spark, small_dir)
    )


@pytest.mark.parametrize(
    "query", [publishing.top_moves_per_site, exploration.daily_output_changes]
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert (
        len(re.findall(r"row_number\(\), \d+, Partial", plan))
        == len(re.findall(r"\), \d+, Final", plan))
        > 0
    )


def test_checkpoints_use_configured_shared_directory(spark):
    materialize(spark.range(1))
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
