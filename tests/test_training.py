"""Tests for fitting, evaluating, saving and exporting a model per network."""

import json
import math
from dataclasses import replace

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import expr

from movescore.errors import NetworkError
from movescore.models import training as fitting
from movescore.models.cutting import prune_to_depth
from movescore.models.export import build_node_table
from movescore.models.fitted import load_models, save_models
from movescore.models.learners import RandomForest
from movescore.operators.features import is_usable, prepare
from movescore.operators.sampling import in_train_split
from movescore.plans import training
from movescore.plans.full_run import publish_with_saved_models
from movescore.queries import modelling
from movescore.schemas import DAILY
from movescore.sources.datasets import load
from movescore.sources.inputs import InputSource
from movescore.sources.network_tables import NetworkTables
from tests import brute_force
from tests.brute_force import group_rows
from tests.builders import (
    delivery,
    make_df,
    make_learnable_moves,
    move,
    write_data_folder,
    write_file,
)
from tests.support import SMALL_FOREST, collect_by_key, records


@pytest.fixture(scope="module")
def moves():
    untrainable_moves = [
        move(9000, "one class"),
        move(9001, "one class"),
        move(9002, "unusable", distance=math.nan),
    ]
    return (
        make_learnable_moves(3000)
        + make_learnable_moves(1500, "frozen", 3000)
        + untrainable_moves
    )


@pytest.fixture(scope="module")
def history(spark, moves):
    return make_df(spark, "move_history", moves)


@pytest.fixture(scope="module")
def run(history):
    return training.train(history, SMALL_FOREST)


def scores(models, history) -> dict[int, float]:
    return {
        row["rec_id"]: row["probability"]
        for row in records(models.score(prepare(history)))
    }


def assert_balanced_split(report: dict):
    assert report["train_rows"] + report["test_rows"] == report["usable_rows"]
    assert abs(report["train_rows"] - report["usable_rows"] / 2) <= 3 * math.sqrt(
        report["usable_rows"]
    )


def test_production_forests_meet_holdout_auc_threshold(spark, medium_dir):
    for report in records(modelling.train_evaluate_networks(spark, medium_dir)):
        assert_balanced_split(report)
        sampled_count = report["balanced_rows"] - report["train_unexecuted"]
        expected_count = report["train_unexecuted"] / 3
        assert abs(sampled_count - expected_count) <= 5 * math.sqrt(expected_count) + 1
        assert (
            sum(report[cell] for cell in ("tn", "fp", "fn", "tp"))
            == report["test_rows"]
        )
        assert report["auc_roc"] >= 0.8


@pytest.mark.parametrize(
    ("query", "least"),
    [(modelling.forest_holdout_scores, 0.8), (modelling.boosted_trees_holdout, 0.75)],
)
def test_every_usable_recommendation_is_scored_once(spark, medium_dir, query, least):
    scored_by_id = collect_by_key(query(spark, medium_dir), "rec_id")
    usable_df = prepare(load(spark, medium_dir, "move_history")).filter(is_usable())
    assert scored_by_id.keys() == {
        row["rec_id"] for row in records(usable_df.select("rec_id"))
    }
    for rows in group_rows(scored_by_id.values(), "network").values():
        assert brute_force.auc([row for row in rows if row["half"] == "test"]) >= least
        assert all(row["prediction"] == (row["probability"] > 0.5) for row in rows)


def test_evaluation_report_matches_row_level_scoring(history, run):
    reports = collect_by_key(run.evaluate(), "network")
    probability_col = vector_to_array("probability")[1].alias("probability")
    for (network,), pipeline in run.models.pipelines.items():
        holdout_df = pipeline.transform(
            prepare(history).filter(~in_train_split() & (history.network == network))
        )
        rows = records(holdout_df.select("isexecuted", "prediction", probability_col))
        confusion_counts = [
            len(cell_rows)
            for _, cell_rows in sorted(
                group_rows(rows, "isexecuted", "prediction").items()
            )
        ]
        assert reports[network]["auc_roc"] == pytest.approx(brute_force.auc(rows))
        assert [
            reports[network][cell] for cell in ("tn", "fp", "fn", "tp")
        ] == confusion_counts


def test_network_without_both_classes_has_no_model_but_keeps_rows(history, run):
    reports = collect_by_key(run.evaluate(), "network")
    assert run.models.pipelines.keys() == {("npw",), ("frozen",)}
    assert (
        reports["one class"]["usable_rows"],
        reports["unusable"]["left_out_rows"],
    ) == (2, 1)
    for network in ("one class", "unusable"):
        assert [
            reports[network][name] for name in ("balanced_rows", "auc_roc", "tp")
        ] == [None] * 3
    assert scores(run.models, history)[9000] is None


def test_train_test_split_stays_balanced_with_duplicate_rows(spark, odd_dir):
    for report in records(
        training.train(load(spark, odd_dir, "move_history"), SMALL_FOREST).evaluate()
    ):
        assert_balanced_split(report)


def test_models_do_not_depend_on_row_order_or_partitioning(spark, moves, history, run):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3)
    reordered_df = make_df(session, "move_history", reversed(moves)).repartition(5)
    assert scores(training.train(reordered_df, SMALL_FOREST).models, history) == scores(
        run.models, history
    )


def test_holdout_labels_do_not_leak_into_models(spark, moves, history):
    baseline = collect_by_key(
        training.score_both_splits(history, SMALL_FOREST).drop("isexecuted"), "rec_id"
    )
    holdout_ids = {rec_id for rec_id, row in baseline.items() if row["half"] == "test"}
    relabelled_moves = (
        row | {"isexecuted": "1"} if row["rec_id"] in holdout_ids else row
        for row in moves
    )
    relabelled_df = make_df(spark, "move_history", relabelled_moves)
    assert (
        collect_by_key(
            training.score_both_splits(relabelled_df, SMALL_FOREST).drop("isexecuted"),
            "rec_id",
        )
        == baseline
    )


def test_distributed_weighted_fit_matches_row_level_auc(history, run, monkeypatch):
    monkeypatch.setattr(fitting, "ROWS_OF_A_ONE_TASK_FIT", 5)
    weighted_reports = collect_by_key(
        training.train(history, replace(SMALL_FOREST, most_bagged_rows=50)).evaluate(),
        "network",
    )
    assert weighted_reports["npw"]["auc_roc"] == pytest.approx(
        collect_by_key(run.evaluate(), "network")["npw"]["auc_roc"], abs=0.02
    )


def test_bagging_samples_individual_rows_without_row_limit(spark):
    base_df = make_df(
        spark, "move_history", [move(0), move(1, distance=7.0, isexecuted="1")]
    )
    history_df = base_df.withColumn(
        "rec_id", expr("explode(sequence(rec_id, 199999, 2))")
    )
    settings = training.TrainingSettings(
        learner=RandomForest(30, 1), divisor=0, most_bagged_rows=0
    )
    roots_df = training.fit_forests(prepare(history_df), settings).filter("is_root")
    assert roots_df.agg(expr("stddev(weight_0 + weight_1)")).first()[
        0
    ] == pytest.approx(math.sqrt(200_000), rel=0.4)


@pytest.mark.parametrize(("num_trees", "most_bagged_rows"), [(70, 0), (20, 50)])
def test_pruned_forest_matches_forest_fitted_to_same_depth(
    spark, history, run, num_trees, most_bagged_rows
):
    shallow, deep = (
        fitting.fit_models(
            run.examples, RandomForest(num_trees, depth), most_bagged_rows
        )
        for depth in (5, 10)
    )
    pruned = replace(
        deep,
        pipelines={
            group: prune_to_depth(spark, pipeline, 5)
            for group, pipeline in deep.pipelines.items()
        },
    )

    def describe_forests(models) -> list:
        forests = [pipeline.stages[-1] for pipeline in models.pipelines.values()]
        return [
            (forest.getMaxDepth(), forest.toDebugString.replace(forest.uid, ""))
            for forest in forests
        ]

    assert (
        describe_forests(pruned) == describe_forests(shallow) != describe_forests(deep)
    )
    assert scores(pruned, history) == scores(shallow, history)


def test_holdout_rows_do_not_affect_bin_edges(spark, moves, history):
    holdout_ids = {
        row.rec_id
        for row in history.filter(~in_train_split()).select("rec_id").collect()
    }
    modified_moves = [
        row | {"distance": 123.0} if row["rec_id"] in holdout_ids else row
        for row in moves
    ]
    grid_before, grid_after = (
        SMALL_FOREST.balanced_halves(
            prepare(make_df(spark, "move_history", rows + [move(9999)] * 450))
        ).grid
        for rows in (moves, modified_moves)
    )
    assert grid_before == grid_after


@pytest.mark.parametrize("spread", [2.0, 1e-7])
def test_model_learns_feature_with_narrow_range(spark, spread):
    moves = (
        move(i, distance=1024 + spread * i / 2000, isexecuted=str(int(i < 600)))
        for i in range(2000)
    )
    assert (
        training.train(make_df(spark, "move_history", moves), SMALL_FOREST)
        .evaluate()
        .first()
        .auc_roc
        > 0.99
    )


def test_confusion_matrix_is_all_zeros_without_test_rows(history):
    report = collect_by_key(
        training.train(history.filter(in_train_split()), SMALL_FOREST).evaluate(),
        "network",
    )["npw"]
    assert [
        report[name] for name in ("test_rows", "tn", "fp", "fn", "tp", "auc_roc")
    ] == [0, 0, 0, 0, 0, None]


def test_saved_models_preserve_feature_order_settings_and_scores(
    spark, history, tmp_path
):
    settings = replace(
        SMALL_FOREST, features=("time_duration_before_move", "daystosalvage"), divisor=2
    )
    models = training.train(history, settings).models
    save_models(spark, models, str(tmp_path), settings.as_record())
    loaded = load_models(spark, str(tmp_path))
    assert tuple(loaded.features) == settings.features
    assert scores(loaded, history) == scores(models, history)
    assert json.loads((tmp_path / "npw" / "settings.json").read_text())["divisor"] == 2


@pytest.mark.parametrize("fault", ["missing", "stale"])
def test_missing_or_stale_model_fails_scoring_before_table_overwrite(
    spark, history, run, tmp_path, fault
):
    models_dir = tmp_path / "models"
    if fault == "stale":
        save_models(
            spark,
            training.train(history.filter("network = 'frozen'"), SMALL_FOREST).models,
            str(models_dir),
            {},
        )
    save_models(spark, run.models, str(models_dir), {})
    (models_dir / "frozen").rename(tmp_path / "mislaid")
    for stale_model_dir in models_dir.glob("_replaced/frozen/*"):
        stale_model_dir.rename(models_dir / "frozen")
    daily_source = InputSource(
        DAILY,
        write_file(
            tmp_path / "daily.parquet", "move_daily", [delivery(1, network="frozen")]
        ),
    )
    with pytest.raises(NetworkError) as exc_info:
        publish_with_saved_models(
            spark,
            daily_source,
            str(models_dir),
            NetworkTables(spark, f"{tmp_path}/out"),
        )
    assert exc_info.value.networks == ["frozen"] and not (tmp_path / "out").exists()


def test_stale_model_is_not_loaded_for_network_missing_from_latest_run(
    spark, run, tmp_path
):
    save_models(spark, run.models, str(tmp_path), {})
    save_models(
        spark,
        replace(run.models, pipelines={("npw",): run.models.pipelines["npw",]}),
        str(tmp_path),
        {},
    )
    assert load_models(spark, str(tmp_path)).pipelines.keys() == {("npw",)}


def test_reloaded_models_produce_identical_scores(spark, odd_dir):
    rows = collect_by_key(
        modelling.model_save_reload(spark, odd_dir), "rec_id", "delivered_at"
    ).values()
    assert all(
        row["same_score"] and row["fitted_probability"] == row["loaded_probability"]
        for row in rows
    )
    assert any(row["loaded_probability"] for row in rows)


def test_exported_trees_match_model_scores(spark, history, run):
    reference_scorer = brute_force.ReferenceForestScorer(
        records(build_node_table(spark, run.models))
    )
    for row in records(
        run.models.score(prepare(history)).filter("probability IS NOT NULL")
    ):
        assert reference_scorer.probability(row) == pytest.approx(
            row["probability"], abs=1e-12
        )


@pytest.mark.parametrize("tables", ["small_dir", "few_rows_dir"])
def test_exported_node_table_is_well_formed(spark, request, tables):
    nodes = collect_by_key(
        modelling.fit_export_forests(spark, request.getfixturevalue(tables)), "node_id"
    )

    def validate_and_count_nodes(node: dict, depth: int) -> int:
        assert node["weight_0"] + node["weight_1"] > 0 and depth <= 10
        left = nodes[node["left_id"]]
        right = nodes[node["right_id"]]
        if node["split_feature"] == "leaf":
            assert left is right is node and node["split_value"] == 0
            return 1
        assert all(
            node[weight] == left[weight] + right[weight]
            for weight in ("weight_0", "weight_1")
        )
        return (
            1
            + validate_and_count_nodes(left, depth + 1)
            + validate_and_count_nodes(right, depth + 1)
        )

    roots = [node for node in nodes.values() if node["is_root"]]
    assert sum(validate_and_count_nodes(root, 0) for root in roots) == len(nodes) > 0
    for network_roots in group_rows(roots, "network").values():
        assert sorted(root["tree_no"] for root in network_roots) == list(range(1, 71))


@pytest.fixture
def few_rows_dir(tmp_path):
    """Write a dataset so small that bagging yields empty trees. Only some networks keep an executed row after resampling."""
    executed = [
        move(10 * n, f"network {n}", distance=n + 0.5, isexecuted="1") for n in range(4)
    ]
    unexecuted = [
        move(10 * n + i, f"network {n}", distance=float(i))
        for n in range(4)
        for i in (1, 2, 3)
    ]
    return write_data_folder(tmp_path, move_history=executed + unexecuted)
