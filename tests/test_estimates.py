"""Compare results that cannot be expressed in SQL with single-machine reference implementations."""

import math
import random

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from movescore.models import logistic
from movescore.operators import bootstrap, calibration, curves
from movescore.operators.evaluation import compute_exact_auc, is_evaluable
from movescore.operators.features import is_usable, prepare
from movescore.operators.ranking import ValueRanges
from movescore.queries import (
    evaluation,
    exploration,
    inspection,
    modelling,
    preparation,
)
from movescore.queries import sql_parts as sql
from movescore.schemas import FEATURES, MODEL_KEY, MOVE_CODES
from movescore.sources.datasets import load
from tests import brute_force
from tests.brute_force import group_rows
from tests.builders import make_df, move, score
from tests.support import assert_same_rows, collect_by_key, records, run_sql


def load_usable_history(spark, folder: str) -> dict[str, list[dict]]:
    return group_rows(
        records(prepare(load(spark, folder, "move_history")).where(is_usable())),
        "network",
    )


def test_exact_auc_matches_unbinned_spark_evaluator(spark, small_dir):
    scores_df = load(spark, small_dir, "score_log").where(is_evaluable())
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="isexecuted", numBins=0
    )
    assert compute_exact_auc(scores_df, keys=[]).first().auc_roc == pytest.approx(
        evaluator.evaluate(scores_df), abs=1e-12
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_binned_auc_approximates_exact_auc(spark, request, tables):
    folder = request.getfixturevalue(tables)
    scores_by_model = group_rows(
        records(load(spark, folder, "score_log").where(is_evaluable())), *MODEL_KEY
    )
    estimates = collect_by_key(evaluation.auc_binned(spark, folder), *MODEL_KEY)
    assert estimates.keys() == scores_by_model.keys()
    for model, rows in scores_by_model.items():
        assert estimates[model]["auc_estimate"] == pytest.approx(
            brute_force.auc(rows), abs=0.002
        )
        assert estimates[model]["executed_rows"] + estimates[model][
            "unexecuted_rows"
        ] == len(rows)
        assert (
            1
            <= estimates[model]["bins_used"]
            <= min(2000, len({row["probability"] for row in rows}))
        )


def test_binned_auc_is_accurate_for_tightly_clustered_scores(spark):
    rng = random.Random(3)
    rows = [
        score(i, 0.5 + 1e-9 * (rng.random() + (i % 50 == 0) / 2), int(i % 50 == 0))
        for i in range(10_000)
    ]
    estimate = (
        curves.compute_binned_auc(make_df(spark, "score_log", rows))
        .first()
        .auc_estimate
    )
    assert estimate == pytest.approx(brute_force.auc(rows), abs=0.002)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_bootstrap_interval_agrees_with_delong_standard_error(spark, request, tables):
    folder = request.getfixturevalue(tables)
    scores_df = load(spark, folder, "score_log")
    intervals = collect_by_key(
        evaluation.auc_bootstrap_interval(spark, folder), *MODEL_KEY
    )
    scores_by_model = group_rows(records(scores_df.where(is_evaluable())), *MODEL_KEY)
    assert intervals.keys() == {
        model
        for model, rows in scores_by_model.items()
        if brute_force.auc(rows) is not None
    }
    for model, interval in intervals.items():
        rows, auc = scores_by_model[model], brute_force.auc(scores_by_model[model])
        assert (interval["row_count"], interval["auc_roc"]) == (
            len(rows),
            pytest.approx(auc),
        )
        assert 0 <= interval["auc_low"] <= interval["auc_high"] <= 1
        if min(brute_force.compute_pairwise_concordance(rows).shape) >= 200:
            std_error = brute_force.delong_standard_error(rows)
            assert interval["auc_low"] == pytest.approx(
                auc - 1.96 * std_error, abs=1.25 * std_error
            )
            assert interval["auc_high"] == pytest.approx(
                auc + 1.96 * std_error, abs=1.25 * std_error
            )
    assert_same_rows(
        records(bootstrap.compute_auc_interval(scores_df.repartition(3))),
        intervals.values(),
    )


def assert_isotonic(mapping_df):
    for points in group_rows(
        records(mapping_df.orderBy("probability")), *MODEL_KEY
    ).values():
        expected = brute_force.fit_isotonic(
            [p["row_count"] for p in points], [p["executed_rows"] for p in points]
        )
        assert [point["calibrated"] for point in points] == pytest.approx(expected)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_isotonic_mapping_matches_least_squares_fit(spark, request, tables):
    folder = request.getfixturevalue(tables)
    mapping_df = evaluation.isotonic_calibration(spark, folder)
    counts_sql = f"""SELECT network, model_name, probability, count(*) AS row_count, sum(isexecuted)::INT AS executed_rows
                 FROM {sql.EVALUABLE_SCORES} GROUP BY ALL"""
    assert_same_rows(
        records(mapping_df.drop("calibrated")), run_sql(counts_sql, folder).to_pylist()
    )
    assert_isotonic(mapping_df)


def test_isotonic_pools_are_merged_across_batches_ranges_and_levels(
    spark, odd_dir, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr(calibration, "RANGES_PER_MERGE", 3)
    monkeypatch.setattr(
        calibration,
        "score_ranges",
        lambda _: ValueRanges("probability", [k / 9 for k in range(9)]),
    )
    assert_isotonic(
        calibration.fit_isotonic_mapping(load(session, odd_dir, "score_log"))
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_bin_edges_are_observed_values_near_target_quantiles(spark, request, tables):
    folder = request.getfixturevalue(tables)
    history = (
        prepare(load(spark, folder, "move_history"))
        .select("network", *FEATURES)
        .toPandas()
    )
    all_edges = group_rows(
        records(exploration.feature_bin_edges(spark, folder)), "network", "feature"
    )
    assert len(all_edges) == history["network"].nunique() * len(FEATURES)
    for (network, feature), edges in all_edges.items():
        values = history[feature][
            (history["network"] == network) & np.isfinite(history[feature])
        ].to_numpy()
        assert sorted(edge["edge_no"] for edge in edges) == list(range(1, 32))
        for edge in edges:
            assert edge["value_count"] == len(values) and edge["edge_value"] in values
            assert (values < edge["edge_value"]).mean() <= edge["edge_no"] / 32 + 0.001
            assert (values <= edge["edge_value"]).mean() >= edge["edge_no"] / 32 - 0.001


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_coverage_estimates_are_within_five_percent(spark, request, tables):
    folder = request.getfixturevalue(tables)
    codes_sql = ", ".join(
        f"{sql.normalize_code(code)} AS {code}" for code in MOVE_CODES
    )
    history_sql = f"""SELECT network, date_trunc('month', report_run_date)::DATE AS run_month, {codes_sql}
                FROM {sql.HISTORY} WHERE report_run_date IS NOT NULL"""
    monthly_rows = group_rows(
        run_sql(history_sql, folder).to_pylist(), "network", "run_month"
    )
    estimates = collect_by_key(
        exploration.approx_history_coverage(spark, folder), "network", "run_month"
    )

    def approx_distinct_count(rows: list[dict], columns: tuple[str, ...]):
        values = {tuple(row[column] for column in columns) for row in rows}
        return pytest.approx(
            sum(None not in value for value in values), rel=0.05, abs=2
        )

    assert estimates.keys() == monthly_rows.keys()
    for (network, month), rows in monthly_rows.items():
        cumulative_rows = [
            row
            for (group_network, group_month), group in monthly_rows.items()
            if group_network == network and group_month <= month
            for row in group
        ]
        assert list(estimates[network, month].values())[2:] == [
            len(rows),
            approx_distinct_count(rows, MOVE_CODES[:1]),
            approx_distinct_count(rows, MOVE_CODES[:2]),
            approx_distinct_count(rows, MOVE_CODES[2:]),
            approx_distinct_count(cumulative_rows, MOVE_CODES[:2]),
        ]


def test_shuffled_brier_score_approximates_mean_over_all_permutations(spark, odd_dir):
    scorer = brute_force.ReferenceForestScorer(
        records(load(spark, odd_dir, "forest_nodes"))
    )
    history = load_usable_history(spark, odd_dir)
    results = collect_by_key(
        inspection.permutation_importance(spark, odd_dir), "network", "feature"
    )

    def compute_brier_score(rows: list[dict], **overrides) -> float:
        return np.mean(
            [
                (scorer.probability(row | overrides) - row["isexecuted"]) ** 2
                for row in rows
            ]
        )

    assert results.keys() == {
        (network, feature)
        for network in history.keys() & scorer.roots
        for feature in FEATURES
    }
    for (network, feature), result in results.items():
        rows = history[network]
        frequencies = {
            value: len(group) / len(rows)
            for value, group in group_rows(rows, feature).items()
        }
        expected_brier = sum(
            frequency * compute_brier_score(rows, **{feature: value})
            for value, frequency in frequencies.items()
        )
        assert (result["row_count"], result["base_brier"]) == (
            len(rows),
            pytest.approx(compute_brier_score(rows)),
        )
        assert result["shuffled_brier"] == pytest.approx(
            expected_brier, abs=0.5 / math.sqrt(len(rows))
        )
        assert result["importance"] == result["shuffled_brier"] - result["base_brier"]
    assert_same_rows(
        records(inspection.permutation_importance(spark, odd_dir)), results.values()
    )


def test_split_leakage_counts_test_recommendations_with_moves_seen_in_training(
    spark, odd_dir
):
    splits = collect_by_key(preparation.split_halves(spark, odd_dir), "rec_id")
    history = load_usable_history(spark, odd_dir)
    for network, result in collect_by_key(
        exploration.split_leakage(spark, odd_dir), "network"
    ).items():
        moves = {
            row["rec_id"]: (
                tuple((row[code] or "").strip(" ").upper() for code in MOVE_CODES),
                row["isexecuted"],
            )
            for row in history[network]
        }
        train, test = (
            [
                (codes, label)
                for rec_id, (codes, label) in moves.items()
                if all(codes) and splits[rec_id]["half"] == split
            ]
            for split in ("train", "test")
        )
        assert result["test_recs"] == len(test)
        assert result["seen_recs"] == sum(codes in dict(train) for codes, _ in test)
        assert result["seen_executed"] == sum(
            label and (codes, 1) in train for codes, label in test
        )


def assert_logistic_optimum(model: dict, rows: list[dict]):
    values = np.array([[row[feature] for feature in FEATURES] for row in rows])
    labels = np.array([row["isexecuted"] for row in rows])
    stddev = values.std(axis=0, ddof=1)
    design_matrix = np.column_stack(
        [
            np.ones(len(rows)),
            (values - values.mean(axis=0)) / np.where(stddev > 0, stddev, np.inf),
        ]
    )
    weights = np.array(
        [model["intercept"], *(model[f"coef_{feature}"] for feature in FEATURES)]
    )
    margins = design_matrix @ weights
    gradient = design_matrix.T @ (1 / (1 + np.exp(-margins)) - labels) / len(
        rows
    ) + 2 * logistic.PENALTY * weights * [0, 1, 1, 1]
    assert np.abs(gradient).max() < 1e-9
    assert model["log_loss"] == pytest.approx(
        np.mean(np.logaddexp(0, margins) - labels * margins)
    )
    assert model["usable_rows"] == len(rows)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_logistic_model_minimizes_regularized_loss(spark, request, tables):
    folder = request.getfixturevalue(tables)
    models = collect_by_key(modelling.logistic_baseline(spark, folder), "network")
    history = load_usable_history(spark, folder)
    assert models.keys() == {
        network
        for network, rows in history.items()
        if len(group_rows(rows, "isexecuted")) == 2
    }
    for network, model in models.items():
        assert_logistic_optimum(model, history[network])


def test_logistic_model_handles_single_outlier_and_constant_features(spark):
    moves = [move(i, distance=float(i % 7)) for i in range(999)] + [
        move(999, distance=1e9, isexecuted="1")
    ]
    prepared_df = prepare(make_df(spark, "move_history", moves))
    (model,) = records(logistic.fit_logistic(prepared_df))
    assert model["coef_daystosalvage"] == model["coef_value_of_move"] == 0
    assert_logistic_optimum(model, records(prepared_df))
