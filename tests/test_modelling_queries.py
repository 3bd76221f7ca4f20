"""Test modelling query schemas, keys and quality thresholds on the sample tables with production settings."""

import math
from datetime import date
from itertools import product

from movescore.queries import modelling
from movescore.queries import sql_parts as sql
from movescore.schemas import BUSINESS_COLUMNS, NETWORKS
from tests import brute_force
from tests.brute_force import group_rows
from tests.support import assert_matches_sql, collect_by_key, records, run_sql


def collect_key_grid(df, expected_schema: str, *key_values) -> dict:
    """Collect rows keyed by the leading columns, asserting the schema and that every key combination is present."""
    assert [" ".join(column) for column in df.dtypes] == [
        column.strip() for column in expected_schema.split(",")
    ]
    rows = collect_by_key(df, *df.columns[: len(key_values)])
    assert rows.keys() == set(
        product(*key_values) if len(key_values) > 1 else key_values[0]
    )
    return rows


def usable_rows(data_dir: str, condition: str = "true") -> dict[str, int]:
    count_sql = f"SELECT network, count(*) AS n FROM {sql.HISTORY} WHERE {sql.FEATURES_ARE_FINITE} AND isexecuted IN (0, 1)"
    return {
        row["network"]: row["n"]
        for row in run_sql(
            f"{count_sql} AND {condition} GROUP BY 1", data_dir
        ).to_pylist()
    }


def is_balanced_split(row: dict) -> bool:
    return abs(row["test_rows"] - row["usable_rows"] / 2) <= 3 * math.sqrt(
        row["usable_rows"]
    )


def test_confident_merge_publish(spark, medium_dir):
    published = modelling.confident_merge_publish(spark, medium_dir)
    assert published.columns == [
        *BUSINESS_COLUMNS,
        "prediction",
        "probability",
        "rec_id",
        "network",
        "origin",
    ]
    expected_sql = f"""SELECT {sql.BUSINESS_SELECT_LIST}, rec_id, network, 'history' AS origin FROM {sql.HISTORY}
        UNION ALL SELECT {sql.BUSINESS_SELECT_LIST}, rec_id, network, 'daily' FROM {sql.DAILY}"""
    assert_matches_sql(
        published.drop("prediction", "probability"), expected_sql, medium_dir
    )
    assert published.filter(
        "NOT prediction <=> IF(origin = 'daily', double(probability > 0.8), NULL)"
    ).isEmpty()
    assert (
        brute_force.auc(
            records(published.filter("network = 'ambient' AND probability IS NOT NULL"))
        )
        >= 0.8
    )


def test_seeded_run_replica(spark, medium_dir):
    published = modelling.seeded_run_replica(spark, medium_dir)
    assert published.columns == [
        *BUSINESS_COLUMNS,
        "prediction",
        "probability",
        "rec_id",
        "network",
    ]
    expected_sql = f"""SELECT {sql.BUSINESS_SELECT_LIST}, rec_id, network FROM (SELECT * EXCLUDE (isexecuted) FROM {sql.DAILY})
        JOIN (SELECT DISTINCT {sql.FEATURE_KEY}, isexecuted FROM {sql.DAILY} WHERE {sql.FEATURES_ARE_FINITE}) USING ({sql.FEATURE_KEY})"""
    assert_matches_sql(
        published.drop("prediction", "probability"), expected_sql, medium_dir
    )
    assert brute_force.auc(records(published.filter("network = 'ambient'"))) >= 0.8


def test_forest_grid_search(spark, medium_dir):
    schema = """network string, num_trees int, max_depth int, usable_rows bigint, mean_auc double, min_auc double,
        max_auc double, is_best boolean"""
    rows = collect_key_grid(
        modelling.forest_grid_search(spark, medium_dir),
        schema,
        NETWORKS,
        (20, 70),
        (5, 10),
    )
    for network, count in usable_rows(medium_dir).items():
        network_rows = group_rows(rows.values(), "network")[network]
        (best,) = [row for row in network_rows if row["is_best"]]
        assert best["mean_auc"] == max(row["mean_auc"] for row in network_rows) >= 0.8
        assert all(
            row["usable_rows"] == count
            and row["min_auc"] <= row["mean_auc"] <= row["max_auc"]
            for row in network_rows
        )


def test_cross_network_transfer(spark, medium_dir):
    schema = "trained_on string, tested_on string, usable_rows bigint, test_rows bigint, auc_roc double"
    rows = collect_key_grid(
        modelling.cross_network_transfer(spark, medium_dir),
        schema,
        [*NETWORKS, "pooled"],
        NETWORKS,
    )
    for network, count in usable_rows(medium_dir).items():
        baseline = rows[network, network]
        assert (
            baseline["usable_rows"] == count
            and is_balanced_split(baseline)
            and baseline["auc_roc"] >= 0.8
        )
        assert {
            row["test_rows"] for row in rows.values() if row["tested_on"] == network
        } == {baseline["test_rows"]}


def test_lead_time_ablation(spark, large_dir):
    schema = "network string, feature_set string, usable_rows bigint, test_rows bigint, auc_roc double, brier double"
    rows = collect_key_grid(
        modelling.lead_time_ablation(spark, large_dir),
        schema,
        NETWORKS,
        ("three", "four"),
    )
    for network, count in usable_rows(
        large_dir, "dispatchdate - report_run_date IS NOT NULL"
    ).items():
        ablated = rows[network, "three"]
        full = rows[network, "four"]
        assert (
            ablated["usable_rows"] == count
            and ablated["test_rows"] == full["test_rows"]
            and is_balanced_split(full)
        )
        assert full["auc_roc"] > ablated["auc_roc"] >= 0.8


def test_rebalance_divisor_study(spark, large_dir):
    schema = """network string, divisor int, usable_rows bigint, train_unexecuted bigint, train_executed bigint,
        test_rows bigint, auc_roc double, precision_rate double, recall_rate double"""
    rows = collect_key_grid(
        modelling.rebalance_divisor_study(spark, large_dir),
        schema,
        NETWORKS,
        (0, 1, 3, 6),
    )
    for network, count in usable_rows(large_dir).items():
        baseline = rows[network, 0]
        assert (
            baseline["train_unexecuted"]
            + baseline["train_executed"]
            + baseline["test_rows"]
            == baseline["usable_rows"]
            == count
        )
        for divisor in (1, 3, 6):
            row = rows[network, divisor]
            expected = baseline["train_unexecuted"] / divisor
            assert (
                abs(row["train_executed"] - expected) <= 5 * math.sqrt(expected) + 1
                and row["auc_roc"] >= 0.8
            )
        assert rows[network, 1]["recall_rate"] > rows[network, 6]["recall_rate"]


def test_walk_forward_backtest(spark, large_dir):
    schema = """network string, quarter_start date, train_rows bigint, train_executed bigint, test_rows bigint,
        test_executed bigint, auc_roc double, brier double"""
    quarters = [date(2024, month, 1) for month in (1, 4, 7, 10)]
    rows = collect_key_grid(
        modelling.walk_forward_backtest(spark, large_dir), schema, NETWORKS, quarters
    )
    for quarter in quarters:
        expected_train_counts = usable_rows(large_dir, f"report_run_date < '{quarter}'")
        assert {
            network: rows[network, quarter]["train_rows"] for network in NETWORKS
        } == expected_train_counts
    assert all(
        row["auc_roc"] >= 0.8 and 0 < row["brier"] < 0.25 for row in rows.values()
    )


def test_retrain_and_promote(spark, large_dir):
    schema = """network string, train_rows bigint, test_rows bigint, saved_brier double, candidate_brier double,
        candidate_auc double, promoted boolean"""
    rows = collect_key_grid(
        modelling.retrain_and_promote(spark, large_dir), schema, NETWORKS
    )
    for network, count in usable_rows(
        large_dir, "report_run_date >= '2024-10-01'"
    ).items():
        row = rows[network]
        assert row["test_rows"] == count and row["candidate_auc"] >= 0.8
        assert row["promoted"] == (row["candidate_brier"] < row["saved_brier"])
