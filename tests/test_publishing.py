"""Test that publishing fully overwrites each network's table and recovers from failures."""

import math
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from movescore.errors import ConfigError, NetworkError
from movescore.plans.full_run import CONFIDENT_SETTINGS, train_and_publish
from movescore.plans.resumable import ResumableRun
from movescore.plans.scoring import build_prediction_rows, publish_predictions
from movescore.queries import modelling, publishing
from movescore.queries import sql_parts as sql
from movescore.schemas import BUSINESS_COLUMNS, DAILY, TRAINING
from movescore.sources import network_tables
from movescore.sources.inputs import InputSource
from movescore.sources.network_tables import NetworkTables
from tests import brute_force
from tests.builders import (
    make_deliveries,
    delivery,
    make_df,
    make_learnable_moves,
    move,
    write_file,
)
from tests.support import (
    SMALL_FOREST,
    assert_matches_sql,
    collect_by_key,
    with_failing_column,
    get_file_mtimes,
    records,
)


def read_rec_ids(table_path) -> list[int]:
    return sorted(pq.read_table(table_path)["rec_id"].to_pylist())


@pytest.fixture
def daily(spark):
    networks = ["ambient", "frozen", "npw", "npw"]
    return make_df(
        spark,
        "move_daily",
        (delivery(rec_id, network=network) for rec_id, network in enumerate(networks)),
    )


def test_full_run_publishes_all_valid_daily_rows_and_meets_auc_threshold(
    spark, medium_dir
):
    published = modelling.train_score_publish(spark, medium_dir)
    expected_sql = f"SELECT {sql.BUSINESS_SELECT_LIST}, rec_id, network, delivered_at FROM {sql.DAILY} WHERE {sql.FEATURES_ARE_FINITE}"
    assert_matches_sql(
        published.drop("prediction", "probability"), expected_sql, medium_dir
    )
    assert brute_force.auc(records(published.filter("network = 'ambient'"))) >= 0.8
    assert published.filter("NOT prediction <=> double(probability > 0.5)").isEmpty()


def test_confident_run_publishes_history_daily_rows_and_reports(spark, tmp_path):
    history_rows = [*make_learnable_moves(2000), move(5000, "chilled")]
    daily_rows = [
        *make_learnable_moves(300, first_id=2000),
        move(6000, dispatchdate="soon"),
        move(6001, "chilled"),
    ]
    training = InputSource(
        TRAINING, write_file(tmp_path / "history.parquet", "move_history", history_rows)
    )
    daily = InputSource(
        DAILY,
        write_file(
            tmp_path / "daily.parquet", "move_daily", make_deliveries(daily_rows)
        ),
    )
    output = NetworkTables(spark, f"{tmp_path}/out")
    settings = replace(CONFIDENT_SETTINGS, learner=SMALL_FOREST.learner)
    rows = collect_by_key(
        train_and_publish(
            spark, training, daily, output, settings, with_history=True
        ).published,
        "rec_id",
    )

    assert rows.keys() == {row["rec_id"] for row in history_rows + daily_rows}
    assert {
        rec_id for rec_id, row in rows.items() if row["prediction"] is not None
    } == set(range(2000, 2300))
    assert all(
        rows[rec_id]["prediction"] == (rows[rec_id]["probability"] > 0.8)
        for rec_id in range(2000, 2300)
    )
    assert read_rec_ids(tmp_path / "out/chilled_prediction") == [5000, 6001]
    assert (
        collect_by_key(spark.read.parquet(output.beside("training_report")), "network")[
            "npw"
        ]["accuracy"]
        > 0.7
    )
    assert (
        collect_by_key(
            spark.read.parquet(output.beside("publication_report")), "network"
        )["npw"]["rows_out"]
        == 301
    )


def test_published_and_rejected_rows_reconcile_with_input(spark, forests, tmp_path):
    rows = [
        delivery(1),
        delivery(1),
        delivery(2, distance=math.inf, daystosalvage=None),
        delivery(3, network="new"),
    ]
    publish_predictions(
        make_df(spark, "move_daily", rows), forests, NetworkTables(spark, str(tmp_path))
    )
    assert read_rec_ids(tmp_path / "npw_prediction") == [1, 1]
    assert pq.read_table(tmp_path / "npw_prediction").column_names[:22] == [
        *BUSINESS_COLUMNS,
        "prediction",
    ]
    reasons = {
        row["rec_id"]: row["reasons"]
        for row in pq.read_table(tmp_path / "set_aside").to_pylist()
    }
    assert reasons == {2: "daystosalvage,distance", 3: "no_model"}


@pytest.mark.parametrize("overwrites_itself", [False, True])
def test_replace_removes_stale_rows_and_preserves_unrelated_tables(
    spark, daily, tmp_path, monkeypatch, overwrites_itself
):
    if overwrites_itself:
        monkeypatch.setattr(network_tables, "TRANSACTIONAL_FORMATS", {"parquet"})
    write_file(tmp_path / "weather_prediction/a.parquet", "move_daily", [delivery(99)])
    output = NetworkTables(spark, str(tmp_path))
    output.replace(daily, [])
    assert [
        row.rec_id
        for row in output.replace(daily.filter("rec_id = 3"), ["chilled"]).collect()
    ] == [3]
    assert [
        read_rec_ids(output.path(name))
        for name in ("npw", "frozen", "chilled", "weather")
    ] == [[3], [], [], [99]]


def test_failed_write_reports_network_and_preserves_existing_tables(
    spark, daily, tmp_path
):
    output = NetworkTables(spark, str(tmp_path))
    output.replace(daily, [])
    mtimes_before = get_file_mtimes(tmp_path / "npw_prediction")
    with pytest.raises(NetworkError, match="network 'npw'"):
        output.replace(with_failing_column(daily.repartition(1), "batch"), [])
    assert get_file_mtimes(tmp_path / "npw_prediction") == mtimes_before


def test_error_reports_only_the_failing_network(spark, daily, tmp_path):
    df = daily.repartition(1)
    failing_df = df.filter("network != 'frozen'").union(
        with_failing_column(df.filter("network = 'frozen'"), "batch")
    )
    with pytest.raises(NetworkError) as exc_info:
        NetworkTables(spark, str(tmp_path)).replace(failing_df, ["chilled", "npw"])
    assert exc_info.value.networks == ["frozen"]


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (publishing.publish_by_feature_match, "move_daily"),
        (publishing.overwrite_daily_tables, "move_daily"),
        (publishing.reconcile_published_tables, "published_predictions"),
        (publishing.migrate_published_tables, "published_predictions"),
    ],
)
def test_corrupt_file_raises_error_with_file_name(
    spark, small_dir, tmp_path, query, table
):
    for name in ("move_daily", "forest_nodes", "published_predictions"):
        content = bytearray(Path(small_dir, f"{name}.parquet").read_bytes())
        if name == table:
            # Simulate corruption by zeroing the data pages while keeping the Parquet footer readable.
            data_end = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
            content[4:data_end] = bytes(data_end - 4)
        (tmp_path / f"{name}.parquet").write_bytes(content)
    with pytest.raises(NetworkError, match=f"{table}.parquet of all networks"):
        query(spark, str(tmp_path))


def test_rejects_input_inside_output_directory(spark, tmp_path):
    output = NetworkTables(spark, f"{tmp_path}/out")
    output.refuse_to_overwrite([f"{tmp_path}/outcomes"])
    with pytest.raises(ConfigError, match="output folder"):
        output.refuse_to_overwrite([f"file://{tmp_path}/out/npw_prediction/"])


def test_restart_publishes_only_unfinished_networks(spark, daily, forests, tmp_path):
    df = build_prediction_rows(daily.repartition(1), forests)
    failing_df = df.filter("network != 'frozen'").union(
        with_failing_column(df.filter("network = 'frozen'"), "batch")
    )
    with pytest.raises(NetworkError, match="network 'frozen'"):
        ResumableRun(NetworkTables(spark, str(tmp_path)), "monday").attempt(failing_df)
    mtimes_before = get_file_mtimes(tmp_path / "ambient_prediction")
    assert mtimes_before and not (tmp_path / "frozen_prediction").exists()

    resumed_run = ResumableRun(NetworkTables(spark, str(tmp_path)), "monday")
    resumed_run.attempt(df)
    assert get_file_mtimes(tmp_path / "ambient_prediction") == mtimes_before
    summary = sorted(tuple(row) for row in resumed_run.summary().collect())
    assert summary == [
        ("ambient", 1, 1, 1, 0.9),
        ("frozen", 2, 1, 1, 0.9),
        ("npw", 2, 2, 2, 1.8),
    ]
