"""End-to-end tests for the CLI commands on a small deployment."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from movescore.cli import main
from movescore.commands import STREAMS
from movescore.config import Config
from movescore.errors import ConfigError
from movescore.plans.training import TrainingSettings
from movescore.schemas import BUSINESS_COLUMNS, NETWORKS, TRAINING
from tests.builders import (
    make_deliveries,
    delivery,
    make_learnable_moves,
    make_outcome,
    score,
    write_file,
)

DAILY_ROWS = 40


@pytest.fixture
def command(spark, tmp_path, monkeypatch):
    """Return a CLI runner whose working directory contains a config file and inputs for two networks."""
    for network, first_id in (("npw", 0), ("frozen", 1000)):
        history = make_learnable_moves(600, network, first_id)
        daily = make_learnable_moves(DAILY_ROWS, network, first_id + 600)
        write_file(
            tmp_path / f"training_data_{network}/a.parquet",
            "move_history",
            history,
            ["network"],
        )
        write_file(
            tmp_path / f"daily/{network}/a.parquet",
            "move_daily",
            make_deliveries(daily),
            ["network"],
        )
    write_file(
        tmp_path / "outcomes/a.parquet", "move_outcomes", [make_outcome(1, 600, 1)]
    )
    write_file(tmp_path / "score_log/a.parquet", "score_log", [score(1, 0.9, 1)])
    (tmp_path / "movescore.toml").write_text(f"""
        networks = ["npw", "frozen"]
        model = {{ num_trees = 4, max_depth = 3 }}
        [locations]
        training = "{tmp_path}/training_data_{{network}}"
        daily = {{ npw = "{tmp_path}/daily/npw", frozen = "{tmp_path}/daily/frozen" }}
        outcomes = "{tmp_path}/outcomes"
        score_log = "{tmp_path}/score_log"
        output = "{tmp_path}/out"
        state = "{tmp_path}/state"
        """)
    monkeypatch.chdir(tmp_path)
    return lambda command_line: main(command_line.split())


@pytest.fixture
def rows_in(spark, tmp_path):
    return lambda table: spark.read.parquet(f"{tmp_path}/{table}").count()


def test_example_config_matches_defaults():
    config = Config.read(Path(__file__).parents[1] / "movescore.example.toml")
    assert config.settings == TrainingSettings() and config.input(
        TRAINING
    ).networks == list(NETWORKS)


@pytest.mark.parametrize(
    ("text", "complaint"),
    [("[model]\nnum_tress = 9", "num_tress"), ("", "locations.training")],
)
def test_invalid_config_is_rejected(tmp_path, text, complaint):
    (tmp_path / "faulty.toml").write_text(text)
    with pytest.raises(ConfigError, match=complaint):
        Config.read(tmp_path / "faulty.toml").input(TRAINING)


def test_check_fails_on_invalid_input(command, tmp_path, capsys, caplog):
    assert command("check") == 0 and "trainable" in capsys.readouterr().out
    write_file(tmp_path / "daily/frozen/a.parquet", "move_daily", [], ["distance"])
    assert command("check") == command("run") == 1
    assert "network 'frozen'" in caplog.text and not (tmp_path / "out").exists()


def test_train_then_score_matches_full_run(spark, command, tmp_path):
    def read_predictions() -> list:
        return (
            spark.read.parquet(f"{tmp_path}/out/frozen_prediction")
            .orderBy("rec_id")
            .collect()
        )

    assert command("score") == 1
    assert command("run") == 0
    full_run_rows = read_predictions()
    assert command("train") == command("score") == 0
    assert len(full_run_rows) == DAILY_ROWS and read_predictions() == full_run_rows


def test_publish_and_backfill_use_promoted_models(command, rows_in):
    assert command("publish") == 1
    assert (
        command("retrain 2024-07-01") == command("promote 00000001 --networks npw") == 0
    )
    for options in ("", "--run-id monday", "--match-features"):
        assert (
            command(f"publish {options}") == 0
            and rows_in("out/npw_prediction") == DAILY_ROWS
        )
    assert (
        command("publish --day 2031-01-01") == 1
        and rows_in("out/npw_prediction") == DAILY_ROWS
    )
    assert (
        command("backfill 2024-01 2024-02") == 0
        and rows_in("state/history_scores") == 1200
    )


def test_resumable_publish_quarantines_unscorable_rows(command, rows_in, tmp_path):
    write_file(
        tmp_path / "daily/npw/b.parquet",
        "move_daily",
        [delivery(9, distance=None)],
        ["network"],
    )
    assert command("retrain 2024-07-01") == command("publish --run-id monday") == 0
    assert (rows_in("out/npw_prediction"), rows_in("out/set_aside")) == (DAILY_ROWS, 1)


def test_publishes_exports_with_missing_ids_and_different_column_case_and_types(
    spark, command, rows_in, tmp_path
):
    for file in [
        *tmp_path.glob("training_data_*/a.parquet"),
        *tmp_path.glob("daily/*/a.parquet"),
    ]:
        table = pq.read_table(file, columns=list(BUSINESS_COLUMNS))
        type_overrides = {
            pa.float64(): pa.float32(),
            pa.int32(): pa.int64(),
            pa.date32(): pa.string(),
        }
        export = table.cast(
            pa.schema(
                (field.name, type_overrides.get(field.type, field.type))
                for field in table.schema
            )
        )
        with_duplicates = pa.concat_tables(
            [export, *[export.slice(0, 1)] * len(export)]
        )
        pq.write_table(
            with_duplicates.rename_columns([name.title() for name in BUSINESS_COLUMNS]),
            file,
        )

    assert command("retrain 2024-07-01") == 0
    for command_line in ("run", "publish --match-features"):
        assert (
            command(command_line) == 0
            and rows_in("out/npw_prediction") == 2 * DAILY_ROWS
        )
        assert spark.read.parquet(f"{tmp_path}/out/npw_prediction").columns[
            :21
        ] == list(BUSINESS_COLUMNS)
    assert command("merge") == 0 and rows_in("state/training_table") == 2 * (
        600 + DAILY_ROWS
    )


def test_merging_twice_gives_one_row_per_recommendation(command, rows_in):
    assert command("merge") == command("merge") == 0
    assert rows_in("state/training_table") == 2 * (600 + DAILY_ROWS)


def test_merge_with_missing_input_fails_before_writing(command, tmp_path, caplog):
    config_path = tmp_path / "movescore.toml"
    config_path.write_text(
        config_path.read_text().replace(f"{tmp_path}/outcomes", f"{tmp_path}/nowhere")
    )
    assert command("merge") == 1
    assert "locations.outcomes" in caplog.text and not (tmp_path / "state").exists()


def test_every_stream_processes_available_data(command, rows_in):
    for name in sorted(STREAMS):
        assert command(f"stream {name}") == 0
        assert (
            rows_in(
                f"state/streams/{name}/{'npw_prediction' if name == 'score' else 'table'}"
            )
            > 0
        )


def test_query_result_can_be_saved(command, rows_in, small_dir, tmp_path):
    assert (
        command(f"query class_ratio {small_dir} --save-to {tmp_path}/ratios") == 0
        and rows_in("ratios") == 4
    )
