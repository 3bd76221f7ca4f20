"""Tests for reading and validating per-network input folders. The corrupt files are synthetic test data."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from movescore.errors import InputError, NetworkError
from movescore.plans.full_run import train_and_publish
from movescore.plans.loading import load_day, load_training
from movescore.plans.scoring import score_and_publish
from movescore.schemas import DAILY, TRAINING
from movescore.sources.inputs import InputSource, validate_inputs
from movescore.sources.network_tables import NetworkTables
from tests.builders import make_timestamp, delivery, make_df, move, write_file
from tests.support import collect_by_key, records


def test_network_is_derived_from_folder_regardless_of_file_count(spark, tmp_path):
    for name, rec_id in (("a/1", 1), ("a/2", 2), ("b/1", 3)):
        write_file(
            tmp_path / f"{name}.parquet",
            "move_history",
            [move(rec_id, isexecuted=" 1")],
            ["network"],
        )
    rows = collect_by_key(
        load_training(
            spark, {"npw": f"{tmp_path}/a/", "frozen": f"file://{tmp_path}/b"}
        ),
        "rec_id",
    )
    assert {rec_id: row["network"] for rec_id, row in rows.items()} == {
        1: "npw",
        2: "npw",
        3: "frozen",
    }
    assert (rows[3]["isexecuted"], rows[3]["report_run_date"]) == (1, date(2024, 3, 1))


def test_reads_export_with_missing_ids_and_different_column_case_and_types(
    spark, tmp_path
):
    df = make_df(spark, "move_history", [move(1), move(2), move(3, distance=7.0)]).drop(
        "rec_id", "network"
    )
    column_types = dict(
        IsExecuted="boolean",
        Report_Run_Date="timestamp",
        Distance="decimal(9,2)",
        DaystoSalvage="long",
    )
    df.withColumns(
        {name: col(name).cast(data_type) for name, data_type in column_types.items()}
    ).write.orc(f"{tmp_path}/npw")
    loaded = records(
        load_training(spark, {"npw": f"{tmp_path}/npw"}, "orc").orderBy("distance")
    )
    assert [
        loaded[0][name] for name in ("distance", "daystosalvage", "isexecuted")
    ] == [7.0, 20, 0]
    assert loaded[0]["report_run_date"] == date(2024, 3, 1)
    assert loaded[0]["rec_id"] != loaded[1]["rec_id"] == loaded[2]["rec_id"]


def test_load_day_reads_only_requested_date_partition(spark, tmp_path):
    late_delivery = delivery(1, make_timestamp(1), report_run_date="2024-12-30")
    write_file(
        tmp_path / "npw/2025-01-02/a.parquet",
        "move_daily",
        [late_delivery],
        ["network"],
    )
    (tmp_path / "frozen/2025-01-01").mkdir(parents=True)
    (tmp_path / "frozen/2025-01-01/a.parquet").write_text("not a table")
    folders = {network: f"{tmp_path}/{network}" for network in ("npw", "frozen")}
    (row,) = records(load_day(spark, folders, date(2025, 1, 2)))
    assert (row["network"], row["days_late"]) == ("npw", 3)
    assert load_day(spark, folders, date(2025, 1, 3)).isEmpty()
    with pytest.raises(InputError, match="network 'frozen'"):
        load_day(spark, folders, date(2025, 1, 1))


def test_reports_all_validation_errors_and_fails_before_writing(spark, tmp_path):
    write_file(tmp_path / "empty/a.parquet", "move_history", [], ["batch"])
    write_file(
        tmp_path / "narrow/a.parquet",
        "move_history",
        [move(1)],
        ["distance", "movedvalue"],
    )
    make_df(spark, "move_daily", [delivery(1)]).withColumn(
        "distance", lit("far")
    ).write.parquet(f"{tmp_path}/text")
    training = InputSource(
        TRAINING, {"npw": f"{tmp_path}/empty", "frozen": f"{tmp_path}/narrow"}
    )
    daily = InputSource(
        DAILY, {"npw": f"{tmp_path}/text", "frozen": f"{tmp_path}/nowhere"}
    )
    assert [
        tuple(row) for row in validate_inputs(spark, training, daily).collect()
    ] == [
        ("training", "npw", "ok", None, 0, False),
        ("training", "frozen", "missing_column", "movedvalue", None, False),
        ("training", "frozen", "missing_column", "distance", None, False),
        ("daily", "npw", "wrong_type", "distance", None, False),
        ("daily", "frozen", "missing", None, None, False),
    ]
    with pytest.raises(
        InputError, match="(?s)movedvalue.*distance.*wrong_type.*nowhere"
    ):
        train_and_publish(
            spark, training, daily, NetworkTables(spark, f"{tmp_path}/out")
        )
    assert not (tmp_path / "out").exists()


def test_mid_job_read_failure_reports_only_affected_network(spark, forests, tmp_path):
    for network in ("npw", "frozen"):
        write_file(
            tmp_path / network / "a.parquet", "move_daily", [delivery(1)], ["network"]
        )
    with open(tmp_path / "frozen/a.parquet", "r+b") as file:
        file.seek(4)
        file.write(b"\xff" * 200)
    forests.nodes.write.parquet(f"{tmp_path}/nodes")
    daily = InputSource(
        DAILY, {network: f"{tmp_path}/{network}" for network in ("npw", "frozen")}
    )
    with pytest.raises(NetworkError, match="read the daily input") as exc_info:
        score_and_publish(
            spark, daily, f"{tmp_path}/nodes", NetworkTables(spark, f"{tmp_path}/out")
        )
    assert exc_info.value.networks == ["frozen"]
