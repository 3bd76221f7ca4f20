"""Test that table merges rewrite only affected partitions, are idempotent, and leave the table readable on failure."""

from datetime import date

import pytest

from movescore.operators.features import cast_columns
from movescore.plans.backfill import HistoryScores
from movescore.plans.quarantine import quarantine_invalid_rows
from movescore.plans.training_table import TrainingTable
from movescore.schemas import TRAINING
from movescore.sources.datasets import load
from movescore.sources.id_ranges import MIN_ID, IdRangeTable
from movescore.sources.inputs import InputSource, read_inputs
from movescore.sources.storage import Location, encode_folder_name, decode_folder_name
from tests.builders import make_timestamp, delivery, make_df, move, make_outcome, score
from tests.support import (
    assert_same_rows,
    collect_by_key,
    with_failing_column,
    get_file_mtimes,
    records,
)


@pytest.fixture
def table(spark, tmp_path):
    """Create a training table with three recommendations, each in its own ID range partition."""
    training_table = TrainingTable(spark, str(tmp_path), rows_per_range=1)
    training_table.store(
        make_df(
            spark,
            "move_history",
            [move(1), move(1), move(11, isexecuted=None), move(21)],
        )
    )
    return training_table


@pytest.mark.parametrize(
    "text", ["frozen", "", "%", "..", "_hidden", "a/b c*[1]", "冷凍%41"]
)
def test_network_name_round_trips_as_single_visible_folder(text):
    encoded = encode_folder_name(text)
    assert (
        decode_folder_name(encoded) == text
        and encoded[0] not in "._"
        and "/" not in encoded
    )


def test_older_delivery_does_not_overwrite_newer_delivery(spark, table, tmp_path):
    mtimes_before = get_file_mtimes(tmp_path / "ids_from=11")
    for day in (2, 1, 2):
        table.merge_deliveries(
            make_df(
                spark,
                "move_daily",
                [delivery(i, make_timestamp(day), batch=f"day {day}") for i in (1, 35)],
            )
        )
    rows = {
        rec_id: (row["batch"], row["merge_action"])
        for rec_id, row in collect_by_key(table.read(), "rec_id").items()
    }
    assert rows == {
        1: ("day 2", "updated"),
        11: ("B1", "kept"),
        21: ("B1", "kept"),
        35: ("day 2", "inserted"),
    }
    assert mtimes_before and get_file_mtimes(tmp_path / "ids_from=11") == mtimes_before


def test_reopened_table_keeps_partitions_when_merging_sparse_ids(
    spark, table, tmp_path
):
    sparse_ids = [21, MIN_ID, 2**63 - 1, *(7**power for power in range(1, 23))]
    partition_dirs = set(tmp_path.glob("ids_*"))
    TrainingTable(spark, str(tmp_path)).merge_deliveries(
        make_df(spark, "move_daily", map(delivery, sparse_ids))
    )
    assert collect_by_key(table.read(), "rec_id").keys() == {1, 11, *sparse_ids}
    assert set(tmp_path.glob("ids_*")) == partition_dirs


def test_partitions_split_when_row_limit_is_exceeded(spark, tmp_path):
    table = IdRangeTable(
        spark, str(tmp_path), spark.range(0).toDF("rec_id").schema, most_rows=400
    )
    for start_id in range(0, 3000, 500):
        table.upsert(spark.range(start_id, start_id + 500).toDF("rec_id"))
    assert collect_by_key(table.read(), "rec_id").keys() == set(range(3000))
    assert (
        max(
            row_count
            for _, row_count in spark.read.parquet(str(tmp_path))
            .groupBy("ids_from")
            .count()
            .collect()
        )
        <= 400
    )


def test_upsert_above_broadcast_threshold_limits_files_per_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("movescore.operators.skew.BROADCAST_VALUES", 40)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    existing_df = session.range(3000).selectExpr("'old' AS state", "id AS rec_id")
    updates_df = session.range(0, 3100, 10).selectExpr("'new' AS state", "id AS rec_id")
    table = IdRangeTable(session, str(tmp_path), existing_df.schema, most_rows=1000)
    table.replace(existing_df, existing_df)
    assert collect_by_key(table.rows_of(updates_df), "rec_id").keys() == set(
        range(0, 3000, 10)
    )
    table.upsert(updates_df)
    states = {
        rec_id: row["state"]
        for rec_id, row in collect_by_key(table.read(), "rec_id").items()
    }
    assert states == dict.fromkeys(range(3000), "old") | dict.fromkeys(
        range(0, 3100, 10), "new"
    )
    assert (
        max(
            len(list(partition_dir.glob("*.parquet")))
            for partition_dir in tmp_path.glob("ids_*")
        )
        <= 2
    )


def test_crash_during_partition_split_does_not_duplicate_rows(spark, tmp_path):
    ids_df = spark.range(40).toDF("rec_id")
    first_partition = f"ids_from={MIN_ID}"
    table = IdRangeTable(spark, f"{tmp_path}/table", ids_df.schema, most_rows=30)
    table.upsert(ids_df.filter("rec_id < 30"))
    table.upsert(ids_df.filter("rec_id >= 30"))
    (tmp_path / "table" / first_partition).rename(tmp_path / "never swapped in")
    assert collect_by_key(table.read(), "rec_id").keys() == set(range(40))


def test_daily_merge_rewrites_few_files_and_is_idempotent(spark, medium_dir, tmp_path):
    table = TrainingTable(spark, str(tmp_path))
    daily = load(spark, medium_dir, "move_daily")
    table.store(load(spark, medium_dir, "move_history"))
    mtimes_before = get_file_mtimes(tmp_path)
    batch_df = daily.filter(
        daily.delivered_at.between(make_timestamp(), make_timestamp(1))
    )
    table.merge_deliveries(batch_df)
    mtimes_after = get_file_mtimes(tmp_path)
    assert (
        0.75 * len(mtimes_before)
        <= len(mtimes_before.items() & mtimes_after.items())
        < len(mtimes_before)
    )
    table.merge_deliveries(batch_df)
    assert get_file_mtimes(tmp_path) == mtimes_after


@pytest.mark.parametrize("order", [1, -1], ids=["report first", "delivery first"])
def test_delivery_merge_preserves_confirmed_outcome(spark, table, order):
    merges = [
        lambda: table.merge_outcomes(
            make_df(spark, "move_outcomes", [make_outcome(1, 1, 1, make_timestamp(5))])
        ),
        lambda: table.merge_deliveries(
            make_df(
                spark,
                "move_daily",
                [delivery(1, make_timestamp(1), isexecuted=None, batch="new")],
            )
        ),
    ]
    for merge in merges[::order]:
        merge()
    row = collect_by_key(table.read(), "rec_id")[1]
    assert [
        row[name] for name in ("isexecuted", "delivered_label", "outcome_id", "batch")
    ] == [1, None, 1, "new"]


def test_out_of_order_merges_keep_latest_outcome_and_update_only_label_columns(
    spark, table
):
    before = collect_by_key(table.read(), "rec_id")
    newer_outcomes = [make_outcome(1, 1, 1, make_timestamp(5)), make_outcome(2, 11, 0)]
    older_outcomes = [
        make_outcome(3, 1, 0, make_timestamp(4)),
        make_outcome(4, 21, 2),
        make_outcome(5, 99, 1),
    ]
    for outcomes in (newer_outcomes, older_outcomes, newer_outcomes):
        table.merge_outcomes(make_df(spark, "move_outcomes", outcomes))
    changes = {
        rec_id: row["label_change"]
        for rec_id, row in collect_by_key(table.label_changes(), "rec_id").items()
    }
    assert changes == {1: "corrected", 11: "filled", 21: "untouched"}
    label_updates = dict(
        isexecuted=1,
        delivered_label=0,
        reported_label=1,
        outcome_id=1,
        confirmed_at=make_timestamp(5),
    )
    assert collect_by_key(table.read(), "rec_id")[1] == before[1] | label_updates
    rejected = collect_by_key(
        table.unusable_reports(make_df(spark, "move_outcomes", older_outcomes)),
        "outcome_id",
    )
    assert {key: row["reason"] for key, row in rejected.items()} == {
        4: "label",
        5: "unknown_recommendation",
    }


def test_merged_table_is_readable_as_training_input(spark, table, tmp_path):
    table.merge_outcomes(make_df(spark, "move_outcomes", [make_outcome(1, 11, 1)]))
    (history,) = read_inputs(spark, InputSource(TRAINING, str(tmp_path)))
    assert_same_rows(
        records(cast_columns(history)), records(table.read().select(history.columns))
    )


def test_failed_merge_write_leaves_table_unchanged(spark, table):
    before = records(table.read())
    with pytest.raises(Exception, match="broken"):
        table.merge_deliveries(
            with_failing_column(
                make_df(spark, "move_daily", [delivery(1)]).repartition(1), "batch"
            )
        )
    assert_same_rows(records(table.read()), before)


def test_merge_rolls_back_on_failure_between_partitions(spark, table, monkeypatch):
    before = records(table.read())
    original_move_to = Location.move_to

    def fail_on_second_partition(source: Location, target: Location) -> None:
        if "_staging" in str(source) and source.name == "ids_from=1":
            raise OSError("broken")
        original_move_to(source, target)

    monkeypatch.setattr(Location, "move_to", fail_on_second_partition)
    with pytest.raises(OSError, match="broken"):
        table.merge_deliveries(
            make_df(spark, "move_daily", [delivery(1), delivery(11)])
        )
    assert_same_rows(records(table.read()), before)


def test_partition_is_recovered_after_crash_between_renames(spark, table, tmp_path):
    before = records(table.read())
    (tmp_path / "_replaced/ids_from=11").mkdir(parents=True)
    (tmp_path / "ids_from=11").rename(
        tmp_path / "_replaced/ids_from=11/20250101T000000000000"
    )
    assert_same_rows(records(table.read()), before)
    table.merge_deliveries(make_df(spark, "move_daily", [delivery(12)]))
    assert collect_by_key(table.read(), "rec_id").keys() == {1, 11, 12, 21}


def test_backfill_overwrites_only_requested_months(spark, forests, tmp_path):
    run_dates = [
        "2023-12-31",
        "2024-01-01",
        "2024-02-29 23:59:59",
        "2024-03-01",
        "unreadable",
    ]
    history = make_df(
        spark,
        "move_history",
        (move(i, report_run_date=run_date) for i, run_date in enumerate(run_dates)),
    )
    scores = HistoryScores(spark, str(tmp_path))
    scores.store_logged(
        history, make_df(spark, "score_log", (score(i, 0.1, 0) for i in range(4)))
    )
    mtimes_before = get_file_mtimes(tmp_path / "month=2024-03-01")
    for _ in range(2):
        scores.rescore(history, forests, date(2024, 1, 1), date(2024, 2, 1))
        assert [
            row.probability for row in scores.read().orderBy("rec_id").collect()
        ] == [0.1, 0.9, 0.9, 0.1, None]
    assert (
        mtimes_before
        and get_file_mtimes(tmp_path / "month=2024-03-01") == mtimes_before
    )


def test_valid_and_quarantined_row_counts_reconcile_with_history(
    spark, odd_dir, tmp_path
):
    history = load(spark, odd_dir, "move_history")
    valid_df, quarantined_df = quarantine_invalid_rows(
        history, f"{tmp_path}/clean", f"{tmp_path}/faulty"
    )
    assert valid_df.count() + quarantined_df.count() == history.count()
    assert (
        valid_df.filter("isexecuted IN (0, 1) AND dispatchdate IS NOT NULL").count()
        == valid_df.count()
        > 0
    )
