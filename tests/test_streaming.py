"""Streaming jobs match the batch result regardless of arrival order or where they were interrupted."""

import random
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from movescore.models.examples import Examples, with_split_counts
from movescore.models.learners import RandomForest
from movescore.models.registry import ModelRegistry
from movescore.operators.attach import filter_valid_outcomes
from movescore.operators.features import cast_columns
from movescore.operators.quality import compute_feed_metrics, get_unscorable_rows
from movescore.operators.sampling import assign_fold
from movescore.plans.scoring import build_prediction_rows
from movescore.plans.training import TrainingSettings
from movescore.queries.shared import load_saved_forests
from movescore.schemas import DAILY, DELIVERY_KEY
from movescore.sources.datasets import load, read_table_stream
from movescore.sources.id_ranges import IdRangeTable
from movescore.sources.inputs import InputSource, read_delivery_stream
from movescore.streaming import monitors, tracking
from movescore.streaming.cycle import Retrainer, HotSwapScorer
from movescore.streaming.examples import HOLDOUT_MODULUS, ExampleStore, build_facts
from movescore.streaming.scoring import DeliveryScorer
from tests.builders import (
    make_timestamp,
    make_deliveries,
    delivery,
    make_df,
    make_learnable_moves,
    make_outcome,
    score,
    write_file,
)
from tests.support import (
    SMALL_FOREST,
    assert_same_rows,
    collect_by_key,
    get_file_mtimes,
    get_physical_plan,
    records,
)


def make_shuffled_stream(
    spark, base_dir: Path, table: str, rows: list[dict], batches: int = 3
):
    """Shuffle the rows and return them as a file stream split into micro-batches."""
    shuffled = random.Random(table).sample(rows, len(rows))
    for batch_id in range(batches):
        write_file(
            base_dir / table / f"{batch_id}.parquet", table, shuffled[batch_id::batches]
        )
    return read_table_stream(spark, str(base_dir / table), table, files_per_batch=1)


def run_with_crash_recovery(job_factory: Callable):
    """Crash a job after its second batch is written but before Spark commits it, then run a new instance to completion."""
    job, batch_results = job_factory(), []
    original_apply = job.apply

    def apply_then_crash(batch_df) -> None:
        batch_results.append(original_apply(batch_df))
        if len(batch_results) == 2:
            raise OSError("crashed")

    job.apply = apply_then_crash
    with pytest.raises(StreamingQueryException, match="crashed"):
        job.start().awaitTermination()
    restarted_job = job_factory()
    restarted_job.start().awaitTermination()
    return restarted_job


@pytest.fixture
def daily(spark, odd_dir):
    return load(spark, odd_dir, "move_daily")


@pytest.fixture
def deliveries(spark, daily, tmp_path):
    return make_shuffled_stream(spark, tmp_path, "move_daily", records(daily))


def test_each_delivery_is_scored_or_quarantined_exactly_once(
    spark, odd_dir, daily, deliveries, tmp_path
):
    forests = load_saved_forests(spark, odd_dir)
    deduplicated_df = daily.dropDuplicates(DELIVERY_KEY)
    scorer = run_with_crash_recovery(
        lambda: DeliveryScorer(deliveries, forests, f"{tmp_path}/out")
    )
    assert_same_rows(
        records(scorer.read()), records(build_prediction_rows(deduplicated_df, forests))
    )
    assert_same_rows(
        records(scorer.read_set_aside()),
        records(get_unscorable_rows(deduplicated_df, forests.networks)),
    )
    published_df = spark.read.parquet(f"{tmp_path}/out/npw_prediction")
    assert published_df.count() == scorer.read().filter("network = 'npw'").count()


def test_current_state_matches_batch_result(daily, deliveries, tmp_path):
    tracker = run_with_crash_recovery(
        lambda: tracking.track_current_state(
            deliveries, f"{tmp_path}/out", rows_per_range=40
        )
    )
    expected_df = tracking.current_state(cast_columns(daily))
    assert_same_rows(
        records(tracker.read().select(expected_df.columns)), records(expected_df)
    )


def test_small_batch_reads_and_rewrites_only_affected_partitions(
    spark, medium_dir, tmp_path
):
    daily_df = load(spark, medium_dir, "move_daily")
    daily_df.write.parquet(f"{tmp_path}/in/1")
    tracker = tracking.track_current_state(
        read_table_stream(spark, f"{tmp_path}/in", "move_daily"), f"{tmp_path}/out"
    )
    tracker.start().awaitTermination()
    mtimes_before = get_file_mtimes(tmp_path / "out")
    rec_id = tracker.read().filter("deliveries = 1 AND known_label = 0").first().rec_id
    correction = [delivery(rec_id, make_timestamp(400), isexecuted=None)]
    scanned_files = tracker._known.rows_of(
        make_df(spark, "move_daily", correction)
    ).inputFiles()
    assert len({Path(file).parent for file in scanned_files}) == 1
    write_file(tmp_path / "in/2.parquet", "move_daily", correction)
    tracker.start().awaitTermination()
    rewritten_partitions = {
        Path(file).parent
        for file in mtimes_before.keys() - get_file_mtimes(tmp_path / "out").keys()
    }
    assert (
        len(rewritten_partitions) == 2
        and len({Path(file).parent for file in mtimes_before}) >= 8
    )
    assert [
        collect_by_key(tracker.read(), "rec_id")[rec_id][name]
        for name in ("deliveries", "known_label")
    ] == [2, 0]


def test_matches_deliveries_and_outcomes_in_any_arrival_order(
    spark, odd_dir, daily, deliveries, tmp_path
):
    outcomes_df = load(spark, odd_dir, "move_outcomes")
    outcome_stream = make_shuffled_stream(
        spark, tmp_path, "move_outcomes", records(outcomes_df)
    )
    tracker = run_with_crash_recovery(
        lambda: tracking.track_outcome_matches(
            deliveries, outcome_stream, f"{tmp_path}/out"
        )
    )
    distinct_deliveries_df = daily.select(*DELIVERY_KEY, "network").distinct()
    expected_df = tracking.match_outcomes(
        distinct_deliveries_df, filter_valid_outcomes(outcomes_df).distinct()
    )
    assert_same_rows(
        records(tracker.read()), records(expected_df.select(tracker.read().columns))
    )


def test_feed_monitor_counts_each_row_once(daily, deliveries, tmp_path):
    monitor = run_with_crash_recovery(
        lambda: monitors.monitor_feed(deliveries, f"{tmp_path}/out")
    )
    assert_same_rows(records(monitor.read()), records(compute_feed_metrics(daily)))


def test_monitor_does_not_modify_caller_session_config(
    spark, deliveries, tmp_path, monkeypatch
):
    def get_session_configs(counts_df, *_, **__):
        config_keys = ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone")
        return [
            [session.conf.get(key) for key in config_keys]
            for session in (spark, counts_df.sparkSession)
        ]

    monkeypatch.setattr(monitors, "start", get_session_configs)
    caller_config, monitor_config = monitors.monitor_feed(
        deliveries, f"{tmp_path}/out"
    ).start()
    assert caller_config[0] == "8" and monitor_config == ["4", caller_config[1]]


def test_score_is_counted_in_seven_sliding_weekly_windows(spark, tmp_path):
    rows = [
        score(1, 0.9, 1),
        score(2, 0.8, 1, scored_at=make_timestamp(7, microseconds=-1)),
        score(3, 0.9, 0, scored_at=make_timestamp(7)),
    ]
    score_stream = make_shuffled_stream(
        spark, tmp_path, "score_log", [*rows, score(4, None, 1)]
    )
    weeks = collect_by_key(
        run_with_crash_recovery(
            lambda: monitors.monitor_confusion(score_stream, f"{tmp_path}/out")
        ).read(),
        "week_start",
    )
    assert weeks.keys() == {make_timestamp(day).date() for day in range(-6, 8)}
    assert [
        weeks[make_timestamp().date()][name]
        for name in ("tp", "fp", "fn", "tn", "recall_rate")
    ] == [1, 0, 1, 0, 0.5]


def test_missing_rec_id_fails_stream(spark, forests, tmp_path):
    write_file(
        tmp_path / "npw/a.parquet",
        "move_daily",
        [delivery(1), delivery(2)],
        ["network", "rec_id"],
    )
    stream = read_delivery_stream(spark, InputSource(DAILY, {"npw": f"{tmp_path}/npw"}))
    with pytest.raises(StreamingQueryException, match="has no rec_id"):
        DeliveryScorer(stream, forests, f"{tmp_path}/out").start().awaitTermination()


def test_scorer_switches_to_forests_retrained_on_outcomes(spark, tmp_path):
    """Very long moves are never executed in the history, but later outcomes report all of them as executed."""
    long_move_features = dict(distance=5000.0, daystosalvage=99)
    first_day_rows = make_deliveries(
        row | long_move_features | {"isexecuted": "0"}
        for row in make_learnable_moves(300, first_id=1000)
    )
    delivery_stream = make_shuffled_stream(
        spark, tmp_path, "move_daily", first_day_rows, batches=1
    )
    outcome_stream = make_shuffled_stream(
        spark,
        tmp_path,
        "move_outcomes",
        [make_outcome(i, i, 1) for i in range(1000, 1300)],
        batches=1,
    )
    history_df = make_df(spark, "move_history", make_learnable_moves(1000))
    registry = ModelRegistry(spark, f"{tmp_path}/models")
    retrainer = Retrainer(
        history_df,
        delivery_stream,
        outcome_stream,
        registry,
        f"{tmp_path}/training",
        SMALL_FOREST,
    )
    retrainer.refit()
    first_version = registry.in_service()["npw"]

    scorer = HotSwapScorer(delivery_stream, registry, f"{tmp_path}/out")
    scoring_query = scorer.start("100 milliseconds")
    try:
        scoring_query.processAllAvailable()
        retrainer.start().awaitTermination()
        write_file(
            tmp_path / "next.parquet",
            "move_daily",
            [delivery(2000, make_timestamp(1), **long_move_features)],
        )
        (tmp_path / "next.parquet").rename(tmp_path / "move_daily/next.parquet")
        scoring_query.processAllAvailable()
    finally:
        scoring_query.stop()

    rows = collect_by_key(scorer.read(), "rec_id")
    assert len(rows) == 301 and retrainer.store.rows().count() == 1300
    assert rows[1000]["model_version"] == first_version < rows[2000]["model_version"]
    assert rows[1000]["probability"] < 0.3 and rows[2000]["probability"] > 0.7


def test_worse_retrained_forest_is_not_promoted(spark, tmp_path):
    delivery_stream = make_shuffled_stream(
        spark,
        tmp_path,
        "move_daily",
        make_deliveries(make_learnable_moves(50, first_id=2000)),
        batches=1,
    )
    outcome_stream = make_shuffled_stream(
        spark,
        tmp_path,
        "move_outcomes",
        [make_outcome(i, i, 0) for i in range(2)],
        batches=2,
    )
    history_df = make_df(spark, "move_history", make_learnable_moves(2000))
    registry = ModelRegistry(spark, f"{tmp_path}/models")
    retrainer_args = (
        history_df,
        delivery_stream,
        outcome_stream,
        registry,
        f"{tmp_path}/training",
    )
    Retrainer(*retrainer_args, SMALL_FOREST).refit()
    Retrainer(
        *retrainer_args, TrainingSettings(learner=RandomForest(1, 0))
    ).start().awaitTermination()
    (comparison,) = records(registry.test_results("00000002"))
    assert comparison["candidate_brier"] > comparison[
        "saved_brier"
    ] and registry.in_service() == {"npw": "00000001"}
    assert not (tmp_path / "models/versions/00000003").exists()


def test_merged_counts_match_full_recompute_after_crash_and_retry(
    spark, tmp_path, monkeypatch
):
    store = ExampleStore(spark, str(tmp_path), seed=1)
    store.start_from(make_df(spark, "move_history", make_learnable_moves(500) * 2))
    corrections = [
        delivery(i, make_timestamp(2), distance=float(i), isexecuted=None)
        for i in range(480, 520)
    ]
    late_deliveries = [
        delivery(i, make_timestamp(1), isexecuted="1") for i in range(490, 530)
    ] + [delivery(7, make_timestamp(1), distance=None)]
    first_batch, second_batch = (
        build_facts(
            make_df(spark, "move_daily", delivery_rows),
            make_df(spark, "move_outcomes", outcome_rows),
        )
        for delivery_rows, outcome_rows in [
            (corrections, [make_outcome(2, 525, 0, make_timestamp(9))]),
            (late_deliveries, [make_outcome(1, 525, 1, make_timestamp(8))]),
        ]
    )
    store.merge(first_batch)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(IdRangeTable, "upsert", lambda *_: 1 / 0)
        store.merge(second_batch)
    store.merge(second_batch)

    rows = collect_by_key(store.rows(), "rec_id")
    examples = store.examples()
    assert rows.keys() == set(range(530)) - {7}
    assert [(rows[i]["distance"], rows[i]["isexecuted"]) for i in (510, 525)] == [
        (510.0, 1),
        (100.0, 0),
    ]
    counts_df = with_split_counts(store.rows(), assign_fold(HOLDOUT_MODULUS, 1) > 0)
    features = examples.grid.features
    recomputed = Examples.of_counts(counts_df, features, grid=examples.grid)
    assert_same_rows(
        records(examples.cells.drop(*features)),
        records(recomputed.cells.drop(*features)),
    )

    new_network_df = make_df(
        spark, "move_daily", make_deliveries(make_learnable_moves(50, "frozen", 1000))
    )
    store.merge(build_facts(new_network_df, make_df(spark, "move_outcomes", [])))
    assert store.examples().grid.edges.keys() == {("npw",), ("frozen",)}


def test_upsert_does_not_shuffle_existing_rows(spark, tmp_path, monkeypatch):
    ids_df = spark.range(20_000).toDF("rec_id")
    plans = []
    table = IdRangeTable(spark, str(tmp_path), ids_df.schema)
    table.replace(ids_df, ids_df)
    monkeypatch.setattr(
        table._ranges,
        "replace_partitions",
        lambda df, *_, **__: plans.append(get_physical_plan(df)),
    )
    table.upsert(ids_df.filter("rec_id % 1000 = 0"))
    for plan in (
        *plans,
        get_physical_plan(table.rows_of(ids_df.filter("rec_id % 1000 = 0"))),
    ):
        assert "Exchange" not in plan[: plan.index("Scan parquet")]
