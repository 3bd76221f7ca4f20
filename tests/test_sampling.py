"""Test that splitting and rebalancing sample from the expected distributions regardless of partitioning or row order."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit

from movescore.functions.draws import (
    sample_fair_binomial,
    poisson,
    random_bits,
    uniform,
)
from movescore.operators import sampling
from movescore.operators.features import cast_columns
from movescore.queries import preparation
from movescore.sources.datasets import load
from tests.brute_force import group_rows
from tests.builders import make_df, move
from tests.support import assert_same_rows, collect_by_key, records, run_sql

NUM_DRAWS = 100_000


@pytest.mark.parametrize("mean", [0.0, 0.3, 6.0, 30.0, 31.0, 1e9])
def test_poisson_samples_have_expected_mean_and_variance(spark, mean):
    samples = spark.range(NUM_DRAWS).select(
        poisson(lit(mean), uniform("test", "id")).alias("n")
    )
    sample_mean, variance, minimum = samples.agg(
        avg("n"), F.variance("n"), F.min("n")
    ).first()
    assert sample_mean == pytest.approx(mean, abs=5 * math.sqrt(mean / NUM_DRAWS))
    assert variance == pytest.approx(mean, rel=0.04)
    assert minimum >= 0


@pytest.mark.parametrize("tosses", [0, 1, 64, 65, 10**10])
def test_fair_binomial_samples_have_expected_mean_and_variance(spark, tosses):
    samples = spark.range(NUM_DRAWS).select(
        sample_fair_binomial(lit(tosses), random_bits("test", "id")).alias("n")
    )
    sample_mean, variance, minimum, maximum = samples.agg(
        avg("n"), F.variance("n"), F.min("n"), F.max("n")
    ).first()
    assert sample_mean == pytest.approx(
        tosses / 2, abs=2.5 * math.sqrt(tosses / NUM_DRAWS)
    )
    assert variance == pytest.approx(tosses / 4, rel=0.04)
    assert 0 <= minimum and maximum <= tosses


@pytest.mark.parametrize("kind", ["poisson", "coins"])
def test_rejection_sampling_matches_exact_distribution(spark, kind):
    if kind == "poisson":
        sample_col = poisson(lit(31.0), uniform("test", "id"))
        pmf = [
            31**value / math.factorial(value) * math.exp(-31) for value in range(100)
        ]
    else:
        sample_col = sample_fair_binomial(lit(65), random_bits("test", "id"))
        pmf = [math.comb(65, value) / 2**65 for value in range(66)]
    observed = dict(
        spark.range(NUM_DRAWS)
        .select(sample_col.alias("n"))
        .groupBy("n")
        .count()
        .collect()
    )
    expected = {
        value: NUM_DRAWS * probability
        for value, probability in enumerate(pmf)
        if NUM_DRAWS * probability >= 5
    }
    chi_square = sum(
        (observed.get(value, 0) - frequency) ** 2 / frequency
        for value, frequency in expected.items()
    )
    assert None not in observed and chi_square < len(expected) + 4 * math.sqrt(
        2 * len(expected)
    )


@pytest.mark.parametrize("copies", [200, 450])
def test_duplicates_are_split_independently_regardless_of_count(spark, copies):
    history = make_df(
        spark, "move_history", [*map(move, range(1, 3001)), *[move(0)] * copies]
    )
    split_counts = collect_by_key(
        sampling.split_copies_randomly(
            history.selectExpr("*", "rec_id AS own"), ["own"]
        ),
        "own",
    )
    assert (
        split_counts[0]["train"]
        == copies - split_counts[0]["test"]
        == pytest.approx(copies / 2, abs=2 * math.sqrt(copies))
    )
    unique_rows = collect_by_key(
        sampling.halves(history.filter("rec_id > 0")), "rec_id"
    )
    assert all(
        split_counts[rec_id]["train"] == (row["half"] == "train")
        for rec_id, row in unique_rows.items()
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_train_test_split_is_balanced_and_assigns_each_recommendation_once(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    split_df = preparation.split_halves(spark, data_dir)
    expected_counts = run_sql(
        "SELECT rec_id, network, count(*) AS copies FROM move_history GROUP BY ALL",
        data_dir,
    )
    assert_same_rows(records(split_df.drop("half")), expected_counts.to_pylist())
    for rows in group_rows(records(split_df), "network").values():
        assert abs(
            sum(row["half"] == "train" for row in rows) - len(rows) / 2
        ) <= 2.5 * math.sqrt(len(rows))
    split_counts = split_df.groupBy("network", "half").agg(
        F.sum("copies").alias("row_count")
    )
    assert_same_rows(
        records(preparation.split_counts(spark, data_dir)), records(split_counts)
    )


@pytest.mark.parametrize("draw", [sampling.halves, sampling.rebalance_recommendations])
def test_sampling_is_independent_of_partitioning_and_row_order(spark, small_dir, draw):
    history = cast_columns(load(spark, small_dir, "move_history"))
    assert_same_rows(
        records(draw(history.repartition(5).sortWithinPartitions("distance"))),
        records(draw(history)),
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_rebalancing_keeps_negatives_and_resamples_positives_to_one_third_as_many(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    rows = records(preparation.rebalance_minority(spark, data_dir))
    before = collect_by_key(preparation.class_ratio(spark, data_dir), "network")
    after = collect_by_key(preparation.balanced_counts(spark, data_dir), "network")
    for network, network_rows in group_rows(rows, "network").items():
        executed = sum(row["isexecuted"] for row in network_rows)
        unexecuted = before[network]["unexecuted_rows"]
        expected = unexecuted / 3 if before[network]["executed_rows"] else 0
        assert len(network_rows) - executed == unexecuted
        assert abs(executed - expected) <= 5 * math.sqrt(expected) + 1
        assert (
            after[network]["balanced_rows"],
            after[network]["balanced_executed"],
        ) == (len(network_rows), executed)
        assert after[network]["sample_rate"] == before[network]["sample_rate"]
    for copies in group_rows(rows, "rec_id").values():
        assert sorted(row["copy_no"] for row in copies) == list(
            range(1, len(copies) + 1)
        )


@pytest.mark.parametrize(("divisor", "expected"), [(0, 1000), (1, 3000), (6, 500)])
def test_divisor_controls_oversampling_and_undersampling(spark, divisor, expected):
    history = cast_columns(
        make_df(
            spark,
            "move_history",
            (move(i, isexecuted=str(int(i < 1000))) for i in range(4000)),
        )
    )
    counts = sampling.count_balanced_rows(
        sampling.rebalance_recommendations(history, divisor)
    ).first()
    assert counts.balanced_unexecuted == 3000
    assert counts.balanced_executed == pytest.approx(
        expected, abs=5 * math.sqrt(expected) if divisor else 0
    )


def test_two_row_networks_are_sampled_at_expected_rate(spark):
    rows = (move(i, f"network {i // 2}", isexecuted=str(i % 2)) for i in range(6000))
    counts = sampling.count_balanced_rows(
        sampling.rebalance_recommendations(
            cast_columns(make_df(spark, "move_history", rows))
        )
    )
    assert counts.agg(F.sum("balanced_executed")).first()[0] == pytest.approx(
        1000, abs=5 * math.sqrt(1000)
    )
