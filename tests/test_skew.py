"""Test that skew-aware joins and row expansion return correct results while spreading hot keys across partitions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    posexplode,
    spark_partition_id,
)

from movescore.operators import skew
from movescore.operators.probing import SAMPLE_ROWS_PER_PARTITION, sample_sorted_values
from movescore.operators.ranking import ValueRanges, with_running_totals
from tests.support import assert_same_rows, get_physical_plan, records

NUM_ROWS = 60_000


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a session with adaptive query execution and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def max_partition_fraction(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def make_skewed_df(session, payload_expr: str):
    """Build a DataFrame where 50% of rows have the hot key 7 and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7L WHEN id % 10 > 1 THEN id END AS key"
    return session.range(NUM_ROWS, numPartitions=8).selectExpr(
        key_expr, f"{payload_expr} AS payload"
    )


def make_right_df(session):
    return session.range(NUM_ROWS).selectExpr("id div 2 AS key", "id AS partner")


def assert_matches_plain_join(joined_df, left_df, right_df):
    expected_df = left_df.join(right_df, "key", "left")
    assert (
        joined_df.count() == expected_df.count()
        and joined_df.select(expected_df.columns).exceptAll(expected_df).isEmpty()
    )


def test_salted_join_spreads_hot_key_across_partitions(unaided):
    left_df = make_skewed_df(unaided, "id")
    right_df = make_right_df(unaided)
    joined_df = skew.join_salted(left_df, right_df, ["key"])
    assert_matches_plain_join(joined_df, left_df, right_df)
    assert (
        max_partition_fraction(joined_df)
        < 0.3
        < max_partition_fraction(left_df.join(right_df, "key", "left"))
    )


@pytest.mark.parametrize("broadcast_values", [skew.BROADCAST_VALUES, 0])
def test_hot_key_isolation_avoids_skew_from_duplicate_rows(
    unaided, monkeypatch, broadcast_values
):
    monkeypatch.setattr(skew, "BROADCAST_VALUES", broadcast_values)
    left_df = make_skewed_df(unaided, "'same'")
    right_df = make_right_df(unaided)
    joined_df = skew.join_isolating_hot_keys(left_df, right_df, ["key"])
    assert_matches_plain_join(joined_df, left_df, right_df)
    assert max_partition_fraction(joined_df) < 0.3


@pytest.mark.parametrize(
    ("broadcast_values", "is_broadcast"),
    [(2 * NUM_ROWS, True), (2 * NUM_ROWS - 1, False)],
)
def test_broadcasts_only_within_size_threshold(
    unaided, monkeypatch, broadcast_values, is_broadcast
):
    monkeypatch.setattr(skew, "BROADCAST_VALUES", broadcast_values)
    left_df = make_skewed_df(unaided, "id")
    right_df = make_right_df(unaided)
    for joined_df in (
        skew.join_summary(left_df, right_df, ["key"]),
        left_df.join(skew.broadcast_if_small(right_df), "key", "left"),
    ):
        assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast


def test_large_copy_count_is_expanded_across_partitions(unaided):
    counts = [0, 1, 3, skew.COPIES_PER_BLOCK, skew.COPIES_PER_BLOCK + 1, 1_234_567]
    expanded_df = skew.expand_copies(
        unaided.range(1).select(posexplode(lit(counts)).alias("rec_id", "copies"))
    )
    stats_df = expanded_df.groupBy("rec_id").agg(
        count("*"), count_distinct("copy_no"), F.max("copy_no")
    )
    assert sorted(map(tuple, stats_df.collect())) == [
        (rec_id, n, n, n) for rec_id, n in enumerate(counts) if n
    ]
    assert max_partition_fraction(expanded_df) < 0.4


@pytest.mark.parametrize("cuts", [[], [-5.0, 0.0, 3.0, 3.0, 1e300]])
def test_running_totals_are_independent_of_range_boundaries(spark, cuts):
    counts_df = spark.range(-10, 10).selectExpr(
        "id % 2 = 0 AS even", "double(id) AS value", "abs(id) AS n"
    )
    rows = records(counts_df)
    totals_df = with_running_totals(
        counts_df, ["even"], ValueRanges("value", cuts), ["n"]
    )

    def sum_group_up_to(row: dict, upper_bound: float) -> int:
        return sum(
            other["n"]
            for other in rows
            if other["even"] == row["even"] and other["value"] <= upper_bound
        )

    expected = [
        row
        | {
            "running_n": sum_group_up_to(row, row["value"]),
            "total_n": sum_group_up_to(row, 10),
        }
        for row in rows
    ]
    assert_same_rows(records(totals_df), expected)


def test_sample_size_does_not_grow_with_input_size(spark):
    sample_sizes = [
        len(sample_sorted_values(spark.range(num_rows), col("id"), 32, num_rows))
        for num_rows in (500_000, 2_000_000)
    ]
    assert sample_sizes == pytest.approx([32 * SAMPLE_ROWS_PER_PARTITION] * 2, rel=0.15)
