"""Tests for source mixing by systematic sampling."""

import math
from collections import Counter, defaultdict

import pytest

from movescore.llm import queries
from movescore.llm.mixing import mix_sources, plan_mix, with_source_targets
from movescore.runtime import create_local_dataframe
from tests.llm.corpus import make_documents, prose, read_rows
from tests.support import assert_same_rows, collect_by_key, records


def compute_reference_targets(
    sizes: dict, weights: dict, total_share: float, max_repeats: float
) -> dict:
    """Compute per-source targets by capping and redistributing the excess until no target exceeds its cap."""
    targets, remaining_budget = dict.fromkeys(sizes, 0.0), total_share * sum(
        sizes.values()
    )
    active_sources = {source for source in sizes if (weights.get(source) or 0) > 0}
    while active_sources:
        allocations = {
            source: remaining_budget
            * weights[source]
            / sum(map(weights.get, active_sources))
            for source in active_sources
        }
        capped_targets = {
            source: float(max_repeats * sizes[source]) for source in active_sources
        }
        capped_targets = {
            source: cap
            for source, cap in capped_targets.items()
            if allocations[source] > cap
        }
        if not capped_targets:
            return targets | allocations
        targets, remaining_budget, active_sources = (
            targets | capped_targets,
            remaining_budget - sum(capped_targets.values()),
            active_sources - capped_targets.keys(),
        )
    return targets


def make_weight_table(spark, weights):
    return create_local_dataframe(
        spark, weights.items(), "source string, weight double"
    )


def make_three_source_corpus(spark, num_partitions=3):
    rows = [
        (doc_id, prose(doc_id, 1 + doc_id % 37), "aabc"[doc_id % 4])
        for doc_id in range(400)
    ]
    return make_documents(spark, rows, num_partitions), make_weight_table(
        spark, {"a": 1, "b": 2, "c": 0.5}
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_mix_meets_each_target_within_about_one_document(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sizes = Counter()
    docs = [
        doc | {"size": len((doc["text"] or "").encode().split())}
        for doc in read_rows(data_dir, "documents")
    ]
    for doc in docs:
        sizes[doc["source"]] += doc["size"]
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_reference_targets(
        sizes,
        {source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)},
        1.5,
        2,
    )
    rows = records(queries.source_mix(spark, data_dir))
    checked_columns = ("doc_id", "size", "source_size", "target")
    assert_same_rows(
        [{name: row[name] for name in checked_columns} for row in rows],
        [
            dict(
                zip(
                    checked_columns,
                    (
                        doc["doc_id"],
                        doc["size"],
                        sizes[doc["source"]],
                        targets[doc["source"]],
                    ),
                )
            )
            for doc in docs
        ],
    )
    for source, target in targets.items():
        source_rows, rate = [
            row for row in rows if row["source"] == source
        ], target / sizes[source]
        assert (
            {row["copies"] for row in source_rows}
            <= {math.floor(rate), math.ceil(rate)}
            <= {0, 1, 2}
        )
        assert (
            abs(sum(row["copies"] for row in source_rows) - rate * len(source_rows))
            <= 1
        )
        assert abs(sum(row["taken"] for row in source_rows) - target) <= 1.1 * max(
            row["size"] for row in source_rows
        )


@pytest.mark.parametrize("total_share", [0.2, 1.0, 1.5, 1.7, 5.0])
def test_targets_match_iterative_redistribution(spark, total_share):
    sizes = {
        "a": 10,
        "b": 1_000,
        "c": 100,
        "d": 100,
        "e": 0,
        "f": 50,
        "g": 30,
        "h": 20,
        None: 400,
    }
    weights = {
        "a": 3,
        "b": 1,
        "c": 2,
        "d": 2,
        "e": 1,
        "f": 0,
        "g": None,
        None: 3,
        "absent": 9,
    }
    sizes_df = create_local_dataframe(
        spark, sizes.items(), "source string, source_size long"
    )
    targets = dict(
        with_source_targets(sizes_df, make_weight_table(spark, weights), total_share, 2)
        .drop("source_size")
        .collect()
    )
    assert targets == pytest.approx(
        compute_reference_targets(sizes, weights, total_share, 2)
    )


def test_sampling_depends_on_seed_but_not_on_partitions_or_cell_size(spark, request):
    baseline = collect_by_key(plan_mix(*make_three_source_corpus(spark, 1)), "doc_id")
    request.getfixturevalue("small_cells")
    assert (
        collect_by_key(plan_mix(*make_three_source_corpus(spark, 7)), "doc_id")
        == baseline
    )
    assert (
        collect_by_key(plan_mix(*make_three_source_corpus(spark), seed=1), "doc_id")
        != baseline
    )


def test_emits_planned_number_of_copies_per_row(spark):
    docs_df, weights_df = make_three_source_corpus(spark)
    planned_rows = records(plan_mix(docs_df, weights_df))
    expected = [
        {name: row[name] for name in docs_df.columns}
        for row in planned_rows
        for _ in range(row["copies"])
    ]
    assert {row["copies"] for row in planned_rows} == {0, 1, 2}
    assert_same_rows(records(mix_sources(docs_df, weights_df)), expected)


def test_duplicate_rows_are_sampled_individually(spark, small_cells):
    docs_df = make_documents(
        spark, [(1, "same old words")] * 400 + [(2, None, "blank"), (3, "", "blank")], 5
    )
    copies = defaultdict(int)
    for row in records(
        plan_mix(
            docs_df, make_weight_table(spark, {"web": 1, "blank": 1}), total_share=0.25
        )
    ):
        copies[row["source"]] += row["copies"]
    assert copies == {"web": 100, "blank": 0}
