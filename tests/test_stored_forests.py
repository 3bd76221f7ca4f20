"""Test that every scoring strategy for stored forests matches a reference tree traversal."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from movescore.models import forests, tree_walk
from movescore.models.forests import (
    JoinBasedForests,
    LookupTableForests,
    TraversalForests,
    load_forests,
)
from movescore.operators.features import prepare
from movescore.schemas import FEATURES
from movescore.sources.datasets import load
from tests.brute_force import ReferenceForestScorer
from tests.support import records


@pytest.mark.parametrize(
    ("most_nodes", "most_values", "way"),
    [
        (99, 999, LookupTableForests),
        (99, 9, TraversalForests),
        (9, 999, JoinBasedForests),
    ],
)
def test_scores_and_node_sums_match_reference_scorer(
    spark, odd_dir, monkeypatch, most_nodes, most_values, way
):
    monkeypatch.setattr(forests, "BROADCAST_VALUES", most_values)
    monkeypatch.setattr(tree_walk, "ROWS_PER_CHUNK", 17)
    nodes = load(spark, odd_dir, "forest_nodes")
    features_df = prepare(load(spark, odd_dir, "move_daily")).select(
        "network", *FEATURES
    )
    model = load_forests(nodes, most_nodes=most_nodes)
    reference = ReferenceForestScorer(records(nodes))
    assert isinstance(model, way)

    scored_rows = records(
        model.score(features_df).withColumn("scorable", model.is_scorable())
    )
    assert len(scored_rows) == features_df.count()
    for row in scored_rows:
        assert row["probability"] == (
            pytest.approx(reference.probability(row)) if row["scorable"] else None
        )

    visit_counts = Counter(
        node["node_id"]
        for row in scored_rows
        if row["scorable"]
        for node in reference.visited(row)
    )
    node_sums = records(model.node_sums(features_df.withColumn("n", lit(1)), ["n"]))
    assert {row["node_id"]: row["n"] for row in node_sums} == {
        node_id: visit_counts[node_id] for node_id in reference.nodes
    }
