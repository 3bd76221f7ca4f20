"""Tests for BagMinHash signatures, connected components and duplicate classes against brute-force references."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from movescore.llm import overlap_join, queries
from movescore.llm.arrays import split_words
from movescore.llm.bag_minhash import ShingleBags, compute_signatures
from movescore.llm.components import connected_components
from movescore.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    duplicate_classes,
)
from movescore.runtime import create_local_dataframe
from tests.llm.corpus import make_edge_case_rows, make_documents, prose, read_rows
from tests.support import assert_same_rows, records


def count_shingles(text: str | None, words_per_shingle: int = 5) -> Counter:
    words = (text or "").lower().split()
    starts = range(max(len(words) - words_per_shingle + 1, 1))
    return Counter(tuple(words[start : start + words_per_shingle]) for start in starts)


def weighted_jaccard(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def find_connected_components(nodes, edges) -> list[set]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            component_by_node[src] |= component_by_node[dst]
            component_by_node |= dict.fromkeys(
                component_by_node[dst], component_by_node[src]
            )
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )


def brute_force_duplicate_classes(rows: list[tuple]) -> list[dict]:
    """Compute duplicate classes by comparing every pair of rows that share a shingle."""
    bags = [count_shingles(row[1]) for row in rows]
    inverted_index = defaultdict(list)
    for index, shingles in enumerate(bags):
        for shingle in shingles:
            inverted_index[shingle].append(index)
    candidate_pairs = {
        pair
        for indices in set(map(tuple, inverted_index.values()))
        for pair in combinations(indices, 2)
    }
    edges = [
        (left, right)
        for left, right in candidate_pairs
        if weighted_jaccard(bags[left], bags[right]) >= 0.8
    ]
    expected = []
    for component in find_connected_components(range(len(rows)), edges):
        ids = [rows[index][0] for index in component]
        min_id = min(set(ids) - {None}, default=None)
        expected += [
            {"doc_id": doc_id, "class_id": min_id, "class_size": len(ids)}
            for doc_id in ids
        ]
    return expected


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_adversarial_texts() -> list[str]:
    base_text = prose("base", 300)
    line_words = prose("line", 700).split()
    passage = prose("passage", 100)
    return [
        *(apply_random_edits(base_text, 2 + seed % 6, seed) for seed in range(90)),
        *(" ".join(line_words[start : start + 200]) for start in range(0, 500, 20)),
        *(f"{prose(seed, 4 + seed % 40)} {passage}" for seed in range(80)),
        *[prose("copied", 50)] * 120,
        *(" ".join(line_words[:num_words]) for num_words in (44, 54, 67)),
        *("la di da dum dee " * repeats for repeats in (10, 11, 30)),
        prose("copied", 50).upper().replace(" ", "\n "),
    ]


@pytest.mark.parametrize(
    "texts",
    [
        ("a " * 3 + "b " * 40 + "c", "a " * 7 + "b " * 33 + "d"),
        ("a " * 1_000, "a " * 700),
        ("a " * 5, "a " * 6),
        ("a", "b"),
        (prose(1, 3_000, 400), prose(2, 3_000, 400)),
    ],
    ids=["mixed weights", "large weights", "small weights", "disjoint", "many words"],
)
def test_signature_match_rate_approximates_weighted_jaccard(texts):
    num_hashes = 20_000
    expected = weighted_jaccard(*(count_shingles(text, 1) for text in texts))
    left, right = compute_signatures(ShingleBags.of(pa.array(texts), 1), num_hashes)
    assert np.mean(left == right) == pytest.approx(
        expected, abs=4 * (expected * (1 - expected) / num_hashes) ** 0.5
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["", "one", "again and " * 500, prose(1, 40_000), prose(2, 30)]
    batch_signatures = compute_signatures(ShingleBags.of(pa.array(texts), 5), 175)
    assert (
        batch_signatures
        == np.vstack(
            [
                compute_signatures(ShingleBags.of(pa.array([text]), 5), 175)
                for text in texts
            ]
        )
    ).all()


def test_split_words_excludes_trailing_whitespace_at_end_of_batch():
    for length in range(1, 300):
        # Allocate and free invalid UTF-8 so that subsequent buffers reuse that memory.
        pc.binary_repeat(pa.array([b"\xff"]), length + 8)
        words, _ = split_words(pa.array(["x" * length + " "]), ascii_only=False)
        assert words.to_pylist() == ["x" * length]


def test_connected_components_handles_long_path_star_and_duplicate_edges(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (700, 701),
        (701, 700),
        (800, 800),
    ]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_local_dataframe(spark, edges, "node long, other long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, min(component))
        for component in components
        for node in component - {min(component)}
    )


def test_sample_corpus_classes_match_brute_force(spark, medium_dir):
    expected = brute_force_duplicate_classes(
        [(doc["doc_id"], doc["text"]) for doc in read_rows(medium_dir, "documents")]
    )
    actual = queries.near_duplicate_classes(spark, medium_dir).collect()
    assert sorted(actual) == sorted(
        (row["doc_id"], row["class_id"]) for row in expected
    )


@pytest.mark.parametrize("nodes_per_block", [2_000, 8])
def test_classes_match_brute_force_on_adversarial_and_edge_case_rows(
    spark, monkeypatch, nodes_per_block
):
    monkeypatch.setattr(
        overlap_join,
        "PASSAGES_PER_BLOCK",
        nodes_per_block * overlap_join.PASSAGES_PER_NODE,
    )
    rows = [*enumerate(make_adversarial_texts(), 100), *make_edge_case_rows()]
    assert_same_rows(
        records(duplicate_classes(make_documents(spark, rows))),
        brute_force_duplicate_classes(rows),
    )


def test_large_cluster_and_shared_passage_need_one_comparison_per_document(
    spark, monkeypatch
):
    base_text = prose("base", 300)
    passage = prose("passage", 150)
    captured_dfs = []
    texts = [
        *(apply_random_edits(base_text, 1, seed) for seed in range(400)),
        *(f"{prose(n, 50)} {passage}" for n in range(400)),
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[500]),
        (None, "no id"),
        (900, None),
        (901, " "),
    ]

    def capture_comparisons(blocked_df, original=overlap_join._meetings):
        captured_dfs.append(original(blocked_df))
        return captured_dfs[-1]

    monkeypatch.setattr(overlap_join, "_meetings", capture_comparisons)
    expected = [(0, texts[0]), *rows[400:800], (None, "no id"), (900, None)]
    assert_same_rows(
        records(drop_near_duplicates(make_documents(spark, rows))),
        records(make_documents(spark, expected)),
    )
    assert captured_dfs[0].isEmpty()


def test_block_emits_only_spanning_forest_edges():
    adjacency = np.random.default_rng(0).random((60, 50)) < 0.03
    adjacency[:20, :20] = True
    spanning_edges, all_edges = (
        [(row, -1 - column) for row, column in pairs]
        for pairs in (overlap_join.spanning_pairs(adjacency), np.argwhere(adjacency))
    )
    components = find_connected_components(range(-50, 60), all_edges)
    assert find_connected_components(
        range(-50, 60), spanning_edges
    ) == components and len(spanning_edges) == 110 - len(components)


def test_lsh_band_count_depends_on_threshold():
    assert (1 - 0.8**5) ** SimilarityConfig().bands <= 1e-6
    assert (
        SimilarityConfig(0.9).bands
        < SimilarityConfig().bands
        < SimilarityConfig(0.7).bands
    )
    with pytest.raises(ValueError):
        SimilarityConfig(0.1)
