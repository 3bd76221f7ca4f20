"""Tests for exchange clustering and the class-based language model against count-based reference implementations."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from movescore.llm import queries, word_exchange
from movescore.llm.class_model import (
    END_TOKEN,
    ModelSize,
    fit_class_model,
    score_documents,
)
from movescore.llm.word_classes import (
    find_best_classes,
    count_class_bigrams,
    exchange_classes,
)
from tests.llm.corpus import make_edge_case_rows, make_documents, prose, read_rows
from tests.support import assert_same_rows, records

SMALL_MODEL_SIZE = ModelSize(
    classes=6, seed_words=20, ending_groups=7, broadcast_words=40
)


def tokens(text: str | None) -> list[str]:
    return [
        *(word.decode() for word in (text or "").encode().lower().split()),
        END_TOKEN,
    ]


def log_likelihood(
    bigrams: np.ndarray, assignments: np.ndarray, num_classes: int
) -> float:
    class_bigrams = count_class_bigrams(bigrams, assignments, num_classes)
    return sum(
        n * math.log(n / class_bigrams[a].sum() / class_bigrams[:, b].sum())
        for (a, b), n in np.ndenumerate(class_bigrams)
        if n
    )


def count_bigrams(sequence: list[int]) -> np.ndarray:
    bigrams = np.zeros((max(sequence) + 1,) * 2)
    np.add.at(bigrams, (sequence, np.roll(sequence, -1)), 1)
    return bigrams


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_token_counts_and_unigram_score_match_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    docs = read_rows(data_dir, "documents")
    held_out_mask = [
        doc["doc_id"] is not None and zlib.crc32(str(doc["doc_id"]).encode()) % 7 == 2
        for doc in docs
    ]
    counts = Counter(
        token
        for doc, is_held_out in zip(docs, held_out_mask)
        if not is_held_out
        for token in tokens(doc["text"])
    )
    total = counts.total()
    expected = [
        {
            "doc_id": doc["doc_id"],
            "held_out": is_held_out,
            "n_tokens": len(doc_tokens := tokens(doc["text"])),
            "n_known": sum(token in counts for token in doc_tokens),
            "train_tokens": total,
            "base_score": sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in doc_tokens
            ),
        }
        for doc, is_held_out in zip(docs, held_out_mask)
    ]
    scored_df = queries.language_model_scores(spark, data_dir)
    assert_same_rows(records(scored_df.drop("score", "perplexity")), expected)
    assert scored_df.filter("score < 0 AND score > -1e300").count() == len(docs)
    if tables == "medium_dir":
        gain = (
            scored_df.filter("held_out")
            .selectExpr("sum(score - base_score) / sum(n_tokens)")
            .first()[0]
        )
        assert gain > 0.1


def test_score_is_log_product_of_smoothed_transitions_and_emissions(spark):
    training_rows = [
        *((n, prose(n, 40, 300)) for n in range(100, 160)),
        *make_edge_case_rows(),
    ]
    model = fit_class_model(make_documents(spark, training_rows), SMALL_MODEL_SIZE)
    class_by_word = dict(model.vocabulary.select("word", "word_class").collect())
    suffix_classes = model.ending_classes.tolist()

    def get_word_class(word: str) -> int:
        return (
            class_by_word[word]
            if counts[word] > 1
            else suffix_classes[
                zlib.crc32(word[-2:].encode()) % SMALL_MODEL_SIZE.ending_groups
            ]
        )

    counts = Counter(token for row in training_rows for token in tokens(row[1]))
    class_bigrams = Counter(
        pair
        for row in training_rows
        for pair in pairwise(map(get_word_class, [END_TOKEN, *tokens(row[1])]))
    )
    class_counts = Counter(suffix_classes)
    for word, count in counts.items():
        class_counts[get_word_class(word)] += count + 1

    def compute_probability(prev_word: str, word: str) -> float:
        prev_class = get_word_class(prev_word)
        word_class = get_word_class(word)
        successor_counts = [
            count
            for (from_class, _), count in class_bigrams.items()
            if from_class == prev_class
        ]
        transition = (
            class_bigrams[prev_class, word_class]
            + len(successor_counts) * class_counts[word_class] / class_counts.total()
        ) / (sum(successor_counts) + len(successor_counts))
        return transition * (counts[word] + 1) / class_counts[word_class]

    rows = [
        *((n, prose(n, 30, 600)) for n in range(20)),
        (20, None),
        (21, "NEVER seen"),
    ]
    expected = [
        {
            "doc_id": doc_id,
            "score": sum(
                math.log10(compute_probability(*pair))
                for pair in pairwise([END_TOKEN, *tokens(text)])
            ),
        }
        for doc_id, text in rows
    ]
    assert len(model.frequent) <= SMALL_MODEL_SIZE.broadcast_words < len(counts)
    assert_same_rows(
        records(
            score_documents(make_documents(spark, rows), model).select(
                "doc_id", "score"
            )
        ),
        expected,
    )
    assert model.transitions.sum(axis=1) == pytest.approx(1)


def test_exchange_recovers_word_classes_of_small_grammar():
    categories = [range(1, 5), range(5, 15), range(15, 22)]
    rng = random.Random(0)
    assignments = exchange_classes(
        count_bigrams(
            [unit for _ in range(500) for unit in (0, *map(rng.choice, categories))]
        ),
        4,
    )
    assert sorted(
        tuple(set(assignments[category])) for category in [[0], *categories]
    ) == [(0,), (1,), (2,), (3,)]


def test_exchange_converges_to_local_optimum():
    bigrams = count_bigrams(random.Random(1).choices(range(15), k=600))
    assignments = exchange_classes(bigrams, 4, most_sweeps=100)
    for unit in range(1, 15):
        for target_class in (1, 2, 3):
            reassigned = np.where(np.arange(15) == unit, target_class, assignments)
            assert (
                log_likelihood(bigrams, reassigned, 4)
                <= log_likelihood(bigrams, assignments, 4) + 1e-9
            )


def test_words_with_same_suffix_are_separated_by_context(spark):
    training_rows = [(n, f"the noun{n % 30}xx will verb{n % 31}xx") for n in range(300)]
    model = fit_class_model(
        make_documents(spark, training_rows), ModelSize(8, 2, 7, 10)
    )
    rows = [(0, "the noun1xx will verb1xx"), (1, "the verb1xx will noun1xx")]
    grammatical_score, swapped_score = (
        row.score
        for row in sorted(score_documents(make_documents(spark, rows), model).collect())
    )
    assert grammatical_score > swapped_score + 3


def test_join_and_broadcast_paths_produce_same_model(spark, monkeypatch):
    monkeypatch.setattr("movescore.llm.class_model.TOKENS_PER_BLOCK", 300)
    monkeypatch.setattr("movescore.llm.word_exchange.MOST_SWEEPS", 2)
    docs_df = make_documents(spark, [(n, prose(n, 40, 300)) for n in range(30)])
    broadcast_model = fit_class_model(docs_df, ModelSize(6, 0, 7))
    monkeypatch.setattr("movescore.operators.skew.BROADCAST_VALUES", 0)
    join_model = fit_class_model(docs_df, ModelSize(6, 0, 7, broadcast_words=0))
    assert_same_rows(
        records(join_model.vocabulary), records(broadcast_model.vocabulary)
    )
    assert_same_rows(
        records(score_documents(docs_df, join_model)),
        records(score_documents(docs_df, broadcast_model)),
    )


def test_class_assignments_above_broadcast_join_limit_are_broadcast_as_bytes(
    spark, monkeypatch
):
    monkeypatch.setattr("movescore.operators.skew.BROADCAST_VALUES", 20)
    monkeypatch.setattr(word_exchange, "MOST_SWEEPS", 1)
    monkeypatch.setattr(
        word_exchange.BigramTable,
        "_needs",
        property(lambda _: pytest.fail("classes were joined")),
    )
    model = fit_class_model(
        make_documents(spark, [(n, prose(n, 40, 300)) for n in range(30)]),
        ModelSize(6, 0, 7),
    )
    assert model.vocabulary.filter("count > 1").count() > 20


@pytest.mark.parametrize("blocks", [1, 3])
def test_sweep_batches_use_exact_counts_after_previous_moves(monkeypatch, blocks):
    monkeypatch.setattr(word_exchange, "BIGRAMS_AT_ONCE", 500)
    sequence = random.Random(3).choices(range(300), k=9000)
    bigrams = count_bigrams(sequence)
    assignments = np.array([0, *(1 + unit % 4 for unit in range(299))])
    batches = word_exchange.pack_bigrams(
        np.split(np.stack([sequence, np.roll(sequence, -1)]), 9, axis=1), blocks
    )
    rows = (row for batch in batches for row in batch.to_pylist() if row["block"] == 0)
    partial_counts = (
        np.stack(
            [
                word_exchange._delta_decode(row["keys"]),
                word_exchange._unpack(row["counts"]),
            ]
        )
        for row in rows
    )
    adjacency = word_exchange._build_adjacency(
        *word_exchange._sum_by_key(partial_counts), 0, blocks
    )
    class_bigrams = count_class_bigrams(bigrams, assignments, 5)
    sweep_result = word_exchange._sweep_block(
        adjacency,
        assignments[adjacency.units],
        assignments[adjacency.neighbours],
        class_bigrams,
        blocks,
    )

    self_loops = bigrams.diagonal()
    off_diagonal = bigrams - np.diag(self_loops)
    for batch in np.split(np.arange(0, 300, blocks), [1, 5, 21, 85])[1:]:
        one_hot = np.eye(5)[assignments]
        class_bigrams = count_class_bigrams(bigrams, assignments, 5)
        contexts = np.hstack([off_diagonal @ one_hot, off_diagonal.T @ one_hot])
        assignments[batch] = find_best_classes(
            class_bigrams, assignments[batch], contexts[batch], self_loops[batch]
        )
    assert (
        sweep_result["best"].tolist()
        == assignments[::blocks].tolist()
        != sweep_result["word_class"].tolist()
    )


def test_find_best_classes_maximizes_likelihood_per_unit():
    bigrams = count_bigrams(random.Random(2).choices(range(40), k=700))
    assignments = np.array([0, *(1 + unit % 4 for unit in range(39))])
    self_loops = bigrams.diagonal()
    one_hot = np.eye(5)[assignments]
    off_diagonal = bigrams - np.diag(self_loops)
    contexts = np.hstack([off_diagonal @ one_hot, off_diagonal.T @ one_hot])
    best_classes = find_best_classes(
        count_class_bigrams(bigrams, assignments, 5), assignments, contexts, self_loops
    )
    for unit in range(1, 40):
        likelihoods = {
            target_class: log_likelihood(
                bigrams, np.where(np.arange(40) == unit, target_class, assignments), 5
            )
            for target_class in range(1, 5)
        }
        assert likelihoods[best_classes[unit]] == pytest.approx(
            max(likelihoods.values()), abs=1e-9
        )


def test_model_fit_on_empty_corpus_scores_documents(spark):
    scored_row = score_documents(
        make_documents(spark, [(1, "two words")]),
        fit_class_model(make_documents(spark, []), SMALL_MODEL_SIZE),
    ).first()
    assert (scored_row.n_tokens, scored_row.n_known, scored_row.base_score) == (
        3,
        0,
        0.0,
    )
    assert scored_row.perplexity == pytest.approx(SMALL_MODEL_SIZE.ending_groups + 1)
