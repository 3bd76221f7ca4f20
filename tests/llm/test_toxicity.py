"""Held-out accuracy tests for the compression classifier. The toxic words and labels built here are synthetic."""

import random
import zlib

import pytest

from movescore.llm import queries
from movescore.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from movescore.runtime import create_local_dataframe
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents,
    prose,
    read_rows,
    write_documents,
)
from tests.support import assert_same_rows, collect_by_key, data_dir, records

TOXIC_WORDS = [
    "zwytchpox",
    "quagwhump",
    "vexwhyzz",
    "jixthrup",
    "whyzzquot",
    "thwockjuv",
]
LABEL_SCHEMA = "doc_id long, toxic int"


def rude_text(seed: int, words: int, rude: list[str] = TOXIC_WORDS) -> str:
    tokens = prose(seed, words).split()
    rng = random.Random(seed)
    for _ in range(2 + words // 60):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(rude))
    return " ".join(tokens)


def make_labelled_rows(count: int = 400) -> tuple[list[tuple], list[tuple]]:
    texts = [
        (rude_text if n % 5 == 0 else prose)(n, 5 + 7 * n % 300) for n in range(count)
    ]
    return [(n, text, "web") for n, text in enumerate(texts)], [
        (n, int(n % 5 == 0)) for n in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = make_labelled_rows()
    edge_case_labels = [(0, 0), (1, None), (2, 7), (None, 1), (9_999, 1), (500, 0)]
    docs = make_documents(spark, [*rows, rows[0], (500, None)])
    return fit_toxicity(
        docs, create_local_dataframe(spark, labels + edge_case_labels, LABEL_SCHEMA)
    )


def test_precision_and_recall_on_held_out_sample_documents(spark):
    folder = data_dir("sf0.1")
    scores = collect_by_key(queries.toxicity_scores(spark, folder), "doc_id")
    assert scores.keys() == {doc["doc_id"] for doc in read_rows(folder, "documents")}
    for doc_id, row in scores.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    labels = [
        label
        for label in read_rows(folder, "labels")
        if scores[label["doc_id"]]["held_out"]
    ]
    toxic_ids = {label["doc_id"] for label in labels if label["toxic"]}
    flagged_ids = {
        label["doc_id"] for label in labels if scores[label["doc_id"]]["predicted"]
    }
    assert len(toxic_ids & flagged_ids) >= 0.9 * max(len(toxic_ids), len(flagged_ids))


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    (rows, labels), scores = make_labelled_rows(), []
    flipped_labels = [
        (n, 1 - toxic if zlib.crc32(str(n).encode()) % 4 == 2 else toxic)
        for n, toxic in labels
    ]
    for label_rows in (labels, flipped_labels):
        folder = write_documents(tmp_path_factory.mktemp("labelled"), rows)
        create_local_dataframe(spark, label_rows, LABEL_SCHEMA).write.parquet(
            f"{folder}/labels.parquet"
        )
        scores.append(collect_by_key(queries.toxicity_scores(spark, folder), "doc_id"))
    assert scores[0] == scores[1]


def test_drops_toxic_rows_and_keeps_clean_and_edge_case_rows(spark, model):
    clean_rows = [
        *make_edge_case_rows(),
        *((n, prose(n, 3 * n % 900)) for n in range(1_000, 1_050)),
    ]
    toxic_rows = [
        *((n, rude_text(n, 10 + 3 * n % 900)) for n in range(2_000, 2_050)),
        (3_000, rude_text(1, 50).upper()),
        (3_001, rude_text(2, 200, [f"{word}s" for word in TOXIC_WORDS])),
        (3_002, f"{prose(3, 20_000)} {' '.join(TOXIC_WORDS * 50)}"),
    ]
    assert_same_rows(
        records(drop_toxic(make_documents(spark, clean_rows + toxic_rows), model)),
        records(make_documents(spark, clean_rows)),
    )


def test_toxic_near_duplicates_do_not_cause_false_positives_on_benign_words(spark):
    (rows, labels), benign_text = make_labelled_rows(), " ".join(
        f"hyp{word}yth" for word in prose(0, 80).split()
    )
    near_duplicates = [
        (1_000 + n, f"{benign_text} {' '.join(TOXIC_WORDS)} {n}") for n in range(15)
    ]
    labels = create_local_dataframe(
        spark, [*labels, *((doc_id, 1) for doc_id, _ in near_duplicates)], LABEL_SCHEMA
    )
    model = fit_toxicity(
        make_documents(spark, rows + near_duplicates), labels, dictionary_documents=300
    )
    assert drop_toxic(
        make_documents(spark, [(1, benign_text), near_duplicates[0]]), model
    ).select("doc_id").collect() == [(1,)]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(1, 0), (2, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, labels, score):
    docs = make_documents(spark, [(1, "some words"), (2, None)])
    model = fit_toxicity(docs, create_local_dataframe(spark, labels, LABEL_SCHEMA))
    assert [row.score for row in score_toxicity(docs, model).collect()] == [score] * 2
