"""Tests for each stage of the corpus pipeline."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from movescore.llm import queries
from movescore.llm.pretokens import tokenizer_path
from movescore.runtime import scratch_table
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents,
    read_rows,
    with_clashing_columns,
)
from tests.llm.test_near_duplicates import brute_force_duplicate_classes
from tests.support import records


def count_words(rows: list[dict]) -> int:
    return sum(len(row["text"].encode().split()) for row in rows)


def test_each_stage_consumes_previous_stage_output(spark, medium_dir, monkeypatch):
    stage_outputs = []

    def capture_stage_output(df, name):
        stage_outputs.append(scratch_table(df, name))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "scratch_table", capture_stage_output)
    assert corpus_pipeline.run(spark, medium_dir) is stage_outputs[-1]
    filtered, deduplicated, mixed, encoded = map(records, stage_outputs)
    docs = {doc["doc_id"]: doc for doc in read_rows(medium_dir, "documents")}
    assert all(row == docs[row["doc_id"]] for row in filtered + deduplicated + mixed)

    non_toxic_rows = (
        queries.toxicity_scores(spark, medium_dir).filter("predicted = 0").collect()
    )
    assert sorted(row["doc_id"] for row in filtered) == sorted(
        row.doc_id for row in non_toxic_rows
    )
    classes = brute_force_duplicate_classes(
        [(row["doc_id"], row["text"]) for row in filtered]
    )
    assert sorted(row["doc_id"] for row in deduplicated) == sorted(
        {row["class_id"] for row in classes}
    )
    assert len(deduplicated) < len(filtered) < len(docs)

    copies = Counter(row["doc_id"] for row in mixed)
    assert max(copies.values()) == 2 and count_words(mixed) == pytest.approx(
        1.5 * count_words(deduplicated), rel=0.03
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.ENCODING_TOKENIZER))
    assert Counter(row["doc_id"] for row in encoded) == copies
    expected = tokenizer.encode_batch(
        [docs[row["doc_id"]]["text"] for row in encoded], add_special_tokens=False
    )
    assert [row["token_ids"] for row in encoded] == [
        encoding.ids for encoding in expected
    ]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["awkward", "empty"])
def test_stages_pass_through_edge_case_rows_and_extra_columns(spark, medium_dir, rows):
    docs_df = with_clashing_columns(make_documents(spark, rows))
    input_rows = records(docs_df)
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        result_df = stage(spark, docs_df, medium_dir)
        output_rows = records(result_df)
        assert (
            result_df.dtypes == docs_df.dtypes
            and all(row in input_rows for row in output_rows)
            and bool(output_rows) == bool(rows)
        )
    assert encode(spark, docs_df, medium_dir).count() == len(rows)
