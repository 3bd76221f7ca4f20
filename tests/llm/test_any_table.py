"""Contract tests for all document operators: empty input gives empty output, and extra columns have no effect."""

import pytest
from pyspark.sql.functions import col, expr

from movescore.llm import bpe, queries
from movescore.llm.class_model import ModelSize, fit_class_model, score_documents
from movescore.llm.fingerprints import fingerprint_documents
from movescore.llm.mixing import assign_cyclic_weights, plan_mix
from movescore.llm.near_duplicates import duplicate_classes
from movescore.llm.pretokens import tokenizer_path
from movescore.llm.sharding import assign_shards
from movescore.llm.token_counts import count_tokens
from movescore.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import make_documents, prose, with_clashing_columns
from tests.support import assert_same_rows, records

TOKENIZER_PATH = tokenizer_path(queries.COUNTING_TOKENIZER)
OPERATORS = {
    "near duplicates": duplicate_classes,
    "token counts": lambda docs: count_tokens(docs, TOKENIZER_PATH, keep=docs.columns),
    "shards": lambda docs: assign_shards(docs, 3),
    "byte pairs": lambda docs: bpe.encode_and_decode(
        docs, TOKENIZER_PATH, keep=docs.columns
    ),
    "mix": lambda docs: plan_mix(docs, assign_cyclic_weights(docs, [1, 2])),
    "fingerprints": lambda docs: fingerprint_documents(docs, keep=docs.columns),
    "toxicity": lambda docs: score_toxicity(
        docs,
        fit_toxicity(docs, docs.selectExpr("doc_id", "doc_id % 2 AS toxic")),
        keep=docs.columns,
    ),
    "class model": lambda docs: score_documents(
        docs, fit_class_model(docs, ModelSize(3, 5, 5)), keep=docs.columns
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert OPERATORS[name](make_documents(spark, [])).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_column_name_collisions_do_not_affect_output(spark, name):
    docs = make_documents(spark, [(n, prose(n % 5, 12), "ab"[n % 2]) for n in range(8)])
    expected_df = OPERATORS[name](docs)
    assert_same_rows(
        records(
            OPERATORS[name](with_clashing_columns(docs)).select(expected_df.columns)
        ),
        records(expected_df),
    )


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    # The malformed text is synthetic.
    docs = spark.range(2).select(
        col("id").alias("doc_id"), expr("string(if(id = 0, x'61ff', x'61efbfbd')) text")
    )
    invalid_row, replacement_row = bpe.encode(docs, TOKENIZER_PATH).collect()
    assert invalid_row.token_ids == replacement_row.token_ids
