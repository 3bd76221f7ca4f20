"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from movescore.runtime import create_local_dataframe
from movescore.sources.datasets import table_path
from tests.support import assert_same_rows

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "It's 2024: we'll've paid $1,000.50 -- DON'T panic!!!",
    "two  spaces   three\n\n\nlines\r\nand a tab\t ",
    "before<|endoftext|>after <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "Café ÅNGSTRÖM İstanbul ΟΔΟΣ ẞ ǅ ﬁ ½ ² ٣",
    "漢字 かな 한글 한 😀👍🏽 𝔘𝔫𝔦 \U00011db0 \U0010ffff",
    "nul\x00byte \x1c\x1f \x85 \xa0     ​ ﻿ end",
    "a" * 30_000,
    "long text, " * 40_000,
]


def prose(seed: object, words: int, vocabulary: int = 5_000) -> str:
    """Generate random text that is deterministic for a given seed."""
    randrange = random.Random(str(seed)).randrange
    return " ".join(make_word(randrange(vocabulary)) for _ in range(words))


def make_word(word_id: int) -> str:
    """Map an integer to a pronounceable word."""
    return "".join(
        "bdfgklmnrs"[int(digit)] + "aeiou"[i % 5]
        for i, digit in enumerate(str(word_id))
    )


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from `(doc_id, text)` or `(doc_id, text, source)` rows."""
    return create_local_dataframe(
        spark, [(*row, "web")[:3] for row in rows], DOCUMENT_SCHEMA
    ).repartition(num_partitions)


def make_edge_case_rows() -> list[tuple]:
    """Return each edge-case text, plus a duplicate row, a duplicate ID with other text, a null ID and a null source."""
    rows = [(doc_id, text, "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        rows[5],
        (5, "same id, other text", "web"),
        (None, "no id here", "books"),
        (-7, "no source", None),
    ]


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def write_documents(output_dir: Path, rows: Iterable[Sequence]) -> str:
    """Write `(doc_id, text, source)` rows as a documents table and return the corpus directory."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, table_path(str(output_dir), "documents"))
    return str(output_dir)


def assert_matches_sql(
    df: DataFrame, query: str, data_dir: str, table_name: str = "documents"
) -> None:
    """Assert that `df` contains the DuckDB query's columns, with the same types and rows."""
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(data_dir, table_name)).create_view(table_name)
        expected = conn.sql(query).to_arrow_table()
    actual = df.select(*expected.schema.names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with operators' intermediate and output columns, or that need quoting."""
    names = (
        "arc bucket cell class_id component copies count digest fingerprint hits id_hash lane n_tokens node position "
        "rare row Score shard size slot target token_ids toxic weight windows word _stowed0 _input0 a.b a`b"
    )
    return docs.select(
        "*", *(create_map(lit(1), lit(name)).alias(name) for name in names.split())
    )
