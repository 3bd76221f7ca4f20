"""Column expressions shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_count,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str = "text") -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings."""
    return coalesce(make_valid_utf8(column), lit(""))


def byte_count(column: str = "text") -> Column:
    """Return the text's length in UTF-8 bytes, or 0 if it is null."""
    return coalesce(octet_length(column), lit(0)).cast("long")


def word_count(column: str = "text") -> Column:
    """Return the number of words delimited by ASCII whitespace, or 0 if the text is null."""
    return coalesce(regexp_count(column, lit(WORD_PATTERN)), lit(0)).cast("long")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC32 of `doc_id` assigns a document to the given fold. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def alias_passthrough_columns(names: Sequence[str]) -> list[Column]:
    """Give the caller's columns temporary aliases to avoid collisions with an operator's intermediate columns."""
    return [
        col(f"`{name.replace('`', '``')}`").alias(f"_stowed{index}")
        for index, name in enumerate(names)
    ]


def restore_passthrough_columns(
    names: Sequence[str], result_cols: Sequence[str] = ()
) -> list[Column]:
    """Restore the passthrough column names and append the result columns, which replace any with the same name."""
    passthrough_cols = [
        col(f"_stowed{index}").alias(name)
        for index, name in enumerate(names)
        if name.lower() not in result_cols
    ]
    return [*passthrough_cols, *map(col, result_cols)]
