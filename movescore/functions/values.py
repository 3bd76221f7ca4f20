"""Column expression helpers for numbers, timestamps and literals."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    expr,
    floor,
    lit,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400


def is_finite(*columns: str) -> Column:
    """Check that none of the columns is null, NaN or infinite. The result is never null."""
    predicate = " AND ".join(
        f"abs(double(`{column}`)) < double('inf')" for column in columns
    )
    return expr(f"coalesce({predicate}, false)")


def utc_day(column: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(column) / SECONDS_PER_DAY).cast("int")
    )


def sum_if(condition: Column, column: str) -> Column:
    """Sum a column over the rows that match a condition, returning 0 if none match."""
    return F.sum(when(condition, col(column)).otherwise(0))


def in_group(keys: Sequence[str], group_values: tuple) -> Column:
    """Check whether the row's key columns equal `group_values`."""
    return reduce(
        and_,
        (col(key) == lit(value) for key, value in zip(keys, group_values, strict=True)),
    )


def doubles(numbers: Iterable[float]) -> Column:
    """Build an array literal of finite doubles in one JVM call instead of several per element."""
    return expr(
        f"cast(array({', '.join(f'{number}D' for number in numbers)}) AS array<double>)"
    )


def explode_constants(constants: Iterable) -> Column:
    """Explode a small list of constants, repeating each row once per value."""
    return explode(lit(list(constants)))


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in `select` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]
