"""Parse dates, labels and codes from raw input strings. Malformed values yield null instead of raising.

Spark's casts also accept signed or longer years and control characters, so the format is validated
first. Common formats take a fast path of simple comparisons; only the rare remaining values need a regex match.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, trim, upper, when

_DATE_PATTERN = r"(?s)\A\s*(?!0000)\d{4}(?:-\d\d?(?:-\d\d?(?:[ T].*)?)?)?\s*\z"
_INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"


def read_date(column: str) -> Column:
    """Parse a valid year-month-day date. A missing month or day defaults to 1, and any time part is ignored."""
    text = f"string(`{column}`)"
    is_iso_date = f"""octet_length({text}) = 10 AND {text} >= '1' AND instr({text}, '-') = 5
        AND substr({text}, 10) >= '0' AND substr({text}, 10) <= '9'"""
    return expr(
        f"CASE WHEN {is_iso_date} OR {text} RLIKE r'{_DATE_PATTERN}' THEN try_cast({text} AS date) END"
    )


def read_integer(column: str) -> Column:
    """Parse a 32-bit integer from ASCII digits with an optional sign."""
    text = f"string(`{column}`)"
    return expr(f"""CASE WHEN {text} = '0' THEN 0 WHEN {text} = '1' THEN 1
        WHEN {text} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({text} AS int) END""")


def normalize_code(column: str) -> Column:
    """Trim and uppercase a material, batch or site code. Empty codes yield null."""
    trimmed = trim(column)
    return when(trimmed != "", upper(trimmed))
