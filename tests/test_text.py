"""Dates, labels and codes are parsed according to the documented rules. The malformed inputs are synthetic."""

import random
import re
from datetime import date

import pytest

from movescore.functions.text import normalize_code, read_date, read_integer
from movescore.runtime import create_local_dataframe
from tests.support import records

WHITESPACE = " \t\n\r\f\v"
DATES = [
    "2024-02-29",
    "2023-02-29",
    "2024-3-1",
    "2024-3-01",
    "2024-12",
    "2024",
    "0001-01-01",
    "2024-01-31T23:59+14",
]
NOISE_CHARS = ["", *"0139-+ T.\t\n\x00\x1f\x7f\xa0１x"]
LABELS = ["0", "1", "-1", "+007", "2147483647", "-2147483648", "2147483648", "1.0", ""]


def plain_date(text: str) -> date | None:
    match = re.fullmatch(
        r"([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[ T].*)?)?)?",
        text.strip(WHITESPACE),
        re.DOTALL,
    )
    try:
        return match and date(*(int(part or 1) for part in match.groups()))
    except ValueError:
        return None


def plain_integer(text: str) -> int | None:
    is_number = re.fullmatch("[+-]?[0-9]+", text.strip(WHITESPACE))
    return int(text) if is_number and -(2**31) <= int(text) < 2**31 else None


def fuzz_texts(texts: list[str], count: int) -> list[str]:
    """Return the input strings plus variants with up to three characters inserted, deleted or replaced."""
    rng, variants = random.Random(1), set(texts)
    for _ in range(count):
        text = rng.choice(texts)
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(NOISE_CHARS)
                + text[position + rng.randint(0, 1) :]
            )
        variants.add(text)
    return sorted(variants)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("read", "plain", "texts"),
    [(read_date, plain_date, DATES), (read_integer, plain_integer, LABELS)],
)
def test_parser_matches_reference_on_fuzzed_input(spark, ansi, read, plain, texts):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    df = create_local_dataframe(
        session, [(text,) for text in fuzz_texts(texts, 60_000)], "text string"
    )
    parsed_rows = records(df.withColumn("value", read("text")))
    assert [row for row in parsed_rows if row["value"] != plain(row["text"])] == []


def test_normalize_code_uppercases_and_trims_only_spaces(spark):
    df = create_local_dataframe(
        spark, [(" dc1  ",), ("dc1\t",), ("é",), ("  ",), (None,)], "text string"
    )
    assert [row[0] for row in df.select(normalize_code("text")).collect()] == [
        "DC1",
        "DC1\t",
        "É",
        None,
        None,
    ]
