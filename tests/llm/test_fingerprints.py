"""Tests for invertible paragraph sketches against direct paragraph comparison."""

from collections import Counter

import pytest

from movescore.llm.fingerprints import (
    Sketch,
    compare_fingerprints,
    fingerprint_documents,
    paragraph_digests,
)
from movescore.runtime import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import collect_by_key, get_physical_plan

VERSION_SCHEMA = "doc_id long, text string, new string"


def make_paragraphs(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def paragraph_similarity(old_text: str | None, new_text: str | None) -> float:
    old_counts, new_counts = (
        Counter(line.strip() for line in (text or "").splitlines() if line.strip())
        for text in (old_text, new_text)
    )
    return (
        (old_counts & new_counts).total() / (old_counts | new_counts).total()
        if old_counts or new_counts
        else 1.0
    )


def test_recovers_exact_diff_of_any_size(spark):
    pairs = [
        *(
            (
                make_paragraphs(range(300)),
                make_paragraphs(range(shift, 300 + shift // 2)),
            )
            for shift in range(0, 300, 3)
        ),
        *(
            (old_text, new_text)
            for old_text in EDGE_CASE_TEXTS
            for new_text in EDGE_CASE_TEXTS[:8]
        ),
        (make_paragraphs(range(20_000)), make_paragraphs(range(10_000, 30_000))),
        (make_paragraphs([1] * 50), make_paragraphs([1] * 48)),
    ]
    versions_df = create_local_dataframe(
        spark, [(doc_id, *pair) for doc_id, pair in enumerate(pairs)], VERSION_SCHEMA
    )
    result_df = fingerprint_documents(versions_df, ["new"])
    actual = collect_by_key(result_df, "doc_id")
    for doc_id, pair in enumerate(pairs):
        old_digests, new_digests = (set(paragraph_digests(text or "")) for text in pair)
        expected = {
            "likeness": paragraph_similarity(*pair),
            "removed": sorted(old_digests - new_digests),
            "added": sorted(new_digests - old_digests),
        }
        assert actual[doc_id]["new_change"] == expected
        assert (actual[doc_id]["fingerprint"] == actual[doc_id]["new_fingerprint"]) == (
            old_digests == new_digests
        )
    assert {len(row["fingerprint"]) for row in actual.values()} == {512}
    assert "Exchange" not in get_physical_plan(result_df)


def test_recovers_small_diff_in_long_text_from_stored_fingerprints(spark):
    rows = [
        (1, make_paragraphs(range(5_000)), make_paragraphs(range(1, 5_001))),
        (2, make_paragraphs(range(99)), make_paragraphs(range(99, 200))),
    ]
    fingerprints_df = fingerprint_documents(
        create_local_dataframe(spark, rows, VERSION_SCHEMA), ["new"]
    ).drop("new_change")
    fingerprints_df = fingerprints_df.union(
        fingerprints_df.filter("doc_id = 1").selectExpr("3", "fingerprint", "NULL")
    )
    changes = collect_by_key(
        compare_fingerprints(fingerprints_df, "fingerprint", "new_fingerprint"),
        "doc_id",
    )
    removed = paragraph_digests(make_paragraphs([0]))
    added = paragraph_digests(make_paragraphs([5_000]))
    assert changes[1]["change"] == {
        "likeness": 4_999 / 5_001,
        "removed": removed,
        "added": added,
    }
    assert changes[2]["change"] is changes[3]["change"] is None


def test_rejects_mismatched_fingerprint_widths():
    with pytest.raises(ValueError, match="same width"):
        Sketch.of([1], 8).change_to(Sketch.of([1], 16))
