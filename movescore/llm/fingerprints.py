"""Subtractable document fingerprints based on invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011).

Each paragraph's digest is inserted into three cells of a small table. Subtracting the tables of two versions cancels
their shared paragraphs, regardless of document length, and peeling the difference recovers the digests of those that
differ. If there are too many to decode, both versions are sketched again with a wider table. No shuffle is needed.
"""

from __future__ import annotations

import base64
import struct
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from operator import sub, xor
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_type

from movescore.llm.columns import sanitize_text
from movescore.llm.tasks import map_rows

# The table has one row per hash function. 24 cells almost always decode up to 6 differences, and usually up to 12.
SKETCH_ROWS = 3
FINGERPRINT_WIDTH = 8
WIDTH_GROWTH_FACTOR = 4
LOW_32_BITS = 0xFFFFFFFF
CHANGE_TYPE = pa.struct(
    {
        "likeness": pa.float64(),
        "removed": pa.list_(pa.int64()),
        "added": pa.list_(pa.int64()),
    }
)


class Change(NamedTuple):
    """The paragraph-level Jaccard similarity of two versions, and the digests of the removed and added paragraphs."""

    likeness: float
    removed: list[int]
    added: list[int]


def paragraph_digests(text: str) -> list[int]:
    """Return one digest per trimmed, non-blank line. Each occurrence of a repeated paragraph gets a distinct digest."""
    paragraph_counts = Counter(filter(None, map(str.strip, text.splitlines())))
    return [
        xxhash.xxh3_64_intdigest(paragraph.encode(), occurrence) >> 1
        for paragraph, count in paragraph_counts.items()
        for occurrence in range(count)
    ]


@dataclass
class Sketch:
    """An invertible Bloom lookup table. Each cell stores a count, the XOR of its digests and the XOR of their checksums."""

    counts: list[int]
    digests: list[int]
    checks: list[int]

    @classmethod
    def of(cls, digests: Iterable[int], width: int = FINGERPRINT_WIDTH) -> Sketch:
        """Build a sketch of the digests with `width` cells per row."""
        sketch = cls(*([0] * (SKETCH_ROWS * width) for _ in range(3)))
        for digest in digests:
            sketch._add(digest, 1)
        return sketch

    @classmethod
    def parse(cls, fingerprint: str) -> Sketch:
        """Deserialize a sketch from the output of `fingerprint`."""
        return cls(
            *map(list, zip(*struct.iter_unpack("<IQI", base64.b64decode(fingerprint))))
        )

    def fingerprint(self) -> str:
        """Serialize the sketch as a base64 string."""
        cells = (
            struct.pack("<IQI", *cell)
            for cell in zip(self.counts, self.digests, self.checks)
        )
        return base64.b64encode(b"".join(cells)).decode()

    def change_to(self, other: Sketch) -> Change | None:
        """Subtract `other` and decode the difference by peeling. Return None if it exceeds the sketch's capacity."""
        if len(self.counts) != len(other.counts):
            raise ValueError("Only fingerprints of the same width can be compared")
        diff = Sketch(
            list(map(sub, self.counts, other.counts)),
            list(map(xor, self.digests, other.digests)),
            list(map(xor, self.checks, other.checks)),
        )
        decoded = {1: [], -1: []}
        pending_cells = list(range(len(diff.counts)))
        # Each valid peel permanently empties a cell. The bound guarantees termination if a checksum matches by chance.
        while pending_cells and len(decoded[1]) + len(decoded[-1]) < len(diff.counts):
            cell = pending_cells.pop()
            sign = diff.counts[cell]
            digest = diff.digests[cell]
            if (
                sign in decoded
                and diff.checks[cell] == diff._hash(digest) & LOW_32_BITS
            ):
                decoded[sign].append(digest)
                pending_cells += diff._add(digest, -sign)
        if any(diff.counts) or any(diff.digests):
            return None
        removed = sorted(decoded[1])
        added = sorted(decoded[-1])
        old_count = sum(self.counts) // SKETCH_ROWS
        return Change(
            (
                (old_count - len(removed)) / (old_count + len(added))
                if old_count or added
                else 1.0
            ),
            removed,
            added,
        )

    def _hash(self, digest: int) -> int:
        """Return 32 bits each for the checksum and every row's cell. Seeded by table size, so resizing rehashes."""
        return xxhash.xxh3_128_intdigest(digest.to_bytes(8), len(self.counts))

    def _add(self, digest: int, sign: int) -> list[int]:
        bits = self._hash(digest)
        width = len(self.counts) // SKETCH_ROWS
        checksum, cells = bits & LOW_32_BITS, []
        for row_start in range(0, SKETCH_ROWS * width, width):
            bits >>= 32
            cell = row_start + (bits & LOW_32_BITS) % width
            self.counts[cell] += sign
            self.digests[cell] ^= digest
            self.checks[cell] ^= checksum
            cells.append(cell)
        return cells


def fingerprint_documents(
    docs: DataFrame,
    version_cols: Sequence[str] = (),
    width: int = FINGERPRINT_WIDTH,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns and the `fingerprint` of each row's full text, plus diffs against other versions.

    Each text column in `version_cols` adds `<name>_fingerprint` and `<name>_change`, the `Change` from `text` to
    that version. Null, empty and blank texts have no paragraphs and compare as equal. Paragraph order is ignored,
    and identical texts have identical fingerprints.
    """
    if width < 1:
        raise ValueError("The width must be at least 1")

    def fingerprint_batch(*columns: pa.Array) -> list[pa.Array]:
        digests = [list(map(paragraph_digests, texts.to_pylist())) for texts in columns]
        sketches = [
            [Sketch.of(doc_digests, width) for doc_digests in column]
            for column in digests
        ]
        results = []
        for index, column in enumerate(sketches):
            results.append(
                pa.array([sketch.fingerprint() for sketch in column], pa.string())
            )
            if index:
                pairs = zip(sketches[0], column, digests[0], digests[index])
                changes = [
                    old.change_to(new) or _retry_with_wider_sketch(*digest_lists, width)
                    for old, new, *digest_lists in pairs
                ]
                results.append(pa.array(changes, CHANGE_TYPE))
        return results

    change_ddl = from_arrow_type(CHANGE_TYPE).simpleString()
    result_fields = [
        "fingerprint string",
        *(
            f"`{name}_fingerprint` string, `{name}_change` {change_ddl}"
            for name in version_cols
        ),
    ]
    return map_rows(
        docs,
        [sanitize_text(name) for name in ("text", *version_cols)],
        fingerprint_batch,
        ", ".join(result_fields),
        keep,
    )


def compare_fingerprints(
    df: DataFrame, old_col: str, new_col: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns and the `change` between two stored fingerprint columns, without reading the texts.

    `change` is null if either fingerprint is null, or if the difference is too large to decode without a wider sketch.
    """

    def compare_batch(
        old_fingerprints: pa.Array, new_fingerprints: pa.Array
    ) -> list[pa.Array]:
        pairs = zip(old_fingerprints.to_pylist(), new_fingerprints.to_pylist())
        return [
            pa.array(
                [
                    Sketch.parse(a).change_to(Sketch.parse(b)) if a and b else None
                    for a, b in pairs
                ],
                CHANGE_TYPE,
            )
        ]

    return map_rows(
        df,
        [col(old_col), col(new_col)],
        compare_batch,
        f"change {from_arrow_type(CHANGE_TYPE).simpleString()}",
        keep,
    )


def _retry_with_wider_sketch(
    old_digests: list[int], new_digests: list[int], width: int
) -> Change:
    change = None
    while change is None:
        width = max(
            WIDTH_GROWTH_FACTOR * width, abs(len(old_digests) - len(new_digests))
        )
        change = Sketch.of(old_digests, width).change_to(Sketch.of(new_digests, width))
    return change
