"""Exact per-document token counts, computed without shuffling pre-tokens.

A text's token count is the sum of its pre-tokens' counts. Each task uses a two-tier lookup: a compact broadcast hash
table of the corpus's frequent pre-tokens, then a per-worker cache that encodes the pre-token on a miss.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from movescore.llm.arrays import sum_segments, hash_uint64
from movescore.llm.columns import sanitize_text
from movescore.llm.pretokens import PreTokenizer, to_byte_level
from movescore.llm.tasks import WordCache, map_rows, map_slices, broadcast_object

KEY_BYTES = 16
TABLE_ENTRIES = 1 << 17
SAMPLE_DOCUMENTS = 5_000
CANDIDATES_PER_DOCUMENT = 100


class LengthTable:
    """An open-addressing hash table mapping pre-tokens shorter than 16 bytes to their token counts.

    Each 17-byte slot stores the full pre-token, so hash collisions cannot cause false positives.
    """

    def __init__(self, pretokens: pa.Array, lengths: np.ndarray):
        self.size = 1 << (2 * len(pretokens)).bit_length()
        self.keys, self.lengths = np.zeros((self.size, 2), np.uint64), np.zeros(
            self.size, np.uint8
        )
        keys, pending, slots = self._locate(pretokens)
        while len(pending):
            _, to_insert = np.unique(slots, return_index=True)
            to_insert = to_insert[self.lengths[slots[to_insert]] == 0]
            self.keys[slots[to_insert]] = keys[pending[to_insert]]
            self.lengths[slots[to_insert]] = lengths[pending[to_insert]]
            pending = np.delete(pending, to_insert)
            slots = (np.delete(slots, to_insert) + 1) % self.size

    def look_up(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        lengths = np.zeros(len(pretokens), np.int64)
        keys, pending, slots = self._locate(pretokens)
        while len(pending):
            hit = (self.keys[slots] == keys[pending]).all(axis=1)
            lengths[pending[hit]] = self.lengths[slots[hit]]
            keep_probing = ~hit & (self.lengths[slots] > 0)
            pending = pending[keep_probing]
            slots = (slots[keep_probing] + 1) % self.size
        return lengths

    def _locate(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the keys (padded bytes plus length), the indices of pre-tokens that fit, and their initial slots."""
        byte_lengths = pc.binary_length(pretokens).to_numpy()
        padded = (
            pretokens.cast(pa.binary())
            .to_numpy(zero_copy_only=False)
            .astype(f"S{KEY_BYTES}")
        )
        padded.view(np.uint8)[KEY_BYTES - 1 :: KEY_BYTES] = np.minimum(
            byte_lengths, KEY_BYTES
        )
        keys = padded.view(np.uint64).reshape(-1, 2)
        short_idx = np.flatnonzero(byte_lengths < KEY_BYTES)
        return (
            keys,
            short_idx,
            hash_uint64(hash_uint64(keys[short_idx, 0]) + keys[short_idx, 1])
            % self.size,
        )


class TokenCounter:
    """Counts tokens using the table of frequent pre-tokens, falling back to a per-worker cache."""

    def __init__(self, pretokenizer: PreTokenizer, length_table: LengthTable):
        self.pretokenizer = pretokenizer
        self.frequent = length_table

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        split_texts = [self.pretokenizer.split(text) for text in texts.to_pylist()]
        pretokens = pa.array(
            list(chain.from_iterable(split_texts)), pa.string()
        ).dictionary_encode()
        lengths = self.frequent.look_up(pretokens.dictionary)
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = [
            self._cache[pretoken]
            for pretoken in pretokens.dictionary.take(misses).to_pylist()
        ]
        return sum_segments(
            lengths[pretokens.indices.to_numpy()],
            np.array([len(text) for text in split_texts]),
        )

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(partial(_encoded_length, self.pretokenizer))


def _encoded_length(pretokenizer: PreTokenizer, pretoken: str) -> int:
    if pretoken in pretokenizer.special_ids:
        return 1
    return len(pretokenizer.library.model.tokenize(to_byte_level(pretoken)))


def build_length_table(
    docs: DataFrame, pretokenizer: PreTokenizer, entries: int = TABLE_ENTRIES
) -> LengthTable:
    """Build a lookup table of the corpus's most frequent pre-tokens. Its contents affect speed, never the counts.

    Tasks emit the most frequent pre-tokens in a random sample of about `SAMPLE_DOCUMENTS` documents, at most
    `CANDIDATES_PER_DOCUMENT` per document, which bounds the data collected to the driver.
    """
    pretokenizer_bc = broadcast_object(docs.sparkSession, pretokenizer)

    def find_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pretoken_counts, max_candidates = Counter(), 0
        for batch in batches:
            pretoken_counts.update(
                chain.from_iterable(
                    map(pretokenizer_bc.value.split, batch[0].to_pylist())
                )
            )
            max_candidates += CANDIDATES_PER_DOCUMENT * batch.num_rows
        if candidates := pretoken_counts.most_common(min(max_candidates, entries)):
            pretokens, frequencies = zip(*candidates)
            lengths = [
                _encoded_length(pretokenizer_bc.value, pretoken)
                for pretoken in pretokens
            ]
            yield pa.record_batch(
                {"pretoken": pretokens, "length": lengths, "times": frequencies}
            )

    sample_df = docs.sample(
        min(1.0, SAMPLE_DOCUMENTS / max(docs.count(), 1)), seed=0
    ).select(sanitize_text().alias("text"))
    candidates = map_slices(
        sample_df, find_candidates, "pretoken string, length long, times long"
    ).toArrow()
    totals = candidates.group_by(["pretoken", "length"], use_threads=False).aggregate(
        [("times", "sum")]
    )
    most_frequent = totals.sort_by([("times_sum", "descending")]).slice(0, entries)
    return LengthTable(
        most_frequent["pretoken"].combine_chunks(), most_frequent["length"].to_numpy()
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    table_entries: int = TABLE_ENTRIES,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns and `n_tokens`, the token count of each row's full text (0 if null or empty).

    BOS and EOS tokens are not added. A special token that appears literally in the text counts as one token.
    """
    pretokenizer = PreTokenizer(tokenizer_file)
    counter_bc = broadcast_object(
        docs.sparkSession,
        TokenCounter(
            pretokenizer, build_length_table(docs, pretokenizer, table_entries)
        ),
    )
    return map_rows(
        docs,
        [sanitize_text()],
        lambda texts: [pa.array(counter_bc.value.count(texts))],
        "n_tokens long",
        keep,
    )
