"""Vectorized NumPy and Arrow helpers for processing batches of text within a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
SPLITMIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * SPLITMIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * SPLITMIX_MULTIPLIER_2
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def get_segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given the segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def sum_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def split_words(texts: pa.Array, ascii_only: bool) -> tuple[pa.Array, np.ndarray]:
    """Lowercase and split texts on whitespace, returning the flattened words and the word count per text.

    With `ascii_only`, only A to Z are lowercased and only ASCII whitespace separates words.
    """
    if ascii_only:
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    else:
        # Trim first: trailing whitespace makes Arrow's splitter read past the end of the string.
        word_lists = pc.utf8_split_whitespace(
            pc.utf8_rtrim_whitespace(pc.utf8_lower(texts))
        )
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word).cast(pa.string()), sum_segments(
        is_word, word_lists.value_lengths().to_numpy()
    )
