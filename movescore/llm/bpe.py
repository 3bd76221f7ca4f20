"""Map-side byte-pair encoding (BPE) and decoding of whole documents.

Each pre-token starts as a doubly linked list of bytes. A priority queue yields the adjacent pair with the lowest merge
rank, and entries invalidated by earlier merges are skipped, so n bytes take O(n log n) time even for very long words.
"""

import json
from array import array
from collections.abc import Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from movescore.llm.arrays import to_list_array, sum_segments
from movescore.llm.columns import sanitize_text
from movescore.llm.pretokens import PreTokenizer, read_bytes, to_byte_level
from movescore.llm.tasks import WordCache, map_rows, broadcast_object

MERGED_SENTINEL = -1
UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def apply_merges(
    symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Merge adjacent symbols, lowest rank first and leftmost on ties. `merges` maps a pair to (rank, merged id)."""
    num_symbols = len(symbols)
    prev_idx = list(range(-1, num_symbols))
    next_idx = list(range(1, num_symbols + 1))
    heap = [
        (merges[pair][0], left, pair)
        for left, pair in enumerate(pairwise(symbols))
        if pair in merges
    ]
    heapify(heap)
    # The sentinel marks both the start (as index -1) and the end of the list, and never matches a merge.
    symbols = [*symbols, MERGED_SENTINEL]
    while heap:
        _, left, pair = heappop(heap)
        right = next_idx[left]
        if (symbols[left], symbols[right]) != pair:
            continue
        symbols[left], symbols[right] = merges[pair][1], MERGED_SENTINEL
        next_idx[left] = next_idx[right]
        prev_idx[next_idx[left]] = left
        for first, second in ((prev_idx[left], left), (left, next_idx[left])):
            if (pair := (symbols[first], symbols[second])) in merges:
                heappush(heap, (merges[pair][0], first, pair))
    return [symbol for symbol in symbols if symbol != MERGED_SENTINEL]


class BytePairCodec:
    """BPE encoder and decoder whose output matches the `tokenizers` library for the same tokenizer file."""

    def __init__(self, path: str):
        self.pretokenizer = PreTokenizer(path)
        tokenizer_config = json.loads(self.pretokenizer.definition)
        model = tokenizer_config["model"]
        decoder = tokenizer_config["decoder"]
        if model["type"] != "BPE" or any(
            model.get(option) for option in UNSUPPORTED_OPTIONS
        ):
            raise ValueError(f"{path} is no plain byte-pair model")
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(f"Unsupported decoder: {decoder}")
        self.restores_bytes = decoder is not None
        self.word_end = model["end_of_word_suffix"] or ""
        vocab = model["vocab"]
        self.letter_ids = {
            token: vocab[token]
            for token in vocab
            if len(token.removesuffix(self.word_end)) == 1
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            np.int32,
        )
        id_to_token = {token_id: token for token, token_id in vocab.items()}
        for token, token_id in self.pretokenizer.special_ids.items():
            id_to_token[token_id] = (
                to_byte_level(token) if self.restores_bytes else token
            )
        self.strings = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        get_packed_ids = self._packed_ids.__getitem__
        buffers = [
            b"".join(map(get_packed_ids, self.pretokenizer.split(text)))
            for text in texts.to_pylist()
        ]
        ids = np.frombuffer(b"".join(buffers), np.int32)
        return to_list_array(
            ids, np.array([len(buffer) // ids.itemsize for buffer in buffers])
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list by concatenating its tokens, separated by spaces if the tokenizer has no decoder."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self.strings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.strings)))
        )
        in_vocab = tokens.is_valid().to_numpy(zero_copy_only=False)
        token_lists = to_list_array(
            tokens.drop_null(),
            sum_segments(in_vocab, id_lists.value_lengths().fill_null(0).to_numpy()),
        )
        if not self.restores_bytes:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            map(read_bytes, pc.binary_join(token_lists, "").to_pylist()), pa.string()
        )

    @cached_property
    def _packed_ids(self) -> WordCache:
        special_ids = self.pretokenizer.special_ids
        char_ids = self.letter_ids
        word_suffix = self.word_end
        merges = {
            (left, right): (rank, merged)
            for rank, (left, right, merged) in enumerate(self.merges.tolist())
        }

        def encode_pretoken(pretoken: str) -> list[int]:
            if pretoken in special_ids:
                return [special_ids[pretoken]]
            chars = list(to_byte_level(pretoken))
            chars[-1] += word_suffix
            return apply_merges(
                [char_ids[char] for char in chars if char in char_ids], merges
            )

        return WordCache(
            lambda pretoken: array("i", encode_pretoken(pretoken)).tobytes()
        )


def encode(
    docs: DataFrame, tokenizer_file: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each row's full text, returning the `keep` columns and `token_ids`. Null or empty text yields no ids.

    No BOS or EOS token is added. Special token strings in the text are encoded as those special tokens.
    """
    codec = broadcast_object(docs.sparkSession, BytePairCodec(tokenizer_file))
    return map_rows(
        docs,
        [sanitize_text()],
        lambda texts: [codec.value.encode(texts)],
        "token_ids array<int>",
        keep,
    )


def decode(
    encoded_df: DataFrame, tokenizer_file: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode `token_ids`, returning the `keep` columns and `decoded`.

    Null lists decode to an empty string. Null and unknown ids are skipped.
    """
    codec = broadcast_object(encoded_df.sparkSession, BytePairCodec(tokenizer_file))
    return map_rows(
        encoded_df,
        [col("token_ids")],
        lambda ids: [codec.value.decode(ids)],
        "decoded string",
        keep,
    )


def encode_and_decode(
    docs: DataFrame, tokenizer_file: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Run `encode` and `decode` in a single Python pass, returning both `token_ids` and `decoded`."""
    codec = broadcast_object(docs.sparkSession, BytePairCodec(tokenizer_file))

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = codec.value.encode(texts)
        return [ids, codec.value.decode(ids)]

    return map_rows(
        docs,
        [sanitize_text()],
        round_trip,
        "token_ids array<int>, decoded string",
        keep,
    )
