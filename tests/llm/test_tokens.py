"""Tests for token counting and byte-pair encoding (BPE), using the `tokenizers` library as the reference."""

import hashlib
import json
import weakref
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from movescore.llm import bpe, queries
from movescore.llm.pretokens import PreTokenizer, tokenizer_path
from movescore.llm.tasks import BATCH_BYTES_CONFIG_KEY, WordCache
from movescore.llm.token_counts import (
    LengthTable,
    TokenCounter,
    count_tokens,
    build_length_table,
)
from movescore.runtime import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, read_rows
from tests.support import assert_same_rows, collect_by_key, get_physical_plan, records

BYTE_LEVEL = tokenizer_path(queries.COUNTING_TOKENIZER)
WORD_ENDS = tokenizer_path(queries.ENCODING_TOKENIZER)


@pytest.fixture(
    scope="module", params=[BYTE_LEVEL, WORD_ENDS], ids=["byte level", "word ends"]
)
def both(request):
    return bpe.BytePairCodec(request.param), Tokenizer.from_file(request.param)


def encode_with_reference(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_codec_matches_reference(codec_and_tokenizer, texts):
    codec, tokenizer = codec_and_tokenizer
    ids = codec.encode(pa.array(texts))
    expected = [encode_with_reference(tokenizer, text) for text in texts]
    assert [
        text
        for text, actual_ids, expected_ids in zip(texts, ids.to_pylist(), expected)
        if actual_ids != expected_ids
    ] == []
    assert codec.decode(ids).to_pylist() == [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in expected
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text(max_size=6)
        | st.sampled_from([" ", "  ", "\n", "'s", "'LL", "<|endoftext|>", "aaa", "12"])
    )
)
def test_codec_matches_reference_on_arbitrary_text(both, fragments):
    assert_codec_matches_reference(both, ["".join(fragments)])


def test_codec_matches_reference_on_all_fast_path_characters(both):
    fallback_pattern = both[0].pretokenizer.unsettled
    characters = [
        character
        for character in map(chr, range(0x20000))
        if not fallback_pattern.match(character)
    ]
    assert len(characters) > 50_000
    assert_codec_matches_reference(both, [f"a{c} 1{c}.{c}̣{c}" for c in characters])


def test_merges_apply_by_rank_then_left_to_right_and_skip_stale_pairs():
    merges = {(1, 1): (1, 5), (1, 2): (0, 6), (5, 6): (2, 7)}
    assert bpe.apply_merges([1, 1, 1], merges) == [5, 1]
    assert bpe.apply_merges([1, 1, 2], merges) == [1, 6]
    assert bpe.apply_merges([1, 1, 1, 2, 3], merges) == [7, 3]
    assert bpe.apply_merges([], merges) == []


def test_codec_matches_reference_across_word_separators(both):
    separators = [
        *" \t\n\v\f\r\x1c\x85\xa0\u2003",
        "  ",
        " \N{COMBINING ACUTE ACCENT}",
        "<|endoftext|>",
        " <|endoftext|> ",
    ]
    assert_codec_matches_reference(
        both,
        [
            "",
            " ",
            *(
                sep.join(["", "the", "The", "it's", "ΟΔΟΣ", "the", ""])
                for sep in separators
            ),
            "",
        ],
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_digests_and_counts_match_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected_digests = []
    expected_counts = []
    encoding_tokenizer = Tokenizer.from_file(WORD_ENDS)
    counting_tokenizer = Tokenizer.from_file(BYTE_LEVEL)
    for doc in read_rows(data_dir, "documents"):
        ids = encode_with_reference(encoding_tokenizer, doc["text"])
        n_tokens = len(encode_with_reference(counting_tokenizer, doc["text"]))
        expected_digests.append(
            {
                "doc_id": doc["doc_id"],
                "n_tokens": len(ids),
                "ids_sha256": hashlib.sha256(
                    " ".join(map(str, ids)).encode()
                ).hexdigest(),
                "decoded_sha256": hashlib.sha256(
                    encoding_tokenizer.decode(ids, skip_special_tokens=False).encode()
                ).hexdigest(),
            }
        )
        n_bytes = len((doc["text"] or "").encode())
        expected_counts.append(
            {
                "doc_id": doc["doc_id"],
                "n_bytes": n_bytes,
                "n_tokens": n_tokens,
                "over_limit": n_tokens > 512,
            }
        )
    assert_same_rows(records(queries.token_digests(spark, data_dir)), expected_digests)
    assert_same_rows(records(queries.token_counts(spark, data_dir)), expected_counts)


def test_byte_level_encoding_round_trips(spark):
    decoded = collect_by_key(
        bpe.decode(
            bpe.encode(make_documents(spark, enumerate(EDGE_CASE_TEXTS)), BYTE_LEVEL),
            BYTE_LEVEL,
        ),
        "doc_id",
    )
    assert [decoded[doc_id]["decoded"] for doc_id in range(len(EDGE_CASE_TEXTS))] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


def test_decode_skips_null_and_unknown_ids(spark):
    rows = [(1, None), (2, [None, -1, 64, 10**6]), (3, [127])]
    decoded = collect_by_key(
        bpe.decode(
            create_local_dataframe(spark, rows, "doc_id long, token_ids array<int>"),
            BYTE_LEVEL,
        ),
        "doc_id",
    )
    assert [decoded[doc_id]["decoded"] for doc_id in (1, 2, 3)] == [
        "",
        "a",
        "\N{REPLACEMENT CHARACTER}",
    ]


def test_rejects_unsupported_normalizer(tmp_path):
    config = json.loads(Path(BYTE_LEVEL).read_text()) | {"normalizer": {"type": "NFKD"}}
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="Unsupported normalizer"):
        PreTokenizer(str(tmp_path / "other.json"))


def test_length_table_matches_only_stored_short_keys():
    keys = [f" w{number}" for number in range(5_000)] + [
        "a\0",
        "é" * 7,
        "x" * 15,
        "y" * 16,
    ]
    lengths = np.arange(len(keys)) % 9 + 1
    table = LengthTable(pa.array(keys), lengths)
    assert table.look_up(pa.array(keys)).tolist() == [*lengths[:-1], 0]
    assert not table.look_up(
        pa.array(["a", "a\0\0", "x" * 14, "x" * 16, " w5000"])
    ).any()


def test_length_table_contains_most_frequent_pretokens(spark):
    docs_df = make_documents(
        spark, [(doc_id, f" often often rare{doc_id}") for doc_id in range(30)]
    )
    table = build_length_table(docs_df, PreTokenizer(BYTE_LEVEL), entries=1)
    assert table.look_up(pa.array([" often", " rare"])).tolist() == [1, 0]


def test_counts_are_independent_of_length_table_size(spark, small_dir):
    docs_df = queries.read_table(spark, small_dir, "documents")
    assert collect_by_key(
        count_tokens(docs_df, BYTE_LEVEL, table_entries=0), "doc_id"
    ) == collect_by_key(count_tokens(docs_df, BYTE_LEVEL), "doc_id")


def test_word_cache_respects_capacity_and_key_length_limits():
    cache = WordCache(len, capacity=10)
    assert [cache["x" * size] for size in range(200)] == list(range(200))
    assert len(cache) <= 10 and max(map(len, cache)) <= 64 and "x" in cache


def test_cache_does_not_create_reference_cycle_with_owner():
    codec = bpe.BytePairCodec(BYTE_LEVEL)
    empty_keys = pa.array([], pa.string())
    counter = TokenCounter(codec.pretokenizer, LengthTable(empty_keys, np.array([])))
    assert (
        len(codec.encode(pa.array(["some words"]))[0])
        == counter.count(pa.array(["some words"]))[0]
    )
    weak_refs = [weakref.ref(codec), weakref.ref(counter)]
    del codec, counter
    assert [ref() for ref in weak_refs] == [None, None]


def test_encode_preserves_session_batch_size_config(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "1k")
    bpe.encode(make_documents(session, []), BYTE_LEVEL)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "1k"


@pytest.mark.parametrize("query", [queries.token_counts, queries.token_digests])
def test_query_plan_has_no_shuffle(spark, small_dir, query):
    assert "Exchange" not in get_physical_plan(query(spark, small_dir))
