"""Score documents with a class-based bigram model (Brown et al., 1992).

    P(word | previous word) = P(word's class | previous word's class) * P(word | word's class)

Texts are split on ASCII whitespace, A-Z are lowercased, and one end token is appended to each text. Every training
token is counted, and every word keeps its own count. Classes come from exchange clustering over the full vocabulary.
Words that occur more than once are assigned individually, based on their contexts. Singletons (words seen once) are
grouped by suffix, and each group's class is also used for unseen words. Transitions use Witten-Bell smoothing, and
emissions use add-one smoothing with one unseen word per suffix bucket.

The vocabulary, bigrams and classes stay in Spark tables. The most frequent words are broadcast; the rest are joined.
"""

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    desc,
    floor,
    from_json,
    get,
    inline,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    row_number,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from movescore.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    sum_segments,
    split_words,
)
from movescore.llm.columns import (
    restore_passthrough_columns,
    alias_passthrough_columns,
    sanitize_text,
)
from movescore.llm.tasks import map_rows, map_slices, broadcast_object
from movescore.llm.word_classes import BOUNDARY_ID, exchange_classes
from movescore.llm.word_exchange import (
    BLOCK_SCHEMA,
    TOKENS_PER_BLOCK,
    BigramTable,
    pack_bigrams,
)
from movescore.operators.skew import join_salted
from movescore.runtime import create_local_dataframe, scratch_table

# Words never contain whitespace, so none can collide with the end token.
END_TOKEN = "\n"
SUFFIX_LENGTH = 2
# Work per distinct word is repeated for every slice, so slices are larger here than elsewhere.
SLICE_BYTES = 6 << 20
COUNT_BINS_PER_DOUBLING = 16
# Sentinel for the unit ID or class of a word that is not in the broadcast vocabulary.
MISSING = -1
RARE_TOKEN_SCHEMA = "word string, previous string, before long, after long"
SCORE_COLUMNS = ["n_tokens", "n_known", "base_score", "score", "perplexity"]


@dataclass(frozen=True)
class ModelSize:
    """The number of classes and suffix buckets, and the maximum number of words to broadcast.

    The `seed_words` most frequent words are clustered first, only to initialize clustering of the full vocabulary.
    """

    classes: int = 64
    seed_words: int = 1_536
    ending_groups: int = 512
    broadcast_words: int = 500_000

    def __post_init__(self) -> None:
        if (
            self.classes < 2
            or self.ending_groups < 1
            or min(self.seed_words, self.broadcast_words) < 0
        ):
            raise ValueError(
                f"A model needs two classes and one group of endings: {self}"
            )


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. `vocabulary` has one row per `word`, with its `count` and `word_class`.

    `ending_classes` gives the class of unseen words by suffix bucket. `class_mass` holds the emission denominators.
    """

    vocabulary: DataFrame
    tokens: int
    distinct_tokens: int
    frequent: pa.Table
    ending_classes: np.ndarray
    transitions: np.ndarray
    class_mass: np.ndarray


def fit_class_model(docs: DataFrame, size: ModelSize = ModelSize()) -> ClassModel:
    """Fit a model on the full text of every document, including duplicates.

    A null text counts as a single end token. Empty input gives an uninformative model.
    """
    texts = docs.select(sanitize_text().alias("text"))
    partial_counts = map_slices(
        texts, _count_words, "word string, count long", SLICE_BYTES
    )
    counts = scratch_table(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "counts"
    )
    num_tokens, vocab_size = counts.agg(
        zeroifnull(F.sum("count")), F.count("*")
    ).first()

    blocks = num_tokens // TOKENS_PER_BLOCK + 1
    words = scratch_table(_with_unit_ids(counts, size.ending_groups, blocks), "units")
    top_words = _get_top_words(words, size.broadcast_words)
    bigrams = _count_bigrams(texts, words, top_words, blocks)
    unit_classes, pair_counts = bigrams.exchange(
        _initialize_classes(words, top_words, bigrams, size), size.classes
    )

    # Suffix buckets with no training words still need a default class.
    suffix_classes = 1 + np.arange(size.ending_groups) % (size.classes - 1)
    is_suffix_unit = col("unit").between(1, size.ending_groups)
    for unit, word_class in unit_classes.filter(is_suffix_unit).collect():
        suffix_classes[unit - 1] = word_class
    singletons = words.filter(is_suffix_unit).withColumn(
        "word_class", _get_suffix_class("word", suffix_classes)
    )
    ungrouped_words = words.filter(~is_suffix_unit).join(unit_classes, "unit")
    vocabulary = scratch_table(
        ungrouped_words.unionByName(singletons).drop("unit"), "vocabulary"
    )

    # Add-one smoothing: one extra count for each word, the end token and each suffix bucket's unseen word.
    class_mass = pair_counts.sum(axis=1) + np.bincount(
        [BOUNDARY_ID, *suffix_classes], minlength=size.classes
    )
    for word_class, count in (
        vocabulary.filter(col("word") != END_TOKEN)
        .groupBy("word_class")
        .count()
        .collect()
    ):
        class_mass[word_class] += count
    num_successors = np.maximum((pair_counts > 0).sum(axis=1, keepdims=True), 1)
    transitions = (pair_counts + num_successors * class_mass / class_mass.sum()) / (
        pair_counts.sum(axis=1, keepdims=True) + num_successors
    )
    top_words = _get_top_words(vocabulary, size.broadcast_words)
    return ClassModel(
        vocabulary,
        num_tokens,
        vocab_size,
        top_words,
        suffix_classes,
        transitions,
        class_mass,
    )


def score_documents(
    docs: DataFrame, model: ClassModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score each row's full text and return the `keep` columns plus five score columns.

    `n_tokens` includes the end token, so it is 1 for a null or empty text. `n_known` counts tokens seen in training.
    `score` is the text's log10 probability under the model, and `perplexity` is derived from it. `base_score` is the
    log10 probability under an add-one unigram model, a baseline for measuring the gain from word classes.
    """
    rows = docs.select(*alias_passthrough_columns(keep), "text")
    partial_scores = _score_frequent_tokens(rows, model, rows.columns[:-1]).withColumn(
        "row", monotonically_increasing_id()
    )
    partial_scores = scratch_table(partial_scores, "scores")
    rare_tokens = partial_scores.select("row", inline("rare"))
    joined_tokens = _join_word_values(
        rare_tokens, model.vocabulary.withColumnRenamed("word_class", "own")
    )
    log_transitions = _array_literal(_compute_log_transitions(model).ravel())
    num_classes = len(model.class_mass)
    word_class = coalesce("own", _get_suffix_class("word", model.ending_classes))
    prev_class = coalesce("before", _get_suffix_class("previous", model.ending_classes))
    outgoing_score = when(
        col("after") != MISSING,
        get(log_transitions, (word_class * num_classes + col("after")).cast("int")),
    )
    rare_scores = joined_tokens.groupBy("row").agg(
        F.count("count").alias("rare_known"),
        F.sum(log10(col("count") + 1)).alias("rare_log_counts"),
        F.sum(
            get(log_transitions, (prev_class * num_classes + word_class).cast("int"))
            + zeroifnull(outgoing_score)
        ).alias("rare_log_classes"),
    )
    log_counts = col("log_counts") + zeroifnull("rare_log_counts")
    scored = (
        partial_scores.drop("rare")
        .join(rare_scores, "row", "left")
        .withColumns(
            {
                "n_known": col("known") + zeroifnull("rare_known"),
                "base_score": log_counts
                - col("n_tokens")
                * math.log10(model.tokens + model.distinct_tokens + 1),
                "score": log_counts
                + col("log_classes")
                + zeroifnull("rare_log_classes"),
            }
        )
    )
    perplexity = F.pow(lit(10.0), -col("score") / col("n_tokens"))
    return scored.withColumn("perplexity", perplexity).select(
        *restore_passthrough_columns(keep, SCORE_COLUMNS)
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, the token sequence as indices into them, and the token count of each text."""
    words, counts = split_words(texts, ascii_only=True)
    words = words.dictionary_encode()
    indices = np.insert(
        words.indices.to_numpy(), np.cumsum(counts), len(words.dictionary)
    )
    return (
        pa.concat_arrays([words.dictionary, pa.array([END_TOKEN])]),
        indices,
        counts + 1,
    )


def _lag_values(values: np.ndarray) -> np.ndarray:
    """Return the unit ID or class preceding each token. A text's first token follows the previous text's end token."""
    return np.concatenate([[BOUNDARY_ID], values[:-1]])


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distinct_tokens, indices, _ = _tokenize(batch["text"])
        yield pa.record_batch({"word": distinct_tokens, "count": np.bincount(indices)})


def _get_top_words(vocabulary: DataFrame, max_words: int) -> pa.Table:
    """Return the end token and up to `max_words` words, most frequent first. A count histogram sets the cutoff."""
    binned = vocabulary.withColumn(
        "step", floor(log2("count") * COUNT_BINS_PER_DOUBLING)
    )
    min_bin, num_words = math.inf, 0
    for count_bin, count in sorted(
        binned.groupBy("step").count().collect(), reverse=True
    ):
        num_words += count
        if num_words <= max_words:
            min_bin = count_bin
    top_words = (
        binned.filter((col("step") >= min_bin) | (col("word") == END_TOKEN))
        .drop("step")
        .toArrow()
    )
    return top_words.sort_by([("count", "descending"), ("word", "ascending")])


def _array_literal(values: np.ndarray) -> Column:
    element_type = "double" if values.dtype.kind == "f" else "long"
    return from_json(lit(json.dumps(values.tolist())), f"array<{element_type}>")


def _suffix_bucket(word_col: str, num_buckets: int) -> Column:
    return crc32(substring(word_col, -SUFFIX_LENGTH, SUFFIX_LENGTH)) % num_buckets


def _get_suffix_class(word_col: str, suffix_classes: np.ndarray) -> Column:
    return get(
        _array_literal(suffix_classes),
        _suffix_bucket(word_col, len(suffix_classes)).cast("int"),
    )


def _with_unit_ids(counts: DataFrame, num_buckets: int, blocks: int) -> DataFrame:
    """Assign IDs to the clustering units: the end token, the suffix buckets, then each word seen more than once."""
    is_end_token = col("word") == END_TOKEN
    is_repeated = ~is_end_token & (col("count") > 1)
    block = pmod(xxhash64("word"), lit(blocks))
    rank = (
        row_number()
        .over(Window.partitionBy(block).orderBy(desc("count"), "word"))
        .cast("long")
    )
    repeated_words = counts.filter(is_repeated).withColumn(
        "unit", (num_buckets // blocks + rank) * blocks + block
    )
    reserved_unit = when(is_end_token, BOUNDARY_ID).otherwise(
        1 + _suffix_bucket("word", num_buckets)
    )
    return repeated_words.union(
        counts.filter(~is_repeated).withColumn("unit", reserved_unit)
    )


def _initialize_classes(
    words: DataFrame, top_words: pa.Table, bigrams: BigramTable, size: ModelSize
) -> DataFrame:
    """Compute initial classes by clustering the seed words and suffix buckets, then assigning the rest by suffix."""
    top_units = top_words.filter(pc.field("unit") > size.ending_groups)["unit"][
        : size.seed_words
    ]
    seed_units = np.union1d(np.arange(1 + size.ending_groups), top_units.to_numpy())
    classes = exchange_classes(bigrams.among(seed_units), size.classes)
    seed_classes = create_local_dataframe(
        words.sparkSession,
        zip(seed_units.tolist(), classes.tolist()),
        "unit long, word_class long",
    )
    remaining_words = words.filter(col("unit") > size.ending_groups).join(
        F.broadcast(seed_classes), "unit", "anti"
    )
    return seed_classes.union(
        remaining_words.select(
            "unit", _get_suffix_class("word", classes[1 : 1 + size.ending_groups])
        )
    )


def _extract_rare_tokens(
    distinct_tokens: pa.Array, indices: np.ndarray, values: np.ndarray
) -> pa.StructArray:
    """Return the tokens whose unit ID or class is missing, along with the values of the adjacent tokens.

    The previous word is included only if its value is also missing.
    """
    positions = np.flatnonzero(values == MISSING)
    prev_values = _lag_values(values)[positions]
    prev_words = distinct_tokens.take(
        pa.array(indices[positions - 1], mask=prev_values != MISSING)
    )
    fields = {
        "word": distinct_tokens.take(indices[positions]),
        "previous": prev_words,
        "before": prev_values,
        "after": values[positions + 1],
    }
    return pa.record_batch(fields).to_struct_array()


def _join_word_values(tokens: DataFrame, words: DataFrame) -> DataFrame:
    """Join `_extract_rare_tokens` output to each word's `own` value and fill in `before`. Unseen words get nulls."""
    prev_lookup = words.select(
        col("word").alias("previous"), col("own").alias("before")
    )
    resolved = join_salted(
        tokens.filter(col("before") == MISSING).drop("before"),
        prev_lookup,
        ["previous"],
    )
    filled = tokens.filter(col("before") != MISSING).unionByName(resolved)
    return join_salted(filled, words, ["word"], keys_like=tokens)


def _find_word_indices(distinct_tokens: pa.Array, words: pa.ChunkedArray) -> pa.Array:
    """Return each distinct token's index in `words`, or null. Hashes the tokens, as they are the much smaller side."""
    token_indices = (
        pc.index_in(words, distinct_tokens).fill_null(len(distinct_tokens)).to_numpy()
    )
    word_indices = np.full(len(distinct_tokens) + 1, MISSING)
    word_indices[token_indices] = np.arange(len(words))
    return pa.array(word_indices[:-1], mask=word_indices[:-1] == MISSING)


def _known(values: pa.ChunkedArray, word_indices: pa.Array) -> np.ndarray:
    """Return each distinct token's broadcast unit ID or class, or `MISSING`. The last entry is the end token."""
    return np.append(
        values.take(word_indices[:-1]).fill_null(MISSING).to_numpy(), BOUNDARY_ID
    )


def _count_bigrams(
    texts: DataFrame, words: DataFrame, top_words: pa.Table, blocks: int
) -> BigramTable:
    """Count bigrams of unit IDs. Pairs of broadcast words are counted map-side, and the rest after a join."""
    broadcast = broadcast_object(texts.sparkSession, top_words.select(["word", "unit"]))

    def count_frequent(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct_tokens, indices, _ = _tokenize(batch["text"])
            units = _known(
                broadcast.value["unit"],
                _find_word_indices(distinct_tokens, broadcast.value["word"]),
            )[indices]
            bigrams = np.stack([_lag_values(units), units])
            rare_tokens = _extract_rare_tokens(distinct_tokens, indices, units)
            for packed in pack_bigrams(
                [bigrams[:, (bigrams != MISSING).all(axis=0)]], blocks
            ):
                yield packed.append_column(
                    "rare", pa.nulls(len(packed), rare_tokens.type)
                )
            nulls = pa.nulls(len(rare_tokens), pa.binary())
            yield pa.record_batch(
                {
                    "block": nulls.cast(pa.int64()),
                    "keys": nulls,
                    "counts": nulls,
                    "rare": rare_tokens,
                }
            )

    def count_rare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigrams = (
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        )
        return pack_bigrams(
            (
                np.hstack([units[:2], units[1:, units[2] != MISSING]])
                for units in trigrams
            ),
            blocks,
        )

    partial_counts = map_slices(
        texts,
        count_frequent,
        f"{BLOCK_SCHEMA}, rare struct<{RARE_TOKEN_SCHEMA}>",
        SLICE_BYTES,
    )
    partial_counts = scratch_table(partial_counts, "pairs")
    rare_tokens = _join_word_values(
        partial_counts.filter("block IS NULL").select("rare.*"),
        words.select("word", col("unit").alias("own")),
    )
    packed = map_slices(
        rare_tokens.select("before", "own", "after"), count_rare, BLOCK_SCHEMA
    )
    return BigramTable(
        partial_counts.filter("block IS NOT NULL").drop("rare").union(packed), blocks
    )


def _compute_log_transitions(model: ClassModel) -> np.ndarray:
    return np.log10(
        np.where(
            model.class_mass > 0, model.transitions / np.maximum(model.class_mass, 1), 1
        )
    )


def _score_frequent_tokens(
    rows: DataFrame, model: ClassModel, keep: Sequence[str]
) -> DataFrame:
    """Compute each text's partial score from the broadcast vocabulary, and list the remaining tokens in `rare`."""
    broadcast = broadcast_object(
        rows.sparkSession, (model.frequent, _compute_log_transitions(model))
    )

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        top_words, log_transitions = broadcast.value
        distinct_tokens, indices, lengths = _tokenize(texts)
        word_indices = _find_word_indices(distinct_tokens, top_words["word"])
        offsets = lengths_to_offsets(lengths)[:-1]
        counts = top_words["count"].take(word_indices).fill_null(0).to_numpy()
        classes = _known(top_words["word_class"], word_indices)[indices]
        prev_classes = _lag_values(classes)
        is_rare = classes == MISSING
        return [
            pa.array(lengths),
            pa.array(sum_segments((counts > 0)[indices], lengths)),
            pa.array(np.add.reduceat(np.log10(counts + 1)[indices], offsets)),
            pa.array(
                np.add.reduceat(
                    np.where(
                        is_rare | (prev_classes == MISSING),
                        0,
                        log_transitions[prev_classes, classes],
                    ),
                    offsets,
                )
            ),
            to_list_array(
                _extract_rare_tokens(distinct_tokens, indices, classes),
                sum_segments(is_rare, lengths),
            ),
        ]

    result_schema = f"n_tokens long, known long, log_counts double, log_classes double, rare array<struct<{RARE_TOKEN_SCHEMA}>>"
    return map_rows(
        rows, [sanitize_text()], score_batch, result_schema, keep, SLICE_BYTES
    )
