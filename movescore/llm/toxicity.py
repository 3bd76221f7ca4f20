"""Toxicity classification by compression distance, comparing a toxic and a non-toxic (ordinary) dictionary.

Most of a toxic document is ordinary text, so compressing whole documents barely separates the classes. Texts are
instead split into single-word windows, and the zstandard dictionaries are trained on the windows that distinguish
toxic documents and on the most frequent ordinary ones. A window is a hit if the toxic dictionary saves a minimum
number of bytes over the ordinary one, which also catches unseen words that resemble toxic ones. That threshold, and
the logistic regression that maps hits and length to a probability, are calibrated on all labelled documents.
"""

import math
import random
import statistics
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exp,
    explode,
    floor,
    isnotnull,
    log,
    log2,
    posexplode,
    row_number,
    shiftrightunsigned,
    size,
    sqrt,
    xxhash64,
    zeroifnull,
)

from movescore.llm.arrays import to_list_array, sum_segments
from movescore.llm.columns import (
    restore_passthrough_columns,
    alias_passthrough_columns,
    sanitize_text,
)
from movescore.llm.tasks import WordCache, map_rows, broadcast_object
from movescore.operators.skew import broadcast_if_small
from movescore.runtime import materialize, scratch_table

WINDOW_PATTERN = regex.compile(r"\w{1,24}")
TOXICITY_THRESHOLD = 0.3
DICTIONARY_DOCUMENTS = 20_000
DICTIONARY_WINDOWS = 8_000
DICTIONARY_BYTES = 1 << 16
# A toxic label is attributed to a document's top MIN_ATTRIBUTIONS windows, plus one per WINDOWS_PER_ATTRIBUTION.
MIN_ATTRIBUTIONS = 3
WINDOWS_PER_ATTRIBUTION = 50
# Candidate hit thresholds for calibration, in bytes saved.
SAVING_THRESHOLDS = range(1, 9)
# zstandard stores tiny inputs uncompressed. This padding always compresses, so the size reflects every saved byte.
TAIL_PADDING = bytes(32)
HISTOGRAM_BINS_PER_DOUBLING = 4
RIDGE_PENALTY = 0.1
NEWTON_STEPS = 30


class WindowCompressor:
    """Compresses windows with both dictionaries, loaded as raw content because entropy tables would add noise."""

    def __init__(self, toxic_dictionary: bytes, ordinary_dictionary: bytes):
        self.toxic = toxic_dictionary
        self.ordinary = ordinary_dictionary

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's window count and a row of its hit counts at each of the `SAVING_THRESHOLDS`."""
        get_saving = self._savings.__getitem__
        savings_per_text = [
            bytes(map(get_saving, split_windows(text))) for text in texts.to_pylist()
        ]
        bytes_saved = np.frombuffer(b"".join(savings_per_text), np.uint8)
        window_counts = np.array([len(savings) for savings in savings_per_text])
        return window_counts, np.column_stack(
            [
                sum_segments(bytes_saved >= threshold, window_counts)
                for threshold in SAVING_THRESHOLDS
            ]
        )

    @cached_property
    def _savings(self) -> WordCache:
        compress_toxic = _build_compressor(self.toxic).compress
        compress_ordinary = _build_compressor(self.ordinary).compress

        def compute_saving(window: str) -> int:
            padded = _pad_window(window) + TAIL_PADDING
            return max(len(compress_ordinary(padded)) - len(compress_toxic(padded)), 0)

        return WordCache(compute_saving)


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries, the hit threshold in bytes, and the logistic coefficients for sqrt(hits) and sqrt(windows)."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    least_saving: int
    intercept: float
    per_hits: float
    per_windows: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, dictionary_documents: int = DICTIONARY_DOCUMENTS
) -> ToxicityModel:
    """Fit a model on the documents whose `toxic` value in `labels` is 0 or 1. Conflicting labels resolve to 1.

    The dictionaries are trained on at most `dictionary_documents` documents, sampled by id hash. Calibration uses all
    labelled documents. If all labels are equal, every text gets that score; with no labels, every text scores 0.
    """
    labels = labels.filter(isnotnull("doc_id") & col("toxic").isin(0, 1))
    labels = broadcast_if_small(
        labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    toxic_dictionary, ordinary_dictionary = map(
        _train_dictionary,
        _select_training_windows(_sample_examples(texts, labels, dictionary_documents)),
    )
    features_df = _compute_compression_features(
        texts.join(labels, "doc_id"),
        WindowCompressor(toxic_dictionary, ordinary_dictionary),
        ["toxic"],
    )
    return ToxicityModel(
        toxic_dictionary, ordinary_dictionary, *_calibrate(features_df)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns and a `score` in [0, 1] based only on each row's full text. Empty text has no hits."""
    input_df = docs.select(*alias_passthrough_columns(keep), "text")
    compressor = WindowCompressor(model.toxic_dictionary, model.ordinary_dictionary)
    hits = col("hits")[SAVING_THRESHOLDS.index(model.least_saving)]
    log_odds = (
        sqrt(hits) * model.per_hits
        + sqrt("windows") * model.per_windows
        + model.intercept
    )
    scored_df = _compute_compression_features(
        input_df, compressor, input_df.columns[:-1]
    ).withColumn("score", 1 / (1 + exp(-log_odds)))
    return scored_df.select(*restore_passthrough_columns(keep, ["score"]))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity score is below `threshold`, unchanged."""
    input_df = docs.select(*alias_passthrough_columns(docs.columns), "text")
    scored_df = score_toxicity(input_df, model, input_df.columns[:-1])
    return scored_df.filter(col("score") < threshold).select(
        *restore_passthrough_columns(docs.columns)
    )


def split_windows(text: str) -> list[str]:
    """Split a text into lowercase words. Long words, as in scripts without spaces, become several windows."""
    return WINDOW_PATTERN.findall(text.lower(), concurrent=False)


def _pad_window(window: str) -> bytes:
    """Add delimiters so a full match of a short word saves clearly more than a partial one (a match costs ~3 bytes)."""
    return f"<[({window})]>".encode()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=4,
        search_log=5,
        hash_log=16,
        chain_log=16,
        window_log=17,
    )
    dict_data = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dict_data.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dict_data, compression_params=params)


def _compute_compression_features(
    docs: DataFrame, compressor: WindowCompressor, keep: Sequence[str]
) -> DataFrame:
    compressor_bc = broadcast_object(docs.sparkSession, compressor)

    def compute_features(texts: pa.Array) -> list[pa.Array]:
        window_counts, hits = compressor_bc.value.measure(texts)
        return [
            pa.array(window_counts),
            to_list_array(hits.ravel(), np.full(len(texts), len(SAVING_THRESHOLDS))),
        ]

    return map_rows(
        docs,
        [sanitize_text()],
        compute_features,
        "windows long, hits array<long>",
        keep,
    )


def _sample_examples(texts: DataFrame, labels: DataFrame, max_docs: int) -> DataFrame:
    """Sample up to `max_docs` labelled ids, deduplicated by text: `example` (hash), `toxic` and distinct `windows`."""

    def get_distinct_windows(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [list(set(split_windows(text))) for text in texts.to_pylist()],
                pa.list_(pa.string()),
            )
        ]

    sample_key = shiftrightunsigned(xxhash64("doc_id"), 1) / 2.0**63
    sampled_labels = (
        labels.filter(sample_key <= 2 * max_docs / max(labels.count(), 1))
        .orderBy(sample_key, "doc_id")
        .limit(max_docs)
    )
    examples = (
        texts.join(broadcast_if_small(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    examples = examples.withColumn("example", xxhash64("text"))
    windows_df = map_rows(
        examples,
        [col("text")],
        get_distinct_windows,
        "windows array<string>",
        ["example", "toxic"],
    )
    return scratch_table(windows_df, "examples")


def _select_training_windows(examples: DataFrame) -> list[list[tuple[str, int]]]:
    """Select the toxic and ordinary training windows, each with its document frequency.

    A window is toxic if it is significantly overrepresented in toxic documents and ranks among the strongest evidence
    in most of them. The second check excludes benign words from a toxic document with many near-duplicates.
    """
    num_windows = size("windows")
    num_toxic_docs, toxic_occurrences, total_occurrences = examples.agg(
        F.sum("toxic"), F.sum(num_windows * col("toxic")), F.sum(num_windows)
    ).first()
    if not toxic_occurrences or toxic_occurrences == total_occurrences:
        return [[], []]
    base_rate = toxic_occurrences / total_occurrences
    occurrences_df = examples.select(
        "example",
        "toxic",
        num_windows.alias("size"),
        explode("windows").alias("window"),
    )
    counts_df = occurrences_df.groupBy("window").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - col("toxic")).alias("good")
    )
    toxic_count = col("bad")
    ordinary_count = col("good")
    toxic_rate = toxic_count / (toxic_count + ordinary_count)
    log_likelihood_ratio = toxic_count * log(toxic_rate / base_rate) + zeroifnull(
        ordinary_count * log((1 - toxic_rate) / (1 - base_rate))
    )
    counts_df = materialize(
        counts_df.filter(toxic_count + ordinary_count > 1).withColumn(
            "evidence", log_likelihood_ratio
        )
    )

    candidates_df = counts_df.filter(toxic_rate > (1 + base_rate) / 2)
    evidence_rank = row_number().over(
        Window.partitionBy("example").orderBy(desc("evidence"), "window")
    )
    ranked_df = (
        occurrences_df.filter("toxic = 1")
        .join(candidates_df, "window")
        .withColumn("place", evidence_rank)
    )
    attributed_df = ranked_df.filter(
        f"place <= {MIN_ATTRIBUTIONS} + size div {WINDOWS_PER_ATTRIBUTION}"
    )
    toxic_df = attributed_df.groupBy("window", "bad", "evidence").count()
    toxic_df = toxic_df.filter(
        (2 * col("count") >= toxic_count)
        & (col("evidence") >= math.log(2 * num_toxic_docs))
    )
    return [
        _collect_top_windows(toxic_df, toxic_count),
        _collect_top_windows(
            counts_df.filter(toxic_rate <= (1 + base_rate) / 2), ordinary_count
        ),
    ]


def _collect_top_windows(
    windows_df: DataFrame, doc_freq: Column
) -> list[tuple[str, int]]:
    return (
        windows_df.select("window", doc_freq)
        .orderBy(doc_freq.desc(), "window")
        .limit(DICTIONARY_WINDOWS)
        .collect()
    )


def _train_dictionary(windows: list[tuple[str, int]]) -> bytes:
    """Train on windows weighted by log2 document frequency. Fall back to the raw samples if there are too few."""
    samples = [
        _pad_window(window)
        for window, doc_freq in windows
        for _ in range(doc_freq.bit_length())
    ]
    random.Random(0).shuffle(samples)
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=8, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples).rjust(8)


def _calibrate(features_df: DataFrame) -> tuple[int, float, float, float]:
    """Return the best saving threshold and its logistic coefficients, fitted on a histogram of all documents."""
    exploded_df = features_df.select(
        "toxic", "windows", posexplode("hits").alias("place", "hits")
    )
    bins = [
        floor(log2(col(name) + 1) * HISTOGRAM_BINS_PER_DOUBLING)
        for name in ("hits", "windows")
    ]
    binned_df = exploded_df.groupBy("place", "toxic", *bins).agg(
        count("*").alias("count"),
        F.sum("hits").alias("hits"),
        F.sum("windows").alias("windows"),
    )
    histogram = np.array(
        sorted(binned_df.select("place", "toxic", "count", "hits", "windows").collect())
    ).reshape(-1, 5)
    threshold_idx, labels, counts, hits, window_counts = histogram.T
    if len(set(labels)) < 2:
        return SAVING_THRESHOLDS[0], math.inf if labels.any() else -math.inf, 0.0, 0.0
    features = np.column_stack(
        [np.ones(len(counts)), np.sqrt(hits / counts), np.sqrt(window_counts / counts)]
    )
    fits = {}
    for index, threshold in enumerate(SAVING_THRESHOLDS):
        mask = threshold_idx == index
        fits[threshold] = _fit_logistic(features[mask], labels[mask], counts[mask])
    # Among thresholds with near-equal loss, the median leaves the widest margin on unseen text.
    min_loss = min(loss for loss, _ in fits.values())
    best_threshold = statistics.median_high(
        threshold for threshold, (loss, _) in fits.items() if loss <= min_loss + 1
    )
    return best_threshold, *fits[best_threshold][1].tolist()


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a ridge logistic regression by Newton's method with step halving, and return the loss and weights."""

    def compute_loss(weights: np.ndarray) -> float:
        return (
            counts @ np.logaddexp(0, (1 - 2 * labels) * (features @ weights))
            + RIDGE_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (counts * (probs - labels)) + RIDGE_PENALTY * weights
        )
        weights = min(
            (weights - step / 2**halvings for halvings in range(10)), key=compute_loss
        )
    return compute_loss(weights), weights
