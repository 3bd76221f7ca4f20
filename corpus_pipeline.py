"""From raw documents to token ids: drop toxic ones and near duplicates, mix the sources, and encode.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the corpus folder. All but the last return rows
of `docs` unchanged. Nulls, empty texts and repeated rows are treated as each operator describes.
"""

from pyspark.sql import DataFrame, SparkSession

from movescore.llm import bpe, queries
from movescore.llm.mixing import assign_cyclic_weights, mix_sources
from movescore.llm.near_duplicates import drop_near_duplicates
from movescore.llm.pretokens import tokenizer_path
from movescore.llm.toxicity import drop_toxic
from movescore.runtime import scratch_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the corpus labels and keep documents scoring below 0.3. Without labels, keep all."""
    return drop_toxic(
        docs,
        queries.train_toxicity_model(
            spark, queries.read_table(spark, sf_dir, "documents"), sf_dir
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document per cluster of exact and near duplicates. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to 150% of the word count, with source weights cycling through 3, 1, 2.

    Each document appears at most twice and keeps its original id.
    """
    weights = assign_cyclic_weights(docs, queries.SOURCE_WEIGHT_CYCLE)
    return mix_sources(docs, weights, queries.MIX_TOTAL_SHARE, queries.MIX_MAX_REPEATS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's id, source, `token_ids` and token count, plus checksums of the tokens and decoded text."""
    encoded_df = bpe.encode_and_decode(
        docs, tokenizer_path(queries.ENCODING_TOKENIZER), keep=["doc_id", "source"]
    )
    return queries.with_token_digests(encoded_df).drop("decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result to shared storage for the next stage to read."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir), name)
    return docs
