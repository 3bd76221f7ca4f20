"""Corpus operators with production settings, each exposed as a function of `(spark, data_dir)`.

`data_dir` contains `documents`, `labels`, `pages` and `embeddings` as `<table>.parquet`. Queries expressible in SQL
have an independent DuckDB reference query next to the function, and the tests compare the two results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from movescore.llm import bpe
from movescore.llm.class_model import fit_class_model, score_documents
from movescore.llm.columns import byte_count, in_fold
from movescore.llm.mixing import assign_cyclic_weights, plan_mix
from movescore.llm.near_duplicates import duplicate_classes
from movescore.llm.pretokens import tokenizer_path
from movescore.llm.sharding import assign_shards
from movescore.llm.site_templates import extract_main_text
from movescore.llm.token_counts import count_tokens
from movescore.llm.top_k import quantize, top_k_inner_products
from movescore.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from movescore.sources.datasets import table_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 512
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
SOURCE_WEIGHT_CYCLE = (3, 1, 2)
MIX_TOTAL_SHARE = 1.5
MIX_MAX_REPEATS = 2
VECTOR_SCALE = 256
QUERY_ID_MODULUS = 50
NEIGHBOURS = 5
HELD_OUT_FOLD = 2
TOXICITY_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(table_path(data_dir, table))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 512-token context window."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", byte_count().alias("n_bytes")
    )
    counts = count_tokens(
        docs,
        tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
        keep=["doc_id", "n_bytes"],
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a manifest of record sizes, checksums and locations for 40 shards whose row counts differ by at most one.

    `law` identifies that balance guarantee. Assignments depend on the whole corpus, so `grown_shard`, the assignment
    after adding shards, is null. Null text is stored as an empty string.
    """
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (byte_count() + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(records, SHARDS).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Add the token count and SHA-256 checksums of `token_ids` and the `decoded` text."""
    return encoded.withColumns(
        {
            "n_tokens": size("token_ids").cast("long"),
            "ids_sha256": sha2(
                concat_ws(" ", col("token_ids").cast("array<string>")), 256
            ),
            "decoded_sha256": sha2("decoded", 256),
        }
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = bpe.encode_and_decode(
        docs, tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir)
    )
    return with_token_digests(encoded).drop("token_ids", "decoded")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document (`taken`) for a data mix sized at 150% of the corpus.

    Source weights cycle through 3, 1, 2. No source or document is sampled more than twice.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    plan = plan_mix(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE),
        MIX_TOTAL_SHARE,
        MIX_MAX_REPEATS,
    )
    sampled_words = col("size") * col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near duplicates, linked by a similarity of 0.8 or more in five-word shingles."""
    return duplicate_classes(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id"
    )


NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ), scores AS (
        SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
        FROM vectors q JOIN vectors v ON q.vec_id % 50 = 0 AND q.vec_id <> v.vec_id
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scores
    QUALIFY rank <= 5
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by quantized inner product for each embedding whose id is divisible by 50."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), VECTOR_SCALE)
    return top_k_inner_products(
        vectors.filter(col("vec_id") % QUERY_ID_MODULUS == 0), vectors, NEIGHBOURS
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's article text, with the site template removed, and its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on the `labels` table, holding out a quarter of the labels for evaluation."""
    return fit_toxicity(
        docs,
        read_table(spark, data_dir, "labels").filter(
            ~in_fold(HELD_OUT_FOLD, TOXICITY_FOLDS)
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, prediction at threshold 0.3, and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(spark, docs, data_dir)).select(
        "doc_id",
        in_fold(HELD_OUT_FOLD, TOXICITY_FOLDS).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and perplexity under a class-based model trained on 6 of 7 folds."""
    held_out = in_fold(HELD_OUT_FOLD, LANGUAGE_MODEL_FOLDS)
    docs = read_table(spark, data_dir, "documents")
    model = fit_class_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )
