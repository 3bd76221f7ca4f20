"""Reconcile prediction tables that have no row IDs against their source rows.

Values are compared exactly, except that null equals null, NaN equals NaN and -0.0 equals 0.0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from movescore.functions.values import sum_if
from movescore.operators.skew import (
    deduplicate_by_key,
    join_isolating_hot_keys,
    join_salted,
)
from movescore.runtime import scratch_table
from movescore.schemas import BUSINESS_COLUMNS, DELIVERY_KEY, LABEL

DIFFERENCE_TYPES = ("only_published", "only_expected", "prediction", "copies")
_GROUP_KEY = ("network", *BUSINESS_COLUMNS)


def compare_groups(expected_df: DataFrame, published_df: DataFrame) -> DataFrame:
    """Group by network and business columns, returning each side's row count and the `difference`, if any.

    `difference` is the first that applies: the group exists on only one side, a published prediction is missing
    or does not match the expected one, or the row counts differ.
    """
    published_df = published_df.selectExpr(
        *_GROUP_KEY, "prediction AS published_prediction", "1 AS is_published"
    )
    expected_df = expected_df.selectExpr(
        *_GROUP_KEY, "prediction AS expected_prediction"
    )
    groups_df = (
        expected_df.unionByName(published_df, allowMissingColumns=True)
        .groupBy(*_GROUP_KEY)
        .agg(
            F.max("expected_prediction").alias("expected_prediction"),
            count("expected_prediction").alias("expected_rows"),
            count("is_published").alias("published_rows"),
            count_if(col("published_prediction") == 0).alias("published_0"),
            count_if(col("published_prediction") == 1).alias("published_1"),
        )
    )
    difference = expr("""CASE WHEN expected_rows = 0 THEN 'only_published'
        WHEN published_rows = 0 THEN 'only_expected'
        WHEN IF(expected_prediction = 1, published_1, published_0) < published_rows THEN 'prediction'
        WHEN expected_rows <> published_rows THEN 'copies' END""")
    return groups_df.withColumn("difference", difference).drop(
        "published_0", "published_1"
    )


def count_differences(groups_df: DataFrame) -> DataFrame:
    """Count matching groups and each difference type per network in the output of `compare_groups`."""
    difference_counts = (
        count_if(col("difference") == name).alias(name) for name in DIFFERENCE_TYPES
    )
    return groups_df.groupBy("network").agg(
        count_if(isnull("difference")).alias("agree"), *difference_counts
    )


def restore_ids(
    published_df: DataFrame, typed_daily_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct published deliveries with their predictions, and the unmatched published rows.

    Rows are matched on network and all business columns except the label, which may have come from another row.
    `matched_rows` counts a delivery's published matches and `foreign_labels` those with a different label.
    The prediction is null unless the matches have exactly one distinct valid prediction (0 or 1).
    `candidate_recs` above 1 means that other IDs match the same rows.
    Comparisons use hash digests, so the wide rows are shuffled only to select the output.
    """
    published_df = _with_digests(published_df)
    daily_df = _with_digests(typed_daily_df)
    valid_prediction = when(col("prediction").isin(0, 1), F.abs("prediction"))
    label_stats_df = published_df.groupBy("content", "label").agg(
        count("*").alias("own_rows"),
        F.min(valid_prediction).alias("lowest"),
        F.max(valid_prediction).alias("highest"),
    )
    label_stats_df = scratch_table(label_stats_df, "published-labels")
    daily_keys_df = scratch_table(
        daily_df.select("content", "label", *DELIVERY_KEY).distinct(), "delivered"
    )
    candidates_df = daily_keys_df.groupBy("content").agg(
        count_distinct("rec_id").alias("candidate_recs")
    )
    match_stats_df = label_stats_df.groupBy("content").agg(
        F.sum("own_rows").alias("matched_rows"),
        when(F.min("lowest") == F.max("highest"), F.min("lowest")).alias("prediction"),
    )
    lookup_df = (
        daily_keys_df.select("content", "label")
        .distinct()
        .join(
            label_stats_df.select("content", "label", "own_rows"),
            ["content", "label"],
            "left",
        )
        .join(match_stats_df.join(candidates_df, "content"), "content")
    )
    joined_df = join_salted(
        deduplicate_by_key(daily_df, DELIVERY_KEY),
        lookup_df,
        ["content", "label"],
        keys_like=daily_keys_df,
    )
    restored_df = joined_df.filter("matched_rows > 0").select(
        *BUSINESS_COLUMNS,
        "prediction",
        "rec_id",
        "network",
        "delivered_at",
        "matched_rows",
        (col("matched_rows") - zeroifnull("own_rows")).alias("foreign_labels"),
        "candidate_recs",
    )
    unmatched_df = join_isolating_hot_keys(
        published_df, candidates_df, ["content"]
    ).filter("candidate_recs IS NULL")
    return restored_df, unmatched_df.drop("content", "label", "candidate_recs")


def count_migrated_rows(
    published_df: DataFrame, quarantined_df: DataFrame, written_df: DataFrame
) -> DataFrame:
    """Count the published rows read, matched and quarantined, and the rows written, per network."""
    tagged_read_df, tagged_quarantined_df, tagged_written_df = (
        df.select("network", lit(name).alias("part"))
        for name, df in (
            ("read", published_df),
            ("set_aside", quarantined_df),
            ("written", written_df),
        )
    )
    counts_df = (
        tagged_read_df.union(tagged_quarantined_df)
        .union(tagged_written_df)
        .groupBy("network", "part")
        .count()
    )
    sums = (
        sum_if(col("part") == name, "count").alias(f"{name}_rows")
        for name in ("read", "set_aside", "written")
    )
    return (
        counts_df.groupBy("network")
        .agg(*sums)
        .withColumn("matched_rows", expr("read_rows - set_aside_rows"))
    )


def _with_digests(df: DataFrame) -> DataFrame:
    """Add `content`, a SHA-256 digest of the group key excluding the label, and `label` as a non-null string."""
    dtypes = dict(df.dtypes)

    def to_canonical_string(name: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0.
        return (
            (col(name) + 0.0 if dtypes[name] == "double" else col(name))
            .cast("string")
            .alias(name)
        )

    content_json = to_json(
        struct(*(to_canonical_string(name) for name in _GROUP_KEY if name != LABEL))
    )
    return df.withColumns(
        {"content": unhex(sha2(content_json, 256)), "label": concat_ws("", LABEL)}
    )
