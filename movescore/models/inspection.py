"""Model inspection and evaluation for stored forests on prepared data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    first,
    lead,
    row_number,
    struct,
    when,
)

from movescore.functions.decision import CONFIDENT_CUTOFF, is_flagged, is_labelled
from movescore.functions.draws import SEED, random_bits, random_index
from movescore.functions.values import explode_constants, alias_columns, sum_if
from movescore.models.forests import POSITIVE_RATE_SQL, load_forests
from movescore.operators.evaluation import (
    class_sums,
    squared_error,
    squared_error_sum,
    with_class_counts,
)
from movescore.operators.ranking import cumulative_window
from movescore.operators.skew import expand_copies, join_summary
from movescore.schemas import BY_NETWORK, FEATURES, LABEL, LEAF

# Default feature values for partial dependence, and the tree counts to compare.
PARTIAL_DEPENDENCE_GRID = {
    "daystosalvage": (0, 15, 30, 60, 120),
    "distance": (100, 250, 500, 1000, 2000),
    "value_of_move": (100, 1000, 3000, 10000, 30000),
}
TREE_LIMITS = (1, 5, 10, 20, 30, 40, 50, 60, 70)

MIN_TREE_GAIN = 1e-9
ROWS_PER_PERMUTATION_GROUP = 2_000

_UNSHUFFLED = "none"


def compute_feature_contributions(df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return scorable rows with `probability` decomposed into `base_rate` and one `from_<feature>` per feature.

    At each split on a decision path, the change in positive rate is attributed to the split feature.
    """
    parent_splits = nodes.filter(col("split_feature") != LEAF).selectExpr(
        "network",
        "explode(array(left_id, right_id)) AS node_id",
        "split_feature AS asked",
        f"{POSITIVE_RATE_SQL} AS share_before",
    )
    contributions = {"base_rate": expr(f"IF(is_root, {POSITIVE_RATE_SQL}, 0D)")}
    contributions |= {
        f"from_{name}": expr(
            f"IF(asked = '{name}', {POSITIVE_RATE_SQL} - share_before, 0D)"
        )
        for name in FEATURES
    }
    node_contributions = nodes.join(
        parent_splits, ["network", "node_id"], "left"
    ).withColumns(contributions)
    return load_forests(node_contributions, list(contributions)).score_scorable(df)


def compute_partial_dependence(
    df: DataFrame,
    nodes: DataFrame,
    grid: Mapping[str, Sequence[int]] = PARTIAL_DEPENDENCE_GRID,
) -> DataFrame:
    """Compute partial dependence per network by scoring all rows with one feature fixed at each grid value."""
    forests = load_forests(nodes)
    grid_sql = ", ".join(
        f"('{name}' AS feature, {value} AS grid_value)"
        for name in grid
        for value in grid[name]
    )
    variants = forests.condense(df, count("*").alias("row_count")).selectExpr(
        "*", f"inline(array({grid_sql}))"
    )
    overrides = {
        name: expr(f"IF(feature = '{name}', grid_value, {name})") for name in grid
    }
    return (
        forests.score(variants.withColumns(overrides))
        .groupBy("network", "feature", "grid_value")
        .agg(
            F.sum("row_count").alias("row_count"),
            expr("sum(row_count * probability) / sum(row_count) AS mean_probability"),
            sum_if(is_flagged(CONFIDENT_CUTOFF), "row_count").alias("confident_rows"),
        )
    )


def compute_error_by_tree_count(
    df: DataFrame, nodes: DataFrame, limits: Sequence[int] = TREE_LIMITS
) -> DataFrame:
    """Compute each network's mean probability and Brier score on labelled rows using only its first k trees."""
    network_window = Window.partitionBy("network")
    trees = nodes.filter("is_root").select(
        "network",
        "tree_no",
        row_number().over(network_window.orderBy("tree_no")).alias("place"),
        count("*").over(network_window).alias("trees"),
    )
    votes = {
        f"first_{k}": expr(
            f"IF(split_feature = '{LEAF}' AND place <= {k}, {POSITIVE_RATE_SQL} * trees / least({k}, trees), 0D)"
        )
        for k in limits
    }
    forests = load_forests(
        nodes.join(trees, ["network", "tree_no"]).withColumns(votes), list(votes)
    )
    limit_structs = ", ".join(
        f"named_struct('tree_limit', {k}, 'probability', first_{k})" for k in limits
    )
    row_count = expr("sum(executed + unexecuted)")
    return (
        forests.score(
            forests.condense(with_class_counts(df.filter(is_labelled())), *class_sums())
        )
        .selectExpr(
            "network", "executed", "unexecuted", f"inline(array({limit_structs}))"
        )
        .groupBy("network", "tree_limit")
        .agg(
            row_count.alias("row_count"),
            (expr("sum((executed + unexecuted) * probability)") / row_count).alias(
                "mean_probability"
            ),
            (squared_error_sum() / row_count).alias("brier"),
        )
    )


def compute_impurity_importance(df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each feature's mean share of per-tree Gini gain, from both the stored weights and the labelled rows."""
    node_counts = load_forests(nodes).node_sums(
        with_class_counts(df), ["executed", "unexecuted"]
    )
    class_counts = {
        "fitted": ("weight_0", "weight_1"),
        "history": ("unexecuted", "executed"),
    }
    impurities = {
        source: expr(f"coalesce(try_divide(2D * {a} * {b}, {a} + {b}), 0D)")
        for source, (a, b) in class_counts.items()
    }
    node_impurities = nodes.join(node_counts, ["network", "node_id"]).withColumns(
        impurities
    )
    with_children = node_impurities
    for side in ("left", "right"):
        child = node_impurities.select(
            "network",
            col("node_id").alias(f"{side}_id"),
            struct(*impurities).alias(side),
        )
        with_children = with_children.join(child, ["network", f"{side}_id"])

    gains = {
        source: expr(
            f"sum(IF(split_feature = feature, {source} - `left`.{source} - `right`.{source}, 0D))"
        )
        for source in class_counts
    }
    tree_gains = {
        source: F.sum(source).over(Window.partitionBy("network", "tree_no"))
        for source in class_counts
    }
    return (
        with_children.withColumn("feature", explode_constants(FEATURES))
        .groupBy("network", "tree_no", "feature")
        .agg(expr("count_if(split_feature = feature) AS splits"), *alias_columns(gains))
        .withColumns(
            {
                source: when(gain > MIN_TREE_GAIN, col(source) / gain)
                for source, gain in tree_gains.items()
            }
        )
        .groupBy("network", "feature")
        .agg(
            F.sum("splits").alias("split_count"),
            *(avg(source).alias(f"{source}_importance") for source in class_counts),
        )
    )


def compute_permutation_importance(
    df: DataFrame, nodes: DataFrame, seed: int = SEED
) -> DataFrame:
    """Compute the increase in Brier score when each feature is permuted within a network.

    Rows are randomly grouped and ordered, then feature values are cyclically shifted by one within each group.
    Any row can receive any other row's value, each value is used once, and no task sorts an entire network.
    """
    forests = load_forests(nodes)
    usable_df = df.filter(forests.is_scorable() & is_labelled())
    group_counts = usable_df.groupBy("network").agg(
        expr(f"count(*) div {ROWS_PER_PERMUTATION_GROUP} + 1 AS circles")
    )
    row_counts = usable_df.groupBy("network", "rec_id", *FEATURES, LABEL).agg(
        count("*").alias("copies")
    )
    assigned_df = join_summary(
        expand_copies(row_counts), group_counts, BY_NETWORK
    ).select(
        "network",
        LABEL,
        *FEATURES,
        random_index("circle", col("circles"), "rec_id", "copy_no", seed=seed).alias(
            "circle"
        ),
        random_bits("seat", "rec_id", "copy_no", seed=seed).alias("seat"),
    )
    running_window = cumulative_window(["circle", "network"], "seat")
    lead_window = Window.partitionBy("circle", "network").orderBy("seat")
    shifted_features = {
        f"next_{x}": coalesce(lead(x).over(lead_window), first(x).over(running_window))
        for x in FEATURES
    }
    variants = assigned_df.withColumns(shifted_features).withColumn(
        "feature", explode_constants([_UNSHUFFLED, *FEATURES])
    )
    permuted_df = variants.withColumns(
        {
            name: expr(f"IF(feature = '{name}', next_{name}, {name})")
            for name in FEATURES
        }
    )

    baseline_brier = when(col("feature") == _UNSHUFFLED, col("shuffled_brier"))
    return (
        forests.score(permuted_df)
        .groupBy("network", "feature")
        .agg(
            count("*").alias("row_count"), avg(squared_error()).alias("shuffled_brier")
        )
        .withColumn(
            "base_brier", F.max(baseline_brier).over(Window.partitionBy("network"))
        )
        .filter(col("feature") != _UNSHUFFLED)
        .withColumn("importance", col("shuffled_brier") - col("base_brier"))
        .select(
            "network",
            "feature",
            "row_count",
            "base_brier",
            "shuffled_brier",
            "importance",
        )
    )
