"""Export fitted random forests to the node table that the scoring jobs read."""

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, get, lit, when

from movescore.errors import ConfigError
from movescore.functions.values import doubles
from movescore.models.fitted import FittedModels, get_bin_edges
from movescore.runtime import (
    map_in_parallel,
    create_local_dataframe,
    new_scratch_folder,
)
from movescore.schemas import FEATURES, FOREST_NODES, LEAF


def require_node_features(features: Sequence[str]) -> None:
    """Raise `ConfigError` unless `features` matches the feature list that the node table supports."""
    if tuple(features) != FEATURES:
        raise ConfigError(
            f"A node table holds forests over {FEATURES}, not over {tuple(features)}"
        )


def build_node_table(spark: SparkSession, models: FittedModels) -> DataFrame:
    """Return one row per node of each network's forest, with split thresholds on the original feature scale."""
    require_node_features(models.features)
    scratch_path = new_scratch_folder(spark, "exported-trees")

    def export_forest(indexed_group: tuple[int, tuple]) -> DataFrame:
        forest_index, group = indexed_group
        nodes_df = _read_tree_nodes(
            spark, models.pipelines[group], f"{scratch_path}/{forest_index}"
        )
        global_ids = {
            name: col(name) * len(models.pipelines) + forest_index
            for name in ("node_id", "left_id", "right_id")
        }
        return nodes_df.withColumns({**global_ids, "network": lit(group[0])}).select(
            FOREST_NODES.names
        )

    forest_dfs = map_in_parallel(spark, export_forest, enumerate(models.pipelines))
    return reduce(
        DataFrame.union, forest_dfs, create_local_dataframe(spark, [], FOREST_NODES)
    )


def _read_tree_nodes(
    spark: SparkSession, pipeline: PipelineModel, path: str
) -> DataFrame:
    """Save the forest to `path` and read its nodes back, since Spark ML only exposes them in the saved model."""
    forest = pipeline.stages[-1]
    forest.save(path)
    id_offset_sql = f"treeID * {2 ** (forest.getMaxDepth() + 1)}L"
    bin_edges = array(*map(doubles, get_bin_edges(pipeline)))
    feature_index = col("split.featureIndex")
    last_left_bin = expr("int(get(split.leftCategoriesOrThreshold, 0))")
    is_leaf = col("leftChild") < 0
    nodes_df = (
        spark.read.parquet(f"{path}/data")
        .select("treeID", "nodeData.*")
        .select(
            expr(f"{id_offset_sql} + id AS node_id"),
            expr("treeID + 1 AS tree_no"),
            expr("id = 0 AS is_root"),
            when(is_leaf, LEAF)
            .otherwise(get(lit(list(FEATURES)), feature_index))
            .alias("split_feature"),
            when(is_leaf, 0.0)
            .otherwise(get(get(bin_edges, feature_index), last_left_bin - 1))
            .alias("split_value"),
            expr(f"{id_offset_sql} + IF(leftChild < 0, id, leftChild) AS left_id"),
            expr(f"{id_offset_sql} + IF(leftChild < 0, id, rightChild) AS right_id"),
            expr("bigint(impurityStats[0]) AS weight_0"),
            expr("bigint(impurityStats[1]) AS weight_1"),
        )
    )
    return nodes_df.filter("NOT is_root").union(
        _fill_empty_roots(nodes_df.filter("is_root"))
    )


def _fill_empty_roots(roots_df: DataFrame) -> DataFrame:
    """Fill empty roots with the class counts summed over all roots. Bagging on tiny datasets can leave a tree empty."""
    is_empty = expr("weight_0 + weight_1 = 0")
    roots_window = Window.partitionBy("is_root")
    weight_cols = ("weight_0", "weight_1")
    return roots_df.withColumns(
        {
            w: when(is_empty, F.sum(w).over(roots_window)).otherwise(col(w))
            for w in weight_cols
        }
    )
