"""Prune a random forest to a smaller depth without another pass over the training data.

Spark ML draws the bootstrap samples once and then grows all trees level by level. Given the same data, seed and number
of trees, a shallow forest therefore equals the top levels of a deep one. The cost depends only on the model size.
"""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from movescore.models.learners import load_forest
from movescore.runtime import create_local_dataframe, new_scratch_folder

_NO_CHILD = -1


def prune_to_depth(
    spark: SparkSession, pipeline: PipelineModel, depth: int
) -> PipelineModel:
    """Return the pipeline with its forest pruned to `depth`. Spark ML nodes can only be edited via a saved model."""
    *feature_stages, forest = pipeline.stages
    if depth >= forest.getMaxDepth():
        return pipeline
    model_path = new_scratch_folder(spark, "cut-forest")
    forest.copy({forest.maxDepth: depth}).save(model_path)
    nodes_df = spark.read.parquet(f"{model_path}/data")
    trees = defaultdict(dict)
    for row in nodes_df.toArrow().to_pylist():
        trees[row["treeID"]][row["nodeData"]["id"]] = row["nodeData"]
    pruned_nodes = [
        (tree_id, node)
        for tree_id, tree in trees.items()
        for node in _prune_subtree(tree, depth)
    ]
    create_local_dataframe(spark, pruned_nodes, nodes_df.schema).coalesce(
        1
    ).write.parquet(f"{model_path}/data", mode="overwrite")
    return PipelineModel([*feature_stages, load_forest(model_path)])


def _prune_subtree(
    tree: Mapping[int, dict], depth: int, old_id: int = 0, new_id: int = 0
) -> list[dict]:
    """Return the subtree rooted at `old_id`, pruned to `depth` and renumbered in preorder from `new_id`.

    Sibling leaves that predict the same class are merged into their parent, as Spark ML does after training.
    """
    node = tree[old_id] | {"id": new_id}
    if depth and node["leftChild"] != _NO_CHILD:
        left = _prune_subtree(tree, depth - 1, node["leftChild"], new_id + 1)
        right = _prune_subtree(
            tree, depth - 1, node["rightChild"], new_id + 1 + len(left)
        )
        if len(left + right) > 2 or left[0]["prediction"] != right[0]["prediction"]:
            return [
                node | {"leftChild": left[0]["id"], "rightChild": right[0]["id"]},
                *left,
                *right,
            ]
    return [node | {"leftChild": _NO_CHILD, "rightChild": _NO_CHILD}]
