"""Supported Spark ML classifiers and their hyperparameters."""

from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import (
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)

from movescore.functions.draws import SEED
from movescore.schemas import LABEL


class _ForestModel(RandomForestClassificationModel):
    """Creates Python tree wrappers lazily. PySpark 4.1 creates them after every fit, costing thousands of JVM calls."""

    @property
    def trees(self) -> list:
        return super().trees


class _ForestClassifier(RandomForestClassifier):
    def _create_model(self, java_model: JavaObject) -> _ForestModel:
        return _ForestModel(java_model)


def load_forest(path: str) -> RandomForestClassificationModel:
    """Load a saved forest with the same lazy tree wrappers as a newly fitted one."""
    forest = _ForestModel(RandomForestClassificationModel.read()._jread.load(path))
    forest._transfer_params_from_java()
    return forest


@dataclass(frozen=True)
class RandomForest:
    """Random forest hyperparameters. The defaults match production: 70 trees of depth 10."""

    num_trees: int = 70
    max_depth: int = 10
    seed: int = SEED

    def estimator(self, **params) -> RandomForestClassifier:
        # Caching node IDs between levels trains the same trees in about two thirds of the time.
        return _ForestClassifier(
            labelCol=LABEL,
            numTrees=self.num_trees,
            maxDepth=self.max_depth,
            seed=self.seed,
            cacheNodeIds=True,
            checkpointInterval=32,
            **params,
        )


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted tree hyperparameters. A few shallow trees are enough for three features."""

    num_trees: int = 12
    max_depth: int = 4
    step_size: float = 0.2
    seed: int = SEED

    def estimator(self, **params) -> GBTClassifier:
        return GBTClassifier(
            labelCol=LABEL,
            maxIter=self.num_trees,
            maxDepth=self.max_depth,
            stepSize=self.step_size,
            seed=self.seed,
            **params,
        )


Learner = RandomForest | BoostedTrees
