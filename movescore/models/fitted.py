"""Scoring, evaluation and persistence for fitted Spark ML pipelines, one per group."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import Bucketizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from movescore.errors import InputError, NetworkError, naming_networks
from movescore.functions.decision import DEFAULT_CUTOFF, is_labelled
from movescore.functions.values import in_group, is_finite
from movescore.models.examples import Examples
from movescore.operators.binning import CELL, FeatureGrid, just_above
from movescore.operators.evaluation import compute_model_metrics, with_class_counts
from movescore.operators.features import build_assembler
from movescore.operators.skew import join_salted
from movescore.runtime import map_in_parallel, materialize
from movescore.schemas import BY_NETWORK, FEATURES
from movescore.sources.storage import Location, encode_folder_name

CELLS_PER_SCORING_TASK = 200_000
# A network's full grid of four features takes 16 MB.
BYTES_PER_CELL_SCORE = 16
MAX_BROADCAST_SCORE_BYTES = 256 << 20

_SAVES = "_saves"


def build_feature_stages(
    features: Sequence[str], bin_edges: Sequence[Sequence[float]]
) -> list[Transformer]:
    """Build the preprocessing stages: bucketize each feature into right-closed bins, then assemble the feature vector.

    The middle stage converts bucket indices to plain 1-based numbers. Otherwise the trees would treat
    them as unordered categories and would only estimate the frequency of zero.
    """
    # A constant feature gets an arbitrary edge, because a Bucketizer needs at least two buckets.
    bucketizer = Bucketizer(
        inputCols=list(features),
        outputCols=[f"{feature}_bucket" for feature in features],
        splitsArray=[
            [-math.inf, *map(just_above, edges or [0.0]), math.inf]
            for edges in bin_edges
        ],
    )
    bin_exprs = ", ".join(
        f"{feature}_bucket + 1 AS {feature}_bin" for feature in features
    )
    bin_transformer = SQLTransformer(statement=f"SELECT *, {bin_exprs} FROM __THIS__")
    return [
        bucketizer,
        bin_transformer,
        build_assembler([f"{feature}_bin" for feature in features]),
    ]


def get_bin_edges(pipeline: PipelineModel) -> list[list[float]]:
    """Recover the bin edges that `build_feature_stages` used for this pipeline."""
    all_splits = pipeline.stages[0].getSplitsArray()
    return [
        [math.nextafter(split, -math.inf) for split in splits[1:-1]]
        for splits in all_splits
    ]


def join_cell_scores(binned_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Join each row to its cell's score. The rows are shuffled only if the scores are too large to broadcast."""
    if scores_df.count() * BYTES_PER_CELL_SCORE <= MAX_BROADCAST_SCORE_BYTES:
        return binned_df.join(broadcast(scores_df), CELL, "left")
    return join_salted(binned_df, scores_df, [CELL])


@dataclass(frozen=True)
class FittedModels:
    """Fitted pipelines (binning, vector assembly, classifier), keyed by the values of the `keys` columns.

    Each pipeline can be used standalone via `transform`. The methods here produce the same scores for
    all groups at once, evaluating the trees once per non-empty grid cell instead of once per row.
    """

    keys: Sequence[str]
    features: Sequence[str]
    pipelines: Mapping[tuple, PipelineModel]

    @cached_property
    def _grid(self) -> FeatureGrid:
        return FeatureGrid(
            self.keys,
            self.features,
            {
                group: get_bin_edges(pipeline)
                for group, pipeline in self.pipelines.items()
            },
        )

    def score(self, rows: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Add the predicted execution `probability`, which is null for rows with no model or non-finite features.

        `like` is an optional smaller DataFrame covering the same grid cells, used to avoid an extra scan of `rows`.
        """
        points_df = (
            (rows if like is None else like)
            .select(*self.keys, *self.features)
            .filter(is_finite(*self.features))
        )
        scores_df = self._score_cells(
            materialize(self._grid.condense(points_df))
        ).select(CELL, "probability")
        return join_cell_scores(self._grid.locate(rows), scores_df).drop(CELL)

    def evaluate(
        self, examples: Examples, cutoff: float = DEFAULT_CUTOFF, by: Sequence[str] = ()
    ) -> DataFrame:
        """Compute ROC AUC, Brier score and confusion counts on the test split of the examples used to fit the models."""
        test_df = with_class_counts(
            examples.cells.filter(is_labelled() & (col("test") > 0)), "test"
        )
        return compute_model_metrics(
            self._score_cells(test_df), [*self.keys, *by], cutoff
        )

    def _score_cells(self, cells_df: DataFrame) -> DataFrame:
        """Score cells in one job per model, coalesced to few partitions because every task has to load the model."""

        def score_group(group: tuple) -> DataFrame:
            num_partitions = math.ceil(self._grid.size(group) / CELLS_PER_SCORING_TASK)
            predictions_df = self.pipelines[group].transform(
                cells_df.filter(in_group(self.keys, group)).coalesce(num_partitions)
            )
            return materialize(
                predictions_df.select(
                    *cells_df.columns,
                    vector_to_array("probability")[1].alias("probability"),
                )
            )

        empty_df = cells_df.filter(lit(False)).withColumn("probability", lit(0.0))
        return reduce(
            DataFrame.union,
            map_in_parallel(cells_df.sparkSession, score_group, self._grid.edges),
            empty_df,
        )


def save_models(
    spark: SparkSession, models: FittedModels, path: str, settings: Mapping
) -> None:
    """Save each network's pipeline to `<path>/<network>` in Spark ML format.

    A pipeline stores its feature order and classifier parameters; `settings` holds the remaining training parameters.
    A manifest, written last, identifies the models that belong to this training run.
    """
    root = Location(spark, path)
    with root.staging() as staging_dir:

        def save_pipeline(group: tuple) -> tuple[str, Location]:
            name = encode_folder_name(*group)
            with naming_networks("save the model", *group):
                models.pipelines[group].save(f"{staging_dir}/{name}")
                (staging_dir / name / "settings.json").write_record(dict(settings))
            return name, staging_dir / name

        root.swap_in(dict(map_in_parallel(spark, save_pipeline, models.pipelines)))
    model_uids = {
        network: pipeline.stages[-1].uid
        for (network,), pipeline in models.pipelines.items()
    }
    (root / _SAVES).next_in_sequence().write_record(model_uids)


def load_models(spark: SparkSession, path: str) -> FittedModels:
    """Load the models of the latest training run saved under `path`, along with their stored feature order.

    Raises if a model is missing or its UID does not match the manifest. Models left by earlier runs are ignored.
    """
    manifest_dir = Location(spark, path) / _SAVES
    if not (manifest_names := manifest_dir.names()):
        raise InputError(f"{path} holds no saved model")
    model_uids = (manifest_dir / manifest_names[-1]).read_record()

    def load_pipeline(network: str) -> tuple[tuple, PipelineModel]:
        with naming_networks("read the saved model", network):
            pipeline = PipelineModel.load(f"{path}/{encode_folder_name(network)}")
        if pipeline.stages[-1].uid != model_uids[network]:
            raise NetworkError("find the latest saved model", [network])
        return (network,), pipeline

    pipelines = dict(map_in_parallel(spark, load_pipeline, model_uids))
    feature_lists = {
        tuple(pipeline.stages[0].getInputCols()) for pipeline in pipelines.values()
    }
    if len(feature_lists) > 1:
        raise NetworkError(
            "combine the differing features in the saved models",
            (name for (name,) in pipelines),
        )
    return FittedModels(BY_NETWORK, next(iter(feature_lists), FEATURES), pipelines)
