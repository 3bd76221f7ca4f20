"""Fit one Spark ML tree model per group of examples."""

import math
from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from movescore.functions.decision import is_labelled
from movescore.functions.values import in_group
from movescore.models.examples import Examples
from movescore.models.fitted import FittedModels, build_feature_stages
from movescore.models.learners import Learner
from movescore.operators.binning import NUM_BINS
from movescore.operators.skew import expand_copies
from movescore.runtime import map_in_parallel, log
from movescore.schemas import LABEL

MAX_BAGGED_ROWS = 1_000_000
ROWS_OF_A_ONE_TASK_FIT = 8_000

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def fit_models(
    examples: Examples,
    learner: Learner | Mapping[tuple, Learner],
    most_bagged_rows: int,
) -> FittedModels:
    """Fit models in parallel, using one learner for all groups or a separate learner for each listed group.

    Single-class groups are skipped because Spark ML would silently fit a degenerate model.
    Bagging samples individual rows. In groups larger than `most_bagged_rows` (0 disables the limit), identical
    rows are first combined into roughly that many weighted rows.
    """
    keys = examples.grid.keys
    weighted_df = examples.cells.filter(is_labelled() & (col("copies") > 0))
    group_stats = weighted_df.groupBy(*keys).agg(
        F.sum("copies").alias("rows"), (F.min(LABEL) < F.max(LABEL)).alias("trainable")
    )
    group_sizes: dict[tuple, int] = {}
    for stats in sorted(group_stats.collect(), key=lambda row: -row.rows):
        group = stats[: len(keys)]
        if not stats.trainable:
            log.warning(
                "No model is fitted for %s: its training rows hold one class only",
                dict(zip(keys, group)),
            )
        elif not isinstance(learner, Mapping) or group in learner:
            group_sizes[group] = stats.rows

    def fit_group(group: tuple) -> PipelineModel:
        group_learner = learner[group] if isinstance(learner, Mapping) else learner
        # Spark ML reserves one bin for the value zero, which is never used as a bin number.
        classifier = group_learner.estimator(weightCol="weight", maxBins=NUM_BINS + 1)
        pipeline = Pipeline(
            stages=[
                *build_feature_stages(
                    examples.grid.features, examples.grid.edges[group]
                ),
                classifier,
            ]
        )
        cells = weighted_df.filter(in_group(keys, group)).withColumn(
            "place", examples.grid.place_in_group()
        )
        row_count = group_sizes[group]
        return pipeline.fit(
            _build_estimator_input(
                cells, row_count, math.ceil(row_count / (most_bagged_rows or row_count))
            )
        )

    models = map_in_parallel(weighted_df.sparkSession, fit_group, group_sizes)
    return FittedModels(
        keys, examples.grid.features, dict(sorted(zip(group_sizes, models)))
    )


def _build_estimator_input(cells: DataFrame, rows: int, max_weight: int) -> DataFrame:
    """Expand one group's cells into training rows with a sample weight of at most `max_weight`.

    Bagging depends on partitioning and row order, so both are derived deterministically from the data.
    Partition count and partition size both scale with the square root of the row count.
    """
    num_partitions = math.ceil(math.sqrt(rows / max_weight / ROWS_OF_A_ONE_TASK_FIT))
    cell_counts = cells.withColumns(
        {"rows": col("copies"), "copies": expr(f"(copies - 1) div {max_weight} + 1")}
    )
    return (
        expand_copies(cell_counts)
        .repartition(num_partitions, "place", LABEL, "copy_no")
        .sortWithinPartitions("place", LABEL, "copy_no")
        .withColumn(
            "weight", expr(f"least(rows - (copy_no - 1) * {max_weight}, {max_weight}L)")
        )
        .withMetadata(LABEL, _BINARY_LABEL_METADATA)
    )
