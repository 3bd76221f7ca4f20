"""Training job: prepare, split, rebalance, fit and evaluate a model per network."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, when, zeroifnull

from movescore.functions.decision import DEFAULT_CUTOFF, prediction
from movescore.functions.draws import SEED
from movescore.models.examples import Examples
from movescore.models.export import build_node_table
from movescore.models.fitted import FittedModels, save_models
from movescore.models.learners import Learner, RandomForest
from movescore.models.training import MAX_BAGGED_ROWS, fit_models
from movescore.operators.evaluation import CONFUSION_CELLS
from movescore.operators.features import is_usable, prepare
from movescore.operators.sampling import (
    REBALANCE_DIVISOR,
    assign_split,
    in_train_split,
    split_copies_randomly,
)
from movescore.runtime import materialize, run_in_parallel
from movescore.schemas import FEATURES, LABEL
from movescore.sources.inputs import InputSource, read_inputs


@dataclass(frozen=True)
class TrainingSettings:
    """Model training and evaluation settings. The defaults match the production run.

    `most_bagged_rows` bounds the cost of a fit. A model with more training rows still uses all of them, but draws
    its bootstrap samples from about that many batches of identical rows. Set it to 0 to always sample individual rows.
    """

    features: Sequence[str] = FEATURES
    learner: Learner = RandomForest()
    divisor: float = REBALANCE_DIVISOR
    cutoff: float = DEFAULT_CUTOFF
    seed: int = SEED
    most_bagged_rows: int = MAX_BAGGED_ROWS

    def as_record(self) -> dict:
        """Return the settings as a dict, excluding the learner, which the saved model already describes."""
        return {name: value for name, value in vars(self).items() if name != "learner"}

    def rebalance(self, examples: Examples) -> Examples:
        """Resample each group's executed training rows."""
        return examples.rebalanced(self.divisor, self.seed)

    def halves(self, prepared_df: DataFrame) -> DataFrame:
        """Split the network, feature and label data into train and test, assigning each row independently."""
        return split_copies_randomly(
            prepared_df, ["network", *self.features, LABEL], self.seed
        )

    def balanced_halves(self, prepared_df: DataFrame) -> Examples:
        """Split each network's rows into train and test, and rebalance only the training split."""
        return self.rebalance(
            Examples.of_counts(self.halves(prepared_df), self.features)
        )

    def fit(self, examples: Examples) -> FittedModels:
        """Fit one model per group of examples."""
        return fit_models(examples, self.learner, self.most_bagged_rows)


@dataclass(frozen=True)
class TrainingRun:
    """The fitted models, with the examples and settings used to train them."""

    models: FittedModels
    examples: Examples
    settings: TrainingSettings

    def evaluate(self) -> DataFrame:
        """Return row counts and test metrics for each network in the history.

        If a network's rebalanced training split is missing a class, its rebalanced counts and metrics are null.
        """
        is_trainable = expr("balanced_executed > 0 AND train_unexecuted > 0")
        count_columns = ("balanced_rows", "balanced_executed", *CONFUSION_CELLS)
        metrics = self.models.evaluate(self.examples, self.settings.cutoff)
        report = self.examples.sizes().join(metrics, "network", "left")
        return materialize(
            report.withColumns(
                {name: when(is_trainable, zeroifnull(name)) for name in count_columns}
            )
        )


def train(
    history: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> TrainingRun:
    """Fit a model per network on the rebalanced training split of its usable rows."""
    examples = settings.balanced_halves(prepare(history))
    return TrainingRun(settings.fit(examples), examples, settings)


def train_and_save(
    spark: SparkSession,
    source: InputSource,
    model_dir: str,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Validate and read the input, fit a model per network and save it in `model_dir`. Returns the evaluation report."""
    (history,) = read_inputs(spark, source)
    with source.naming_networks():
        run = train(history, settings)
    report, _ = run_in_parallel(
        spark,
        run.evaluate,
        lambda: save_models(spark, run.models, model_dir, settings.as_record()),
    )
    return report


def score_both_splits(
    history: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Fit on the training split, then score each usable recommendation in both splits once."""
    usable_df = prepare(history).filter(is_usable(settings.features))
    examples = settings.rebalance(
        Examples.of(usable_df, settings.features, in_train_split(settings.seed))
    )
    scored_df = settings.fit(examples).score(usable_df, like=examples.cells)
    return (
        scored_df.select("rec_id", "network", LABEL, "probability")
        .distinct()
        .withColumns(
            {
                "half": assign_split(settings.seed),
                "prediction": prediction(settings.cutoff),
            }
        )
        .select("rec_id", "network", LABEL, "half", "probability", "prediction")
    )


def fit_forests(
    prepared_df: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Fit each network's forest on all its usable rows, rebalanced, and return the trees as a node table."""
    examples = settings.rebalance(
        Examples.of(prepared_df, settings.features, lit(True))
    )
    return build_node_table(prepared_df.sparkSession, settings.fit(examples))
