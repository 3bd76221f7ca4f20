"""The daily cycle as two concurrent streams that share only the model registry.

The training stream learns from deliveries and outcome reports and promotes improved forests. The
scoring stream picks up the serving forests before each micro-batch, so it never blocks on training.
"""

import math
import time
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from movescore.models.export import require_node_features
from movescore.models.forests import load_forests
from movescore.models.registry import ModelRegistry
from movescore.plans.promotion import promote_if_better
from movescore.plans.training import TrainingSettings
from movescore.streaming.examples import ExampleStore, build_facts
from movescore.streaming.scoring import DeliveryScorer
from movescore.streaming.sinks import start


class Retrainer:
    """Merges incoming deliveries and outcomes into an `ExampleStore` and periodically retrains from its counts.

    A batch containing a label triggers a refit if the job has not run one within `refit_every`. New forests are
    promoted only where they outperform the serving forests on the holdout set.
    """

    def __init__(
        self,
        history: DataFrame,
        daily: DataFrame,
        outcomes: DataFrame,
        registry: ModelRegistry,
        output_dir: str,
        settings: TrainingSettings = TrainingSettings(),
        refit_every: timedelta = timedelta(days=1),
    ):
        require_node_features(settings.features)
        self.store = ExampleStore(history.sparkSession, output_dir, settings.seed)
        self.store.start_from(history)
        self._facts = build_facts(daily, outcomes)
        self._registry = registry
        self._folder = output_dir
        self._settings = settings
        self._refit_every = refit_every
        self._next_refit = -math.inf

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start or resume the job."""
        return start(self._facts, self.apply, self._folder, trigger_interval)

    def apply(self, batch_df: DataFrame) -> None:
        """Merge a micro-batch of facts and refit if due."""
        self.store.merge(batch_df)
        labelled_df = batch_df.filter("delivered IS NOT NULL OR reported IS NOT NULL")
        if time.monotonic() >= self._next_refit and not labelled_df.isEmpty():
            self._next_refit = time.monotonic() + self._refit_every.total_seconds()
            self.refit()

    def refit(self) -> DataFrame:
        """Train on the current examples, promote any improved forests and return the comparison."""
        return promote_if_better(
            self.store.examples(),
            self.store.test_rows(),
            self._registry,
            self._settings,
        )


class HotSwapScorer(DeliveryScorer):
    """Scores each micro-batch with the current serving forests and tags every row with its `model_version`."""

    def __init__(self, deliveries: DataFrame, registry: ModelRegistry, output_dir: str):
        self._registry = registry
        self._versions = registry.in_service()
        super().__init__(
            deliveries, load_forests(registry.serving_nodes(self._versions)), output_dir
        )

    def apply(self, batch_df: DataFrame) -> None:
        if (versions := self._registry.in_service()) != self._versions:
            self.forests, self._versions = (
                load_forests(self._registry.serving_nodes(versions)),
                versions,
            )
        super().apply(batch_df)

    def predictions(self, deliveries: DataFrame) -> DataFrame:
        version_expr = lit(None).cast("string")
        for network, serving_version in self._versions.items():
            version_expr = when(col("network") == network, serving_version).otherwise(
                version_expr
            )
        return super().predictions(deliveries).withColumn("model_version", version_expr)
