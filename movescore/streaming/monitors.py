"""Streaming metrics for the daily feed and prediction quality."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, expr
from pyspark.sql.streaming import StreamingQuery

from movescore.functions.decision import CONFIDENT_CUTOFF
from movescore.functions.values import alias_columns, utc_day
from movescore.operators.evaluation import (
    CONFUSION_CELLS,
    confusion_sums,
    get_evaluable_scores,
    metric_columns,
)
from movescore.operators.quality import compute_feed_metrics
from movescore.runtime import create_local_dataframe
from movescore.schemas import MODEL_KEY
from movescore.sources.storage import Location
from movescore.sources.tables import replace_table
from movescore.streaming.sinks import start

STATE_PARTITIONS = 4


class Monitor:
    """Materialises a streaming aggregation, or a report derived from it, to `<output_dir>/table`.

    The aggregation has one row per network and day, so its state and the table stay small regardless
    of input volume, and every micro-batch can simply overwrite the table.
    """

    def __init__(
        self,
        counts: DataFrame,
        output_dir: str,
        report_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = counts.sparkSession
        self._counts = counts
        self._folder = output_dir
        self._report = report_fn

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the job in a separate session that uses only a few partitions for its small state."""
        session = self.spark.newSession()
        view_name = f"monitored_{uuid.uuid4().hex}"
        for key, value in {
            **self.spark.conf.getAll,
            "spark.sql.shuffle.partitions": STATE_PARTITIONS,
        }.items():
            if session.conf.isModifiable(key):
                session.conf.set(key, value)
        self._counts.createGlobalTempView(view_name)
        counts = session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
        self.spark.catalog.dropGlobalTempView(view_name)
        return start(counts, self.apply, self._folder, every, output_mode="complete")

    def apply(self, counts: DataFrame) -> None:
        """Overwrite the table with the report for the cumulative counts."""
        replace_table(self._report(counts), f"{self._folder}/table")

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        empty_df = self._report(
            create_local_dataframe(self.spark, [], self._counts.schema)
        )
        table_dir = Location(self.spark, self._folder).entries().get("table")
        return (
            self.spark.read.schema(empty_df.schema).parquet(str(table_dir))
            if table_dir
            else empty_df
        )


def monitor_feed(daily: DataFrame, output_dir: str) -> Monitor:
    """Build a job that counts total, late and invalid rows in a delivery stream per network and day."""
    return Monitor(compute_feed_metrics(daily), output_dir)


def monitor_confusion(
    scores: DataFrame,
    output_dir: str,
    cutoff: float = CONFIDENT_CUTOFF,
    keys: Sequence[str] = MODEL_KEY,
) -> Monitor:
    """Build a job that maintains confusion matrices over 7-day sliding windows starting at each UTC midnight.

    The stream aggregates by day. Only the daily counts, not the raw rows, are exploded into their seven windows.
    """

    def aggregate_weekly(counts: DataFrame) -> DataFrame:
        return (
            counts.withColumn("days_into_week", expr("explode(sequence(0, 6))"))
            .groupBy(*keys, date_sub("day", "days_into_week").alias("week_start"))
            .agg(*(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS))
            .select("*", *metric_columns("precision_rate", "recall_rate"))
        )

    scores_by_day = get_evaluable_scores(scores).groupBy(
        *keys, utc_day("scored_at").alias("day")
    )
    return Monitor(
        scores_by_day.agg(*alias_columns(confusion_sums(cutoff))),
        output_dir,
        aggregate_weekly,
    )
