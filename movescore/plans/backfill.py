"""Persist one score per historical recommendation and backfill scores by month range."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc
from pyspark.sql.types import StructType

from movescore.models.forests import Forests
from movescore.operators.attach import get_latest_scores
from movescore.operators.features import prepare
from movescore.operators.skew import deduplicate_by_key
from movescore.schemas import FEATURES
from movescore.sources.tables import PartitionedTable

_SCORES_SCHEMA = (
    "rec_id bigint, network string, run_month date, origin string, probability double"
)


class HistoryScores:
    """Score table with one row per historical recommendation, partitioned by planning run month."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(
            spark, path, StructType.fromDDL(_SCORES_SCHEMA), "month", col("run_month")
        )

    def read(self) -> DataFrame:
        """Read all scores. `origin` gives the source of each probability: 'log' or 'forest'."""
        return self._table.read()

    def store_logged(self, history_df: DataFrame, score_log_df: DataFrame) -> None:
        """Overwrite the table with each recommendation's latest logged champion score, or null if it has none."""
        recommendations_df = _prepare_with_run_month(history_df).select(
            "rec_id", "network", "run_month"
        )
        scores_df = deduplicate_by_key(recommendations_df, ["rec_id"]).join(
            get_latest_scores(score_log_df), "rec_id", "left"
        )
        self._table.replace(
            scores_df.withColumn("origin", lit("log")),
            self._table.partitions_of(recommendations_df),
        )

    def rescore(
        self,
        history_df: DataFrame,
        forests: Forests,
        start_month: date,
        end_month: date,
    ) -> None:
        """Rescore the inclusive month range with `forests`, overwriting only those partitions."""
        month_indices = range(
            12 * start_month.year + start_month.month - 1,
            12 * end_month.year + end_month.month,
        )
        months = [date(index // 12, index % 12 + 1, 1) for index in month_indices]
        in_range_df = _prepare_with_run_month(history_df).filter(
            col("run_month").between(start_month.replace(day=1), end_month)
        )
        scored_df = forests.score(
            in_range_df.select("rec_id", "network", "run_month", *FEATURES).distinct()
        )
        self._table.replace_partitions(
            scored_df.withColumn("origin", lit("forest")), months
        )


def _prepare_with_run_month(history_df: DataFrame) -> DataFrame:
    return prepare(history_df).withColumn(
        "run_month", trunc("report_run_date", "month")
    )
