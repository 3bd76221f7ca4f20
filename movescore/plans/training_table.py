"""Incrementally update the training data from deliveries and outcome reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, when

from movescore.functions.decision import is_labelled
from movescore.operators.attach import (
    get_latest_deliveries,
    get_latest_outcomes,
    filter_valid_outcomes,
)
from movescore.operators.features import cast_columns
from movescore.operators.skew import deduplicate_by_key, join_isolating_hot_keys
from movescore.runtime import create_local_dataframe
from movescore.schemas import LABEL, MOVE_HISTORY
from movescore.sources.id_ranges import MAX_ROWS_PER_RANGE, IdRangeTable

# Columns from a recommendation's latest valid outcome report; null if it has none.
_OUTCOME_COLUMNS = {
    "reported_label": "int",
    "outcome_id": "bigint",
    "confirmed_at": "timestamp",
}


class TrainingTable:
    """A stored table with one typed row per recommendation.

    Merges rewrite only the id ranges that contain changed rows. The delivered and reported labels are stored
    separately, each with its timestamp, and the reported label takes precedence. Merging deliveries, or outcomes
    for existing rows, is therefore idempotent and gives the same result for any batching or order.
    """

    def __init__(
        self, spark: SparkSession, path: str, rows_per_range: int = MAX_ROWS_PER_RANGE
    ):
        schema = _from_history(create_local_dataframe(spark, [], MOVE_HISTORY)).schema
        self._table = IdRangeTable(spark, path, schema, rows_per_range)

    def read(self) -> DataFrame:
        """Return all rows with the business columns, `delivered_at`, `merge_action` and the label lineage columns."""
        return self._table.read()

    def store(self, history: DataFrame) -> None:
        """Overwrite the table with the history, deduplicated by `rec_id`."""
        self._table.replace(
            _from_history(deduplicate_by_key(history, ["rec_id"])), history
        )

    def merge_deliveries(self, daily: DataFrame) -> None:
        """Upsert each recommendation's latest delivery, unless the stored one is at least as recent."""
        existing_df = self._table.rows_of(daily).withColumnRenamed(
            "delivered_at", "stored_at"
        )
        updates_df = (
            cast_columns(get_latest_deliveries(daily))
            .join(
                existing_df.select(
                    "rec_id", "stored_at", "merge_action", *_OUTCOME_COLUMNS
                ),
                "rec_id",
                "left",
            )
            .filter("stored_at IS NULL OR delivered_at > stored_at")
            .withColumn(
                "merge_action",
                expr("IF(merge_action IN ('kept', 'updated'), 'updated', 'inserted')"),
            )
        )
        self._table.upsert(
            _with_effective_label(updates_df.withColumn("delivered_label", col(LABEL)))
        )

    def merge_outcomes(self, outcomes: DataFrame) -> None:
        """Update each stored recommendation's label from its latest confirmed outcome, leaving other data unchanged."""
        latest_outcomes = get_latest_outcomes(outcomes).withColumnRenamed(
            LABEL, "reported_label"
        )
        updates_df = (
            self._table.rows_of(filter_valid_outcomes(outcomes))
            .join(
                latest_outcomes.select(
                    "rec_id", struct(*_OUTCOME_COLUMNS).alias("report")
                ),
                "rec_id",
            )
            .filter(
                "outcome_id IS NULL OR (report.confirmed_at, report.outcome_id) > (confirmed_at, outcome_id)"
            )
            .withColumns({name: col(f"report.{name}") for name in _OUTCOME_COLUMNS})
        )
        self._table.upsert(_with_effective_label(updates_df))

    def unusable_reports(self, outcomes: DataFrame) -> DataFrame:
        """Return the outcomes that cannot be applied, with a `reason` of 'label' or 'unknown_recommendation'."""
        joined_df = join_isolating_hot_keys(
            outcomes, self.read().selectExpr("rec_id", "true AS is_known"), ["rec_id"]
        )
        reason = when(~coalesce(is_labelled(), lit(False)), "label").when(
            isnull("is_known"), "unknown_recommendation"
        )
        return joined_df.select(*outcomes.columns, reason.alias("reason")).filter(
            "reason IS NOT NULL"
        )

    def label_changes(self) -> DataFrame:
        """Return each recommendation's label before and after applying outcomes, and the type of change."""
        labels = self.read().selectExpr(
            "rec_id",
            "network",
            "IF(delivered_label IN (0, 1), delivered_label, NULL) AS old_label",
            f"IF({LABEL} IN (0, 1), {LABEL}, NULL) AS new_label",
            "outcome_id",
        )
        change_type = expr(
            """CASE WHEN outcome_id IS NULL THEN 'untouched' WHEN old_label IS NULL THEN 'filled'
            WHEN old_label = new_label THEN 'confirmed' ELSE 'corrected' END"""
        )
        return labels.withColumn("label_change", change_type)


def _from_history(history: DataFrame) -> DataFrame:
    delivery_defaults = {
        "delivered_at": lit(None).cast("timestamp"),
        "merge_action": lit("kept"),
    }
    outcome_defaults = {
        name: lit(None).cast(data_type) for name, data_type in _OUTCOME_COLUMNS.items()
    }
    return cast_columns(history).withColumns(
        {**delivery_defaults, "delivered_label": col(LABEL), **outcome_defaults}
    )


def _with_effective_label(df: DataFrame) -> DataFrame:
    return df.withColumn(LABEL, coalesce("reported_label", "delivered_label"))
