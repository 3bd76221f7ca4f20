"""Track each recommendation across out-of-order deliveries, corrections and outcome reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, max_by, when
from pyspark.sql.types import StructType

from movescore.functions.decision import is_labelled
from movescore.operators.attach import filter_valid_outcomes
from movescore.operators.features import cast_columns
from movescore.operators.skew import join_salted
from movescore.schemas import DELIVERY_KEY, LABEL
from movescore.sources.id_ranges import MAX_ROWS_PER_RANGE
from movescore.streaming.sinks import RecommendationSummarySink

MATCH_WINDOW_HOURS = 336

_STATE_SCHEMA = """rec_id bigint, network string, deliveries bigint, first_delivered_at timestamp,
    last_delivered_at timestamp, qtymovedinpum double, dispatchdate date, known_label int"""
_MATCH_SCHEMA = """rec_id bigint, delivered_at timestamp, outcome_id bigint, network string, isexecuted int,
    confirmed_at timestamp"""


def track_current_state(
    daily: DataFrame, output_dir: str, rows_per_range: int = MAX_ROWS_PER_RANGE
) -> RecommendationSummarySink:
    """Build a job that maintains one current-state row per recommendation from a delivery stream."""
    events = cast_columns(daily).select(
        *DELIVERY_KEY, "network", "qtymovedinpum", "dispatchdate", LABEL
    )
    return RecommendationSummarySink(
        events,
        current_state,
        StructType.fromDDL(_STATE_SCHEMA),
        output_dir,
        rows_per_range,
    )


def current_state(deliveries: DataFrame) -> DataFrame:
    """Aggregate typed deliveries into a count, the latest values and the latest known label per recommendation."""
    latest_cols = (
        max_by(name, "delivered_at").alias(name)
        for name in ("network", "qtymovedinpum", "dispatchdate")
    )
    return deliveries.groupBy("rec_id").agg(
        count_distinct("delivered_at").alias("deliveries"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
        *latest_cols,
        max_by(LABEL, when(is_labelled(), col("delivered_at"))).alias("known_label"),
    )


def track_outcome_matches(
    daily: DataFrame,
    outcomes: DataFrame,
    output_dir: str,
    rows_per_range: int = MAX_ROWS_PER_RANGE,
) -> RecommendationSummarySink:
    """Build a job that left-joins a delivery stream to a stream of outcome reports.

    After every micro-batch the table holds the full join result so far: an unmatched delivery has
    one row with null outcome columns, which is replaced by its matches once a report arrives.
    """
    deliveries = daily.select(*DELIVERY_KEY, "network")
    reports = filter_valid_outcomes(outcomes)

    def match_events(events: DataFrame) -> DataFrame:
        return match_outcomes(
            events.filter("outcome_id IS NULL").select(deliveries.columns),
            events.filter("outcome_id IS NOT NULL").select(reports.columns),
        )

    events = deliveries.unionByName(reports, allowMissingColumns=True)
    return RecommendationSummarySink(
        events,
        match_events,
        StructType.fromDDL(_MATCH_SCHEMA),
        output_dir,
        rows_per_range,
    )


def match_outcomes(
    deliveries: DataFrame, reports: DataFrame, window_hours: int = MATCH_WINDOW_HOURS
) -> DataFrame:
    """Left-join each delivery to every report confirmed within `window_hours` after it.

    Timestamps are bucketed by the window length. A report is joined only to deliveries in its own bucket
    and the previous one, which limits non-matching candidate pairs even for a hot `rec_id`.
    """
    window_micros = window_hours * 3_600_000_000

    def bucket_sql(timestamp_col: str) -> str:
        return f"unix_micros({timestamp_col}) - pmod(unix_micros({timestamp_col}), {window_micros})"

    candidate_buckets = f"explode(array({bucket_sql('confirmed_at')}, {bucket_sql('confirmed_at')} - {window_micros}))"
    within_window = expr(
        f"unix_micros(confirmed_at) - unix_micros(delivered_at) BETWEEN 0 AND {window_micros}"
    )
    return join_salted(
        deliveries.withColumn("period", expr(bucket_sql("delivered_at"))),
        reports.withColumn("period", expr(candidate_buckets)),
        ["rec_id", "period"],
        within_window,
    ).drop("period")
