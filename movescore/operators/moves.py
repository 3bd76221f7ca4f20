"""Track moves, lanes and sites over time, and express predictions in terms of stock value.

Rows are pre-aggregated per key and day, so a window partition holds at most one row per calendar
day, however many recommendations a material or lane has. All functions take prepared rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    row_number,
    trunc,
    try_divide,
    unix_date,
    when,
)

from movescore.functions.decision import (
    CONFIDENT_CUTOFF,
    is_executed,
    is_flagged,
    is_labelled,
)
from movescore.functions.draws import SEED
from movescore.functions.text import normalize_code
from movescore.functions.values import is_finite, alias_columns, sum_if
from movescore.operators.attach import (
    get_latest_deliveries,
    get_latest_scores,
    get_latest_outcomes,
)
from movescore.operators.evaluation import (
    confusion_sums,
    metric_columns,
    with_class_counts,
)
from movescore.operators.features import is_usable
from movescore.operators.ranking import compute_exact_percentiles
from movescore.operators.sampling import TRAIN, assign_split
from movescore.operators.skew import deduplicate_by_key, join_salted
from movescore.runtime import materialize, scratch_table
from movescore.schemas import LABEL, MOVE_CODES

LANE = ("sourcedc", "destinationdc")
UNKNOWN_SITE = "UNKNOWN"

_MOVE_KEY = ("network", *MOVE_CODES)
_PRIOR_RATE_KEYS = {"lane": LANE, "material": ("materialid_batchoutput",)}


def _select_normalized_codes(
    prepared_df: DataFrame, codes: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Select `rec_id`, `network`, `run_date`, the normalized code columns and any extra columns."""
    normalized = (normalize_code(code).alias(code) for code in codes)
    return prepared_df.select(
        "rec_id",
        "network",
        col("report_run_date").alias("run_date"),
        *normalized,
        *extra_columns,
    )


def compute_prior_rates(history: DataFrame, lookback_days: int = 90) -> DataFrame:
    """Compute each recommendation's lane and material execution rates over the `lookback_days` before its run."""
    all_codes = [code for codes in _PRIOR_RATE_KEYS.values() for code in codes]
    recommendations = scratch_table(
        _select_normalized_codes(history, all_codes, LABEL).distinct(),
        "recommendations",
    )
    result = recommendations
    for name, codes in _PRIOR_RATE_KEYS.items():
        keys = ["network", *codes]
        labelled, executed = (
            _sum_over_prior_days(column, keys, lookback_days)
            for column in ("labelled", "executed")
        )
        prior_rates = (
            recommendations.dropna(subset=[*codes, "run_date"])
            .groupBy(*keys, "run_date")
            .agg(
                count_if(is_labelled()).alias("labelled"),
                count_if(is_executed()).alias("executed"),
            )
            .withColumns(
                {
                    f"{name}_recs": labelled,
                    f"{name}_rate": try_divide(executed, labelled),
                }
            )
            .drop("labelled", "executed")
        )
        result = join_salted(
            result, prior_rates, [*keys, "run_date"], keys_like=recommendations
        )
    return result.drop(*all_codes, LABEL).fillna(
        0, [f"{name}_recs" for name in _PRIOR_RATE_KEYS]
    )


def _sum_over_prior_days(
    column: str, keys: Sequence[str], lookback_days: int
) -> Column:
    """Return a rolling sum over the previous `lookback_days`, excluding the current day.

    Subtracts two cumulative sums, because Spark would recompute a sliding window frame for every row.
    """
    date_window = Window.partitionBy(*keys).orderBy(unix_date("run_date"))
    prior_window, expired_window = (
        date_window.rangeBetween(Window.unboundedPreceding, end)
        for end in (-1, -lookback_days - 1)
    )
    return F.sum(column).over(prior_window) - coalesce(
        F.sum(column).over(expired_window), lit(0)
    )


def find_streaks(history: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive days on which the same move was recommended (gaps and islands)."""
    recommendations = (
        _select_normalized_codes(history, MOVE_CODES, LABEL)
        .dropna(subset=[*MOVE_CODES, "run_date"])
        .distinct()
    )
    day_rank = row_number().over(Window.partitionBy(*_MOVE_KEY).orderBy("run_date"))
    return (
        recommendations.groupBy(*_MOVE_KEY, "run_date")
        .agg(count("*").alias("recs"), count_if(is_executed()).alias("executed"))
        .withColumn("streak", unix_date("run_date") - day_rank)
        .groupBy(*_MOVE_KEY, "streak")
        .agg(
            F.min("run_date").alias("first_date"),
            F.max("run_date").alias("last_date"),
            count("*").cast("int").alias("day_count"),
            F.sum("recs").alias("rec_count"),
            F.sum("executed").alias("executed_recs"),
            expr("min(run_date) FILTER (WHERE executed > 0) AS first_executed_date"),
        )
        .drop("streak")
    )


def compute_split_leakage(history: DataFrame, seed: int = SEED) -> DataFrame:
    """Count the test recommendations per network whose move also appears in the training split.

    If that move was executed in the training split, a model can memorize the label instead of predicting it.
    """
    recommendations = (
        _select_normalized_codes(history.filter(is_usable()), MOVE_CODES, LABEL)
        .dropna(subset=MOVE_CODES)
        .distinct()
    )
    in_train = assign_split(seed) == TRAIN
    move_stats = recommendations.groupBy(*_MOVE_KEY).agg(
        bool_or(in_train).alias("seen"),
        bool_or(in_train & is_executed()).alias("seen_executed"),
        count_if(~in_train).alias("tested"),
        count_if(~in_train & is_executed()).alias("tested_executed"),
    )
    return move_stats.groupBy("network").agg(
        F.sum("tested").alias("test_recs"),
        sum_if(col("seen"), "tested").alias("seen_recs"),
        F.sum("tested_executed").alias("test_executed"),
        sum_if(col("seen_executed"), "tested_executed").alias("seen_executed"),
        try_divide(sum_if(col("seen"), "tested"), F.sum("tested")).alias("seen_share"),
    )


def compare_consecutive_runs(daily: DataFrame) -> DataFrame:
    """Count continued, new and dropped moves per network and planning run, relative to the previous run."""
    latest_deliveries = get_latest_deliveries(
        _select_normalized_codes(daily, MOVE_CODES, "delivered_at")
    )
    moves = latest_deliveries.select(*_MOVE_KEY, "run_date").dropna().distinct()
    run_window = Window.partitionBy("network").orderBy(unix_date("run_date"))
    return (
        moves.withColumn(
            "last_seen",
            lag("run_date").over(Window.partitionBy(*_MOVE_KEY).orderBy("run_date")),
        )
        .groupBy("network", "run_date", "last_seen")
        .agg(count("*").alias("moves"))
        .groupBy("network", "run_date")
        .agg(
            F.sum("moves").alias("move_count"),
            F.max("last_seen").alias("most_recently_seen"),
            max_by("moves", "last_seen").alias("seen_then"),
        )
        .withColumn("previous_run_date", lag("run_date").over(run_window))
        .withColumn(
            "continued_moves",
            expr("IF(most_recently_seen = previous_run_date, seen_then, 0)"),
        )
        .select(
            "network",
            "run_date",
            "previous_run_date",
            "move_count",
            "continued_moves",
            expr("move_count - continued_moves AS new_moves"),
            (
                lag("move_count", default=0).over(run_window) - col("continued_moves")
            ).alias("dropped_moves"),
        )
    )


def get_top_moves_per_site(scored_daily: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` current recommendations per source site and run by expected value (value times probability)."""
    partition_keys = ["network", "sourcedc", "run_date"]
    latest_deliveries = get_latest_deliveries(
        _select_normalized_codes(
            scored_daily, ["sourcedc"], "delivered_at", "probability", "value_of_move"
        )
    )
    rank_window = Window.partitionBy(partition_keys).orderBy(
        F.round("expected_value", 6).desc(), "rec_id"
    )
    return (
        latest_deliveries.dropna(subset=[*partition_keys, "probability"])
        .withColumn("expected_value", col("probability") * col("value_of_move"))
        .select(
            *partition_keys,
            row_number().over(rank_window).alias("rank_no"),
            "rec_id",
            "probability",
            "expected_value",
        )
        .filter(col("rank_no") <= top_n)
    )


def compute_salvage_exposure(scored_daily: DataFrame) -> DataFrame:
    """Compute the recommended and expected unmoved stock value per source site and salvage week.

    Moves recommended on multiple days are deduplicated, keeping the record from the latest planning run.
    """
    extra_columns = ("delivered_at", "salvagedate", "probability", "value_of_move")
    latest_deliveries = get_latest_deliveries(
        _select_normalized_codes(scored_daily, MOVE_CODES, *extra_columns)
    ).dropna(subset=[*MOVE_CODES, "run_date"])
    return (
        deduplicate_by_key(
            latest_deliveries, _MOVE_KEY, desc("run_date"), desc("rec_id")
        )
        .filter("probability IS NOT NULL")
        .groupBy(
            "network", "sourcedc", trunc("salvagedate", "week").alias("salvage_week")
        )
        .agg(
            count("*").alias("move_count"),
            F.sum("value_of_move").alias("recommended_value"),
            expr("sum((1 - probability) * value_of_move) AS expected_unmoved_value"),
        )
    )


def compute_error_value_by_lane(
    history: DataFrame, score_log: DataFrame, cutoff: float = CONFIDENT_CUTOFF
) -> DataFrame:
    """Sum the stock value of true positives, false negatives and false positives by lane, source site and network."""
    valid_history = history.filter(is_labelled() & is_finite("value_of_move"))
    recommendations = deduplicate_by_key(
        _select_normalized_codes(valid_history, LANE, LABEL, "value_of_move"),
        ["rec_id"],
    )
    flagged = is_flagged(cutoff)
    executed = is_executed()
    aggs = {
        "rec_count": count("*"),
        "wrong_recs": count_if(flagged != executed),
        "caught_value": sum_if(flagged & executed, "value_of_move"),
        "missed_value": sum_if(~flagged & executed, "value_of_move"),
        "false_value": sum_if(flagged & ~executed, "value_of_move"),
    }
    levels = ["network", *LANE]
    lane_totals = (
        recommendations.join(get_latest_scores(score_log), "rec_id")
        .fillna(UNKNOWN_SITE, LANE)
        .groupBy(levels)
        .agg(*alias_columns(aggs))
    )
    totals = lane_totals.groupingSets([levels, levels[:2], levels[:1]], *levels).agg(
        *(F.sum(name).alias(name) for name in aggs)
    )
    grain = (
        when(isnull("sourcedc"), "network")
        .when(isnull("destinationdc"), "source")
        .otherwise("lane")
    )
    return totals.select(grain.alias("grain"), "*")


def compute_live_accuracy(
    scored_daily: DataFrame, outcomes: DataFrame, cutoff: float = CONFIDENT_CUTOFF
) -> DataFrame:
    """Evaluate each recommendation's first score against its latest reported outcome, aggregated per network."""
    scores = scored_daily.filter("probability IS NOT NULL").select(
        "rec_id", "delivered_at", "network", "probability"
    )
    first_scores = deduplicate_by_key(scores, ["rec_id"], asc("delivered_at"))
    return (
        with_class_counts(
            first_scores.join(get_latest_outcomes(outcomes), "rec_id", "left")
        )
        .groupBy("network")
        .agg(
            count("*").alias("scored_recs"),
            count_if(isnull("outcome_id")).alias("open_recs"),
            *alias_columns(confusion_sums(cutoff)),
        )
        .select("*", *metric_columns("accuracy", "precision_rate"))
    )


def compute_label_delay(
    daily: DataFrame, outcomes: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute per-network percentiles of the whole hours from a recommendation's first delivery to its first valid label.

    Runs more recent than the upper percentiles still lack labels and should not yet be used for training or testing.
    """
    first_deliveries = deduplicate_by_key(daily, ["rec_id"], asc("delivered_at"))
    first_outcomes = (
        outcomes.filter(is_labelled())
        .groupBy("rec_id")
        .agg(F.min("received_at").alias("received_at"))
    )
    delay_hours = expr(
        "double((unix_micros(received_at) - unix_micros(delivered_at)) div 3600000000) AS value"
    )
    counts = materialize(
        first_deliveries.join(first_outcomes, "rec_id", "left")
        .groupBy("network", delay_hours)
        .count()
    )
    totals = counts.groupBy("network").agg(
        F.sum("count").alias("rec_count"),
        sum_if(isnotnull("value"), "count").alias("reported_recs"),
    )
    percentiles = compute_exact_percentiles(
        counts.filter("value IS NOT NULL"), ["network"], percents
    )
    return totals.join(percentiles, "network", "left").withColumnsRenamed(
        {f"p{k}": f"p{k}_hours" for k in percents}
    )
