"""Cast raw input columns and derive model features."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, lit

from movescore.functions.decision import is_labelled
from movescore.functions.text import read_date, read_integer
from movescore.functions.values import is_finite, utc_day
from movescore.schemas import BY_NETWORK, DAILY, FEATURES, LABEL, LEAD_TIME, TRAINING


def cast_columns(df: DataFrame) -> DataFrame:
    """Parse the two date strings as dates and the label as an integer, leaving other columns unchanged."""
    date_columns = {
        column: read_date(column) for column in ("report_run_date", "dispatchdate")
    }
    return df.withColumns({**date_columns, LABEL: read_integer(LABEL)})


def value_of_move() -> Column:
    """Return the quantity moved multiplied by the unit value."""
    return col("qtymovedinpum") * col("movedvalue")


def prepare(df: DataFrame) -> DataFrame:
    """Cast columns and add the lead time in days and the move value. Used for both training and daily data."""
    lead_time = datediff("dispatchdate", "report_run_date")
    return cast_columns(df).withColumns(
        {LEAD_TIME: lead_time, "value_of_move": value_of_move()}
    )


def days_late() -> Column:
    """Return the days from the planning run to the UTC delivery date. Expects daily rows with parsed dates."""
    return datediff(utc_day("delivered_at"), "report_run_date")


def is_usable(features: Sequence[str] = FEATURES) -> Column:
    """Return a predicate for prepared rows valid for training or testing: finite features and a label of 0 or 1."""
    return is_finite(*features) & is_labelled()


def build_assembler(features: Sequence[str] = FEATURES) -> VectorAssembler:
    """Build a VectorAssembler that combines the given columns, in order, into the `features` vector."""
    return VectorAssembler(inputCols=list(features), outputCol="features")


def assemble(prepared_df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Filter to rows whose features are all finite and add the feature vector."""
    return build_assembler(features).transform(prepared_df.filter(is_finite(*features)))


def unpivot_features(
    prepared_df: DataFrame,
    features: Sequence[str],
    id_columns: Sequence[str] = BY_NETWORK,
) -> DataFrame:
    """Unpivot to one row per input row and feature, with the feature name in `feature` and a double in `value`."""
    wide_df = prepared_df.select(
        *id_columns, *(col(feature).cast("double") for feature in features)
    )
    return wide_df.unpivot(list(id_columns), list(features), "feature", "value")


def union_training_and_daily(training: DataFrame, daily: DataFrame) -> DataFrame:
    """Union two DataFrames with the same columns, prepending a `kind` column that identifies the source."""
    return training.select(lit(TRAINING).alias("kind"), "*").union(
        daily.select(lit(DAILY), "*")
    )


def list_networks(df: DataFrame) -> list[str]:
    """Return the distinct network names in ascending byte order."""
    return sorted(row.network for row in df.select("network").distinct().collect())
