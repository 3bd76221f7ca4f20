"""Label predicates and decision thresholds for the predicted execution probability."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from movescore.schemas import LABEL

# A recommendation is classified as executed above DEFAULT_CUTOFF and acted on above CONFIDENT_CUTOFF (the 80% rule).
DEFAULT_CUTOFF = 0.5
CONFIDENT_CUTOFF = 0.8


def is_executed() -> Column:
    """Check whether the integer label is 1 (move executed), usually the minority class."""
    return col(LABEL) == 1


def is_unexecuted() -> Column:
    """Check whether the integer label is 0 (move not executed), usually the majority class."""
    return col(LABEL) == 0


def is_labelled() -> Column:
    """Check whether the integer label is 0 or 1. A null label yields null."""
    return col(LABEL).isin(0, 1)


def has_probability() -> Column:
    """Check whether `probability` is in [0, 1], which excludes null and NaN."""
    return col("probability").between(0.0, 1.0)


def is_flagged(cutoff: float | Column) -> Column:
    """Check whether `probability` is strictly above the cutoff."""
    return col("probability") > cutoff


def prediction(cutoff: float = DEFAULT_CUTOFF) -> Column:
    """Return 1.0 if `probability` is above the cutoff, 0.0 if it is at or below it, and null if it is null."""
    return is_flagged(cutoff).cast("double")


def confidence_flag(cutoff: float = CONFIDENT_CUTOFF) -> Column:
    """Return 1 if `probability` is above the cutoff and 0 otherwise, including when it is null."""
    return when(is_flagged(cutoff), 1).otherwise(0)
