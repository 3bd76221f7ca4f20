"""Route rows that would break training to a quarantine table."""

from pyspark.sql import DataFrame

from movescore.operators.features import cast_columns
from movescore.operators.quality import with_training_rejection_reasons
from movescore.runtime import run_in_parallel
from movescore.sources.tables import replace_table


def quarantine_invalid_rows(
    history: DataFrame, training_path: str, quarantine_path: str
) -> list[DataFrame]:
    """Cast and write the valid rows, and quarantine the raw invalid rows with their `reasons`. Returns both tables."""
    validated_df = with_training_rejection_reasons(history)
    return run_in_parallel(
        history.sparkSession,
        lambda: replace_table(
            cast_columns(validated_df.filter("reasons = ''").drop("reasons")),
            training_path,
        ),
        lambda: replace_table(validated_df.filter("reasons != ''"), quarantine_path),
    )
