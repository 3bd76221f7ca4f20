"""Sinks that keep a stored table in sync with a stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from movescore.runtime import cached, materialize, run_in_parallel
from movescore.sources.id_ranges import MAX_ROWS_PER_RANGE, IdRangeTable


def start(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame], None],
    output_dir: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `batch_fn` on each micro-batch and checkpoints to `<output_dir>/_progress`.

    `trigger_interval` is a duration such as '5 minutes'. If None, the query processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            batch_fn(batch_df)

    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{output_dir}/_progress"
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


class RecommendationSummarySink:
    """Maintains a summary table derived from each recommendation's full event history.

    Each micro-batch is merged with the events in `<output_dir>/events` for the same recommendations. Their
    summaries are then recomputed and upserted into `<output_dir>/table`. Events are deduplicated, so arrival
    order, batch boundaries and replayed batches do not affect the result.
    """

    def __init__(
        self,
        events: DataFrame,
        summary_fn: Callable[[DataFrame], DataFrame],
        schema: StructType,
        output_dir: str,
        rows_per_range: int = MAX_ROWS_PER_RANGE,
    ):
        self._events = events
        self._summarise = summary_fn
        self._folder = output_dir
        self._known = IdRangeTable(
            events.sparkSession, f"{output_dir}/events", events.schema, rows_per_range
        )
        self._table = IdRangeTable(
            events.sparkSession, f"{output_dir}/table", schema, rows_per_range
        )

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start or resume the job."""
        return start(self._events, self.apply, self._folder, trigger_interval)

    def apply(self, batch_df: DataFrame) -> None:
        """Merge a micro-batch of events and upsert the affected summaries."""
        events = materialize(
            self._known.rows_of(batch_df).unionByName(batch_df).distinct()
        )
        run_in_parallel(
            batch_df.sparkSession,
            lambda: self._known.upsert(events),
            lambda: self._table.upsert(self._summarise(events)),
        )

    def read(self) -> DataFrame:
        """Return the current contents of the summary table."""
        return self._table.read()
