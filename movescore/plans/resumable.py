"""Resumable publishing with per-network checkpoints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import StructType

from movescore.operators.features import list_networks
from movescore.runtime import create_local_dataframe, log
from movescore.sources.network_tables import NetworkTables
from movescore.sources.storage import encode_folder_name, decode_folder_name


class ResumableRun:
    """Publishes network by network and records each finished one under `_runs/<run_id>` in the output folder.

    A network is recorded only after its table is in place. A stop in between merely repeats that
    one overwrite. An instance holds no state, so any process can take the run up by its id.
    """

    def __init__(self, output: NetworkTables, run_id: str):
        self.output = output
        self._attempts = output.root / "_runs" / encode_folder_name(run_id) / "attempts"
        self._finished = self._attempts.parent / "finished"

    def finished(self) -> dict[str, int]:
        """Return a mapping from each finished network to the number of the attempt that published it."""
        return {
            decode_folder_name(name): (self._finished / name).read_record()["attempt"]
            for name in self._finished.names()
        }

    def attempt(self, df: DataFrame, networks: list[str] | None = None) -> None:
        """Publish the unfinished networks in ascending name order, stopping at the first failure."""
        networks = list_networks(df) if networks is None else networks
        remaining = sorted(
            {*networks, *self.output.published_before()}.difference(self.finished())
        )
        attempt_path = self._attempts.next_in_sequence()
        attempt_path.write_record({"remaining": remaining})
        attempt_number = int(attempt_path.name)
        for network in remaining:
            self.output.replace_one(df, network)
            (self._finished / encode_folder_name(network)).write_record(
                {"attempt": attempt_number}
            )
            log.info("Attempt %d published network %r", attempt_number, network)

    def summary(self) -> DataFrame:
        """Return the attempt number, row counts and probability sum for each finished network."""
        finished = self.finished()
        schema = StructType.fromDDL(
            "network string, prediction double, probability double"
        )
        stats_df = (
            self.output.read(schema, finished)
            .groupBy("network")
            .agg(
                count("*").alias("published_rows"),
                count_if(col("prediction") == 1).alias("predicted_rows"),
                F.sum("probability").alias("probability_sum"),
            )
        )
        attempts_df = create_local_dataframe(
            self.output.spark,
            finished.items(),
            "network string, finished_in_attempt int",
        )
        return attempts_df.join(stats_df, "network", "left").fillna(0)
