"""Incrementally maintain training examples and their grid cell counts, updating only changed recommendations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when
from pyspark.sql.types import StructType

from movescore.functions.decision import is_labelled
from movescore.models.examples import Examples, with_split_counts
from movescore.operators.attach import filter_valid_outcomes
from movescore.operators.binning import CELL, FeatureGrid
from movescore.operators.features import is_usable, prepare
from movescore.operators.sampling import assign_fold
from movescore.operators.skew import deduplicate_by_key, join_summary
from movescore.runtime import cached, run_in_parallel
from movescore.schemas import BY_NETWORK, FEATURES, LABEL
from movescore.sources.id_ranges import IdRangeTable
from movescore.sources.storage import Location

# Hold out one in N recommendations from all training so that old and new forests can be compared fairly.
HOLDOUT_MODULUS = 5

# Facts stored per recommendation. Each struct starts with a timestamp (null for history), so the max is the latest.
_FACT_TYPES = {
    "inputs": "struct<at: timestamp, network: string, daystosalvage: int, distance: double, value_of_move: double>",
    "delivered": "struct<at: timestamp, isexecuted: int>",
    "reported": "struct<at: timestamp, outcome_id: bigint, isexecuted: int>",
}
_FACT_SCHEMA = ", ".join(["rec_id bigint", *map(" ".join, _FACT_TYPES.items())])


def build_facts(daily: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Convert batch or streaming deliveries and outcome reports into fact rows for `ExampleStore.merge`."""
    report_struct = struct(col("confirmed_at").alias("at"), "outcome_id", LABEL)
    reports = filter_valid_outcomes(outcomes).select(
        "rec_id", report_struct.alias("reported")
    )
    return _build_delivery_facts(daily, col("delivered_at")).unionByName(
        reports, allowMissingColumns=True
    )


class ExampleStore:
    """Stores one example per recommendation in `<base_dir>/table` and counts per grid cell in `<base_dir>/counts`.

    Features come from the latest delivery, falling back to the history. The label comes from the last confirmed
    report, falling back to the latest known label. New counts and changed rows are committed together before the
    table is updated, so an interrupted merge is completed by the next one without double counting.
    """

    def __init__(self, spark: SparkSession, base_dir: str, seed: int):
        self.spark = spark
        self._table = IdRangeTable(
            spark, f"{base_dir}/table", StructType.fromDDL(_FACT_SCHEMA)
        )
        self._counts = Location(spark, base_dir) / "counts"
        self._in_train = assign_fold(HOLDOUT_MODULUS, seed) > 0

    def start_from(self, history: DataFrame) -> None:
        """Bootstrap the table and counts from the history, unless already initialised."""
        if not self._counts.names():
            facts = _build_delivery_facts(history, lit(None).cast("timestamp"))
            self._table.replace(deduplicate_by_key(facts, ["rec_id"]), history)
            self._count_afresh()

    def merge(self, facts: DataFrame) -> None:
        """Merge a batch from `build_facts`, moving each changed example's count from its old cell to its new one."""
        snapshot_dir = self._latest()
        metadata = (snapshot_dir / "grid").read_record()
        previous = self._examples(snapshot_dir, metadata)
        updates_df = facts.groupBy("rec_id").agg(
            *(F.max(name).alias(f"new_{name}") for name in _FACT_TYPES)
        )
        with cached(self._table.rows_of(facts)) as existing_df:
            merged_cols = (
                greatest(name, f"new_{name}").alias(name) for name in _FACT_TYPES
            )
            with cached(
                join_summary(updates_df, existing_df, ["rec_id"]).select(
                    "rec_id", *merged_cols
                )
            ) as merged_df:
                deltas_df = with_split_counts(
                    _get_usable_examples(existing_df), self._in_train, -1
                ).union(
                    with_split_counts(_get_usable_examples(merged_df), self._in_train)
                )
                counts_df = previous.cells.drop(CELL, "copies").unionByName(
                    deltas_df.drop("rec_id")
                )
                self._store(
                    Examples.of_counts(counts_df, FEATURES, grid=previous.grid),
                    metadata,
                    merged_df,
                )
        self._latest()

    def examples(self) -> Examples:
        """Return the current counts, rebinning if any network's training set has doubled since the bins were fitted."""
        snapshot_dir = self._latest()
        metadata = (snapshot_dir / "grid").read_record()
        examples = self._examples(snapshot_dir, metadata)
        if any(
            count >= 2 * metadata["train_rows"].get(network, 0)
            for network, count in _count_train_rows(examples).items()
        ):
            return self._count_afresh()
        return examples

    def rows(self) -> DataFrame:
        """Return one row per usable example."""
        return _get_usable_examples(self._table.read())

    def test_rows(self) -> DataFrame:
        """Return the holdout examples."""
        return self.rows().filter(~self._in_train)

    def _count_afresh(self) -> Examples:
        examples = Examples.of(self.rows(), FEATURES, self._in_train)
        edges_by_network = {
            network: edges for (network,), edges in examples.grid.edges.items()
        }
        self._store(
            examples,
            {"edges": edges_by_network, "train_rows": _count_train_rows(examples)},
        )
        return examples

    def _store(
        self, examples: Examples, metadata: dict, changed_df: DataFrame | None = None
    ) -> None:
        with self._counts.staging() as staging_dir:
            (staging_dir / "grid").write_record(metadata)
            writes = [
                lambda: examples.cells.filter("train + test > 0").write.parquet(
                    f"{staging_dir}/cells"
                )
            ]
            if changed_df is not None:
                writes.append(
                    lambda: changed_df.write.parquet(f"{staging_dir}/changed")
                )
            run_in_parallel(self.spark, *writes)
            staging_dir.move_to(self._counts.next_in_sequence())

    def _latest(self) -> Location:
        """Return the directory of the latest counts snapshot, after applying its pending changes to the table."""
        snapshot_dir = self._counts / self._counts.names()[-1]
        if (snapshot_dir / "changed").exists() and not (
            snapshot_dir / "applied"
        ).exists():
            self._table.upsert(
                self.spark.read.schema(_FACT_SCHEMA).parquet(f"{snapshot_dir}/changed")
            )
            (snapshot_dir / "applied").write_record({})
        return snapshot_dir

    def _examples(self, snapshot_dir: Location, metadata: dict) -> Examples:
        grid = FeatureGrid(
            BY_NETWORK,
            FEATURES,
            {(network,): edges for network, edges in metadata["edges"].items()},
        )
        return Examples(grid, self.spark.read.parquet(f"{snapshot_dir}/cells"))


def _build_delivery_facts(df: DataFrame, event_time: Column) -> DataFrame:
    return prepare(df).select(
        "rec_id",
        struct(event_time.alias("at"), "network", *FEATURES).alias("inputs"),
        when(is_labelled(), struct(event_time.alias("at"), LABEL)).alias("delivered"),
        lit(None).cast(_FACT_TYPES["reported"]).alias("reported"),
    )


def _get_usable_examples(facts: DataFrame) -> DataFrame:
    label = coalesce(f"reported.{LABEL}", f"delivered.{LABEL}")
    return (
        facts.select("rec_id", "inputs.*", label.alias(LABEL))
        .drop("at")
        .filter(is_usable())
    )


def _count_train_rows(examples: Examples) -> dict[str, int]:
    return dict(
        examples.cells.filter("train > 0").groupBy("network").sum("train").collect()
    )
