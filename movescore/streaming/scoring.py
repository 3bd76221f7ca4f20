"""Score recommendations as they are delivered."""

from collections import defaultdict
from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from movescore.errors import naming_networks
from movescore.functions.values import utc_day
from movescore.models.forests import Forests
from movescore.operators.quality import get_unscorable_rows
from movescore.operators.skew import deduplicate_by_key
from movescore.plans.scoring import QUARANTINE_FOLDER, build_prediction_rows
from movescore.runtime import create_local_dataframe, run_in_parallel
from movescore.schemas import DELIVERY_KEY, MOVE_DAILY
from movescore.sources.network_tables import NetworkTables
from movescore.sources.tables import PartitionedTable, repartition_for_write
from movescore.streaming.sinks import start

_PARTITION_COLUMN = "delivery_date"
_KEY_SCHEMA = StructType([MOVE_DAILY[name] for name in DELIVERY_KEY])
_QUARANTINE_SCHEMA = StructType([*MOVE_DAILY]).add("reasons", "string")


class DeliveryScorer:
    """Appends each distinct delivery exactly once to its network's prediction table or the `set_aside` quarantine.

    Tables are partitioned by delivery date, and each micro-batch is deduplicated against the keys already
    stored for its dates. This catches duplicates however late they arrive, without accumulating streaming state.
    """

    def __init__(self, deliveries: DataFrame, forests: Forests, output_dir: str):
        self.spark = deliveries.sparkSession
        self.forests = forests
        self._deliveries = deliveries
        self._output = NetworkTables(self.spark, output_dir)
        self._unscorable = self._by_day(
            self._output.beside(QUARANTINE_FOLDER), _QUARANTINE_SCHEMA
        )

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start or resume the job."""
        return start(
            self._deliveries, self.apply, str(self._output.root), trigger_interval
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Score and write a micro-batch, skipping deliveries that are already stored."""
        days_by_network = defaultdict(set)
        for network, day in (
            batch_df.select("network", utc_day("delivered_at")).distinct().collect()
        ):
            days_by_network[network].add(day)
        if days_by_network:
            run_in_parallel(
                self.spark,
                lambda: self._publish(batch_df, days_by_network),
                lambda: self._set_aside(batch_df, days_by_network),
            )

    def predictions(self, deliveries: DataFrame) -> DataFrame:
        """Build the prediction rows for deduplicated deliveries."""
        return build_prediction_rows(deliveries, self.forests)

    def read(self) -> DataFrame:
        """Return the current contents of all prediction tables."""
        return self._output.read(
            self.predictions(create_local_dataframe(self.spark, [], MOVE_DAILY)).schema
        )

    def read_set_aside(self) -> DataFrame:
        """Return the quarantined deliveries and the reasons they could not be scored."""
        return self._unscorable.read()

    def _publish(
        self, batch_df: DataFrame, days_by_network: Mapping[str, set[date]]
    ) -> None:
        tables = {
            network: self._by_day(self._output.path(network), _KEY_SCHEMA)
            for network in days_by_network
        }
        existing_df = reduce(
            DataFrame.union,
            (tables[network].read(days) for network, days in days_by_network.items()),
        )
        predictions_df = self.predictions(
            _get_new_deliveries(batch_df, existing_df)
        ).withColumn(_PARTITION_COLUMN, utc_day("delivered_at"))
        with self._output.staged(
            repartition_for_write(
                predictions_df,
                _PARTITION_COLUMN,
                max(map(len, days_by_network.values())),
            ),
            days_by_network,
            _PARTITION_COLUMN,
        ) as staging_dirs:
            for network, staging_dir in staging_dirs.items():
                with naming_networks("append to the prediction table", network):
                    tables[network].take_files(staging_dir)

    def _set_aside(
        self, batch_df: DataFrame, days_by_network: Mapping[str, set[date]]
    ) -> None:
        all_days = set().union(*days_by_network.values())
        unscorable_df = get_unscorable_rows(batch_df, self.forests.networks)
        with naming_networks("set aside the unscorable rows", *days_by_network):
            self._unscorable.append(
                _get_new_deliveries(unscorable_df, self._unscorable.read(all_days)),
                all_days,
            )

    def _by_day(self, path: str, schema: StructType) -> PartitionedTable:
        return PartitionedTable(
            self.spark, path, schema, _PARTITION_COLUMN, utc_day("delivered_at")
        )


def _get_new_deliveries(deliveries: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Deduplicate deliveries and drop those already in `existing_df`."""
    return deduplicate_by_key(deliveries, DELIVERY_KEY).join(
        existing_df, list(DELIVERY_KEY), "left_anti"
    )
