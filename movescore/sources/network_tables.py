"""Read and write the published output: one `<network>_prediction` table per network under a root directory."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import StructType

from movescore.errors import (
    STORAGE_FAILURES,
    ConfigError,
    NetworkError,
    naming_networks,
)
from movescore.operators.features import list_networks
from movescore.runtime import cached, map_in_parallel, create_local_dataframe
from movescore.sources.storage import Location, encode_folder_name, decode_folder_name

# Formats whose transaction log makes overwrites atomic and retains the previous version.
TRANSACTIONAL_FORMATS = frozenset({"delta"})

_TABLE_SUFFIX = "_prediction"
_ROUTE_COLUMN = "route"


class NetworkTables:
    """The prediction tables in an output folder. Other content of the folder is left alone."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = Location(spark, root)
        self.fmt = fmt

    def path(self, network: str) -> str:
        """Return the path of a network's published table."""
        return f"{self.root}/{self._name(network)}"

    def beside(self, name: str) -> str:
        """Return the path of an auxiliary table, such as a report, in the output directory."""
        return f"{self.root}/{name}"

    def networks(self) -> list[str]:
        """List the networks that have a table in the output directory."""
        return self._networks_among(sorted(self.root.entries()))

    def published_before(self) -> list[str]:
        """List the previously published networks, whose tables the next publish must overwrite."""
        return self._networks_among(self.root.claimed())

    def refuse_to_overwrite(self, inputs: Iterable[str]) -> None:
        """Stop if an input lies in the output folder, where publishing could replace it."""
        for path in inputs:
            if self.root.holds(Location(self.spark, path)):
                raise ConfigError(
                    f"The input {path} lies in the output folder {self.root}"
                )

    def read(
        self, schema: StructType, networks: Iterable[str] | None = None
    ) -> DataFrame:
        """Read and union the tables of the given networks, or of all networks by default."""
        dfs = [
            self._read_one(network, schema)
            for network in (self.networks() if networks is None else networks)
        ]
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else create_local_dataframe(self.spark, [], schema)
        )

    def replace(self, rows: DataFrame, networks: Iterable[str]) -> DataFrame:
        """Overwrite all tables with `rows` and return their new contents.

        `networks` lists the networks that consumers expect a table for. These and any previously
        published networks get an empty table if they have no rows, so no stale data remains.
        """
        expected_networks = {*networks, *self.published_before()}
        if self.fmt in TRANSACTIONAL_FORMATS:
            with cached(rows):
                written_networks = list_networks(rows)
                map_in_parallel(
                    self.spark,
                    lambda network: self.replace_one(rows, network),
                    written_networks,
                )
        else:
            with self.staged(rows, expected_networks) as written_networks:
                for network, staged_dir in written_networks.items():
                    with naming_networks("replace the prediction table", network):
                        self.root.claim(self._name(network))
                        self.root.swap_in({self._name(network): staged_dir})
        for network in expected_networks.difference(written_networks):
            self.replace_one(
                create_local_dataframe(self.spark, [], rows.schema), network
            )
        return self.read(rows.schema, sorted(expected_networks.union(written_networks)))

    def replace_one(self, rows: DataFrame, network: str) -> None:
        """Overwrite one network's table with the rows for that network."""
        writer = rows.filter(col("network") == network).write.format(self.fmt)
        with naming_networks("write the prediction table", network):
            self.root.claim(self._name(network))
            if self.fmt in TRANSACTIONAL_FORMATS:
                writer.mode("overwrite").save(self.path(network))
                return
            with self.root.staging() as staging_dir:
                writer.save(str(staging_dir))
                self.root.swap_in({self._name(network): staging_dir})

    @contextmanager
    def staged(
        self, rows: DataFrame, expected_networks: Iterable[str], *partition_by: str
    ) -> Iterator[dict[str, Location]]:
        """Stage all networks in a single write and yield each network's directory for the caller to commit."""
        routed_df = rows.withColumn(_ROUTE_COLUMN, concat(lit("x"), F.hex("network")))
        with self.root.staging() as staging_dir:
            try:
                routed_df.write.format(self.fmt).partitionBy(
                    _ROUTE_COLUMN, *partition_by
                ).save(str(staging_dir))
            except STORAGE_FAILURES as exc:
                raise NetworkError(
                    "write the prediction table",
                    _find_failed_networks(rows, expected_networks),
                ) from exc
            yield {
                bytes.fromhex(
                    name.removeprefix(f"{_ROUTE_COLUMN}=x")
                ).decode(): staging_dir
                / name
                for name in staging_dir.names()
            }

    def _read_one(self, network: str, schema: StructType) -> DataFrame:
        reader = self.spark.read.format(self.fmt)
        if self.fmt not in TRANSACTIONAL_FORMATS:
            reader = reader.schema(schema)
        with naming_networks("read the prediction table", network):
            table_path = self.root.entries().get(
                self._name(network), self.path(network)
            )
            return reader.load(str(table_path)).select(schema.names)

    @staticmethod
    def _name(network: str) -> str:
        return encode_folder_name(network) + _TABLE_SUFFIX

    @staticmethod
    def _networks_among(names: Iterable[str]) -> list[str]:
        return [
            decode_folder_name(name.removesuffix(_TABLE_SUFFIX))
            for name in names
            if name.endswith(_TABLE_SUFFIX)
        ]


def _find_failed_networks(
    rows: DataFrame, expected_networks: Iterable[str]
) -> set[str]:
    """Identify the networks that caused a failed write by retrying each against the `noop` sink.

    If none fails in isolation, assume a storage failure and return all networks.
    """
    networks = set(expected_networks)
    successful_networks = set()
    with suppress(*STORAGE_FAILURES):
        networks.update(list_networks(rows))
    for network in networks:
        with suppress(*STORAGE_FAILURES):
            rows.filter(col("network") == network).write.format("noop").mode(
                "append"
            ).save()
            successful_networks.add(network)
    return networks - successful_networks or networks
