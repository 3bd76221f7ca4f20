"""Store all forest versions and track the serving version for each network."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from movescore.errors import JobError
from movescore.operators.features import list_networks
from movescore.runtime import create_local_dataframe
from movescore.schemas import FOREST_NODES
from movescore.sources.storage import Location


class ModelRegistry:
    """Write-once store of node tables under `versions/` and numbered serving records under `service/`.

    A promotion is committed by writing one small record after the version is complete, so readers
    always see usable forests, even if a writer fails partway through.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._versions = Location(spark, root) / "versions"
        self._service = Location(spark, root) / "service"

    def add(self, nodes: DataFrame, test_results: DataFrame | None = None) -> str:
        """Register forests with optional test results and return the new version."""
        with self._versions.staging() as staging_dir:
            nodes.select(FOREST_NODES.names).write.parquet(f"{staging_dir}/nodes")
            if test_results is not None:
                test_results.write.parquet(f"{staging_dir}/test_results")
            version = self._versions.next_in_sequence()
            staging_dir.move_to(version)
        return version.name

    def nodes(self, version: str) -> DataFrame:
        """Read a version's node table, whether or not it is currently serving."""
        return self.spark.read.schema(FOREST_NODES).parquet(
            f"{self._versions}/{version}/nodes"
        )

    def test_results(self, version: str) -> DataFrame:
        """Read the test results stored with a version."""
        return self.spark.read.parquet(f"{self._versions}/{version}/test_results")

    def promote(self, version: str, networks: Iterable[str] | None = None) -> None:
        """Serve a version for the given networks (default: all it contains). Promote an earlier one to roll back."""
        available = list_networks(self.nodes(version))
        promoted = available if networks is None else list(networks)
        if missing := sorted(set(promoted) - set(available)):
            raise JobError(f"Version {version} has no forest for {missing}")
        self._service.next_in_sequence().write_record(
            self.in_service() | dict.fromkeys(promoted, version)
        )

    def in_service(self) -> dict[str, str]:
        """Return the current serving version for each network."""
        records = self._service.names()
        return (self._service / records[-1]).read_record() if records else {}

    def serving_nodes(self, versions: Mapping[str, str] | None = None) -> DataFrame:
        """Union each network's nodes from the given version, defaulting to its serving version."""
        versions = self.in_service() if versions is None else versions
        forests = (
            self.nodes(version).filter(col("network") == network)
            for network, version in versions.items()
        )
        return reduce(
            DataFrame.union,
            forests,
            create_local_dataframe(self.spark, [], FOREST_NODES),
        )
