"""Parquet tables that remain readable if a write fails."""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from movescore.runtime import create_local_dataframe
from movescore.sources.storage import Location

REPARTITION_THRESHOLD = 4


def repartition_for_write(
    df: DataFrame, partition_col: str, partition_count: int
) -> DataFrame:
    """Rebalance before writing to many partitions, since each task writes a file per partition it has rows for."""
    return (
        df.hint("rebalance", partition_col)
        if partition_count > REPARTITION_THRESHOLD
        else df
    )


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table once the new data is fully staged, and return its new contents."""
    table = Location(df.sparkSession, path)
    with table.parent.staging() as staging_dir:
        df.write.partitionBy(*partition_by).parquet(str(staging_dir))
        table.parent.swap_in({table.name: staging_dir})
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


class PartitionedTable:
    """A Parquet table that supports partition-level updates.

    Cost scales with the affected partitions, not the table size. Rows are stored under
    `<partition_col>=<value>`, where the value comes from the date or integer expression `partition_expr`.
    All new partitions are staged before any is swapped in, and a failed update is fully rolled back.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_col: str,
        partition_expr: Column,
    ):
        self.spark = spark
        self.schema = schema
        self._folder = Location(spark, path)
        self._partition = partition_col
        self._value = coalesce(partition_expr.cast("string"), lit("unknown"))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of `df`. Collects at most one value per partition directory."""
        return [row[0] for row in df.select(self._value).distinct().collect()]

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the given partitions (all by default). The result is empty if the table does not exist yet."""
        existing_dirs = self._folder.entries()
        selected = (
            existing_dirs.keys()
            if partitions is None
            else existing_dirs.keys() & self._folders_of(partitions)
        )
        if not selected:
            return create_local_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*(str(existing_dirs[name]) for name in sorted(selected)))

    def replace(self, df: DataFrame, partitions: Collection) -> None:
        """Overwrite the whole table with `df`, whose rows must belong to the given partitions."""
        self._swap_in(
            df, sorted({*self._folders_of(partitions), *self._folder.entries()})
        )

    def replace_partitions(
        self, df: DataFrame, partitions: Collection, grouped: bool = False
    ) -> None:
        """Overwrite the given partitions in order, truncating any that have no rows in `df`.

        Set `grouped` to skip the rebalance when `df` is already clustered by partition.
        """
        self._swap_in(df, self._folders_of(partitions), grouped)

    def append(self, df: DataFrame, partitions: Collection) -> None:
        """Append rows to the given partitions. Files are staged and only moved in after the write succeeds."""
        with self._folder.staging() as staging_dir:
            self._write(df, staging_dir, len(partitions))
            self.take_files(staging_dir)

    def take_files(self, source_dir: Location) -> None:
        """Move files into this table from a directory with the same partition layout."""
        existing_dirs = self._folder.entries()
        for name in source_dir.names():
            source = source_dir / name
            target = existing_dirs.get(name) or self._folder / name
            if name not in existing_dirs:
                source.move_to(target)
                continue
            for file in source.names():
                (source / file).move_to(target / file)

    def _swap_in(
        self, df: DataFrame, partition_dirs: list[str], grouped: bool = False
    ) -> None:
        with self._folder.staging() as staging_dir:
            self._write(df, staging_dir, 1 if grouped else len(partition_dirs))
            written_dirs = set(staging_dir.names())
            if unexpected_dirs := written_dirs.difference(partition_dirs):
                raise ValueError(
                    f"Rows for {sorted(unexpected_dirs)} lie outside the partitions to replace"
                )
            for name in set(partition_dirs) - written_dirs:
                (staging_dir / name).make_folder()
            self._folder.swap_in({name: staging_dir / name for name in partition_dirs})

    def _write(self, df: DataFrame, output_dir: Location, partition_count: int) -> None:
        output_df = df.select(*self.schema.names, self._value.alias(self._partition))
        repartition_for_write(
            output_df, self._partition, partition_count
        ).write.partitionBy(self._partition).parquet(str(output_dir))

    def _folders_of(self, partitions: Iterable) -> list[str]:
        return [f"{self._partition}={value}" for value in partitions]
