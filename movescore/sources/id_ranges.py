"""A table range-partitioned by `rec_id`, so that an upsert rewrites only the affected partitions."""

import json
import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, from_json, get, lit
from pyspark.sql.types import StructType

from movescore.errors import InputError
from movescore.operators import skew
from movescore.runtime import cached
from movescore.sources.storage import Location
from movescore.sources.tables import PartitionedTable, repartition_for_write

MAX_ROWS_PER_RANGE = 4_000_000
# Up to that cap, a range may hold this many rows per range in the table, so small tables still get several ranges.
ROWS_PER_SIBLING = 500
SAMPLE_ROWS_PER_SPLIT = 32
MIN_ID = -(2**63)

_PARTITION_COLUMN = "ids_from"
_RANGE_START_COLUMN = "range_start"


class IdRangeTable:
    """A Parquet table whose `ids_from=<id>` partitions each cover that `rec_id` up to the next partition's start.

    An upsert reads and rewrites only the ranges containing its ids. Most upserts affect recent ids, which span few
    ranges. A range exceeding `most_rows` is split on rewrite, keeping the cost bounded at any table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        most_rows: int = MAX_ROWS_PER_RANGE,
    ):
        self.schema = schema
        self._folder = Location(spark, path)
        self._most_rows = most_rows
        self._ranges = PartitionedTable(
            spark,
            path,
            StructType([*schema]).add(_RANGE_START_COLUMN, "long"),
            _PARTITION_COLUMN,
            col(_RANGE_START_COLUMN),
        )

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if the table has not been written yet."""
        starts = self._starts()
        return self._read(starts, starts)

    def rows_of(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored rows whose ids appear in the batch.

        Unmatched rows are not shuffled, except for Bloom filter false positives when the batch is very large.
        """
        starts = self._starts()
        ids_df = batch_df.select("rec_id")
        range_counts = _count_rows_per_range(ids_df, starts)
        matched_df, _, _ = _split_by_batch_ids(
            self._read(list(range_counts), starts), ids_df, range_counts
        )
        return matched_df

    def upsert(self, df: DataFrame) -> None:
        """Insert the given rows, replacing all stored rows with the same ids."""
        starts = self._starts()
        with cached(df.select(self.schema.names)) as df:
            if range_counts := _count_rows_per_range(df, starts):
                stored_df = self._read(list(range_counts), starts)
                _, retained_df, shuffled_df = _split_by_batch_ids(
                    stored_df, df, range_counts
                )
                self._rewrite(
                    df.union(shuffled_df),
                    retained_df,
                    stored_df.union(df),
                    list(range_counts),
                    starts,
                )

    def replace(self, df: DataFrame, approx_ids_df: DataFrame) -> None:
        """Overwrite the table with `df`. `approx_ids_df` has roughly the same ids and is cheaper to scan."""
        starts = self._starts()
        self._rewrite(
            df.select(self.schema.names),
            self._read([], starts),
            approx_ids_df,
            starts,
            starts,
        )

    def _starts(self) -> list[int]:
        names = self._folder.entries()
        if unexpected_names := [
            name for name in names if not name.startswith(f"{_PARTITION_COLUMN}=")
        ]:
            raise InputError(
                f"{self._folder} is no table of id ranges: it holds {unexpected_names[0]}"
            )
        return sorted({MIN_ID, *(int(name.partition("=")[2]) for name in names)})

    def _read(self, selected_starts: Sequence[int], starts: Sequence[int]) -> DataFrame:
        """Read the selected ranges, filtering out any out-of-range rows left by an interrupted split."""
        stored_df = self._ranges.read(selected_starts).withColumnRenamed(
            _RANGE_START_COLUMN, "stored_in"
        )
        return (
            _with_range_start(stored_df, starts)
            .filter(f"stored_in = {_RANGE_START_COLUMN}")
            .select(self.schema.names)
        )

    def _rewrite(
        self,
        new_df: DataFrame,
        retained_df: DataFrame,
        approx_ids_df: DataFrame,
        affected_starts: Sequence[int],
        starts: Sequence[int],
    ) -> None:
        """Rewrite the affected ranges, splitting oversized ones.

        Retained rows come from their range's files and need no shuffle. A range being split is swapped in last.
        """
        split_points = self._cuts(approx_ids_df.select("rec_id"), starts)
        starts = sorted({*starts, *split_points})
        output_starts = sorted({*affected_starts, *split_points}, reverse=True)
        output_df = _with_range_start(retained_df, starts).union(
            repartition_for_write(
                _with_range_start(new_df, starts),
                _RANGE_START_COLUMN,
                len(output_starts),
            )
        )
        self._ranges.replace_partitions(output_df, output_starts, grouped=True)

    def _cuts(self, ids_df: DataFrame, starts: Sequence[int]) -> list[int]:
        """Sample ids to find split points that divide oversized ranges into ranges of about half the row limit."""
        row_count = ids_df.count()
        row_limit = min(
            self._most_rows,
            max(
                ROWS_PER_SIBLING * len(starts),
                math.isqrt(2 * ROWS_PER_SIBLING * row_count),
            ),
        )
        if row_count <= row_limit:
            return []
        samples_per_split = min(SAMPLE_ROWS_PER_SPLIT, row_limit / 2)
        sampled_ids = np.sort(
            ids_df.sample(2 * samples_per_split / row_limit, seed=0)
            .toArrow()["rec_id"]
            .to_numpy()
        )
        range_samples = np.split(
            sampled_ids,
            np.searchsorted(sampled_ids.astype(float), np.array(starts, float)),
        )
        step = math.ceil(samples_per_split)
        split_points = {
            float(rec_id): int(rec_id)
            for sample in range_samples
            if len(sample) > 2 * samples_per_split
            for rec_id in sample[step::step]
        }
        return [
            split_points[boundary]
            for boundary in split_points.keys() - set(map(float, starts))
        ]


def _with_range_start(df: DataFrame, starts: Sequence[int]) -> DataFrame:
    """Add the start of each row's range. Ids are compared as doubles, which preserves their order."""
    bucketizer = Bucketizer(
        splits=[-math.inf, *map(float, starts), math.inf],
        inputCol="rec_id",
        outputCol=_RANGE_START_COLUMN,
    )
    range_start = get(
        from_json(lit(json.dumps(starts)), "array<long>"),
        col(_RANGE_START_COLUMN).cast("int") - 1,
    )
    return bucketizer.transform(df).withColumn(_RANGE_START_COLUMN, range_start)


def _count_rows_per_range(df: DataFrame, starts: Sequence[int]) -> dict[int, int]:
    return dict(
        _with_range_start(df.select("rec_id"), starts)
        .groupBy(_RANGE_START_COLUMN)
        .count()
        .collect()
    )


def _split_by_batch_ids(
    stored_df: DataFrame, batch_df: DataFrame, range_counts: Mapping[int, int]
) -> list[DataFrame]:
    """Split the stored rows by batch id into matched, unshuffled unmatched and shuffled unmatched rows.

    If there are too many ids to broadcast, a Bloom filter is applied first and only candidate matches are joined.
    """
    ids_df = batch_df.select("rec_id").distinct().withColumn("marked", lit(True))
    if sum(range_counts.values()) <= skew.BROADCAST_VALUES:
        joined_df = stored_df.join(broadcast(ids_df), "rec_id", "left")
        unmatched_dfs = joined_df.filter("marked IS NULL"), stored_df.filter(lit(False))
    else:
        unmatched_df, candidates_df = skew.split_by_bloom_filter(
            stored_df, batch_df, "rec_id"
        )
        joined_df = skew.join_salted(
            candidates_df, ids_df, ["rec_id"], keys_like=stored_df
        )
        unmatched_dfs = unmatched_df, joined_df.filter("marked IS NULL")
    return [
        df.select(stored_df.columns)
        for df in (joined_df.filter("marked"), *unmatched_dfs)
    ]
