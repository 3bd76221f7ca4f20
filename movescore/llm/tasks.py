"""Utilities for memory-bounded Python tasks: Arrow batch slicing, broadcast objects and per-worker caches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from movescore.llm.columns import restore_passthrough_columns, alias_passthrough_columns

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 20
# Fixed overhead added to each row's text size, which caps a slice of short rows at a few thousand.
ROW_OVERHEAD_BYTES = 256
MAX_CACHED_WORDS = 300_000
MAX_CACHED_WORD_LENGTH = 64


def map_slices(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Run `mapInArrow` over batches of about `slice_bytes` of text. Rows larger than that are not split.

    Spark's default batches would use tens of megabytes of off-heap memory, several times per task, so this sets a
    small batch size on the session unless one is already configured.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return df.mapInArrow(
        lambda batches: func(_slice_batches(batches, slice_bytes)), schema
    )


def _slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_bytes = np.full(batch.num_rows, ROW_OVERHEAD_BYTES)
        for column in batch.columns:
            if column.type in (pa.string(), pa.large_string()):
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff(np.cumsum(row_bytes) // slice_bytes, prepend=-1)
        )
        for start, stop in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def map_rows(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Sequence[pa.Array]],
    result_ddl: str,
    keep: Sequence[str],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to `inputs` as Arrow arrays and return the `keep` columns plus its results, one per input row."""
    result_schema = StructType.fromDDL(result_ddl)
    num_passthrough = len(keep)
    input_df = df.select(
        *alias_passthrough_columns(keep),
        *(column.alias(f"_input{i}") for i, column in enumerate(inputs)),
    )
    schema = StructType([*input_df.schema.fields[:num_passthrough], *result_schema])
    names = schema.names

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [
                    *batch.columns[:num_passthrough],
                    *func(*batch.columns[num_passthrough:]),
                ],
                names,
            )

    return map_slices(input_df, process_batches, schema, slice_bytes).select(
        *restore_passthrough_columns(keep, result_schema.names)
    )


class _CloudpickleWrapper:
    """Serializes a broadcast value with cloudpickle so that its code is included, as it is for task closures."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object. Each Python worker deserializes it once, so tasks reuse its caches."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class WordCache(dict):
    """A bounded cache that memoizes a function for short strings.

    Frequent words tend to appear early, so a full cache evicts its newest quarter and hits need no bookkeeping.
    The function must not reference the cache's owner: the reference cycle would make the cache outlive its broadcast.
    """

    def __init__(
        self, compute: Callable[[str], object], capacity: int = MAX_CACHED_WORDS
    ):
        super().__init__()
        self.compute, self.capacity = compute, capacity

    def __missing__(self, word: str) -> object:
        value = self.compute(word)
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            if len(self) >= self.capacity:
                for _ in range(0, self.capacity, 4):
                    self.popitem()
            self[word] = value
        return value
