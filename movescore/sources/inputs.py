"""Locate, validate and read the training and daily inputs of a run."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, raise_error, xxhash64
from pyspark.sql.types import NumericType, StructField, StructType

from movescore import schemas
from movescore.errors import STORAGE_FAILURES, InputError, NetworkError, TableError
from movescore.runtime import map_in_parallel, create_local_dataframe, log
from movescore.schemas import (
    BUSINESS_COLUMNS,
    DAILY,
    DELIVERY_KEY,
    LABEL,
    PUBLISHED,
    TRAINING,
)
from movescore.sources.datasets import read_table_stream
from movescore.sources.network_tables import TRANSACTIONAL_FORMATS
from movescore.sources.storage import Location

_NUMERIC_COLUMNS = ("qtymovedinpum", "movedvalue", "daystosalvage", "distance")
_REQUIRED_COLUMNS = {
    TRAINING: ("report_run_date", "dispatchdate", LABEL, *_NUMERIC_COLUMNS),
    DAILY: BUSINESS_COLUMNS,
    PUBLISHED: (*BUSINESS_COLUMNS, "prediction"),
}
_SCHEMAS_BY_KIND = {
    TRAINING: schemas.MOVE_HISTORY,
    DAILY: schemas.MOVE_DAILY,
    PUBLISHED: schemas.PUBLISHED_PREDICTIONS,
}


@dataclass(frozen=True)
class InputSource:
    """A source of `TRAINING`, `DAILY` or `PUBLISHED` recommendations in a self-describing format.

    `location` is either a single table with a `network` column or one directory per network.
    """

    kind: str
    location: str | Mapping[str, str]
    fmt: str = "parquet"

    @property
    def paths(self) -> dict[str | None, str]:
        """Input paths keyed by network. A table containing all networks has the key None."""
        return (
            {None: self.location}
            if isinstance(self.location, str)
            else dict(self.location)
        )

    @property
    def networks(self) -> list[str]:
        """The networks that have their own input directory."""
        return [network for network in self.paths if network is not None]

    @contextmanager
    def naming_networks(self) -> Iterator[None]:
        """Re-raise failures that mention an input path as a `NetworkError` identifying the affected networks."""
        try:
            yield
        except (NetworkError, TableError, *STORAGE_FAILURES) as exc:
            message = unquote(f"{exc} {exc.__cause__}")
            affected_paths = {
                network: path
                for network, path in self.paths.items()
                if _mentions_path(message, path)
            }
            if not affected_paths:
                raise
            action = f"read the {self.kind} input {', '.join(affected_paths.values())}"
            raise NetworkError(action, affected_paths.keys() - {None}) from exc

    def delivered_on(
        self, spark: SparkSession, day: date, subdir_template: str = "{day}"
    ) -> InputSource:
        """Restrict the source to one day's subdirectories. Networks without one have no deliveries and are skipped."""
        subdir = subdir_template.format(day=day)
        day_dirs = {
            network: Location(spark, path) / subdir
            for network, path in self.paths.items()
        }
        return replace(
            self,
            location={
                network: str(path)
                for network, path in day_dirs.items()
                if path.exists()
            },
        )


def _mentions_path(message: str, path: str) -> bool:
    return (
        re.search(rf"{re.escape(unquote(path).rstrip('/'))}(?![\w-])", message)
        is not None
    )


class ValidationIssue(NamedTuple):
    """The reason an input directory failed validation: 'missing', 'missing_column' or 'wrong_type'."""

    status: str
    column_name: str | None = None


@dataclass(frozen=True)
class _InputFolder:
    """A single input directory. `stored` holds its schema fields, or None if it is unreadable."""

    source: InputSource
    network: str | None
    path: str
    stored: dict[str, StructField] | None = None

    def inspected(self, spark: SparkSession) -> _InputFolder:
        """Infer the schema from all file footers in a Spark job, so corrupt files are detected before the run."""
        try:
            schema = (
                spark.read.format(self.source.fmt)
                .option("mergeSchema", True)
                .load(self.path)
                .schema
            )
        except STORAGE_FAILURES as exc:
            log.warning(
                "Cannot read %s: %s", self.path, str(exc).partition("\n\tat ")[0]
            )
            return self
        return replace(self, stored={field.name.lower(): field for field in schema})

    def faults(self) -> list[ValidationIssue]:
        if self.stored is None:
            return [ValidationIssue("missing")]
        required = _REQUIRED_COLUMNS[self.source.kind] + (
            ("network",) if self.network is None else ()
        )
        missing = [name for name in required if name not in self.stored]
        numeric = [name for name in _NUMERIC_COLUMNS if name in self.stored]
        mistyped = [
            name
            for name in numeric
            if not isinstance(self.stored[name].dataType, NumericType)
        ]
        return [ValidationIssue("missing_column", name) for name in missing] + [
            ValidationIssue("wrong_type", name) for name in mistyped
        ]

    def describe(self, issue: ValidationIssue) -> str:
        scope = "all networks" if self.network is None else f"network {self.network!r}"
        reason = (
            f"{issue.status} {issue.column_name}"
            if issue.column_name
            else "missing or unreadable"
        )
        return f"{self.source.kind} input of {scope} at {self.path}: {reason}"

    def rows(self, spark: SparkSession) -> DataFrame:
        """Read the directory, casting columns to the declared schema where their types differ."""
        target_schema = _SCHEMAS_BY_KIND[self.source.kind]
        reader = spark.read.format(self.source.fmt)
        if self.source.fmt not in TRANSACTIONAL_FORMATS:
            reader = reader.schema(
                StructType(
                    [self.stored.get(field.name, field) for field in target_schema]
                )
            )
        return reader.load(self.path).select(
            [self._column(field) for field in target_schema]
        )

    def _column(self, target_field: StructField) -> Column | str:
        stored_field = self.stored.get(target_field.name)
        if target_field.name == "network" and self.network is not None:
            value = lit(self.network)
        elif stored_field is None:
            value = self._content_id() if target_field.name == "rec_id" else lit(None)
        elif stored_field.dataType == target_field.dataType:
            return target_field.name
        elif target_field.name == LABEL:
            value = col(LABEL).try_cast("int")
        else:
            value = col(target_field.name)
        return value.try_cast(target_field.dataType).alias(target_field.name)

    def _content_id(self) -> Column:
        """Build a surrogate key by hashing the stored values.

        The hashed columns must not be aliased in the same projection: Spark's constraint propagation
        would repeat the hash's constraints for every subset of aliased inputs.
        """
        hash_columns = [
            name for name in ("network", *BUSINESS_COLUMNS) if name in self.stored
        ]
        return xxhash64(
            lit(self.network or ""), *hash_columns, *map(isnull, hash_columns)
        )


def _inspect_folders(
    spark: SparkSession, inputs: Sequence[InputSource]
) -> list[_InputFolder]:
    folders = [
        _InputFolder(source, network, path)
        for source in inputs
        for network, path in source.paths.items()
    ]
    return map_in_parallel(spark, lambda folder: folder.inspected(spark), folders)


def read_inputs(spark: SparkSession, *inputs: InputSource) -> list[DataFrame]:
    """Read each input as one DataFrame with a `network` column and the declared schema.

    Raises an `InputError` listing the validation issues of all directories. Exports without `rec_id`
    get one hashed from the row's content, so identical rows are treated as duplicates.
    """
    folders = _inspect_folders(spark, inputs)
    error_messages = [
        folder.describe(issue) for folder in folders for issue in folder.faults()
    ]
    if error_messages:
        raise InputError("\n".join(["The run cannot start:", *error_messages]))

    def read_source(source: InputSource) -> DataFrame:
        dfs = [folder.rows(spark) for folder in folders if folder.source is source]
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else create_local_dataframe(spark, [], _SCHEMAS_BY_KIND[source.kind])
        )

    return [read_source(source) for source in inputs]


def read_delivery_stream(spark: SparkSession, daily_source: InputSource) -> DataFrame:
    """Read the Parquet files arriving in a daily input's directories as one stream with a `network` column.

    Streaming jobs key deliveries on `rec_id` and `delivered_at`, so a null in either column fails the job.
    """
    streams = {
        network: read_table_stream(spark, path, "move_daily")
        for network, path in daily_source.paths.items()
    }
    tagged_streams = (
        df if network is None else df.withColumn("network", lit(network))
        for network, df in streams.items()
    )
    non_null_keys = {
        key: coalesce(key, raise_error(f"A streamed delivery has no {key}"))
        for key in DELIVERY_KEY
    }
    return reduce(DataFrame.union, tagged_streams).withColumns(non_null_keys)


def validate_inputs(spark: SparkSession, *inputs: InputSource) -> DataFrame:
    """Return a validation report with one row per issue and one per valid directory, with its row count.

    `run_allowed` is true only if every directory is valid.
    """

    def build_report_rows(folder: _InputFolder) -> list[tuple]:
        input_key = (folder.source.kind, folder.network)
        if issues := folder.faults():
            return [(*input_key, *issue, None) for issue in issues]
        return [(*input_key, "ok", None, folder.rows(spark).count())]

    folders = _inspect_folders(spark, inputs)
    run_allowed = not any(folder.faults() for folder in folders)
    return create_local_dataframe(
        spark,
        [
            (*row, run_allowed)
            for report_rows in map_in_parallel(spark, build_report_rows, folders)
            for row in report_rows
        ],
        "kind string, network string, status string, column_name string, row_count bigint, run_allowed boolean",
    )
