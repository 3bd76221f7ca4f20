"""Reconcile and migrate tables that a legacy job published without row IDs. The legacy tables are never modified."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from movescore.errors import ConfigError, naming_table
from movescore.models.forests import Forests
from movescore.operators.features import list_networks, cast_columns
from movescore.operators.reconciliation import (
    compare_groups,
    count_differences,
    count_migrated_rows,
    restore_ids,
)
from movescore.plans.scoring import QUARANTINE_FOLDER, build_feature_matched_rows
from movescore.plans.seeded_replay import ReplayResult, replay_seeded_run
from movescore.runtime import cached, log_report, run_in_parallel
from movescore.sources.inputs import InputSource, read_inputs
from movescore.sources.network_tables import NetworkTables
from movescore.sources.storage import Location
from movescore.sources.tables import replace_table


@dataclass(frozen=True)
class JobResult:
    """The output rows and per-network report written by a job."""

    rows: DataFrame
    report: DataFrame


def reconcile_tables(
    spark: SparkSession,
    published: InputSource,
    daily: InputSource,
    forests: Forests,
    output_dir: str,
) -> JobResult:
    """Write the differences between the published tables and the daily rows, rescored and matched by feature values."""
    _check_no_path_overlap(spark, output_dir, published, daily)
    legacy_df, daily_df = read_inputs(spark, published, daily)
    with published.naming_networks(), daily.naming_networks():
        return _write_differences(
            build_feature_matched_rows(daily_df, forests), legacy_df, output_dir
        )


def audit_seeded_run(
    spark: SparkSession,
    training: InputSource,
    daily: InputSource,
    output_dir: str,
    seed: int,
    published: InputSource | None = None,
) -> ReplayResult:
    """Replay a seeded run from its original input directories and write its counts and test metrics to `replay_report`.

    If `published` is given, also write the differences between those tables and the replay, and add them to the report.
    """
    inputs = [training, daily, *([published] if published else [])]
    _check_no_path_overlap(spark, output_dir, *inputs)
    history_df, daily_df, *legacy_dfs = read_inputs(spark, *inputs)
    with training.naming_networks(), daily.naming_networks():
        replay = replay_seeded_run(history_df, daily_df, seed)
        report_df = replay.report
        if published:
            with published.naming_networks():
                report_df = report_df.join(
                    _write_differences(replay.rows, *legacy_dfs, output_dir).report,
                    "network",
                    "full",
                )
    return ReplayResult(
        replay.rows, _write_report(report_df, f"{output_dir}/replay_report")
    )


def migrate_tables(
    spark: SparkSession,
    published: InputSource,
    daily: InputSource,
    output: NetworkTables,
) -> JobResult:
    """Write new tables with one row per published delivery, restoring its ID and original label without rescoring.

    Published rows that match no delivery are quarantined in `set_aside`. Row counts are written to `migration_report`.
    """
    _check_no_path_overlap(spark, str(output.root), published, daily)
    legacy_df, daily_df = read_inputs(spark, published, daily)
    with published.naming_networks(), daily.naming_networks():
        restored_df, unmatched_df = restore_ids(legacy_df, cast_columns(daily_df))
        written_df, quarantined_df = run_in_parallel(
            spark,
            lambda: output.replace(restored_df, list_networks(legacy_df)),
            lambda: _store(unmatched_df, output.beside(QUARANTINE_FOLDER)),
        )
        counts_df = count_migrated_rows(legacy_df, quarantined_df, written_df)
        return JobResult(
            written_df, _write_report(counts_df, output.beside("migration_report"))
        )


def _write_differences(
    expected_df: DataFrame, published_df: DataFrame, output_dir: str
) -> JobResult:
    with cached(compare_groups(expected_df, published_df)) as groups_df:
        differences_df = _store(
            groups_df.filter("difference IS NOT NULL"), f"{output_dir}/differences"
        )
        return JobResult(
            differences_df,
            _write_report(
                count_differences(groups_df), f"{output_dir}/difference_counts"
            ),
        )


def _store(df: DataFrame, path: str) -> DataFrame:
    with naming_table("write", path):
        return replace_table(df, path)


def _write_report(report_df: DataFrame, path: str) -> DataFrame:
    written_df = _store(report_df, path)
    log_report(path.rpartition("/")[2], written_df)
    return written_df


def _check_no_path_overlap(
    spark: SparkSession, output_dir: str, *inputs: InputSource
) -> None:
    output = Location(spark, output_dir)
    for path in (
        Location(spark, path) for source in inputs for path in source.paths.values()
    ):
        if output.holds(path) or path.holds(output):
            raise ConfigError(f"The output folder {output} overlaps the input {path}")
