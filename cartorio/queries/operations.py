"""Operational queries for run logs, downloads and table maintenance."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartorio.jobs.publish import publish_run_summaries
from cartorio.jobs.run_log import (
    close_finished_runs,
    record_downloads,
    take_over_snapshots,
)
from cartorio.model.tables import (
    DOWNLOAD_EVENTS,
    DOWNLOADS,
    MAIN_TABLES,
    RUN_FILES,
    RUNS,
    ZIP_ARCHIVES,
)
from cartorio.plans import downloads, models, runs
from cartorio.plans.analytics import count_table_rows
from cartorio.queries.trial import create_sandbox_registry
from cartorio.session import new_scratch_path
from cartorio.sources.tables import read_table, read_tables

# A fixed timestamp keeps dry runs deterministic when they open or close runs.
DRY_RUN_TIME = datetime(2026, 9, 1)


def download_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the download events into the ledger, and return it."""
    registry = create_sandbox_registry(spark, folder)
    record_downloads(registry, read_table(spark, folder, DOWNLOAD_EVENTS))
    return registry.read(DOWNLOADS).drop("id")


def downloaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fully downloaded archives and their paths."""
    return downloads.get_downloaded_files(
        downloads.build_download_ledger(read_table(spark, folder, DOWNLOAD_EVENTS))
    )


def download_reuse_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check which archives on disk can be reused."""
    return downloads.check_reuse(read_table(spark, folder, ZIP_ARCHIVES))


def download_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Report download outcomes, volume and throughput per snapshot and file group."""
    return downloads.download_throughput(read_table(spark, folder, DOWNLOAD_EVENTS))


def snapshot_state(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each known snapshot as done, running or pending."""
    return runs.snapshot_states(*read_tables(spark, folder, RUNS, ZIP_ARCHIVES))


def loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files that are already loaded and can be skipped on restart."""
    return runs.loaded_files(*read_tables(spark, folder, RUNS, RUN_FILES))


def force_open_sessions(
    spark: SparkSession, folder: str, started_at: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Force a new run for every downloaded snapshot and return the updated run table."""
    registry = create_sandbox_registry(spark, folder)
    take_over_snapshots(registry, read_table(spark, folder, ZIP_ARCHIVES), started_at)
    return registry.read(RUNS)


def close_sessions(
    spark: SparkSession, folder: str, ended_at: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Close open runs with no unfinished files and return the updated run table."""
    registry = create_sandbox_registry(spark, folder)
    close_finished_runs(registry, ended_at)
    return registry.read(RUNS)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a JSON summary of every run, and read them back."""
    return publish_run_summaries(
        *read_tables(spark, folder, RUNS, RUN_FILES),
        new_scratch_path(spark, "run-summaries")
    )


def recent_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most recently started runs."""
    return runs.recent_runs(read_table(spark, folder, RUNS))


def status_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most recently started run joined to its files."""
    return runs.run_status(*read_tables(spark, folder, RUNS, RUN_FILES))


def last_run_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files that failed in the last run."""
    return runs.last_run_failures(*read_tables(spark, folder, RUNS, RUN_FILES))


def file_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Report load throughput per file."""
    return runs.file_throughput(read_table(spark, folder, RUN_FILES))


def load_time_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a model of load time against file size for each file group."""
    return models.fit_load_time_model(read_table(spark, folder, RUN_FILES))


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each of the four main tables."""
    return count_table_rows(
        {table.name: read_table(spark, folder, table) for table in MAIN_TABLES}
    )


def table_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the column statistics of the four main tables, and return them as stored."""
    return create_sandbox_registry(spark, folder).refresh_statistics()
