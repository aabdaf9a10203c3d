"""End-to-end sync queries, from archives to tables, and registry initialization."""

from dataclasses import asdict
from functools import reduce
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartorio.functions.codes import literal_map
from cartorio.jobs.run_log import SnapshotOutcome
from cartorio.jobs.sync import ALL_SNAPSHOTS, sync
from cartorio.model.layouts import CODE_GROUPS, GROUPS, LAYOUTS, PARTNER_LAYOUT, Layout
from cartorio.model.tables import (
    CODES,
    FILE_KEY,
    EXISTING_PROCESSED_FILES,
    LISTING_PAGES,
    RUN_FILES,
    ZIP_ARCHIVES,
    get_target_table,
)
from cartorio.model.vocabulary import FAILED
from cartorio.operators.rows import union_all
from cartorio.plans.analytics import count_table_rows
from cartorio.plans.discovery import published_archives
from cartorio.plans.view import VIEW_NAME
from cartorio.queries.trial import create_sandbox_registry
from cartorio.registry import Registry
from cartorio.sources.archives import NOT_DOWNLOADED
from cartorio.sources.tables import read_table, read_tables

_COUNT_COLUMNS = ("total_files", "successful_files", "failed_files", "total_records")
_OUTCOME_SCHEMA = pa.schema(
    {
        "snapshot_date": pa.date32(),
        "run_id": pa.int64(),
        "status": pa.string(),
        "skip_reason": pa.string(),
    }
    | dict.fromkeys(_COUNT_COLUMNS, pa.int64())
)


def init_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Create the tables and the view, copy the seed data, and return each object's columns and row count."""
    registry = create_sandbox_registry(spark, folder)
    registry.create_tables(copy_seed=True)
    views = {name: spark.table(name) for name in registry.register_views()}
    columns = literal_map(
        {name: df.columns for name, df in views.items()}, "array<string>"
    )
    name = F.col("table_name")
    return count_table_rows(views).select(
        name.alias("object_name"), columns[name].alias("column_names"), "row_count"
    )


def sync_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Sync all pending downloaded snapshots and return the status and counts for each."""
    outcomes = sync(
        create_sandbox_registry(spark, folder),
        read_table(spark, folder, ZIP_ARCHIVES),
        ALL_SNAPSHOTS,
    )
    return _outcomes_to_dataframe(spark, outcomes).select(
        "snapshot_date", "status", *_COUNT_COLUMNS
    )


def sync_from_listing(
    spark: SparkSession, folder: str, snapshot: str | None = ALL_SNAPSHOTS
) -> DataFrame:
    """Sync using the server listings as the manifest, so a partially downloaded snapshot is never marked complete.

    Syncs all snapshots by default. Returns one row per snapshot with its run ID or skip reason, its counts, the listed
    archives not yet downloaded, and the number of target table rows from the archives loaded by this sync.
    """
    registry = create_sandbox_registry(spark, folder)
    archives, pages = read_tables(spark, folder, ZIP_ARCHIVES, LISTING_PAGES)
    outcomes = _outcomes_to_dataframe(
        spark, sync(registry, archives, snapshot, manifest=published_archives(pages))
    )
    missing = (
        _logged_files(registry, outcomes)
        .filter(F.col("erro_mensagem") == NOT_DOWNLOADED)
        .groupBy("snapshot_date")
    )
    missing = missing.agg(
        F.sort_array(F.collect_list("file_name")).alias("missing_files")
    )
    stored = (
        _count_stored_per_file(registry)
        .groupBy("snapshot_date")
        .agg(F.sum("rows_stored").alias("rows_stored"))
    )
    report = outcomes.join(missing, "snapshot_date", "left").join(
        stored, "snapshot_date", "left"
    )
    return report.withColumn(
        "missing_files", F.coalesce("missing_files", F.array())
    ).fillna({"rows_stored": 0})


def sync_with_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Sync using existing processed files where available, and return each archive's outcome and stored counts."""
    registry = create_sandbox_registry(spark, folder)
    archives, processed = read_tables(
        spark, folder, ZIP_ARCHIVES, EXISTING_PROCESSED_FILES
    )
    outcomes = _outcomes_to_dataframe(
        spark, sync(registry, archives, ALL_SNAPSHOTS, reuse=True, leftovers=processed)
    )
    outcome = (
        F.when(F.isnull("status"), "skipped")
        .when(F.col("status") == FAILED, "failed")
        .when(F.col("reused"), "reused")
        .otherwise("converted")
    )
    count_columns = ["total_records", "rows_stored", "values_stored"]
    report = archives.join(_logged_files(registry, outcomes), list(FILE_KEY), "left")
    report = report.join(_count_stored_per_file(registry), list(FILE_KEY), "left")
    return report.select(
        "archive_id", *FILE_KEY, outcome.alias("outcome"), *count_columns
    ).fillna(0, count_columns)


def sync_snapshot_forced(spark: SparkSession, folder: str) -> DataFrame:
    """Reload all downloaded snapshots regardless of the run logs, and count rows per snapshot in the ten tables."""
    registry = create_sandbox_registry(spark, folder)
    sync(registry, read_table(spark, folder, ZIP_ARCHIVES), ALL_SNAPSHOTS, force=True)
    return count_table_rows(registry.data_tables(), "snapshot_date")


def sync_to_view(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the wide view's source tables and return the refreshed view."""
    groups = [group for group in GROUPS if group not in PARTNER_LAYOUT.groups]
    sync(
        create_sandbox_registry(spark, folder),
        read_table(spark, folder, ZIP_ARCHIVES),
        ALL_SNAPSHOTS,
        groups=groups,
    )
    return spark.table(VIEW_NAME).drop("data_carga")


def sync_code_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh only the six code tables from the archives, and return them."""
    registry = create_sandbox_registry(spark, folder)
    sync(
        registry,
        read_table(spark, folder, ZIP_ARCHIVES),
        ALL_SNAPSHOTS,
        groups=CODE_GROUPS,
        force=True,
    )
    return registry.read(CODES).drop("data_carga")


def _outcomes_to_dataframe(
    spark: SparkSession, outcomes: list[SnapshotOutcome]
) -> DataFrame:
    arrow_table = pa.Table.from_pylist(
        [asdict(outcome) for outcome in outcomes], _OUTCOME_SCHEMA
    )
    return spark.createDataFrame(arrow_table).withColumnRenamed("run_id", "id_execucao")


def _logged_files(registry: Registry, outcomes: DataFrame) -> DataFrame:
    """Return the file log for the given runs, excluding seed rows (null ``reused``), whose run IDs may collide."""
    file_log = registry.table(RUN_FILES).read().filter("reused IS NOT NULL")
    file_log = file_log.withColumnsRenamed(
        {"nome_arquivo": "file_name", "total_registros": "total_records"}
    )
    return file_log.join(outcomes.select("id_execucao", "snapshot_date"), "id_execucao")


def _count_stored_per_file(registry: Registry) -> DataFrame:
    """Count the rows and non-null values in the data tables for each source file."""

    def count_non_nulls_per_row(layout: Layout) -> DataFrame:
        non_null_count = reduce(
            add, [F.isnotnull(name).cast("int") for name in layout.names]
        )
        df = (
            registry.table(get_target_table(layout))
            .read()
            .filter("source_file IS NOT NULL")
        )
        return df.select(
            "snapshot_date",
            F.col("source_file").alias("file_name"),
            non_null_count.alias("values"),
        )

    per_file = union_all(map(count_non_nulls_per_row, LAYOUTS)).groupBy(*FILE_KEY)
    return per_file.agg(
        F.count("*").alias("rows_stored"), F.sum("values").alias("values_stored")
    )
