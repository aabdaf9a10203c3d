"""The registry's tables, stored under one root folder, and the SQL views over them."""

import threading
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartorio.model.layouts import CODE_GROUPS
from cartorio.model.tables import (
    CODES,
    COLUMN_STATISTICS,
    COMPANIES,
    DATA_TABLES,
    DOWNLOAD_FAILURES,
    DOWNLOADS,
    ESTABLISHMENTS,
    INGEST_PROGRESS,
    LOG_TABLES,
    MAIN_TABLES,
    PARTNERS,
    QUARANTINE,
    RUN_FILES,
    AUXILIARY_TABLES,
    STORED_POSITION,
    TAX_OPTIONS,
    Table,
)
from cartorio.operators.merging import merge_latest_per_key, merge_streamed_partners
from cartorio.plans.downloads import merge_ledger_entries
from cartorio.plans.estimates import column_statistics
from cartorio.plans.view import (
    VIEW_COLUMNS,
    VIEW_NAME,
    establishment_view,
    get_referenced_view_columns,
)
from cartorio.session import run_in_parallel
from cartorio.sinks.folder import Folder
from cartorio.sinks.versioned import VersionedTable


class Registry:
    """The registry's tables under ``path``, each created on first access.

    If ``seed`` is a folder of Parquet tables, missing tables are initialized from ``<seed>/<table>.parquet``.
    Seed files are never modified, and are no longer needed once the table has been rewritten.

    Reads see a table's version as of first access, plus this instance's own writes. Reopen the registry to see commits
    from other jobs; a conflicting write fails rather than overwriting them.
    """

    def __init__(self, spark: SparkSession, path: str, seed: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self._folder = Folder(spark, path)
        self._seed = Folder(spark, seed) if seed else None
        if seed and not self._seed.exists(""):
            raise ValueError(f"there is no folder {seed} to start the registry from")
        self._tables: dict[Table, VersionedTable] = {}
        self._opening = threading.Lock()

    @property
    def exists(self) -> bool:
        """Whether any data table has been created."""
        return any(self._folder.exists(table.name) for table in DATA_TABLES)

    def table(self, table: Table) -> VersionedTable:
        """Open a table for writing, creating it if needed. Fails if an existing table lacks a declared column."""
        with self._opening:
            if table not in self._tables:
                path = f"{self.path}/{table.name}"
                self._tables[table] = VersionedTable(
                    self.spark, path, table, partial(_merge_appended, table)
                )
        versioned_table = self._tables[table]
        seed_name = f"{table.name}.parquet"
        should_seed = (
            not versioned_table.exists
            and self._seed is not None
            and self._seed.exists(seed_name)
        )
        versioned_table.create(
            adopt=self._seed.full_path(seed_name) if should_seed else None
        )
        return versioned_table

    def read(self, table: Table) -> DataFrame:
        """Read a table, selecting only its declared columns."""
        return self.table(table).read().selectExpr(*table.columns)

    def create_tables(self, *, copy_seed: bool = False) -> None:
        """Create any missing data and log tables, and validate the columns of existing ones."""
        tables = run_in_parallel(
            self.spark,
            *[partial(self.table, table) for table in (*DATA_TABLES, *LOG_TABLES)],
        )
        if copy_seed:
            run_in_parallel(self.spark, *[table.compact for table in tables])

    def data_tables(self) -> dict[str, DataFrame]:
        """Return the ten data tables by name. The six code tables are the partitions of ``codigos``."""
        codes = self.read(CODES)
        code_tables = {
            group.lower(): codes.filter(F.col("grupo") == group).drop("grupo")
            for group in CODE_GROUPS
        }
        return {table.name: self.read(table) for table in MAIN_TABLES} | code_tables

    def wide_view(self, columns: Sequence[str] = VIEW_COLUMNS) -> DataFrame:
        """Join establishments to companies, tax options and code descriptions; fewer ``columns`` need fewer joins."""
        return establishment_view(
            *map(self.read, (ESTABLISHMENTS, COMPANIES, TAX_OPTIONS, CODES)), columns
        )

    def register_views(
        self, view_columns: Sequence[str] = VIEW_COLUMNS
    ) -> dict[str, DataFrame]:
        """Register the current versions of the data tables, log tables and wide view as temporary views.

        The wide view is skipped if ``view_columns`` is empty.
        """
        self.create_tables()
        views = self.data_tables() | {
            table.name: self.read(table) for table in LOG_TABLES
        }
        if view_columns:
            views[VIEW_NAME] = self.wide_view(view_columns)
        for name, df in (views | {CODES.name: self.read(CODES)}).items():
            df.createOrReplaceTempView(name)
        return views

    def sql(
        self,
        statement: str,
        parameters: Mapping[str, Any] | Sequence[Any] | None = None,
        view_columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Run SQL against the registry, including the quarantine and other auxiliary tables if they exist.

        Parameters (``:named`` or ``?``) are bound as values, never interpolated into the SQL. The session's wide view
        is rebuilt with only ``view_columns`` to avoid unnecessary joins. These default to the columns the statement
        references, so a statement that doesn't reference the view leaves it unchanged.
        """
        self.register_views(
            get_referenced_view_columns(statement)
            if view_columns is None
            else view_columns
        )
        for table in AUXILIARY_TABLES:
            if self._folder.exists(table.name):
                self.read(table).createOrReplaceTempView(table.name)
        sql_args = (
            dict(parameters)
            if isinstance(parameters, Mapping)
            else list(parameters or ())
        )
        return self.spark.sql(statement, args=sql_args or None)

    def unused_folders(self) -> list[str]:
        """List folders from superseded versions and aborted writes, safe to delete once no job is using them."""
        existing = [
            table
            for table in (*DATA_TABLES, *LOG_TABLES, *AUXILIARY_TABLES)
            if self._folder.exists(table.name)
        ]
        return [
            folder
            for table in existing
            for folder in self.table(table).unused_folders()
        ]

    def refresh_statistics(self, tables: Iterable[Table] = MAIN_TABLES) -> DataFrame:
        """Recompute and store column statistics for ``tables``, then return all stored statistics."""
        table_dfs = {table.name: self.read(table) for table in tables}
        if table_dfs:
            new_stats = column_statistics(table_dfs)
            is_outdated = F.col("table_name").isin(*table_dfs)
            self.table(COLUMN_STATISTICS).update(
                lambda stored: stored.filter(~is_outdated).unionByName(new_stats)
            )
        return self.read(COLUMN_STATISTICS)


def _merge_appended(table: Table, stored: DataFrame, appended: DataFrame) -> DataFrame:
    """Merge appended and stored rows using the table's merge rule. All rules are independent of arrival order."""
    if table is PARTNERS:
        return merge_streamed_partners(stored, appended)
    if table in DATA_TABLES:
        return merge_latest_per_key(stored, appended, table.key, STORED_POSITION)
    if table is RUN_FILES:
        return merge_latest_per_key(stored, appended, table.key, ["data_fim"])
    combined = stored.unionByName(appended)
    if table is DOWNLOADS:
        return merge_ledger_entries(combined)
    if table in (QUARANTINE, DOWNLOAD_FAILURES):
        return combined.distinct()
    if table is INGEST_PROGRESS:
        sums = [
            F.sum(name).alias(name) for name in table.columns if name not in table.key
        ]
        return combined.groupBy(*table.key).agg(*sums)
    return combined
