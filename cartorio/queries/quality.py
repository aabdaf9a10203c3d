"""Data quality queries for the stored tables and logs."""

from pyspark.sql import DataFrame, SparkSession

from cartorio.model.tables import (
    CODES,
    COMPANIES,
    DATA_TABLES,
    DOWNLOADS,
    ESTABLISHMENTS,
    MAIN_TABLES,
    PARTNERS,
    RUN_FILES,
    RUNS,
    TAX_OPTIONS,
)
from cartorio.plans import table_quality
from cartorio.sources.tables import read_table, read_tables

_UNCHECKED_PREFIX = "unchecked_"


def view_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Run the acceptance checks on the wide view."""
    return table_quality.view_quality_gate(
        *read_tables(spark, folder, ESTABLISHMENTS, COMPANIES, TAX_OPTIONS)
    )


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that violate each not-null, length, uniqueness and allowed-status constraint.

    Besides the registry's own tables and logs, this validates the ``unchecked_`` tables from another installation,
    whose four main tables are combined into one with a ``table_name`` column.
    """
    registry_tables = {
        table: read_table(spark, folder, table)
        for table in (*DATA_TABLES, RUNS, RUN_FILES)
    }
    combined, codes, downloads = (
        spark.read.parquet(f"{folder}/{_UNCHECKED_PREFIX}{name}.parquet")
        for name in ("rows", "codigos", "downloads")
    )
    unchecked_tables = {
        table: combined.filter(combined["table_name"] == _UNCHECKED_PREFIX + table.name)
        for table in MAIN_TABLES
    }
    unchecked_tables |= {CODES: codes, DOWNLOADS: downloads}
    return table_quality.count_constraint_violations(registry_tables).union(
        table_quality.count_constraint_violations(unchecked_tables, _UNCHECKED_PREFIX)
    )


def unknown_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored codes missing from the view's static label mappings."""
    return table_quality.find_unknown_codes(
        *read_tables(spark, folder, ESTABLISHMENTS, COMPANIES)
    )


def orphan_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Find referenced codes missing from the lookup tables."""
    tables = {
        table: read_table(spark, folder, table)
        for table in (COMPANIES, ESTABLISHMENTS, PARTNERS)
    }
    return table_quality.find_orphan_codes(tables, read_table(spark, folder, CODES))


def orphan_company_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find referenced company keys missing from the company table."""
    return table_quality.find_orphan_company_keys(
        *read_tables(spark, folder, *MAIN_TABLES)
    )


def head_office_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find companies with no head office, multiple head offices, or a closed head office with active branches."""
    return table_quality.audit_head_offices(read_table(spark, folder, ESTABLISHMENTS))


def stale_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored rows absent from the latest successful snapshot."""
    return table_quality.find_stale_rows(
        *read_tables(spark, folder, COMPANIES, ESTABLISHMENTS, TAX_OPTIONS, RUNS)
    )


def control_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find log rows that violate the constraints a database would enforce."""
    return table_quality.audit_run_logs(*read_tables(spark, folder, RUNS, RUN_FILES))
