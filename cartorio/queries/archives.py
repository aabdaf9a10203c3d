"""Queries on downloaded archives and processed files from previous runs."""

from pyspark.sql import DataFrame, SparkSession

from cartorio.jobs import convert, extract
from cartorio.jobs.processed_files import ProcessedFiles
from cartorio.model.tables import FILE_KEY, PROCESSED_FILES, ZIP_ARCHIVES
from cartorio.plans import delivery_quality
from cartorio.session import new_scratch_path
from cartorio.sources import archives
from cartorio.sources.leftovers import inspect_artifacts
from cartorio.sources.tables import read_table, read_tables


def extract_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and extract every archive, and report which are corrupt."""
    return extract.extract_archives(
        read_table(spark, folder, ZIP_ARCHIVES), new_scratch_path(spark, "unpacked")
    )


def route_members(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each archive member's file group from its name and check it against the archive's group."""
    return delivery_quality.route_members(read_table(spark, folder, ZIP_ARCHIVES))


def read_archived_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all file groups directly from the archives."""
    return archives.read_archived_records(read_table(spark, folder, ZIP_ARCHIVES))


def convert_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each archive to normalised Parquet and rejected records, and return its row counts."""
    processed = ProcessedFiles(spark, new_scratch_path(spark, "processed"))
    results = convert.convert_archives(
        read_table(spark, folder, ZIP_ARCHIVES), processed
    )
    return results.select(
        "archive_id",
        *FILE_KEY,
        "status",
        "rows_written",
        "rows_invalid",
        "rows_skipped"
    )


def convert_with_reuse(
    spark: SparkSession, folder: str, reuse: bool = True
) -> DataFrame:
    """Restart a conversion, reusing output files from a previous run, and report results per snapshot."""
    downloaded, existing_artifacts = read_tables(
        spark, folder, ZIP_ARCHIVES, PROCESSED_FILES
    )
    processed = ProcessedFiles(spark, new_scratch_path(spark, "processed"))
    return convert.build_conversion_report(
        convert.convert_archives(
            downloaded, processed, reuse=reuse, leftovers=existing_artifacts
        )
    )


def artifact_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each existing processed file is readable, along with its row count and missing columns."""
    return inspect_artifacts(read_table(spark, folder, PROCESSED_FILES))
