"""Versioned exports and reports. Each run writes a full new version, and readers use the latest committed one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cartorio.session import unique_name
from cartorio.sinks.folder import Folder
from cartorio.sinks.formats import write_files


def write_export_version(
    df: DataFrame, path: str, file_format: str, partition_by: Sequence[str] = ()
) -> str:
    """Write a new version under ``path`` and return its folder. The previous version stays current until commit."""
    folder = Folder(df.sparkSession, path)
    version = unique_name()
    write_files(df, f"{folder.path}/{version}", file_format, partition_by)
    folder.create_text(f"_editions/{version}", "")
    return f"{folder.path}/{version}"


def get_latest_export_path(spark: SparkSession, path: str) -> str:
    """Return the folder of the latest committed export version."""
    folder = Folder(spark, path)
    versions = folder.children("_editions")
    if not versions:
        raise FileNotFoundError(f"nothing has been exported to {path}")
    return f"{folder.path}/{versions[-1]}"
