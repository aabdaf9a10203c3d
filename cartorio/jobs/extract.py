"""Validate archives and store the raw bytes of their members."""

from pyspark.sql import DataFrame, SparkSession

from cartorio.model.tables import FILE_KEY
from cartorio.operators.joins import join_dimensions
from cartorio.session import unique_name
from cartorio.sinks.file_outputs import FileOutputs
from cartorio.sinks.formats import PARQUET
from cartorio.sinks.scratch import Scratch
from cartorio.sources.archives import inspect_archives, unpack_members

_REPORT_SCHEMA = dict(
    archive_id="bigint",
    status="string",
    reason="string",
    members="array<string>",
    member_bytes="bigint",
)
_BLOCK_SCHEMA = dict(
    snapshot_date="date",
    file_name="string",
    member_no="int",
    member="string",
    block_no="bigint",
    data="binary",
)


def extract_archives(
    archives_df: DataFrame, path: str, *, overwrite: bool = False
) -> DataFrame:
    """Validate archives, extract the valid ones under ``path`` by snapshot, and return one row per archive.

    Members are stored as numbered blocks in Parquet rows rather than as individual files, so a name such as ``../x``
    cannot cause path traversal and a failed task leaves no partially written member. Previously extracted archives
    are skipped unless ``overwrite`` is set.
    """
    spark = archives_df.sparkSession
    batch_id = unique_name()
    pending_df = archives_df
    outputs = FileOutputs(spark, path, _REPORT_SCHEMA)
    if not overwrite and not outputs.is_empty:
        extracted_df = outputs.index().filter("reason IS NULL")
        pending_df = join_dimensions(
            archives_df, FILE_KEY, extracted_df, spread_by="file_name", how="left_anti"
        )
    with Scratch(spark) as scratch:
        validation_df = scratch.keep(inspect_archives(pending_df, "archive_id"))
        passed_df = validation_df.filter("reason IS NULL")
        valid_df = join_dimensions(
            pending_df,
            ["archive_id"],
            passed_df,
            spread_by="file_name",
            how="left_semi",
        )
        outputs.write(
            batch_id,
            "members",
            PARQUET,
            unpack_members(valid_df),
            folder_per_file=False,
        )
        outputs.publish(batch_id, validation_df)
    requested_df = outputs.index().join(archives_df, list(FILE_KEY), "left_semi")
    return requested_df.select(
        "archive_id", *FILE_KEY, "status", "reason", "members", "member_bytes"
    )


def read_extracted_members(spark: SparkSession, path: str) -> DataFrame:
    """Read the member blocks under ``path``. Concatenate ``data`` in ``block_no`` order to reconstruct a member."""
    return FileOutputs(spark, path, _REPORT_SCHEMA).read(
        "members", PARQUET, _BLOCK_SCHEMA, spread_by="block_no"
    )
