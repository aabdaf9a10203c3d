"""Convert archives into processed files and rejected records without modifying the registry tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartorio.functions.dates import timestamp_ntz_literal
from cartorio.functions.names import archive_name
from cartorio.jobs.processed_files import FILE_REPORT, ROW_COUNTS, ProcessedFiles
from cartorio.model.tables import FILE_KEY
from cartorio.operators.joins import join_dimensions
from cartorio.operators.merging import get_latest_per_key
from cartorio.operators.parsing import with_file_group
from cartorio.operators.rows import conform_to_schema, union_all
from cartorio.session import utc_now
from cartorio.sinks.exports import write_export_version
from cartorio.sinks.formats import JSON, PARQUET
from cartorio.sinks.scratch import Scratch
from cartorio.sources.archives import unpack_records
from cartorio.sources.leftovers import inspect_artifacts

FILE_OUTCOME_SCHEMA = dict(
    snapshot_date="date",
    file_name="string",
    **FILE_REPORT,
    batch="string",
    reused="boolean",
)


def convert_archives(
    archives_df: DataFrame,
    processed: ProcessedFiles,
    *,
    reuse: bool = False,
    leftovers: DataFrame | None = None,
    quarantine: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Validate, extract and convert archives, write a JSON report per snapshot, and return one row per archive.

    Each row has a ``status`` of 'done' or 'failed', a ``reason`` on failure, and an ``output_path`` for downstream
    tools. With ``reuse``, an archive is skipped without being opened if ``processed`` already contains its output or
    ``leftovers`` has a readable Parquet file for it. See :meth:`ProcessedFiles.write` for the ``quarantine`` callback.
    """
    started_at = utc_now()
    reused_df = (
        _find_reusable_outcomes(archives_df, processed, leftovers) if reuse else None
    )
    if reused_df is not None:
        archives_df = join_dimensions(
            archives_df, FILE_KEY, reused_df, spread_by="file_name", how="left_anti"
        )
    with Scratch(processed.spark) as scratch:
        unpacked = unpack_records(archives_df, scratch)
        converted_df = processed.write(
            unpacked.records, unpacked.layouts, unpacked.verdicts, quarantine
        )
    outcomes_df = conform_to_schema(converted_df, FILE_OUTCOME_SCHEMA).fillna(
        {"reused": False}
    )
    if reused_df is not None:
        outcomes_df = outcomes_df.unionByName(reused_df)
    status = F.when(F.isnull("reason"), "done").otherwise("failed")
    outcomes_df = outcomes_df.withColumns(
        {"status": status, "output_path": processed.output_path()}
    )

    metadata = {
        "started_at": timestamp_ntz_literal(started_at),
        "finished_at": timestamp_ntz_literal(utc_now()),
        "snapshot": F.col("snapshot_date"),
    }
    report_df = build_conversion_report(outcomes_df, with_paths=True).withColumns(
        metadata
    )
    write_export_version(report_df, f"{processed.path}/reports", JSON, ["snapshot"])
    return outcomes_df


def build_conversion_report(
    outcomes_df: DataFrame, *, with_paths: bool = False
) -> DataFrame:
    """Aggregate the outcomes of :func:`convert_archives` by snapshot, optionally including ``output_paths``."""
    is_failed = F.col("status") == "failed"
    path_aggs = (
        [F.sort_array(F.collect_set("output_path")).alias("output_paths")]
        if with_paths
        else []
    )
    return outcomes_df.groupBy("snapshot_date").agg(
        F.count("*").alias("total_files"),
        F.count_if(~is_failed).alias("successful"),
        F.count_if("reused").alias("reused"),
        F.count_if(is_failed).alias("failed"),
        F.sum("rows_written").alias("total_rows_written"),
        F.sort_array(F.collect_list(F.when(is_failed, F.col("file_name")))).alias(
            "failed_files"
        ),
        *path_aggs,
    )


def _find_reusable_outcomes(
    archives_df: DataFrame, processed: ProcessedFiles, leftovers: DataFrame | None
) -> DataFrame | None:
    """Return the outcomes of already converted archives, or None if there is no previous output to check."""
    candidate_dfs = (
        [] if processed.is_empty else [processed.files().filter("reason IS NULL")]
    )
    if leftovers is not None:
        readable_df = inspect_artifacts(
            leftovers.filter(F.col("file_format") == PARQUET)
        ).filter("readable")
        candidate_dfs.append(
            readable_df.withColumns(
                {"file_name": archive_name("stem"), "rows_written": F.col("row_count")}
            )
        )
    if not candidate_dfs:
        return None
    latest_df = get_latest_per_key(
        union_all(conform_to_schema(df, FILE_OUTCOME_SCHEMA) for df in candidate_dfs),
        FILE_KEY,
        ["batch"],
    )
    matched_df = with_file_group(archives_df.select("archive_id", *FILE_KEY)).join(
        latest_df.drop("archive_id", "grupo"), list(FILE_KEY)
    )
    reuse_columns = {
        "reused": F.lit(True),
        "started_at": timestamp_ntz_literal(utc_now()),
    }
    return Scratch(processed.spark).keep(
        matched_df.fillna(0, ROW_COUNTS).withColumns(reuse_columns)
    )
