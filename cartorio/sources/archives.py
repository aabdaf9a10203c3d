"""Validate and extract ZIP archives on the executors.

Each archive is a row with ``snapshot_date``, ``file_name``, ``download_status`` and either ``content`` or ``path``.
An invalid archive produces a row with the failure reason and never fails the job. Storage errors, by contrast, fail
the task so that Spark retries it.
"""

import lzma
import zipfile
import zlib
from collections.abc import Generator, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartorio.functions.names import file_group
from cartorio.model.layouts import GROUPS, Layout, get_layouts
from cartorio.model.tables import FILE_KEY
from cartorio.operators.joins import join_dimensions
from cartorio.operators.numbering import add_group_row_number
from cartorio.operators.parsing import is_parsed, parse_records, with_file_group
from cartorio.session import utc_now
from cartorio.sinks.scratch import Scratch
from cartorio.sources.files import (
    Opener,
    get_content_column,
    map_files,
    list_snapshot_files,
)
from cartorio.sources.text import BUNDLE_SCHEMA, bundle_records, unbundle

# Failure reasons for unusable archives.
DOWNLOAD_FAILED = "download_failed"
NOT_DOWNLOADED = "not_downloaded"
MISSING = "missing"
CORRUPT = "corrupt"
NO_MEMBERS = "no_members"
UNKNOWN_GROUP = "unknown_group"

# Spark reads Parquet in batches of 4096 rows, so blocks must be small.
_BLOCK_BYTES = 64 << 10

# Exceptions that zipfile raises for corrupt, encrypted or unsupported archives.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_INSPECTION_SCHEMA = pa.schema(
    {
        "reason": pa.string(),
        "members": pa.list_(pa.string()),
        "member_bytes": pa.int64(),
    }
)
_PROBE_SCHEMA = pa.schema({"actual_bytes": pa.int64(), "lists_members": pa.bool_()})
_BLOCK_SCHEMA = pa.schema(
    {
        "member_no": pa.int32(),
        "member": pa.string(),
        "block_no": pa.int64(),
        "data": pa.binary(),
    }
)
_UNPACK_STATUS_SCHEMA = pa.schema(
    {
        "reason": pa.string(),
        "detail": pa.string(),
        "actual_bytes": pa.int64(),
        "started_at": pa.timestamp("us"),
        "unpacked_at": pa.timestamp("us"),
    }
)
_RECORD_SCHEMA = pa.schema(
    [*_UNPACK_STATUS_SCHEMA, ("spoiled", pa.bool_()), *BUNDLE_SCHEMA]
)


@dataclass(frozen=True)
class UnpackResult:
    """The result of extracting a set of archives.

    ``verdicts`` has one status row per archive: ``actual_bytes``, the ``started_at`` and ``unpacked_at`` timestamps,
    the failure ``reason`` (if any) and a ``detail`` message naming the corrupt member and the cause. ``records`` holds
    the records of the valid archives, numbered by ``line_no`` across each archive's members, and ``layouts`` lists the
    layouts of those archives.
    """

    verdicts: DataFrame
    records: DataFrame
    layouts: list[Layout]


def archive_folder(
    spark: SparkSession, folder: str, *, streaming: bool = False
) -> DataFrame:
    """List the archives at ``<folder>/<snapshot>/*.zip``, using the input schema shared by all archive jobs."""
    return list_snapshot_files(spark, folder, "*.zip", streaming=streaming).select(
        F.xxhash64("path").alias("archive_id"),
        "folder",
        *FILE_KEY,
        F.lit("downloaded").alias("download_status"),
        F.lit(None).cast("bigint").alias("listed_bytes"),
        "path",
    )


def inspect_archives(archives: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Verify member checksums and return each archive's ``status``, ``reason``, ``members`` and uncompressed size."""
    inspected_df = map_files(
        _select_archive_columns(archives, passthrough_cols),
        _inspect,
        _INSPECTION_SCHEMA,
    )
    reason = F.col("reason")
    status = (
        F.when(reason.isNull(), "extracted")
        .when(reason == DOWNLOAD_FAILED, "skipped")
        .otherwise("failed")
    )
    return inspected_df.select(
        *passthrough_cols, *FILE_KEY, status.alias("status"), *_INSPECTION_SCHEMA.names
    )


def probe_archives(archives: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each archive's ``actual_bytes`` and ``lists_members`` flag. This is cheap, as nothing is extracted."""
    return map_files(
        _select_archive_columns(archives, passthrough_cols), _probe, _PROBE_SCHEMA
    ).select(*passthrough_cols, *FILE_KEY, *_PROBE_SCHEMA.names)


def unpack_members(archives: DataFrame) -> DataFrame:
    """Extract each member as numbered byte blocks. Expects archives that passed :func:`inspect_archives`."""
    return map_files(
        _select_archive_columns(archives, ()), _read_blocks, _BLOCK_SCHEMA
    ).select(*FILE_KEY, *_BLOCK_SCHEMA.names)


def unpack_records(archives: DataFrame, scratch: Scratch) -> UnpackResult:
    """Extract records and verify checksums in a single pass. Any failure discards all of that archive's records.

    Compressed streams are not splittable, so each archive is extracted by one task. The task only stages the records
    in ``scratch``, so that parsing can be distributed across the cluster.
    """
    unpacked_df = map_files(
        _select_archive_columns(with_file_group(archives), ("archive_id", "grupo")),
        _read_records,
        _RECORD_SCHEMA,
    )
    is_valid = F.isnull("bundle") & F.isnull("reason")
    valid_groups = F.concat_ws(
        " ", F.collect_set(F.when(is_valid, file_group("file_name")))
    )
    # Partition by group so that each layout reads only its own records. Status rows go to the null partition.
    unpacked_df = unpacked_df.withColumn(
        "grupo", F.when(F.isnotnull("bundle"), F.col("grupo"))
    )
    unpacked_df, metrics = scratch.keep_measured(
        unpacked_df, "grupo", groups=valid_groups, spoiled=F.count_if("spoiled")
    )
    status_df = unpacked_df.filter("grupo IS NULL")
    bundles_df = unpacked_df.filter("grupo IS NOT NULL")
    if metrics["spoiled"]:
        corrupt_ids_df = scratch.keep(status_df.filter("spoiled").select("archive_id"))
        bundles_df = join_dimensions(
            bundles_df,
            ["archive_id"],
            corrupt_ids_df,
            spread_by="first_line_no",
            how="left_anti",
        )
    return UnpackResult(
        verdicts=with_file_group(
            status_df.select("archive_id", *FILE_KEY, *_UNPACK_STATUS_SCHEMA.names)
        ),
        records=unbundle(bundles_df, "archive_id", *FILE_KEY, "grupo", "member"),
        layouts=get_layouts(sorted(metrics["groups"].split())),
    )


def read_archived_records(archives: DataFrame) -> DataFrame:
    """Return the untrimmed ``fields`` of every parseable record, numbered by ``record_no`` within its archive."""
    records_df = unpack_records(archives, Scratch(archives.sparkSession)).records
    parsed_df = parse_records(records_df, trim=False).filter(is_parsed())
    numbered_df = add_group_row_number(
        parsed_df, ["archive_id"], "line_no", "record_no"
    )
    return numbered_df.select("archive_id", "record_no", "grupo", "member", "fields")


def _select_archive_columns(
    archives: DataFrame, passthrough_cols: tuple[str, ...]
) -> DataFrame:
    return archives.select(
        *passthrough_cols, *FILE_KEY, "download_status", get_content_column(archives)
    )


def _verify(
    archive: dict, open_file: Opener
) -> tuple[str | None, list[zipfile.ZipInfo]]:
    """Return ``(None, members)`` for a valid archive, or ``(reason, [])`` if it can't be extracted."""
    if archive["download_status"] == "failed":
        return DOWNLOAD_FAILED, []
    try:
        stream = open_file()
    except FileNotFoundError:
        return MISSING, []
    try:
        with stream, zipfile.ZipFile(stream) as zip_file:
            for member in zip_file.infolist():
                with zip_file.open(member) as member_file:
                    while member_file.read(_BLOCK_BYTES):
                        pass
            return None, zip_file.infolist()
    except _CORRUPTION_ERRORS:
        return CORRUPT, []


def _size(open_file: Opener) -> int | None:
    try:
        with open_file() as stream:
            return stream.size()
    except FileNotFoundError:
        return None


def _inspect(archive: dict, open_file: Opener) -> Iterator[dict]:
    reason, members = _verify(archive, open_file)
    yield {
        "reason": [reason],
        "members": [[member.filename for member in members]],
        "member_bytes": [sum(member.file_size for member in members)],
    }


def _probe(archive: dict, open_file: Opener) -> Iterator[dict]:
    try:
        with open_file() as stream, zipfile.ZipFile(stream) as zip_file:
            has_members = bool(zip_file.infolist())
    except _CORRUPTION_ERRORS:
        has_members = False
    yield {"actual_bytes": [_size(open_file)], "lists_members": [has_members]}


def _iter_open_members(open_file: Opener) -> Iterator[zipfile.ZipExtFile]:
    with open_file() as stream, zipfile.ZipFile(stream) as zip_file:
        for member in zip_file.infolist():
            with zip_file.open(member) as member_file:
                yield member_file


def _read_blocks(archive: dict, open_file: Opener) -> Iterator[dict]:
    for member_no, member_file in enumerate(_iter_open_members(open_file), start=1):
        block_no = 0
        data = member_file.read(_BLOCK_BYTES)
        while data or not block_no:
            yield {
                "member_no": [member_no],
                "member": [member_file.name],
                "block_no": [block_no],
                "data": [data],
            }
            block_no = block_no + 1
            data = member_file.read(_BLOCK_BYTES)


def _read_records(archive: dict, open_file: Opener) -> Iterator[dict]:
    """Yield an archive's record bundles, then its status row. ``spoiled`` flags a failure after partial output."""
    status = {"started_at": utc_now(), "actual_bytes": _size(open_file)}
    if archive["download_status"] == "failed":
        status["reason"] = DOWNLOAD_FAILED
    elif status["actual_bytes"] is None:
        status["reason"] = MISSING
    else:
        status |= yield from _read_members(open_file, archive["grupo"])
    yield {
        name: [value] for name, value in (status | {"unpacked_at": utc_now()}).items()
    }


def _read_members(open_file: Opener, group: str) -> Generator[dict, None, dict]:
    """Yield record bundles and return the archive's error details, which are empty on success."""
    error_context = "archive"
    has_yielded = False

    def iter_members(
        zip_file: zipfile.ZipFile,
    ) -> Iterator[tuple[str, zipfile.ZipExtFile]]:
        nonlocal error_context
        for member in zip_file.infolist():
            error_context = f"member {member.filename}"
            with zip_file.open(member) as member_file:
                yield member.filename, member_file

    try:
        with open_file() as stream, zipfile.ZipFile(stream) as zip_file:
            if not zip_file.infolist():
                return {"reason": NO_MEMBERS}
            if group not in GROUPS:
                return {"reason": UNKNOWN_GROUP}
            for bundles in bundle_records(iter_members(zip_file)):
                has_yielded = True
                yield bundles
    except _CORRUPTION_ERRORS as error:
        return {
            "reason": CORRUPT,
            "detail": f"{error_context}: {error}",
            "spoiled": has_yielded,
        }
    return {}
