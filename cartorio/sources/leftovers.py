"""Validate and read processed Parquet and CSV artifacts that may be corrupt, such as an interrupted run's output.

Spark's built-in readers would fail the job on a truncated file, or skip it without reporting which one, and would fill
missing columns with nulls. Each file is therefore opened in a task and validated individually. An artifact is a row
with ``snapshot_date``, ``stem``, ``file_format`` and either ``content`` or ``path``.
"""

import csv
import io
from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby, islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartorio.functions.codes import literal_map
from cartorio.functions.names import archive_name, file_group
from cartorio.model.layouts import AMOUNT, GROUPS, LAYOUTS, Layout, layout_of
from cartorio.model.tables import FILE_KEY, SOURCE_POSITION
from cartorio.operators.joins import join_dimensions
from cartorio.operators.normalizing import normalized_to_records
from cartorio.operators.parsing import filter_by_groups
from cartorio.operators.rows import union_all
from cartorio.sinks.formats import CSV, PARQUET
from cartorio.sinks.scratch import Scratch
from cartorio.sources.files import (
    Opener,
    get_content_column,
    map_files,
    list_snapshot_files,
)

ARTIFACT_KEY = ("snapshot_date", "stem", "file_format")
UNREADABLE = "unreadable"
MISSING_COLUMNS = "missing_columns"

_BATCH_ROWS = 20_000
_CORRUPTION_ERRORS = (pa.ArrowException, csv.Error, OSError, ValueError)
_INSPECTION_SCHEMA = pa.schema(
    {"row_count": pa.int64(), "column_names": pa.list_(pa.string())}
)

# Target rows per split. Parquet files in storage are split on row group boundaries for parallel reads.
_PIECE_ROWS = 250_000
_SPLIT_SCHEMA = pa.schema(
    {"row_groups": pa.list_(pa.int32()), "rows_before": pa.int64()}
)


@dataclass(frozen=True)
class ArtifactContents:
    """The ``records`` of the valid files, plus ``faults``: one row per invalid file with its failure ``reason``."""

    records: DataFrame
    faults: DataFrame
    has_faults: bool


@dataclass(frozen=True)
class ReusableArtifacts:
    """Artifacts read instead of archives: ``files`` (with a ``reason`` if columns are missing) and ``records``."""

    files: DataFrame
    records: DataFrame


def list_artifacts(spark: SparkSession, folder: str) -> DataFrame:
    """List the processed files at ``<folder>/<snapshot>/<stem>.parquet`` or ``.csv``."""
    return list_snapshot_files(spark, folder, f"*.{{{PARQUET},{CSV}}}").select(
        F.xxhash64("path").alias("artifact_id"),
        "snapshot_date",
        F.regexp_replace("file_name", r"\.\w+\z", "").alias("stem"),
        F.substring_index("file_name", ".", -1).alias("file_format"),
        "path",
    )


def inspect_artifacts(files: DataFrame) -> DataFrame:
    """Add a ``readable`` flag and, for readable files, ``row_count`` and ``missing_columns`` relative to the layout."""
    inspected_df = map_files(files, _inspect, _INSPECTION_SCHEMA)
    expected_cols = literal_map(
        {group: layout_of(group).names for group in GROUPS}, "array<string>"
    )[file_group("stem")]
    return inspected_df.select(
        *files.drop(get_content_column(files)).columns,
        F.col("row_count").isNotNull().alias("readable"),
        "row_count",
        F.array_except(F.coalesce(expected_cols, F.array()), "column_names").alias(
            "missing_columns"
        ),
    )


def read_artifacts(
    files: DataFrame, layouts: Sequence[Layout], scratch: Scratch
) -> ArtifactContents:
    """Read the files of the given layouts as source records with ``line_no``. Columns are matched by name.

    Each file is read once and staged in ``scratch``. A missing column or corrupt split discards all of the file's rows.
    """
    raw_df = union_all(_read_records_with_errors(files, layout) for layout in layouts)
    raw_df, metrics = scratch.keep_measured(raw_df, "grupo", faults=F.count("reason"))
    records_df = raw_df.filter("reason IS NULL").drop("reason")
    errors_df = (
        raw_df.filter("reason IS NOT NULL")
        .groupBy(*ARTIFACT_KEY, "grupo")
        .agg(F.max("reason").alias("reason"))
    )
    if metrics["faults"]:
        errors_df = scratch.keep(errors_df)
        records_df = join_dimensions(
            records_df,
            ARTIFACT_KEY,
            errors_df.select(*ARTIFACT_KEY),
            spread_by="line_no",
            how="left_anti",
        )
    return ArtifactContents(records_df, errors_df, has_faults=metrics["faults"] > 0)


def read_reusable_artifacts(
    leftovers: DataFrame, archives: DataFrame, scratch: Scratch
) -> ReusableArtifacts:
    """Load the readable Parquet artifacts of known file groups that match ``archives``, keyed by archive name."""
    candidates_df = leftovers.filter(F.col("file_format") == PARQUET).withColumn(
        "file_name", archive_name("stem")
    )
    candidates_df = filter_by_groups(candidates_df, GROUPS)
    candidates_df = join_dimensions(
        candidates_df,
        FILE_KEY,
        archives.select(*FILE_KEY),
        spread_by="stem",
        how="left_semi",
    )

    contents = read_artifacts(candidates_df, LAYOUTS, scratch)
    errors_df = contents.faults.select(
        "snapshot_date", archive_name("stem").alias("file_name"), "reason"
    )
    files_df = candidates_df.select(*FILE_KEY, "grupo").join(
        errors_df, list(FILE_KEY), "left"
    )
    readable_df = scratch.keep(files_df.filter(~F.col("reason").eqNullSafe(UNREADABLE)))
    records_df = contents.records.withColumn("file_name", archive_name("stem"))
    return ReusableArtifacts(
        readable_df, records_df.select(*SOURCE_POSITION, "record_text", "grupo")
    )


def _read_records_with_errors(files: DataFrame, layout: Layout) -> DataFrame:
    """Read the records of one layout's files. A split that fails ends with an error row holding the ``reason``."""
    schema = pa.schema(
        {"reason": pa.string(), "line_no": pa.int64()}
        | dict.fromkeys(layout.names, pa.string())
    )
    splits_df = files.filter(file_group("stem").isin(*layout.groups)).select(
        *ARTIFACT_KEY, get_content_column(files)
    )
    if get_content_column(files) == "path":
        splits_df = map_files(
            splits_df.withColumn("location", F.col("path")), _list_splits, _SPLIT_SCHEMA
        )
        splits_df = splits_df.withColumnRenamed("location", "path")
    df = map_files(splits_df, partial(_read_rows, names=layout.names), schema)
    df = df.withColumns(
        {name: F.col(name).try_cast(AMOUNT) for name in layout.names_of(AMOUNT)}
    )
    df = normalized_to_records(df, layout).withColumn("grupo", file_group("stem"))
    return df.select(*ARTIFACT_KEY, "line_no", "record_text", "reason", "grupo")


def _csv_rows(stream: pa.NativeFile) -> Iterator[list[str]]:
    csv.field_size_limit(2**31 - 1)
    return filter(
        None, csv.reader(io.TextIOWrapper(stream, encoding="utf-8-sig", newline=""))
    )


def _read_shape(file_format: str, open_file: Opener) -> tuple[list[str], int]:
    """Return a file's column names and row count."""
    with open_file() as stream:
        if file_format == PARQUET:
            parquet_file = pq.ParquetFile(stream)
            return parquet_file.schema_arrow.names, parquet_file.metadata.num_rows
        if file_format == CSV and stream.size():
            rows = _csv_rows(stream)
            return next(rows, []), sum(1 for _ in rows)
    raise ValueError("the file is empty or of an unknown format")


def _list_splits(file: dict, open_file: Opener) -> Iterator[dict]:
    """Yield a file's input splits. A non-Parquet file, or one whose footer lists no row groups, is a single split."""
    row_counts = []
    if file["file_format"] == PARQUET:
        with suppress(*_CORRUPTION_ERRORS), open_file() as stream:
            footer = pq.ParquetFile(stream).metadata
            row_counts = [
                footer.row_group(index).num_rows
                for index in range(footer.num_row_groups)
            ]
    offsets = list(accumulate(row_counts, initial=0))
    splits = [
        list(indices)
        for _, indices in groupby(
            range(len(row_counts)), lambda index: offsets[index] // _PIECE_ROWS
        )
    ]
    yield {
        "row_groups": splits or [None],
        "rows_before": [offsets[split[0]] for split in splits] or [0],
    }


class _MissingColumnsError(Exception):
    """Raised when a readable file is missing a column required by its layout."""


def _parquet_batches(
    stream: pa.NativeFile, names: list[str], row_groups: list[int] | None
) -> Iterator[dict]:
    parquet_file = pq.ParquetFile(stream)
    if not set(names) <= set(parquet_file.schema_arrow.names):
        raise _MissingColumnsError
    for batch in parquet_file.iter_batches(
        _BATCH_ROWS, row_groups, names, use_threads=False
    ):
        yield {name: batch[name].cast(pa.string()) for name in names}


def _csv_batches(stream: pa.NativeFile, names: list[str]) -> Iterator[dict]:
    rows = _csv_rows(stream)
    header = next(rows, [])
    col_indices = {name: header.index(name) for name in names if name in header}
    has_all_columns = len(col_indices) == len(names)
    # Read to the end even if columns are missing, since UNREADABLE takes precedence over MISSING_COLUMNS.
    while batch := list(islice(rows, _BATCH_ROWS)):
        if has_all_columns:
            yield {
                name: [row[i] if i < len(row) else None for row in batch]
                for name, i in col_indices.items()
            }
    if not has_all_columns:
        raise _MissingColumnsError


def _read_batches(piece: dict, open_file: Opener, names: list[str]) -> Iterator[dict]:
    """Yield batches of the named columns as strings, from a whole file or only the split's ``row_groups``."""
    with open_file() as stream:
        if piece["file_format"] == PARQUET:
            yield from _parquet_batches(stream, names, piece.get("row_groups"))
        elif piece["file_format"] == CSV and stream.size():
            yield from _csv_batches(stream, names)
        else:
            raise ValueError("the file is empty or of an unknown format")


def _inspect(file: dict, open_file: Opener) -> Iterator[dict]:
    try:
        column_names, row_count = _read_shape(file["file_format"], open_file)
    except _CORRUPTION_ERRORS:
        column_names = None
        row_count = None
    yield {"row_count": [row_count], "column_names": [column_names]}


def _read_rows(piece: dict, open_file: Opener, names: list[str]) -> Iterator[dict]:
    row_offset = piece.get("rows_before", 0)
    try:
        for batch in _read_batches(piece, open_file, names):
            num_rows = len(batch[names[0]])
            yield batch | {"line_no": range(row_offset + 1, row_offset + num_rows + 1)}
            row_offset += num_rows
    except _MissingColumnsError:
        yield {"reason": [MISSING_COLUMNS]}
    except _CORRUPTION_ERRORS:
        yield {"reason": [UNREADABLE]}
