"""Split Latin-1 source text into records.

A record ends at a line break outside a quoted field. The quote state depends on all preceding text, so each file must
be scanned sequentially by one task. That task only finds record boundaries, one chunk at a time, and emits the records
in bundles. Expensive per-record processing happens downstream, distributed across the cluster.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartorio.functions.names import file_group, member_group, percent_decode
from cartorio.model.layouts import GROUPS
from cartorio.model.tables import FILE_KEY, SOURCE_POSITION
from cartorio.sources.files import (
    Opener,
    filter_snapshot_paths,
    map_files,
    list_snapshot_files,
)

SOURCE_ENCODING = "ISO-8859-1"

# A bundle holds consecutive records, starting at first_line_no. Their separator cannot occur in Latin-1 text.
BUNDLE_SCHEMA = pa.schema(
    {"member": pa.string(), "first_line_no": pa.int64(), "bundle": pa.string()}
)
_RECORD_SEPARATOR = "\N{SYMBOL FOR RECORD SEPARATOR}"
_RECORDS_PER_BUNDLE = 256

_CHUNK_BYTES = 4 << 20
_RECORDS_PER_CHUNK = 100_000

# Match a line that ends inside a quoted field, having started outside one (_ENDS_QUOTED) or inside one (_STAYS_QUOTED).
_QUOTED_TEXT = '(?:[^"]|"")*'
_REST_OF_FIELD = '(?:[^";][^;]*)?;'
_ENDS_QUOTED = f'(?:(?:"{_QUOTED_TEXT}")?{_REST_OF_FIELD})*"{_QUOTED_TEXT}'
_STAYS_QUOTED = f'{_QUOTED_TEXT}(?:"{_REST_OF_FIELD}{_ENDS_QUOTED})?'


def read_source_folder(
    spark: SparkSession, folder: str, *, multiline: bool = True
) -> DataFrame:
    """Read records from the extracted source files in the snapshot folders under ``folder``.

    ``grupo`` is derived from the file name: either an archive stem (``Empresas3.csv``) or the publisher's original name
    (``X1.Y0.EMPRECSV``). With ``multiline=False`` every line is a record, which makes files splittable; records with
    embedded line breaks are then quarantined, and ``line_no`` is increasing but not consecutive.
    """
    records_df = (
        _read_records(spark, folder) if multiline else _read_lines(spark, folder)
    )
    stem_group = file_group(F.substring_index("file_name", ".", 1))
    group = F.when(stem_group.isin(*GROUPS), stem_group).otherwise(
        F.coalesce(member_group("file_name"), stem_group)
    )
    return records_df.select(*SOURCE_POSITION, group.alias("grupo"), "record_text")


def split_records(
    stream: BinaryIO, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.StringArray]:
    """Yield batches of records from a stream, without line terminators. Records and lines may be of any length.

    A quote that is still open at EOF is treated as malformed: from its line onward, each line is a separate record.
    """
    pending_lines: list[pa.StringArray] = []
    for lines in _line_batches(stream, chunk_bytes):
        record_ends = (
            np.flatnonzero(_record_end_mask(lines, starts_quoted=bool(pending_lines)))
            + 1
        )
        if len(record_ends):
            offsets = np.append(0, record_ends + sum(map(len, pending_lines)))
            yield _strip_carriage_return(
                _join_segments(pa.concat_arrays([*pending_lines, lines]), offsets, "\n")
            )
            pending_lines = []
            lines = lines[record_ends[-1] :]
        if len(lines):
            pending_lines.append(lines)
    yield from map(_strip_carriage_return, pending_lines)


def bundle_records(members: Iterable[tuple[str, BinaryIO]]) -> Iterator[dict]:
    """Yield record bundles for :func:`map_files`, numbering records from 1 across all the named streams."""
    line_no = 1
    for name, stream in members:
        for records in split_records(stream):
            # Blank records are ignored downstream, so drop their whitespace to reduce I/O for heavily padded files.
            records = pc.if_else(pc.ascii_is_space(records), "", records)
            offsets = np.arange(0, len(records), _RECORDS_PER_BUNDLE)
            bundles = _join_segments(
                records, np.append(offsets, len(records)), _RECORD_SEPARATOR
            )
            yield {
                "member": [name] * len(offsets),
                "first_line_no": line_no + offsets,
                "bundle": bundles,
            }
            line_no += len(records)


def unbundle(bundles: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode bundles into one row per record: ``passthrough_cols``, then ``line_no`` and ``record_text``."""
    records = F.posexplode(F.split("bundle", _RECORD_SEPARATOR)).alias(
        "offset", "record_text"
    )
    exploded_df = bundles.select(*passthrough_cols, "first_line_no", records)
    return exploded_df.selectExpr(
        *passthrough_cols, "first_line_no + offset AS line_no", "record_text"
    )


def _read_records(spark: SparkSession, folder: str) -> DataFrame:
    bundles_df = map_files(
        list_snapshot_files(spark, folder), _bundle_file, BUNDLE_SCHEMA
    )
    repartitioned_df = bundles_df.repartition(
        *FILE_KEY, F.expr(f"first_line_no div {_RECORDS_PER_CHUNK}")
    )
    return unbundle(repartitioned_df, *FILE_KEY)


def _bundle_file(file: dict, open_file: Opener) -> Iterator[dict]:
    with open_file() as stream:
        yield from bundle_records([(file["file_name"], stream)])


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    # The high bits hold the file split's start offset in KiB; the low 30 bits hold the row index within the task.
    sort_key = F.expr(
        "shiftleft(_metadata.file_block_start div 1024, 30) + monotonically_increasing_id() % (1 << 30)"
    )
    lines_df = spark.read.text(folder, recursiveFileLookup=True).select(
        percent_decode(F.col("_metadata.file_path")).alias("path"),
        sort_key.alias("line_no"),
        F.decode(F.col("value").cast("binary"), SOURCE_ENCODING).alias("record_text"),
    )
    return filter_snapshot_paths(lines_df)


def _line_batches(stream: BinaryIO, chunk_bytes: int) -> Iterator[pa.StringArray]:
    """Yield batches of complete lines without line feeds, appending a carriage return to an unterminated last line."""
    buffer: list[bytes] = []
    while chunk := stream.read(chunk_bytes):
        head, line_feed, tail = chunk.rpartition(b"\n")
        if line_feed:
            yield pc.split_pattern(
                pa.array([b"".join([*buffer, head]).decode(SOURCE_ENCODING)]), "\n"
            ).values
            buffer = []
        buffer.append(tail)
    if any(buffer):
        yield pa.array([b"".join([*buffer, b"\r"]).decode(SOURCE_ENCODING)])


def _record_end_mask(lines: pa.StringArray, starts_quoted: bool) -> np.ndarray:
    """Flag the lines that end outside a quoted field. Vectorized, except for the few lines that leave a quote open."""
    is_record_end = np.ones(len(lines), dtype=bool)
    open_indices = pc.indices_nonzero(
        pc.match_substring_regex(lines, f"^{_ENDS_QUOTED}$")
    ).to_pylist()
    if starts_quoted:
        open_indices.insert(0, -1)
    if open_indices:
        close_indices = pc.indices_nonzero(
            pc.invert(pc.match_substring_regex(lines, f"^{_STAYS_QUOTED}$"))
        ).to_pylist()
        close_indices.append(len(lines))
        next_record_start = -1
        for start in open_indices:
            if start >= next_record_start:
                end = close_indices[bisect_right(close_indices, start)]
                is_record_end[max(start, 0) : end] = False
                next_record_start = end + 1
    return is_record_end


def _strip_carriage_return(records: pa.StringArray) -> pa.StringArray:
    ends_with_cr = pc.ends_with(records, "\r")
    return (
        pc.if_else(ends_with_cr, pc.utf8_slice_codeunits(records, 0, -1), records)
        if ends_with_cr.true_count
        else records
    )


def _join_segments(
    strings: pa.StringArray, offsets: np.ndarray, separator: str
) -> pa.StringArray:
    """Join the strings between each pair of consecutive offsets with ``separator``."""
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), strings), separator
    )
