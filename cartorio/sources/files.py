"""Represent whole files as DataFrame rows and read them on the executors.

A file row either holds its bytes in ``content`` or references them by ``path``. Files referenced by path are streamed,
so they can exceed both a task's memory and Spark's 2 GB limit for a single value.
"""

import io
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from cartorio.functions.dates import snapshot_date_of
from cartorio.functions.names import last_segment, percent_decode
from cartorio.operators.sizing import repartition_small_input

Opener = Callable[[], "pa.BufferReader | StoredFile"]

# A path doesn't reveal a file's processing cost, so use many small partitions to balance the load across cores.
_TASKS_PER_CORE = 4

# Below this size, the overhead of starting another Python worker outweighs the extra parallelism.
_CONTENT_BYTES_PER_TASK = 512 << 10

_BATCH_BYTES_PER_CORE = 1 << 30

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class StorageError(Exception):
    """A storage I/O failure, which does not imply that the file is corrupt. The task fails and Spark retries it."""


class StoredFile(io.RawIOBase):
    """A file wrapper that keeps storage errors distinct from the ``OSError`` that parsers raise for corrupt data."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def size(self) -> int:
        return self._size

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("a position before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer) -> int:
        bytes_to_read = min(len(buffer), self._size - self._position)
        with _wrap_storage_errors():
            data = (
                self._file.read_at(bytes_to_read, self._position)
                if bytes_to_read > 0
                else b""
            )
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def close(self) -> None:
        self._file.close()
        super().close()


def stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that caps micro-batches by file count or cluster size, so a restart loses little work."""
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.option(
        "maxBytesPerTrigger",
        _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def list_snapshot_files(
    spark: SparkSession, folder: str, pattern: str = "*", *, streaming: bool = False
) -> DataFrame:
    """List the files in the snapshot folders (``YYYY-MM`` or ``YYYY-MM-DD``) under ``folder`` without reading them.

    In streaming mode, files must be moved into place atomically, and zero-byte files are skipped.
    """
    reader = (
        (stream_reader(spark) if streaming else spark.read)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    files_df = reader.load(folder, recursiveFileLookup=True, pathGlobFilter=pattern)
    if not streaming:
        # A scan would skip zero-byte files, which are failed downloads that must be reported.
        files_df = _listed_files(files_df).withColumn(
            "path", percent_decode(F.col("url"))
        )
    return filter_snapshot_paths(files_df.select("path"))


def _listed_files(df: DataFrame) -> DataFrame:
    """Return the ``url`` of each file in a scan's file index, without transferring the listing out of the JVM."""
    spark = df.sparkSession
    urls = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    url_dataset = spark._jsparkSession.createDataset(
        urls, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(url_dataset.toDF(), spark).toDF("url")


def filter_snapshot_paths(df: DataFrame) -> DataFrame:
    """Keep rows whose ``path`` is in a snapshot folder, adding ``folder``, ``snapshot_date`` and ``file_name``."""
    folder = F.split_part("path", F.lit("/"), F.lit(-2))
    path_cols = {
        "folder": folder,
        "snapshot_date": snapshot_date_of(folder),
        "file_name": last_segment("path"),
    }
    enriched_df = df.withColumns(path_cols)
    return enriched_df.where("snapshot_date IS NOT NULL")


def get_content_column(files: DataFrame) -> str:
    """Return the name of the column to read the files from: ``content`` if present, otherwise ``path``."""
    return "content" if "content" in files.columns else "path"


def map_files(
    files: DataFrame,
    read_fn: Callable[[dict, Opener], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``read_fn(file, open_file)`` to each file, prefixing the output rows with the file's metadata columns.

    ``read_fn`` yields batches as dictionaries of columns; any ``schema`` columns it omits are filled with nulls.
    ``open_file()`` raises ``FileNotFoundError`` if the file is missing. Any :class:`StorageError` must propagate.
    """
    content_col = get_content_column(files)
    metadata_fields = [field for field in files.schema if field.name != content_col]
    metadata_cols = [field.name for field in metadata_fields]

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = batch.select(metadata_cols)
            for index, file in enumerate(metadata.to_pylist()):
                for output in read_fn(file, partial(_open, batch[content_col][index])):
                    num_rows = len(next(iter(output.values())))
                    output_arrays = [
                        _to_arrow_array(output.get(field.name), num_rows, field.type)
                        for field in schema
                    ]
                    metadata_arrays = [
                        pa.repeat(column[index], num_rows)
                        for column in metadata.columns
                    ]
                    yield pa.record_batch(
                        metadata_arrays + output_arrays,
                        names=metadata_cols + schema.names,
                    )

    if content_col == "path":
        files = files.repartition(
            _TASKS_PER_CORE * files.sparkSession.sparkContext.defaultParallelism
        )
    else:
        files = repartition_small_input(files, metadata_cols, _CONTENT_BYTES_PER_TASK)
    return files.mapInArrow(
        read_batches, StructType(metadata_fields + from_arrow_schema(schema).fields)
    )


def _to_arrow_array(values, size: int, arrow_type: pa.DataType) -> pa.Array:
    return (
        pa.nulls(size, arrow_type) if values is None else pa.array(values, arrow_type)
    )


@contextmanager
def _wrap_storage_errors() -> Iterator[None]:
    try:
        yield
    except FileNotFoundError:
        raise
    except (OSError, pa.ArrowException) as error:
        raise StorageError(str(error)) from error


def _open(content_or_path: pa.Scalar) -> pa.BufferReader | StoredFile:
    if not content_or_path.is_valid:
        raise FileNotFoundError("the file has no content")
    if pa.types.is_binary(content_or_path.type) or pa.types.is_large_binary(
        content_or_path.type
    ):
        return pa.BufferReader(content_or_path.as_buffer())
    uri = quote(content_or_path.as_py(), safe="/:@").replace("s3a://", "s3://", 1)
    with _wrap_storage_errors():
        return StoredFile(_open_uri(uri))


def _open_uri(uri: str) -> pa.NativeFile:
    file_system, path = pyarrow.fs.FileSystem.from_uri(uri)
    return file_system.open_input_file(path)
