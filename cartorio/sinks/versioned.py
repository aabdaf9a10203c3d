"""Versioned Parquet tables with atomic commits.

Spark cannot safely overwrite a Parquet table while reading it. Each write therefore goes to a new folder and is
committed by a numbered JSON manifest listing the table's folders. A job that fails before committing leaves the
previous version intact, and readers stay on the version they opened.
"""

import json
import threading
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartorio.model.tables import Table, to_ddl
from cartorio.operators.rows import (
    conform_to_schema,
    rebalance_for_write,
    empty_dataframe,
)
from cartorio.session import unique_name
from cartorio.sinks.folder import Folder

Merge = Callable[[DataFrame, DataFrame], DataFrame]

# Compact once the appended data exceeds this fraction of the base data size.
_COMPACTION_SHARE = 0.25

# Below that threshold, combine this many appends into one without rewriting the base data.
_APPENDS_PER_PACK = 32


class ConcurrentWriteError(RuntimeError):
    """Another job committed to a table after this job opened it."""


class MissingColumnsError(ValueError):
    """An existing table lacks declared columns."""


@dataclass(frozen=True)
class StreamBatch:
    """One micro-batch of a named stream."""

    stream: str
    number: int


@dataclass(frozen=True)
class Version:
    """A version's manifest: base data (external ``adopted`` files or managed ``folders``) plus ``appended`` folders."""

    number: int = 0
    columns: Sequence[str] = ()
    adopted: str | None = None
    folders: Sequence[str] = ()
    appended: Sequence[str] = ()
    last_serial: int | None = None
    last_batches: dict[str, int] = field(default_factory=dict)


class VersionedTable:
    """A table under ``path``. Reads see the version current when it was opened, plus this instance's own writes.

    ``merge(stored, appended)`` combines appended rows with the base data; the default is a union by name.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: Table,
        merge: Merge = DataFrame.unionByName,
    ):
        self.spark = spark
        self.table = table
        self._merge = merge
        self._folder = Folder(spark, path)
        self._writing = threading.RLock()
        manifests = self._folder.children("versions")
        self.version = self._read_version(manifests[-1]) if manifests else Version()

    @property
    def path(self) -> str:
        return self._folder.path

    @property
    def exists(self) -> bool:
        return self.version.number > 0

    def create(self, adopt: str | None = None) -> None:
        """Create the table if missing, empty or referencing the Parquet files at ``adopt``; validate its columns."""
        if self.exists:
            self._require_columns(self.version.columns, self.path)
            return
        if adopt:
            self._require_columns(self.spark.read.parquet(adopt).columns, adopt)
        with self._writing:
            if not self.exists:
                self._publish(replace(self.version, adopted=adopt))

    def read(self) -> DataFrame:
        """Read the table, including its metadata columns."""
        return self._rows_of(self.version)

    def has_seen(self, batch: StreamBatch) -> bool:
        """Return whether a micro-batch has already been appended."""
        return batch.number <= self.version.last_batches.get(batch.stream, -1)

    def update(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the table's rows with ``transform(rows)``."""
        with self._writing:
            self._publish(self._rewritten(self.version, transform))

    def insert(self, rows: DataFrame, survivors: Merge) -> None:
        """Atomically insert rows and replace the existing rows in their partitions with ``survivors(stored, rows)``."""
        with self._writing:
            added, version = self._write(self.version, rows)
            if added:
                version = self._rewritten(
                    version,
                    lambda stored: survivors(stored, self._scan(added)),
                    near=added,
                )
                self._publish(replace(version, folders=[*version.folders, *added]))

    def append(self, rows: DataFrame, batch: StreamBatch | None = None) -> DataFrame:
        """Append rows at a cost independent of the table size, and return them as written.

        Appended rows are merged on read until the next compaction. The micro-batch number is committed with the rows,
        so a batch replayed after a restart is skipped.
        """
        with self._writing:
            if batch and self.has_seen(batch):
                return self._scan([])
            last_batches = self.version.last_batches | (
                {batch.stream: batch.number} if batch else {}
            )
            added, version = self._write(self.version, rows)
            return self._publish_appended(
                replace(version, last_batches=last_batches), added
            )

    def append_revisions(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`append`, but for rows that already have serial IDs, so threads can write them concurrently."""
        added, _ = self._write(self.version, rows)
        with self._writing:
            return self._publish_appended(self.version, added)

    def compact(self) -> None:
        """Merge appended rows into the base data and copy external files, so reads are plain scans of managed files."""
        with self._writing:
            if self.version.appended or self.version.adopted:
                self._publish(self._rewritten(self.version, lambda rows: rows, near=[]))

    def compact_if_worthwhile(self) -> None:
        """Compact only when appended data exceeds the size threshold, which bounds write amplification."""
        appended_bytes = sum(map(self._folder.size, self.version.appended))
        base_bytes = sum(map(self._folder.size, self.version.folders))
        if appended_bytes > _COMPACTION_SHARE * base_bytes:
            self.compact()

    def consolidate(self) -> dict[str | None, str]:
        """Compact each partition into one folder, as external readers require, and return folders by partition value.

        An unpartitioned table's folder is returned under the key None.
        """
        with self._writing:
            self.compact()
            folder_counts = Counter(map(_get_partition_dir, self.version.folders))
            if fragmented := [
                name
                for name in self.version.folders
                if folder_counts[_get_partition_dir(name)] > 1
            ]:
                self._publish(
                    self._rewritten(self.version, lambda rows: rows, near=fragmented)
                )
        if not self.table.partition_by:
            return {
                None: self._folder.full_path(folder) for folder in self.version.folders
            }
        return {
            unquote(folder.rpartition("=")[2]): self._folder.full_path(folder)
            for folder in self.version.folders
        }

    def empty_folder(self) -> str:
        """Create and return a placeholder location for external readers to use while the table is empty."""
        self._folder.make_folder("empty")
        return self._folder.full_path("empty")

    def unused_folders(self) -> list[str]:
        """List folders from superseded versions and aborted writes, safe to delete once no job is using them."""
        referenced = {*self.version.folders, *self.version.appended}
        written = (
            part
            for write_id in self._folder.children("data")
            for part in self._parts_of(f"data/{write_id}")
        )
        return [
            f"{self.path}/{folder}" for folder in written if folder not in referenced
        ]

    def _publish_appended(self, version: Version, added: list[str]) -> DataFrame:
        self._publish(replace(version, appended=[*version.appended, *added]))
        if len(set(map(_get_write_id, self.version.appended))) >= _APPENDS_PER_PACK:
            self._pack_appends()
        return self._scan(added)

    def _pack_appends(self) -> None:
        self.compact_if_worthwhile()
        if self.version.appended:
            rows = rebalance_for_write(
                self._scan(self.version.appended),
                *filter(None, [self.table.partition_by]),
            )
            packed_folders, version = self._write(self.version, rows)
            self._publish(replace(version, appended=packed_folders))

    def _require_columns(self, actual_columns: Sequence[str], location: str) -> None:
        missing = [name for name in self.table.columns if name not in actual_columns]
        if missing:
            raise MissingColumnsError(
                f"table {self.table.name} at {location} lacks the columns {', '.join(missing)}"
            )

    def _scan(self, folders: Sequence[str], adopted: str | None = None) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.table.stored_columns))
        if adopted:
            return reader.parquet(adopted)
        if not folders:
            return empty_dataframe(self.spark, self.table.stored_columns)
        paths = [f"{self.path}/{folder}" for folder in folders]
        return (
            reader.option("basePath", f"{self.path}/data")
            .parquet(*paths)
            .selectExpr(*self.table.stored_columns)
        )

    def _rows_of(self, version: Version) -> DataFrame:
        stored = self._scan(version.folders, version.adopted)
        if not version.appended:
            return stored
        return self._merge(stored, self._scan(version.appended)).selectExpr(
            *self.table.stored_columns
        )

    def _rewritten(
        self,
        version: Version,
        transform: Callable[[DataFrame], DataFrame],
        near: Sequence[str] | None = None,
    ) -> Version:
        """Rewrite with ``transform`` all partitions or, given ``near``, only those of its folders and of appends."""
        unaffected = []
        if self.table.partition_by and near is not None:
            affected_partitions = {
                _get_partition_dir(folder) for folder in (*near, *version.appended)
            }
            unaffected = [
                folder
                for folder in version.folders
                if _get_partition_dir(folder) not in affected_partitions
            ]
        affected = replace(
            version,
            folders=[folder for folder in version.folders if folder not in unaffected],
        )
        written, version = self._write(version, transform(self._rows_of(affected)))
        return replace(
            version, adopted=None, folders=[*unaffected, *written], appended=[]
        )

    def _write(self, version: Version, rows: DataFrame) -> tuple[list[str], Version]:
        """Write rows without committing. Return the new folders and the version with ``last_serial`` updated."""
        serial_col = self.table.serial
        partition_by = self.table.partition_by
        rows = conform_to_schema(rows, self.table.stored_columns)
        metrics = [F.count("*").alias("rows")]
        if serial_col:
            # Assign IDs in the write stage: a retried task replaces all of its IDs, which prevents duplicates.
            last_id = self._last_serial(version)
            rows = rows.withColumn(
                serial_col,
                F.coalesce(serial_col, F.monotonically_increasing_id() + (last_id + 1)),
            )
            metrics.append(
                F.greatest(F.max(serial_col), F.lit(last_id)).alias("last_serial")
            )
        folder = f"data/write={unique_name()}"
        observation = Observation()
        rows.observe(observation, *metrics).write.parquet(
            f"{self.path}/{folder}", partitionBy=partition_by
        )
        write_stats = observation.get
        folders = self._parts_of(folder) if write_stats["rows"] else []
        return folders, replace(version, last_serial=write_stats.get("last_serial"))

    def _parts_of(self, folder: str) -> list[str]:
        return (
            [f"{folder}/{part}" for part in self._folder.children(folder)]
            if self.table.partition_by
            else [folder]
        )

    def _last_serial(self, version: Version) -> int:
        if version.last_serial is None and version.adopted:
            return (
                self._scan([], version.adopted).agg(F.max(self.table.serial)).first()[0]
                or 0
            )
        return version.last_serial or 0

    def _read_version(self, name: str) -> Version:
        return Version(**json.loads(self._folder.read_text(f"versions/{name}")))

    def _publish(self, version: Version) -> None:
        version = replace(
            version,
            number=self.version.number + 1,
            columns=list(self.table.stored_columns),
        )
        if not self._folder.create_text(
            f"versions/{version.number:010d}.json",
            json.dumps(asdict(version), indent=1),
        ):
            raise ConcurrentWriteError(
                f"table {self.table.name} at {self.path} was changed by another job"
            )
        self.version = version


def _get_write_id(folder: str) -> str:
    return folder.split("/")[1]


def _get_partition_dir(folder: str) -> str:
    return folder.rpartition("/")[2]
