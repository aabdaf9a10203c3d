"""Intermediate results, materialized in the cluster's shared folder so that they survive executor loss."""

import atexit
import itertools
from contextlib import suppress

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cartorio.session import new_scratch_path
from cartorio.sinks.folder import hadoop_path

# Spark splits Parquet files by row group, so small row groups let many tasks read one task's output in parallel.
_ROW_GROUP_BYTES = 8 << 20


class Scratch:
    """A temporary folder for intermediate tables, the only data that the library ever deletes.

    When used as a context manager, the folder is deleted at the end of the block. Otherwise it remains available to
    lazily evaluated DataFrames and is deleted at program exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = new_scratch_path(spark, "scratch")
        self._file_system, self._location = hadoop_path(spark, self._path)
        self._numbers = itertools.count()
        atexit.register(self._remove_at_exit)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        atexit.unregister(self._remove_at_exit)
        self._file_system.delete(self._location, True)

    def keep(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize a DataFrame as Parquet and read it back, truncating its lineage."""
        path = f"{self._path}/{next(self._numbers)}"
        rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
            *partition_by
        ).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def keep_measured(
        self, rows: DataFrame, *partition_by: str, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Materialize a DataFrame like :meth:`keep`, collecting aggregate metrics during the write."""
        observation = Observation()
        observed = rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
        return self.keep(observed, *partition_by), observation.get

    def _remove_at_exit(self) -> None:
        # The JVM may have already shut down.
        with suppress(Py4JError, OSError):
            self._file_system.delete(self._location, True)
