"""Helpers for limiting peak disk usage in multi-step jobs."""

from pyspark.sql import DataFrame

from cartorio.sinks.scratch import Scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Steps(Scratch):
    """Scratch storage that has Spark clean up shuffle files as soon as each table is written.

    These files are never read again, but by default they accumulate until the next garbage collection.
    """

    def keep(self, df: DataFrame, *partition_by: str) -> DataFrame:
        conf = df.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().keep(df, *partition_by)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, which the user is expected to have tuned for the data."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
