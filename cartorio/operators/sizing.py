"""Broadcast and repartitioning decisions based on estimated input size, without scanning the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

# Up to this input size per core, Spark plans at most one split per core, so cores that finish early stay idle.
_REPARTITION_MAX_BYTES_PER_CORE = 128 << 20


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's sources. Spark reports a very large value for unknown sizes."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )


def fits_broadcast(df: DataFrame, broadcast_bytes: float = -1) -> bool:
    """Whether what a DataFrame reads is within ``spark.sql.autoBroadcastJoinThreshold`` or some allowance in bytes."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_input_bytes(df) <= max(threshold, broadcast_bytes)


def repartition_small_input(
    df: DataFrame, key: Sequence[Column | str], bytes_per_task: int
) -> DataFrame:
    """Repartition a small, compute-heavy input across more cores. Large inputs are already split and are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size = estimate_input_bytes(df)
    num_tasks = min(num_cores, size // bytes_per_task)
    return (
        df.repartition(num_tasks, *key)
        if num_tasks > 1 and size < num_cores * _REPARTITION_MAX_BYTES_PER_CORE
        else df
    )
