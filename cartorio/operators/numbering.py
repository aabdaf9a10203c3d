"""Consecutive row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BUCKET_SIZE = 1 << 14


def add_group_row_number(
    df: DataFrame, group_by: Sequence[str], position_col: str, output_col: str
) -> DataFrame:
    """Number each group's rows consecutively from 1, ordered by the unique integer column ``position_col``.

    A window over the group would send all of its rows to one task. Instead, rows are numbered within small position
    buckets and offset by the row count of the preceding buckets. The input is read twice.
    """
    bucket_key = [*group_by, "_stretch"]
    df = df.withColumn(
        "_stretch", F.expr(f"{position_col} div {_POSITION_BUCKET_SIZE}")
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*group_by).orderBy("_stretch")
    )
    offsets = (
        df.groupBy(*bucket_key)
        .count()
        .select(*bucket_key, (running_count - F.col("count")).alias("_offset"))
    )
    ranked = df.withColumn(
        output_col,
        F.row_number().over(Window.partitionBy(*bucket_key).orderBy(position_col)),
    )
    return (
        ranked.join(offsets, bucket_key)
        .withColumn(output_col, F.col("_offset") + F.col(output_col))
        .drop("_stretch", "_offset")
    )
