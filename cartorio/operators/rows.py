"""General-purpose DataFrame helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, preventing predicate pushdown from duplicating its expression.

    Spark pushes a filter below a projection by inlining the expression once per reference. It does not do this for
    generator output, and exploding a single-element array is a generator that leaves the rows unchanged.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def conform_to_schema(df: DataFrame, schema: dict[str, str]) -> DataFrame:
    """Select and cast exactly the columns in ``schema``, in order, filling missing columns with nulls."""
    existing = set(df.columns)
    return df.selectExpr(
        *[
            f"CAST({name if name in existing else 'NULL'} AS {sql_type}) AS {name}"
            for name, sql_type in schema.items()
        ]
    )


def rebalance_for_write(df: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance before a write to avoid producing a small file per task. Spark chooses the partition sizes."""
    return df.hint("rebalance", *partition_by)


def empty_dataframe(spark: SparkSession, schema: dict[str, str]) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    return conform_to_schema(spark.range(0).select().limit(0), schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
