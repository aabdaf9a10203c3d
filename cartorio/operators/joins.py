"""Joins that handle skewed join keys.

Spark's adaptive skew handling only splits a join that reads directly from two shuffles. It does not apply when a second
join or an aggregation reuses the partitioning, as in the wide view, so hot keys are salted here explicitly.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartorio.operators.sizing import fits_broadcast

_SALT_COLUMN = "_salt"
_SPLIT_COLUMN = "_piece"

# The hot key threshold and the target size of each split, as fractions of an average shuffle partition.
_HOT_KEY_FRACTION = 1 / 4
_SPLIT_FRACTION = 1 / 32

# Fraction of rows sampled to detect hot keys. Sampling affects only partitioning, never the join result.
_SAMPLE_FRACTION = 0.02


def join_dimensions(
    facts: DataFrame,
    key: Sequence[str],
    *dimensions: DataFrame,
    spread_by: str,
    how: str = "left",
    broadcast_bytes: float = -1,
) -> DataFrame:
    """Equi-join dimensions to facts on ``key``, handling skew in the facts.

    A dimension is broadcast if its input size is within the session's threshold or ``broadcast_bytes``, so it must not
    be larger than its input. The other dimensions share one shuffle of the facts, in which hot keys are salted by the
    ``spread_by`` column and the matching dimension rows are replicated for each salt value.
    """
    small_dims = []
    large_dims = []
    for dimension in dimensions:
        (
            small_dims if fits_broadcast(dimension, broadcast_bytes) else large_dims
        ).append(dimension)
    joined = (
        _salted_join(facts, list(key), large_dims, spread_by, how)
        if large_dims
        else facts
    )
    for dimension in small_dims:
        joined = joined.join(F.broadcast(dimension), list(key), how)
    return joined


def join_many_to_many(
    left: DataFrame, key: Sequence[str], right: DataFrame, *, spread_by: tuple[str, str]
) -> DataFrame:
    """Inner join two DataFrames, either of which may be skewed.

    Hot keys are salted by their side's ``spread_by`` column, and the matching rows on the other side are replicated.
    """
    split_count = (
        None if fits_broadcast(right) else _hot_key_split_count(right, list(key))
    )
    if split_count is not None:
        right = right.withColumn(
            _SPLIT_COLUMN, F.pmod(F.xxhash64(spread_by[1]), split_count).cast("int")
        )
        left = left.withColumn(
            _SPLIT_COLUMN, F.explode(F.sequence(F.lit(0), split_count - 1))
        )
        key = [*key, _SPLIT_COLUMN]
    return join_dimensions(left, key, right, spread_by=spread_by[0], how="inner").drop(
        _SPLIT_COLUMN
    )


def _salted_join(
    facts: DataFrame,
    key: list[str],
    dimensions: list[DataFrame],
    spread_by: str,
    how: str,
) -> DataFrame:
    split_count = _hot_key_split_count(facts, key)
    if split_count is not None:
        facts = facts.withColumn(
            _SALT_COLUMN, F.pmod(F.xxhash64(spread_by), split_count).cast("int")
        )
        salt_values = F.explode(F.sequence(F.lit(0), split_count - 1))
        dimensions = [
            dimension.withColumn(_SALT_COLUMN, salt_values) for dimension in dimensions
        ]
        key = [*key, _SALT_COLUMN]
    for dimension in dimensions:
        facts = facts.join(dimension, key, how)
    return facts.drop(_SALT_COLUMN)


def _hot_key_split_count(facts: DataFrame, key: list[str]) -> Column | None:
    """Return an expression for the number of splits of each row's key, or None if there are no hot keys.

    Only a few keys per shuffle partition can be large enough to be hot, which bounds the rows collected to the driver.
    """
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(*key)
    counts = (
        facts.select(key_hash.alias("key_hash"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .rollup("key_hash")
        .count()
    )
    top_counts = dict(
        counts.orderBy(F.desc("count")).take(
            math.ceil(num_partitions / _HOT_KEY_FRACTION) + 1
        )
    )
    grand_total = top_counts.pop(None, 0)
    ratios = {
        value: count * num_partitions / grand_total
        for value, count in top_counts.items()
        if count > 1
    }
    hot_keys = {
        value: math.ceil(ratio / _SPLIT_FRACTION)
        for value, ratio in ratios.items()
        if ratio > _HOT_KEY_FRACTION
    }
    if not hot_keys:
        return None
    split_counts = F.map_from_arrays(
        F.lit(list(hot_keys)), F.lit(list(hot_keys.values()))
    )
    return F.when(key_hash.isin(*hot_keys), split_counts[key_hash]).otherwise(1)
