"""Distributed prefix doubling over symbol sequences, using only DataFrame functions.

Suffixes are initially ranked by their first symbol. Each pass pairs a suffix's rank with the rank of the suffix that
starts where its ranked prefix ends; sorting the pairs ranks prefixes of twice the length. A suffix is dropped once its
rank is unique or its next prefix would exceed its ``reach``, so the input to each pass shrinks quickly.

A rank only identifies a suffix array interval, usually by its minimum position. That is sufficient to find repeats, so
the sort can be hash-partitioned and an interval of any size can be distributed across all tasks.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartorio.llm.steps import get_shuffle_partitions
from cartorio.sinks.scratch import Scratch

# Pairs are sampled to detect large intervals (hot keys). A pair at the threshold fills about an eighth of a partition,
# so at most a few per partition are collected. Sampling affects where rows are ranked, never which of them tie.
_SAMPLES_PER_PARTITION = 160
_LARGE_INTERVAL_SAMPLES = 20


def find_tied_suffixes(
    symbols: DataFrame, row_count: int, scratch: Scratch
) -> Iterator[tuple[int, DataFrame]]:
    """For depths 1, 2, 4, ..., yield the depth and the suffixes tied on their first ``depth`` symbols, with a ``rank``.

    ``symbols`` is a materialized table of ``row_count`` rows. Each has a ``sequence``, a unique ``position`` that is
    consecutive within the sequence, the symbol encoded as two numbers ``left`` and ``right``, and ``reach``, the
    maximum prefix length to rank. ``position + reach`` must be non-decreasing within a sequence. Other columns pass
    through.
    """
    pairs = symbols
    depth = 1
    while depth == 1 or row_count:
        ranked = _rerank(pairs, row_count)
        window = Window.partitionBy("sequence").orderBy("position")
        can_extend = (
            F.lead("position", depth).over(window) == F.col("position") + depth
        ) & (F.col("reach") >= 2 * depth)
        paired = ranked.withColumn(
            "right", F.when(can_extend, F.lead("rank", depth).over(window))
        )
        paired, metrics = scratch.keep_measured(paired, pairs=F.count("right"))
        yield depth, paired.drop("right")
        pairs = paired.filter("right IS NOT NULL").withColumnRenamed("rank", "left")
        row_count = metrics["pairs"]
        depth *= 2


def _rerank(pairs: DataFrame, row_count: int) -> DataFrame:
    """Assign the same rank to equal pairs and drop pairs that occur only once."""
    pair_hash = F.xxhash64("left", "right")
    n_samples = _SAMPLES_PER_PARTITION * get_shuffle_partitions(pairs)
    counts = (
        pairs.select(pair_hash.alias("pair"))
        .sample(min(n_samples / max(row_count, 1), 1.0), seed=0)
        .groupBy("pair")
        .count()
    )
    hot_keys = [
        row.pair
        for row in counts.filter(F.col("count") >= _LARGE_INTERVAL_SAMPLES).collect()
    ]
    is_hot_key = pair_hash.isin(hot_keys)

    # Hot keys are known ties, so their rows need not be co-located. Negative ranks avoid collisions with positions.
    pair_window = Window.partitionBy(
        F.when(is_hot_key, F.xxhash64("position")).otherwise(F.col("left")), "right"
    )
    member_position = F.when(~is_hot_key, F.col("position"))
    rank = F.when(is_hot_key, -1 - F.shiftrightunsigned(pair_hash, 1))
    rank = rank.when(
        F.count(member_position).over(pair_window) > 1,
        F.min(member_position).over(pair_window),
    )
    return (
        pairs.withColumn("rank", rank).filter("rank IS NOT NULL").drop("left", "right")
    )
