"""Byte-level substring deduplication using a sparse suffix array built by prefix doubling.

Ranking the suffix at every byte would shuffle dozens of times the corpus size. Instead, suffixes start at *anchors*
(minimizers): in each window of ``min_bytes / 4`` positions, the one whose k-gram has the lowest hash. Equal strings
have anchors at equal offsets, so every occurrence of a repeat has a ranked suffix in its first quarter and none is missed.

Each symbol covers the bytes from one anchor to beyond the next. Prefix lengths double until the prefixes are unique or
would exceed the threshold. Suffixes that are still tied are then verified and extended to the exact repeat boundaries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cartorio.llm.batches import (
    flatten_binary_array,
    apply_arrow_udf,
    positions_within_groups,
    split_batches_by_bytes,
    run_start_mask,
)
from cartorio.llm.columns import (
    to_utf8_bytes,
    document_key,
    with_struct_fields,
    join_document_results,
)
from cartorio.llm.hashing import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    byte_symbols,
    sliding_uint64,
)
from cartorio.llm.prefix_doubling import find_tied_suffixes
from cartorio.llm.repeats import (
    SPANS_TYPE,
    RepeatConfig,
    merge_spans,
    find_repeated_spans,
    remove_byte_ranges,
)
from cartorio.llm.steps import Steps
from cartorio.operators.rows import union_all

# Search for anchors in blocks of this many positions so the working set stays in the CPU cache.
_BLOCK_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 32) - 1)


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    Matches never cross text boundaries. All occurrences count, including overlapping ones and those within a single
    text. Duplicate rows are treated as separate texts. Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (the maximal
    runs, as ``[start, end)`` byte offsets) and ``kept_bytes`` (the remaining bytes, which may contain incomplete
    characters at span boundaries). Null texts are treated as empty.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be 2 or more")
    spacing = max(min_bytes // 4, 1)
    shape = RepeatConfig(byte_symbols, window=min_bytes, core=min_bytes - spacing + 1)
    doc_key = document_key(id_column, text_column)
    texts = documents.select(
        doc_key.alias("doc"), to_utf8_bytes(text_column).alias("text")
    )

    spark = documents.sparkSession
    with Steps(spark) as scratch:
        with Steps(spark) as doubling_scratch:
            seeds = scratch.keep(
                _find_tied_anchors(
                    texts, spacing, shape, doubling_scratch
                ).dropDuplicates(["doc"])
            )
        spans = Steps(spark).keep(find_repeated_spans(texts, seeds, shape, scratch))

    df, result_column = join_document_results(documents, doc_key, spans)
    schema = f"n_bytes long, removed_spans {SPANS_TYPE}, kept_bytes binary"
    df = with_struct_fields(
        df,
        apply_arrow_udf(
            _remove_spans,
            schema,
            text=to_utf8_bytes(text_column),
            spans=F.col(result_column)["spans"],
        ),
    )
    return df.drop(result_column).withColumn(
        "n_removed", F.col("n_bytes") - F.length("kept_bytes")
    )


def _find_tied_anchors(
    texts: DataFrame, spacing: int, shape: RepeatConfig, scratch: Steps
) -> DataFrame:
    """For each ``doc``, return the ``starts`` of suffixes still tied at the last doubling depth within the threshold."""
    symbols = texts.mapInArrow(
        lambda batches: _build_anchor_symbols(batches, spacing, shape),
        "doc binary, number int, start int, left long, reach int",
    )
    symbols = symbols.withColumn("position", F.monotonically_increasing_id())
    symbols = symbols.withColumn("sequence", F.col("position") - F.col("number")).drop(
        "number"
    )
    symbols, metrics = scratch.keep_measured(symbols, count=F.count("*"))

    levels = find_tied_suffixes(
        symbols.drop("doc").withColumn("right", F.lit(0)), metrics["count"], scratch
    )
    final_ties = union_all(
        tied_df.filter(F.col("reach") < 2 * depth) for depth, tied_df in levels
    ).filter("start IS NOT NULL")
    starts = final_ties.groupBy("sequence").agg(
        F.sort_array(F.collect_list("start")).alias("starts")
    )
    return starts.join(
        symbols.filter("doc IS NOT NULL").select("sequence", "doc"), "sequence"
    ).select("doc", "starts")


def _build_anchor_symbols(
    batches: Iterator[pa.RecordBatch], spacing: int, shape: RepeatConfig
) -> Iterator[pa.RecordBatch]:
    """Emit one row per anchor. ``doc`` is set only on a text's first anchor, and ``start`` only where a full core fits."""
    gram_size = min(spacing, 8)
    symbol_width = spacing + gram_size
    for batch in split_batches_by_bytes(batches):
        data, offsets = flatten_binary_array(batch["text"])
        anchors = _find_minimizers(data, spacing, gram_size)
        text_indices = np.searchsorted(offsets, anchors, side="right") - 1
        is_valid = (anchors + symbol_width <= offsets[text_indices + 1]) & (
            np.diff(offsets)[text_indices] >= shape.window
        )
        anchors, text_indices = anchors[is_valid], text_indices[is_valid]

        core_ends = np.minimum(anchors + shape.core, offsets[text_indices + 1])
        anchor_ordinals = positions_within_groups(np.bincount(text_indices))
        view = memoryview(data)
        hashes = [
            xxh3_64_intdigest(view[anchor : anchor + symbol_width])
            for anchor in anchors.tolist()
        ]
        symbols_per_core = np.searchsorted(
            anchors, core_ends - symbol_width, side="right"
        ) - np.arange(len(anchors))
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(
                    pa.array(text_indices, mask=anchor_ordinals > 0)
                ),
                "number": anchor_ordinals.astype(np.int32),
                "start": pa.array(
                    (anchors - offsets[text_indices]).astype(np.int32),
                    mask=core_ends < anchors + shape.core,
                ),
                "left": np.array(hashes, np.uint64).view(np.int64),
                "reach": symbols_per_core.astype(np.int32),
            }
        )


def _find_minimizers(data: np.ndarray, spacing: int, gram_size: int) -> np.ndarray:
    """Return the position of the lowest k-gram hash in each window of ``spacing`` positions, leftmost on ties."""
    grams = sliding_uint64(data)
    is_anchor = np.zeros(len(data), bool)
    positions = np.arange(_BLOCK_SIZE + spacing, dtype=np.uint64)
    for block_start in range(0, len(data) - spacing + 1, _BLOCK_SIZE):
        hashes = (
            (
                grams[block_start : block_start + _BLOCK_SIZE + spacing - 1]
                & LOW_BYTE_MASKS[gram_size]
            )
            + GOLDEN_GAMMA
        ) * GOLDEN_GAMMA
        minima = hashes & ~_POSITION_MASK | positions[: len(hashes)]
        window_size = 1
        while window_size < spacing:
            step = min(window_size, spacing - window_size)
            minima = np.minimum(minima[:-step], minima[step:])
            window_size += step
        is_anchor[block_start:][minima[run_start_mask(minima)] & _POSITION_MASK] = True
    return np.flatnonzero(is_anchor)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        data, offsets = flatten_binary_array(batch["text"])
        starts, ends, merged_spans = merge_spans(batch["spans"], offsets)
        kept_bytes = remove_byte_ranges(data, offsets, starts, ends)
        yield {
            "n_bytes": pa.array(np.diff(offsets)),
            "removed_spans": merged_spans,
            "kept_bytes": kept_bytes,
        }
