"""Word-level substring deduplication using fixed-block anchors.

Each text is split into non-overlapping blocks of half the minimum repeat length, so every occurrence of a repeat
contains a full block. The blocks are indexed, every rolling window of that length probes the index, and hits are
extended in both directions to maximal exact repeats. Words are compared by their 64-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartorio.llm.batches import (
    flatten_binary_array,
    apply_arrow_udf,
    positions_within_groups,
)
from cartorio.llm.columns import (
    to_utf8_bytes,
    document_key,
    with_struct_fields,
    join_document_results,
)
from cartorio.llm.hashing import window_hashes, find_word_boundaries, word_symbols
from cartorio.llm.probing import Probes, probe_fingerprints
from cartorio.llm.repeats import (
    SPANS_TYPE,
    RepeatConfig,
    merge_spans,
    find_repeated_spans,
    remove_byte_ranges,
)
from cartorio.llm.steps import Steps


def remove_repeated_words(
    documents: DataFrame,
    min_words: int = 35,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every run of at least ``min_words`` words that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single text. Duplicate rows are treated
    as separate texts. Each word is removed with its trailing whitespace; everything else is preserved. Adds ``n_words``
    (the input word count), ``n_removed`` and ``removed_spans`` (the maximal runs, as ``[start, end)`` word indices).
    Null texts become empty strings.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    shape = RepeatConfig(word_symbols, window=min_words, core=(min_words + 1) // 2)
    doc_key = document_key(id_column, text_column)
    texts = documents.select(
        doc_key.alias("doc"), to_utf8_bytes(text_column).alias("text")
    )

    hits = probe_fingerprints(
        texts, "text", lambda batch: _build_window_probes(batch, shape), "doc binary"
    )
    seeds = (
        hits.filter(F.size("hits") > 0)
        .select("doc", F.col("hits").alias("starts"))
        .dropDuplicates(["doc"])
    )
    with Steps(documents.sparkSession) as scratch:
        spans = Steps(documents.sparkSession).keep(
            find_repeated_spans(texts, scratch.keep(seeds), shape, scratch)
        )

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield dict(
                zip(
                    [text_column, "n_words", "removed_spans"],
                    _remove_word_spans(batch["text"], batch["spans"]),
                )
            )

    df, result_column = join_document_results(documents, doc_key, spans)
    schema = f"`{text_column}` string, n_words long, removed_spans {SPANS_TYPE}"
    df = with_struct_fields(
        df,
        apply_arrow_udf(
            remove_spans,
            schema,
            text=to_utf8_bytes(text_column),
            spans=F.col(result_column)["spans"],
        ),
    )
    n_removed = F.aggregate(
        "removed_spans", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return df.drop(result_column).withColumn("n_removed", n_removed.cast("long"))


def _build_window_probes(batch: pa.RecordBatch, shape: RepeatConfig) -> Probes:
    """Build a probe for every block-length window, marking block-aligned windows for indexing.

    Texts shorter than the minimum repeat length produce no probes.
    """
    words, offsets = word_symbols(batch["text"])
    word_counts = np.diff(offsets)
    probe_counts = np.where(
        word_counts >= shape.window, word_counts - shape.core + 1, 0
    )
    starts = positions_within_groups(probe_counts)
    fingerprints = window_hashes(words, shape.core)[
        starts + np.repeat(offsets[:-1], probe_counts)
    ]
    return Probes(
        {"doc": batch["doc"]},
        probe_counts,
        fingerprints,
        indexed=starts % shape.core == 0,
    )


def _remove_word_spans(
    texts: pa.Array, spans: pa.Array
) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Remove word spans from each text. Return the cleaned texts, original word counts and merged spans."""
    data, offsets = flatten_binary_array(texts)
    word_starts = np.append(find_word_boundaries(data, offsets)[0], len(data))
    word_offsets = np.searchsorted(word_starts, offsets)
    starts, ends, merged_spans = merge_spans(spans, word_offsets)
    text_ends = offsets[np.searchsorted(word_offsets, starts, side="right")]
    kept_bytes = remove_byte_ranges(
        data, offsets, word_starts[starts], np.minimum(word_starts[ends], text_ends)
    )
    return kept_bytes.view(pa.string()), pa.array(np.diff(word_offsets)), merged_spans
