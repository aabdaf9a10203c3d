"""Seed-and-extend search for maximal exact repeats, without pairwise comparison of occurrences.

A seed is the start position of a *core*: a sequence of symbols (bytes or words) that may also occur elsewhere. Windows
containing the core extend at most ``slack`` symbols to either side. The core plus this context is the seed's *hull*.

- Seeds with equal hulls match across the entire hull, so a single aggregation resolves the interior of every long
  repeat, regardless of the number of occurrences.
- A seed with a unique hull lies at a repeat boundary. It is extended left and right against one representative of every
  other hull with the same core. Skewed cores with many hulls are salted into buckets (the ``piece`` column).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cartorio.llm.batches import (
    to_binary_array,
    to_list_array,
    flatten_binary_array,
    flatten_list_array,
    split_batches_by_bytes,
    run_start_mask,
    rebatch_by_key,
)
from cartorio.llm.hashing import SymbolSequences, mix64
from cartorio.operators.joins import join_dimensions
from cartorio.sinks.scratch import Scratch

SPANS_TYPE = "array<struct<start: int, end: int>>"

_HULLS_PER_PIECE = 512
_HULLS_PER_BATCH = 2048

# Window record for cross-bucket matching: hash, source row and start (or _MATCHED if it already has a match).
_WINDOW_DTYPE = np.dtype([("hash", np.uint64), ("row", np.int64), ("start", np.int32)])
_MATCHED = -1


@dataclass(frozen=True)
class RepeatConfig:
    """Repeat detection settings: the tokenizer, the minimum repeat length and the seed core length."""

    symbols_of: Callable[[pa.Array], SymbolSequences]
    window: int
    core: int

    @property
    def slack(self) -> int:
        return self.window - self.core


def find_repeated_spans(
    texts: DataFrame, seeds: DataFrame, shape: RepeatConfig, scratch: Scratch
) -> DataFrame:
    """Return ``spans`` covering the repeated windows per ``doc``, given texts ``(doc, text)`` and seeds ``(doc, starts)``.

    ``seeds`` must have one row per ``doc``, and each repeated window must have a seed at the same offset as another of
    its occurrences. Spans may overlap or exceed the text bounds; use :func:`merge_spans` to clip and merge them.
    """
    seeded_df = scratch.keep(
        texts.join(seeds, "doc").withColumn("row", F.monotonically_increasing_id())
    )

    hulls = seeded_df.mapInArrow(
        partial(_fingerprint_seeds, shape=shape),
        "core long, hull long, row long, start int",
    )
    # Both values come from the same row, and any row with a given hull is a valid representative.
    representative = [F.first(name).alias(name) for name in ("row", "start")]
    hulls = scratch.keep(
        hulls.groupBy("core", "hull").agg(
            *representative, (F.count("*") == 1).alias("unique")
        )
    )

    boundary_spans = _find_boundary_spans(seeded_df, hulls, shape, scratch)
    boundaries = boundary_spans.select("row", F.struct("start", "end").alias("edge"))
    boundaries = boundaries.unionByName(
        hulls.filter("unique").select("row", "start"), allowMissingColumns=True
    )
    boundaries = boundaries.groupBy("row").agg(
        F.collect_list("edge").alias("edges"), F.collect_list("start").alias("lone")
    )
    interior_starts = F.array_except("starts", F.coalesce("lone", F.array()))
    interior_spans = F.transform(
        interior_starts,
        lambda start: F.struct(
            (start - shape.slack).alias("start"), (start + shape.window).alias("end")
        ),
    )
    spans = seeded_df.select("row", "doc", "starts").join(boundaries, "row", "left")
    spans = spans.select(
        "doc", F.concat(interior_spans, F.coalesce("edges", F.array())).alias("spans")
    )
    return spans.filter(F.size("spans") > 0).dropDuplicates(["doc"])


def merge_spans(
    spans: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Clip and merge each text's spans. Return starts and ends in the concatenated texts, and a span list per text."""
    span_counts = spans.value_lengths().fill_null(0).to_numpy()
    text_indices = np.repeat(np.arange(len(span_counts)), span_counts)
    starts, ends = (
        np.clip(
            bound.to_numpy() + offsets[text_indices],
            offsets[text_indices],
            offsets[text_indices + 1],
        )
        for bound in spans.flatten().flatten()
    )
    order = np.argsort(starts)
    starts, ends, text_indices = (
        starts[order],
        np.maximum.accumulate(ends[order]),
        text_indices[order],
    )
    is_span_start = run_start_mask(text_indices)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    starts, ends, text_indices = (
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
        text_indices[is_span_start],
    )
    relative_bounds = [
        (bound - offsets[text_indices]).astype(np.int32) for bound in (starts, ends)
    ]
    merged = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
    return (
        starts,
        ends,
        to_list_array(merged, np.bincount(text_indices, minlength=len(span_counts))),
    )


def remove_byte_ranges(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove sorted, disjoint byte ranges from concatenated texts and return each text's remaining bytes."""
    bounds = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    is_kept = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    removed_before = np.concatenate([[0], np.cumsum(ends - starts)])[
        np.searchsorted(starts, offsets)
    ]
    return to_binary_array(data[is_kept], offsets - removed_before)


def _find_boundary_spans(
    seeded_df: DataFrame, hulls: DataFrame, shape: RepeatConfig, scratch: Scratch
) -> DataFrame:
    """Return spans ``(row, start, end)`` where a seed with a unique hull matches another for at least one window."""
    cores = hulls.groupBy("core").agg(
        F.count("*").alias("hulls"), F.max("unique").alias("open")
    )
    cores = cores.filter("open AND hulls > 1").select(
        "core", F.ceil(F.col("hulls") / _HULLS_PER_PIECE).alias("pieces")
    )
    candidates = join_dimensions(hulls, ["core"], cores, spread_by="hull", how="inner")
    candidates = candidates.withColumn(
        "piece", F.xxhash64("core", F.pmod("hull", "pieces"))
    )
    candidates = candidates.groupBy("row").agg(
        F.collect_list(F.struct(*candidates.drop("hull").columns)).alias("wanted")
    )
    context_df = seeded_df.select("row", "text").join(candidates, "row")
    context_df = context_df.mapInArrow(
        partial(_extract_seed_context, shape=shape),
        "core long, row long, start int, unique boolean, pieces long, piece long, room int, flanks binary",
    )

    extended_df = context_df.repartition("piece").sortWithinPartitions("piece")
    extended_df = extended_df.mapInArrow(
        partial(_extend_seeds, shape=shape),
        "row long, start int, end int, address long, windows binary",
    )
    extended_df = scratch.keep(extended_df)
    reports = (
        extended_df.filter("row IS NULL")
        .select("address", "windows")
        .groupBy("address")
    )
    cross_bucket_spans = reports.applyInArrow(
        lambda table: _match_window_reports(table, shape),
        "row long, start int, end int",
    )
    return (
        extended_df.filter("row IS NOT NULL")
        .select("row", "start", "end")
        .union(cross_bucket_spans)
    )


def _fingerprint_seeds(
    batches: Iterator[pa.RecordBatch], shape: RepeatConfig
) -> Iterator[pa.RecordBatch]:
    """Hash each seed's core and hull."""
    for batch in split_batches_by_bytes(batches):
        symbols, offsets = shape.symbols_of(batch["text"])
        starts, seed_counts = flatten_list_array(batch["starts"])
        positions = starts + np.repeat(offsets[:-1], seed_counts)
        left_lengths = np.minimum(starts, shape.slack).tolist()
        ends = np.minimum(
            positions + shape.window, np.repeat(offsets[1:], seed_counts)
        ).tolist()
        view, positions, core_length = (
            memoryview(symbols),
            positions.tolist(),
            shape.core,
        )
        core_hashes = [
            xxh3_64_intdigest(view[pos : pos + core_length]) for pos in positions
        ]
        hull_hashes = [
            xxh3_64_intdigest(view[pos - left : end], left)
            for pos, left, end in zip(positions, left_lengths, ends)
        ]
        yield pa.record_batch(
            {
                "core": np.array(core_hashes, np.uint64).view(np.int64),
                "hull": np.array(hull_hashes, np.uint64).view(np.int64),
                "row": np.repeat(batch["row"].to_numpy(), seed_counts),
                "start": starts,
            }
        )


def _extract_seed_context(
    batches: Iterator[pa.RecordBatch], shape: RepeatConfig
) -> Iterator[pa.RecordBatch]:
    """Extract ``slack`` symbols on each side of every candidate core. ``room`` counts the text's symbols after it."""
    context_offsets = np.concatenate(
        [np.arange(-shape.slack, 0), np.arange(shape.core, shape.window)]
    )
    for batch in split_batches_by_bytes(batches):
        symbols, offsets = shape.symbols_of(batch["text"])
        all_candidates = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        all_text_indices = np.repeat(
            np.arange(len(batch)), batch["wanted"].value_lengths().to_numpy()
        )
        for chunk_start in range(0, len(all_candidates), _HULLS_PER_BATCH):
            candidates = all_candidates.slice(chunk_start, _HULLS_PER_BATCH)
            text_indices = all_text_indices[
                chunk_start : chunk_start + _HULLS_PER_BATCH
            ]
            positions = candidates["start"].to_numpy() + offsets[text_indices]
            right_lengths = (offsets[text_indices + 1] - positions - shape.core).astype(
                np.int32
            )
            context = symbols.take(
                positions[:, None] + context_offsets, mode="clip"
            ).ravel()
            packed = to_binary_array(
                context, np.arange(len(candidates) + 1) * len(context_offsets)
            )
            yield candidates.append_column(
                "room", pa.array(right_lengths)
            ).append_column("flanks", packed)


def _extend_seeds(
    batches: Iterator[pa.RecordBatch], shape: RepeatConfig
) -> Iterator[pa.RecordBatch]:
    """Extend each unique seed against the others in its bucket. Salted cores also emit windows to match across buckets."""
    slack = shape.slack
    symbol_dtype = shape.symbols_of(pa.array([], pa.binary())).values.dtype
    for batch in rebatch_by_key(batches, "piece", _HULLS_PER_BATCH):
        core_hashes, row_ids, seed_starts, is_unique, n_buckets, _, right_lengths = (
            column.to_numpy(False) for column in batch.columns[:-1]
        )
        context = (
            flatten_binary_array(batch["flanks"])[0]
            .view(symbol_dtype)
            .reshape(len(batch), 2 * slack)
        )

        # Column k represents the window with slack - k symbols to the left of the core and k to the right.
        prefix_sums = np.zeros((len(batch), 2 * slack + 1), np.uint64)
        np.cumsum(
            mix64(context + mix64(np.arange(2 * slack))), axis=1, out=prefix_sums[:, 1:]
        )
        hashes = (
            prefix_sums[:, slack:]
            - prefix_sums[:, : slack + 1]
            + core_hashes.view(np.uint64)[:, None]
        )
        right_extents = np.arange(slack + 1)
        starts = seed_starts[:, None] - slack + right_extents
        in_bounds = (starts >= 0) & (right_extents <= right_lengths[:, None])
        seed_indices = np.nonzero(in_bounds)[0]
        hashes = hashes[in_bounds]
        starts = starts[in_bounds]

        is_first, is_duplicate = _mark_distinct_and_duplicates(hashes)
        is_match = is_duplicate & is_unique[seed_indices]
        yield _windows_to_spans(
            row_ids[seed_indices[is_match]],
            starts[is_match],
            shape,
            address=pa.int64(),
            windows=pa.binary(),
        )

        report_indices = np.flatnonzero(is_first & (n_buckets[seed_indices] > 1))
        if len(report_indices):
            seed_indices = seed_indices[report_indices]
            windows = np.empty(len(report_indices), _WINDOW_DTYPE)
            windows["hash"], windows["row"] = (
                hashes[report_indices],
                row_ids[seed_indices],
            )
            windows["start"] = np.where(
                is_duplicate[report_indices] | ~is_unique[seed_indices],
                _MATCHED,
                starts[report_indices],
            )
            yield _pack_window_reports(
                windows,
                core_hashes[seed_indices]
                + windows["hash"].view(np.int64) % n_buckets[seed_indices],
            )


def _pack_window_reports(
    windows: np.ndarray, shuffle_keys: np.ndarray
) -> pa.RecordBatch:
    order = np.argsort(shuffle_keys)
    group_starts = np.flatnonzero(run_start_mask(shuffle_keys[order]))
    span_fields = {"row": pa.int64(), "start": pa.int32(), "end": pa.int32()}
    packed = to_binary_array(
        windows[order].view(np.uint8),
        np.append(group_starts, len(order)) * _WINDOW_DTYPE.itemsize,
    )
    nulls = {
        name: pa.nulls(len(group_starts), dtype) for name, dtype in span_fields.items()
    }
    return pa.record_batch(
        {**nulls, "address": shuffle_keys[order[group_starts]], "windows": packed}
    )


def _match_window_reports(reports: pa.Table, shape: RepeatConfig) -> pa.Table:
    """Return spans for previously unmatched windows that also occur in another bucket.

    Each shuffle key (``address``) receives roughly one bucket's worth of windows.
    """
    windows = flatten_binary_array(reports["windows"])[0].view(_WINDOW_DTYPE)
    matches = windows[
        _mark_distinct_and_duplicates(windows["hash"])[1]
        & (windows["start"] != _MATCHED)
    ]
    matches = matches[np.lexsort([matches["start"], matches["row"]])]
    return pa.table(_windows_to_spans(matches["row"], matches["start"], shape))


def _mark_distinct_and_duplicates(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one occurrence of each distinct value, and all occurrences of duplicated values."""
    order = np.argsort(hashes)
    is_run_start = run_start_mask(hashes[order])
    is_first, is_duplicate = np.empty((2, len(hashes)), bool)
    is_first[order], is_duplicate[order] = is_run_start, ~(
        is_run_start & np.roll(is_run_start, -1)
    )
    return is_first, is_duplicate


def _windows_to_spans(
    rows: np.ndarray,
    starts: np.ndarray,
    shape: RepeatConfig,
    **null_columns: pa.DataType
) -> pa.RecordBatch:
    """Convert windows to spans, merging windows with consecutive start positions in the same row."""
    is_span_start = run_start_mask(rows) | run_start_mask(
        starts - np.arange(len(starts))
    )
    ends = starts[np.roll(is_span_start, -1)] + shape.window
    nulls = {name: pa.nulls(len(ends), dtype) for name, dtype in null_columns.items()}
    spans = {
        "row": rows[is_span_start],
        "start": starts[is_span_start].astype(np.int32),
        "end": ends.astype(np.int32),
    }
    return pa.record_batch(spans | nulls)
