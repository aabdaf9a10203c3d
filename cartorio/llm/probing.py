"""Probe a distributed index with roughly one fingerprint per word in the corpus.

As individual Spark rows, the probes would be several times the size of the corpus. Instead, each takes eight bytes: a
task packs the fingerprints of a chunk of documents into one payload per hash bucket, each bucket returns the matching
positions, and the results are regrouped by chunk. Fingerprints are deduplicated within each chunk before the shuffle,
so frequent ones do not cause skew. Nothing is broadcast or collected.

There are no false negatives. Fingerprints are truncated, so about one probe in ten million is a false positive; callers
must verify hits.
"""

import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cartorio.llm.batches import (
    to_binary_array,
    to_list_array,
    flatten_binary_array,
    sizes_to_offsets,
    split_batches_by_bytes,
    run_start_mask,
)
from cartorio.llm.steps import get_shuffle_partitions

_CHUNK_BYTES = 2 << 20
_BUCKETS_PER_PARTITION = 8

# Packed probe layout, from the least significant bit: position relative to the base, indexed flag, fingerprint.
_PLACE_BITS = 22

# Sentinel base for a chunk's metadata row, which passes through the bucket stage unchanged.
_METADATA_MARKER = -1


class Probes(NamedTuple):
    """Document columns and flattened fingerprints, with per-document counts (``sizes``) and an ``indexed`` mask."""

    columns: dict[str, pa.Array]
    sizes: np.ndarray
    fingerprints: np.ndarray
    indexed: np.ndarray


def probe_fingerprints(
    rows: DataFrame,
    content: str,
    build_probes: Callable[[pa.RecordBatch], Probes],
    schema: str,
) -> DataFrame:
    """Return each row's probe columns and ``hits``, the zero-based indices of its matching fingerprints.

    A fingerprint matches if it occurs at least twice across all rows and is indexed at least once. ``content`` names
    the binary column used to measure row size. The first column must uniquely identify each distinct row.
    """
    n_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(rows)

    def emit_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_chunk = TaskContext.get().partitionId() << 32
        for chunk, batch in enumerate(
            split_batches_by_bytes(batches, content, _CHUNK_BYTES), first_chunk
        ):
            yield from _bucket_probes(build_probes(batch), chunk, n_buckets)

    # Sort so that a retried task produces the same chunks, as some buckets may have processed the earlier attempt.
    requests = rows.sortWithinPartitions(rows.columns[0])
    requests = requests.mapInArrow(
        emit_probes, "bucket long, chunk long, base long, payload binary"
    )
    bucket_hits = requests.groupBy("bucket").applyInArrow(
        _find_bucket_hits, "chunk long, base long, payload binary"
    )
    return bucket_hits.groupBy("chunk").applyInArrow(
        _assemble_chunk_hits, f"{schema}, hits array<int>"
    )


def _bucket_probes(
    probes: Probes, chunk: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    def build_batch(
        bucket_ids: np.ndarray, base: int, payloads: pa.Array
    ) -> pa.RecordBatch:
        chunks, bases = (np.full(len(bucket_ids), value) for value in (chunk, base))
        return pa.record_batch(
            {"bucket": bucket_ids, "chunk": chunks, "base": bases, "payload": payloads}
        )

    # Shuffle only each fingerprint's first occurrence. Duplicates reuse its result, a known hit if any copy is indexed.
    duplicates, originals, known_hits = [], [], []
    for base in range(0, len(probes.fingerprints), 1 << _PLACE_BITS):
        positions = (
            np.argsort(probes.fingerprints[base : base + (1 << _PLACE_BITS)]) + base
        ).astype(np.int32)
        fingerprints = probes.fingerprints[positions]
        run_starts = np.flatnonzero(run_start_mask(fingerprints))
        run_sizes = np.diff(run_starts, append=len(positions))
        first_positions = np.minimum.reduceat(positions, run_starts)
        indexed = np.logical_or.reduceat(probes.indexed[positions], run_starts)
        representatives = np.repeat(first_positions, run_sizes)
        duplicates.append(positions[positions != representatives])
        originals.append(representatives[positions != representatives])
        known_hits.append(first_positions[indexed & (run_sizes > 1)])

        fingerprints = fingerprints[run_starts]
        packed = (fingerprints << 1 | indexed) << _PLACE_BITS | (
            first_positions - base
        ).astype(np.uint64)
        bucket_ids = ((fingerprints >> 32) * n_buckets >> 32).astype(np.int64)
        starts = np.flatnonzero(run_start_mask(bucket_ids))
        yield build_batch(
            bucket_ids[starts],
            base,
            to_binary_array(packed, np.append(starts, len(packed))),
        )

    # Copy the values with take() to avoid pickling the larger batch they are sliced from.
    columns = {
        name: values.take(np.arange(len(values)))
        for name, values in probes.columns.items()
    }
    metadata = pickle.dumps(
        (columns, probes.sizes, list(zip(duplicates, originals, known_hits)))
    )
    yield build_batch(np.array([-1 - chunk]), _METADATA_MARKER, pa.array([metadata]))


def _find_bucket_hits(parcels: pa.Table) -> pa.Table:
    """Return chunk-relative hit positions per payload in a bucket. Metadata has its own bucket and passes through."""
    bases = parcels["base"].to_numpy()
    if bases[0] == _METADATA_MARKER:
        return parcels.drop_columns("bucket")
    data, offsets = flatten_binary_array(parcels["payload"])
    packed = data.view(np.uint64)
    order = np.argsort(packed)
    flagged_fingerprints = packed[order] >> _PLACE_BITS
    bounds = np.append(
        np.flatnonzero(run_start_mask(flagged_fingerprints >> 1)), len(order)
    )
    sizes = np.diff(bounds)
    is_indexed = flagged_fingerprints[bounds[1:] - 1] & 1 == 1
    hits = np.sort(order[np.repeat(is_indexed & (sizes > 1), sizes)])

    hit_offsets = np.searchsorted(hits, offsets // packed.itemsize)
    positions = (packed[hits] & (1 << _PLACE_BITS) - 1).astype(np.int64) + np.repeat(
        bases, np.diff(hit_offsets)
    )
    columns = {
        "chunk": parcels["chunk"],
        "base": bases,
        "payload": to_binary_array(positions.astype(np.int32), hit_offsets),
    }
    return pa.table(columns).filter(np.diff(hit_offsets) > 0)


def _assemble_chunk_hits(answers: pa.Table) -> pa.Table:
    """Combine a chunk's bucket results into one row per document with its ``hits``."""
    is_metadata = answers["base"].to_numpy() == _METADATA_MARKER
    columns, sizes, local_matches = pickle.loads(
        answers["payload"].filter(is_metadata)[0].as_py()
    )
    offsets = sizes_to_offsets(sizes)
    is_hit = np.zeros(offsets[-1], bool)
    is_hit[
        flatten_binary_array(answers["payload"].filter(~is_metadata))[0].view(np.int32)
    ] = True
    for duplicates, originals, known_hits in local_matches:
        is_hit[known_hits] = True
        is_hit[duplicates] = is_hit[originals]
    hits = np.flatnonzero(is_hit)
    counts = np.diff(np.searchsorted(hits, offsets))
    return pa.table(
        {
            **columns,
            "hits": to_list_array(
                (hits - np.repeat(offsets[:-1], counts)).astype(np.int32), counts
            ),
        }
    )
