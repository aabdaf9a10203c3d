"""Near-duplicate detection for embeddings using spherical-cap filters.

Based on Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching with applications to lattice
sieving" (2016). A product code defines billions of directions, each made of one random codeword per coordinate block.
A vector passes a direction's filter if their inner product exceeds a threshold. The product structure allows these
directions to be enumerated without scanning the rest. Vectors that pass the same filter are compared exactly.

The filter threshold is set per vector, a fixed margin below the score of its best direction. A global threshold would
leave some vectors with no filters and give others thousands.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartorio.llm.batches import (
    flatten_list_array,
    sizes_to_offsets,
    positions_within_groups,
)
from cartorio.llm.cells import count_all_links, mark_group_representatives, assign_cells
from cartorio.llm.columns import with_struct_fields, join_document_results
from cartorio.llm.hashing import mix64
from cartorio.llm.steps import Steps
from cartorio.operators.joins import join_dimensions

_BLOCK_DIMENSIONS = 16
_CODEWORDS_PER_BLOCK = 256

_VECTORS_PER_BLOCK = 1024
_VECTORS_PER_BATCH = 1024


@dataclass(frozen=True)
class CapFilters:
    """Spherical-cap filters built from independent product codes.

    Increasing ``codes`` or ``margin`` improves recall; increasing ``blocks`` reduces false-positive candidates. The
    defaults give over 99% recall at a cosine similarity of 0.98, and close to 100% above it.
    """

    codes: int = 8
    blocks: int = 5
    margin: float = 0.04
    seed: int = 0

    def list_decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the filters each unit vector passes, as parallel arrays of row indices and direction hashes."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        matches = [self._decode_one(unit_vectors, rng) for _ in range(self.codes)]
        filter_hashes = [
            mix64(mix64(directions) + np.uint64(code))
            for code, (_, directions) in enumerate(matches)
        ]
        return np.concatenate([rows for rows, _ in matches]), np.concatenate(
            filter_hashes
        )

    def _decode_one(
        self, unit_vectors: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select codewords block by block, pruning candidates that can no longer reach the filter threshold."""
        shape = unit_vectors.shape[1], self.blocks * _BLOCK_DIMENSIONS
        rotation = np.linalg.qr(rng.standard_normal((max(shape), min(shape))))[0]
        rotated = unit_vectors @ (rotation if rotation.shape == shape else rotation.T)

        rows = np.arange(len(unit_vectors))
        directions = np.zeros(len(unit_vectors), np.uint64)
        total_loss = np.zeros(len(unit_vectors))
        for block in np.hsplit(rotated, self.blocks):
            scores = (
                _normalize_rows(block)
                @ _normalize_rows(
                    rng.standard_normal((_CODEWORDS_PER_BLOCK, _BLOCK_DIMENSIONS))
                ).T
            )
            losses = scores.max(axis=1, keepdims=True) - scores
            vector_indices, codewords = np.nonzero(losses <= self.margin)
            counts = np.bincount(vector_indices, minlength=len(unit_vectors))
            parents = np.repeat(np.arange(len(rows)), counts[rows])
            codewords = codewords[
                sizes_to_offsets(counts)[rows[parents]]
                + positions_within_groups(counts[rows])
            ]
            total_loss = total_loss[parents] + losses[rows[parents], codewords]
            within_margin = total_loss <= self.margin
            directions = (
                directions[parents] * _CODEWORDS_PER_BLOCK + codewords.astype(np.uint64)
            )[within_margin]
            rows = rows[parents][within_margin]
            total_loss = total_loss[within_margin]
        return rows, directions


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    filters: CapFilters = CapFilters(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
) -> DataFrame:
    """Link candidate vectors from ``filters`` whose double-precision cosine similarity is at least ``threshold``.

    Vectors are compared only if they have the same dimension and, when ``label_column`` is set, the same non-null
    label. Null, empty and zero vectors, and those with null or non-finite elements, are never linked. Adds ``n_links``
    (the number of other rows linked directly, including exact duplicates), ``component_id`` (the minimum id in the
    connected component; null only if all its ids are null) and ``kept`` (whether the row has that id).

    Identical vectors are processed once. Counting links among n distinct near-duplicates takes n^2 / 2 dot products,
    distributed across tiles of bounded size.
    """
    vector = F.col(vector_column).cast("array<double>")
    label = F.col(label_column) if label_column else F.lit(0)
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        label.isNotNull() & is_finite & F.exists(vector, lambda value: value != 0)
    )
    # Hashing skips null elements, so include the validity flag to keep valid and invalid rows from sharing a key.
    key = _fingerprint(F.col(id_column), label, vector, is_valid)
    valid_embeddings = embeddings.filter(is_valid).select(
        key.alias("doc"),
        F.col(id_column).alias("id"),
        _fingerprint(label, vector).alias("content"),
        F.xxhash64(label, F.size(vector)).alias("scope"),
        vector.alias("vector"),
    )

    with Steps(embeddings.sparkSession) as scratch:
        nodes = valid_embeddings.groupBy("content", "scope").agg(
            F.first("vector").alias("vector"), F.count("*").alias("copies")
        )
        nodes = scratch.keep(nodes.withColumn("node", F.monotonically_increasing_id()))
        bucket_members = nodes.mapInArrow(
            lambda batches: _apply_cap_filters(batches, filters),
            "bucket long, node long",
        )
        cells = assign_cells(scratch.keep(bucket_members), scratch)
        weighted_nodes = nodes.drop("content").withColumn(
            "weight", F.lit(1 / _VECTORS_PER_BLOCK)
        )
        linked_nodes = count_all_links(
            cells,
            weighted_nodes,
            partial(_meets_cosine_threshold, threshold=threshold),
            scratch,
            apart_by=["scope"],
        )

        node_lookup = nodes.select("content", "node").join(
            linked_nodes, "node", "left_semi"
        )
        members = valid_embeddings.select("doc", "id", "content").distinct()
        members = join_dimensions(
            members, ["content"], node_lookup, spread_by="doc", how="inner"
        ).drop("content")
        results = Steps(embeddings.sparkSession).keep(
            mark_group_representatives(members, linked_nodes, scratch)
        )

    joined, results_column = join_document_results(embeddings, key, results)
    component_id = F.coalesce(F.col(results_column)["component_id"], F.col(id_column))
    output_struct = F.struct(
        F.coalesce(F.col(results_column)["n_links"], F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col(id_column)).alias("kept"),
    )
    return with_struct_fields(joined, output_struct).drop(results_column)


def _fingerprint(*values: Column) -> Column:
    """Return a 128-bit hash as a struct of two 64-bit halves."""
    return F.struct(
        *[F.xxhash64(F.lit(half), *values).alias(half) for half in ("high", "low")]
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    # Scale by a power of two first, which is exact and prevents overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _apply_cap_filters(
    batches: Iterator[pa.RecordBatch], filters: CapFilters
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = batch["vector"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            dimension_batch = batch.filter(dimensions == dimension)
            for start in range(0, len(dimension_batch), _VECTORS_PER_BATCH):
                chunk = dimension_batch.slice(start, _VECTORS_PER_BATCH)
                rows, filter_hashes = filters.list_decode(
                    _normalize_rows(
                        flatten_list_array(chunk["vector"])[0].reshape(-1, dimension)
                    )
                )
                buckets = filter_hashes.view(np.int64) ^ chunk["scope"].to_numpy()[rows]
                yield pa.record_batch(
                    {"bucket": buckets, "node": chunk["node"].take(rows)}
                )


def _meets_cosine_threshold(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    unit_vectors = _normalize_rows(
        flatten_list_array(tile["vector"])[0].reshape(len(tile), -1)
    )
    return unit_vectors[left] @ unit_vectors[right].T >= threshold
