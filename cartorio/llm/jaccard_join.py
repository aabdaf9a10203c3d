"""Exact Jaccard similarity self-join on word shingles, using partition-based filtering.

Based on Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity joins" (2015). Similar
sets differ in at most *distance* elements. Elements are hashed into *segments*, whose number depends on the size band.
Unequal subsets in a segment imply at least one difference, or at least two if deleting one element cannot make them
equal. Probing a segment's subset counts as one unit and probing its one-deletion neighbourhood as another, so
allocating ``distance + 1`` units finds every similar set. Units are allocated to the shortest posting lists.

1. Index all subsets. Prune sets with more than ``distance`` unique subsets, since they cannot have a match.
2. Deduplicate the remaining sets, index their one-deletion neighbourhoods too, and allocate probes by cost.
3. Verify sets that share a probed posting list. Large clusters of near-duplicates are first connected in linear time;
   only the sets left outside the main component are then compared with all the others.

Shingles are compared by their 64-bit hashes.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cartorio.llm.batches import (
    to_binary_array,
    flatten_binary_array,
    flatten_list_array,
    sizes_to_offsets,
    positions_within_groups,
    split_batches_by_bytes,
    run_start_mask,
)
from cartorio.llm.cells import (
    count_all_links,
    find_components,
    mark_group_representatives,
    assign_cells,
    intersection_sizes,
)
from cartorio.llm.columns import (
    to_utf8_bytes,
    document_key,
    with_struct_fields,
    join_document_results,
)
from cartorio.llm.hashing import (
    SymbolSequences,
    mix64,
    range_sums,
    window_hashes,
    word_symbols,
)
from cartorio.llm.probing import Probes, probe_fingerprints
from cartorio.llm.steps import Steps
from cartorio.operators.joins import join_dimensions

# Minimum ratio between the upper bounds of consecutive size bands.
_BAND_GROWTH_FACTOR = Fraction(3, 2)

# Segments per probe unit required by a band's largest set. The surplus lets it skip frequent subsets at no cost.
_SEGMENTS_PER_UNIT = Fraction(5, 4)

# Approximate number of shingles per comparison block. Each set counts as at least _LEAST_WEIGHT shingles.
_SHINGLES_PER_BLOCK = 1 << 18
_LEAST_WEIGHT = 1 << 10

# The empty subset's posting list contains unrelated sets, so probe it only as a last resort, even if it is short.
_EMPTY_SUBSET_COST = 1 << 40


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    count_links: bool = False,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``, with no false negatives.

    Words are compared after ASCII lowercasing. A text shorter than ``shingle_words`` forms a single shingle. A text
    that is null or has no words has no shingles and matches nothing. Adds ``n_shingles``, ``component_id`` (the minimum
    id in the connected component; null only if all its ids are null) and ``kept``, which flags one document with that
    id. Rows with the same id and text get the same result.

    ``count_links`` also adds ``n_links``, the number of other rows linked directly. Unlike finding the components, this
    requires a pairwise comparison of all distinct near-duplicates in a group.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    scheme = PartitionScheme(threshold)
    key = document_key(id_column, text_column)
    texts = documents.select(
        key.alias("doc"),
        F.col(id_column).alias("id"),
        to_utf8_bytes(text_column).alias("text"),
    )

    result_steps = Steps(documents.sparkSession)
    flagged = result_steps.keep(
        _flag_candidates(texts.drop("id"), shingle_words, scheme)
    )
    with Steps(documents.sparkSession) as scratch:
        candidates = texts.join(flagged.filter("suspect"), "doc", "left_semi")
        candidates = scratch.keep(_with_shingle_sets(candidates, shingle_words))
        sets = scratch.keep(_deduplicate_sets(candidates))
        cells = assign_cells(
            _probe_posting_lists(sets.select("node", "shingles"), scheme, scratch),
            scratch,
        )
        verify = count_all_links if count_links else find_components
        components = verify(cells, sets.drop("set_key"), scheme.are_similar, scratch)
        members = candidates.drop("shingles")
        members = join_dimensions(
            members,
            ["set_key"],
            sets.select("set_key", "node"),
            spread_by="doc",
            how="inner",
        )
        groups = mark_group_representatives(
            members.drop("set_key"), components, scratch
        )
        results = result_steps.keep(
            flagged.drop("suspect").join(groups, "doc", "left").dropDuplicates(["doc"])
        )

    joined, result_column = join_document_results(documents, key, results)
    defaults = {
        "n_shingles": F.lit(0),
        "component_id": F.col(id_column),
        "kept": F.lit(True),
    }
    defaults |= {"n_links": F.lit(0)} if count_links else {}
    output_columns = [
        F.coalesce(F.col(result_column)[name], value).alias(name)
        for name, value in defaults.items()
    ]
    return with_struct_fields(joined, F.struct(*output_columns)).drop(result_column)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one unmodified row per group from :func:`find_near_duplicate_groups`, deduplicated by id and text."""
    key = document_key(id_column, text_column)
    packed = documents.select(F.struct("*"), id_column, text_column, key).toDF(
        "row", "id", "text", "key"
    )
    kept_keys = (
        find_near_duplicate_groups(packed.drop("row"), shingle_words, threshold, "id")
        .filter("kept")
        .select("key")
    )
    return (
        packed.select("key", "row")
        .dropDuplicates(["key"])
        .join(kept_keys, "key", "left_semi")
        .select("row.*")
    )


class IndexEntries(NamedTuple):
    """Index entries for a batch of sets. ``sizes`` is the entry count per set; the other arrays are per entry."""

    sizes: np.ndarray
    signature: np.ndarray
    band: np.ndarray
    segment: np.ndarray
    whole: np.ndarray
    empty: np.ndarray


class PartitionScheme:
    """Size bands and their segment counts for a threshold. Each pair is matched in the band of its larger set."""

    def __init__(self, threshold: float):
        self.threshold = Fraction(str(threshold)).limit_denominator(1_000_000)
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        upper_bounds = [8]
        while upper_bounds[-1] * self.threshold < 1 << 31:
            upper_bounds.append(
                math.ceil(
                    upper_bounds[-1] * max(_BAND_GROWTH_FACTOR, 1 / self.threshold)
                )
            )
        self._tops = np.array(upper_bounds)
        self.segments = np.array(
            [
                math.ceil((self.distance(bound) + 1) * _SEGMENTS_PER_UNIT)
                for bound in upper_bounds
            ]
        )

    def distance(self, sizes):
        """Return the maximum number of elements in which a set of each size can differ from a similar set."""
        return (
            sizes
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def are_similar(
        self, tile: pa.Table, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the tile's left/right pairs whose exact Jaccard similarity meets the threshold."""
        elements, offsets = _deserialize_sets(tile["shingles"])
        sizes = np.diff(offsets)
        intersection = intersection_sizes(elements, sizes, left, right)
        union = sizes[left, None] + sizes[right] - intersection
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def roles(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(set_indices, bands)``: each non-empty set's own band, plus the next if it may contain a match."""
        own_bands = np.searchsorted(self._tops, sizes)
        counts = np.where(
            sizes > 0,
            np.searchsorted(self._tops, sizes + self.distance(sizes)) - own_bands + 1,
            0,
        )
        return np.repeat(np.arange(len(sizes)), counts), np.repeat(
            own_bands, counts
        ) + positions_within_groups(counts)

    def entries(self, sets: SymbolSequences, with_deletions: bool) -> IndexEntries:
        """Build index entries by set, band and segment: the subset, then optionally its one-deletion variants."""
        sizes = np.diff(sets.offsets)
        set_ids, bands = self.roles(sizes)
        segment_counts = self.segments[bands]
        elements = sets.values[
            np.repeat(sets.offsets[set_ids], sizes[set_ids])
            + positions_within_groups(sizes[set_ids])
        ]
        # Sets are sorted and segments are hash ranges, so each subset is a contiguous slice, identified by its sum.
        slots = (elements >> 32).astype(np.int64) * np.repeat(
            segment_counts, sizes[set_ids]
        ) >> 32
        slots += np.repeat(sizes_to_offsets(segment_counts)[:-1], sizes[set_ids])
        lengths = np.bincount(slots, minlength=segment_counts.sum())
        band, segment = np.repeat(bands, segment_counts), positions_within_groups(
            segment_counts
        )
        subset_hashes = range_sums(elements, sizes_to_offsets(lengths)) + mix64(
            band << 40 | segment
        )

        entries_per_slot = lengths + 1 if with_deletions else np.ones_like(lengths)
        is_whole = positions_within_groups(entries_per_slot) == 0
        signature = np.repeat(subset_hashes, entries_per_slot)
        if with_deletions:
            signature[~is_whole] -= elements
        entries_per_set = np.bincount(
            np.repeat(set_ids, segment_counts), entries_per_slot, len(sizes)
        ).astype(np.int64)
        band, segment, lengths = (
            np.repeat(values, entries_per_slot) for values in (band, segment, lengths)
        )
        return IndexEntries(
            entries_per_set,
            mix64(signature),
            band,
            segment,
            is_whole,
            lengths + is_whole == 1,
        )


def build_shingle_sets(texts: pa.Array, width: int) -> SymbolSequences:
    """Return the sorted, distinct shingle hashes of each text."""
    words, offsets = word_symbols(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    lengths = np.diff(offsets)
    # Zero-pad each text so that shingles never cross text boundaries and a short text still fills one shingle.
    padded = np.zeros(len(words) + len(lengths) * (width - 1), np.uint64)
    starts = offsets[:-1] + np.arange(len(lengths)) * (width - 1)
    padded[np.repeat(starts, lengths) + positions_within_groups(lengths)] = words
    hashes = window_hashes(padded, width)
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    sorted_hashes = [
        np.sort(hashes[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    ]
    distinct = [shingles[run_start_mask(shingles)] for shingles in sorted_hashes]
    return SymbolSequences(
        np.concatenate(distinct),
        sizes_to_offsets([len(shingles) for shingles in distinct]),
    )


def _deserialize_sets(column: pa.Array | pa.ChunkedArray) -> SymbolSequences:
    data, offsets = flatten_binary_array(column)
    return SymbolSequences(data.view(np.uint64), offsets // 8)


def _flag_candidates(
    texts: DataFrame, shingle_words: int, scheme: PartitionScheme
) -> DataFrame:
    """Return ``n_shingles`` per ``doc``, setting ``suspect`` if it has too few unique subsets to be pruned."""

    def build_subset_probes(batch: pa.RecordBatch) -> Probes:
        sets = build_shingle_sets(batch["text"], shingle_words)
        entries = scheme.entries(sets, with_deletions=False)
        columns = {"doc": batch["doc"], "n_shingles": pa.array(np.diff(sets.offsets))}
        return Probes(columns, entries.sizes, entries.signature, entries.whole)

    def flag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["n_shingles"].to_numpy()
            set_ids, bands = scheme.roles(sizes)
            bounds = sizes_to_offsets(scheme.segments[bands])
            hits, hit_counts = flatten_list_array(batch["hits"])
            hits = hits + np.repeat(
                bounds[np.searchsorted(set_ids, np.arange(len(sizes)))], hit_counts
            )
            n_unique = scheme.segments[bands] - np.diff(np.searchsorted(hits, bounds))
            is_candidate = (
                np.bincount(
                    set_ids[n_unique <= scheme.distance(sizes[set_ids])],
                    minlength=len(sizes),
                )
                > 0
            )
            yield batch.drop_columns("hits").append_column(
                "suspect", pa.array(is_candidate)
            )

    hits = probe_fingerprints(
        texts, "text", build_subset_probes, "doc binary, n_shingles long"
    )
    return hits.dropDuplicates(["doc"]).mapInArrow(
        flag_batches, "doc binary, n_shingles long, suspect boolean"
    )


def _with_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Replace ``text`` with its ``shingles`` and their content hash, ``set_key``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            shingles = to_binary_array(
                *build_shingle_sets(batch["text"], shingle_words)
            )
            keys = pa.array(
                [xxh3_128_digest(packed) for packed in shingles.to_pylist()]
            )
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "id": batch["id"],
                    "set_key": keys,
                    "shingles": shingles,
                }
            )

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        shingle_batches, f"doc binary, id {id_type}, set_key binary, shingles binary"
    )


def _deduplicate_sets(candidates: DataFrame) -> DataFrame:
    """Return each distinct set with a ``node`` id, its number of ``copies`` and its ``weight`` as a block fraction."""
    sets = candidates.groupBy("set_key").agg(
        F.first("shingles").alias("shingles"), F.count("*").alias("copies")
    )
    weight = (
        F.greatest(F.length("shingles") / 8, F.lit(_LEAST_WEIGHT)) / _SHINGLES_PER_BLOCK
    )
    return sets.withColumns(
        {"node": F.monotonically_increasing_id(), "weight": F.least(weight, F.lit(1.0))}
    )


def _find_matching_entries(sets: DataFrame, scheme: PartitionScheme) -> DataFrame:
    """Return entries that match across sets, where either is a whole subset, with each set's ``spare`` probe units."""

    def build_neighbourhood_probes(batch: pa.RecordBatch) -> Probes:
        entries = scheme.entries(
            _deserialize_sets(batch["shingles"]), with_deletions=True
        )
        return Probes(
            {"node": batch["node"]}, entries.sizes, entries.signature, entries.whole
        )

    def resolve_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "shingles"):
            batch_sets = _deserialize_sets(batch["shingles"])
            entries = scheme.entries(batch_sets, with_deletions=True)
            hits, hit_counts = flatten_list_array(batch["hits"])
            set_ids = np.repeat(np.arange(len(batch)), hit_counts)
            hits = hits + sizes_to_offsets(entries.sizes)[set_ids]
            spare = (
                2 * scheme.segments[entries.band[hits]]
                - scheme.distance(np.diff(batch_sets.offsets))[set_ids]
                - 1
            )
            key_columns = {
                "node": batch["node"].take(set_ids),
                "bucket": entries.signature[hits].view(np.int64),
            }
            entry_columns = {
                name: getattr(entries, name)[hits]
                for name in ("band", "segment", "whole", "empty")
            }
            yield pa.record_batch({**key_columns, **entry_columns, "spare": spare})

    hits = probe_fingerprints(
        sets, "shingles", build_neighbourhood_probes, "node long"
    ).filter(F.size("hits") > 0)
    schema = "node long, bucket long, band long, segment long, whole boolean, empty boolean, spare long"
    return sets.join(hits, "node").mapInArrow(resolve_hits, schema)


def _probe_posting_lists(
    sets: DataFrame, scheme: PartitionScheme, scratch: Steps
) -> DataFrame:
    """Return the ``(bucket, node)`` members of each posting list probed by any set's lowest-cost allocation."""
    matched = scratch.keep(_find_matching_entries(sets, scheme))
    is_whole = F.col("whole")
    lengths = matched.groupBy("bucket").agg(
        F.count_if(is_whole).alias("subsets"), F.count_if(~is_whole).alias("deletions")
    )
    matched = join_dimensions(matched, ["bucket"], lengths, spread_by="node")

    # A segment's first unit probes its subset against subsets. The second probes the subset against deletions, and its
    # deletions against subsets. Absent units cost nothing, so each set skips its costliest units and uses the rest.
    entry_cost = F.when(F.col("empty"), _EMPTY_SUBSET_COST).otherwise(1).cast("double")
    first_cost = F.when(is_whole, F.col("subsets") - 1).otherwise(0) * entry_cost
    second_cost = (
        F.when(is_whole, F.col("deletions")).otherwise(F.col("subsets")) * entry_cost
    )
    segments = (
        matched.repartition("node")
        .groupBy("node", "band", "spare", "segment")
        .agg(
            F.sum(first_cost).alias("first"),
            F.sum(second_cost).alias("second"),
            F.collect_list(F.when(is_whole, F.col("bucket"))).alias("subset"),
            F.collect_list("bucket").alias("neighbourhood"),
        )
    )
    first_unit = F.struct(
        F.col("first").alias("cost"), F.col("subset").alias("buckets")
    )
    second_unit = F.struct(
        F.greatest("first", "second").alias("cost"),
        F.col("neighbourhood").alias("buckets"),
    )
    units = segments.select(
        "*", F.posexplode(F.array(first_unit, second_unit)).alias("level", "unit")
    )
    node_band_window = Window.partitionBy("node", "band")
    cost_desc_window = node_band_window.orderBy(
        F.desc("unit.cost"), F.desc("level"), "segment"
    )
    units = units.filter("unit.cost > 0").select(
        "node",
        "unit.buckets",
        (F.row_number().over(cost_desc_window) > F.col("spare")).alias("spent"),
        (F.count("*").over(node_band_window) > F.col("spare")).alias("pays"),
    )
    # A set with a zero-cost allocation has no match, so it can be dropped from the posting lists too.
    members = scratch.keep(
        units.filter("pays").select(
            "node", "spent", F.explode("buckets").alias("bucket")
        )
    )
    probed = members.filter("spent").select("bucket").distinct()
    return scratch.keep(
        join_dimensions(
            members.drop("spent"), ["bucket"], probed, spread_by="node", how="inner"
        )
    )
