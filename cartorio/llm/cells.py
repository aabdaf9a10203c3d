"""Verify and cluster near-duplicate candidates without materialising candidate pairs.

Candidates arrive as *buckets* of nodes with the same signature, and near-duplicates share many buckets. Overlapping
buckets are merged into a *cell*, so a node's content is shuffled roughly once instead of once per bucket or pair. Large
cells are split into blocks, and each task compares a *tile* of at most two blocks. Tiles emit only spanning edges.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartorio.llm.batches import flatten_list_array, run_start_mask
from cartorio.operators.graph import connected_components, find_component_roots
from cartorio.operators.joins import join_dimensions
from cartorio.sinks.scratch import Scratch

# Takes a tile and its left and right row indices, and returns a boolean matrix of linked (left, right) pairs.
LinkPredicate = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]

# Size limit for the incidence matrices multiplied to compute set intersections.
_MAX_MATRIX_ENTRIES = 1 << 21


def assign_cells(bucket_members: DataFrame, scratch: Scratch) -> DataFrame:
    """Map materialised ``(bucket, node)`` rows to ``(cell, node)`` so that any two nodes in a bucket share a cell.

    A bucket's leader is its minimum node, and its cell is the minimum leader across that node's buckets. Stopping after
    one hop prevents chains of weak overlaps from merging everything into one cell.
    """
    leaders = bucket_members.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    leaders = leaders.filter("leader < last").drop("last")
    node_leaders = join_dimensions(
        bucket_members, ["bucket"], leaders, spread_by="node", how="inner"
    )
    node_leaders = scratch.keep(
        node_leaders.groupBy("node").agg(F.collect_set("leader").alias("leaders"))
    )
    leader_cells = node_leaders.select(
        F.col("node").alias("leader"), F.array_min("leaders").alias("cell")
    )
    node_leader_pairs = node_leaders.select(
        "node", F.explode("leaders").alias("leader")
    )
    return (
        join_dimensions(
            node_leader_pairs, ["leader"], leader_cells, spread_by="node", how="inner"
        )
        .select("cell", "node")
        .distinct()
    )


def count_all_links(
    cells: DataFrame,
    nodes: DataFrame,
    test: LinkPredicate,
    scratch: Scratch,
    apart_by: Sequence[str] = (),
) -> DataFrame:
    """Return the linked row count and ``component`` (if any) for each ``node`` with links or exact duplicates.

    ``nodes`` must contain ``copies``, ``weight`` (as a fraction of a block) and any columns that ``test`` reads. All
    block pairs in a cell are compared, so n distinct near-duplicates cost O(n^2) in total, but task size is bounded.
    """
    weighted_nodes = cells.withColumn(
        "cells", F.collect_list("cell").over(Window.partitionBy("node"))
    )
    weighted_nodes = scratch.keep(weighted_nodes.join(nodes, "node"))
    block_counts = (
        weighted_nodes.groupBy("cell")
        .agg(F.ceil(F.sum("weight")).alias("blocks"))
        .filter("blocks > 1")
    )
    weighted_nodes = join_dimensions(
        weighted_nodes, ["cell"], scratch.keep(block_counts), spread_by="node"
    ).fillna({"blocks": 1})

    node_block = F.col("block")
    other_block = F.col("other")
    earlier_cells = F.filter("cells", lambda cell: cell < F.col("cell"))
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tiled = weighted_nodes.withColumns(
        {
            "block": _node_block_index("blocks"),
            "cells": earlier_cells,
            "other": all_blocks,
        }
    )
    tiled = tiled.withColumns(
        {
            "row": F.least(node_block, other_block),
            "column": F.greatest(node_block, other_block),
        }
    )
    tiles = tiled.groupBy("cell", "row", "column", *apart_by)
    tile_links = scratch.keep(
        tiles.applyInArrow(
            lambda tile: _compute_tile_links(tile, test),
            "node long, links long, root long",
        )
    )

    duplicate_links = nodes.filter("copies > 1").selectExpr(
        "node", "copies - 1 AS links"
    )
    link_counts = (
        tile_links.drop("root")
        .union(duplicate_links)
        .groupBy("node")
        .agg(F.sum("links").alias("n_links"))
    )
    components = connected_components(tile_links.selectExpr("node AS a", "root AS b"))
    return scratch.keep(link_counts.join(components.drop("size"), "node", "left"))


def find_components(
    cells: DataFrame, nodes: DataFrame, test: LinkPredicate, scratch: Scratch
) -> DataFrame:
    """Find the same connected components as :func:`count_all_links`, saving most of the work by not counting links.

    Each large cell first gets a linear-time pass. Only the nodes left outside its largest component are then compared
    with every other node in the cell.
    """

    def compute_edges(tiled: DataFrame) -> tuple[DataFrame, dict]:
        edges = tiled.groupBy("cell", "tile").applyInArrow(
            lambda tile: _compute_tile_edges(tile, test), "a long, b long"
        )
        return scratch.keep_measured(edges, count=F.count("*"))

    cells = scratch.keep(cells.join(nodes, "node"))
    large_cells = (
        cells.groupBy("cell")
        .agg(F.ceil(F.sum("weight")).alias("blocks"))
        .filter("blocks > 2")
    )
    large_cells, metrics = scratch.keep_measured(
        large_cells, most_blocks=F.max("blocks")
    )

    # A small cell fits in one tile. In a large cell, pair each block with the next to form a ring.
    node_block = _node_block_index("blocks")
    ring_tiles = F.when(F.isnull("blocks"), F.array(F.lit(0))).otherwise(
        F.array(node_block, (node_block + 1) % F.col("blocks"))
    )
    tile_columns = {
        "tile": F.explode(ring_tiles),
        "is_left": F.lit(True),
        "is_right": F.lit(True),
    }
    initial_edges, _ = compute_edges(
        join_dimensions(cells, ["cell"], large_cells, spread_by="node").withColumns(
            tile_columns
        )
    )
    components = scratch.keep(connected_components(initial_edges))
    if (metrics["most_blocks"] or 0) <= 3:
        return components

    # Only links involving a node outside its cell's largest component can still merge components.
    labelled = join_dimensions(
        cells.select("cell", "node", "weight"),
        ["cell"],
        large_cells,
        spread_by="node",
        how="inner",
    )
    labelled = labelled.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    labelled = scratch.keep(labelled)
    component_weights = labelled.groupBy("cell", "component").agg(
        F.sum("weight").alias("weight")
    )
    largest_components = component_weights.groupBy("cell").agg(
        F.max_by("component", "weight").alias("main"),
        F.ceil(F.sum("weight") - F.max("weight")).alias("stray_blocks"),
    )
    largest_components = scratch.keep(largest_components.filter("stray_blocks > 0"))
    labelled = join_dimensions(
        labelled.drop("weight"),
        ["cell"],
        largest_components,
        spread_by="node",
        how="inner",
    )
    labelled = labelled.join(cells, ["cell", "node"])
    remaining_nodes = labelled.filter("component <> main")
    remaining_nodes = remaining_nodes.withColumn(
        "tile",
        F.explode(_tiles_along(F.col("blocks"), row=_node_block_index("stray_blocks"))),
    )
    all_nodes = labelled.withColumn(
        "tile",
        F.explode(
            _tiles_along(F.col("stray_blocks"), column=_node_block_index("blocks"))
        ),
    )
    tiled = remaining_nodes.withColumn("is_left", F.lit(True)).union(
        all_nodes.withColumn("is_left", F.lit(False))
    )
    extra_edges, metrics = compute_edges(
        tiled.withColumn("is_right", ~F.col("is_left"))
    )
    return (
        scratch.keep(connected_components(initial_edges.union(extra_edges)))
        if metrics["count"]
        else components
    )


def intersection_sizes(
    elements: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Given concatenated sets, count the elements each ``left`` set shares with each ``right`` set other than itself."""
    order = np.argsort(elements)
    is_run_start = run_start_mask(elements[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    counts = np.zeros((len(left), len(right)), np.int64)
    chunk_width = max(_MAX_MATRIX_ENTRIES // len(sizes), 1)
    chunk_offsets = np.append(
        np.flatnonzero(run_start_mask(columns // chunk_width)), len(columns)
    )
    for start, end in zip(chunk_offsets, chunk_offsets[1:]):
        incidence = np.zeros(
            (len(sizes), columns[end - 1] % chunk_width + 1), np.float32
        )
        incidence[set_indices[start:end], columns[start:end] % chunk_width] = 1
        counts += (incidence[left] @ incidence[right].T).astype(np.int64)
    return counts


def mark_group_representatives(
    df: DataFrame, components: DataFrame, scratch: Scratch
) -> DataFrame:
    """Label ``(doc, id, node)`` rows with ``component_id`` (the group's minimum id) and a ``kept`` flag.

    Each group keeps the ``doc`` with the minimum id, nulls last. Link counts in ``components`` are passed through.
    """
    df = join_dimensions(df, ["node"], components.drop("size"), spread_by="doc")
    df = scratch.keep(df.withColumn("component", F.coalesce("component", "node")))
    representatives = df.groupBy("component").agg(
        F.min(F.struct(F.isnull("id"), "id", "doc")).alias("first")
    )
    df = join_dimensions(df, ["component"], representatives, spread_by="doc")
    result_columns = {
        "component_id": F.col("first.id"),
        "kept": F.col("doc") == F.col("first.doc"),
    }
    return df.withColumns(result_columns).drop("id", "node", "component", "first")


def _compute_tile_links(tile: pa.Table, test: LinkPredicate) -> pa.Table:
    """Return the linked row count (``links``) and component ``root`` for each linked node within a tile."""
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("row", "column")
    )
    adjacency = test(tile, left, right)
    if np.array_equal(left, right):
        adjacency = np.triu(adjacency, 1)

    # To avoid double counting, count a pair that shares several cells only in the one with the lowest id.
    earlier_cells, cell_counts = flatten_list_array(tile["cells"])
    adjacency &= intersection_sizes(earlier_cells, cell_counts, left, right) == 0

    link_counts = np.zeros(len(nodes), np.int64)
    link_counts[left] += adjacency @ copies[right]
    link_counts[right] += copies[left] @ adjacency
    return pa.table(
        {
            "node": nodes,
            "links": link_counts,
            "root": _find_tile_roots(nodes, left, right, adjacency),
        }
    ).filter(link_counts > 0)


def _compute_tile_edges(tile: pa.Table, test: LinkPredicate) -> pa.Table:
    """Return spanning edges for the components formed by links between a tile's left and right nodes."""
    nodes = tile["node"].to_numpy()
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    roots = _find_tile_roots(nodes, left, right, test(tile, left, right))
    return pa.table({"a": nodes, "b": roots}).filter(nodes != roots)


def _node_block_index(num_blocks: Column | str) -> Column:
    """Hash ``node`` into one of ``num_blocks`` blocks."""
    return F.pmod(F.xxhash64("node"), num_blocks).cast("int")


def _tiles_along(
    count: Column, row: Column | None = None, column: Column | None = None
) -> Column:
    """Return the ``(row, column)`` coordinates of the first ``count`` tiles in the given row or column."""

    def build_tile_key(index: Column) -> Column:
        coordinates = (index, column) if row is None else (row, index)
        return F.struct(coordinates[0].alias("row"), coordinates[1].alias("column"))

    return F.when(
        count > 0,
        F.transform(F.sequence(F.lit(0), count.cast("int") - 1), build_tile_key),
    ).otherwise(F.array())


def _find_tile_roots(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Return each node's component root in a tile. ``adjacency[i, j]`` links rows ``left[i]`` and ``right[j]``."""
    rows, columns = np.nonzero(adjacency)
    return nodes[find_component_roots(left[rows], right[columns], len(nodes))]
