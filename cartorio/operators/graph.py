"""Iterative graph algorithms: connected components and sink reachability.

Both algorithms shorten paths by a constant factor per iteration and run until convergence. Each iteration is
checkpointed to shared storage, so query plans stay small and losing an executor costs at most one iteration.
"""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartorio.operators.joins import join_many_to_many, join_dimensions
from cartorio.operators.rows import union_all
from cartorio.sinks.scratch import Scratch

# Number of edges a task contracts at a time. This bounds its memory usage.
_EDGES_PER_PIECE = 1_000_000


def build_star_edges(
    rows: DataFrame, node: str, shared_columns: Sequence[str]
) -> DataFrame:
    """Group nodes by ``shared_columns`` and build edges ``(a, b)`` from each group's minimum node to its members."""
    node_ranges = rows.groupBy(*shared_columns).agg(
        F.min(node).alias("a"), F.max(node).alias("greatest")
    )
    hubs = node_ranges.filter("a < greatest").drop("greatest")
    return join_dimensions(
        rows, shared_columns, hubs, spread_by=node, how="inner"
    ).select("a", F.col(node).alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of edges ``(a, b)`` with its ``component`` (the minimum node) and the component's ``size``.

    Self-loops are ignored. In each iteration, tasks contract their subgraphs to one root per local component. A node
    that appears in several subgraphs connects their roots, and those edges form the next, much smaller graph.
    """
    scratch = Scratch(edges.sparkSession)
    node_type = edges.schema["a"].dataType.simpleString()
    levels = []
    for seed in itertools.count():
        # Pick roots by a reseeded hash. Picking by node ID would shrink a sorted chain by only one node per iteration.
        ranked = edges.filter("a <> b").select(
            "a", "b", *[F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"]
        )
        # Sort so that a retried task produces the same subgraphs.
        ranked = ranked.sortWithinPartitions("a", "b")
        local_roots = ranked.mapInArrow(
            _contract_subgraphs, f"node {node_type}, root {node_type}"
        )
        # A node has one root per subgraph, regardless of its degree.
        roots = local_roots.groupBy("node").agg(F.collect_set("root").alias("roots"))
        level, metrics = scratch.keep_measured(
            roots, links=F.count_if(F.array_size("roots") > 1)
        )
        levels.append(level.select("node", F.array_min("roots").alias("root")))
        if not metrics["links"]:
            break
        edges = level.select(
            F.array_min("roots").alias("a"), F.explode("roots").alias("b")
        )
        edges = edges.filter("a <> b").hint("rebalance", "a")

    labels = levels.pop()
    for level in reversed(levels):
        parents = labels.selectExpr("node AS root", "root AS label")
        labels = join_dimensions(level, ["root"], parents, spread_by="node").selectExpr(
            "node", "coalesce(label, root) AS root"
        )
    if levels:
        labels = scratch.keep(labels)
    components = labels.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_dimensions(labels, ["root"], components, spread_by="node").drop("root")


def _contract_subgraphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    edge_count = 0
    for batch in batches:
        buffer.append(batch)
        edge_count += batch.num_rows
        if edge_count >= _EDGES_PER_PIECE:
            yield _contract_edges(pa.concat_batches(buffer))
            buffer = []
            edge_count = 0
    if edge_count:
        yield _contract_edges(pa.concat_batches(buffer))


def _contract_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node in a batch of edges to the lowest-ranked node of its local component."""
    endpoints = pa.concat_arrays(edges.columns[:2]).dictionary_encode()
    indices = endpoints.indices.to_numpy()
    rank = np.empty(len(endpoints.dictionary), np.int64)
    rank[indices] = pa.concat_arrays(edges.columns[2:]).to_numpy()
    rank_order = np.argsort(rank)
    nodes = endpoints.dictionary.take(rank_order)
    roots = find_component_roots(
        *np.split(np.argsort(rank_order)[indices], 2), len(nodes)
    )
    return pa.record_batch({"node": nodes, "root": nodes.take(roots)})


def find_component_roots(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """Map nodes 0 to ``count - 1`` to the minimum node of their component, given edges ``(a[i], b[i])``."""
    root = np.arange(count)
    while a.size:
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return root


def find_reachable_sinks(edges: DataFrame) -> DataFrame:
    """Return each sink (``top``) reachable from each ``node``, with its shortest-path ``depth``.

    The input is directed edges ``(node, target)``. A sink is a target with no outgoing edges. A node that reaches no
    sink, as in a cycle with no exit, gets one row with null ``top`` and ``depth``.

    First, pointer jumping halves path lengths in each iteration: a link to a node is replaced with links to that
    node's targets, provided that bypassing the node does not increase the link count. Sinks are then propagated back
    along the remaining links, with each iteration processing only the paths found or shortened by the previous one.
    """
    scratch = Scratch(edges.sparkSession)
    edges = scratch.keep(edges.filter("node <> target").distinct())
    nodes = edges.select("node").distinct()
    non_sinks = nodes.selectExpr("node AS target", "false AS is_top")
    links = join_dimensions(edges, ["target"], non_sinks, spread_by="node")
    links = links.selectExpr(
        "node", "target", "coalesce(is_top, true) AS is_top", "1L AS depth"
    )
    links, open_link_count = _shortcut_paths(links, scratch)
    sinks = _propagate_sinks(links, scratch) if open_link_count else links
    sinks = sinks.selectExpr("node", "target AS top", "int(depth) AS depth")
    nodes_without_sink = nodes.join(
        sinks.select("node").distinct(), "node", "left_anti"
    )
    return sinks.unionByName(nodes_without_sink, allowMissingColumns=True)


def _shortcut_paths(links: DataFrame, scratch: Scratch) -> tuple[DataFrame, int]:
    """Shorten paths by pointer jumping. Return the links and how many are still open (not ending at a sink)."""
    is_open = ~F.col("is_top")
    fingerprint = F.bit_xor(F.when(is_open, F.xxhash64("node", "target")))
    metric_exprs = dict(
        links=F.count("*"), open=F.count_if(is_open), fingerprint=fingerprint
    )
    links, metrics = scratch.keep_measured(links, **metric_exprs)
    edge_count = metrics["links"]
    previous_fingerprint = None
    # This many halvings resolve any chain. The limit is needed because cycles may never converge.
    for _ in range(edge_count.bit_length()):
        if (
            metrics["open"] in (0, metrics["links"])
            or metrics["fingerprint"] == previous_fingerprint
        ):
            break
        previous_fingerprint = metrics["fingerprint"]
        # A link whose depth exceeds the edge count contains a cycle, so it cannot be part of a shortest path.
        links, metrics = scratch.keep_measured(
            _follow_open_links(links).filter(F.col("depth") <= edge_count),
            **metric_exprs,
        )
    return links, metrics["open"]


def _follow_open_links(links: DataFrame) -> DataFrame:
    open_links = links.filter("NOT is_top")
    endpoints = open_links.selectExpr(
        "stack(2, node, 0, 1, target, 1, 0) AS (via, ins, outs)"
    )
    degrees = endpoints.groupBy("via").agg(
        F.sum("ins").alias("ins"), F.sum("outs").alias("outs")
    )
    high_degree_nodes = degrees.filter("double(ins) * outs > ins + outs").selectExpr(
        "via AS target", "true AS stays"
    )
    open_links = join_dimensions(
        open_links, ["target"], high_degree_nodes, spread_by="node"
    )
    shortcuts = _compose_paths(open_links.filter("stays IS NULL"), links)
    return _keep_shortest_paths(
        union_all(
            [
                shortcuts,
                open_links.filter("stays").drop("stays"),
                links.filter("is_top"),
            ]
        )
    )


def _propagate_sinks(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the shortest path from each node to every sink it can reach."""
    open_links = links.filter("NOT is_top")
    frontiers = [links.filter("is_top")]
    while True:
        candidates = _keep_shortest_paths(_compose_paths(open_links, frontiers[-1]))
        known = union_all(frontiers).selectExpr(
            "node AS known_node", "target AS known_top", "depth AS known_depth"
        )
        is_known = F.expr(
            "node = known_node AND target = known_top AND depth >= known_depth"
        )
        frontier, metrics = scratch.keep_measured(
            candidates.join(known, is_known, "left_anti"), links=F.count("*")
        )
        if not metrics["links"]:
            return _keep_shortest_paths(union_all(frontiers))
        frontiers.append(frontier)


def _compose_paths(first: DataFrame, second: DataFrame) -> DataFrame:
    """Extend each path in ``first`` with the paths in ``second`` that start at its target, dropping self-loops."""
    prefixes = first.selectExpr("node", "target AS via", "depth AS so_far")
    joined = join_many_to_many(
        prefixes,
        ["via"],
        second.withColumnRenamed("node", "via"),
        spread_by=("node", "target"),
    )
    return joined.filter("node <> target").selectExpr(
        "node", "target", "is_top", "so_far + depth AS depth"
    )


def _keep_shortest_paths(links: DataFrame) -> DataFrame:
    return links.groupBy("node", "target", "is_top").agg(F.min("depth").alias("depth"))
