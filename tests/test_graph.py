"""Test connected components and ownership chains against a reference breadth-first search."""

import random
from collections import defaultdict, deque

import pyarrow as pa
import pytest

from cartorio.operators import graph
from cartorio.sinks.scratch import Scratch
from tests.support import assert_same_rows


@pytest.fixture
def passes(monkeypatch) -> list:
    """Return a list that records one entry per iteration of a graph algorithm."""
    calls = []
    original_keep_measured = Scratch.keep_measured
    monkeypatch.setattr(
        Scratch,
        "keep_measured",
        lambda *args, **kwargs: calls.append(1)
        or original_keep_measured(*args, **kwargs),
    )
    return calls


def make_edges_df(spark, edges: list[tuple[int, int]], *names: str):
    endpoints = [pa.array([edge[i] for edge in edges], pa.int64()) for i in (0, 1)]
    return spark.createDataFrame(pa.table(endpoints, names=list(names)))


def compute_distances(adjacency: dict[int, set[int]], start: int) -> dict[int, int]:
    distances, queue = {start: 0}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbour in adjacency.get(node, set()) - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def generate_random_edges(
    seed: int, num_nodes: int, num_edges: int
) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


def test_connected_components_across_small_edge_batches(
    spark, setting, monkeypatch, passes
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(graph, "_EDGES_PER_PIECE", 50)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    chain = [(node, node + 1) for node in range(1000, 2000)]
    star = [(3000, node) for node in range(3001, 3600)]
    edges = generate_random_edges(1, 400, 250) + chain + star + [(5000, 5000)]
    adjacency, expected = defaultdict(set), {}
    for a, b in edges + [edge[::-1] for edge in edges]:
        if a != b:
            adjacency[a].add(b)
    for node in sorted(adjacency):
        members = () if node in expected else compute_distances(adjacency, node)
        expected |= {member: (member, node, len(members)) for member in members}
    assert_same_rows(
        graph.connected_components(
            make_edges_df(spark, edges, "a", "b").repartition(8)
        ).collect(),
        expected.values(),
    )
    assert 2 < len(passes) < 20


@pytest.mark.parametrize(
    "edges, most_passes",
    [
        ([(node, node + 1) for node in range(500)], 10),
        ([(node, (node + 1) % 101) for node in range(101)] + [(200, 0), (300, 300)], 2),
        (
            generate_random_edges(2, 150, 220)
            + [(200 + node, 200 + (node + 1) % 7) for node in range(7)]
            + [(203, 300)],
            15,
        ),
        ([(node, node // 2 * 2 + step) for node in range(200) for step in (2, 3)], 9),
        (
            [
                (node, node // 10 * 10 + step)
                for node in range(40)
                for step in range(10, 20)
            ],
            6,
        ),
    ],
    ids=[
        "long chain",
        "closed ring",
        "forks and rings with a way out",
        "narrow ladder",
        "wide layers",
    ],
)
def test_find_reachable_sinks(spark, passes, edges, most_passes):
    adjacency, expected = defaultdict(set), []
    for node, target in edges:
        if node != target:
            adjacency[node].add(target)
    for node in adjacency:
        sinks = [
            (node, sink, depth)
            for sink, depth in compute_distances(adjacency, node).items()
            if sink not in adjacency
        ]
        expected += sinks or [(node, None, None)]
    assert_same_rows(
        graph.find_reachable_sinks(
            make_edges_df(spark, edges, "node", "target")
        ).collect(),
        expected,
    )
    assert len(passes) <= most_passes


def test_cycle_depth_stays_bounded_while_other_chains_converge(spark, monkeypatch):
    max_depths = []
    original_follow = graph._follow_open_links

    def follow_and_record_depth(links):
        max_depths.append(links.agg({"depth": "max"}).first()[0])
        return original_follow(links)

    monkeypatch.setattr(graph, "_follow_open_links", follow_and_record_depth)
    edges = [(node, node + step) for node in range(16) for step in (1, 2)] + [
        (100, 101),
        (101, 102),
        (102, 100),
    ]
    sinks = graph.find_reachable_sinks(make_edges_df(spark, edges, "node", "target"))
    assert_same_rows(
        sinks.filter("node IN (0, 100)").collect(),
        [(0, 16, 8), (0, 17, 9), (100, None, None)],
    )
    assert max(max_depths) <= len(edges)


def test_no_edges(spark):
    assert graph.connected_components(make_edges_df(spark, [], "a", "b")).isEmpty()
    assert graph.find_reachable_sinks(
        make_edges_df(spark, [], "node", "target")
    ).isEmpty()


def test_shared_value_produces_star_edges_instead_of_all_pairs(spark):
    df = spark.range(1000).selectExpr("id", "if(id < 900, 0, id) AS shared")
    assert_same_rows(
        graph.build_star_edges(df, "id", ["shared"]).collect(),
        [(0, node) for node in range(900)],
    )
