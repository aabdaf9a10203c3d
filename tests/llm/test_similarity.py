"""Tests for text and embedding near-duplicate detection, checked against brute-force pairwise comparison."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartorio.llm import embedding_dedup, jaccard_join, queries
from cartorio.llm.embedding_dedup import CapFilters, find_near_duplicate_vectors
from cartorio.llm.equivalents import SIMILAR_DOCUMENTS_SQL
from cartorio.llm.jaccard_join import PartitionScheme, find_near_duplicate_groups
from tests.llm.brute_force import (
    cosine_edges,
    jaccard_edges,
    min_component_ids,
    shingles,
)
from tests.llm.support import (
    make_documents_df,
    collect_in_order,
    random_words,
    with_edge_case_rows,
)
from tests.support import to_sorted_tuples, run_sql


def make_near_duplicates(
    seed: int, length: int, count: int, max_edits: int
) -> list[str]:
    """Return a random text and ``count`` edited copies, each derived from the original or the previous copy."""
    rng = random.Random(seed)
    variants = [random_words(seed, length)]
    for _ in range(count):
        words = list(rng.choice([variants[0], variants[-1]]))
        for _ in range(rng.randint(0, max_edits)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 1)] = random_words(
                rng.randrange(10**9), rng.randint(0, 1)
            )
        variants.append(words)
    return [" ".join(words) for words in variants]


@pytest.mark.parametrize(
    "width, threshold, count_links", [(2, 0.8, False), (1, 0.5, True)]
)
def test_near_duplicate_texts_match_brute_force(
    spark, no_broadcasts, monkeypatch, width, threshold, count_links
):
    # Limit blocks to eight sets so that a group of a few dozen exercises the large-group code path.
    monkeypatch.setattr(
        jaccard_join, "_LEAST_WEIGHT", jaccard_join._SHINGLES_PER_BLOCK // 8
    )
    edit_rate = (1 - threshold) * 2 / width
    texts = [
        text
        for length in range(1, 70, 2)
        for text in make_near_duplicates(
            length, length, 4, math.ceil(edit_rate * length)
        )
    ]
    texts += [
        *make_near_duplicates(100, 40, 90, round(edit_rate * 50)),
        *make_near_duplicates(101, 200_000, 1, 50),
    ]
    texts += ["Ünï Case", "ÜNï\tCASE", "ünï case"]
    rows = with_edge_case_rows(texts)
    shingle_sets = [shingles(text, width) for _, text in rows]
    edges = jaccard_edges(shingle_sets, threshold)
    components = min_component_ids([doc_id for doc_id, _ in rows], edges)
    result = collect_in_order(
        find_near_duplicate_groups(
            make_documents_df(spark, rows), width, threshold, count_links=count_links
        ),
        "kept",
    )
    assert [(row.n_shingles, row.component_id) for row in result] == list(
        zip(map(len, shingle_sets), components)
    )
    assert all(row.kept == (row.doc_id == row.component_id) for row in result)
    if count_links:
        assert Counter({row.place: row.n_links for row in result}) == Counter(
            node for edge in edges for node in edge
        )


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.9, 1])
def test_compatible_set_sizes_share_a_band_with_enough_segments(threshold):
    scheme = PartitionScheme(threshold)
    sizes = np.arange(1, 400)
    size_indices, bands = scheme.roles(sizes)
    assert (scheme.segments[bands] > scheme.distance(sizes[size_indices])).all()
    for size in sizes:
        compatible_sizes = sizes[
            (sizes >= size) & (sizes <= int(size) // scheme.threshold)
        ]
        assert set(bands[np.searchsorted(size_indices, compatible_sizes - 1)]) <= set(
            bands[size_indices == size - 1]
        )


def test_similar_documents_matches_brute_force_and_sql(spark, tables, corpus):
    ids = [row["doc_id"] for row in corpus]
    shingle_sets = [shingles(row["text"], 3) for row in corpus]
    expected = list(
        zip(
            ids,
            map(len, shingle_sets),
            min_component_ids(ids, jaccard_edges(shingle_sets, 0.9)),
        )
    )
    actual = to_sorted_tuples(queries.similar_documents(spark, tables))
    assert [row[:3] for row in actual] == expected and actual == sorted(
        run_sql(tables, SIMILAR_DOCUMENTS_SQL)[1]
    )


def random_vectors_at_cosine(
    vectors: np.ndarray, cosine: float | np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def random_unit_vectors(count: int, dim: int, rng: np.random.Generator) -> np.ndarray:
    vectors = rng.standard_normal((count, dim))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("length", [64, 384])
def test_cap_filters_have_high_recall_at_threshold_and_few_false_positives(length):
    rng = np.random.default_rng(length)
    vectors = random_unit_vectors(1000, length, rng)
    left, right = (
        CapFilters().list_decode(side)
        for side in (vectors, random_vectors_at_cosine(vectors, 0.98, rng))
    )
    assert len({row for row, _ in set(zip(*left)) & set(zip(*right))}) > 990
    assert len(set(left[1])) > 0.999 * len(left[1])


def test_near_duplicate_vectors_match_brute_force(spark, no_broadcasts, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_VECTORS_PER_BLOCK", 16)
    rng = np.random.default_rng(1)
    centres = random_unit_vectors(60, 32, rng)
    dense_cluster = random_vectors_at_cosine(
        centres[[0] * 90], rng.uniform(0.97, 1, (90, 1)), rng
    )
    chain = [centres[1:2]]
    for _ in range(30):
        chain.append(random_vectors_at_cosine(chain[-1], 0.992, rng))
    neighbours = random_vectors_at_cosine(
        centres, rng.choice([0.9799, 0.9801, 0.999], (60, 1)), rng
    )
    vectors = np.concatenate(
        [
            centres,
            dense_cluster,
            *chain,
            3 * neighbours,
            centres[[2] * 20],
            1e200 * centres[:3],
        ]
    ).tolist()
    vectors += [
        None,
        [],
        [0.0] * 32,
        [1.0, 2.0],
        [1.0, None, 2.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    labels = [None if i % 29 == 5 else int(i % 7 == 3) for i in range(len(vectors))]
    ids = [None if i % 50 == 9 else i % 270 for i in range(len(vectors))]
    for column in (vectors, labels, ids):
        column.append(column[4])

    edges = cosine_edges(vectors, labels, 0.98)
    degrees = Counter(node for edge in edges for node in edge)
    expected = [
        (degrees[node], min_id, min_id == ids[node])
        for node, min_id in enumerate(min_component_ids(ids, edges))
    ]
    df = make_documents_df(
        spark,
        [(doc_id, None) for doc_id in ids],
        embedding=pa.array(vectors),
        label=pa.array(labels),
    )
    result = collect_in_order(
        find_near_duplicate_vectors(df, id_column="doc_id", label_column="label"),
        "kept",
    )
    assert [(row.n_links, row.component_id, row.kept) for row in result] == expected


def test_similar_embeddings_matches_brute_force(spark, tables):
    ids, vectors, labels = (
        pq.read_table(f"{tables}/embeddings.parquet")
        .sort_by("vec_id")
        .to_pydict()
        .values()
    )
    expected = list(
        zip(ids, min_component_ids(ids, cosine_edges(vectors, labels, 0.98)))
    )
    assert (
        to_sorted_tuples(
            queries.similar_embeddings(spark, tables), "vec_id", "component_id"
        )
        == expected
    )


def test_empty_tables(spark):
    empty_df = make_documents_df(
        spark, [], embedding=pa.array([], pa.list_(pa.float32()))
    )
    assert find_near_duplicate_groups(empty_df).collect() == []
    assert find_near_duplicate_vectors(empty_df, id_column="doc_id").collect() == []
