"""Test source mixing against a reference implementation that redistributes the budget iteratively."""

import random
from collections import Counter, defaultdict
from itertools import cycle

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartorio.llm import queries
from cartorio.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from tests.llm.brute_force import mix_targets, words
from tests.llm.support import make_documents_df, collect_in_order, with_edge_case_rows
from tests.support import physical_plan, to_sorted_tuples


def assert_production_mix(
    rows: list, texts: list[str | None], sources: list[str | None]
) -> None:
    assert [row["size"] for row in rows] == [len(words(text)) for text in texts]
    rows_by_source = defaultdict(list)
    for row, source in zip(rows, sources):
        rows_by_source[source].append(row)
    sizes = {
        source: sum(row["size"] for row in group)
        for source, group in rows_by_source.items()
    }
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    for source, target in mix_targets(sizes, weights, 1.5, 2).items():
        group = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in group
        )
        assert (
            abs(sum(row["size"] * row.copies for row in group) - target)
            <= max(row["size"] for row in group) / 2 + 1e-6
        )
        assert all(
            abs(row.copies - target / sizes[source]) < 1 for row in group if row["size"]
        )


def test_mix_of_edge_case_rows_is_independent_of_partitioning(spark, no_broadcasts):
    rng = random.Random(1)
    rows = with_edge_case_rows(
        ["w " * rng.randint(1, 200) for _ in range(900)] + ["w " * 300_000]
    )
    sources = [rng.choice(["a", "a", "a", "B", "", "é", "🙂", "￮", None]) for _ in rows]
    sources[900:902] = "one long text", "no words"
    docs_df = make_documents_df(spark, rows, source=pa.array(sources))
    mixed_df = queries.build_production_mix(docs_df)
    result = collect_in_order(mixed_df, "size", "target", "copies")
    assert_production_mix(result, [text for _, text in rows], sources)
    assert (
        collect_in_order(
            queries.build_production_mix(docs_df.repartition(2)),
            "size",
            "target",
            "copies",
        )
        == result
    )
    expected_copies = [
        (row.place, copy) for row in result for copy in range(row.copies)
    ]
    assert (
        to_sorted_tuples(explode_copies(mixed_df), "place", "copy") == expected_copies
    )


def test_mix_biases_sampling_by_preference_and_excludes_unweighted_sources(spark):
    sources = pa.array(["kept"] * 8000 + ["zero", "unlisted"] * 1000)
    docs_df = make_documents_df(
        spark, [(doc_id, "one two") for doc_id in range(10_000)], source=sources
    )
    weights_df = spark.createDataFrame(
        pa.table({"source": ["kept", "zero", "absent"], "weight": [1.0, 0.0, 9.0]})
    )
    mixed_df = mix_sources(
        docs_df, weights_df, budget_share=0.4, preference=F.col("doc_id") % 2
    )
    sample_counts = Counter(
        (row.source, row.doc_id % 2) for row in explode_copies(mixed_df).collect()
    )
    assert sample_counts.total() == 4000
    assert sample_counts == pytest.approx(
        {("kept", 0): 1000, ("kept", 1): 3000}, abs=80
    )


def test_high_cardinality_sources_avoid_single_partition_shuffle(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(2)
    texts = ["w " * int(rng.paretovariate(1.2)) for _ in range(3000)]
    sources = [
        f"host{rng.randrange(1000)}" if doc_id % 50 else None
        for doc_id in range(len(texts))
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts)), source=pa.array(sources))
    assert "SinglePartition" not in physical_plan(
        assign_cyclic_weights(docs_df, (5, 2, 1))
    )
    assert_production_mix(
        collect_in_order(
            queries.build_production_mix(docs_df), "size", "target", "copies"
        ),
        texts,
        sources,
    )


def test_mix_handles_empty_input(spark):
    assert (
        queries.build_production_mix(
            make_documents_df(spark, [], source=pa.array([], pa.string()))
        ).collect()
        == []
    )


def test_mix_matches_reference_on_corpus(spark, tables, corpus):
    rows = sorted(queries.source_mix(spark, tables).collect())
    assert_production_mix(
        rows, [row["text"] for row in corpus], [row["source"] for row in corpus]
    )
    assert all(row.taken == row["size"] * row.copies for row in rows)
