"""Test line, word and byte deduplication against a brute-force comparison of all windows."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from cartorio.llm import prefix_doubling, probing, queries, repeats
from cartorio.llm.batches import flatten_binary_array
from cartorio.llm.equivalents import REPEATED_WORD_RUNS_SQL
from cartorio.llm.hashing import mix64
from cartorio.llm.line_dedup import remove_repeated_lines
from cartorio.llm.steps import Steps
from cartorio.llm.substring_dedup import remove_repeated_words
from cartorio.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.brute_force import (
    mark_repeated_windows,
    marked_spans,
    sha256,
    drop_marked,
    deduplicate_line_runs,
    words,
)
from tests.llm.support import (
    make_documents_df,
    collect_in_order,
    random_words,
    with_edge_case_rows,
)
from tests.support import physical_plan, to_sorted_tuples, run_sql


def make_overlapping_sequences(
    alphabet: list[str], window: int, count: int
) -> list[list[str]]:
    """Generate sequences sharing runs of about ``window`` items, with one run common to a third of them."""
    rng = random.Random(window)

    def sample_items(length: int) -> list[str]:
        return rng.choices(alphabet, k=length)

    source = sample_items(8 * window)
    frequent_run = sample_items(window - 2)
    sequences = [
        sample_items(3 * window),
        sample_items(2 * window),
        alphabet[:1] * 5 * window,
        alphabet[:3] * 2 * window,
        alphabet[1:2] * window,
    ]
    for i in range(count):
        start = rng.randrange(len(source))
        shared_run = (
            frequent_run
            if i % 3 == 0
            else source[start : start + window + rng.randint(-2, window)]
        )
        sequences.append(
            sample_items(rng.randrange(window))
            + shared_run
            + sample_items(rng.randrange(window))
        )
    return sequences


@pytest.fixture
def small_pieces(monkeypatch, no_broadcasts, setting):
    """Reduce chunk and batch sizes so a few dozen occurrences exercise the same code path as millions."""
    monkeypatch.setattr(repeats, "_HULLS_PER_PIECE", 4)
    monkeypatch.setattr(repeats, "_HULLS_PER_BATCH", 8)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "50")


def test_removes_repeated_words(spark, small_pieces):
    rng = random.Random(1)
    sequences = [
        *make_overlapping_sequences(
            ["a", "B", "b", "é", "a-word-of-more-than-sixteen-bytes"], 8, 150
        ),
        random_words(2, 400_000),
    ]
    sequences.append(sequences[-1][399_000:399_020])
    rows = with_edge_case_rows(
        [
            "".join(word + rng.choice([" ", "\n", " \t"]) for word in seq)
            for seq in sequences
        ]
    )
    tokenized = [tuple(words(text)) for _, text in rows]
    expected = [
        (len(tokens), sum(mask), marked_spans(mask), drop_marked(tokens, mask))
        for tokens, mask in zip(tokenized, mark_repeated_windows(tokenized, 8))
    ]
    result = collect_in_order(
        remove_repeated_words(make_documents_df(spark, rows), min_words=8), "n_words"
    )
    assert [
        (row.n_words, row.n_removed, row.removed_spans, words(row.text))
        for row in result
    ] == expected
    assert all(
        row.text == (text or "")
        for row, (_, text) in zip(result, rows)
        if not row.n_removed
    )


def test_removes_repeated_bytes(spark, small_pieces):
    long_text = " ".join(random_words(2, 200_000, vocabulary=10**6))
    rows = with_edge_case_rows(
        [
            *map("".join, make_overlapping_sequences(list("abcéã"), 24, 200)),
            long_text,
            long_text[-999:-960],
        ]
    )
    encoded = [(text or "").encode() for _, text in rows]
    expected = [
        (len(data), sum(mask), marked_spans(mask), bytes(drop_marked(data, mask)))
        for data, mask in zip(encoded, mark_repeated_windows(encoded, 32))
    ]
    result = collect_in_order(
        remove_repeated_bytes(make_documents_df(spark, rows), min_bytes=32)
    )
    assert [
        (row.n_bytes, row.n_removed, row.removed_spans, row.kept_bytes)
        for row in result
    ] == expected


@pytest.mark.parametrize("min_chars, min_lines", [(1, 1), (9, 1), (50, 1), (4, 3)])
def test_removes_repeated_lines(
    spark, no_broadcasts, monkeypatch, min_chars, min_lines
):
    lines = ["}", "é", " }\r", "two", "", " ", "a long line", "seven..", "x", "yy"]
    texts = ["\n".join(seq) for seq in make_overlapping_sequences(lines, 5, 60)]
    rows = [row for row in with_edge_case_rows(texts) if row[0] != 1] + [
        (500, "\n".join(random_words(3, 1000) * 2))
    ]
    sorted_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    expected = dict(
        zip(
            sorted_rows,
            deduplicate_line_runs(
                [text for _, text in sorted_rows], min_chars, min_lines
            ),
        )
    )

    plans, original_keep = [], Steps.keep
    monkeypatch.setattr(
        Steps,
        "keep",
        lambda steps, df: plans.append(physical_plan(df)) or original_keep(steps, df),
    )
    deduped_df = remove_repeated_lines(
        make_documents_df(spark, rows), min_chars, min_lines
    )
    result = collect_in_order(deduped_df, "n_lines")
    assert [row.text for row in result] == [expected[row] for row in rows]
    for row in result:
        assert row.n_lines - row.n_removed_lines == sum(
            map(bool, map(words, (row.text or "").split("\n")))
        )
    assert not any(
        node in plan
        for plan in [*plans, physical_plan(deduped_df)]
        for node in ("Python", "InArrow")
    )


@pytest.mark.parametrize(
    "remove", [remove_repeated_lines, remove_repeated_words, remove_repeated_bytes]
)
def test_handles_empty_input_and_rejects_invalid_threshold(spark, remove):
    assert remove(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        remove(make_documents_df(spark, []), 0)


def test_deduplicates_short_lines_regardless_of_context(spark, tmp_path):
    # Synthetic boilerplate: one line is in every document, one is in two, and one repeats within a document.
    unique_texts = [f"opening {doc_id}\nending {doc_id}" for doc_id in range(30)]
    texts = [
        text.replace("\n", "\nSubscribe to our newsletter\n") for text in unique_texts
    ]
    texts[:2] = [f"{texts[0]}\nTop", f"Top\n{texts[1]}\n*\n*"]
    make_documents_df(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = to_sorted_tuples(queries.deduplicated_lines(spark, str(tmp_path)))
    assert [row[-1] for row in result] == [
        texts[0],
        f"{unique_texts[1]}\n*",
        *unique_texts[2:],
    ]


def test_line_dedup_matches_reference_on_corpus(spark, tables, corpus):
    expected = deduplicate_line_runs(
        [row["text"] for row in corpus], min_chars=1, min_lines=1
    )
    assert [
        row[-1] for row in to_sorted_tuples(queries.deduplicated_lines(spark, tables))
    ] == expected


def test_word_dedup_matches_reference_on_corpus(spark, tables, corpus):
    tokenized = [tuple(words(row["text"])) for row in corpus]
    expected = [
        (
            row["doc_id"],
            len(tokens),
            sum(mask),
            sha256(" ".join(drop_marked(tokens, mask))),
        )
        for row, tokens, mask in zip(
            corpus, tokenized, mark_repeated_windows(tokenized, 35)
        )
    ]
    assert to_sorted_tuples(queries.repeated_word_runs(spark, tables)) == expected
    assert sorted(run_sql(tables, REPEATED_WORD_RUNS_SQL)[1]) == expected


def test_byte_dedup_matches_reference_on_corpus(spark, tables, corpus):
    encoded = [(row["text"] or "").encode() for row in corpus]
    assert to_sorted_tuples(queries.repeated_byte_runs(spark, tables)) == [
        (
            row["doc_id"],
            len(data),
            sum(mask),
            len(marked_spans(mask)),
            sha256(bytes(drop_marked(data, mask))),
        )
        for row, data, mask in zip(corpus, encoded, mark_repeated_windows(encoded, 400))
    ]


def test_probing_finds_all_matches_with_task_retries_and_oversized_rows(
    spark, monkeypatch
):
    def index_even_bytes(batch: pa.RecordBatch) -> probing.Probes:
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 1
        ):
            raise OSError("executor lost")
        values, offsets = flatten_binary_array(batch["content"])
        return probing.Probes(
            {"number": batch["number"]},
            np.diff(offsets),
            mix64(values),
            values % 2 == 0,
        )

    monkeypatch.setattr(probing, "_PLACE_BITS", 4)
    monkeypatch.setattr(probing, "_CHUNK_BYTES", 30)
    contents = [
        random.Random(size).randbytes(size) for size in (0, 1, 100, 40, 7, 0, 60, 33)
    ]
    df = spark.createDataFrame(
        pa.table({"number": range(len(contents)), "content": contents})
    ).repartition(3)
    all_bytes = b"".join(contents)
    assert to_sorted_tuples(
        probing.probe_fingerprints(df, "content", index_even_bytes, "number long")
    ) == [
        (
            row_id,
            [
                offset
                for offset, byte in enumerate(content)
                if byte % 2 == 0 and all_bytes.count(byte) > 1
            ],
        )
        for row_id, content in enumerate(contents)
    ]


def test_rerank_balances_skewed_suffix_interval_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pairs_df = spark.range(30_000).selectExpr(
        "id AS position", "if(id % 3 = 0, -1, id div 3) AS left", "0 AS right"
    )
    ranked_pdf = (
        prefix_doubling._rerank(pairs_df, 30_000)
        .select("rank", F.spark_partition_id().alias("task"))
        .toPandas()
    )
    assert sorted(ranked_pdf["rank"].value_counts()) == [2] * 10_000 + [10_000]
    assert ranked_pdf["task"].value_counts().max() < 30_000 / 6
