"""Test toxicity and quality filters against held-out labels and reference counts. Insults and junk are synthetic."""

import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from cartorio.llm import queries
from cartorio.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    Rule,
    fit_vote_patterns,
    score_quality,
    add_quality_metrics,
)
from cartorio.llm.toxicity import train_toxicity_model
from tests.llm.brute_force import base_counts
from tests.llm.support import (
    make_sentence,
    make_documents_df,
    collect_in_order,
    make_labels_df,
    random_words,
    with_edge_case_rows,
)
from tests.support import physical_plan, to_sorted_tuples


def test_toxicity_precision_and_recall_on_held_out_documents(spark, large_tables):
    scored = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, large_tables).collect()
    }
    assert len(scored) == pq.read_metadata(f"{large_tables}/documents.parquet").num_rows
    for doc_id, row in scored.items():
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{large_tables}/labels.parquet").to_pylist()
    }
    confusion_matrix = Counter(
        (toxic, scored[doc_id].predicted)
        for doc_id, toxic in labels.items()
        if scored[doc_id].held_out
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.85
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.95
    )


def test_toxicity_handles_edge_case_rows(spark):
    examples = [
        (doc_id, make_sentence(doc_id, 20 + doc_id, insults=3 * (doc_id % 4 == 0)))
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (999, 1),
        (500, 0),
    ]
    model = train_toxicity_model(
        make_documents_df(spark, [*examples, examples[0], (500, None)]),
        make_labels_df(spark, labels),
    )
    rows = with_edge_case_rows(
        [
            make_sentence(-1, 50),
            make_sentence(-2, 300_000),
            make_sentence(-3, 300_000, insults=5),
        ]
    )
    scores = [
        row.score
        for row in collect_in_order(
            model.score(make_documents_df(spark, rows)), "score"
        )
    ]
    assert [i for i, score in enumerate(scores) if not 0 <= score < 0.5] == [2]
    assert scores[3:7] == [0, 0, 0, 0]
    assert to_sorted_tuples(
        model.drop_toxic(make_documents_df(spark, rows))
    ) == to_sorted_tuples(make_documents_df(spark, rows).filter("place <> 2"))


def test_toxicity_score_increases_with_insult_count(spark):
    examples = [
        (doc_id, make_sentence(doc_id, 20 + doc_id, insults=3 * (doc_id % 4 == 0)))
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    model = train_toxicity_model(
        make_documents_df(spark, examples), make_labels_df(spark, labels)
    )
    # The insult is synthetic.
    rows = [
        (count, make_sentence(-1, 100) + " grumpfish" * count) for count in (1, 2, 100)
    ]
    score_once, score_twice, score_many = (
        row.score
        for row in collect_in_order(
            model.score(make_documents_df(spark, rows)), "score"
        )
    )
    assert score_once < score_twice < score_many


def test_toxicity_model_learns_from_term_frequency(spark):
    # The insult is synthetic. Texts with at most one occurrence are labelled non-toxic.
    insult_counts = [20, 20, 1, 0, 0, 0, 0, 0]
    rows = [
        (
            doc_id,
            make_sentence(doc_id, 100 - insult_counts[doc_id % 8])
            + " grumpfish" * insult_counts[doc_id % 8],
        )
        for doc_id in range(208)
    ]
    labels = [(doc_id, int(insult_counts[doc_id % 8] > 1)) for doc_id in range(200)]
    model = train_toxicity_model(
        make_documents_df(spark, rows), make_labels_df(spark, labels)
    )
    held_out_rows = collect_in_order(
        model.score(make_documents_df(spark, rows[200:])), "score"
    )
    assert [row.score >= 0.5 for row in held_out_rows] == [
        count > 1 for count in insult_counts
    ]


def test_toxicity_model_trained_on_empty_input_drops_no_rows(spark):
    model = train_toxicity_model(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert model.score(make_documents_df(spark, [])).collect() == []
    assert (
        model.drop_toxic(
            make_documents_df(spark, [(1, make_sentence(1, 9, insults=9))])
        ).count()
        == 1
    )


def test_quality_metrics_and_verdicts_on_edge_case_rows(spark):
    clean_texts = [make_sentence(seed, 80) for seed in range(40)]
    junk_texts = [
        " ".join(f"{word}$$$" for word in text.split()) for text in clean_texts[:6]
    ]
    edge_cases = [
        "a b c d e f a b c d e",
        "a a a a a a",
        "a a a a a",
        "x\n\nx\n x\n \n \nx\r\n#*$%&|<>!",
    ]
    edge_cases.append(" ".join(random_words(1, 60_000, vocabulary=12)))
    rows = with_edge_case_rows(
        [*clean_texts, clean_texts[0][:-1], *junk_texts, *edge_cases]
    )
    result = collect_in_order(
        score_quality(make_documents_df(spark, rows)), "n_words", "n_lines", "kept"
    )
    counts = [
        (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        for row in result
    ]
    assert counts == [base_counts(text) for _, text in rows]
    assert [row.base_failed for row in result] == [
        n_words < 10 or 5 * n_repeats > n_words for n_words, *_, n_repeats in counts
    ]
    # The text without a full stop is kept even though one rule votes against it.
    assert [row.kept for row in result[:47]] == [True] * 41 + [False] * 6
    assert not any(row.kept and row.base_failed for row in result)
    assert "Python" not in physical_plan(
        add_quality_metrics(make_documents_df(spark, rows))
    )
    assert score_quality(make_documents_df(spark, [])).collect() == []


def test_quality_matches_reference_and_labels_on_corpus(spark, tables, corpus):
    verdicts = to_sorted_tuples(queries.quality_verdicts(spark, tables))
    assert [row[:6] for row in verdicts] == [
        (row["doc_id"], *base_counts(row["text"])) for row in corpus
    ]
    labels = {
        label["doc_id"]: label["quality"]
        for label in pq.read_table(f"{tables}/labels.parquet").to_pylist()
    }
    is_correct = [
        kept == labels[doc_id]
        for doc_id, *_, base_failed, kept, _ in verdicts
        if doc_id in labels and not base_failed
    ]
    assert sum(is_correct) / len(is_correct) > 0.98


def test_label_model_recovers_rule_accuracies_without_ground_truth():
    rng = random.Random(1)
    accuracies = dict(a=0.95, b=0.9, c=0.8, d=0.7, e=0.55)

    def sample_votes(true_label: int) -> tuple:
        votes = [
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies.values()
        ]
        return tuple(ABSTAIN if rng.random() < 0.3 else vote for vote in votes)

    pattern_counts = Counter(
        sample_votes(GOOD if rng.random() < 0.7 else BAD) for _ in range(20_000)
    )
    model = fit_vote_patterns(
        pattern_counts, [Rule(name, "false") for name in accuracies]
    )
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.posterior([GOOD, ABSTAIN, ABSTAIN, BAD, BAD]) > 0.5
    assert model.posterior([BAD, ABSTAIN, ABSTAIN, GOOD, GOOD]) < 0.5
