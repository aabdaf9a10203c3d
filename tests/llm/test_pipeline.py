"""End-to-end pipeline tests that check each stage's output against its input. Texts and labels are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cartorio.llm.steps import Steps
from tests.llm.brute_force import words
from tests.llm.support import (
    CLASHING_NAMES,
    make_sentence,
    make_documents_df,
    make_labels_df,
    with_edge_case_rows,
)
from tests.support import to_sorted_tuples

BOILERPLATE = "This line is long enough to count as a repeated run all by itself."


@pytest.fixture
def run_stages(spark, ranks, tmp_path, monkeypatch):
    """Return a function that runs the pipeline on the given rows and collects each stage's output."""

    def run(rows: list[tuple], labels: list[tuple]) -> list[list]:
        sources = pa.array(
            [None if i % 9 else "b" for i in range(len(rows))], pa.string()
        )
        docs_df = make_documents_df(spark, rows, source=sources).withColumn(
            "n_chars", F.length("text").cast("long")
        )
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        make_labels_df(spark, labels).write.parquet(str(tmp_path / "labels.parquet"))
        stage_dfs = []

        class RecordingSteps(Steps):
            def keep(self, df):
                stage_dfs.append(super().keep(df))
                return stage_dfs[-1]

        monkeypatch.setattr(corpus_pipeline, "Steps", RecordingSteps)
        assert corpus_pipeline.run(spark, str(tmp_path)) is stage_dfs[-1]
        assert [df.dtypes for df in stage_dfs[:-1]] == [docs_df.dtypes] * 4
        return [df.collect() for df in stage_dfs]

    return run


def test_each_stage_consumes_previous_stage_output(run_stages, tokenize):
    texts = [
        make_sentence(doc_id, 200, insults=4 * (doc_id % 5 == 4))
        for doc_id in range(100)
    ]
    texts[2:4] = [f"{text}\n{BOILERPLATE}" for text in texts[2:4]]
    texts += [texts[5], f"{texts[6]} and a little more"]
    rows = with_edge_case_rows(texts)
    stages = run_stages(rows, [(doc_id, int(doc_id % 5 == 4)) for doc_id in range(100)])
    non_toxic, line_deduped, doc_deduped, mixed = (
        {row.place: row for row in stage} for stage in stages[:4]
    )

    assert set(range(len(rows))) - non_toxic.keys() == set(range(4, 100, 5))
    assert {rows[i] for i in non_toxic.keys() - line_deduped.keys()} == {
        (100, texts[5]),
        (None, texts[1]),
    }
    assert (
        line_deduped[2].text,
        f"{line_deduped[3].text}\n{BOILERPLATE}",
        line_deduped[3].n_chars,
    ) == (*texts[2:4], len(line_deduped[3].text))
    assert {rows[i] for i in line_deduped.keys() - doc_deduped.keys()} == {
        (101, texts[101]),
        rows[0],
        (None, None),
    }
    assert sum(row.doc_id == 0 for row in doc_deduped.values()) == 1
    assert all(row == doc_deduped[i] for i, row in mixed.items())
    assert {row[name] for row in mixed.values() for name in CLASHING_NAMES} == {
        "theirs"
    }
    n_words_before, n_words_after = (
        sum(len(words(row.text)) for row in stage) for stage in stages[2:4]
    )
    assert n_words_after == pytest.approx(1.5 * n_words_before, abs=200)
    assert sorted(row.token_ids for row in stages[4]) == sorted(
        tokenize(row.text) for row in stages[3]
    )
    assert all(row.lossless and row.n_tokens == len(row.token_ids) for row in stages[4])


def test_short_boilerplate_is_kept_only_in_first_document(spark, tmp_path):
    # The notice is synthetic.
    notice = "Subscribe to our newsletter"
    rows = [
        (doc_id, f"opening {doc_id}\n{notice}\nending {doc_id}") for doc_id in range(30)
    ] + [(30, notice)]
    deduped_df = corpus_pipeline.drop_repeated_lines(
        spark, make_documents_df(spark, rows), str(tmp_path)
    )
    expected = [rows[0]] + [
        (doc_id, f"opening {doc_id}\nending {doc_id}") for doc_id in range(1, 30)
    ]
    assert to_sorted_tuples(deduped_df.select("doc_id", "text")) == expected


def test_empty_corpus(run_stages):
    assert run_stages([], []) == [[]] * 5
