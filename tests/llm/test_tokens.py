"""Tests for BPE encoding, decoding and incremental token counting, checked against tiktoken on the full text."""

import base64
import os
import random
import sys

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartorio.llm import bpe, queries
from cartorio.llm.token_counts import (
    CountTree,
    SegmentCounter,
    apply_edits,
    count_tokens,
)
from cartorio.llm.vocabulary import read_ranks
from tests.llm.brute_force import sha256
from tests.llm.support import (
    make_documents_df,
    collect_in_order,
    random_words,
    with_edge_case_rows,
)
from tests.support import physical_plan, to_sorted_tuples

TOKENIZER_EDGE_CASES = [
    "It's they'll we'Re  <|endoftext|> <unk> ▁ 12,345.6\n\n  x ",
    "a" * 5000,
    " ".join(random_words(1, 300_000)),
]

edge_case_text = st.text("ab 's\n\t1.,é字🙂\xa0\x1c", max_size=60)


@pytest.fixture(scope="module")
def codec(ranks) -> bpe.Codec:
    return bpe.Codec(bpe.serialize_model(ranks))


@pytest.fixture(scope="module")
def counter(ranks) -> SegmentCounter:
    return SegmentCounter(ranks, segment_chars=3)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(edge_case_text | st.text(st.characters(codec="utf-8")), min_size=1))
def test_encoding_matches_tiktoken_and_round_trips(codec, tokenize, texts):
    ids = codec.encode(pa.array([text.encode() for text in texts]))
    assert ids.to_pylist() == list(map(tokenize, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_character_classes_match_tiktoken(codec, counter, tokenize):
    # After a letter or digit, "'s" is a single token; otherwise the apostrophe is part of the preceding pre-token.
    characters = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = [
        "'s ".join(characters[start : start + 500]) + "'s"
        for start in range(0, len(characters), 500)
    ]
    expected = list(map(tokenize, texts))
    assert (
        codec.encode(pa.array([text.encode() for text in texts])).to_pylist()
        == expected
    )
    assert [
        sum(leaf.tokens for leaf in counter.leaves(text)) for text in texts
    ] == list(map(len, expected))


def test_codec_handles_every_vocabulary_token(codec, ranks, tokenize):
    assert codec.decode(
        pa.array([[rank] for rank in ranks.values()])
    ).to_pylist() == list(ranks)
    texts = [f"{token.decode(errors='ignore')}ing" for token in ranks]
    assert codec.encode(
        pa.array([text.encode() for text in texts])
    ).to_pylist() == list(map(tokenize, texts))


def test_custom_vocabularies(ranks, tmp_path):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    multilingual = bpe.Codec(bpe.serialize_model(read_ranks(path)))
    assert (
        multilingual.decode(multilingual.encode(pa.array(["привет 世界".encode()])))[0]
        .as_py()
        .decode()
        == "привет 世界"
    )

    ranks_without_merges = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}
    ids = bpe.Codec(bpe.serialize_model(ranks_without_merges)).encode(
        pa.array([b"abc", b"abcd"])
    )
    assert ids.to_pylist() == [[256], [97, 98, 99, 100]]

    (tmp_path / "few").write_bytes(base64.b64encode(b"a") + b" 0\n")
    with pytest.raises(ValueError, match="byte-level"):
        read_ranks(str(tmp_path / "few"))


@pytest.mark.parametrize(
    "rows", [with_edge_case_rows(TOKENIZER_EDGE_CASES), []], ids=["odd rows", "empty"]
)
def test_dataframe_encode_decode_round_trip(spark, ranks, tokenize, rows):
    result_df = bpe.decode(bpe.encode(make_documents_df(spark, rows), ranks), ranks)
    expected = [(tokenize(text), (text or "").encode()) for _, text in rows]
    assert [
        (row.token_ids, row.decoded) for row in collect_in_order(result_df)
    ] == expected


def test_decode_skips_null_and_out_of_range_ids(spark, ranks):
    token_ids_df = spark.createDataFrame(
        pa.table(
            {"token_ids": [None, [], [ranks[b"a"], None, -1, 1 << 40, ranks[b"b"]]]}
        )
    )
    assert to_sorted_tuples(bpe.decode(token_ids_df, ranks), "decoded") == [
        (b"",),
        (b"",),
        (b"ab",),
    ]


def test_corpus_round_trips_without_shuffle(spark, tables, corpus, tokenize):
    report_df = queries.bpe_round_trip(spark, tables)
    encoded = [
        (row["doc_id"], tokenize(row["text"]), row["text"] or "") for row in corpus
    ]
    assert to_sorted_tuples(report_df) == [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in encoded
    ]
    assert "Exchange" not in physical_plan(report_df)


def edit(start: int | None, end: int | None, replacement: str | None) -> dict:
    return dict(start=start, end=end, replacement=replacement)


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    edge_case_text,
    st.lists(st.lists(edge_case_text, max_size=3), max_size=5),
    st.randoms(use_true_random=False),
)
def test_incremental_counts_match_full_recount(
    counter, tokenize, text, revisions, rng: random.Random
):
    tree = CountTree.over(counter.leaves(text))
    for replacements in revisions:
        bounds = sorted(rng.randint(0, len(text)) for _ in range(2 * len(replacements)))
        edits = list(map(edit, bounds[::2], bounds[1::2], replacements))
        expected = text
        for text_edit in reversed(edits):
            expected = (
                expected[: text_edit["start"]]
                + text_edit["replacement"]
                + expected[text_edit["end"] :]
            )
        text, tree, _ = counter.edit(text, vars(tree), edits)
        assert text == expected
    assert (tree.chars[1], tree.tokens[1]) == (len(text), len(tokenize(text)))


def test_apply_edits_retokenizes_only_edited_regions(spark, ranks, tokenize):
    long_text = TOKENIZER_EDGE_CASES[-1]
    cases = [
        (
            long_text,
            [edit(900_000, 900_003, " new ")],
            long_text[:900_000] + " new " + long_text[900_003:],
        ),
        (
            "abcdef",
            [edit(3, 5, "Y"), edit(1, 4, "X"), edit(99, None, "!"), edit(-5, 0, ">")],
            ">aXYf!",
        ),
        (
            "abcdef",
            [edit(2, 2, "1"), edit(2, 3, None), None, edit(None, 4, "?")],
            "ab1def",
        ),
        (None, [edit(0, 9, "from nothing")], "from nothing"),
        *[("left alone", None, "left alone")] * 2,
        ("", [], ""),
    ]
    df = make_documents_df(
        spark,
        [(None, case[0]) for case in cases],
        edits=pa.array([case[1] for case in cases]),
    )
    counted_df = count_tokens(df, ranks).withColumn("before", F.col("n_tokens"))
    edited = collect_in_order(apply_edits(counted_df, ranks), "n_tokens")
    expected = [
        (len(tokenize(text)), edited_text, len(tokenize(edited_text)))
        for text, _, edited_text in cases
    ]
    assert [(row.before, row.text, row.n_tokens) for row in edited] == expected
    assert 0 < edited[0].n_recounted_chars < 1000 and edited[4].n_recounted_chars == 0
    assert (
        apply_edits(count_tokens(df.filter("place < 0"), ranks), ranks).collect() == []
    )


@pytest.mark.parametrize(
    "tree", [None, dict(chars=[0, 2], tokens=[0, 99]), dict(chars=None, tokens=None)]
)
def test_missing_or_mismatched_tree_triggers_full_recount(counter, tree):
    text, tree, recounted_chars = counter.edit("one two", tree, [edit(7, 7, " three")])
    assert (text, tree.tokens[1], recounted_chars) == ("one two three", 3, 13)
