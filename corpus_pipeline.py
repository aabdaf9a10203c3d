"""Prepare a corpus: filter toxic documents, remove duplicate lines and near-duplicates, mix sources and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the folder
of input tables. All stages but the last preserve the ``documents`` schema. See the ``cartorio.llm`` operators for how
edge cases are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartorio import build_session
from cartorio.llm import bpe, jaccard_join, line_dedup, mixing
from cartorio.llm.queries import (
    build_production_mix,
    read_documents,
    fit_toxicity_model,
)
from cartorio.llm.steps import Steps
from cartorio.llm.vocabulary import read_ranks


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``. Empty documents are kept."""
    return fit_toxicity_model(spark, sf_dir, docs).drop_toxic(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line spans, keeping the first occurrence. Drop documents that lose every line; update ``n_chars``."""
    # Clear the text in the row struct to avoid shuffling it twice.
    input_df = _select_with_row_struct(docs, "doc_id", "text").withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    deduped_df = line_dedup.remove_repeated_lines(input_df)
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed_lines") > 0, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return (
        deduped_df.filter("n_removed_lines = 0 OR n_removed_lines < n_lines")
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the production mix. Those with no words are dropped."""
    return mixing.explode_copies(
        build_production_mix(_select_with_row_struct(docs, "doc_id", "text", "source"))
    ).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with BPE and flag whether its token ids decode back to the original text."""
    encoded_df = bpe.round_trip(docs.select("doc_id", "source", "text"), read_ranks())
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    n_tokens = F.size("token_ids").cast("long")
    return encoded_df.select(
        "doc_id",
        "source",
        n_tokens.alias("n_tokens"),
        "token_ids",
        is_lossless.alias("lossless"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    steps = Steps(spark)
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = steps.keep(stage(spark, docs, sf_dir))
    return docs


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct of all columns, so operator output can't overwrite the originals."""
    return docs.select(F.struct("*").alias("row"), *columns)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.out)
