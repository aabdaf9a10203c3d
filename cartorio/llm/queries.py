"""Corpus operators with their production settings, exposed as ``(spark, data_dir)`` queries over Parquet tables.

The results are audit reports, with counts and SHA-256 digests in place of texts and token lists.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartorio.llm import (
    bpe,
    embedding_dedup,
    jaccard_join,
    line_dedup,
    mixing,
    quality,
    substring_dedup,
    suffix_dedup,
    toxicity,
)
from cartorio.llm.columns import split_words
from cartorio.llm.vocabulary import read_ranks


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, returning the token count and digests of the token IDs and decoded bytes."""
    return bpe.round_trip(read_documents(spark, data_dir), read_ranks()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def build_production_mix(documents: DataFrame) -> DataFrame:
    """Mix sources with cyclic weights 5, 2 and 1, a budget of 1.5x the corpus size and at most two epochs each."""
    weights = mixing.assign_cyclic_weights(documents, (5, 2, 1))
    return mixing.mix_sources(documents, weights, budget_share=1.5, max_repeats=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the production mix, with its source's size and target."""
    mixed_df = build_production_mix(read_documents(spark, data_dir))
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic quality metrics, filter decision and probability of being good."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored_df = quality.score_quality(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return scored_df.select("doc_id", *metric_columns, "base_failed", "kept", "quality")


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are reserved for evaluation."""
    return (F.crc32(doc_id.cast("string")) % 5).eqNullSafe(0)


def fit_toxicity_model(
    spark: SparkSession, data_dir: str, documents: DataFrame
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the documents that have labels in ``data_dir``, excluding the holdout set."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return toxicity.train_toxicity_model(
        documents, labels.filter(~is_held_out(F.col("doc_id")))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    documents = read_documents(spark, data_dir)
    scored_df = fit_toxicity_model(spark, data_dir, documents).score(documents)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", predicted
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence. Return the cleaned texts and the removed runs."""
    deduped_df = line_dedup.remove_repeated_lines(read_documents(spark, data_dir))
    return deduped_df.select(
        "doc_id", "n_lines", "n_removed_lines", "removed_runs", "text"
    )


def repeated_word_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated runs of at least 35 words, and hash the remaining words."""
    deduped_df = substring_dedup.remove_repeated_words(
        read_documents(spark, data_dir), min_words=35
    )
    digest = F.sha2(F.array_join(split_words(F.col("text")), " "), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def repeated_byte_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated runs of at least 400 bytes, and hash the remaining bytes."""
    deduped_df = suffix_dedup.remove_repeated_bytes(
        read_documents(spark, data_dir), min_bytes=400
    )
    n_spans = F.size("removed_spans").cast("long").alias("n_spans")
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using Jaccard similarity >= 0.9 on three-word shingles."""
    groups_df = jaccard_join.find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )
    return groups_df.select("doc_id", "n_shingles", "component_id", "kept")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and near-duplicate group within its label, using cosine similarity >= 0.98."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    groups_df = embedding_dedup.find_near_duplicate_vectors(
        embeddings, threshold=0.98, label_column="label"
    )
    return groups_df.select("vec_id", "n_links", "component_id", "kept")
