"""Deduplicate repeated runs of lines, keeping the first occurrence, using only DataFrame functions.

Each text is converted to a sequence of line hashes, and prefix doubling builds a suffix array over all sequences to the
required depth. Two overlapping ranked prefixes identify a common prefix of any length, which gives the intervals of
suffixes that share a qualifying run. The earliest suffix in each interval is treated as the original. The runs of the
other suffixes are merged into maximal runs and removed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartorio.llm.columns import (
    bind_once,
    document_key,
    text_or_empty,
    with_struct_fields,
    join_document_results,
)
from cartorio.llm.prefix_doubling import find_tied_suffixes
from cartorio.llm.steps import Steps
from cartorio.operators.rows import union_all

_WHITE_SPACE = " \t\x0b\x0c\r"


def remove_repeated_lines(
    documents: DataFrame,
    min_chars: int = 1,
    min_lines: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove each run of at least ``min_lines`` lines and ``min_chars`` characters that has an earlier occurrence.

    By default runs of any length qualify, so only the first occurrence of each line is kept. With higher thresholds,
    e.g. for source code, a short line such as ``}`` is removed only as part of a longer duplicate run.

    Text is split on line feeds and lines are trimmed for comparison. Blank lines are not counted, and are removed only
    inside a removed run. Occurrences are ordered by id (nulls last), then by line; a hash breaks ties between texts
    with the same id. Rows with the same id and text are treated as one document and get the same result.

    Adds ``n_lines`` (non-blank), ``n_removed_lines`` and ``removed_runs``: the maximal runs, as ``[start, end)`` ranges
    of input line numbers. Texts with nothing to remove, including null and empty ones, are returned unchanged.
    """
    if min_chars < 1 or min_lines < 1:
        raise ValueError("min_chars and min_lines must be positive")
    key = document_key(id_column, text_column)
    texts = documents.select(
        key.alias("sequence"),
        F.col(id_column).alias("id"),
        text_or_empty(text_column).alias("text"),
    )
    with Steps(documents.sparkSession) as scratch:
        lines, result = scratch.keep_measured(
            _hash_lines(texts, min_chars, min_lines), count=F.count("*")
        )
        levels = find_tied_suffixes(lines, result["count"], scratch)
        prefixes = scratch.keep(
            union_all(
                _find_common_prefixes(suffixes, depth) for depth, suffixes in levels
            )
        )
        runs = Steps(documents.sparkSession).keep(
            _merge_runs(_find_duplicate_occurrences(prefixes))
        )
    joined, result = join_document_results(documents, key, runs)
    return with_struct_fields(
        joined, _remove_runs(text_column, F.coalesce(F.col(result)["runs"], F.array()))
    ).drop(result)


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_WHITE_SPACE))


def _hash_lines(texts: DataFrame, min_chars: int, min_lines: int) -> DataFrame:
    """Return each non-blank line's 128-bit hash and ``least``, the minimum lines in a qualifying run starting there."""

    def hash_line(line: Column) -> Column:
        hash_halves = [
            F.xxhash64(F.lit(name), line).alias(name) for name in ("left", "right")
        ]
        return F.struct(*hash_halves, F.length(line).alias("chars"))

    non_blank_lines = F.filter(
        F.transform(F.split("text", "\n"), _trim_line), lambda line: line != ""
    )
    sequences = texts.select(
        "sequence", "id", F.transform(non_blank_lines, hash_line).alias("lines")
    )
    sequences = sequences.dropDuplicates(["sequence"])
    lines = sequences.select(
        "sequence", "id", F.posexplode("lines").alias("number", "line")
    )
    lines = lines.select("sequence", "id", "number", "line.*")

    sequence_window = Window.partitionBy("sequence").orderBy("number")
    lines = lines.withColumn(
        "offset", F.sum("chars").over(sequence_window) - F.col("chars")
    )
    min_chars_window = (
        Window.partitionBy("sequence").orderBy("offset").rangeBetween(0, min_chars - 1)
    )
    lines = lines.withColumns(
        {
            "least": F.greatest(
                F.count("*").over(min_chars_window), F.lit(min_lines)
            ).cast("int"),
            "has_enough": F.sum("chars").over(min_chars_window) >= min_chars,
        }
    )
    # Limit the depth: any longer run is covered by runs that would not qualify without their first or their last line.
    lines = lines.withColumn("reach", 1 + F.lead("least", 1, 0).over(sequence_window))
    return lines.select(
        *["sequence", "id", "number", "left", "right", "reach"],
        F.when(F.col("has_enough"), F.col("least")).alias("least"),
        F.monotonically_increasing_id().alias("position"),
    )


def _find_common_prefixes(tied_suffixes: DataFrame, depth: int) -> DataFrame:
    """Return qualifying prefixes of ``depth`` to ``2 * depth - 1`` lines, each with its suffix array ``interval``."""
    ranked = F.struct("position", "rank")
    lookahead = (
        Window.partitionBy("sequence").orderBy("position").rangeBetween(0, depth - 1)
    )
    prefixes = tied_suffixes.withColumn(
        "tails",
        F.collect_list(ranked).over(lookahead) if depth > 1 else F.array(ranked),
    )
    prefixes = prefixes.filter(F.col("least") < 2 * depth).withColumn(
        "tail", F.explode("tails")
    )
    length = (
        (F.col("tail.position") - F.col("position") + depth).cast("int").alias("length")
    )
    interval = F.struct(
        length, F.col("rank").alias("head"), F.col("tail.rank").alias("tail")
    )
    prefixes = prefixes.filter(length.between(F.col("least"), F.col("reach")))
    return prefixes.select(
        "sequence", "id", "number", length, interval.alias("interval")
    )


def _find_duplicate_occurrences(prefixes: DataFrame) -> DataFrame:
    """Return suffixes that share a prefix with an earlier suffix, each with the ``end`` of its longest such prefix."""
    sort_key = F.struct(F.isnull("id"), "id", "sequence", "number", "length")
    originals = (
        prefixes.groupBy("interval")
        .agg(F.min(sort_key).alias("earliest"))
        .select("earliest.*")
    )
    duplicates = prefixes.join(
        originals, ["sequence", "number", "length"], "left_anti"
    ).repartition("sequence")
    return duplicates.groupBy("sequence", "number").agg(
        F.max(F.col("number") + F.col("length")).alias("end")
    )


def _merge_runs(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent duplicate spans into ``runs`` for each ``doc``."""
    window = Window.partitionBy("sequence").orderBy("number")
    prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("opens", F.col("number") > prev_end).withColumn(
        "run", F.count_if("opens").over(window)
    )
    runs = spans.groupBy("sequence", "run").agg(
        F.min("number").alias("start"), F.max("end").alias("end")
    )
    sorted_runs = F.sort_array(F.collect_list(F.struct("start", "end")))
    return runs.groupBy(F.col("sequence").alias("doc")).agg(sorted_runs.alias("runs"))


def _remove_runs(text_column: str, runs: Column) -> Column:
    """Return a struct of the deduplicated text and removal statistics. ``runs`` indexes non-blank lines only."""

    def remove_from_lines(lines: Column) -> Column:
        indices = F.sequence(F.lit(0), F.size(lines) - 1)

        def build_result(non_blank: Column) -> Column:
            def to_input_range(run: Column) -> Column:
                return F.struct(
                    non_blank[run["start"]].alias("start"),
                    (non_blank[run["end"] - 1] + 1).alias("end"),
                )

            removed_runs = F.transform(runs, to_input_range)
            removed_indices = F.flatten(
                F.transform(
                    removed_runs, lambda run: F.sequence(run["start"], run["end"] - 1)
                )
            )
            cleaned_text = F.array_join(
                F.transform(
                    F.array_except(indices, removed_indices), lambda i: lines[i]
                ),
                "\n",
            )
            n_removed = F.aggregate(
                runs, F.lit(0), lambda total, run: total + run["end"] - run["start"]
            )
            return F.struct(
                F.when(F.size(runs) > 0, cleaned_text)
                .otherwise(F.col(text_column))
                .alias(text_column),
                F.size(non_blank).cast("long").alias("n_lines"),
                n_removed.cast("long").alias("n_removed_lines"),
                removed_runs.alias("removed_runs"),
            )

        return bind_once(
            F.filter(indices, lambda i: _trim_line(lines[i]) != ""), build_result
        )

    return bind_once(F.split(text_or_empty(text_column), "\n"), remove_from_lines)
