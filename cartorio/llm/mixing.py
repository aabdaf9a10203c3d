"""Mix sources to target weights using Pareto order sampling.

A source whose target is 1.4 times its size contributes one guaranteed copy of every document, plus a sample of 0.4
times its word count. Each document gets an inclusion probability p and a uniform draw u, and is ranked by the odds of u
divided by the odds of p. The sample takes documents in ascending order until it reaches the required word count.

No source is ever sorted or collected: its sampling cutoff is found by radix selection on histograms of the ranking
keys, and texts are not shuffled as long as the sources table is small enough to broadcast. High-cardinality sources
such as web hosts are supported: they are numbered per range partition, and the budget is allocated using aggregates.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartorio.llm.columns import (
    bind_once,
    text_or_empty,
    unique_column_name,
    split_words,
)
from cartorio.operators.joins import join_dimensions
from cartorio.sinks.scratch import Scratch

# Ranking keys are integers with _KEY_DIGITS radix digits of _DIGIT_BITS bits each.
_KEY_DIGITS = 4
_DIGIT_BITS = 10

# Word count at which the default preference is half that of a very long document.
_FRAGMENT_WORDS = 100


def assign_cyclic_weights(
    documents: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    sources = documents.select(F.col(source_column).alias("source")).distinct()
    sort_order = F.asc_nulls_last("source")
    ranges = sources.repartitionByRange(sort_order).withColumn(
        "range", F.spark_partition_id()
    )
    # Materialize, because range boundaries are sampled and must not change between counting and numbering the rows.
    ranges = Scratch(documents.sparkSession).keep(ranges)
    sizes = dict(ranges.groupBy("range").count().collect())
    offsets = list(
        accumulate(
            (
                sizes.get(partition_id, 0)
                for partition_id in range(max(sizes, default=0))
            ),
            initial=0,
        )
    )
    index = (
        F.lit(offsets)[F.col("range")]
        + F.row_number().over(Window.partitionBy("range").orderBy(sort_order))
        - 1
    )
    return ranges.select(
        "source",
        F.lit([float(weight) for weight in cycle])[index % len(cycle)].alias("weight"),
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: float = 2.0,
    preference: Column | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add each document's ``size`` in words, its source's ``source_size`` and ``target``, and its number of ``copies``.

    The budget, ``budget_share`` times the total word count, is allocated by the ``(source, weight)`` rows of
    ``weights``. Each target is capped at ``max_repeats`` times the source's size, and the excess is redistributed to
    the other sources. The sampled word count is within half a document of the target. ``preference``, from 0 to 1,
    biases the inclusion probabilities without changing the expected word count; the default favours longer documents.

    Null is treated as a regular source. Sources without a positive weight and documents without words get no copies.
    Draws depend only on the seed, id and text, so runs are reproducible and rows with the same id and text are
    included or excluded together.
    """
    stats_col, plan_col, source_key = (
        unique_column_name(documents, name) for name in ("facts", "plan", "source_key")
    )
    # Wrap the source in a struct to make the join key null-safe.
    rows = documents.withColumns(
        {
            source_key: F.struct(F.col(source_column).cast("string").alias("name")),
            stats_col: _document_stats(
                F.col(id_column), text_or_empty(text_column), preference, seed
            ),
        }
    )
    weights = weights.groupBy(
        F.struct(F.col("source").cast("string").alias("name")).alias("source")
    )
    weights = weights.agg(F.sum("weight").cast("double").alias("weight"))

    result_scratch = Scratch(documents.sparkSession)
    with Scratch(documents.sparkSession) as scratch:
        doc_stats = scratch.keep(
            rows.select(F.col(source_key).alias("source"), f"{stats_col}.*")
        )
        sources, metrics = scratch.keep_measured(
            _aggregate_source_stats(doc_stats, weights), words=F.sum("source_size")
        )
        words_per_weight = _solve_words_per_weight(
            sources, (metrics["words"] or 0) * budget_share, max_repeats
        )
        plans = _build_sampling_plans(sources, words_per_weight, max_repeats)
        for digit in reversed(range(_KEY_DIGITS)):
            plans = (scratch if digit else result_scratch).keep(
                _refine_cutoff(plans, doc_stats, digit)
            )

    plans = plans.select(
        F.col("source").alias(source_key),
        F.struct(*plans.drop("source").columns).alias(plan_col),
    )
    rows = join_dimensions(rows, [source_key], plans, spread_by=f"{stats_col}.draw")
    size = F.col(stats_col)["size"]
    is_sampled = (
        _ranking_key(F.col(stats_col), F.col(plan_col)) < F.col(plan_col)["cutoff"]
    )
    output_columns = {
        "size": size,
        "source_size": F.col(plan_col)["source_size"],
        "target": F.col(plan_col)["target"],
        "copies": F.when(
            size > 0, F.col(plan_col)["certain"] + is_sampled.cast("int")
        ).otherwise(0),
    }
    return rows.withColumns(output_columns).drop(stats_col, plan_col, source_key)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index."""
    return mixed.withColumn(
        "copy",
        F.explode(
            F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1))
        ),
    )


def _document_stats(
    doc_id: Column, text: Column, preference: Column | None, seed: int
) -> Column:
    draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text), 12) + 0.5
    ) / float(1 << 52)

    def build_stats(size: Column) -> Column:
        score = (
            size / (size + _FRAGMENT_WORDS)
            if preference is None
            else preference.cast("double")
        )
        score = F.least(F.greatest(F.nanvl(score, F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
        return F.struct(
            size.alias("size"), score.alias("preference"), draw.alias("draw")
        )

    return bind_once(F.size(split_words(text)).cast("long"), build_stats)


def _aggregate_source_stats(doc_stats: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each source's total and preference-weighted word counts, and its ``weight`` if positive and finite."""
    sources = doc_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        # Sum as decimals so that the total does not depend on row order.
        F.sum((F.col("size") * F.col("preference")).cast("decimal(28, 6)"))
        .cast("double")
        .alias("preferred"),
    )
    return sources.join(
        weights.filter((F.col("weight") > 0) & (F.col("weight") < float("inf"))),
        "source",
        "left",
    )


def _solve_words_per_weight(
    sources: DataFrame, budget: float, max_repeats: float
) -> float:
    """Find the words per unit of weight at which the targets sum to the budget, or all sources are capped.

    Uses water-filling: each pass redistributes the remaining budget among uncapped sources until no more hit their cap.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = size * float(max_repeats) <= weight * level
        sums = F.sum(F.when(is_capped, size)), F.sum(
            F.when(~is_capped, weight.cast("decimal(38, 20)"))
        )
        capped_size, uncapped_weight = sources.agg(*sums).first()
        next_level = (
            (budget - (capped_size or 0) * max_repeats) / float(uncapped_weight)
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _build_sampling_plans(
    sources: DataFrame, words_per_weight: float, max_repeats: float
) -> DataFrame:
    """Compute each source's target, guaranteed copies per document, and the fraction and word count left to sample."""
    size = F.col("source_size")
    weight = F.col("weight")
    target = F.col("target")
    capped_target = F.least(size * float(max_repeats), weight * words_per_weight)
    sources = sources.withColumn(
        "target", F.when(weight > 0, capped_target).otherwise(0.0)
    )
    rate = F.when(size > 0, target / size).otherwise(0.0)
    return sources.select(
        "source",
        "source_size",
        "target",
        F.floor(rate).cast("int").alias("certain"),
        (rate - F.floor(rate)).alias("share"),
        F.when(size > 0, F.col("preferred") / size)
        .otherwise(0.0)
        .alias("mean_preference"),
        (target - F.floor(rate) * size).alias("missing"),
        F.lit(0).cast("long").alias("cutoff"),
    )


def _ranking_key(stats: Column, plan: Column) -> Column:
    """Encode the Pareto ranking variable q as an integer key by quantizing q / (1 + q)."""
    fraction, draw = plan["share"], stats["draw"]
    inclusion_prob = fraction + (
        stats["preference"] - plan["mean_preference"]
    ) * F.least(fraction, 1 - fraction)
    numerator = draw * (1 - inclusion_prob)
    n_keys = 1 << _KEY_DIGITS * _DIGIT_BITS
    return F.least(
        F.floor(numerator / (numerator + (1 - draw) * inclusion_prob) * n_keys),
        F.lit(n_keys - 1),
    )


def _refine_cutoff(plans: DataFrame, doc_stats: DataFrame, digit: int) -> DataFrame:
    """Resolve the next digit of each source's sampling ``cutoff`` and update its ``missing`` word count."""
    rows = join_dimensions(doc_stats, ["source"], plans, spread_by="draw")
    key = _ranking_key(
        F.struct("preference", "draw"), F.struct("share", "mean_preference")
    )
    shift = digit * _DIGIT_BITS
    rows = rows.withColumn(
        "step", F.shiftleft(F.shiftright(key - F.col("cutoff"), shift), shift)
    )
    candidates = rows.filter(F.col("step").between(0, (1 << shift + _DIGIT_BITS) - 1))
    histogram = candidates.groupBy("source", "missing", "step").agg(
        F.sum("size").alias("words")
    )

    words = F.col("words")
    remaining = F.col("missing") - (
        F.sum(words).over(Window.partitionBy("source").orderBy("step")) - words
    )
    cutoff_bins = histogram.withColumn("left", remaining).filter(
        (F.col("left") > 0) & (F.col("left") <= words)
    )
    # Include the document at the cutoff if that gets at least as close to the target as excluding it.
    step = (
        F.col("step")
        if digit
        else F.col("step") + (2 * F.col("left") >= words).cast("long")
    )
    plans = plans.join(
        cutoff_bins.select("source", step.alias("step"), "left"), "source", "left"
    )
    updates = {
        "cutoff": F.col("cutoff") + F.coalesce("step", F.lit(0)),
        "missing": F.coalesce("left", F.lit(0.0)),
    }
    return plans.withColumns(updates).drop("step", "left").hint("rebalance")
