"""Weakly supervised quality filtering, using only built-in DataFrame functions.

Each rule is a labeling function that votes good or bad, or abstains. Expectation-maximization (EM) estimates each
rule's class-conditional vote probabilities from agreement between rules alone, and documents are filtered on their
posterior probability of being good. Unlike requiring all rules to pass, one noisy negative vote won't drop a document.

The model is fitted on all documents, aggregated into counts per vote pattern: at most 3 ** len(rules) rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartorio.llm.columns import (
    WORD_PATTERN,
    bind_once,
    text_or_empty,
    with_struct_fields,
    split_words,
)
from cartorio.sinks.scratch import Scratch

GOOD, ABSTAIN, BAD = 1, 0, -1

_REPEAT_WINDOW = 5
_MAX_RULES = 12

# Priors: how often a rule is correct, abstains or is incorrect, and the fraction of good documents. Their weight is a
# small pseudo-count plus a fraction of the corpus size, so at any scale they prevent label switching and stop the two
# classes from converging on a feature unrelated to quality, such as language.
_PRIOR_VOTES = {GOOD: 0.60, ABSTAIN: 0.38, BAD: 0.02}
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_DOCUMENTS = 5
_PRIOR_CORPUS_SHARE = 0.01

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Rule:
    """A labeling function defined by SQL predicates on the columns from :func:`add_quality_metrics`.

    ``bad_if`` takes precedence over ``good_if``. The rule abstains if neither matches.
    """

    name: str
    bad_if: str
    good_if: str = "false"

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad_if), BAD)
            .when(F.expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


# The constant offsets in the ratio checks allow for a phone number, address or repeated line in a short text.
RULES = (
    Rule("length", "n_words < 10", "n_words >= 50"),
    Rule("word_length", "word_chars < 2 * n_words OR word_chars > 12 * n_words"),
    Rule("symbols", "n_symbols > 0.2 * n_words", "n_symbols < 0.02 * n_words"),
    Rule("capitals", "n_capitals > 0.4 * word_chars"),
    Rule(
        "letters",
        "n_letters + 40 < 0.8 * word_chars",
        "n_letters + 20 > 0.9 * word_chars",
    ),
    Rule(
        "plain_words",
        "n_plain_words + 2 < 0.65 * n_words",
        "n_plain_words + 2 > 0.8 * n_words",
    ),
    Rule(
        "variety",
        "n_distinct_words < 2 * sqrt(n_words)",
        "n_distinct_words > 5 * sqrt(n_words)",
    ),
    Rule("repeated_words", "n_repeat_words > 0.2 * n_words"),
    Rule("repeated_lines", "n_dup_lines - 1 > 0.3 * n_lines"),
    Rule(
        "sentences",
        "n_sentence_lines < 0.2 * n_lines",
        "n_sentence_lines > 0.7 * n_lines",
    ),
)


def score_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, text_column: str = "text"
) -> DataFrame:
    """Compute quality metrics once, fit the label model and score each document.

    Drops the text column and adds the metrics and the columns from :meth:`LabelModel.judge`. Null or empty texts have
    zero counts and fail the baseline check. Duplicate rows each contribute to the fit.
    """
    metrics_df = Scratch(documents.sparkSession).keep(
        add_quality_metrics(documents, text_column).drop(text_column)
    )
    return fit_label_model(metrics_df, rules).judge(metrics_df)


def add_quality_metrics(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the count columns used by the rules. Lines are split on line feeds, and lines without words are ignored.

    ``word_chars`` counts code points in words. ``n_dup_lines`` counts duplicates of an earlier line. ``n_repeat_words``
    counts words in a five-word window that occurs at least twice in the text. ``n_plain_words`` counts alphabetic words
    that are lowercase after the first letter, allowing common punctuation. ``n_sentence_lines`` counts lines with
    sentence-ending punctuation.
    """
    text = text_or_empty(text_column)

    def count_chars(char_class: str) -> Column:
        return F.length(
            F.array_join(F.regexp_extract_all(text, F.lit(f"{char_class}+"), 0), "")
        )

    def compute_metrics(parsed: Column) -> Column:
        words, lines = parsed["words"], parsed["lines"]
        word_chars = F.length(F.array_join(words, ""))
        plain_word_pattern = (
            r"""\A["'(¿¡«“]?\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*+["')»”]?[.,;:?!]?\z"""
        )
        metrics = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_lines": F.size(lines),
            "n_sentence_lines": F.size(
                F.filter(
                    lines, lambda line: F.right(line, F.lit(4)).rlike(r"[.?!。]\W*\z")
                )
            ),
            "n_letters": word_chars - count_chars(r"[^\p{L}\p{M}\x20\x09-\x0D]"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_plain_words": F.size(
                F.filter(words, lambda word: word.rlike(plain_word_pattern))
            ),
            "n_distinct_words": F.size(F.array_distinct(words)),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in metrics.items()]
        )

    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return with_struct_fields(
        documents,
        bind_once(
            F.struct(split_words(text).alias("words"), nonblank_lines.alias("lines")),
            compute_metrics,
        ),
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by windows that occur more than once in a text.

    Sorting windows by their 64-bit hashes makes duplicates adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return (F.get(sorted_windows, index - 1)["hash"] == window["hash"]) | (
                F.get(sorted_windows, index + 1)["hash"] == window["hash"]
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_repeated_words(hashes: Column) -> Column:
        sorted_windows = F.sort_array(
            F.transform(
                hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
            )
        )
        has_repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_repeats,
            bind_once(
                bind_once(sorted_windows, find_duplicate_starts), count_covered_words
            ),
        ).otherwise(0)

    window_starts = F.sequence(F.lit(0), F.size(words) - _REPEAT_WINDOW)
    window_hashes = F.transform(
        window_starts,
        lambda start: F.xxhash64(*[words[start + i] for i in range(_REPEAT_WINDOW)]),
    )
    return F.when(
        F.size(words) > _REPEAT_WINDOW, bind_once(window_hashes, count_repeated_words)
    ).otherwise(0)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's likelihoods P(vote | label), keyed by ``(label, vote)``."""

    rules: Sequence[Rule]
    good_share: float
    likelihoods: Sequence[dict[tuple[int, int], float]]

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        class_priors = {GOOD: self.good_share, BAD: 1 - self.good_share}

        def estimate_accuracy(likelihood: dict) -> float:
            correct = sum(
                prior * likelihood[label, label]
                for label, prior in class_priors.items()
            )
            incorrect = sum(
                prior * likelihood[label, -label]
                for label, prior in class_priors.items()
            )
            return correct / (correct + incorrect)

        return {
            rule.name: estimate_accuracy(likelihood)
            for rule, likelihood in zip(self.rules, self.likelihoods)
        }

    def posterior(self, votes: Sequence[int]) -> float:
        """Return the probability that a document is good, given its votes."""
        ratios = (
            likelihood[BAD, vote] / likelihood[GOOD, vote]
            for likelihood, vote in zip(self.likelihoods, votes)
        )
        return 1 / (
            1 + math.prod(ratios, start=(1 - self.good_share) / self.good_share)
        )

    def judge(self, metrics_df: DataFrame, min_probability: float = 0.5) -> DataFrame:
        """Add ``quality`` (the posterior), ``base_failed`` and ``kept`` to a DataFrame of quality metrics.

        Documents with fewer than ten words or over 20% repeated words fail the baseline check and are never kept.
        """
        odds_against = F.lit((1 - self.good_share) / self.good_share)
        for rule, likelihood in zip(self.rules, self.likelihoods):
            ratios = [
                likelihood[BAD, vote] / likelihood[GOOD, vote]
                for vote in (BAD, ABSTAIN, GOOD)
            ]
            odds_against *= F.lit(ratios)[rule.vote() - BAD]
        quality = 1 / (1 + odds_against)
        base_failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
        is_kept = ~base_failed & (quality >= min_probability)
        return metrics_df.withColumns(
            {"quality": quality, "base_failed": base_failed, "kept": is_kept}
        )


def fit_label_model(metrics_df: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Fit a label model to the rule votes on all documents. No ground-truth labels are needed."""
    if not 0 < len(rules) <= _MAX_RULES:
        raise ValueError(
            f"between 1 and {_MAX_RULES} rules are needed, since all patterns of votes are collected"
        )
    pattern_counts = (
        metrics_df.groupBy(F.array(*[rule.vote() for rule in rules])).count().collect()
    )
    return fit_vote_patterns(
        dict(sorted((tuple(votes), count) for votes, count in pattern_counts)), rules
    )


def fit_vote_patterns(
    pattern_counts: dict[tuple[int, ...], int], rules: Sequence[Rule]
) -> LabelModel:
    """Fit a label model by running EM on the document counts per vote pattern.

    Initialization is a soft version of requiring all rules to pass: each negative vote multiplies P(good) by 0.25.
    """
    posteriors = {votes: 0.25 ** votes.count(BAD) for votes in pattern_counts}
    for _ in range(_MAX_ITERATIONS):
        model = _maximization_step(pattern_counts, posteriors, rules)
        previous, posteriors = posteriors, {
            votes: model.posterior(votes) for votes in pattern_counts
        }
        if all(
            abs(posteriors[votes] - previous[votes]) < _TOLERANCE
            for votes in pattern_counts
        ):
            break
    return model


def _maximization_step(
    pattern_counts: dict, posteriors: dict, rules: Sequence[Rule]
) -> LabelModel:
    prior_weight = _PRIOR_DOCUMENTS + _PRIOR_CORPUS_SHARE * sum(pattern_counts.values())
    totals = {
        GOOD: prior_weight * _PRIOR_GOOD_SHARE,
        BAD: prior_weight * (1 - _PRIOR_GOOD_SHARE),
    }
    pseudo_counts = {
        (label, vote): totals[label] * _PRIOR_VOTES[label * vote]
        for label in totals
        for vote in _PRIOR_VOTES
    }
    rule_counts = [dict(pseudo_counts) for _ in rules]
    for votes, count in pattern_counts.items():
        for label, expected_count in (
            (GOOD, count * posteriors[votes]),
            (BAD, count * (1 - posteriors[votes])),
        ):
            totals[label] += expected_count
            for counts, vote in zip(rule_counts, votes):
                counts[label, vote] += expected_count
    likelihoods = [
        {(label, vote): counts[label, vote] / totals[label] for label, vote in counts}
        for counts in rule_counts
    ]
    return LabelModel(rules, totals[GOOD] / sum(totals.values()), likelihoods)
