"""Toxicity scoring that compares how well text compresses with toxic and non-toxic Zstandard dictionaries.

Toxic documents are mostly non-toxic text, so dictionaries built from whole documents barely differ, and a long window
dilutes the signal of a single offensive word. Windows are therefore word-sized, and the toxic dictionary is trained
only on windows that discriminate the toxic examples. Compression also matches variants that share a stem or suffix.

Each window is compressed with both dictionaries. Calibration grades each pair of compressed lengths by its lift in
toxic documents, and a document's score is a logistic function of its window counts at or above each grade. Both the
grades and the coefficients are fitted out of fold. Scoring is a narrow transformation over full texts.

Calibration and scoring use term frequency, counting every occurrence of a window. Dictionaries store each window once
and select windows by document frequency.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartorio.llm.batches import flatten_list_array, apply_arrow_udf
from cartorio.llm.columns import to_utf8_bytes, text_or_empty, with_struct_fields
from cartorio.sinks.scratch import Scratch

# A window is a run of letters. The length cap splits up text in scripts that have no spaces between words.
_WINDOW_PATTERN = re.compile(r"[^\W\d_]{1,24}")

# Zstandard stores very short inputs uncompressed. Padding triggers compression, so dictionary savings are measurable.
_PADDING = bytes(16)

_NUM_FOLDS = 3

# Minimum log-likelihood ratio for a window to count as toxic. It must also occur in at least two toxic examples.
_MIN_EVIDENCE = 6.0

# An outcome encodes two compressed lengths, each below this bound. Outcome 0 means the toxic dictionary saved nothing.
_NUM_LENGTHS = 64

# Grade boundaries, expressed as the log lift of an outcome in toxic documents.
_GRADE_THRESHOLDS = (0.5, 1.0, 2.0, 3.0)
_OUTCOME_SMOOTHING = 2.0

# Coefficients are regularised towards this prior, so documents default to non-toxic when there is no evidence.
_PRIOR_COEFFICIENTS = np.array([-2.0, 0.0, 0.0, 0.0, 0.0, 0.0])
_PRIOR_STRENGTH = 0.3
_NEWTON_STEPS = 100

_WINDOW_CACHE_SIZE = 400_000


class CompressionDictionaries(NamedTuple):
    """Raw contents of the toxic and non-toxic Zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: compression dictionaries, per-outcome grades and logistic regression coefficients."""

    dictionaries: CompressionDictionaries
    grades: np.ndarray
    coefficients: np.ndarray

    def score(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``score``, the probability that a document is toxic. Text that is null or has no letters scores 0."""

        def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            cache = _OutcomeCache(self.dictionaries)
            for batch in batches:
                outcome_counts = _outcome_count_columns(
                    [cache.tally(_windows(text)) for text in batch["text"].to_pylist()]
                )
                features = _build_features(outcome_counts, self.grades)
                yield {
                    "score": pa.array(
                        np.where(
                            features[:, 1] > 0,
                            _sigmoid(features @ self.coefficients),
                            0.0,
                        )
                    )
                }

        return with_struct_fields(
            documents,
            apply_arrow_udf(
                score_batches, "score double", text=to_utf8_bytes(text_column)
            ),
        )

    def drop_toxic(
        self, documents: DataFrame, max_score: float = 0.5, text_column: str = "text"
    ) -> DataFrame:
        """Return the documents that score below ``max_score``, preserving the input schema."""
        nested_df = documents.select(
            F.struct("*").alias("document"), F.col(text_column).alias("text")
        )
        return (
            self.score(nested_df)
            .filter(F.col("score") < max_score)
            .select("document.*")
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    dictionary_windows: int = 30_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model on the full texts of up to ``max_examples`` labelled ids, sampled by hash.

    Each dictionary holds at most ``dictionary_windows`` windows. Labels with a null id or value are ignored. An id is
    toxic if any row labels it toxic, and an id with several texts uses the lexicographically smallest. If there are no
    toxic examples, no document scores as toxic.
    """
    labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("boolean").alias("toxic")
    ).dropna()
    sampled_labels = (
        labels.groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = documents.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    texts = (
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("id", "toxic")
        .agg(F.min("text").alias("text"))
    )

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            counters = [Counter(_windows(text)) for text in batch["text"].to_pylist()]
            yield {
                "windows": pa.array(
                    [[*counter] for counter in counters], pa.list_(pa.utf8())
                ),
                "occurrences": pa.array(
                    [[*counter.values()] for counter in counters], pa.list_(pa.int32())
                ),
            }

    # Deduplicate texts so that copies of a toxic text don't make its neutral words look toxic.
    examples = texts.select("toxic", "text").distinct()
    windows = apply_arrow_udf(
        count_windows,
        "windows array<string>, occurrences array<int>",
        text=to_utf8_bytes("text"),
    )
    examples = examples.select(
        "toxic",
        F.pmod(F.xxhash64("text"), _NUM_FOLDS).alias("fold"),
        windows.alias("cut"),
    )
    with Scratch(documents.sparkSession) as scratch:
        examples = scratch.keep(examples.select("toxic", "fold", "cut.*"))
        window_counts = _WindowCounts(examples, dictionary_windows, scratch)
        outcome_counts = _count_out_of_fold_outcomes(
            examples,
            [
                window_counts.dictionaries(without_fold=fold)
                for fold in range(_NUM_FOLDS)
            ],
        )
    is_toxic = outcome_counts["toxic"].to_numpy()
    grades = _calibrate_grades(outcome_counts, is_toxic)
    return ToxicityModel(
        window_counts.dictionaries(),
        grades,
        _fit_logistic(_build_features(outcome_counts, grades), is_toxic),
    )


def _windows(text: bytes) -> list[str]:
    return _WINDOW_PATTERN.findall(text.decode(errors="replace").lower())


class _WindowCounts:
    """Document frequencies of candidate dictionary windows, by fold and class."""

    def __init__(self, examples: DataFrame, limit: int, scratch: Scratch):
        class_filters = ~F.col("toxic"), F.col("toxic")
        fold_class_filters = [
            (F.col("fold") == fold) & class_filter
            for fold in range(_NUM_FOLDS)
            for class_filter in class_filters
        ]
        # Use document frequency so that a single repetitive text can't make its neutral words look toxic.
        counts = examples.withColumn("window", F.explode("windows")).groupBy("window")
        counts = counts.agg(
            F.array(*map(F.count_if, fold_class_filters)).alias("counts"),
            F.count_if("toxic").alias("toxic"),
            F.count_if(~F.col("toxic")).alias("ordinary"),
        )
        counts, totals = scratch.keep_measured(
            counts, toxic=F.sum("toxic"), ordinary=F.sum("ordinary")
        )
        top_toxic = (
            counts.filter("toxic >= ordinary")
            .orderBy(F.desc("toxic"), "window")
            .limit(limit)
        )
        top_ordinary = (
            counts.filter("toxic < ordinary")
            .orderBy(F.desc("ordinary"), "window")
            .limit(limit)
        )
        candidates = top_toxic.union(top_ordinary).toArrow().sort_by("window")
        self._windows = np.array(candidates["window"].to_pylist(), object)
        self._counts = flatten_list_array(candidates["counts"])[0].reshape(
            -1, _NUM_FOLDS, 2
        )
        self._toxic_share = ((totals["toxic"] or 0) + 1) / (
            (totals["toxic"] or 0) + (totals["ordinary"] or 0) + 2
        )
        self._limit = limit

    def dictionaries(self, without_fold: int | None = None) -> CompressionDictionaries:
        ordinary_freq, toxic_freq = (
            self._counts[
                :, [fold for fold in range(_NUM_FOLDS) if fold != without_fold]
            ]
            .sum(axis=1)
            .T
        )
        total_freq = np.maximum(ordinary_freq + toxic_freq, 1)
        log_likelihood_ratio = toxic_freq * np.log(
            np.maximum(toxic_freq, 1) / (total_freq * self._toxic_share)
        )
        log_likelihood_ratio += ordinary_freq * np.log(
            np.maximum(ordinary_freq, 1) / (total_freq * (1 - self._toxic_share))
        )
        is_overrepresented = (toxic_freq >= np.maximum(ordinary_freq, 2)) & (
            toxic_freq > total_freq * self._toxic_share
        )
        is_toxic = is_overrepresented & (log_likelihood_ratio >= _MIN_EVIDENCE)
        return CompressionDictionaries(
            self._content(toxic_freq * is_toxic),
            self._content(ordinary_freq * ~is_toxic),
        )

    def _content(self, counts: np.ndarray) -> bytes:
        """Build the dictionary content with the most frequent windows last, where back-references are cheapest."""
        order = np.argsort(counts, kind="stable")[-self._limit :]
        return " ".join(
            ["", *self._windows[order[counts[order] > 0]], "\x01" * 8]
        ).encode()


class _OutcomeCache(dict):
    """Cache of compression outcomes by window, computed on first access."""

    def __init__(self, dictionaries: CompressionDictionaries):
        self._toxic, self._ordinary = map(_build_compressor, dictionaries)
        self._overhead = len(self._toxic(b"0 " + _PADDING)) - len(b"0 " + _PADDING)

    def __missing__(self, window: str) -> int:
        data = b" %s %s" % (window.encode(), _PADDING)
        toxic_len = len(self._toxic(data))
        outcome = 0
        if toxic_len < len(data) + self._overhead:
            outcome = min(toxic_len, _NUM_LENGTHS - 1) * _NUM_LENGTHS + min(
                len(self._ordinary(data)), _NUM_LENGTHS - 1
            )
        if len(self) >= _WINDOW_CACHE_SIZE:
            self.clear()
        self[window] = outcome
        return outcome

    def tally(self, windows: Iterable[str]) -> Counter:
        return Counter(map(self.__getitem__, windows))


def _build_compressor(content: bytes):
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_LAZY2,
        min_match=4,
        window_log=20,
        hash_log=18,
        chain_log=18,
        search_log=5,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress


def _outcome_count_columns(counters: list[Counter]) -> dict:
    int_list_type = pa.list_(pa.int32())
    return {
        "outcomes": pa.array([[*counter] for counter in counters], int_list_type),
        "counts": pa.array(
            [[*counter.values()] for counter in counters], int_list_type
        ),
    }


def _count_out_of_fold_outcomes(
    examples: DataFrame, dictionaries_by_fold: list[CompressionDictionaries]
) -> pa.Table:
    """Count each example's windows by outcome using out-of-fold dictionaries. Each result row has a bounded size."""

    def count_outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caches = [_OutcomeCache(dictionaries) for dictionaries in dictionaries_by_fold]
        for batch in batches:
            rows = zip(batch["windows"], batch["occurrences"])
            counters = (
                Counter(dict(zip(windows.as_py(), counts.values.to_numpy())))
                for windows, counts in rows
            )
            outcome_counts = [
                caches[fold].tally(counter.elements())
                for fold, counter in zip(batch["fold"].to_pylist(), counters)
            ]
            yield pa.record_batch(
                {"toxic": batch["toxic"], **_outcome_count_columns(outcome_counts)}
            )

    return examples.mapInArrow(
        count_outcomes, "toxic boolean, outcomes array<int>, counts array<int>"
    ).toArrow()


def _calibrate_grades(outcome_counts: pa.Table, is_toxic: np.ndarray) -> np.ndarray:
    outcomes, sizes = flatten_list_array(outcome_counts["outcomes"])
    counts = flatten_list_array(outcome_counts["counts"])[0]
    toxic_mask = np.repeat(is_toxic, sizes)
    toxic_freq, ordinary_freq = (
        np.bincount(outcomes, counts * mask, _NUM_LENGTHS**2)
        for mask in (toxic_mask, ~toxic_mask)
    )
    expected_freq = ordinary_freq * toxic_freq.sum() / max(ordinary_freq.sum(), 1)
    log_lift = np.log(
        (toxic_freq + _OUTCOME_SMOOTHING) / (expected_freq + _OUTCOME_SMOOTHING)
    )
    return np.searchsorted(_GRADE_THRESHOLDS, log_lift, side="right")


def _build_features(outcome_counts: pa.Table | dict, grades: np.ndarray) -> np.ndarray:
    """Build one feature row per document: an intercept, then log1p of the window count at or above each grade."""
    outcomes, sizes = flatten_list_array(outcome_counts["outcomes"])
    grade_counts = np.zeros((len(sizes), len(_GRADE_THRESHOLDS) + 1))
    np.add.at(
        grade_counts,
        (np.repeat(np.arange(len(sizes)), sizes), grades[outcomes]),
        flatten_list_array(outcome_counts["counts"])[0],
    )
    return np.column_stack(
        [np.ones(len(sizes)), np.log1p(grade_counts[:, ::-1].cumsum(axis=1)[:, ::-1])]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with damped Newton steps, sorting rows so floating-point results are reproducible."""
    order = np.lexsort([is_toxic, *features.T])
    features = features[order]
    is_toxic = is_toxic[order]
    coefficients = _PRIOR_COEFFICIENTS.copy()
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(features @ coefficients)
        gradient = features.T @ (predicted - is_toxic) + _PRIOR_STRENGTH * (
            coefficients - _PRIOR_COEFFICIENTS
        )
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(gradient))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(np.abs(step).max(), 1)
    return coefficients
