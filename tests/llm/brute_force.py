"""Naive pure-Python reference implementations of the corpus operators."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations, groupby


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def mark_repeated_windows(
    sequences: Sequence[Sequence], window: int
) -> list[list[bool]]:
    """Return a mask per sequence flagging items in any window that occurs more than once across all sequences."""
    start_ranges = [range(len(seq) - window + 1) for seq in sequences]
    counts = Counter(
        hash(seq[i : i + window])
        for seq, starts in zip(sequences, start_ranges)
        for i in starts
    )
    masks = [[False] * len(seq) for seq in sequences]
    for seq, starts, mask in zip(sequences, start_ranges, masks):
        for i in starts:
            if counts[hash(seq[i : i + window])] > 1:
                mask[i : i + window] = [True] * window
    return masks


def marked_spans(mask: list[bool]) -> list[tuple[int, int]]:
    runs = [
        list(indices)
        for is_marked, indices in groupby(range(len(mask)), mask.__getitem__)
        if is_marked
    ]
    return [(indices[0], indices[-1] + 1) for indices in runs]


def drop_marked(items: Sequence, mask: list[bool]) -> list:
    return [item for item, is_marked in zip(items, mask) if not is_marked]


def deduplicate_line_runs(
    texts: list[str | None], min_chars: int, min_lines: int
) -> list[str | None]:
    """Remove line runs whose longest earlier match meets both thresholds. ``texts`` must be ordered earliest first."""
    occurrences = defaultdict(list)
    results = []
    for text in texts:
        lines = (text or "").split("\n")
        line_nums = [num for num, line in enumerate(lines) if words(line)]
        stripped = [lines[num].strip(" \t\x0b\x0c\r") for num in line_nums]
        mask = [False] * len(stripped)
        for i, line in enumerate(stripped):
            length = max(
                (
                    _common_prefix_length(stripped, i, *previous)
                    for previous in occurrences[line]
                ),
                default=0,
            )
            if (
                length >= min_lines
                and sum(map(len, stripped[i : i + length])) >= min_chars
            ):
                mask[i : i + length] = [True] * length
            occurrences[line].append((stripped, i))
        removed = {
            num
            for start, end in marked_spans(mask)
            for num in range(line_nums[start], line_nums[end - 1] + 1)
        }
        results.append(
            text
            and "\n".join(line for num, line in enumerate(lines) if num not in removed)
        )
    return results


def _common_prefix_length(
    left: list, left_start: int, right: list, right_start: int
) -> int:
    max_length = min(len(left) - left_start, len(right) - right_start)
    return next(
        (
            i
            for i in range(max_length)
            if left[left_start + i] != right[right_start + i]
        ),
        max_length,
    )


def shingles(text: str | None, width: int) -> frozenset:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, 1))
        if tokens
    )


def jaccard_edges(sets: list[frozenset], threshold: float) -> list[tuple[int, int]]:
    min_jaccard = Fraction(str(threshold))

    def is_similar(a: frozenset, b: frozenset) -> bool:
        if (
            not a
            or min(len(a), len(b)) * min_jaccard.denominator
            < max(len(a), len(b)) * min_jaccard.numerator
        ):
            return False
        return (
            len(a & b) * min_jaccard.denominator >= len(a | b) * min_jaccard.numerator
        )

    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if is_similar(sets[a], sets[b])
    ]


def cosine_edges(
    vectors: list, labels: list, threshold: float
) -> list[tuple[int, int]]:
    def is_valid(vector: list | None) -> bool:
        return (
            bool(vector)
            and all(value is not None and math.isfinite(value) for value in vector)
            and any(vector)
        )

    valid_rows = [
        row
        for row, vector in enumerate(vectors)
        if is_valid(vector) and labels[row] is not None
    ]
    unit_vectors = {
        row: [value / math.hypot(*vectors[row]) for value in vectors[row]]
        for row in valid_rows
    }
    blocking_keys = {row: (labels[row], len(unit_vectors[row])) for row in valid_rows}
    candidate_pairs = (
        (a, b)
        for a, b in combinations(valid_rows, 2)
        if blocking_keys[a] == blocking_keys[b]
    )
    return [
        (a, b)
        for a, b in candidate_pairs
        if math.sumprod(unit_vectors[a], unit_vectors[b]) >= threshold
    ]


def min_component_ids(ids: list, edges: Iterable[tuple[int, int]]) -> list:
    """Return the minimum non-null ID in each row's connected component."""
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for row in components[b]:
                components[row] = components[a]
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]


def base_counts(text: str | None) -> tuple:
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        sum(mark_repeated_windows([tokens], 5)[0]),
    )


def mix_targets(
    sizes: dict, weights: dict, budget_share: float, max_repeats: float
) -> dict:
    """Allocate the budget by weight, redistributing any excess until no source exceeds its cap."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        budget = budget_share * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: max_repeats * sizes[source]
            for source in uncapped
            if targets[source] > max_repeats * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped
