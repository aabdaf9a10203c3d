"""Incremental token counting that avoids re-encoding the whole text after an edit.

Each text is split on pre-token boundaries into segments, the leaves of a segment tree of character and token counts.
The tree is stored as a regular column alongside the text. An edit locates the affected leaves by character offset;
only those leaves are re-encoded, and their ancestors are updated. Neither counting nor editing requires a shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartorio.llm.batches import apply_arrow_udf
from cartorio.llm.columns import to_utf8_bytes, with_struct_fields
from cartorio.llm.unicode_gap import UnicodeGap
from cartorio.llm.vocabulary import SPLIT_PATTERN, Ranks

# Pre-token boundaries that depend only on the two adjacent characters: before whitespace, and between a letter or
# digit and punctuation. Splitting here yields the same tokens as encoding the full text.
_SAFE_SPLIT_PATTERN = r"(?<=\S)(?=\s)|(?<=[\p{L}\p{N}])(?=\p{P})"

_COUNT_TREE_TYPE = "struct<chars: array<int>, tokens: array<int>>"
_EDITS_TYPE = "array<struct<start: bigint, end: bigint, replacement: string>>"


def count_tokens(
    documents: DataFrame,
    ranks: Ranks,
    segment_chars: int = 256,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_tokens`` and the ``count_tree`` required by :func:`apply_edits`. Null or empty text has 0 tokens."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counter = SegmentCounter(ranks, segment_chars)
        for batch in batches:
            yield _tree_columns(
                [CountTree.over(counter.leaves(text)) for text in _decode_texts(batch)]
            )

    return with_struct_fields(
        documents,
        apply_arrow_udf(
            count_batches,
            f"n_tokens long, count_tree {_COUNT_TREE_TYPE}",
            text=to_utf8_bytes(text_column),
        ),
    )


def apply_edits(
    documents: DataFrame,
    ranks: Ranks,
    segment_chars: int = 256,
    text_column: str = "text",
    edits_column: str = "edits",
) -> DataFrame:
    """Apply edits to the text, update the existing ``n_tokens`` and ``count_tree``, and add ``n_recounted_chars``.

    Edits are an array of ``(start, end, replacement)`` structs. Each replaces the code points in ``[start, end)``,
    using zero-based offsets into the original text. Edits are applied in position order, with ties broken by array
    order. Ranges are clamped to stay within the text and not overlap earlier edits. A null ``end`` inserts, a null
    ``replacement`` deletes, and a null array, edit or ``start`` is a no-op. Null text is treated as empty. A row is
    fully recounted if its tree is null or does not match the text length.
    """

    def edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counter = SegmentCounter(ranks, segment_chars)
        for batch in batches:
            rows = zip(
                _decode_texts(batch),
                batch["tree"].to_pylist(),
                batch["edits"].to_pylist(),
            )
            texts, trees, recounted_chars = zip(*[counter.edit(*row) for row in rows])
            yield {
                text_column: pa.array(texts, pa.string()),
                **_tree_columns(trees),
                "n_recounted_chars": pa.array(recounted_chars, pa.int64()),
            }

    edits = F.transform(
        edits_column,
        lambda edit: F.struct(edit["start"], edit["end"], edit["replacement"]),
    )
    schema = f"`{text_column}` string, n_tokens long, count_tree {_COUNT_TREE_TYPE}, n_recounted_chars long"
    inputs = dict(
        text=to_utf8_bytes(text_column),
        tree=F.col("count_tree"),
        edits=edits.cast(_EDITS_TYPE),
    )
    return with_struct_fields(
        documents, apply_arrow_udf(edit_batches, schema, **inputs)
    )


class Leaf(NamedTuple):
    chars: int
    tokens: int


class Edit(NamedTuple):
    start: int
    end: int
    replacement: str


@dataclass
class CountTree:
    """Array-backed segment tree: the root is node 1, node n has children 2n and 2n + 1, leaves fill the second half."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: list[Leaf]) -> "CountTree":
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls([0] * 2 * capacity, [0] * 2 * capacity)
        for node, leaf in enumerate(leaves, capacity):
            tree.chars[node], tree.tokens[node] = leaf
        for node in range(capacity - 1, 0, -1):
            tree._add_up(node)
        return tree

    @property
    def leaf_nodes(self) -> range:
        return range(len(self.chars) // 2, len(self.chars))

    def find(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing ``position``, clamped to the text bounds."""
        position = max(min(position, self.chars[1] - 1), 0)
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def put(self, node: int, leaf: Leaf) -> None:
        """Replace a leaf and update its ancestors' sums."""
        self.chars[node], self.tokens[node] = leaf
        while node := node // 2:
            self._add_up(node)

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


@dataclass
class _Region:
    """A contiguous range of leaves, with its character span and the edits that fall within it."""

    first: int
    last: int
    start: int
    end: int
    edits: list[Edit]


class SegmentCounter:
    """Per-task tokenizer that builds and updates count trees."""

    def __init__(self, ranks: Ranks, segment_chars: int):
        if segment_chars < 1:
            raise ValueError("segment_chars must be positive")
        self._encoding = tiktoken.Encoding(
            "counts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._next_cut = regex.compile(_SAFE_SPLIT_PATTERN).search
        self._unicode_gap = UnicodeGap()
        self._segment_chars = segment_chars

    def leaves(self, text: str) -> list[Leaf]:
        """Split text at safe boundaries and return per-segment counts. A short tail is merged into the last segment."""
        masked_text = self._unicode_gap.masked(text)
        leaves = []
        start = 0
        while start < len(text):
            boundary = self._next_cut(masked_text, start + self._segment_chars)
            end = (
                boundary.start()
                if boundary and 2 * (len(text) - boundary.start()) > self._segment_chars
                else len(text)
            )
            leaves.append(
                Leaf(end - start, len(self._encoding.encode_ordinary(text[start:end])))
            )
            start = end
        return leaves

    def edit(
        self, text: str, stored_tree: dict | None, raw_edits: list[dict | None] | None
    ) -> tuple[str, CountTree, int]:
        """Apply edits and return the new text, its count tree and the number of re-encoded characters."""
        edits = _normalize_edits(raw_edits or [], len(text))
        edited_text = _splice_edits(text, 0, len(text), edits)
        if not stored_tree or (stored_tree["chars"] or [])[1:2] != [len(text)]:
            return (
                edited_text,
                CountTree.over(self.leaves(edited_text)),
                len(edited_text),
            )

        tree = CountTree(**stored_tree)
        overflow: dict[int, list[Leaf]] = {}
        recounted_chars = 0
        for region in _find_affected_regions(tree, edits):
            leaves = self.leaves(
                _splice_edits(text, region.start, region.end, region.edits)
            )
            recounted_chars += sum(leaf.chars for leaf in leaves)
            remaining_leaves = iter(leaves)
            for node in range(region.first, region.last + 1):
                tree.put(node, next(remaining_leaves, Leaf(0, 0)))
            overflow[region.last] = list(remaining_leaves)
        if any(overflow.values()):
            # A region has more segments than leaf slots, so rebuild the tree from the known counts without re-encoding.
            leaf_groups = (
                [Leaf(tree.chars[node], tree.tokens[node]), *overflow.get(node, [])]
                for node in tree.leaf_nodes
            )
            tree = CountTree.over(
                [leaf for group in leaf_groups for leaf in group if leaf.chars]
            )
        return edited_text, tree, recounted_chars


def _normalize_edits(raw_edits: list[dict | None], text_length: int) -> list[Edit]:
    """Sort edits by position and clamp them so they stay within the text and don't overlap."""
    edits = []
    prev_end = 0
    for edit in sorted(
        (edit for edit in raw_edits if edit and edit["start"] is not None),
        key=lambda e: e["start"],
    ):
        start = min(max(edit["start"], prev_end), text_length)
        prev_end = min(max(edit["end"] or 0, start), text_length)
        edits.append(Edit(start, prev_end, edit["replacement"] or ""))
    return edits


def _find_affected_regions(tree: CountTree, edits: list[Edit]) -> list[_Region]:
    """Return the leaf ranges to re-encode, padding each edit by one character per side to keep boundaries safe."""
    regions: list[_Region] = []
    for edit in edits:
        first_node, start = tree.find(edit.start - 1)
        last_node, last_start = tree.find(edit.end)
        if not regions or first_node > regions[-1].last:
            regions.append(_Region(first_node, last_node, start, start, []))
        regions[-1].last = last_node
        regions[-1].end = last_start + tree.chars[last_node]
        regions[-1].edits.append(edit)
    return regions


def _splice_edits(text: str, start: int, end: int, edits: list[Edit]) -> str:
    parts = []
    for edit in edits:
        parts += [text[start : edit.start], edit.replacement]
        start = edit.end
    return "".join([*parts, text[start:end]])


def _decode_texts(batch: pa.RecordBatch) -> list[str]:
    return [text.decode(errors="replace") for text in batch["text"].to_pylist()]


def _tree_columns(trees: Iterable[CountTree]) -> dict:
    int_list_type = pa.list_(pa.int32())
    return {
        "n_tokens": pa.array([tree.tokens[1] for tree in trees], pa.int64()),
        "count_tree": pa.array(
            [vars(tree) for tree in trees],
            pa.struct({"chars": int_list_type, "tokens": int_list_type}),
        ),
    }
