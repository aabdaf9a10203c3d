"""Byte-level BPE vocabularies in tiktoken's rank file format."""

import base64
import os
from pathlib import Path

# The published pre-tokenization pattern for the 50k vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_DEFAULT_FILE = "byte_bpe_50k.tiktoken"

Ranks = dict[bytes, int]


def read_ranks(path: str | None = None) -> Ranks:
    """Read the mapping from token bytes to rank (the token id). Defaults to the 50k file in ``TOKENIZER_DIR``.

    The file is read on the driver and the ranks are serialised with the tasks, so executors don't need a copy.
    """
    vocab_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE)
    )
    lines = filter(None, map(bytes.split, vocab_path.read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError(
            f"the ranks in {vocab_path} are not numbered from 0 without gaps"
        )
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{vocab_path} is no byte-level vocabulary: some single bytes have no rank"
        )
    return ranks
