"""Pattern matching that stays consistent with tiktoken when the ``regex`` module supports a newer Unicode version.

A newly added character can be a letter or digit in ``regex`` but unassigned in tiktoken, so the two would produce
different pre-tokens. Masking it with a permanently unassigned code point makes both split the text the same way.
"""

import sys

import numpy as np
import regex
import tiktoken

_NONCHARACTER_CODE_POINT = 0xFFFF


class UnicodeGap:
    """The ``characters`` that are assigned in the installed ``regex`` but unassigned in the installed ``tiktoken``."""

    def __init__(self):
        all_chars = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", errors="ignore")
        )
        assigned_chars = "".join(regex.findall(r"[^\p{Cn}\p{Co}]+", all_chars))
        byte_ranks = {bytes([byte]): byte for byte in range(256)}
        # Encoding drops text that the pattern doesn't match, so a round trip keeps only unassigned characters.
        encoding = tiktoken.Encoding(
            "unassigned",
            pat_str=r"\p{Cn}",
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        self.characters = frozenset(
            encoding.decode(encoding.encode_ordinary(assigned_chars))
        )
        self._masks = dict.fromkeys(map(ord, self.characters), _NONCHARACTER_CODE_POINT)

    def masked(self, text: str) -> str:
        """Mask characters unknown to tiktoken, preserving offsets. Return the same object if there are none."""
        return (
            text
            if text.isascii() or self.characters.isdisjoint(text)
            else text.translate(self._masks)
        )

    def matches(self, pattern: "regex.Pattern", text: str) -> list[str]:
        """Return the substrings that tiktoken would match. The pattern must not have capture groups."""
        masked_text = self.masked(text)
        if masked_text is text:
            return pattern.findall(text)
        return [
            text[match.start() : match.end()] for match in pattern.finditer(masked_text)
        ]
