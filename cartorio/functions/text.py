"""String cleaning expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartorio.model.vocabulary import NULL_TOKENS

# Every character with the Unicode White_Space property. Spark's built-in trim only removes ASCII spaces.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regex. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_outer_white_space(text: Column) -> Column:
    """Check for leading or trailing whitespace. Several times cheaper than calling :func:`strip`."""
    return text.rlike(r"(?s)\A(?:\p{IsWhite_Space}|.*+(?<=\p{IsWhite_Space}))")


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or whitespace-only."""
    return text.isNull() | matches(text, r"\p{IsWhite_Space}*+")


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def is_null_word(text: Column) -> Column:
    """Check whether a string is one of the missing-value markers in ``NULL_TOKENS``."""
    return text.isin(*NULL_TOKENS)


def has_control_characters(text: Column) -> Column:
    """Check whether a string contains a character that :func:`scrub_control_characters` replaces or removes."""
    return text.rlike(r"[\x00\t\n\r]")


def scrub_control_characters(text: Column) -> Column:
    """Replace each tab and line break with a space, and remove NUL characters."""
    return F.translate(text, "\t\n\r\x00", "   ")


def zero_pad(text: Column, width: Column | int) -> Column:
    """Left-pad a string with zeros. Unlike ``lpad``, this does not truncate longer strings."""
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0")
