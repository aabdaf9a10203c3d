"""Parse delimited source records into fields.

Fields are separated by semicolons. A field that starts with a double quote extends to its closing quote, and embedded
quotes are escaped by doubling. Spark's ``from_csv`` is not used because it silently repairs malformed quoting and
cannot distinguish a missing field from an empty one, and both determine whether a record is loaded.

No pattern backtracks into a matched field, so matching takes linear time and constant stack space at any record length.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartorio.functions.text import empty_to_null, matches
from cartorio.model.layouts import Field
from cartorio.model.vocabulary import NULL_TOKENS

_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^;]*+)'
_PLAIN_FIELD = r'(?:"[^";]*+"|[^";]*+)'

# Printable Latin-1 except the quote and delimiter. Listed individually so Java matches them with a single table lookup.
_PLAIN_CHARACTERS = re.escape(
    "".join(c for c in map(chr, range(256)) if c.isprintable() and c not in '";')
)
_NULL_TOKEN_INITIALS = re.escape("".join(sorted({token[0] for token in NULL_TOKENS})))
_SPACE_OR_NULL_TOKEN = (
    f'(?=[ {_NULL_TOKEN_INITIALS}])(?: |(?:{"|".join(map(re.escape, NULL_TOKENS))})")'
)


def split_fields(record: Column) -> Column:
    """Split a record into an array of values, with nulls for empty fields. Returns null if its quoting is malformed."""

    def unquote(token: Column) -> Column:
        unescaped = F.replace(
            F.substring(token, 2, F.length(token) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(token.startswith('"'), unescaped).otherwise(token)

    tokens = F.regexp_extract_all(
        F.concat(record, F.lit(";")), F.lit(f"({_FIELD});"), 1
    )
    values = F.transform(F.transform(tokens, unquote), empty_to_null)
    is_plain, is_valid = (
        matches(record, f"{field}(?:;{field})*+") for field in (_PLAIN_FIELD, _FIELD)
    )
    return F.when(is_plain, split_plain_fields(record)).when(is_valid, values)


def split_plain_fields(record: Column) -> Column:
    """Split a record whose values contain no quotes or semicolons. Several times faster than :func:`split_fields`."""
    return F.transform(F.split(F.replace(record, F.lit('"')), ";"), empty_to_null)


def is_clean_record(record: Column, fields: Sequence[Field | None]) -> Column:
    """Check whether a record is complete, fully quoted, and contains only plain values that need no cleaning.

    Most records pass, so this single check saves a dozen operations per field. False negatives are harmless: those
    records fall back to the slow path. A None entry in ``fields`` accepts any value with valid quoting.
    """

    def build_field_pattern(field: Field | None) -> str:
        if field is None:
            return f'(?>"[^"]*"(?!")|{_FIELD})'
        min_length = field.width if field.zero_padded else int(field.required)
        return f'"(?!{_SPACE_OR_NULL_TOKEN})[{_PLAIN_CHARACTERS}]{{{min_length},{field.width or ""}}}+(?<! )"'

    return matches(record, ";".join(map(build_field_pattern, fields)))


def join_fields(values: Column) -> Column:
    """Serialise values as a record with every field quoted. The inverse of :func:`split_fields`."""
    escaped = F.transform(
        values, lambda value: F.replace(value, F.lit('"'), F.lit('""'))
    )
    return F.concat(F.lit('"'), F.array_join(escaped, '";"', ""), F.lit('"'))
