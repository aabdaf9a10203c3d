"""Parse file names, paths and URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartorio.model.layouts import NUMBERED_GROUPS
from cartorio.model.vocabulary import MEMBER_NAME_HINTS

ARCHIVE_SUFFIX = ".zip"

_NUMBERED_FILE = rf"\A({'|'.join(NUMBERED_GROUPS)})([0-9]++)(?:\.zip)?\z"


def file_group(file_name: Column | str) -> Column:
    """The group, known or not, of an archive name or stem: ``Empresas3.zip`` is ``Empresas``."""
    return F.regexp_replace(file_name, rf"{_NUMBERED_FILE}|\.zip\z", "$1")


def file_number(file_name: Column | str) -> Column:
    """Extract a file's sequence number within a numbered group; null for other files."""
    return F.regexp_extract(file_name, _NUMBERED_FILE, 2).try_cast("bigint")


def archive_name(stem: Column | str) -> Column:
    """Build the source archive name from a processed file's stem."""
    return F.concat(stem, F.lit(ARCHIVE_SUFFIX))


def strip_trailing_slashes(path: Column | str) -> Column:
    """Remove trailing slashes from a path or URL."""
    return F.regexp_replace(path, r"(?<!/)/++\z", "")


def last_segment(path: Column | str) -> Column:
    """Return the last segment of a path or URL, ignoring trailing slashes."""
    return F.substring_index(strip_trailing_slashes(path), "/", -1)


def percent_decode(segment: Column) -> Column:
    """Decode ``%XX`` escapes in a path segment as UTF-8, preserving plus signs and unescaped percent signs."""
    escaped = F.regexp_replace(segment, "%(?![0-9A-Fa-f]{2})", "%25")
    return F.try_url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))


def member_group(member: Column | str) -> Column:
    """Infer the group from an archive member's file name; null if no group matches."""
    name = F.upper(F.substring_index(member, "/", -1))
    return F.coalesce(
        *[
            F.when(name.contains(hint), group)
            for hint, group in MEMBER_NAME_HINTS.items()
        ]
    )
