"""Registration number formatting and code-to-label lookups."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartorio.functions.text import zero_pad
from cartorio.model.layouts import REGISTRATION_NUMBER_PARTS
from cartorio.model.vocabulary import (
    COMPANY_SIZES,
    REGISTRATION_STATUSES,
    UNIT_TYPES,
    UNKNOWN_UNIT_TYPE,
)


def literal_map(entries: Mapping[str, Any], value_type: str = "string") -> Column:
    """Convert a small Python dictionary to a map column that the optimiser can constant-fold."""
    return F.from_json(F.lit(json.dumps(entries)), f"map<string, {value_type}>")


def pad_company_key(company_key: Column) -> Column:
    """Zero-pad a company key to restore any dropped leading zeros."""
    return zero_pad(company_key, REGISTRATION_NUMBER_PARTS[0].width)


def build_registration_number(
    company_key: Column, unit_number: Column, check_digits: Column
) -> Column:
    """Concatenate the three parts, each zero-padded to its width without truncation; null if any part is null."""
    parts = zip((company_key, unit_number, check_digits), REGISTRATION_NUMBER_PARTS)
    return F.concat(*[zero_pad(value, part.width) for value, part in parts])


def format_registration_number(number: Column) -> Column:
    """Format a 14-character registration number as ``XX.XXX.XXX/XXXX-XX``."""
    company_part = F.concat_ws(
        ".", number.substr(1, 2), number.substr(3, 3), number.substr(6, 3)
    )
    return F.concat(
        company_part, F.lit("/"), number.substr(9, 4), F.lit("-"), number.substr(13, 2)
    )


def status_label(code: Column) -> Column:
    """Map a registration status code to its label; unknown codes and nulls pass through."""
    return F.coalesce(literal_map(REGISTRATION_STATUSES)[code], code)


def size_label(code: Column) -> Column:
    """Map a company size code to its label; unknown codes and nulls pass through."""
    return F.coalesce(literal_map(COMPANY_SIZES)[code], code)


def unit_type_label(code: Column) -> Column:
    """Map a unit type code to head office or branch; any other value, including null, is labelled unknown."""
    return F.coalesce(literal_map(UNIT_TYPES)[code], F.lit(UNKNOWN_UNIT_TYPE))
