"""Ingestion step 2: conform parsed records to their table schema, or assign a rejection reason.

The rules are data-driven: each record's values are zipped with its group's field definitions, so one small expression
handles all layouts. Separate expressions for thirty columns would generate a method too large for the JVM to compile.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartorio.functions.codes import literal_map, build_registration_number
from cartorio.functions.dates import compact_date
from cartorio.functions.delimited import split_plain_fields
from cartorio.functions.numbers import amount
from cartorio.functions.text import (
    empty_to_null,
    has_control_characters,
    is_null_word,
    scrub_control_characters,
    zero_pad,
)
from cartorio.model.layouts import (
    AMOUNT,
    TRUNCATE,
    DATE,
    ESTABLISHMENT_LAYOUT,
    GROUPS,
    REJECT_RAW,
    TEXT,
    Layout,
    get_fields,
    layout_of,
)
from cartorio.model.tables import SOURCE_POSITION
from cartorio.operators.normalizing import array_to_columns
from cartorio.operators.parsing import BLANK, check_records, is_parsed, parse_records
from cartorio.operators.rows import with_pushdown_barrier
from cartorio.session import built_once

_CNPJ_LENGTH = 14

_FIELD_RULE_SCHEMA = """struct<
    type: string, width: int, required: boolean, zero_padded: boolean, overflow: string, fallback: string,
    null_words_before_cut: boolean>"""


def stage_records(
    records: DataFrame, layout: Layout, keep: Sequence[str] = SOURCE_POSITION
) -> DataFrame:
    """Convert a layout's valid records to typed table rows, with the ``keep`` columns first. Duplicates are kept.

    Trims text, zero-pads keys, truncates values to their width, converts null placeholders and empty strings to null,
    and removes control characters. Unparseable dates and amounts become null. No shuffle is involved.
    """
    return stage_parsed(parse_records(records, layout.groups), layout, keep)


def stage_parsed(
    parsed: DataFrame, layout: Layout, keep: Sequence[str] = SOURCE_POSITION
) -> DataFrame:
    """Like :func:`stage_records`, for records of one layout that are already parsed and trimmed."""
    accepted = (
        _clean_and_validate(parsed)
        .filter("reason IS NULL")
        .withColumn("staged_values", _staged_values())
    )
    if layout is ESTABLISHMENT_LAYOUT:
        accepted = accepted.withColumn("cnpj_completo", _establishment_key("fields"))
    derived_key = [name for name in layout.key if name not in (*keep, *layout.names)]
    return array_to_columns(
        accepted,
        "staged_values",
        layout,
        [*keep, *derived_key],
        {DATE: compact_date, AMOUNT: amount},
    )


def validate_records(
    records: DataFrame, groups: Sequence[str] | None = None
) -> DataFrame:
    """Validate records of any layout in one cheap scan. Adds these columns to those of :func:`check_records`:

    - ``reason``: why the record is not loaded, or null if it is valid.
    - ``key_value``: the full registration number, company key or code of a valid record.
    """
    validated = _clean_and_validate(check_records(records, groups))
    return validated.withColumn("key_fields", _key_fields()).withColumn(
        "key_value", _key_value()
    )


def with_staged_values(records: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Add each valid record's ``staged_values`` as a JSON string, so records of any layout can be compared."""

    def canonicalize(value: Column, rule: Column) -> Column:
        converted = F.when(rule["type"] == TEXT, value).when(
            rule["type"] == DATE, compact_date(value).cast(TEXT)
        )
        return converted.otherwise(amount(value).cast(TEXT))

    values = F.to_json(F.zip_with(_staged_values(), _field_rules(), canonicalize))
    return _clean_and_validate(parse_records(records, groups)).select(
        *records.columns, values.alias("staged_values")
    )


def is_rejected() -> Column:
    """Return whether a record should be quarantined: it failed validation and is not just a blank line."""
    return F.col("reason") != BLANK


def get_rejected_records(
    records: DataFrame, groups: Sequence[str] | None = None
) -> DataFrame:
    """Return the records to quarantine with their ``reason``, optionally filtering to the given ``groups``."""
    return (
        validate_records(records, groups)
        .filter(~F.col("tidy") & is_rejected())
        .selectExpr(*records.columns, "reason")
    )


def _clean_and_validate(parsed: DataFrame) -> DataFrame:
    """Add the ``cleaned`` values of ``suspect_fields`` and each record's rejection ``reason``."""
    return with_pushdown_barrier(parsed, "cleaned", _cleaned_fields()).withColumn(
        "reason", _rejection_reason()
    )


@built_once
def _field_rules() -> Column:
    """Return the field rules for each record's group, as an array aligned with its values."""

    def get_group_rules(group: str) -> list[dict]:
        layout_rules = {"null_words_before_cut": layout_of(group).null_words_before_cut}
        return [asdict(field) | layout_rules for field in get_fields(group)]

    return literal_map(
        {group: get_group_rules(group) for group in GROUPS},
        f"array<{_FIELD_RULE_SCHEMA}>",
    )[F.col("grupo")]


@built_once
def _cleaned_fields() -> Column:
    """Apply the four cleaning steps to ``suspect_fields``, in the order they are defined below."""

    def pad(value: Column, rule: Column) -> Column:
        is_null = rule["null_words_before_cut"] & is_null_word(value)
        return F.when(rule["zero_padded"], zero_pad(value, rule["width"])).when(
            ~is_null, value
        )

    def truncate(value: Column, rule: Column) -> Column:
        return F.coalesce(
            F.when(rule["overflow"] == TRUNCATE, F.left(value, rule["width"])), value
        )

    def sanitize(value: Column) -> Column:
        return F.when(
            has_control_characters(value), scrub_control_characters(value)
        ).when(~is_null_word(value), value)

    def fill_default(value: Column, rule: Column) -> Column:
        return F.coalesce(empty_to_null(value), rule["fallback"])

    truncated = F.zip_with(
        F.zip_with("suspect_fields", _field_rules(), pad), _field_rules(), truncate
    )
    return F.zip_with(F.transform(truncated, sanitize), _field_rules(), fill_default)


@built_once
def _rejection_reason() -> Column:
    """Return the first applicable rejection reason, or null for a valid record."""
    checks = F.arrays_zip("suspect_fields", "cleaned", _field_rules().alias("rule"))

    def exceeds_width(check: Column) -> Column:
        rule = check["rule"]
        value = F.when(
            rule["overflow"] == REJECT_RAW, check["suspect_fields"]
        ).otherwise(check["cleaned"])
        return F.length(value) > rule["width"]

    def is_missing(check: Column) -> Column:
        return check["rule"]["required"] & check["cleaned"].isNull()

    is_establishment = F.col("grupo").isin(*ESTABLISHMENT_LAYOUT.groups)
    return (
        F.when(F.col("tidy"), None)
        .when(~is_parsed(), F.col("outcome"))
        .when(F.col("blank_key"), "blank_key")
        .when(F.exists(checks, exceeds_width), "over_width")
        .when(F.exists(checks, is_missing), "missing_required")
        .when(
            is_establishment
            & (F.length(_establishment_key("suspect_fields")) < _CNPJ_LENGTH),
            "short_key",
        )
    )


def _staged_values() -> Column:
    return F.coalesce("cleaned", "fields")


@built_once
def _key_fields() -> Column:
    """Return at least the first three fields, which cover the key of every layout."""
    leading_fields = split_plain_fields(F.substring_index("record_text", ";", 3))
    return F.when(F.col("tidy"), leading_fields).otherwise(F.col("suspect_fields"))


@built_once
def _establishment_key(fields: str) -> Column:
    """Build the full registration number (CNPJ) by padding its source parts, which are themselves stored unpadded."""
    cnpj = build_registration_number(*[F.get(fields, index) for index in range(3)])
    return F.when(F.col("tidy"), cnpj).otherwise(scrub_control_characters(cnpj))


@built_once
def _key_value() -> Column:
    is_establishment = F.col("grupo").isin(*ESTABLISHMENT_LAYOUT.groups)
    first_value = F.get(F.coalesce("cleaned", "key_fields"), 0)
    return F.when(is_establishment, _establishment_key("key_fields")).otherwise(
        first_value
    )
