"""Ingestion step 1: parse record text into fields."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartorio.functions.codes import literal_map
from cartorio.functions.delimited import (
    is_clean_record,
    split_fields,
    split_plain_fields,
)
from cartorio.functions.names import file_group
from cartorio.functions.text import has_outer_white_space, is_blank, strip
from cartorio.model.layouts import CODE_GROUPS, GROUPS, get_fields
from cartorio.model.tables import FILE_KEY
from cartorio.operators.rows import with_pushdown_barrier
from cartorio.operators.sizing import repartition_small_input
from cartorio.session import built_once

# The outcomes of parsing a record.
UNKNOWN_GROUP = "unknown_group"
BLANK = "blank"
BAD_QUOTING = "bad_quoting"
TOO_LONG = "too_long"
SHORT = "short"
OK = "ok"


def with_file_group(df: DataFrame) -> DataFrame:
    """Derive the ``grupo`` column from ``file_name``, unless the source already provides it."""
    return (
        df if "grupo" in df.columns else df.withColumn("grupo", file_group("file_name"))
    )


def filter_by_groups(df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Filter to the given file groups and add ``grupo``. The file name prefix filter enables Parquet data skipping."""
    if "grupo" not in df.columns:
        df = df.filter(reduce(or_, map(F.col("file_name").startswith, groups)))
    df = with_file_group(df).filter(F.col("grupo").isin(*groups))
    return df.withColumn("grupo", F.lit(*groups)) if len(groups) == 1 else df


def rebalance_records(records: DataFrame) -> DataFrame:
    """Repartition a small input by short line ranges, since a whole file group could otherwise be in a single split."""
    return repartition_small_input(
        records, [*FILE_KEY, F.expr("line_no div 4096")], bytes_per_task=1 << 20
    )


def parse_records(
    records: DataFrame, groups: Sequence[str] | None = None, *, trim: bool = True
) -> DataFrame:
    """Parse ``record_text`` using the layout for its ``file_name``, optionally filtering to the given ``groups``.

    Adds the following columns; Spark prunes any that are unused:

    - ``grupo``: the file group, which may be unrecognized.
    - ``outcome``: the first match among unknown_group, blank, bad_quoting, too_long, short and ok.
    - ``fields``: one value per layout column for short and ok records, null where empty or missing.
    - ``tidy``: whether the record is known to need no cleaning.
    - ``suspect_fields``: the fields where ``tidy`` is false. Validation reads these to avoid splitting clean records.
    - ``blank_key``: whether the record was parsed but its first field is null or only whitespace.
    """
    return _parse(records, groups, trim, every_field=True)


def check_records(records: DataFrame, groups: Sequence[str] | None = None) -> DataFrame:
    """Like :func:`parse_records`, but without the ``fields`` column and at half the cost.

    Here ``tidy`` covers only the fields that determine whether a record is loaded, so far fewer records are split.
    """
    return _parse(records, groups, trim=True, every_field=False).drop("fields")


def _parse(
    records: DataFrame, groups: Sequence[str] | None, trim: bool, every_field: bool
) -> DataFrame:
    records = filter_by_groups(records, groups) if groups else with_file_group(records)
    records = records.withColumn(
        "tidy", _is_clean(tuple(groups or GROUPS), every_field)
    )
    records = with_pushdown_barrier(records, "_found", _extract_fields(trim))
    for columns in _derived_columns():
        records = records.withColumns(columns)
    return records.drop("_found")


def is_parsed() -> Column:
    """Return whether a record was successfully parsed into fields."""
    return F.col("outcome").isin(OK, SHORT)


def is_invalid() -> Column:
    """Return whether a parsed record is rejected for a missing company key. Code lookup tables have no such key."""
    return F.col("blank_key") & ~F.col("grupo").isin(*CODE_GROUPS)


def is_valid() -> Column:
    """Return whether a record should be written to its processed file."""
    return is_parsed() & ~is_invalid()


@built_once
def _is_clean(groups: tuple[str, ...], every_field: bool) -> Column:
    def build_group_check(group: str) -> Column:
        fields = [
            field if every_field or field.is_decisive else None
            for field in get_fields(group)
        ]
        return F.when(
            F.col("grupo") == group, is_clean_record(F.col("record_text"), fields)
        )

    return F.coalesce(*map(build_group_check, groups), F.lit(False))


@built_once
def _extract_fields(trim: bool) -> Column:
    values = split_fields(F.col("record_text"))
    if trim:
        values = F.transform(
            values,
            lambda value: F.when(has_outer_white_space(value), strip(value)).otherwise(
                value
            ),
        )
    return F.when(~F.col("tidy"), values)


@built_once
def _derived_columns() -> list[dict[str, Column]]:
    """Return the derived columns as three projections, each depending on the previous one."""
    text = F.col("record_text")
    is_clean = F.col("tidy")
    extracted = F.col("_found")
    suspect_fields = F.col("suspect_fields")
    expected_count = literal_map(
        {name: len(get_fields(name)) for name in GROUPS}, "int"
    )[F.col("grupo")]
    missing_count = expected_count - F.array_size(extracted)
    outcome = (
        F.when(is_clean, OK)
        .when(expected_count.isNull(), UNKNOWN_GROUP)
        .when(is_blank(text), BLANK)
        .when(extracted.isNull(), BAD_QUOTING)
        .when(missing_count < 0, TOO_LONG)
        .when(missing_count > 0, SHORT)
        .otherwise(OK)
    )
    padded_fields = F.concat(
        extracted, F.array_repeat(F.lit(None).cast("string"), missing_count)
    )
    return [
        {"outcome": outcome},
        {"suspect_fields": F.when(~is_clean & is_parsed(), padded_fields)},
        {
            "fields": F.when(is_clean, split_plain_fields(text)).otherwise(
                suspect_fields
            ),
            "blank_key": suspect_fields.isNotNull()
            & is_blank(F.get(suspect_fields, 0)),
        },
    ]
