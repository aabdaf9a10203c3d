"""Normalized records, as stored in processed files: named and trimmed, but not yet conformed to the table schemas."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartorio.functions.dates import format_compact_date, iso_date
from cartorio.functions.delimited import join_fields
from cartorio.functions.names import file_group
from cartorio.functions.numbers import amount
from cartorio.functions.text import is_blank, strip
from cartorio.model.layouts import AMOUNT, DATE, TEXT, Layout
from cartorio.operators.parsing import OK


def normalized_columns(layout: Layout) -> dict[str, str]:
    """Return the processed file schema for a layout. Dates remain strings."""
    return {
        field.name: AMOUNT if field.type == AMOUNT else TEXT for field in layout.fields
    }


def array_to_columns(
    df: DataFrame,
    array_column: str,
    layout: Layout,
    keep: Sequence[str],
    converters: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Select the ``keep`` columns and one column per array element, applying the converter for each field type."""
    expanded = df.selectExpr(
        *keep,
        *[
            f"{array_column}[{index}] AS {name}"
            for index, name in enumerate(layout.names)
        ],
    )
    converted = {
        name: convert(F.col(name))
        for dtype, convert in converters.items()
        for name in layout.names_of(dtype)
    }
    return expanded.withColumns(converted)


def normalize(parsed: DataFrame, layout: Layout, keep: Sequence[str]) -> DataFrame:
    """Expand parsed, trimmed records into named columns, with numeric amounts and reformatted but unvalidated dates."""
    return array_to_columns(
        parsed, "fields", layout, keep, {DATE: format_compact_date, AMOUNT: amount}
    )


def _source_values_expr(layout: Layout) -> Column:
    templates = {TEXT: "{}", DATE: "replace({}, '-', '')", AMOUNT: "CAST({} AS string)"}
    return F.expr(
        f"array({', '.join(templates[field.type].format(field.name) for field in layout.fields)})"
    )


def normalized_to_parsed(normalized: DataFrame, layout: Layout) -> DataFrame:
    """Prepare the output of :func:`normalize` for staging without reparsing. Requires the ``tidy`` column."""
    derived_columns = {
        "grupo": (
            file_group("file_name")
            if len(layout.groups) > 1
            else F.lit(layout.groups[0])
        ),
        "outcome": F.lit(OK),
        "fields": _source_values_expr(layout),
        "suspect_fields": F.when(~F.col("tidy"), _source_values_expr(layout)),
        "blank_key": ~F.col("tidy") & is_blank(F.col(layout.names[0])),
    }
    return normalized.withColumns(derived_columns).drop(*layout.names)


def normalized_to_records(normalized: DataFrame, layout: Layout) -> DataFrame:
    """Serialize normalized rows of unknown origin to source records, so they go through full ingestion validation."""
    dates = {
        name: iso_date(strip(F.col(name))).cast(TEXT) for name in layout.names_of(DATE)
    }
    normalized = normalized.withColumns(dates)
    return normalized.withColumn(
        "record_text", join_fields(_source_values_expr(layout))
    ).drop(*layout.names)
