"""Column expressions and DataFrame transformations shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def to_utf8_bytes(column: str) -> Column:
    """Convert a text column to UTF-8 bytes, replacing nulls with empty bytes."""
    return text_or_empty(column).cast("binary")


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace into an array of words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def document_key(id_column: str, text_column: str) -> Column:
    """Build a 16-byte join key from the id and text that works even if the id is null or duplicated.

    Including the id avoids join skew when many rows have the same text.
    """
    composite_key = F.concat_ws(
        ":",
        F.coalesce(F.hex(F.col(id_column).cast("string")), F.lit("-")),
        text_or_empty(text_column),
    )
    return F.unhex(F.md5(composite_key))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it for each array element."""
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column with the same name."""
    temp_name = unique_column_name(df, "record")
    df = df.withColumn(temp_name, struct_column)
    return df.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def join_document_results(
    documents: DataFrame, key: Column, results: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join ``results`` (one row per ``doc`` key) as a struct column. Return the DataFrame and the column name."""
    struct_name = unique_column_name(documents, "findings")
    key_name = unique_column_name(documents, "doc")
    nested_results = results.select(
        F.col("doc").alias(key_name),
        F.struct(*results.drop("doc").columns).alias(struct_name),
    )
    return (
        documents.withColumn(key_name, key)
        .join(nested_results, key_name, "left")
        .drop(key_name),
        struct_name,
    )
