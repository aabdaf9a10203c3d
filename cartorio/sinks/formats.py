"""File formats for processed files, exports and reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartorio.model.tables import to_ddl

PARQUET = "parquet"
CSV = "csv"
JSON = "json"
BACKENDS = (PARQUET, CSV)

_OPTIONS = {
    PARQUET: {},
    JSON: {
        "ignoreNullFields": False,
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
    # Standard CSV. Spark's defaults would trim values, escape with backslashes, drop NUL and alter line breaks.
    CSV: {
        "header": True,
        "encoding": "UTF-8",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def resolve_backend(name: str) -> str:
    """Validate a case-insensitive storage backend name and return it in lowercase."""
    if name.lower() not in BACKENDS:
        raise ValueError(
            f"unknown storage backend {name!r}; expected {' or '.join(BACKENDS)}"
        )
    return name.lower()


def write_files(
    df: DataFrame, path: str, file_format: str, partition_by: Sequence[str] = ()
) -> None:
    """Write a DataFrame to a folder that must not already exist.

    The data is not repartitioned first: each task writes its own rows, so a skewed partition is not a bottleneck.
    """
    df.write.format(file_format).options(**_OPTIONS[file_format]).partitionBy(
        *partition_by
    ).save(path)


def csv_line(columns: Sequence[str]) -> Column:
    """Serialize a row to CSV as :func:`write_files` does, without the line terminator."""
    return F.to_csv(
        F.struct(*columns), {name: str(value) for name, value in _OPTIONS[CSV].items()}
    )


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    columns: dict[str, str],
    folders: Sequence[str] = (),
) -> DataFrame:
    """Read :func:`write_files` output, optionally only ``folders``. ``columns`` is the schema, in written order."""
    reader = (
        spark.read.format(file_format)
        .options(**_OPTIONS[file_format], basePath=path)
        .schema(to_ddl(columns))
    )
    return reader.load([*folders] or path).selectExpr(*columns)
