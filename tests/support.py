"""Helpers for building test inputs and comparing results. All companies, people and numbers are synthetic."""

import io
import math
import zipfile
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cartorio.model.layouts import ESTABLISHMENT_LAYOUT
from cartorio.model.tables import RAW_RECORDS, Table

JANUARY, FEBRUARY, MARCH, APRIL = (date(2026, month, 1) for month in (1, 2, 3, 4))
NOON = datetime(2026, 4, 14, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}


def make_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the full schema of ``table``, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
        ),
    )


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_table(
    tables_dir: Path, table: Table, rows: Iterable[dict], part: str = "part-0"
) -> str:
    """Write one Parquet part file for a table under ``tables_dir`` and return ``tables_dir``."""
    table_path = tables_dir / f"{table.name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), table_path / f"{part}.parquet")
    return str(tables_dir)


def write_files(base_dir: Path, files: dict[str, bytes]) -> str:
    """Write files under ``base_dir`` and return its path."""
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(content)
    return str(base_dir)


def read_rows(tables_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{table.name}.parquet").to_pylist()


def quoted(*values: str) -> str:
    """Format values as a semicolon-delimited source record with every field quoted."""
    return ";".join('"' + value.replace('"', '""') + '"' for value in values)


def company_record(
    key: str, name: str = "ACME LTDA", capital: str = "10,00", size: str = "01"
) -> str:
    return quoted(key, name, "2062", "49", capital, size, "")


def make_partner_record(key: str, name: str = "ANA LIMA") -> str:
    return quoted(key, "2", name, "***123456**", "49", "20200102", "", "", "", "", "4")


def make_establishment_record(
    key: str = "11111111", unit: str = "0001", digits: str = "91", **overrides: str
) -> str:
    values = dict(cnpj_basico=key, cnpj_ordem=unit, cnpj_dv=digits) | overrides
    return quoted(*[values.get(name, "") for name in ESTABLISHMENT_LAYOUT.names])


def make_record_rows(*files: tuple[date, str, Sequence[str | None]]) -> list[dict]:
    """Build ``RAW_RECORDS`` rows from ``(snapshot date, file name, record texts)`` tuples."""
    lines = [
        (snapshot, name, line_no, text)
        for snapshot, name, texts in files
        for line_no, text in enumerate(texts, start=1)
    ]
    return [
        dict(
            record_id=record_id,
            snapshot_date=snapshot,
            file_name=name,
            line_no=line_no,
            arrived_at=NOON,
            record_text=text,
        )
        for record_id, (snapshot, name, line_no, text) in enumerate(lines, start=1)
    ]


def records(
    spark: SparkSession, *files: tuple[date, str, Sequence[str | None]]
) -> DataFrame:
    return make_df(spark, RAW_RECORDS, make_record_rows(*files))


def make_zip_archive(
    members: dict[str, str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory ZIP archive with Latin-1 encoded members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text.encode("latin-1"))
    return buffer.getvalue()


def run_sql(
    tables_dir: str, statement: str, **overrides: pa.Table
) -> tuple[list[str], list[tuple]]:
    """Run DuckDB SQL on the tables in ``tables_dir``, with optional overrides, and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            if path.stem not in overrides:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        for name, table in overrides.items():
            connection.register(name, table)
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def to_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sort_rows(rows.select(*columns or "*").collect())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [
            (value is not None, repr(value) if isinstance(value, list) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
