"""Test loading and merging records into the registry tables."""

from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartorio import Registry, load_records
from cartorio.jobs.load import load_processed_files
from cartorio.model.layouts import COMPANY_LAYOUT, PARTNER_LAYOUT
from cartorio.model.tables import (
    COMPANIES,
    FILE_RECEIPTS,
    PARTNERS,
    PROCESSED_FILES,
    QUARANTINE,
)
from cartorio.sinks.scratch import Scratch
from cartorio.sources import leftovers
from tests.support import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MARCH,
    company_record,
    make_df,
    make_partner_record,
    records,
    to_sorted_tuples,
)


def test_upsert_replaces_entire_rows_and_reports_counts(spark, registry):
    first_load = load_records(
        registry,
        records(spark, (APRIL, "Empresas0.zip", map(company_record, "12"))),
        COMPANY_LAYOUT,
    )
    raw_df = records(
        spark,
        (
            MARCH,
            "Empresas2.zip",
            [
                company_record("1", "EARLIER LINE"),
                company_record("1", "WINS", capital=""),
                "1;;;",
            ],
        ),
        (
            MARCH,
            "Empresas10.zip",
            [company_record("3"), "", "", company_record("1", "EARLIER FILE")],
        ),
        (FEBRUARY, "Empresas9.zip", [company_record("1", "EARLIER SNAPSHOT")]),
    )
    second_load = load_records(registry, raw_df, COMPANY_LAYOUT)
    assert (
        first_load.inserted,
        first_load.updated,
        second_load.inserted,
        second_load.updated,
    ) == (2, 0, 1, 1)
    assert to_sorted_tuples(
        registry.read(COMPANIES),
        "cnpj_basico",
        "razao_social",
        "capital_social",
        "snapshot_date",
        "data_carga",
    ) == [
        ("00000001", "WINS", None, MARCH, second_load.loaded_at),
        ("00000002", "ACME LTDA", Decimal(10), APRIL, first_load.loaded_at),
        ("00000003", "ACME LTDA", Decimal(10), MARCH, second_load.loaded_at),
    ]

    before = to_sorted_tuples(registry.read(COMPANIES).drop("data_carga"))
    load_records(registry, raw_df, COMPANY_LAYOUT)
    assert (
        to_sorted_tuples(
            Registry(spark, registry.path).read(COMPANIES).drop("data_carga")
        )
        == before
    )
    assert to_sorted_tuples(registry.read(QUARANTINE)) == [
        (MARCH, "Empresas2.zip", 3, "missing_required", "1;;;")
    ]


def test_loading_empty_batch_is_a_noop(spark, registry):
    raw_df = records(
        spark,
        (MARCH, "Empresas0.zip", [company_record("1")]),
        (MARCH, "Socios0.zip", [make_partner_record("1")]),
    )
    for layout, table in ((COMPANY_LAYOUT, COMPANIES), (PARTNER_LAYOUT, PARTNERS)):
        assert load_records(registry, records(spark), layout).inserted == 0
        load_records(registry, raw_df, layout)
        before = to_sorted_tuples(registry.read(table))
        version = registry.table(table).version
        assert load_records(registry, records(spark), layout).inserted == 0
        assert to_sorted_tuples(registry.read(table)) == before and len(before) == 1
        assert registry.table(table).version == version


def test_backfill_does_not_overwrite_newer_rows(spark, registry):
    for snapshot_date, expected_protected in ((MARCH, 0), (JANUARY, 1)):
        raw_df = records(
            spark,
            (snapshot_date, "Empresas0.zip", [company_record("1", str(snapshot_date))]),
        )
        assert (
            load_records(registry, raw_df, COMPANY_LAYOUT, newest_wins=True).protected
            == expected_protected
        )
    assert to_sorted_tuples(registry.read(COMPANIES), "razao_social") == [
        ("2026-03-01",)
    ]


def test_partners_are_replaced_per_company_and_snapshot(spark, registry):
    initial_files = [
        (
            snapshot_date,
            "Socios0.zip",
            [make_partner_record("1", "OLD"), make_partner_record("2", "OLD")],
        )
        for snapshot_date in (FEBRUARY, MARCH)
    ]
    load_records(registry, records(spark, *initial_files), PARTNER_LAYOUT)
    replacement_files = [
        (MARCH, name, [make_partner_record("1", "NEW")])
        for name in ("Socios1.zip", "Socios2.zip")
    ]
    assert (
        load_records(
            registry, records(spark, *replacement_files), PARTNER_LAYOUT
        ).inserted
        == 2
    )
    assert to_sorted_tuples(
        registry.read(PARTNERS),
        "snapshot_date",
        "cnpj_basico",
        "nome_socio_razao_social",
    ) == [
        (FEBRUARY, "00000001", "OLD"),
        (FEBRUARY, "00000002", "OLD"),
        (MARCH, "00000001", "NEW"),
        (MARCH, "00000001", "NEW"),
        (MARCH, "00000002", "OLD"),
    ]


def test_invalid_processed_files_are_reported_without_blocking_valid_files(
    spark, registry
):
    columns = dict.fromkeys(reversed(COMPANY_LAYOUT.names), ["1", "2"]) | {
        "capital_social": [1.5e15, float("nan")]
    }
    parquet = pa.BufferOutputStream()
    pq.write_table(pa.table(columns), parquet)
    parquet = parquet.getvalue().to_pybytes()
    header = ",".join(COMPANY_LAYOUT.names)
    contents = {
        ("Empresas1", "parquet"): parquet,
        ("Empresas2", "parquet"): parquet[:-9],
        ("Empresas3", "parquet"): parquet[:4] + bytes(40) + parquet[44:],
        (
            "Empresas",
            "csv",
        ): f"{header}\n3,C,1,1,5e-03\n1,LOSES,1,1,,,\n4,nan,1,1".encode(),
        ("Empresas4", "csv"): b"cnpj_basico\n5\n",
    }
    files = [
        dict(snapshot_date=MARCH, stem=stem, file_format=fmt, content=data)
        for (stem, fmt), data in contents.items()
    ]
    load_processed_files(
        registry, make_df(spark, PROCESSED_FILES, files), COMPANY_LAYOUT
    )
    assert to_sorted_tuples(registry.read(FILE_RECEIPTS), "file_name", "reason") == [
        ("Empresas2.parquet", "unreadable"),
        ("Empresas3.parquet", "unreadable"),
        ("Empresas4.csv", "missing_columns"),
    ]
    loaded = to_sorted_tuples(
        registry.read(COMPANIES), "razao_social", "capital_social"
    )
    assert loaded == [("1", Decimal("1.5e15")), ("2", None), ("C", Decimal("0.01"))]


def test_artifacts_are_read_in_chunks_and_corrupt_chunk_rejects_only_its_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(leftovers, "_PIECE_ROWS", 20)
    keys = [str(i) for i in range(1, 101)]
    table = pa.table(dict.fromkeys(COMPANY_LAYOUT.names, keys))
    folder = tmp_path / "2026-03"
    folder.mkdir()
    for i, content in enumerate(
        [table, table, table.drop_columns("razao_social"), table.slice(0, 0)]
    ):
        pq.write_table(content, folder / f"Empresas{i}.parquet", row_group_size=7)
    (folder / "Empresas4.parquet").touch()
    (folder / "Empresas5.csv").write_text(",".join(COMPANY_LAYOUT.names) + "\n1,ACME")
    # Simulate corruption by overwriting the first page of the last row group.
    page_offset = (
        pq.read_metadata(folder / "Empresas1.parquet")
        .row_group(14)
        .column(0)
        .dictionary_page_offset
    )
    with open(folder / "Empresas1.parquet", "r+b") as corrupt_file:
        corrupt_file.seek(page_offset)
        corrupt_file.write(bytes(20))

    with Scratch(spark) as scratch:
        contents = leftovers.read_artifacts(
            leftovers.list_artifacts(spark, str(tmp_path)), [COMPANY_LAYOUT], scratch
        )
        actual = contents.records.selectExpr(
            "stem", "line_no", "regexp_extract(record_text, '[0-9]+', 0) AS key"
        )
        assert sorted(to_sorted_tuples(actual)) == [
            *[("Empresas0", int(key), key) for key in keys],
            ("Empresas5", 1, "1"),
        ]
        assert to_sorted_tuples(contents.faults, "stem", "reason") == [
            ("Empresas1", "unreadable"),
            ("Empresas2", "missing_columns"),
            ("Empresas4", "unreadable"),
        ]
