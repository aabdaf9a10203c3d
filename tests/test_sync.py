"""End-to-end sync and restart tests. The archives are synthetic, and some are intentionally corrupted."""

import zipfile
from datetime import date

import pyarrow as pa
import pytest

from cartorio import Registry, load_records, read_source_folder
from cartorio.jobs.catalog import publish_to_catalog
from cartorio.model.layouts import (
    GROUPS,
    LAYOUTS,
    PARTNER_LAYOUT,
    TAX_OPTION_LAYOUT,
    layout_of,
)
from cartorio.model.tables import (
    DOWNLOADS,
    PARTNERS,
    RUNS,
    TAX_OPTIONS,
    ZIP_ARCHIVES,
)
from cartorio.plans.runs import run_status
from cartorio.queries import syncing
from cartorio.queries.equivalents import equivalent_sql
from tests.support import (
    MARCH,
    assert_same_rows,
    make_partner_record,
    read_rows,
    records,
    to_sorted_tuples,
    run_sql,
)


@pytest.fixture(scope="module")
def loaded_before(tables) -> dict[tuple, int]:
    return {
        row[:2]: row[2] for row in run_sql(tables, equivalent_sql("loaded_files"))[1]
    }


@pytest.fixture(scope="module")
def skipped(tables) -> set[date]:
    return {
        run["snapshot_date"]
        for run in read_rows(tables, RUNS)
        if run["status"] in ("SUCESSO", "EM_EXECUCAO")
    }


@pytest.fixture(scope="module")
def pending(tables, loaded_before, skipped) -> list[dict]:
    archives = [
        archive
        for archive in read_rows(tables, ZIP_ARCHIVES)
        if archive["snapshot_date"] not in skipped
    ]
    return [
        archive
        for archive in archives
        if (archive["snapshot_date"], archive["file_name"]) not in loaded_before
    ]


def compute_load_metrics(tables_dir: str, raw_records: pa.Table) -> dict[tuple, tuple]:
    """Return each file's distinct key count, plus its row and non-null value counts after deduplication."""
    metrics = {}
    for layout, entity in zip(
        LAYOUTS, ("companies", "establishments", "partners", "tax_options", "codes")
    ):
        key_columns = ", ".join(layout.key or ["record_id"])
        non_null_count_expr = " + ".join(
            f"({name} IS NOT NULL)::int" for name in layout.names
        )
        newest_first = "snapshot_date DESC, file_name DESC, line_no DESC"
        query = f"""
            SELECT snapshot_date, file_name, count(DISTINCT ({key_columns})), count_if(stays), sum(if(stays, {non_null_count_expr}, 0))
            FROM (
                SELECT *, row_number() OVER (PARTITION BY {key_columns} ORDER BY {newest_first}) = 1 AS stays
                FROM ({equivalent_sql(f"staged_{entity}")})
            ) GROUP BY ALL
        """
        metrics |= {
            row[:2]: row[2:]
            for row in run_sql(tables_dir, query, raw_records=raw_records)[1]
        }
    return metrics


def test_init_registry(spark, tables):
    table_names = "empresas estabelecimentos socios simples controle_sincronizacao controle_arquivos".split()
    queries = {name: f"FROM {name}" for name in table_names} | {
        "vw_empresas_completo": equivalent_sql("establishment_view")
    }
    for group in "Cnaes Motivos Municipios Naturezas Paises Qualificacoes".split():
        queries[group.lower()] = (
            f"SELECT * EXCLUDE (grupo) FROM codigos WHERE grupo = '{group}'"
        )
    results = {name: run_sql(tables, query) for name, query in queries.items()}
    expected = [(name, columns, len(rows)) for name, (columns, rows) in results.items()]
    assert_same_rows(
        syncing.init_registry(spark, tables).collect(),
        [*expected, (DOWNLOADS.name, list(DOWNLOADS.columns), 0)],
    )


def test_create_tables_is_idempotent(spark, tables, tmp_path):
    Registry(spark, str(tmp_path), seed=tables).create_tables(copy_seed=True)
    files = set(tmp_path.rglob("*"))
    Registry(spark, str(tmp_path), seed=tables).create_tables(copy_seed=True)
    assert set(tmp_path.rglob("*")) == files
    assert all(
        str(tmp_path) in file
        for file in Registry(spark, str(tmp_path)).read(PARTNERS).inputFiles()
    )


def test_published_catalog_matches_registry_before_and_after_load(
    spark, tables, tmp_path
):
    registry = Registry(spark, str(tmp_path), seed=tables)
    publish_to_catalog(registry, "published")
    assert to_sorted_tuples(
        spark.table("published.vw_empresas_completo")
    ) == to_sorted_tuples(registry.wide_view())

    raw_records = records(
        spark,
        (MARCH, "Socios0.zip", [make_partner_record("1")]),
        (MARCH, "Simples.zip", ["1;S"]),
    )
    load_records(registry, raw_records, PARTNER_LAYOUT)
    load_records(registry, raw_records, TAX_OPTION_LAYOUT)
    publish_to_catalog(registry, "published")
    for table in (PARTNERS, TAX_OPTIONS, DOWNLOADS):
        assert to_sorted_tuples(
            spark.table(f"published.{table.name}"), *table.columns
        ) == to_sorted_tuples(registry.read(table))
    assert ("num_nulls", "0") in to_sorted_tuples(
        spark.sql("DESCRIBE EXTENDED published.simples cnpj_basico")
    )
