"""Test parsing bytes into records and staging them as rows. All malformed input is synthetic."""

import io
import random
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartorio.model import layouts
from cartorio.model.layouts import (
    CODE_LAYOUT,
    COMPANY_LAYOUT,
    ESTABLISHMENT_LAYOUT,
    PARTNER_LAYOUT,
    TAX_OPTION_LAYOUT,
)
from cartorio.model.tables import RAW_RECORDS
from cartorio.operators.parsing import parse_records
from cartorio.operators.staging import get_rejected_records, stage_records
from cartorio.sources import text
from cartorio.sources.tables import read_table
from tests import brute_force
from tests.support import (
    MARCH,
    company_record,
    make_establishment_record,
    make_partner_record,
    physical_plan,
    quoted,
    records,
    to_sorted_tuples,
    write_files,
)


def split(source: str, chunk_bytes: int = 1 << 20) -> list[str]:
    batches = text.split_records(io.BytesIO(source.encode("latin-1")), chunk_bytes)
    return [record for batch in batches for record in batch.to_pylist()]


_fields = st.text('a;"\n\r\0é\x85', max_size=5).map(quoted) | st.text(
    'a"é', max_size=3
).map(lambda suffix: f"a{suffix}")
_records = st.lists(_fields, max_size=4).map(";".join)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(_records, max_size=6), st.sampled_from(["\n", "\r\n"]), st.integers(1, 40)
)
def test_records_are_split_correctly_across_chunk_boundaries(
    expected, line_ending, chunk_bytes
):
    assert (
        split("".join(record + line_ending for record in expected), chunk_bytes)
        == expected
    )


def test_last_record_does_not_require_trailing_newline():
    assert split('a\r\n"b\r\nc"') == ["a", '"b\r\nc"']
    assert split("a\rb\r") == ["a\rb\r"]


def test_unterminated_quote_affects_only_its_own_line():
    assert split('a\n"b;c\nd\ne\n', chunk_bytes=3) == ["a", '"b;c', "d", "e"]


@pytest.mark.parametrize("chunk_bytes", [50_000, 4 << 20, 64 << 20])
def test_multi_megabyte_quoted_field_stays_in_one_record(chunk_bytes):
    long_record = quoted("1", f"{'x' * 1000};{company_record('9')}\n" * 24_000)
    assert split(f"a\n{long_record}\nb", chunk_bytes) == ["a", long_record, "b"]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.text('a;"\n\r', max_size=30), st.integers(1, 10))
def test_splitting_malformed_quotes_is_independent_of_chunk_size(source, chunk_bytes):
    assert split(source, chunk_bytes) == split(source)


def test_rejects_registration_number_shortened_by_nul_removal(spark):
    raw_df = records(
        spark,
        (MARCH, "Estabelecimentos0.zip", [make_establishment_record("1111\x00111")]),
    )
    assert to_sorted_tuples(get_rejected_records(raw_df), "reason") == [("short_key",)]
    assert stage_records(raw_df, ESTABLISHMENT_LAYOUT).isEmpty()


def test_parser_matches_reference_on_random_input(spark):
    rng = random.Random(7)
    tokens = ['"', '"', '""', ";", ";", '";"', "a", "NA", " ", "\n", "\\", "\0", "é"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(8))) for _ in range(5000)]
    parsed = parse_records(records(spark, (MARCH, "Cnaes.zip", texts)), trim=False)
    expected = [
        (record_id, *brute_force.parse_record(record, 2))
        for record_id, record in enumerate(texts, start=1)
    ]
    assert to_sorted_tuples(parsed, "record_id", "outcome", "fields") == expected
    assert {outcome for _, outcome, _ in expected} == {
        "ok",
        "short",
        "too_long",
        "bad_quoting",
        "blank",
    }


def test_long_records_are_parsed_without_truncation(spark):
    value = 'x";\n' * 100_000
    parsed = parse_records(
        records(spark, (MARCH, "Cnaes.zip", [quoted("1", value), ";" * 100_000])),
        trim=False,
    )
    assert to_sorted_tuples(parsed, "outcome", "fields") == [
        ("ok", ["1", value]),
        ("too_long", None),
    ]


def test_company_cleaning(spark):
    texts = [
        quoted(" 123\t", "\xa0A\0B\tC ", "2062", "49", "1234,565", "NULL", "n/a"),
        quoted("1234567890", "x" * 151, "2062", "49", "1.234,56", "NAN", " "),
        "7;UNQUOTED;2062;49",
    ]
    assert to_sorted_tuples(
        stage_records(
            records(spark, (MARCH, "Empresas0.zip", texts)), COMPANY_LAYOUT, keep=[]
        )
    ) == [
        ("00000007", "UNQUOTED", "2062", "49", None, None, None),
        ("00000123", "AB C", "2062", "49", Decimal("1234.57"), "NU", None),
        ("12345678", "x" * 150, "2062", "49", None, None, None),
    ]


def test_establishment_cleaning(spark):
    record = make_establishment_record(
        "123",
        "1",
        "5",
        uf="NULL",
        data_inicio_atividade="230115",
        data_situacao_especial="0",
    )
    (row,) = stage_records(
        records(spark, (MARCH, "Estabelecimentos0.zip", [record])), ESTABLISHMENT_LAYOUT
    ).collect()
    assert (row.cnpj_completo, row.cnpj_basico, row.cnpj_ordem) == (
        "00000123000105",
        "123",
        "1",
    )
    assert (row.uf, row.data_inicio_atividade, row.data_situacao_especial) == (
        None,
        date(23, 1, 15),
        None,
    )


def test_missing_names_and_descriptions_default_to_empty_string(spark):
    raw_df = records(
        spark,
        (MARCH, "Socios0.zip", [make_partner_record("1", "None")]),
        (MARCH, "Paises.zip", ["01"]),
    )
    assert to_sorted_tuples(
        stage_records(raw_df, PARTNER_LAYOUT), "cnpj_basico", "nome_socio_razao_social"
    ) == [("00000001", "")]
    assert to_sorted_tuples(stage_records(raw_df, CODE_LAYOUT, keep=[])) == [
        ("Paises", "01", "")
    ]


def test_rejected_records_have_expected_reasons(spark):
    expected = {
        ("Regimes1.zip", ""): "unknown_group",
        ("Empresas0.zip", '"1";"open'): "bad_quoting",
        ("Empresas0.zip", company_record("1") + ";"): "too_long",
        ("Empresas0.zip", company_record("\xa0")): "blank_key",
        ("Empresas0.zip", company_record("1", name="NULL")): "missing_required",
        (
            "Estabelecimentos0.zip",
            make_establishment_record(unit="00001", digits=""),
        ): "over_width",
        (
            "Estabelecimentos0.zip",
            make_establishment_record(digits="NA"),
        ): "missing_required",
        ("Simples.zip", quoted("1", "SIM")): "over_width",
        ("Motivos.zip", quoted("123", "too wide for this group")): "over_width",
    }
    files = [(MARCH, name, [record]) for name, record in expected]
    raw_df = records(
        spark,
        *files,
        (MARCH, "Cnaes.zip", [quoted("123", "fits this group"), " ", None]),
    )
    assert {
        (row.file_name, row.record_text): row.reason
        for row in get_rejected_records(raw_df).collect()
    } == expected


def test_every_record_is_staged_rejected_or_blank(spark, tables):
    raw_df = read_table(spark, tables, RAW_RECORDS)
    outputs = [
        stage_records(raw_df, layout, keep=["record_id"]) for layout in layouts.LAYOUTS
    ]
    outputs += [
        get_rejected_records(raw_df),
        parse_records(raw_df).filter("outcome = 'blank'"),
    ]
    assert sorted(
        row for df in outputs for row in to_sorted_tuples(df, "record_id")
    ) == to_sorted_tuples(raw_df, "record_id")


def test_staging_uses_one_filtered_scan_and_splits_each_record_once(spark, tables):
    plan = physical_plan(
        stage_records(read_table(spark, tables, RAW_RECORDS), TAX_OPTION_LAYOUT)
    )
    assert "StringStartsWith(file_name,Simples)" in plan
    assert plan.count("regexp_extract_all") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_read_source_folder(spark, tmp_path):
    files = {
        "2026-03/X1.Y0.EMPRECSV": company_record("1", "AÇÃO\r\nLTDA")
        + "\r\n"
        + company_record("2"),
        "2026-03-15/Qualificacoes.csv": quoted("49", "Sócio"),
        "2026-03/read me.txt": "hello",
        "drafts/Empresas1.csv": company_record("3"),
    }
    folder = write_files(
        tmp_path, {name: content.encode("latin-1") for name, content in files.items()}
    )
    parsed = parse_records(text.read_source_folder(spark, folder))
    assert to_sorted_tuples(
        parsed.selectExpr("grupo", "snapshot_date", "line_no", "outcome", "fields[1]")
    ) == [
        ("Empresas", MARCH, 1, "ok", "AÇÃO\r\nLTDA"),
        ("Empresas", MARCH, 2, "ok", "ACME LTDA"),
        ("Qualificacoes", date(2026, 3, 15), 1, "ok", "Sócio"),
        ("read me", MARCH, 1, "unknown_group", None),
    ]


def test_non_multiline_file_is_read_in_parallel_and_preserves_order(
    spark, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", "20000")
    lines = [company_record(str(i), "AÇÃO\x85") for i in range(3000)]
    folder = write_files(
        tmp_path, {"2026-03/Empresas1.csv": "\r\n".join(lines).encode("latin-1")}
    )
    raw_df = text.read_source_folder(spark, folder, multiline=False)
    assert raw_df.rdd.getNumPartitions() > 4
    assert [
        record for _, record in to_sorted_tuples(raw_df, "line_no", "record_text")
    ] == lines
    assert to_sorted_tuples(raw_df.drop("line_no", "record_text").distinct()) == [
        (MARCH, "Empresas1.csv", "Empresas")
    ]


def test_layouts():
    assert [len(layout.fields) for layout in layouts.LAYOUTS] == [7, 30, 11, 7, 2]
    assert len(layouts.GROUPS) == 10
    assert layouts.resolve_groups(["CNAES", "empresas"]) == ("Empresas", "Cnaes")
    with pytest.raises(ValueError, match="regimes"):
        layouts.resolve_groups(["Regimes"])
    with pytest.raises(ValueError, match="Regimes"):
        layouts.layout_of("Regimes")
