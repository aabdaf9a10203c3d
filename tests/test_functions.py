"""Test the column functions against expected input/output pairs."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartorio.functions import codes, dates, names, numbers, text

CASES = {
    text.strip: {
        " a b\t\xa0": "a b",
        "\u2003\u3000x\u2028\x85": "x",
        "\0a\0": "\0a\0",
        " \n": "",
        None: None,
    },
    text.has_outer_white_space: {
        "\xa0a": True,
        "a\nb\u2028": True,
        "a b": False,
        "": False,
    },
    text.is_blank: {None: True, "": True, " \t\xa0\n": True, "\0": False, " a ": False},
    text.empty_to_null: {"": None, " ": " ", None: None},
    text.is_null_word: {
        "nan": True,
        "<NA>": True,
        "N/A": True,
        "Null": True,
        "Nan": False,
        "Empresa SA": False,
    },
    text.scrub_control_characters: {
        "abc\0def": "abcdef",
        "a\tb\r\nc": "a b  c",
        "a\\b": "a\\b",
    },
    text.has_control_characters: {"a\0": True, "a\rb": True, "a\xa0": False},
    dates.format_compact_date: {
        "20230115": "2023-01-15",
        "00000000": "0000-00-00",
        "20231345": "2023-13-45",
        "00": "0000-00-00",
        **dict.fromkeys(
            ["0", "", None, "2023-01-15", "202301150", "20230115\n", "２０２３"], ""
        ),
    },
    dates.compact_date: {
        "20230115": date(2023, 1, 15),
        "230115": date(23, 1, 15),
        "10101": date(1, 1, 1),
        "15821010": date(1582, 10, 10),
        **dict.fromkeys(
            [
                "0",
                "00000000",
                "00001231",
                "20231345",
                "19000229",
                "2023-01-15",
                "",
                None,
            ]
        ),
    },
    dates.iso_date: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(["0000-01-01", "2023-02-29", "2023", "2023-1-5"]),
    },
    dates.compact_or_iso_date: {
        "20230115": date(2023, 1, 15),
        "2023-01-15": date(2023, 1, 15),
        "15/01/2023": None,
    },
    dates.snapshot_date_of: {
        "2026-04": date(2026, 4, 1),
        "2026-04-15": date(2026, 4, 15),
        "2022-13": None,
        "x": None,
    },
    dates.listing_time: {
        "Thu, 01 Jan 2026 00:00:00 GMT": datetime(2026, 1, 1),
        "Sun, 08 Mar 2026 02:30:00 GMT": datetime(2026, 3, 8, 2, 30),
        " 2026-04-15 10:30\xa0": datetime(2026, 4, 15, 10, 30),
        "2026-04-15T10:30": datetime(2026, 4, 15, 10, 30),
        **dict.fromkeys(
            [
                "2026-02-30 10:00",
                "2026-04-15 24:00",
                "2026-04-15T10:30:00Z",
                "not-a-date",
                "",
                None,
            ]
        ),
        "Mon, 30 Feb 2026 00:00:00 GMT": None,
    },
    numbers.amount: {
        "1234,56": Decimal("1234.56"),
        "1000": Decimal(1000),
        "0.005": Decimal("0.01"),
        "-0,005": Decimal("-0.01"),
        "9999999999999999,99": Decimal("9999999999999999.99"),
        **dict.fromkeys(
            ["1.234,56", "R$ 1,00", "nan", "1e3", "1" + "0" * 16, "", None]
        ),
    },
    numbers.whole_number: {
        " 12\n": 12,
        "-3": -3,
        "1.5": None,
        "9" * 20: None,
        "unknown": None,
    },
    numbers.listed_size: {
        "486M": 486 << 20,
        "2G": 2 << 30,
        "512k": 512 << 10,
        " 1024 ": 1024,
        "1.5 M": 3 << 19,
        "2.8K": 2867,
        **dict.fromkeys(["", "-", "abc", "1.2.3K", "5T", "9" * 18 + "G", None]),
    },
    names.file_group: {
        "Empresas10.zip": "Empresas",
        "Empresas.zip": "Empresas",
        "Socios3": "Socios",
        "Simples.zip": "Simples",
        "Simples2.zip": "Simples2",
        "empresas1.zip": "empresas1",
        "Socios1.ZIP": "Socios1.ZIP",
    },
    names.file_number: {
        "Empresas3.zip": 3,
        "Estabelecimentos010.zip": 10,
        "Simples.zip": None,
        "Simples2.zip": None,
    },
    names.last_segment: {"/dav/2026-04//": "2026-04", "a.zip": "a.zip", "/": ""},
    names.percent_decode: {
        "Relat%C3%B3rio%20a+b": "Relatório a+b",
        "100%": "100%",
        "%zz%41": "%zzA",
        "%FF": "\ufffd",
    },
    names.member_group: {
        "X1.Y0.EMPRECSV": "Empresas",
        "x1.estabele": "Estabelecimentos",
        "X1.SOCIOCSV.POR_EMPRESA": "Empresas",
        "empresas/X1.NATJUCSV": "Naturezas",
        "X1.QUALSCSV": "Qualificacoes",
        "lote_1.csv": None,
    },
    codes.format_registration_number: {
        "00123456000191": "00.123.456/0001-91",
        "123": "12.3./-",
    },
    codes.status_label: {"02": "Ativa", "08": "Baixada", "2": "2", None: None},
    codes.size_label: {"00": "Não Informado", "07": "07", None: None},
    codes.unit_type_label: {
        "1": "Matriz",
        "2": "Filial",
        "3": "Desconhecido",
        None: "Desconhecido",
    },
}


def evaluate(spark, expression, **columns: list) -> list:
    return [
        value
        for (value,) in spark.createDataFrame(pa.table(columns))
        .select(expression)
        .collect()
    ]


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_single_column_function_returns_expected_values(spark, function):
    cases = CASES[function]
    assert (
        dict(zip(cases, evaluate(spark, function(F.col("value")), value=list(cases))))
        == cases
    )


def test_zero_pad_does_not_truncate(spark):
    padded = evaluate(
        spark, text.zero_pad(F.col("key"), 4), key=["1", "", "12345", None]
    )
    assert padded == ["0001", "0000", "12345", None]


def test_registration_number_pads_each_part(spark):
    registration_number = codes.build_registration_number(
        F.col("company"), F.col("unit"), F.col("digits")
    )
    assert evaluate(
        spark,
        registration_number,
        company=["123", "1"],
        unit=["1", None],
        digits=["5", "5"],
    ) == [
        "00000123000105",
        None,
    ]


def test_size_tolerance_is_five_percent_of_listed_size(spark):
    actual = [1000, 1000, 1050, 1051, 500, 1000, None, 0, 1]
    listed = [1000, 1040, 1000, 1000, 1000, None, 1000, 0, 0]
    results = evaluate(
        spark,
        numbers.sizes_within_tolerance(F.col("actual"), F.col("listed")),
        actual=actual,
        listed=listed,
    )
    assert results == [True, True, True, False, False, False, False, True, False]


def test_timestamp_functions_ignore_daylight_saving(spark):
    timestamps = dict(
        start=[datetime(2026, 3, 8, 1, 30)],
        end=[datetime(2026, 3, 8, 2, 30, 0, 250_000)],
    )
    df = spark.createDataFrame(
        pa.table(timestamps), "start timestamp_ntz, end timestamp_ntz"
    )
    result = df.select(
        dates.seconds_between(F.col("start"), F.col("end")),
        dates.truncate_to_hour(F.col("end")),
    )
    assert tuple(result.first()) == (Decimal("3600.25"), datetime(2026, 3, 8, 2))
