"""Small tables of edge-case values. All data is synthetic, and the text is intentionally corrupted."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from cartorio.model.layouts import (
    AMOUNT,
    CODE_GROUPS,
    DATE,
    GROUPS,
    NUMBERED_GROUPS,
    Field,
    get_fields,
)
from cartorio.model.tables import (
    CODES,
    COMPANIES,
    DOWNLOAD_EVENTS,
    ESTABLISHMENTS,
    PARTNERS,
    RAW_RECORDS,
    RUN_FILES,
    RUNS,
    TAX_OPTIONS,
    ZIP_ARCHIVES,
)
from tests.support import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MARCH,
    NOON,
    quoted,
    make_record_rows,
    write_table,
)

_SNAPSHOTS = [JANUARY, FEBRUARY, MARCH, APRIL]
_KEYS = [f"{number:08d}" for number in range(1, 25)]
_EDGE_CASE_KEYS = ["1", "0000002", "ABC", "99999999", ""]
_CODES = ["01", "02", "08", "2", "1", "62", "", "xx", None]
_DATES = [
    date(1, 1, 1),
    date(1582, 10, 10),
    date(2020, 2, 29),
    date(2020, 2, 1),
    date(9999, 12, 31),
    None,
]
# Two of these straddle the start of the daylight saving time gap in the test session's time zone.
_TIMESTAMPS = [
    datetime(2026, 3, 8, 1, 59, 59, 500_000),
    datetime(2026, 3, 8, 2, 30),
    NOON,
    NOON + timedelta(seconds=0.25),
]

_EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        "\t\xa0",
        "NA",
        "NULL",
        "null ",
        "Nan",
        "nanny",
        "N/A",
        "<NA>",
        "N\0A",
        "\0",
        "a\tb\r\nc",
        "\\N",
    ),
    *(
        '"',
        'say "hi"',
        "a;b",
        '";"',
        "\u2003wide\u3000",
        "ação",
        "\U0001f600" * 3,
        "x" * 300,
        " 7 ",
        "1\0",
        "S",
        "sn",
    ),
]
_EDGE_CASE_DATE_STRINGS = [
    "",
    "0",
    "00",
    "00000000",
    "20231345",
    "20230229",
    "230115",
    "10101",
    "1231",
    "2023-01-15",
    " 20240229 ",
    "NA",
]
_EDGE_CASE_AMOUNTS = [
    "",
    "1.234,56",
    "0,005",
    "-0,005",
    "+7",
    ",5",
    "5,",
    "1e3",
    "nan",
    "9" * 16 + ",994",
    "9" * 16 + ",995",
]


def write_edge_case_tables(tables_dir: Path, seed: int = 1) -> str:
    """Write edge-case data for every SQL-readable table to ``tables_dir`` and return its path."""
    rng = random.Random(seed)

    def generate_rows(base_rows: list[dict], **choices: list) -> list[dict]:
        return [
            {name: rng.choice(values) for name, values in choices.items()} | row
            for row in base_rows
        ]

    def generate_id_rows(id_column: str, count: int) -> list[dict]:
        return [
            {id_column: row_id} for row_id in rng.sample(range(1, 2 * count), count)
        ]

    load_metadata = dict(snapshot_date=_SNAPSHOTS, data_carga=[NOON])
    cnpjs = [f"{key}{unit:04d}01" for key in _KEYS for unit in (1, 2, 3)] + [
        "123",
        "ABCDEFGHIJKLMN",
        "88986217000100",
    ]
    run_statuses = ["EM_EXECUCAO", "EM_EXECUCAO", "FALHA", "CANCELADO", "sucesso"]
    file_names = ["Estabelecimentos2.zip", "Empresas2.zip", "Ünïcode.zip", ""]
    events = generate_rows(
        generate_id_rows("event_id", 60),
        snapshot_date=_SNAPSHOTS,
        nome_arquivo=file_names,
        grupo_arquivo=["Empresas", "Socios"],
        status=["BAIXADO", "FALHA", "BAIXANDO"],
        tamanho_bytes=[None, 0, 5 << 30],
        caminho_local=[None, "", "/data/a.zip"],
        duration_seconds=[None, 0.0, -1.0, 2.5, float("nan"), float("inf")],
        erro_mensagem=[None, "", "é" * 2100],
        event_time=_TIMESTAMPS,
    )
    rows_by_table = {
        COMPANIES: generate_rows(
            [{"cnpj_basico": key} for key in [*_KEYS[:20], "ABC"]],
            razao_social=["", " ", 'A, "B"\r\nC', "AÇÃO"],
            natureza_juridica=_CODES[:-1],
            qualificacao_responsavel=_CODES[:-1],
            capital_social=[None, Decimal(0), Decimal("9999999999999999.99")],
            porte_empresa=_CODES,
            **load_metadata,
        ),
        ESTABLISHMENTS: generate_rows(
            [
                {"cnpj_completo": cnpj, "cnpj_ordem": cnpj[8:12], "cnpj_dv": cnpj[12:]}
                for cnpj in cnpjs
            ],
            cnpj_basico=_KEYS + _EDGE_CASE_KEYS + _KEYS[:1] * 15,
            identificador_matriz_filial=["1", "1", "2", "3", None],
            situacao_cadastral=_CODES + ["02"] * 8,
            data_situacao_cadastral=_DATES,
            data_inicio_atividade=_DATES,
            cnae_fiscal_secundaria=[None, "", ",", " 01 , 01,,62", "02,\t08", "xx "],
            uf=["SP", "SP", "sp", "", None, "a/", "%2", " ", "1", "é+"],
            **dict.fromkeys(
                ["motivo_situacao_cadastral", "pais", "cnae_fiscal", "municipio"],
                _CODES,
            ),
            **load_metadata,
        ),
        PARTNERS: generate_rows(
            generate_id_rows("id_socio", 200),
            cnpj_basico=_KEYS + _EDGE_CASE_KEYS + _KEYS[:1] * 15,
            identificador_socio=["1", "1", "2", "3"],
            nome_socio_razao_social=["", "ANA", "Ana"],
            cnpj_cpf_socio=[None, "***123456**", "", *cnpjs[::7]],
            qualificacao_socio=_CODES[:-1],
            data_entrada_sociedade=_DATES,
            pais=_CODES,
            qualificacao_representante_legal=_CODES,
            **load_metadata,
        ),
        TAX_OPTIONS: generate_rows(
            [{"cnpj_basico": key} for key in _KEYS[::2] + _EDGE_CASE_KEYS],
            **dict.fromkeys(["opcao_pelo_simples", "opcao_mei"], ["S", "s", "N", None]),
            **load_metadata,
        ),
        CODES: generate_rows(
            [
                {"grupo": group, "codigo": code}
                for group in (*CODE_GROUPS, "cnaes")
                for code in ("01", "2", "62", "")
            ],
            descricao=["", "São Paulo", "Outros"],
            **load_metadata,
        ),
        RUNS: generate_rows(
            [
                *generate_id_rows("id_execucao", 30),
                {"id_execucao": 60, "status": "SUCESSO", "snapshot_date": MARCH},
            ],
            snapshot_date=[*_SNAPSHOTS, date(2026, 4, 15)],
            status=run_statuses,
            data_inicio_execucao=[
                *_TIMESTAMPS,
                datetime(1900, 1, 1),
                datetime(2026, 9, 1, 0, 0, 2, 500_000),
            ],
            data_fim_execucao=[None, *_TIMESTAMPS],
            duracao_segundos=[None, 3],
            erro_mensagem=[None, "boom"],
        ),
        RUN_FILES: generate_rows(
            generate_id_rows("id_arquivo", 60),
            id_execucao=[*range(1, 70), *[60] * 20],
            grupo_arquivo=["Empresas", "Socios", "Cnaes"],
            nome_arquivo=file_names,
            status=["SUCESSO", "SUCESSO", "FALHA", "PENDENTE", "falha"],
            data_inicio=[None, *_TIMESTAMPS],
            data_fim=[None, *_TIMESTAMPS],
            total_registros=[None, 0, 7, 3_000_000],
            registros_invalidos=[None, 2],
        ),
        DOWNLOAD_EVENTS: events + events[:20],
        ZIP_ARCHIVES: generate_rows(
            [
                {"archive_id": archive_id, "file_name": f"Empresas{archive_id}.zip"}
                for archive_id in range(6)
            ],
            snapshot_date=[MARCH, APRIL, date(2026, 5, 1)],
            download_status=["failed"],
            arrived_at=[NOON],
        ),
        RAW_RECORDS: [
            row | {"arrived_at": rng.choice(_TIMESTAMPS)}
            for row in _generate_edge_case_records(rng)
        ],
    }
    for table, table_rows in rows_by_table.items():
        write_table(tables_dir, table, table_rows)
    return str(tables_dir)


def _generate_edge_case_records(rng: random.Random) -> list[dict]:
    def make_valid_value(field: Field) -> str:
        if field.name == "cnpj_basico":
            return rng.choice(_KEYS + _KEYS[:1] * 12)
        return {DATE: "20200229", AMOUNT: "12,50"}.get(field.type) or "1".zfill(
            min(field.width, 4)
        )

    def make_edge_case_value(field: Field) -> str:
        return rng.choice(
            {DATE: _EDGE_CASE_DATE_STRINGS, AMOUNT: _EDGE_CASE_AMOUNTS}.get(
                field.type, _EDGE_CASE_STRINGS + _EDGE_CASE_KEYS
            )
        )

    def make_record(group: str) -> str | None:
        fields = get_fields(group)
        edge_case_rate = rng.choice([0, 1 / len(fields), 0.4])
        values = [
            (
                make_edge_case_value(field)
                if rng.random() < edge_case_rate
                else make_valid_value(field)
            )
            for field in fields
        ]
        text = quoted(*values)
        malformed_records = [
            None,
            "",
            " \xa0",
            ";".join(values),
            text + ";",
            text[:-1],
            text + "x",
            quoted(*values[: len(values) // 2]),
        ]
        return rng.choice(malformed_records) if rng.random() < 0.2 else text

    group_by_file_name = {
        f"{group}{number}.zip": group for group in NUMBERED_GROUPS for number in (2, 10)
    }
    group_by_file_name |= {
        f"{group}.zip": group for group in GROUPS if group not in NUMBERED_GROUPS
    }
    files = [
        (
            snapshot,
            name,
            [make_record(group) for _ in range(10 * min(len(get_fields(group)), 12))],
        )
        for snapshot in (JANUARY, MARCH)
        for name, group in group_by_file_name.items()
    ]
    misnamed_files = [
        (MARCH, name, [make_record("Empresas"), None])
        for name in ("Simples1.zip", "empresas1.zip", "a b/c=%é.zip", "")
    ]
    return make_record_rows(
        *files, *misnamed_files, (APRIL, "Estabelecimentos0.zip", ['"unclosed'])
    )
