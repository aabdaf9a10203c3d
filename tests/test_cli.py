"""Tests for the CLI. The archives are synthetic, and one is intentionally empty."""

import json

import pytest

from cartorio.cli import main
from tests.support import (
    company_record,
    make_establishment_record,
    quoted,
    write_files,
    make_zip_archive,
)


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its exit code and parsed JSON output."""

    def run_command(*arguments: str) -> tuple[int, list[dict]]:
        return main(arguments, spark), [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_command


@pytest.fixture
def archives(tmp_path) -> tuple[str, str]:
    files = {
        "2026-03/Estabelecimentos0.zip": make_zip_archive(
            {"a": make_establishment_record(uf="SP", municipio="7107")}
        ),
        "2026-03/Municipios.zip": make_zip_archive({"a": quoted("7107", "SÃO PAULO")}),
        "2026-03/Simples.zip": b"",
    }
    return "--archives", write_files(tmp_path / "archives", files)


def test_end_to_end_workflow(run, archives, tmp_path):
    registry_args = "--registry", str(tmp_path / "registry")
    exit_code, (sync_result,) = run(
        "sync", *registry_args, *archives, "--snapshot", "2026-03"
    )
    assert (exit_code, sync_result["snapshot_date"], sync_result["status"]) == (
        1,
        "2026-03-01",
        "FALHA",
    )
    assert sorted(file["file_status"] for file in run("status", *registry_args)[1]) == [
        "FALHA",
        "SUCESSO",
        "SUCESSO",
    ]
    exit_code, checks = run("check", *registry_args)
    assert (
        exit_code,
        [check["check_name"] for check in checks if not check["passed"]],
    ) == (1, ["company_name"])

    companies = f"{company_record('11111111')}\n{company_record('')}"
    source_dir = write_files(
        tmp_path / "sources", {"2026-03/X1.EMPRECSV": companies.encode()}
    )
    assert run("load", *registry_args, "--sources", source_dir)[0] == 0
    assert run("check", *registry_args)[0] == 0
    assert run("sql", *registry_args, "SELECT reason FROM quarantine") == (
        0,
        [{"reason": "blank_key"}],
    )

    statement = "SELECT razao_social, municipio_descricao FROM vw_empresas_completo WHERE uf = :uf"
    expected = [{"razao_social": "ACME LTDA", "municipio_descricao": "SÃO PAULO"}]
    assert run("sql", *registry_args, statement, "--param", "uf", "SP") == (0, expected)
    assert run("sql", *registry_args, statement, "--param", "uf", "' OR ''='") == (
        0,
        [],
    )
    assert [
        total["uf"]
        for total in run("export", *registry_args, "--out", str(tmp_path / "export"))[1]
    ] == ["SP"]


@pytest.mark.parametrize(
    "command, target",
    [("extract", "--out"), ("convert", "--out"), ("watch", "--registry")],
)
def test_corrupt_archive_is_reported_and_fails_the_command(
    run, archives, tmp_path, command, target
):
    exit_code, (output,) = run(command, *archives, target, str(tmp_path / "target"))
    assert exit_code == 1 and "Simples.zip" in json.dumps(output)


@pytest.mark.parametrize(
    "arguments",
    [
        ["status"],
        ["init", "--seed", "no-such-folder"],
        ["sync", "--groups", "Regimes"],
        ["sync", "--snapshot", "2020-01"],
        ["sync", "--snapshot", "March"],
    ],
    ids=" ".join,
)
def test_invalid_usage_exits_with_code_2(run, archives, tmp_path, arguments):
    with pytest.raises(SystemExit, match="2"):
        run(
            *arguments,
            "--registry",
            str(tmp_path / "registry"),
            *(archives if "sync" in arguments else ()),
        )
