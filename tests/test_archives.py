"""Tests for archive validation, extraction and conversion. The corrupt archives are synthetic."""

import json
import random
import zipfile
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from cartorio import archive_folder, convert_archives
from cartorio.jobs.extract import extract_archives, read_extracted_members
from cartorio.model.layouts import CODE_GROUPS, GROUPS, layout_of
from cartorio.model.tables import PROCESSED_FILES, ZIP_ARCHIVES
from cartorio.queries import archives as queries
from cartorio.queries.operations import download_reuse_check
from cartorio.sinks.scratch import Scratch
from cartorio.sources.archives import (
    _read_records,
    inspect_archives,
    read_archived_records,
    unpack_records,
)
from cartorio.sources.leftovers import inspect_artifacts, list_artifacts
from tests import brute_force
from tests.brute_force import (
    group_and_number,
    is_convertible,
    parsed_archive,
    read_artifact,
    unpack,
)
from tests.support import (
    MARCH,
    assert_same_rows,
    company_record,
    make_df,
    quoted,
    read_rows,
    to_sorted_tuples,
    write_files,
    make_zip_archive,
)


@pytest.fixture(scope="module")
def archives(tables) -> list[dict]:
    return read_rows(tables, ZIP_ARCHIVES)


def get_archive_identity(archive: dict) -> tuple:
    return archive["archive_id"], archive["snapshot_date"], archive["file_name"]


def get_conversion_result(archive: dict) -> tuple[str, int, int, int]:
    if not is_convertible(archive):
        return "failed", 0, 0, 0
    has_key = group_and_number(archive["file_name"])[0] not in CODE_GROUPS
    counts = Counter()
    for _, outcome, fields in parsed_archive(archive):
        counts[
            (
                outcome
                if fields is None
                else (
                    "invalid"
                    if has_key and not (fields[0] or "").strip()
                    else "written"
                )
            )
        ] += 1
    return "done", counts["written"], counts["invalid"], counts["too_long"]


def test_extract_archives(spark, tables, archives):
    expected = []
    for archive in archives:
        reason, members = unpack(archive)
        status = {None: "extracted", "download_failed": "skipped"}.get(reason, "failed")
        expected.append(
            (
                *get_archive_identity(archive),
                status,
                reason,
                [name for name, _ in members],
                sum(len(data) for _, data in members),
            )
        )
    assert_same_rows(queries.extract_archives(spark, tables).collect(), expected)


def test_route_members(spark, tables, archives):
    group_by_keyword = dict(
        zip(
            "EMPRE ESTABEL SOCIO SIMPLES CNAE MOTIV MUNIC NATJU PAIS QUALS".split(),
            GROUPS,
        )
    )
    expected = []
    for archive in archives:
        for member_no, (name, _) in enumerate(unpack(archive)[1], start=1):
            member_group = next(
                (
                    group
                    for keyword, group in group_by_keyword.items()
                    if keyword in name.upper()
                ),
                None,
            )
            archive_group = group_and_number(archive["file_name"])[0]
            expected.append(
                (
                    archive["archive_id"],
                    member_no,
                    name,
                    member_group,
                    archive_group,
                    member_group == archive_group,
                )
            )
    assert_same_rows(queries.route_members(spark, tables).collect(), expected)


def test_read_archived_records(spark, tables, archives):
    expected = []
    for archive in filter(is_convertible, archives):
        parsed = [
            (member, fields)
            for member, _, fields in parsed_archive(archive)
            if fields is not None
        ]
        group = group_and_number(archive["file_name"])[0]
        expected += [
            (archive["archive_id"], record_no, group, *record)
            for record_no, record in enumerate(parsed, start=1)
        ]
    assert_same_rows(queries.read_archived_records(spark, tables).collect(), expected)


def test_convert_archives(spark, tables, archives):
    expected = [
        (*get_archive_identity(archive), *get_conversion_result(archive))
        for archive in archives
    ]
    assert_same_rows(queries.convert_archives(spark, tables).collect(), expected)


def test_convert_with_reuse(spark, tables, archives):
    reusable_row_counts = {
        (file["snapshot_date"], f"{file['stem']}.zip"): len(content[1])
        for file in read_rows(tables, PROCESSED_FILES)
        if file["file_format"] == "parquet" and (content := read_artifact(file))
    }
    expected = []
    for snapshot in {archive["snapshot_date"] for archive in archives}:
        outcomes = {
            archive["file_name"]: get_conversion_result(archive)
            for archive in archives
            if archive["snapshot_date"] == snapshot
        }
        reused = {
            name: ("done", reusable_row_counts[snapshot, name])
            for name in outcomes
            if (snapshot, name) in reusable_row_counts
        }
        outcomes |= reused
        failed = sorted(
            name for name, outcome in outcomes.items() if outcome[0] == "failed"
        )
        rows_written = sum(outcome[1] for outcome in outcomes.values())
        expected.append(
            (
                snapshot,
                len(outcomes),
                len(outcomes) - len(failed),
                len(reused),
                len(failed),
                rows_written,
                failed,
            )
        )
    assert sum(row[3] for row in expected) > 0
    assert_same_rows(queries.convert_with_reuse(spark, tables).collect(), expected)


def test_artifact_row_counts(spark, large_tables):
    expected = []
    for file in read_rows(large_tables, PROCESSED_FILES):
        stats = (False, None, None)
        if content := read_artifact(file):
            layout = layout_of(group_and_number(file["stem"])[0])
            stats = (
                True,
                len(content[1]),
                [name for name in layout.names if name not in content[0]],
            )
        expected.append(
            (
                file["artifact_id"],
                file["snapshot_date"],
                file["stem"],
                file["file_format"],
                *stats,
            )
        )
    assert_same_rows(
        queries.artifact_row_counts(spark, large_tables).collect(), expected
    )


def test_download_reuse_check(spark, large_tables):
    expected = []
    for archive in read_rows(large_tables, ZIP_ARCHIVES):
        listed_bytes = archive["listed_bytes"]
        actual_bytes = None if archive["content"] is None else len(archive["content"])
        size_matches = None not in (listed_bytes, actual_bytes) and 20 * abs(
            actual_bytes - listed_bytes
        ) <= max(listed_bytes, 1)
        is_listable = brute_force.lists_members(archive["content"])
        expected.append(
            (
                archive["archive_id"],
                listed_bytes,
                actual_bytes,
                size_matches,
                is_listable,
                "keep" if size_matches or is_listable else "fetch",
            )
        )
    assert_same_rows(download_reuse_check(spark, large_tables).collect(), expected)


def test_inspect_artifacts_edge_cases(spark):
    contents = {
        ("Cnaes", "csv"): b'codigo,other\n1,"two\nlines"\n\n2,x',
        ("Paises", "csv"): b"descricao,codigo\r\n",
        ("Regimes", "csv"): b"a\n1\n",
        ("Motivos", "csv"): b"",
        ("Simples", "csv"): b"cnpj_basico\n\xe9",
        ("Socios1", "json"): b"{}",
        ("Socios2", "parquet"): b"PAR1",
    }
    files = [
        dict(stem=stem, file_format=file_format, content=content)
        for (stem, file_format), content in contents.items()
    ]
    result_df = inspect_artifacts(make_df(spark, PROCESSED_FILES, files))
    assert to_sorted_tuples(
        result_df.filter("readable"), "stem", "row_count", "missing_columns"
    ) == [
        ("Cnaes", 2, ["descricao"]),
        ("Paises", 0, []),
        ("Regimes", 1, []),
    ]
    assert (
        to_sorted_tuples(
            result_df.filter("NOT readable"), "row_count", "missing_columns"
        )
        == [(None, None)] * 4
    )


def test_corrupt_archives_do_not_fail_the_job(spark):
    rng, corrupted = random.Random(3), []
    for compression in (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    ):
        valid_zip = make_zip_archive(
            {"é": company_record("1"), "b": company_record("2")}, compression
        )
        corrupted += [valid_zip[:pos] for pos in range(0, len(valid_zip), 7)]
        corrupted += [
            valid_zip[:pos] + bytes([rng.randrange(256)]) + valid_zip[pos + 1 :]
            for pos in range(len(valid_zip))
        ]
    rows = [
        dict(file_name=f"Empresas{number}.zip", content=content)
        for number, content in enumerate(corrupted)
    ]
    reason_counts = Counter(
        reason
        for (reason,) in inspect_archives(make_df(spark, ZIP_ARCHIVES, rows))
        .select("reason")
        .collect()
    )
    assert reason_counts.total() == len(corrupted) and reason_counts.keys() == {
        None,
        "corrupt",
    }


def test_bad_checksum_in_later_member_rejects_whole_archive(spark, tmp_path):
    content = make_zip_archive(
        {"a": company_record("1"), "b": company_record("2", "INTACT")},
        zipfile.ZIP_STORED,
    )
    archive_dir = write_files(
        tmp_path, {"2026-03/Empresas0.zip": content.replace(b"INTACT", b"BROKEN")}
    )
    assert read_archived_records(archive_folder(spark, archive_dir)).isEmpty()


def test_oversized_record_is_not_split_or_truncated():
    lines = [company_record("1"), "x" * (257 << 20), company_record("2")]
    content = make_zip_archive({"a": "\n".join(lines)}, zipfile.ZIP_STORED)
    archive = dict(download_status="downloaded", grupo="Empresas")
    *batches, status_row = _read_records(archive, lambda: pa.BufferReader(content))
    assert "reason" not in status_row
    assert [len(batch["bundle"][0].as_buffer()) for batch in batches] == list(
        map(len, lines)
    )


def test_transient_read_error_is_retried_and_not_reported_as_corruption(
    spark, tmp_path, monkeypatch
):
    class FlakyFile:
        def __init__(self, uri: str):
            self._file = pa.OSFile(uri.removeprefix("file://"))
            self.size, self.close = self._file.size, self._file.close

        def read_at(self, size: int, position: int) -> bytes:
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("connection reset")
            return self._file.read_at(size, position)

    monkeypatch.setattr("cartorio.sources.files._open_uri", FlakyFile)
    archives = archive_folder(
        spark,
        write_files(
            tmp_path, {"2026-03/Paises.zip": make_zip_archive({"a": "105;BRASIL"})}
        ),
    )
    with Scratch(spark) as scratch:
        unpacked = unpack_records(archives, scratch)
        assert to_sorted_tuples(unpacked.verdicts, "reason") == [(None,)]
        assert to_sorted_tuples(unpacked.records, "record_text") == [("105;BRASIL",)]


def test_large_archive_has_consecutive_record_numbers(spark, tmp_path):
    lines = [quoted(str(number), "x") if number % 7 else "" for number in range(50_000)]
    members = {"z": "\n".join(lines[:20_000]), "a": "\n".join(lines[20_000:])}
    archive_dir = write_files(
        tmp_path, {"with space 100%/2026-03/Cnaes.zip": make_zip_archive(members)}
    )
    result_df = read_archived_records(archive_folder(spark, archive_dir)).selectExpr(
        "record_no", "int(fields[0])"
    )
    assert to_sorted_tuples(result_df) == list(
        enumerate((number for number in range(50_000) if number % 7), start=1)
    )


def test_extract_preserves_content_and_skips_existing_unless_overwrite(spark, tmp_path):
    def read_members() -> dict[str, str]:
        contents = {}
        for name, _, data in to_sorted_tuples(
            read_extracted_members(spark, output_dir), "member", "block_no", "data"
        ):
            contents[name] = contents.get(name, "") + data.decode("latin-1")
        return contents

    original_members = {"../escape": "ação\r\n" * 100_000, "empty": ""}
    output_dir = str(tmp_path / "out")
    extract_archives(
        archive_folder(
            spark,
            write_files(
                tmp_path / "a",
                {"2026-03/Cnaes.zip": make_zip_archive(original_members)},
            ),
        ),
        output_dir,
    )
    assert read_members() == original_members

    updated_archives = archive_folder(
        spark,
        write_files(
            tmp_path / "b", {"2026-03/Cnaes.zip": make_zip_archive({"new": "1;x"})}
        ),
    )
    assert to_sorted_tuples(
        extract_archives(updated_archives, output_dir), "status", "members"
    ) == [("extracted", ["../escape", "empty"])]
    assert read_members() == original_members
    extract_archives(updated_archives, output_dir, overwrite=True)
    assert read_members() == {"new": "1;x"}


def test_inspect_artifacts_from_directory(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "2026-03/Cnaes.csv": b"codigo,descricao\n1,x\n",
            "2026-03/notes.txt": b"ignored",
        },
    )
    pq.write_table(
        pa.table({"codigo": ["1", "2"]}), tmp_path / "2026-03/Paises.parquet"
    )
    result_df = inspect_artifacts(list_artifacts(spark, str(tmp_path)))
    assert to_sorted_tuples(result_df.drop("artifact_id")) == [
        (MARCH, "Cnaes", "csv", True, 1, []),
        (MARCH, "Paises", "parquet", True, 2, ["descricao"]),
    ]
