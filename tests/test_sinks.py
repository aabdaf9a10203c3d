"""Tests for versioned tables, scratch storage and file output."""

import json
import random
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from cartorio.model.tables import Table
from cartorio.session import new_scratch_path, run_in_parallel, shared_folder
from cartorio.sinks import versioned
from cartorio.sinks.folder import Folder
from cartorio.sinks.formats import read_files, resolve_backend, write_files
from cartorio.sinks.scratch import Scratch
from cartorio.sinks.versioned import (
    ConcurrentWriteError,
    MissingColumnsError,
    StreamBatch,
    VersionedTable,
)
from tests.support import make_df, records, to_sorted_tuples, write_table

NOTES = Table(
    "notes",
    dict(id="bigint", topic="string", text="string"),
    partition_by="topic",
    serial="id",
)


@pytest.fixture
def open_notes(spark, tmp_path):
    return lambda table=NOTES: VersionedTable(spark, str(tmp_path / "notes"), table)


def make_notes_df(spark, *pairs: str):
    """Build a notes DataFrame from ``topic:text`` strings."""
    return make_df(
        spark, NOTES, [dict(zip(("topic", "text"), pair.split(":"))) for pair in pairs]
    )


def test_failed_write_preserves_previous_version(spark, open_notes):
    table = open_notes()
    table.update(lambda _: make_notes_df(spark, "a:kept"))
    with pytest.raises(Exception, match="boom"):
        table.update(lambda df: df.withColumn("text", F.raise_error("boom")))
    assert to_sorted_tuples(open_notes().read(), "topic", "text") == [("a", "kept")]


def test_reads_are_snapshot_isolated_and_unused_folders_are_listed(spark, open_notes):
    table = open_notes()
    table.update(lambda _: make_notes_df(spark, "a:old"))
    snapshot_df, (old_folder,) = table.read(), table.version.folders
    table.update(lambda df: df.withColumn("text", F.lit("new")))
    assert (
        to_sorted_tuples(snapshot_df, "text"),
        to_sorted_tuples(table.read(), "text"),
    ) == ([("old",)], [("new",)])
    assert table.unused_folders() == [f"{table.path}/{old_folder}"]


def test_concurrent_write_is_rejected(spark, open_notes):
    first_writer = open_notes()
    second_writer = open_notes()
    first_writer.append(make_notes_df(spark, "a:first"))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(make_notes_df(spark, "a:second"))
    assert to_sorted_tuples(open_notes().read(), "text") == [("first",)]


def test_insert_rewrites_only_affected_partitions_and_never_reuses_ids(
    spark, open_notes
):
    table = open_notes()
    table.update(lambda _: make_notes_df(spark, "a:stays", "b:goes"))
    (unaffected_folder, _), old_ids = table.version.folders, to_sorted_tuples(
        table.read(), "id"
    )
    table.insert(
        make_notes_df(spark, "b:new"),
        survivors=lambda existing_df, new_df: existing_df.limit(0),
    )
    assert to_sorted_tuples(table.read(), "topic", "text") == [
        ("a", "stays"),
        ("b", "new"),
    ]
    assert unaffected_folder in table.version.folders
    assert to_sorted_tuples(table.read().filter("text = 'new'"), "id")[0] > max(old_ids)


def test_task_retries_do_not_duplicate_rows_or_ids(spark, open_notes):
    def fail_on_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() % 2
        ):
            raise OSError("executor lost")

    df = spark.range(0, 4000, numPartitions=4).selectExpr(
        "'a' AS topic", "string(id) AS text"
    )
    table = open_notes()
    table.append(df.mapInArrow(fail_on_first_attempt, df.schema))
    table.append(make_notes_df(spark, "a:later"))
    rows = table.read().collect()
    assert (
        len(rows)
        == len({row.id for row in rows})
        == len({row.text for row in rows})
        == 4001
    )


def test_replayed_batch_is_ignored_even_after_compaction(spark, open_notes):
    table = open_notes()
    table.append(make_notes_df(spark, "a:once"), StreamBatch("one", 0))
    table.compact()
    table = open_notes()
    table.append(make_notes_df(spark, "a:once"), StreamBatch("one", 0))
    table.append(make_notes_df(spark, "a:other"), StreamBatch("another", 0))
    assert to_sorted_tuples(table.read(), "text") == [("once",), ("other",)]


def test_small_appends_are_compacted_without_rewriting_large_table(
    spark, open_notes, monkeypatch
):
    monkeypatch.setattr(versioned, "_APPENDS_PER_PACK", 2)
    table = open_notes()
    table.update(
        lambda _: spark.range(5000).selectExpr("'a' AS topic", "uuid() AS text")
    )
    base_folders = table.version.folders
    for note in ("a:1", "a:2", "a:3"):
        table.append(make_notes_df(spark, note))
        table.compact_if_worthwhile()
    assert table.version.folders == base_folders and len(table.version.appended) == 1
    assert table.read().count() == table.read().select("id").distinct().count() == 5003


def test_exactly_one_concurrent_writer_creates_version_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    for version in range(60):
        created = run_in_parallel(
            spark,
            *[
                partial(folder.create_text, f"versions/{version}", str(writer))
                for writer in range(4)
            ],
        )
        assert sum(created) == 1 and folder.read_text(f"versions/{version}") == str(
            created.index(True)
        )


def test_schema_mismatch_error_lists_missing_columns(spark, open_notes, tmp_path):
    id_only_table = Table("notes", dict(id="bigint"))
    with pytest.raises(MissingColumnsError, match="topic, text"):
        open_notes().create(
            adopt=f"{write_table(tmp_path / 'seed', id_only_table, [dict(id=1)])}/notes.parquet"
        )
    open_notes(id_only_table).create()
    with pytest.raises(MissingColumnsError, match="topic, text"):
        open_notes().create()


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    retained_df = Scratch(spark).keep(spark.range(3))
    with Scratch(spark) as scratch:
        scratch_file = Path(
            scratch.keep(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert (
            scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scratch_file.exists()
        )
    assert not scratch_file.exists() and retained_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="spark://cluster.example:7077", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_parallel_actions_all_finish_before_an_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_resolve_backend_ignores_case_and_rejects_unsupported_formats():
    assert (resolve_backend("CSV"), resolve_backend("Parquet")) == ("csv", "parquet")
    with pytest.raises(ValueError, match="json"):
        resolve_backend("json")


@pytest.mark.parametrize("backend", ["csv", "parquet"])
def test_file_round_trip_preserves_special_characters(spark, backend):
    rng = random.Random(5)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        '\\"',
        "\n",
        "\r",
        "\r\n",
        "\0",
        "\t",
        " ",
        "#",
        "é",
        "NA",
        "\\N",
        "a",
    ]
    columns = {
        name: ["".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(3000)]
        for name in "abc"
    }
    df = spark.createDataFrame(pa.table(columns))
    path = new_scratch_path(spark, "trip")
    write_files(df, path, backend)
    assert to_sorted_tuples(
        read_files(spark, path, backend, dict(df.dtypes))
    ) == to_sorted_tuples(df)
