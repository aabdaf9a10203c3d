"""Command-line interface. Prints JSON lines; exits with 1 if a file or check failed, and 2 on a usage error."""

import argparse
import json
import logging
from collections.abc import Iterable, Sequence
from dataclasses import asdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartorio.functions.dates import timestamp_ntz_literal
from cartorio.jobs.catalog import publish_to_catalog
from cartorio.jobs.convert import build_conversion_report, convert_archives
from cartorio.jobs.extract import extract_archives
from cartorio.jobs.load import load_records
from cartorio.jobs.processed_files import ProcessedFiles
from cartorio.jobs.publish import export_by_state
from cartorio.jobs.sync import SnapshotNotFoundError, sync
from cartorio.model.layouts import CODE_GROUPS, GROUPS, get_layouts, resolve_groups
from cartorio.model.tables import (
    COMPANIES,
    ESTABLISHMENTS,
    FILE_RECEIPTS,
    RUN_FILES,
    RUNS,
    TAX_OPTIONS,
)
from cartorio.operators.parsing import filter_by_groups
from cartorio.plans.discovery import published_archives
from cartorio.plans.runs import run_status
from cartorio.plans.table_quality import view_quality_gate
from cartorio.registry import Registry
from cartorio.session import build_session, utc_now
from cartorio.sinks.exports import get_latest_export_path
from cartorio.sinks.formats import PARQUET
from cartorio.sinks.scratch import Scratch
from cartorio.sources.archives import archive_folder
from cartorio.sources.leftovers import list_artifacts
from cartorio.sources.text import read_source_folder
from cartorio.streaming.ingest import watch_folder

Arguments = argparse.Namespace


def _init(spark: SparkSession, args: Arguments) -> bool:
    """Create missing registry tables and validate the schemas of existing ones."""
    Registry(spark, args.registry, args.seed).create_tables(copy_seed=True)
    return True


def _sync(spark: SparkSession, args: Arguments) -> bool:
    """Load a snapshot from its archives, skipping completed work."""
    results = sync(
        Registry(spark, args.registry),
        archive_folder(spark, args.archives),
        args.snapshot,
        manifest=(
            published_archives(spark.read.parquet(args.listings))
            if args.listings
            else None
        ),
        groups=args.groups,
        force=args.force,
        take_over=args.take_over,
        reuse=args.reuse or bool(args.leftovers),
        leftovers=list_artifacts(spark, args.leftovers) if args.leftovers else None,
    )
    if not _print_records(map(asdict, results)):
        raise SnapshotNotFoundError(
            f"there are no snapshot folders with archives in {args.listings or args.archives}"
        )
    return not any(result.failed_files for result in results)


def _watch(spark: SparkSession, args: Arguments) -> bool:
    """Load each archive exactly once as it arrives, and list the ones that failed."""
    registry = Registry(spark, args.registry)
    started_at = utc_now()
    watch_folder(registry, args.archives, every=args.every).awaitTermination()
    receipts_df = registry.read(FILE_RECEIPTS).filter(
        F.col("received_at") >= timestamp_ntz_literal(started_at)
    )
    return not _print_rows(receipts_df.filter("reason IS NOT NULL"))


def _load(spark: SparkSession, args: Arguments) -> bool:
    """Load extracted source files without reading or writing the run logs."""
    registry = Registry(spark, args.registry)
    source_df = read_source_folder(spark, args.sources, multiline=not args.one_per_line)
    with Scratch(spark) as scratch:
        records_df = scratch.keep(
            filter_by_groups(source_df, resolve_groups(args.groups)), "grupo"
        )
        for layout in get_layouts(
            group for (group,) in records_df.select("grupo").distinct().collect()
        ):
            _print_records(
                [
                    asdict(
                        load_records(
                            registry, records_df, layout, newest_wins=args.newest_wins
                        )
                    )
                ]
            )
    return True


def _extract(spark: SparkSession, args: Arguments) -> bool:
    """Validate and extract archives, and list the ones that failed."""
    results_df = extract_archives(
        archive_folder(spark, args.archives), args.out, overwrite=args.overwrite
    )
    return not _print_rows(results_df.filter("reason IS NOT NULL"))


def _convert(spark: SparkSession, args: Arguments) -> bool:
    """Convert archives into processed files and rejected records, without loading them."""
    artifacts_df = list_artifacts(spark, args.leftovers) if args.leftovers else None
    processed = ProcessedFiles(spark, args.out, args.backend)
    outcomes_df = convert_archives(
        archive_folder(spark, args.archives),
        processed,
        reuse=args.reuse,
        leftovers=artifacts_df,
    )
    _print_rows(
        build_conversion_report(outcomes_df, with_paths=True).orderBy("snapshot_date")
    )
    return outcomes_df.filter("reason IS NOT NULL").isEmpty()


def _status(spark: SparkSession, args: Arguments) -> bool:
    """Show the status of a run and each of its files."""
    registry = _open_existing_registry(spark, args)
    return bool(
        _print_rows(run_status(registry.read(RUNS), registry.read(RUN_FILES), args.run))
    )


def _check(spark: SparkSession, args: Arguments) -> bool:
    """Run the data quality checks on the wide view."""
    registry = _open_existing_registry(spark, args)
    checks = view_quality_gate(
        *map(registry.read, (ESTABLISHMENTS, COMPANIES, TAX_OPTIONS))
    ).collect()
    _print_records(check.asDict() for check in checks)
    return all(check.passed for check in checks)


def _sql(spark: SparkSession, args: Arguments) -> bool:
    """Run a SQL query against the tables, the logs and the wide view."""
    _print_rows(
        _open_existing_registry(spark, args).sql(args.statement, dict(args.param))
    )
    return True


def _export(spark: SparkSession, args: Arguments) -> bool:
    """Export the wide view as CSV partitioned by state, and print the path of this export version."""
    totals_df = export_by_state(
        _open_existing_registry(spark, args).wide_view(), args.out
    )
    _print_rows(
        totals_df.withColumn(
            "edition", F.lit(get_latest_export_path(spark, args.out))
        ).orderBy("uf")
    )
    return True


def _catalog(spark: SparkSession, args: Arguments) -> bool:
    """Publish the registry's current state as a database in the Spark catalog."""
    publish_to_catalog(_open_existing_registry(spark, args), args.database)
    return True


def _unused(spark: SparkSession, args: Arguments) -> bool:
    """List the folders of superseded table versions, which a retention job may remove."""
    _print_records(
        {"folder": folder}
        for folder in _open_existing_registry(spark, args).unused_folders()
    )
    return True


_SUBCOMMANDS = {
    "init": (_init, "--registry --seed"),
    "sync": (
        _sync,
        "--registry --archives --listings --snapshot --groups --codes-only --force --take-over --reuse --leftovers",
    ),
    "watch": (_watch, "--registry --archives --every"),
    "load": (_load, "--registry --sources --groups --newest-wins --one-per-line"),
    "extract": (_extract, "--archives --out --overwrite"),
    "convert": (_convert, "--archives --out --backend --leftovers --no-reuse"),
    "status": (_status, "--registry --run"),
    "check": (_check, "--registry"),
    "sql": (_sql, "--registry statement --param"),
    "export": (_export, "--registry --out"),
    "catalog": (_catalog, "--registry --database"),
    "unused": (_unused, "--registry"),
}

_KEY_VALUE_OPTION = dict(
    nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
)
_COMMON_OPTIONS = "--master --conf --log-level"
_OPTIONS = {
    "--registry": dict(required=True, help="folder of the registry's tables"),
    "--archives": dict(
        required=True, help="folder with one folder of ZIP files per snapshot"
    ),
    "--sources": dict(
        required=True,
        help="folder with one folder of unpacked source files per snapshot",
    ),
    "--out": dict(required=True, help="folder to write to"),
    "--database": dict(required=True, help="name of the database in the catalog"),
    "--seed": dict(help="folder of Parquet tables whose rows are taken over"),
    "--listings": dict(
        help="Parquet table of the servers' directory pages, which say what a snapshot must have"
    ),
    "--leftovers": dict(
        help="folder with one folder of earlier processed files per snapshot"
    ),
    "--snapshot": dict(help="YYYY-MM, YYYY-MM-DD or 'all'; the newest if not given"),
    "--groups": dict(
        nargs="+",
        default=GROUPS,
        metavar="GROUP",
        help=f"some of {', '.join(GROUPS)}, in any case",
    ),
    "--codes-only": dict(
        action="store_const",
        dest="groups",
        const=CODE_GROUPS,
        help="only the six code groups",
    ),
    "--force": dict(
        action="store_true", help="load everything again, whatever the run logs say"
    ),
    "--take-over": dict(
        action="store_true", help="continue a snapshot whose run was killed"
    ),
    "--reuse": dict(
        action="store_true",
        help="load what an earlier run has converted instead of its archive",
    ),
    "--no-reuse": dict(
        action="store_false",
        dest="reuse",
        help="convert archives again even if that was done before",
    ),
    "--overwrite": dict(
        action="store_true", help="unpack archives again even if that was done before"
    ),
    "--newest-wins": dict(
        action="store_true", help="never replace a row by one of an older snapshot"
    ),
    "--one-per-line": dict(
        action="store_true",
        help="no field holds a line break, so large files can be split",
    ),
    "--backend": dict(default=PARQUET, help="parquet or csv"),
    "--every": dict(help="keep running and look this often, such as '5 minutes'"),
    "--run": dict(type=int, help="id of the run; the latest if not given"),
    "statement": dict(help="SQL, with :name where a value goes"),
    "--param": dict(_KEY_VALUE_OPTION, help="a value for the statement"),
    "--master": dict(help="Spark master, where spark-submit doesn't set one"),
    "--conf": dict(_KEY_VALUE_OPTION, help="a Spark setting"),
    "--log-level": dict(default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cartorio").setLevel(args.log_level)
    try:
        return (
            0
            if args.action(spark or build_session(args.master, dict(args.conf)), args)
            else 1
        )
    except (AnalysisException, SnapshotNotFoundError, ValueError) as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cartorio", description="Keep and query a company registry with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _SUBCOMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option in f"{options} {_COMMON_OPTIONS}".split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _open_existing_registry(spark: SparkSession, args: Arguments) -> Registry:
    registry = Registry(spark, args.registry)
    if not registry.exists:
        raise ValueError(f"there is no registry at {args.registry}")
    return registry


def _print_records(records: Iterable[dict]) -> int:
    """Print records as JSON lines and return the record count."""
    count = 0
    for count, record in enumerate(records, start=1):
        print(json.dumps(record, default=str, ensure_ascii=False))
    return count


def _print_rows(df: DataFrame) -> int:
    """Print rows as JSON lines, fetching one partition at a time, and return the row count."""
    return _print_records(row.asDict(recursive=True) for row in df.toLocalIterator())
