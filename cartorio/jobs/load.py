"""Load records into the registry tables."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cartorio.functions.dates import timestamp_ntz_literal
from cartorio.model.layouts import Layout
from cartorio.model.tables import (
    FILE_RECEIPTS,
    QUARANTINE,
    SOURCE_POSITION,
    get_target_table,
)
from cartorio.operators.merging import (
    INSERTED,
    PROTECTED,
    UPDATED,
    partners_not_replaced,
    partners_not_superseded,
    upsert,
)
from cartorio.operators.rows import rebalance_for_write
from cartorio.operators.sizing import estimate_input_bytes
from cartorio.operators.staging import get_rejected_records, stage_records
from cartorio.registry import Registry
from cartorio.session import run_in_parallel, utc_now
from cartorio.sinks.scratch import Scratch
from cartorio.sinks.versioned import StreamBatch, VersionedTable
from cartorio.sources.leftovers import read_artifacts

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a load into one table. Rows written by the load have ``data_carga`` set to ``loaded_at``."""

    table: str
    loaded_at: datetime
    inserted: int
    updated: int = 0
    protected: int = 0


def load_records(
    registry: Registry,
    records_df: DataFrame,
    layout: Layout,
    *,
    newest_wins: bool = False,
) -> LoadReport:
    """Stage one layout's records, merge them with :func:`merge_staged`, and quarantine the rejected ones."""
    staged_df = stage_records(records_df, layout)
    report, _ = run_in_parallel(
        registry.spark,
        lambda: merge_staged(registry, layout, staged_df, newest_wins=newest_wins),
        lambda: quarantine_records(
            registry, get_rejected_records(records_df, layout.groups)
        ),
    )
    return report


def load_processed_files(
    registry: Registry, files_df: DataFrame, layout: Layout
) -> LoadReport:
    """Load one layout's processed files instead of their archives. Failed files are logged in ``file_receipts``."""
    file_name = F.concat_ws(".", "stem", "file_format")
    with Scratch(registry.spark) as scratch:
        contents = read_artifacts(files_df, [layout], scratch)
        records_df = contents.records.withColumn("file_name", file_name).select(
            *SOURCE_POSITION, "grupo", "record_text"
        )
        report, _ = run_in_parallel(
            registry.spark,
            lambda: load_records(registry, records_df, layout),
            lambda: log_file_receipts(
                registry, contents.faults.withColumn("file_name", file_name)
            ),
        )
    if contents.has_faults:
        log.warning(
            "some processed files could not be loaded; see the table %s",
            FILE_RECEIPTS.name,
        )
    return report


def merge_staged(
    registry: Registry,
    layout: Layout,
    staged_df: DataFrame,
    *,
    newest_wins: bool = False,
    loaded: DataFrame | None = None,
) -> LoadReport:
    """Merge staged rows from any number of snapshots into the target table in a single operation.

    Keyed tables are upserted: the last record per key, ordered by snapshot, file name and line, replaces the existing
    row. Newer existing rows are also replaced unless ``newest_wins`` is set. Partners are replaced per company and
    snapshot, and only the affected snapshots are rewritten. Existing partners from the ``loaded`` files, which are
    excluded from the staged rows, are retained.
    """
    table = registry.table(get_target_table(layout))
    loaded_at = utc_now()
    incoming = add_load_metadata(staged_df, loaded_at)
    if layout.key:
        counts = _upsert_into(table, incoming, newest_wins)
    else:
        observation = Observation()
        get_retained_rows = (
            partners_not_replaced
            if loaded is None
            else partial(partners_not_superseded, loaded=loaded)
        )
        table.insert(
            incoming.observe(observation, F.count("*").alias(INSERTED)),
            get_retained_rows,
        )
        counts = observation.get
    report = LoadReport(layout.table, loaded_at, **counts)
    log.info("%s", report)
    return report


def _upsert_into(
    table: VersionedTable, incoming: DataFrame, newest_wins: bool
) -> dict[str, int]:
    """Upsert rows and return the row count per action.

    Input estimated to be no larger than the target table is materialised first to determine its actual size.
    """
    observation = Observation()
    count_exprs = [
        F.count_if(F.col("action") == action).alias(action)
        for action in (INSERTED, UPDATED, PROTECTED)
    ]
    with Scratch(table.spark) as scratch:
        if is_materialised := estimate_input_bytes(incoming) <= estimate_input_bytes(
            table.read()
        ):
            incoming, metrics = scratch.keep_measured(incoming, count=F.count("*"))
            if not metrics["count"]:
                return {INSERTED: 0}
        merge = partial(
            upsert,
            incoming=incoming,
            key=table.table.key,
            newest_wins=newest_wins,
            is_written=is_materialised,
        )
        table.update(
            lambda target_df: merge(target_df).observe(observation, *count_exprs)
        )
    return observation.get


def add_load_metadata(
    staged_df: DataFrame, loaded_at: datetime, action: str = INSERTED
) -> DataFrame:
    """Add the load timestamp and a default ``action``, and rename the lineage columns to match the target table."""
    result_df = staged_df.withColumn("data_carga", timestamp_ntz_literal(loaded_at))
    if "action" not in staged_df.columns:
        result_df = result_df.withColumn("action", F.lit(action))
    return result_df.withColumnsRenamed(
        {"file_name": "source_file", "line_no": "source_line"}
    )


def quarantine_records(
    registry: Registry, rejected_df: DataFrame, batch: StreamBatch | None = None
) -> None:
    """Append rejected records and their ``reason`` to the quarantine table without duplicating existing ones."""
    registry.table(QUARANTINE).append(rebalance_for_write(rejected_df), batch)


def log_file_receipts(
    registry: Registry, files_df: DataFrame, batch: StreamBatch | None = None
) -> None:
    """Log files received outside a run, with a ``reason`` for any that were not loaded."""
    registry.table(FILE_RECEIPTS).append(
        rebalance_for_write(files_df).withColumn(
            "received_at", timestamp_ntz_literal(utc_now())
        ),
        batch,
    )
