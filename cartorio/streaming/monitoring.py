"""Streaming jobs that monitor downloads and ingestion progress."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartorio.functions.dates import truncate_to_hour
from cartorio.model.tables import DOWNLOAD_FAILURES, DOWNLOADS, INGEST_PROGRESS
from cartorio.model.vocabulary import FAILED
from cartorio.operators.parsing import check_records, is_parsed
from cartorio.plans.downloads import build_download_ledger
from cartorio.registry import Registry
from cartorio.session import run_in_parallel
from cartorio.sinks.versioned import StreamBatch
from cartorio.streaming.sink import merge_batch, start_stream


def stream_download_ledger(
    registry: Registry,
    events: DataFrame,
    *,
    name: str = "downloads",
    every: str | None = None
) -> StreamingQuery:
    """Update the download ledger from a stream of events that may be duplicated or out of order.

    The query is stateless. Failure events are merged into a separate table, which deduplicates them.
    """

    def process_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        run_in_parallel(
            registry.spark,
            lambda: merge_batch(
                registry, DOWNLOADS, build_download_ledger(batch_df), batch
            ),
            lambda: merge_batch(
                registry,
                DOWNLOAD_FAILURES,
                batch_df.filter(F.col("status") == FAILED),
                batch,
            ),
        )

    return start_stream(registry, events, name, process_batch, every)


def ledger_with_failures(registry: Registry) -> DataFrame:
    """Return the download ledger with ``failures``, the number of distinct failure events per archive."""
    failure_counts_df = (
        registry.read(DOWNLOAD_FAILURES)
        .groupBy(*DOWNLOADS.key)
        .agg(F.count("*").alias("failures"))
    )
    ledger_df = registry.read(DOWNLOADS).join(
        failure_counts_df, list(DOWNLOADS.key), "left"
    )
    return ledger_df.select(*DOWNLOADS.columns, "failures").fillna({"failures": 0})


def stream_ingest_progress(
    registry: Registry,
    records: DataFrame,
    *,
    name: str = "progress",
    every: str | None = None
) -> StreamingQuery:
    """Track total, parsed and blank-key record counts per arrival hour and file, for :func:`ingest_progress`."""

    def process_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        checked_df = check_records(batch_df).withColumn(
            "hour_start", truncate_to_hour(F.col("arrived_at"))
        )
        counts_df = checked_df.groupBy(*INGEST_PROGRESS.key).agg(
            F.count("*").alias("records"),
            F.count_if(is_parsed()).alias("parsed"),
            F.count_if("blank_key").alias("blank_keys"),
        )
        merge_batch(registry, INGEST_PROGRESS, counts_df, batch)

    return start_stream(registry, records, name, process_batch, every)


def ingest_progress(registry: Registry) -> DataFrame:
    """Return current counts of records, parsed records, blank keys and files by arrival hour, snapshot and group."""
    sum_exprs = [
        F.sum(name).alias(name) for name in ("records", "parsed", "blank_keys")
    ]
    file_counts_df = registry.read(INGEST_PROGRESS)
    return file_counts_df.groupBy("hour_start", "snapshot_date", "grupo").agg(
        *sum_exprs, F.count("*").alias("files")
    )
