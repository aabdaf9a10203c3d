"""Download reporting: the archive ledger, reuse checks for local files, and throughput."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartorio.functions.numbers import rate_per_second, sizes_within_tolerance, total
from cartorio.functions.text import empty_to_null
from cartorio.model.tables import DOWNLOADS
from cartorio.model.vocabulary import DOWNLOADED, FAILED, FILE_MESSAGE_WIDTH
from cartorio.operators.rows import conform_to_schema
from cartorio.sources.archives import probe_archives

_MEGABYTE = 1 << 20


def events_to_ledger_entries(events: DataFrame) -> DataFrame:
    """Convert each download event to a standalone ledger row."""
    event_order = F.struct("event_time", "event_id")
    entries = events.withColumns(
        {
            "data_inicio": F.col("event_time"),
            "data_fim": F.col("event_time"),
            "erro_mensagem": empty_to_null(
                F.substring("erro_mensagem", 1, FILE_MESSAGE_WIDTH)
            ),
            "first_event": event_order,
            "last_event": event_order,
            "size_event": F.when(F.isnotnull("tamanho_bytes"), event_order),
            "path_event": F.when(F.isnotnull("caminho_local"), event_order),
        }
    )
    return conform_to_schema(entries, DOWNLOADS.stored_columns)


def merge_ledger_entries(entries: DataFrame) -> DataFrame:
    """Merge ledger entries into one row per snapshot and archive.

    Each value carries the ordering key of the event that set it, so the merge is commutative and associative. Late or
    duplicate events fill in missing values without overwriting newer ones.
    """
    return entries.groupBy(*DOWNLOADS.key).agg(
        F.min("id").alias("id"),
        F.min_by("grupo_arquivo", "first_event").alias("grupo_arquivo"),
        F.max_by("status", "last_event").alias("status"),
        F.max_by("tamanho_bytes", "size_event").alias("tamanho_bytes"),
        F.max_by("caminho_local", "path_event").alias("caminho_local"),
        F.min("data_inicio").alias("data_inicio"),
        F.max("data_fim").alias("data_fim"),
        F.max_by("erro_mensagem", "last_event").alias("erro_mensagem"),
        F.min("first_event").alias("first_event"),
        *[
            F.max(name).alias(name)
            for name in ("last_event", "size_event", "path_event")
        ],
    )


def build_download_ledger(events: DataFrame) -> DataFrame:
    """Build the ledger from download events, with each archive's latest status and last known size and path."""
    return merge_ledger_entries(events_to_ledger_entries(events))


def get_downloaded_files(ledger: DataFrame) -> DataFrame:
    """Return the archives already downloaded, with their ``local_path`` ('' if unknown)."""
    downloaded = ledger.filter(F.col("status") == DOWNLOADED)
    return downloaded.selectExpr(
        *DOWNLOADS.key, "coalesce(caminho_local, '') AS local_path"
    )


def check_reuse(archives: DataFrame) -> DataFrame:
    """Mark each local archive 'keep' if its size matches the listing or its ZIP directory is intact, else 'fetch'."""
    probed = probe_archives(archives, "archive_id", "listed_bytes")
    size_matches = sizes_within_tolerance(F.col("actual_bytes"), F.col("listed_bytes"))
    return probed.select(
        "archive_id",
        "listed_bytes",
        "actual_bytes",
        size_matches.alias("size_agrees"),
        "lists_members",
        F.when(size_matches | F.col("lists_members"), "keep")
        .otherwise("fetch")
        .alias("action"),
    )


def download_throughput(events: DataFrame) -> DataFrame:
    """Return completed and failed download counts, total bytes and throughput per snapshot and file group."""
    is_done = F.col("status") == DOWNLOADED
    size = F.col("tamanho_bytes")
    seconds = F.col("duration_seconds")
    timed = is_done & size.isNotNull() & (seconds > 0) & (seconds < float("inf"))
    return (
        events.select(
            "event_id", "snapshot_date", "grupo_arquivo", "status", size, seconds
        )
        .distinct()
        .groupBy("snapshot_date", "grupo_arquivo")
        .agg(
            F.count_if(is_done).alias("downloaded"),
            F.count_if(F.col("status") == FAILED).alias("failed"),
            total(F.when(is_done, size)).alias("total_bytes"),
            rate_per_second(
                F.sum(F.when(timed, size)) / _MEGABYTE, F.sum(F.when(timed, seconds))
            ).alias("mb_per_second"),
        )
    )
