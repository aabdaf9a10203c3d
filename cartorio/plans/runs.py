"""Transformations on the run logs: tracking load progress, opening and closing runs, and reporting."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartorio.functions.dates import timestamp_ntz_literal, seconds_between
from cartorio.functions.numbers import rate_per_second, total
from cartorio.model.tables import RUNS
from cartorio.model.vocabulary import (
    FAILED,
    RUNNING,
    SUCCEEDED,
    FORCE_INTERRUPT_MESSAGE,
)
from cartorio.operators.joins import join_dimensions
from cartorio.operators.rows import conform_to_schema

DONE = "done"
LOADING = "running"
PENDING = "pending"


def _has_status(status: str) -> Column:
    return F.col("status") == status


def snapshot_states(runs: DataFrame, deliveries: DataFrame | None = None) -> DataFrame:
    """Classify each snapshot with runs or deliveries as done, running or pending. Only pending ones need a sync."""
    statuses = runs.select("snapshot_date", "status")
    if deliveries is not None:
        statuses = statuses.unionByName(
            deliveries.select("snapshot_date"), allowMissingColumns=True
        )
    state = F.when(F.bool_or(_has_status(SUCCEEDED)), DONE).when(
        F.bool_or(_has_status(RUNNING)), LOADING
    )
    return (
        statuses.groupBy("snapshot_date")
        .agg(F.count("status").alias("runs"), state.otherwise(PENDING).alias("state"))
        .withColumn("needs_sync", F.col("state") == PENDING)
    )


def loaded_files(runs: DataFrame, run_files: DataFrame) -> DataFrame:
    """Return each snapshot's successfully loaded files, with their latest record count and number of loads."""
    run_snapshots = runs.select("id_execucao", "snapshot_date")
    loads = run_files.filter(_has_status(SUCCEEDED))
    loads = join_dimensions(
        loads, ["id_execucao"], run_snapshots, spread_by="id_arquivo", how="inner"
    )
    return loads.groupBy("snapshot_date", "nome_arquivo").agg(
        F.max_by(F.coalesce("total_registros", F.lit(0)), "id_arquivo").alias(
            "total_registros"
        ),
        F.count("*").alias("times_loaded"),
    )


def open_runs(runs: DataFrame, snapshots: DataFrame, started_at: datetime) -> DataFrame:
    """Return the run table with a new run per given ``snapshot_date``, marking its earlier open runs as failed."""
    dates = snapshots.select("snapshot_date").distinct()
    is_superseded = _has_status(RUNNING) & F.col("snapshot_date").isin(dates)
    updates = {
        "status": F.lit(FAILED),
        "data_fim_execucao": timestamp_ntz_literal(started_at),
        "erro_mensagem": F.lit(FORCE_INTERRUPT_MESSAGE),
    }
    existing_runs = _update_runs(
        runs.withColumn("is_taken_over", is_superseded), F.col("is_taken_over"), updates
    )

    max_run_id = runs.select(F.coalesce(F.max("id_execucao"), F.lit(0))).scalar()
    # Dates have low cardinality, so collecting them into one array is safe.
    sorted_dates = dates.agg(
        F.sort_array(F.collect_list("snapshot_date")).alias("dates")
    )
    new_runs = sorted_dates.select(
        F.posexplode("dates").alias("place", "snapshot_date")
    ).withColumns(
        {
            "id_execucao": max_run_id + F.col("place") + 1,
            "status": F.lit(RUNNING),
            "data_inicio_execucao": timestamp_ntz_literal(started_at),
        }
    )
    return existing_runs.unionByName(conform_to_schema(new_runs, RUNS.columns))


def run_totals(run_files: DataFrame) -> DataFrame:
    """Aggregate file counts (total, succeeded, failed and unfinished) and loaded records per run."""
    return run_files.groupBy("id_execucao").agg(
        F.count("*").alias("files"),
        F.count_if(_has_status(SUCCEEDED)).alias("succeeded"),
        F.count_if(_has_status(FAILED)).alias("failed"),
        F.count_if(~F.col("status").isin(SUCCEEDED, FAILED)).alias("unfinished"),
        total(F.when(_has_status(SUCCEEDED), F.col("total_registros"))).alias(
            "records"
        ),
    )


def close_runs(
    runs: DataFrame,
    run_files: DataFrame,
    ended_at: datetime,
    condition: Column | None = None,
) -> DataFrame:
    """Return the run table after closing open runs with no unfinished files, optionally restricted by ``condition``.

    A run succeeds if none of its files failed. Closing sets its totals, end time and duration in whole seconds.
    """
    totals = run_totals(run_files)
    runs_with_totals = runs.join(totals, "id_execucao", "left").fillna(
        0, totals.columns
    )
    can_close = _has_status(RUNNING) & (F.col("unfinished") == 0)
    updates = {
        "status": F.when(F.col("failed") == 0, SUCCEEDED).otherwise(FAILED),
        "total_arquivos": F.col("files"),
        "arquivos_processados": F.col("succeeded"),
        "arquivos_falha": F.col("failed"),
        "total_registros": F.col("records"),
    }
    return _update_runs(
        runs_with_totals,
        can_close if condition is None else can_close & condition,
        updates | _run_end_columns(ended_at),
    )


def end_runs(
    runs: DataFrame, condition: Column, status: str, message: str, ended_at: datetime
) -> DataFrame:
    """Return the run table after ending the runs that match ``condition``, regardless of their file statuses."""
    return _update_runs(
        runs,
        condition,
        {"status": F.lit(status), "erro_mensagem": F.lit(message)}
        | _run_end_columns(ended_at),
    )


def _run_end_columns(ended_at: datetime) -> dict[str, Column]:
    duration = F.round(
        seconds_between(F.col("data_inicio_execucao"), timestamp_ntz_literal(ended_at))
    ).try_cast("int")
    return {
        "data_fim_execucao": timestamp_ntz_literal(ended_at),
        "duracao_segundos": duration,
    }


def _update_runs(
    runs: DataFrame, condition: Column, updates: dict[str, Column]
) -> DataFrame:
    updated = runs.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )
    return conform_to_schema(updated, RUNS.columns)


def summarize_runs(runs: DataFrame, run_files: DataFrame) -> DataFrame:
    """Summarise each run from the file log rather than from the totals stored in the run table."""
    metrics = {
        "total_files": F.count("*"),
        "successful": F.count_if(_has_status(SUCCEEDED)),
        "failed": F.count_if(_has_status(FAILED)),
        "total_rows_written": F.sum("total_registros"),
        "total_rows_invalid": F.sum("registros_invalidos"),
    }
    failed_names = F.sort_array(
        F.collect_list(F.when(_has_status(FAILED), F.col("nome_arquivo")))
    )
    file_stats = run_files.groupBy("id_execucao").agg(
        *[metric.alias(name) for name, metric in metrics.items()],
        failed_names.alias("failed_files"),
    )
    run_times = runs.selectExpr(
        "id_execucao",
        "snapshot_date",
        "data_inicio_execucao AS started_at",
        "data_fim_execucao AS finished_at",
    )
    summaries = run_times.join(file_stats, "id_execucao", "left").fillna(
        0, list(metrics)
    )
    return summaries.withColumn("failed_files", F.coalesce("failed_files", F.array()))


def recent_runs(runs: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most recently started runs, ranked by ``recency``."""
    newest_first = [F.desc("data_inicio_execucao"), F.desc("id_execucao")]
    recency = F.row_number().over(Window.orderBy(*newest_first))
    return (
        runs.orderBy(*newest_first).limit(limit).select(recency.alias("recency"), "*")
    )


def last_run_failures(runs: DataFrame, run_files: DataFrame) -> DataFrame:
    """Return the files that failed in the run with the highest ID."""
    in_last_run = F.col("id_execucao") == runs.select(F.max("id_execucao")).scalar()
    failures = run_files.filter(_has_status(FAILED) & in_last_run)
    return failures.select(
        "id_arquivo", "id_execucao", "nome_arquivo", "status", "erro_mensagem"
    )


def run_status(
    runs: DataFrame, run_files: DataFrame, run_id: int | None = None
) -> DataFrame:
    """Join one run to its files, ordered by file start time. Defaults to the most recently started run.

    A run without files produces one row with null file columns.
    """
    run = (
        recent_runs(runs, 1).drop("recency")
        if run_id is None
        else runs.filter(F.col("id_execucao") == run_id)
    )
    files = run_files.join(run, "id_execucao", "left_semi").withColumnsRenamed(
        {
            name: f"file_{name}"
            for name in ("status", "total_registros", "erro_mensagem")
        }
    )
    return run.join(files, "id_execucao", "left").orderBy(
        F.asc_nulls_last("data_inicio"), "id_arquivo"
    )


def file_throughput(run_files: DataFrame) -> DataFrame:
    """Compute the load duration and rows per second of each successfully loaded file."""
    seconds = seconds_between(F.col("data_inicio"), F.col("data_fim")).cast("double")
    return run_files.filter(_has_status(SUCCEEDED)).select(
        "id_arquivo",
        "grupo_arquivo",
        "nome_arquivo",
        seconds.alias("seconds"),
        rate_per_second(F.col("total_registros"), seconds).alias("rows_per_second"),
    )
