"""Spark session utilities: recommended settings, the shared working folder and concurrent job execution."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import cache, wraps
from typing import Any

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The library adds no session artifacts, and isolation forces remote class lookups whenever a task compiles code.
    "spark.sql.artifact.isolation.enabled": "false",
    # One sync generates more classes than the default cache size of 100, forcing recompilation for every snapshot.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library's results do not depend on them."""
    builder = SparkSession.builder.appName("cartorio").config(
        map=_RECOMMENDED_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the registry's stored timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def unique_name() -> str:
    """Generate a unique folder name that sorts chronologically."""
    return f"{utc_now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all cluster nodes. Only a local session may leave it unset."""
    folder = (
        spark.conf.get(_SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cartorio-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/cartorio/{prefix}-{unique_name()}"


def built_once(build: Callable) -> Callable:
    """Memoize a column expression builder per SparkContext, since each expression takes hundreds of JVM calls."""
    cached_build = cache(lambda context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so small jobs can use the cores that large ones leave idle.

    All actions finish before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
