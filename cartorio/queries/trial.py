"""A sandbox registry for running jobs without modifying the source tables."""

from pyspark.sql import SparkSession

from cartorio.registry import Registry
from cartorio.session import new_scratch_path


def create_sandbox_registry(spark: SparkSession, folder: str) -> Registry:
    """Create a registry in the shared folder, using the tables in ``folder`` as a read-only seed."""
    return Registry(spark, new_scratch_path(spark, "registry"), seed=folder)
