"""Cartório: ingest, validate and analyse monthly snapshots of a national company registry with Spark."""

import sys

from pyspark import cloudpickle

from cartorio.jobs.convert import convert_archives
from cartorio.jobs.load import load_records
from cartorio.registry import Registry
from cartorio.session import build_session
from cartorio.sources.archives import archive_folder
from cartorio.sources.text import read_source_folder

__all__ = [
    "Registry",
    "archive_folder",
    "build_session",
    "convert_archives",
    "load_records",
    "read_source_folder",
]

# Pickle the few executor-side helpers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
