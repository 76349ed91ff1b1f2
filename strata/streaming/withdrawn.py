"""The list of withdrawn files, which no ingestion into a warehouse reads.

Files are named by their landing path, so a corrected file under a new name loads as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.sources.landing import FILE_PATH
from strata.sources.tables import Warehouse

WITHDRAWN_FILES = "ctrl.withdrawn_files"


def remember_withdrawn(wh: Warehouse, files: DataFrame) -> None:
    """Add landed files to the warehouse's list; those on it already change nothing."""
    files = files.select(FILE_PATH)
    if wh.exists(WITHDRAWN_FILES):
        files = wh.read(WITHDRAWN_FILES).unionByName(files)
    wh.publish(files.distinct(), WITHDRAWN_FILES)


def without_withdrawn(wh: Warehouse, files: DataFrame) -> DataFrame:
    """Landing-log rows, streamed or not, less those of withdrawn files."""
    return files.join(wh.read(WITHDRAWN_FILES), FILE_PATH, "left_anti") if wh.exists(WITHDRAWN_FILES) else files
