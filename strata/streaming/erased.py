"""The list of erased values, which every ingestion into a warehouse leaves out.

Each entry names a feed, an identifying expression over the feed's bronze
columns, and a value: lines where the expression gives that value are erased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.tables import Warehouse

ERASED_VALUES = "ctrl.erased_values"
ENTRY = "feed STRING, identifier STRING, value STRING"


def remember_erased(wh: Warehouse, entries: DataFrame) -> None:
    """Add entries to the warehouse's list; those on it already change nothing."""
    if wh.exists(ERASED_VALUES):
        entries = wh.read(ERASED_VALUES).unionByName(entries)
    wh.publish(entries.distinct(), ERASED_VALUES)


def without_erased(wh: Warehouse, feed: str, rows: DataFrame) -> DataFrame:
    """Bronze rows, streamed or not, less those that hold an erased value; NULL identifiers never match."""
    if not wh.exists(ERASED_VALUES):
        return rows
    entries = wh.read(ERASED_VALUES).filter(F.col("feed") == feed)
    for (identifier,) in entries.select("identifier").distinct().collect():
        values = entries.filter(F.col("identifier") == identifier).select(F.col("value").alias("__erased"))
        rows = rows.join(values, F.expr(identifier).cast("string") == F.col("__erased"), "left_anti")
    return rows
