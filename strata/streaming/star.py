"""A star schema kept up month by month: two dimensions and a fact that refers to them by surrogate key.

A member enters its dimension with the first line that names it, be it a sales line
or its own record, and keeps its surrogate key for good. Until its record arrives
it is a placeholder; the record then fills the same row. Keys are numbered from the
greatest one given so far, month after month, by a rule over the natural keys alone.
So a refresh that is repeated after a crash gives the same keys, a refresh that takes
several months gives those of one refresh a month, and no task numbers all members.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.tables import Warehouse

NATURAL_KEY, SURROGATE_KEY = "natural_key", "surrogate_key"
MEMBER_SINCE, DESCRIBED_SINCE = "member_since", "described_since"
RECORD = "record"
SLICES = 256


@dataclass(frozen=True)
class Dimension:
    """A stored dimension: one row per member, with its latest record or NULL."""

    wh: Warehouse
    name: str

    def members(self) -> DataFrame:
        return self.wh.read(self.name)

    def refresh(self, named: DataFrame, records: DataFrame, month: dt.date | str) -> DataFrame:
        """Take in the natural keys (``named``) and the records of a month; returns the stored members.

        To take several months at once, ``month`` names the column of both that holds each row's month.

        ``records`` holds ``natural_key`` and ``record``, a struct whose greatest value is
        the latest record. ``named`` may hold a NULL key, which is a member like any
        other but is never described; records without a key say nothing.
        """
        known_records = records.filter(F.col(NATURAL_KEY).isNotNull())
        nothing = F.lit(None).cast(records.schema[RECORD].dataType)
        at = (F.col(month) if isinstance(month, str) else F.lit(month)).alias("__month")
        incoming = (named.select(NATURAL_KEY, at, nothing.alias(RECORD)).unionByName(known_records.select(NATURAL_KEY, at, RECORD))
                    .groupBy(F.col(NATURAL_KEY).alias("__key")).agg(
                        F.max(RECORD).alias("__record"), F.min("__month").alias("__since"),
                        F.min(F.when(F.col(RECORD).isNotNull(), F.col("__month"))).alias("__described")))
        top, members = 0, None
        if self.wh.exists(self.name):
            stored = self.members()
            same = F.col(NATURAL_KEY).eqNullSafe(F.col("__key"))
            top = stored.agg(F.max(SURROGATE_KEY)).first()[0] or 0
            members = stored.join(incoming, same, "left").select(
                NATURAL_KEY, SURROGATE_KEY, MEMBER_SINCE,
                F.coalesce(DESCRIBED_SINCE, "__described").alias(DESCRIBED_SINCE),
                F.greatest(RECORD, "__record").alias(RECORD))
            incoming = incoming.join(stored.select(NATURAL_KEY), same, "left_anti")
        # Each slice of a month's new keys is numbered by itself; the slice number keeps the results apart.
        incoming = incoming.withColumn("__slice", F.pmod(F.xxhash64("__key"), F.lit(SLICES)))
        place = F.row_number().over(Window.partitionBy("__since", "__slice").orderBy("__key")) - 1
        # A month starts above the greatest number of the one before; one row per month.
        used = (incoming.groupBy("__since", "__slice").count().groupBy(F.col("__since").alias("__of"))
                .agg(F.max((F.col("count") - 1) * SLICES + F.col("__slice") + 1).alias("__used")))
        before = Window.orderBy("__of").rowsBetween(Window.unboundedPreceding, -1)
        starts = used.select("__of", F.coalesce(F.sum("__used").over(before), F.lit(0)).alias("__start"))
        new = incoming.withColumn("__place", place).join(F.broadcast(starts), F.col("__since") == F.col("__of")).select(
            F.col("__key").alias(NATURAL_KEY),
            (F.lit(top + 1) + F.col("__start") + F.col("__place") * SLICES + F.col("__slice")).cast("bigint").alias(SURROGATE_KEY),
            F.col("__since").alias(MEMBER_SINCE), F.col("__described").alias(DESCRIBED_SINCE), F.col("__record").alias(RECORD))
        return self.wh.refresh(new if members is None else members.unionByName(new), self.name)

    def refer(self, rows: DataFrame, key: str, reference: str) -> DataFrame:
        """Rows with the surrogate key of the member that ``key`` names, NULL included, as ``reference``."""
        members = self.members().select(F.col(NATURAL_KEY).alias("__member"), F.col(SURROGATE_KEY).alias(reference))
        return rows.join(members, F.col(key).cast("string").eqNullSafe(F.col("__member")), "left").drop("__member")
