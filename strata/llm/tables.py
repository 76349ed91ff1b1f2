"""Stored intermediate tables and order-based numbering that no hot group can stall."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import new_run_root

ROWS_PER_BUCKET = 5_000
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame below the shared checkpoint folder and read it back.

    The written files cut the lineage: losing an executor later repeats no
    earlier work, and values such as generated row numbers stay as they are.
    """
    path = new_run_root(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def shuffled_position(*columns: str, seed: int = 0) -> Column:
    """A repeatable position in [0, 1) for each value, as if dealt at random."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def running_total(frame: DataFrame, groups: list[str], position: str, ties: list[str], value: str,
                  output: str, rows: int) -> DataFrame:
    """Add the running total of ``value`` per group in the order of ``position``, then ``ties``.

    Positions lie in [0, 1) and are spread about evenly. They are cut into
    buckets of some thousand rows; each bucket is summed alone and starts from
    the total of the buckets before it, so a group that holds most rows is
    still shared among many tasks. ``rows`` is the frame's row count.
    """
    buckets = max(64, rows // ROWS_PER_BUCKET)
    cut = frame.withColumn("_bucket", F.floor(F.col(position) * buckets))
    keys = [*groups, "_bucket"]
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        cut.groupBy(*keys).agg(F.sum(value).alias("_sum"))
        .select(*keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    )
    inside = Window.partitionBy(*keys).orderBy(position, *ties).rowsBetween(Window.unboundedPreceding, 0)
    return (
        cut.join(offsets, keys)
        .withColumn(output, F.col("_before") + F.sum(value).over(inside))
        .drop("_bucket", "_before")
    )


def split_among(frame: DataFrame, column: str, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``frame`` whose ``column`` of ids may be among ``wanted``, and those where it surely is not.

    One mebibyte of hashed marks stands for all wanted ids, whatever their number,
    so the first part may hold a few other rows and a join must follow. The second
    part needs none, which saves moving its rows. NULL counts as an id.
    """
    places = 1 << 17

    def slot(value: str) -> Column:
        return F.shiftrightunsigned(F.xxhash64(F.col(value).cast("long")), 41)

    place, bit = (slot(column) / 64).cast("int"), (slot(column) % 64).cast("int")
    marks = (
        wanted.select(place.alias("place"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bit"))
        .groupBy("place").agg(F.bit_or("bit").alias("bits"))
    )
    every = frame.sparkSession.range(places).select(F.col("id").cast("int").alias("place"))
    filled = every.join(marks, "place", "left").select(
        F.struct("place", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")).alias("mark"))
    array = filled.agg(F.sort_array(F.collect_list("mark")).alias("marks")).select(F.col("marks.bits").alias("marks"))
    marked = F.getbit(F.get(stored(array, "wanted-marks").scalar(), place), bit)
    return frame.where(marked == 1), frame.where(marked == 0)


def possibly_among(frame: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """Drop most rows of ``frame`` whose ``column`` of ids is not among ``wanted``, before a join moves them."""
    return split_among(frame, column, wanted)[0]
