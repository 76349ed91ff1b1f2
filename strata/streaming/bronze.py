"""Incremental bronze ingestion with Structured Streaming.

New files reach a feed as entries of its arrivals log: landing-log rows
(``file_path``, ``feed``, ``file_time``, ``landed_at``, ``header``) written as
Parquet files into the feed's arrivals folder, one file per landing month.
A streaming query reads that folder with the file source, so its checkpoint
remembers every file already ingested, across runs and restarts, with no age
limit. Each micro-batch joins its new files to their landed lines, binds
values by name against the frozen schema, rescues drifted columns, applies
the not-null gate and appends to the bronze table through the exactly-once
file sink. Gate counts are observed on the stream itself, per micro-batch.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans.specs import BronzeSpec
from strata.sources.landing import (
    BYTES_PER_TASK,
    FILE_PATH,
    RESCUED,
    LandingZone,
    bronze_rows,
    bronze_schema,
    frozen_from_header,
    gate,
    rule_column,
)
from strata.sources.tables import Warehouse, path_exists
from strata.streaming.erased import without_erased
from strata.streaming.withdrawn import without_withdrawn

LOG_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("file_time", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("header", T.StringType()),
    ]
)
# A task reads whole row groups, so those of stream tables are kept as small as what it should read.
ROW_GROUPS = {"parquet.block.size": str(BYTES_PER_TASK)}
# Name under which the not-null gate's counts are recorded.
GATE_RULE = "valid_id"
# Late files are exactly the late changes, so no file is too old: the longest age the source takes.
EXPIRED = "_expired"
# Partition column of bronze tables that are written a folder per batch.
BATCH_COLUMN = "batch_id"
LANDING_MONTH = "__month"
NO_AGE_LIMIT = f"{2**63 - 1}ms"


@dataclass
class BatchMetrics:
    batch_id: int
    batch_month: object
    new_files: int
    rows_in: int
    passed: int
    dropped: int
    rescued: int


# -- frozen schema store ---------------------------------------------------------------


def load_frozen(wh: Warehouse, location: str) -> list[str] | None:
    path = wh.location(location)
    if not path_exists(wh.spark, path):
        return None
    row = wh.spark.read.text(path).first()
    return json.loads(row[0])["columns"] if row else None


def save_frozen(wh: Warehouse, location: str, columns: list[str]) -> None:
    text = json.dumps({"columns": columns, "types": "string"})
    wh.spark.createDataFrame([(text,)], "value STRING").coalesce(1).write.mode("errorifexists").text(wh.location(location))


def frozen_schema(wh: Warehouse, spec: BronzeSpec, files: DataFrame) -> list[str]:
    """The feed's frozen columns: read from the schema store, or inferred once and stored.

    Inference takes the header of the feed's first file by landing time.
    """
    stored = load_frozen(wh, spec.schema_store)
    if stored is not None:
        return stored
    first = (files.filter(F.col("feed") == spec.table_name).orderBy("landed_at", FILE_PATH)
             .select("header").first())
    if first is None:
        raise ValueError(f"feed {spec.table_name} has no landed files to infer a schema from")
    columns = frozen_from_header(first["header"])
    save_frozen(wh, spec.schema_store, columns)
    return columns


# -- arrivals log ----------------------------------------------------------------------


def arrivals_path(wh: Warehouse, feed: str) -> str:
    return wh.location(f"arrivals/{feed}")


def waiting_arrivals(wh: Warehouse, files: DataFrame, feed: str, before=None) -> tuple[DataFrame, list]:
    """The feed's landed files not announced yet, with their landing month in ``LANDING_MONTH``; these months, oldest first."""
    path = arrivals_path(wh, feed)
    new = without_withdrawn(wh, files.filter(F.col("feed") == feed))
    if before is not None:
        new = new.filter(F.col("landed_at") < F.to_timestamp(F.lit(before)))
    if path_exists(wh.spark, path):
        seen = wh.spark.read.schema(LOG_SCHEMA).parquet(path).select(FILE_PATH)
        new = new.join(seen, FILE_PATH, "left_anti")
    new = new.select(*[f.name for f in LOG_SCHEMA.fields]).withColumn(LANDING_MONTH, F.trunc("landed_at", "month"))
    return new, [r[0] for r in new.select(LANDING_MONTH).distinct().orderBy(LANDING_MONTH).collect()]


def publish_arrivals(wh: Warehouse, files: DataFrame, feed: str, before=None, monthly: bool = True) -> list:
    """Announce the feed's landed files not announced yet.

    With ``monthly`` each landing month gets its own arrivals file, written
    oldest first, so a stream taking one file per trigger sees one month per
    micro-batch; otherwise all new files go into one arrivals file.
    ``before`` (a timestamp string or None) limits the files to those landed
    earlier. Returns the months announced, oldest first.
    """
    new, months = waiting_arrivals(wh, files, feed, before)
    if months and not monthly:
        new.drop(LANDING_MONTH).coalesce(1).write.mode("append").parquet(arrivals_path(wh, feed))
        return months
    for month in months:
        announce_month(wh, new, feed, month)
    return months


def announce_month(wh: Warehouse, waiting: DataFrame, feed: str, month: dt.date) -> None:
    (waiting.filter(F.col(LANDING_MONTH) == F.lit(month)).drop(LANDING_MONTH)
     .coalesce(1).write.mode("append").parquet(arrivals_path(wh, feed)))


def lines_by_month(wh: Warehouse, lines: DataFrame, files: DataFrame) -> DataFrame:
    """Landed lines of some files, stored by landing month, so that a monthly batch reads only its own.

    A file that landed in several months has its lines in each of them.
    """
    months = files.select(FILE_PATH, F.trunc("landed_at", "month").alias(LANDING_MONTH)).distinct()
    rows, path = lines.join(months, FILE_PATH).select(*lines.columns, LANDING_MONTH), wh.location(f"lines_by_month/{uuid.uuid4().hex}")
    rows.write.options(**ROW_GROUPS).partitionBy(LANDING_MONTH).parquet(path)
    return wh.spark.read.schema(rows.schema).parquet(path)


def of_month(lines: DataFrame, month: dt.date) -> DataFrame:
    return lines.filter(F.col(LANDING_MONTH) == F.lit(month)).drop(LANDING_MONTH)


# -- the bronze stream -----------------------------------------------------------------


def expired_path(wh: Warehouse, target: str) -> str:
    """Where the data files that retention took out of a bronze table are listed."""
    return f"{wh.path(target)}{EXPIRED}"


def read_bronze(wh: Warehouse, spec: BronzeSpec) -> DataFrame:
    """The stored bronze table of a control row."""
    return stored_bronze(wh, wh.path(spec.target), bronze_schema(load_frozen(wh, spec.schema_store)))


def stored_bronze(wh: Warehouse, path: str, schema: T.StructType) -> DataFrame:
    """A bronze table's folder, read with its own schema (partition values stay text).

    Data files that retention removed are left out; any other missing file is an error.
    """
    reader = wh.spark.read.schema(schema)
    table = reader.parquet(path)
    if path_exists(wh.spark, f"{path}{EXPIRED}"):
        # The stream's own file log still names the removed files, so the others are read by name.
        # Spark gives files as encoded addresses, with one slash or three after the scheme.
        gone = {urlsplit(row["data_file"]).path for row in wh.spark.read.parquet(f"{path}{EXPIRED}").collect()}
        left = [unquote(file) for file in table.inputFiles() if urlsplit(file).path not in gone]
        table = reader.option("basePath", path).parquet(*left) if left else table.filter(F.lit(False))
    # Partition columns come back last from a partitioned folder; keep the bronze order.
    return table.select(*[f.name for f in schema.fields])


def keep_all_progress(spark: SparkSession) -> None:
    """Keep the report of every micro-batch of a run, from which its counts are summed."""
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", str(2**31 - 1))


def run_bronze(
    zone: LandingZone,
    wh: Warehouse,
    spec: BronzeSpec,
    files: DataFrame | None = None,
    files_per_batch: int | None = None,
    lines: DataFrame | None = None,
) -> list[BatchMetrics]:
    """Ingest every announced file not ingested before; returns per-batch gate metrics.

    Runs the stream to completion of what is available (``availableNow``),
    then stops; the next run resumes from the checkpoint. With
    ``files_per_batch=1`` each arrivals file (one landing month) is one
    micro-batch. ``lines`` must hold the lines of all files that wait (default:
    the feed's whole table).
    """
    spark = zone.spark
    files = files if files is not None else zone.files()
    frozen = frozen_schema(wh, spec, files)
    reader = spark.readStream.schema(LOG_SCHEMA).option("maxFileAge", NO_AGE_LIMIT)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = arrivals_path(wh, spec.table_name)
    if not path_exists(spark, path):
        return []
    arrivals = without_withdrawn(wh, reader.parquet(path)).observe(
        f"arrivals_{spec.table_name}", F.count(F.lit(1)).alias("new_files"), F.date_format(F.min("landed_at"), "yyyy-MM-dd").alias("first_landed"))
    rows = without_erased(wh, spec.table_name, bronze_rows(zone.lines(spec.table_name) if lines is None else lines, arrivals, frozen))
    ok = gate(rows, rule_column(frozen, spec.rule_column))
    observed = rows.observe(
        f"gate_{spec.table_name}",
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(ok).alias("passed"),
        F.count_if(~ok).alias("dropped"),
        F.count_if(ok & F.col(RESCUED).isNotNull()).alias("rescued"),
    )
    writer = observed.filter(ok).writeStream.format("parquet").options(**ROW_GROUPS).outputMode("append")
    if spec.partition_cols:
        writer = writer.partitionBy(*spec.partition_cols)
    keep_all_progress(spark)
    query = (writer.option("checkpointLocation", wh.checkpoint(spec.target))
             .option("path", wh.path(spec.target)).trigger(availableNow=True).start())
    query.awaitTermination()
    out = []
    for p in query.recentProgress:
        metrics = p.observedMetrics or {}
        a = metrics.get(f"arrivals_{spec.table_name}")
        g = metrics.get(f"gate_{spec.table_name}")
        if a is None or not a["new_files"]:
            continue
        first = a["first_landed"]
        month = dt.date.fromisoformat(str(first)[:10]).replace(day=1) if first is not None else None
        out.append(BatchMetrics(
            batch_id=p.batchId, batch_month=month, new_files=int(a["new_files"]),
            rows_in=int(g["rows_in"] or 0) if g else 0, passed=int(g["passed"] or 0) if g else 0,
            dropped=int(g["dropped"] or 0) if g else 0, rescued=int(g["rescued"] or 0) if g else 0,
        ))
    return out


def ingest(
    zone: LandingZone,
    wh: Warehouse,
    spec: BronzeSpec,
    before=None,
    monthly: bool = False,
    files: DataFrame | None = None,
) -> list[BatchMetrics]:
    """Announce newly landed files and ingest them; one call is one run.

    With ``monthly``, each landing month is a batch that reads the lines of that month only.
    """
    files = files if files is not None else zone.files()
    if monthly:
        metrics = ingest_months(zone, wh, spec, files, before)
    else:
        publish_arrivals(wh, files, spec.table_name, before, monthly=False)
        metrics = run_bronze(zone, wh, spec, files)
    if metrics:
        wh.record_rule_counts(spec.target, [(GATE_RULE, "DROP", sum(m.passed for m in metrics),
                                             sum(m.dropped for m in metrics))])
    return metrics


def ingest_months(zone: LandingZone, wh: Warehouse, spec: BronzeSpec, files: DataFrame, before=None) -> list[BatchMetrics]:
    # First what a run that stopped half-way announced but did not ingest.
    metrics = run_bronze(zone, wh, spec, files, files_per_batch=1)
    waiting, months = waiting_arrivals(wh, files, spec.table_name, before)
    if len(months) < 2:
        publish_arrivals(wh, files, spec.table_name, before)
        return metrics + run_bronze(zone, wh, spec, files, files_per_batch=1)
    lines = lines_by_month(wh, zone.lines(spec.table_name), waiting)
    for month in months:
        announce_month(wh, waiting, spec.table_name, month)
        metrics += run_bronze(zone, wh, spec, files, lines=of_month(lines, month))
    return metrics


def metrics_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)
