"""Incremental bronze ingestion straight from a landing folder of real files.

A ``binaryFile`` stream over the landing folder lists new files only (file
contents are never loaded by it: only path, size and modification time are
selected), and its checkpoint remembers every file already taken, with no age
limit. Each micro-batch then reads exactly its new files with the
header-binding readers of ``strata.sources.files`` (so a reordered or drifted
header binds by name), builds bronze rows with rescue and lineage, applies
the not-null gate and writes them to its own batch folder of the bronze
table, which a retried batch replaces. Work per batch grows with the new
files, not with the landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.plans.specs import BronzeSpec
from strata.sources.files import EXTENSIONS, read_landed
from strata.sources.landing import FILE_PATH, RESCUED, bronze_rows, frozen_from_header, gate, rule_column
from strata.sources.tables import Warehouse, path_exists
from strata.streaming.bronze import BATCH_COLUMN, NO_AGE_LIMIT, BatchMetrics, load_frozen, save_frozen
from strata.streaming.erased import without_erased

# The binary-file source's own columns; only the first three are ever selected.
LISTING_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def bronze_files_path(wh: Warehouse, spec: BronzeSpec) -> str:
    return wh.path(spec.target)


def run_bronze_files(
    spark: SparkSession, wh: Warehouse, spec: BronzeSpec, landing: str, file_format: str,
    base: str | None = None, files_per_batch: int | None = None, headers: DataFrame | None = None,
) -> list[BatchMetrics]:
    """Ingest the files under ``landing`` not ingested before; returns per-batch gate metrics.

    ``base`` is the folder landing paths are relative to (default ``landing``).
    ``headers`` (``file_path``, ``header``) holds the headers under which files were
    announced, where the source keeps such a log: they count instead of the order in
    which a file happens to store its columns, so rescued values read alike in every format.
    The bronze table carries a ``batch_id`` partition column naming the
    micro-batch that wrote each row.
    """
    ext = EXTENSIONS[file_format.lower()]
    base = base or landing
    out: list[BatchMetrics] = []

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        paths = [r["path"] for r in batch.select("path").collect()]
        if not paths:
            return
        lines, log = read_landed(spark, paths, file_format, base=base)
        if headers is not None:
            announced = headers.select(FILE_PATH, F.col("header").alias("__announced"))
            log = log.join(announced, FILE_PATH, "left").withColumn("header", F.coalesce("__announced", "header")).drop("__announced")
        frozen = load_frozen(wh, spec.schema_store)
        if frozen is None:
            first = log.orderBy("file_time", FILE_PATH).select("header").first()
            frozen = frozen_from_header(first["header"])
            save_frozen(wh, spec.schema_store, frozen)
        rows = without_erased(wh, spec.table_name, bronze_rows(lines, log, frozen))
        ok = gate(rows, rule_column(frozen, spec.rule_column))
        target = f"{bronze_files_path(wh, spec)}/{BATCH_COLUMN}={batch_id}"
        seen = Observation()
        writer = rows.observe(seen, F.count(F.lit(1)).alias("n"), F.count_if(ok).alias("passed"),
                              F.count_if(ok & F.col(RESCUED).isNotNull()).alias("rescued")).filter(ok).write.mode("overwrite")
        if spec.partition_cols:
            writer = writer.partitionBy(*spec.partition_cols)
        writer.parquet(target)
        counts = {"n": 0, "passed": 0, "rescued": 0} | seen.get  # files without lines count nothing
        out.append(BatchMetrics(batch_id, None, len(paths), int(counts["n"]), int(counts["passed"]),
                                int(counts["n"]) - int(counts["passed"]), int(counts["rescued"])))

    if not path_exists(spark, landing):
        return out
    reader = (spark.readStream.format("binaryFile").schema(LISTING_SCHEMA).option("pathGlobFilter", f"*{ext}")
              .option("recursiveFileLookup", "true").option("maxFileAge", NO_AGE_LIMIT))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    listing = reader.load(landing).select("path", "modificationTime", "length")
    query = (listing.writeStream.foreachBatch(per_batch)
             .option("checkpointLocation", wh.checkpoint(f"{spec.target}.{file_format}"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return out


def read_bronze_files(wh: Warehouse, spec: BronzeSpec) -> DataFrame:
    """The bronze table written by ``run_bronze_files``, all batches."""
    return wh.spark.read.parquet(bronze_files_path(wh, spec))
