"""The warehouse's stored tables: logical names mapped to Parquet folders.

Three kinds of table live below the warehouse root:

* Stream tables (bronze, staging, streaming gold) are plain folders written
  by Structured Streaming file sinks; their ``_spark_metadata`` log makes each
  micro-batch visible exactly once, also to batch readers.
* Published tables (silver targets, gold tables, control tables) are replaced
  as a whole. Each write goes to a new version folder and becomes visible
  only once its job has committed (``_SUCCESS``), so readers never see a
  partial table and a failed refresh leaves the previous version in place.
* Bucketed tables (``strata.streaming.buckets``) are replaced a few key
  buckets at a time; a published manifest names each bucket's current files.

Logical names are ``catalog.schema.table`` or bare; dots become folders.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import made_by_this_run

SUCCESS_MARKER = "_SUCCESS"
VERSION_PREFIX = "v="
# Columns of tables stored by key bucket: a row's bucket, the write it belongs to, and what only the next batch needs.
BUCKET, WRITE, KEPT = "__bucket", "__write", "__kept_"
GONE = f"{KEPT}gone"


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def last_change(spark: SparkSession, path: str) -> int:
    """When a file, or the newest file of a folder, was written, in milliseconds."""
    fs, p = hadoop_fs(spark, path)
    return max(int(s.getModificationTime()) for s in fs.listStatus(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def count_data_files(spark: SparkSession, path: str) -> int:
    """Parquet data files below a folder (recursively)."""
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return 0
    it = fs.listFiles(p, True)
    n = 0
    while it.hasNext():
        name = str(it.next().getPath().getName())
        if name.endswith(".parquet"):
            n += 1
    return n


def manifest_name(name: str) -> str:
    """The published table that lists which files a table stored by key bucket consists of."""
    return f"{name}__buckets"


def bucketed_rows(spark: SparkSession, entries: Sequence[tuple[int, str]]) -> DataFrame:
    """The rows of some buckets, each from the folder that holds its current state; all stored columns."""
    held: dict[str, list[int]] = {}
    for bucket, folder in entries:
        held.setdefault(folder, []).append(bucket)
    stored = spark.read.option("basePath", next(iter(held)).rsplit("/", 1)[0]).parquet(*held)
    current = [(F.col(WRITE) == folder.rsplit("=", 1)[1]) & F.col(BUCKET).isin(buckets) for folder, buckets in held.items()]
    return stored.filter(reduce(or_, current)).drop(WRITE)


def visible_rows(stored: DataFrame) -> DataFrame:
    """Stored rows of a bucketed table as readers see them: without deleted keys and what is kept for the next batch."""
    rows = stored.filter(~F.col(GONE)) if GONE in stored.columns else stored
    return rows.drop(BUCKET, *[c for c in stored.columns if c.startswith(KEPT)])


class Warehouse:
    """Stored tables of one warehouse, below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.comments: dict[str, str] = {}
        self.properties: dict[str, dict[str, str]] = {}
        self.rule_counts: dict[str, list[tuple[str, str, int, int]]] = {}
        starts = f"{self.root}/stream_starts"
        self.stream_starts = {name: len(list_dirs(spark, f"{starts}/{name}")) for name in list_dirs(spark, starts)}

    # -- names -------------------------------------------------------------
    def _folder(self, name: str, start: int | None = None) -> str:
        start = self.stream_starts.get(name) if start is None else start
        return "/".join(p for p in name.split(".") if p) + (f"-restart{start}" if start else "")

    def path(self, name: str) -> str:
        return f"{self.root}/tables/{self._folder(name)}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{self._folder(name)}"

    def restart_stream(self, name: str) -> None:
        """Let a stream table begin anew: its next run reads its whole source again into a fresh folder."""
        start = self.stream_starts.get(name, 0) + 1
        fs, marker = hadoop_fs(self.spark, f"{self.root}/stream_starts/{name}/{start}")
        fs.mkdirs(marker)
        self.stream_starts[name] = start

    def location(self, logical: str) -> str:
        """A folder for a logical location such as a schema store path."""
        return f"{self.root}/locations/" + logical.strip("/")

    # -- published tables --------------------------------------------------
    def _versions(self, name: str) -> list[str]:
        base = self.path(name)
        out = []
        for d in list_dirs(self.spark, base):
            if d.startswith(VERSION_PREFIX) and path_exists(self.spark, f"{base}/{d}/{SUCCESS_MARKER}"):
                out.append(d)
        return out

    def current_path(self, name: str) -> str | None:
        versions = self._versions(name)
        return f"{self.path(name)}/{versions[-1]}" if versions else None

    def old_versions(self, name: str) -> list[str]:
        """Folders that a table's current version has replaced: published versions, and a stream table's earlier starts."""
        if starts := self.stream_starts.get(name):
            return [f"{self.root}/tables/{self._folder(name, start)}" for start in range(starts)]
        current = self.current_path(name)
        folders = [f"{self.path(name)}/{d}" for d in list_dirs(self.spark, self.path(name)) if d.startswith(VERSION_PREFIX)]
        return [folder for folder in folders if current and folder < current]

    def remove_folders(self, folders: Sequence[str]) -> list[str]:
        """Remove folders or files that this run made; returns the existing ones that it did not make and therefore keeps."""
        kept = []
        for folder in folders:
            fs, path = hadoop_fs(self.spark, folder)
            if not fs.exists(path):
                continue
            if made_by_this_run(folder):
                fs.delete(path, True)
            else:
                kept.append(folder)
        return kept

    def exists(self, name: str) -> bool:
        return (self.current_path(name) is not None or self.current_path(manifest_name(name)) is not None
                or path_exists(self.spark, f"{self.path(name)}/_spark_metadata"))

    def publish(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        comment: str | None = None,
        properties: Mapping[str, str] | None = None,
        max_records_per_file: int | None = None,
    ) -> str:
        """Replace a table atomically for readers; returns the new version folder."""
        target = f"{self.path(name)}/{VERSION_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        writer.parquet(target)
        if comment or properties:
            self.comments[name] = comment or ""
            self.properties[name] = dict(properties or {})
            self._write_properties(target, {"comment": comment, "properties": dict(properties or {})})
        return target

    def _write_properties(self, version_dir: str, doc: dict) -> None:
        """A small sidecar inside the version folder; names starting with ``_`` are skipped by readers."""
        fs, p = hadoop_fs(self.spark, f"{version_dir}/_properties.json")
        out = fs.create(p, False)
        try:
            out.write(bytearray(json.dumps(doc).encode("utf-8")))
        finally:
            out.close()

    def table_properties(self, name: str) -> dict:
        """Comment and properties stored with the current version of a published table."""
        current = self.current_path(name)
        if current is None or not path_exists(self.spark, f"{current}/_properties.json"):
            return {}
        fs, p = hadoop_fs(self.spark, f"{current}/_properties.json")
        stream = fs.open(p)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            text = reader.readLine()
        finally:
            stream.close()
        return json.loads(text)

    def read(self, name: str) -> DataFrame:
        """A stored table: the latest committed version, a bucketed table's current files, or a stream table's folder."""
        current = self.current_path(name)
        if current is not None:
            return self.spark.read.parquet(current)
        manifest = self.current_path(manifest_name(name))
        if manifest is not None:
            entries = self.spark.read.parquet(manifest).collect()
            if "bucket" in entries[0]:
                return visible_rows(bucketed_rows(self.spark, [(row["bucket"], row["folder"]) for row in entries]))
            return self.spark.read.parquet(*[row["folder"] for row in entries])
        stream_dir = self.path(name)
        if path_exists(self.spark, f"{stream_dir}/_spark_metadata"):
            return self.spark.read.parquet(stream_dir)
        raise FileNotFoundError(f"table {name} has not been written")

    def record_rule_counts(self, table: str, counts: Sequence[tuple[str, str, int, int]]) -> None:
        """Keep the (rule, action, passed, failed) counts of a publish, in memory and on disk."""
        self.rule_counts[table] = list(counts)
        if not counts:
            return
        rows = [(table, r, a, int(p), int(f)) for r, a, p, f in counts]
        df = self.spark.createDataFrame(
            rows, "table_name STRING, rule_name STRING, action STRING, passed BIGINT, failed BIGINT"
        ).withColumn("recorded_at", F.current_timestamp())
        # One folder per record: tables of one layer publish concurrently, and
        # concurrent appends into one folder would collide when committing.
        df.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/metrics/rule_counts/{uuid.uuid4().hex}")

    def recorded_rule_counts(self) -> DataFrame:
        """Every rule count recorded in this warehouse."""
        return self.spark.read.option("recursiveFileLookup", "true").parquet(f"{self.root}/metrics/rule_counts")

    def refresh(self, df: DataFrame, name: str, **kwargs: Any) -> DataFrame:
        """Publish and return the stored rows (which also cuts the lineage)."""
        self.publish(df, name, **kwargs)
        return self.read(name)


# -- row-level maintenance of any published table --------------------------------


def append_rows(
    existing: DataFrame,
    rows: DataFrame,
    defaults: Mapping[str, Column] | None = None,
    identity: str | None = None,
) -> DataFrame:
    """Existing rows plus new ones, filling column defaults and an identity column.

    Columns the new rows lack take their default (NULL if none). Identity
    values continue after the current maximum, densely, without moving the
    new rows through one task.
    """
    defaults = dict(defaults or {})
    cols = []
    for field in existing.schema.fields:
        if field.name in rows.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(defaults[field.name].cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    new = rows.select(*cols)
    if identity:
        # id = current maximum + offset of the row's partition + its number
        # within the partition. Only the maximum and one count per partition
        # reach the driver, so no task ever holds all new rows.
        top = existing.agg(F.max(identity)).first()[0] or 0
        tagged = new.withColumn("__pid", F.spark_partition_id()).withColumn("__mid", F.monotonically_increasing_id())
        counts = sorted((r["__pid"], r["count"]) for r in tagged.groupBy("__pid").count().collect())
        bases, running = [], top
        for pid, n in counts:
            bases.append((pid, running))
            running += n
        spark = existing.sparkSession
        offsets = spark.createDataFrame(bases, "__pid INT, __base BIGINT")
        numbered = tagged.join(F.broadcast(offsets), "__pid").withColumn(
            "__n", F.row_number().over(Window.partitionBy("__pid").orderBy("__mid")))
        new = numbered.withColumn(
            identity, (F.col("__base") + F.col("__n")).cast(existing.schema[identity].dataType)
        ).select(*existing.columns)
    return existing.unionByName(new)


def update_rows(df: DataFrame, predicate: str | Column, assignments: Mapping[str, Column], flag: str | None = None) -> DataFrame:
    """Set columns on the rows where the predicate is true; others are unchanged.

    A NULL predicate leaves the row unchanged. With ``flag``, adds a boolean
    column telling which rows the update touched.
    """
    cond = F.coalesce(F.expr(predicate) if isinstance(predicate, str) else predicate, F.lit(False))
    out = df.select(
        *[
            (F.when(cond, assignments[c]).otherwise(F.col(c)).cast(df.schema[c].dataType) if c in assignments else F.col(c)).alias(c)
            for c in df.columns
        ],
        *([cond.alias(flag)] if flag else []),
    )
    return out


def delete_rows(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Rows where the predicate is false or NULL."""
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.filter(~F.coalesce(cond, F.lit(False)))
