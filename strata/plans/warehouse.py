"""The metadata-driven warehouse: control-table rows take landed files to gold tables.

One ``Pipeline`` run reads each control table once, then runs the layers in
order: bronze (one incremental stream per active feed), staging (one stream
per active silver row), silver targets (the fold of each staging log), and
gold (active rows in ``config_id`` order, each reading stored silver tables
or earlier gold tables). Configuration changes take effect on the next run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.marts import build_mart
from strata.operators.quality import CheckedFrame, ExpectationFailed
from strata.plans import specs as S
from strata.plans.gold import warehouse_for
from strata.plans.reports import late_files
from strata.sources.landing import LandingZone, bronze_rows, bronze_schema, gate, rule_column
from strata.sources.tables import Warehouse, path_exists
from strata.streaming import bronze as B
from strata.streaming import silver as SV
from strata.streaming.files import run_bronze_files


@dataclass
class RunReport:
    bronze: dict[str, list[B.BatchMetrics]] = field(default_factory=dict)
    staging: dict[str, int] = field(default_factory=dict)
    silver: dict[str, DataFrame] = field(default_factory=dict)
    gold: dict[str, DataFrame] = field(default_factory=dict)
    gold_rules: dict[str, list] = field(default_factory=dict)
    failed: dict[str, str] = field(default_factory=dict)


def in_parallel(fn: Callable, items: Iterable) -> list:
    """Run ``fn`` over independent items concurrently; Spark schedules their jobs side by side.

    Used for the tables of one layer, which never read each other.
    """
    items = list(items)
    if len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        return list(pool.map(fn, items))


class Pipeline:
    """A warehouse driven by the three control tables of a landing zone.

    Landed lines come from the zone's tables or, with ``from_files``, from the
    files below each bronze row's ``source_path``, in its ``file_format``.
    ``control`` reads a control table by name, the zone's own by default.
    With ``enforce_rules``, the silver rules act before rows are staged. With
    ``target_buckets``, incremental runs store silver targets in so many key
    buckets and rewrite only those that a batch touches.
    """

    def __init__(self, zone: LandingZone, wh: Warehouse, enforce_rules: bool = False, target_buckets: int | None = None,
                 from_files: bool = False, control: Callable[[str], DataFrame] | None = None):
        self.zone, self.wh, self.spark = zone, wh, zone.spark
        self.enforce_rules, self.target_buckets = enforce_rules, target_buckets
        self.from_files, self.control = from_files, control or zone.table
        self.failed_staging: dict[str, str] = {}
        self.load_config()

    def load_config(self) -> None:
        """Read each control table once; only active rows are kept."""
        self.bronze_specs = S.bronze_specs(self.control("bronze_config"))
        self.silver_specs = S.silver_specs(self.control("silver_config"))
        self.gold_specs = S.gold_specs(self.control("gold_config"))

    def bronze_spec(self, table_name: str) -> S.BronzeSpec:
        return next(s for s in self.bronze_specs if s.table_name == table_name)

    # -- layers ---------------------------------------------------------------------
    def run_bronze(self, before=None, monthly: bool = False, files: DataFrame | None = None) -> dict:
        """Ingest what has landed and was not read before; the limits apply to the zone's landing log."""
        if self.from_files:
            runs = in_parallel(lambda s: run_bronze_files(self.spark, self.wh, s, s.source_path, s.file_format), self.bronze_specs)
            return {s.table_name: r for s, r in zip(self.bronze_specs, runs)}
        files = files if files is not None else self.zone.files()
        runs = in_parallel(lambda s: B.ingest(self.zone, self.wh, s, before=before, monthly=monthly, files=files),
                           self.bronze_specs)
        return {s.table_name: r for s, r in zip(self.bronze_specs, runs)}

    def bronze_source(self, spec: S.SilverSpec) -> tuple[str, object]:
        b = self.bronze_spec(spec.bronze_table_name)
        frozen = B.load_frozen(self.wh, b.schema_store)
        return self.wh.path(b.target), bronze_schema(frozen)

    def run_staging(self) -> dict[str, int]:
        """Stage new bronze rows; a table whose FAIL rule is violated keeps its log and is noted in ``failed_staging``."""
        self.failed_staging = {}

        def one(spec):
            try:
                return SV.run_staging(self.wh, spec, *self.bronze_source(spec), enforce_rules=self.enforce_rules)
            except ExpectationFailed as err:
                self.failed_staging[spec.staging_table_name] = str(err)
                self.wh.record_rule_counts(spec.staging_table_name, err.counts)
                return 0

        return dict(zip([s.staging_table_name for s in self.silver_specs], in_parallel(one, self.silver_specs)))

    def apply_silver(self, feeds: set[str] | None = None) -> dict[str, DataFrame]:
        """Fold the staging logs into their targets; with ``feeds``, those of other feeds only if their logs have grown since."""
        ready = [s for s in self.silver_specs if self.wh.exists(s.staging_table_name)
                 and (feeds is None or s.bronze_table_name in feeds or SV.out_of_date(self.wh, s))]
        return dict(zip([s.target_silver_table for s in ready], in_parallel(lambda s: SV.apply_changes(self.wh, s), ready)))

    def build_gold(self) -> tuple[dict[str, DataFrame], dict[str, list], dict[str, str]]:
        built, rules, failed = {}, {}, {}
        for spec in self.gold_specs:
            sources = [self.wh.read(name) for name in spec.sources]
            try:
                checked = CheckedFrame(build_mart(spec, sources), spec.rules, name=spec.target)
            except ExpectationFailed as err:
                failed[spec.target] = str(err)
                continue
            built[spec.target] = self.wh.refresh(checked.frame, spec.target, comment=spec.description)
            rules[spec.target] = checked.counts()
            self.wh.record_rule_counts(spec.target, rules[spec.target])
        return built, rules, failed

    def refresh(self, before=None, feeds: set[str] | None = None) -> RunReport:
        """One run through bronze, staging, silver and gold; ``feeds`` are those whose silver targets must be folded anew."""
        report = RunReport()
        report.bronze = self.run_bronze(before=before)
        report.staging = self.run_staging()
        report.silver = self.apply_silver(feeds)
        report.gold, report.gold_rules, report.failed = self.build_gold()
        report.failed |= self.failed_staging
        return report

    def table_counts(self) -> list[tuple[str, str, int]]:
        """(layer, table name, rows) of every table the control rows name."""
        out = []
        for b in self.bronze_specs:
            if path_exists(self.spark, self.wh.path(b.target)):
                out.append(("bronze", b.target, B.read_bronze(self.wh, b).count()))
        for s in self.silver_specs:
            if self.wh.exists(s.staging_table_name):
                out.append(("staging", s.staging_table_name, self.wh.read(s.staging_table_name).count()))
            if self.wh.exists(s.target_silver_table):
                out.append(("silver", s.target_silver_table, self.wh.read(s.target_silver_table).count()))
        for g in self.gold_specs:
            if self.wh.exists(g.target):
                out.append(("gold", g.target, self.wh.read(g.target).count()))
        return out


def pipeline_for(spark: SparkSession, data_dir: str, name: str, enforce_rules: bool = False, target_buckets: int | None = None) -> Pipeline:
    return Pipeline(LandingZone(spark, data_dir), warehouse_for(spark, name), enforce_rules, target_buckets)


# -- registered jobs ---------------------------------------------------------------------


def bronze_ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every active feed into its bronze table; files, lines in, dropped, written and rescued."""
    p = pipeline_for(spark, data_dir, "bronze_ingest_feeds")
    metrics = p.run_bronze()
    files = p.zone.files()
    per_feed = {r["feed"]: r["n"] for r in files.groupBy("feed").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = []
    for s in p.bronze_specs:
        ms = metrics[s.table_name]
        rows_in, dropped = sum(m.rows_in for m in ms), sum(m.dropped for m in ms)
        rows.append((s.table_name, per_feed.get(s.table_name, 0), rows_in, dropped, rows_in - dropped,
                     sum(m.rescued for m in ms)))
    return spark.createDataFrame(rows, "table_name STRING, files BIGINT, rows_in BIGINT, rows_dropped BIGINT, "
                                       "rows_written BIGINT, rows_rescued BIGINT")


def bronze_not_null_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed and dropped lines of each active feed's not-null gate."""
    p = pipeline_for(spark, data_dir, "bronze_not_null_gate")
    metrics = p.run_bronze()
    rows = [(s.table_name, s.rule_column, sum(m.passed for m in metrics[s.table_name]),
             sum(m.dropped for m in metrics[s.table_name])) for s in p.bronze_specs]
    return spark.createDataFrame(rows, "feed STRING, rule_column STRING, passed BIGINT, dropped BIGINT")


def _monthly(spark: SparkSession, data_dir: str, name: str) -> tuple[Pipeline, dict]:
    p = pipeline_for(spark, data_dir, name)
    return p, p.run_bronze(monthly=True)


def ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed file ingested once, in monthly batches of landing time; new files and lines per batch."""
    p, metrics = _monthly(spark, data_dir, "ingest_incremental")
    rows = [(feed, m.batch_month, m.new_files, m.passed) for feed, ms in metrics.items() for m in ms]
    return spark.createDataFrame(rows, "feed STRING, batch_month DATE, new_files BIGINT, new_lines BIGINT")


def gate_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gate's passed and dropped lines per streaming batch, observed while the stream runs."""
    p, metrics = _monthly(spark, data_dir, "gate_metrics_stream")
    rows = [(feed, m.batch_month, m.passed, m.dropped) for feed, ms in metrics.items() for m in ms]
    return spark.createDataFrame(rows, "feed STRING, batch_month DATE, passed BIGINT, dropped BIGINT")


RESTART_CUTOFF = "2025-07-01 00:00:00"


def bronze_restart_resume(spark: SparkSession, data_dir: str, cutoff: str = RESTART_CUTOFF) -> DataFrame:
    """Three runs on one checkpoint: files landed before a cut-off, then all, then nothing new."""
    p = pipeline_for(spark, data_dir, "bronze_restart_resume")
    rows = []
    for run, before in [(1, cutoff), (2, None), (3, None)]:
        metrics = p.run_bronze(before=before)
        for s in p.bronze_specs:
            ms = metrics[s.table_name]
            rows.append((s.table_name, run, sum(m.new_files for m in ms), sum(m.passed for m in ms)))
    return spark.createDataFrame(rows, "table_name STRING, run INT, files_read BIGINT, rows_written BIGINT")


def bronze_partitioned_sink(spark: SparkSession, data_dir: str, feed: str = "products") -> DataFrame:
    """Bronze rows per partition value of a feed partitioned by its configured columns."""
    p = pipeline_for(spark, data_dir, "bronze_partitioned_sink")
    spec = p.bronze_spec(feed)
    B.ingest(p.zone, p.wh, spec)
    stored = B.read_bronze(p.wh, spec)
    return stored.groupBy(*spec.partition_cols).agg(F.count(F.lit(1)).alias("rows"))


def ingest_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file of an active feed: file name, modification time and bronze lines written."""
    p = pipeline_for(spark, data_dir, "ingest_lineage")
    p.run_bronze()
    active = [s.table_name for s in p.bronze_specs]
    per_file = None
    for s in p.bronze_specs:
        b = B.read_bronze(p.wh, s).groupBy(F.col("source_metadata.file_path").alias("file_path")).agg(
            F.count(F.lit(1)).alias("lines"))
        per_file = b if per_file is None else per_file.unionByName(b)
    files = p.zone.files().filter(F.col("feed").isin(active))
    return files.join(per_file, "file_path", "left").select(
        "feed", "file_path", F.regexp_extract("file_path", r"([^/]*)$", 1).alias("file_name"),
        F.col("file_time").alias("file_modification_time"), F.coalesce("lines", F.lit(0)).alias("lines"))


def file_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file of an active feed: lines, lines dropped by the gate, lines rescued, lateness."""
    zone = LandingZone(spark, data_dir)
    specs = S.bronze_specs(zone.table("bronze_config"))
    files = zone.files()
    per_file = None
    for s in specs:
        frozen = zone.frozen_columns(s.table_name, files)
        rows = bronze_rows(zone.lines(s.table_name), files.filter(F.col("feed") == s.table_name), frozen)
        ok = gate(rows, rule_column(frozen, s.rule_column))
        agg = rows.groupBy(F.col("source_metadata.file_path").alias("file_path")).agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(~ok).cast("bigint").alias("dropped"),
            F.count_if(ok & F.col("_rescued_data").isNotNull()).cast("bigint").alias("rescued"),
        )
        per_file = agg if per_file is None else per_file.unionByName(agg)
    landed = late_files(files).filter(F.col("feed").isin([s.table_name for s in specs]))
    j = landed.join(per_file, "file_path", "left")
    return j.select("file_path", "feed", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["lines", "dropped", "rescued"]],
                    F.col("late"))


def ingest_schema_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: the frozen schema (stored, then reread), drifted columns and files missing frozen columns."""
    zone = LandingZone(spark, data_dir)
    wh = warehouse_for(spark, "ingest_schema_tracking")
    files = zone.files()
    first = files.groupBy("feed").agg(F.min_by("header", F.struct("landed_at", "file_path")).alias("first_header"))
    for r in first.collect():
        B.save_frozen(wh, f"/_schemas/{r['feed']}", B.frozen_from_header(r["first_header"]))
    stored = spark.createDataFrame(
        [(r["feed"], B.load_frozen(wh, f"/_schemas/{r['feed']}")) for r in first.select("feed").collect()],
        "feed STRING, frozen_columns ARRAY<STRING>")
    cols = files.select("feed", "file_path", F.explode(F.transform(F.split("header", ","), lambda x: F.trim(x))).alias("c"))
    drift = (cols.join(stored, "feed").filter(~F.array_contains("frozen_columns", F.col("c")))
             .select("feed", "c").distinct().groupBy("feed").agg(F.array_sort(F.collect_list("c")).alias("drifted")))
    hdr = files.select("feed", F.transform(F.split("header", ","), lambda x: F.trim(x)).alias("hdr"))
    lacking = hdr.join(stored, "feed").withColumn(
        "lacks", F.size(F.array_except("frozen_columns", "hdr")) > 0)
    missing = lacking.groupBy("feed").agg(F.count_if("lacks").cast("bigint").alias("missing_files"))
    return stored.join(drift, "feed", "left").join(missing, "feed", "left").select(
        "feed", "frozen_columns", F.coalesce("drifted", F.array().cast("array<string>")).alias("drifted_columns"),
        F.coalesce("missing_files", F.lit(0)).cast("bigint").alias("missing_files"))


def ingest_rescued_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose file header has non-NULL columns outside the frozen schema, with the rescued JSON."""
    zone = LandingZone(spark, data_dir)
    files = zone.files()
    out = None
    for feed in ["crm_customer", "erp_customer", "sales"]:
        frozen = zone.frozen_columns(feed, files)
        rows = bronze_rows(zone.lines(feed), files.filter(F.col("feed") == feed), frozen)
        r = rows.filter(F.col("_rescued_data").isNotNull()).select(
            F.lit(feed).alias("feed"), F.col("source_metadata.file_path").alias("file_path"),
            F.col("_rescued_data").alias("rescued"))
        out = r if out is None else out.unionByName(r)
    return out


def silver_staging_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze tables streamed into stored staging logs: rows and column names per active silver row."""
    p = pipeline_for(spark, data_dir, "silver_staging_log")
    p.run_bronze()
    p.run_staging()
    rows = []
    for s in p.silver_specs:
        t = p.wh.read(s.staging_table_name)
        rows.append((s.staging_table_name, t.count(), t.columns))
    return spark.createDataFrame(rows, "staging_table_name STRING, rows BIGINT, column_names ARRAY<STRING>")


def _target_stats(p: Pipeline) -> list[tuple]:
    out = []
    for s in p.silver_specs:
        t = p.wh.read(s.target_silver_table)
        plan = SV.fold_plan(p.wh.read(s.staging_table_name).columns, s)
        current = F.col("__END_AT").isNull() if s.scd_type == 2 else F.lit(True)
        agg = t.agg(F.count(F.lit(1)).alias("rows"), F.count_if(current).alias("current_rows")).first()
        keys = t.select(*plan.keys).distinct().count()
        out.append((s.target_silver_table, s.scd_type, agg["rows"], agg["current_rows"], keys))
    return out


def silver_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staging log folded into its keyed target as SCD 1 or 2, ordered by file time."""
    p = pipeline_for(spark, data_dir, "silver_apply_changes")
    p.run_bronze()
    p.run_staging()
    p.apply_silver()
    return spark.createDataFrame(_target_stats(p), "target_silver_table STRING, scd_type INT, rows BIGINT, "
                                                   "current_rows BIGINT, distinct_keys BIGINT")


def gold_build_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every active gold row built in config_id order; rows written per table."""
    p = pipeline_for(spark, data_dir, "gold_build_tables")
    report = p.refresh()
    rows = [(name, df.count()) for name, df in report.gold.items()]
    return spark.createDataFrame(rows, "target_gold_table STRING, rows BIGINT")


def stored_gold_rows(p: Pipeline) -> DataFrame:
    """Every stored row of the active gold tables: the table's name, and its configured outputs in order as text."""
    rows = None
    for spec in p.gold_specs:
        stored = p.wh.read(spec.target)
        values = F.array(*[F.col(name).cast("string") for name in spec.selections or stored.columns])
        own = stored.select(F.lit(spec.target).alias("target_gold_table"), values.alias("column_values"))
        rows = own if rows is None else rows.unionByName(own)
    return rows


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run from landed files to gold, driven only by the active control rows; rows per table."""
    p = pipeline_for(spark, data_dir, "warehouse_refresh")
    p.refresh()
    return spark.createDataFrame(p.table_counts(), "layer STRING, table_name STRING, rows BIGINT")


MV_CUTOFF = "2026-01-01 00:00:00"


def materialized_view_refresh(spark: SparkSession, data_dir: str, cutoff: str = MV_CUTOFF) -> DataFrame:
    """Gold tables refreshed twice as landing grows; each refresh recomputes from current silver."""
    p = pipeline_for(spark, data_dir, "materialized_view_refresh")
    rows = []
    for as_of, before in [(dt.date.fromisoformat(cutoff[:10]), cutoff), (None, None)]:
        report = p.refresh(before=before)
        rows += [(name, as_of, df.count()) for name, df in report.gold.items()]
    return spark.createDataFrame(rows, "target_gold_table STRING, as_of DATE, rows BIGINT")
