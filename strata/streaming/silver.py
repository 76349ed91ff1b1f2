"""Silver: bronze streams into staging logs, and staging logs fold into keyed targets.

The staging log is an append-only Structured Streaming file sink fed by the
bronze table, which is itself a file-sink folder: the stream takes only rows
of bronze files it has not read, and bronze files deleted upstream after
being read emit nothing and raise nothing.

A keyed target is a function of the whole staging log (SCD 1 or 2). A full
refresh recomputes it; an incremental refresh recomputes only the keys a
batch touched, from the log, and keeps every other row, so a late change
rewrites exactly the history it precedes and a replayed batch changes
nothing. Targets are published as new versions, never read while written.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators import cdc
from strata.operators.conform import conform
from strata.operators.quality import FAIL, CheckedFrame, passing, quarantined
from strata.plans.specs import SilverSpec
from strata.sources.landing import INGEST_TIME, METADATA_TIME, RESCUED, SOURCE_METADATA
from strata.sources.tables import SUCCESS_MARKER, Warehouse, last_change, path_exists
from strata.streaming.bronze import BATCH_COLUMN, ROW_GROUPS, keep_all_progress, stored_bronze

SYSTEM_COLUMNS = [RESCUED, INGEST_TIME, SOURCE_METADATA, METADATA_TIME]
PROCESSED_AT = "silver_processed_timestamp"


def staging_frame(bronze: DataFrame, spec: SilverSpec, clock: Column | None = None) -> DataFrame:
    """Renames, ordered derivations, then the processing stamp named by the spec.

    A spec that names a business column keeps that column's values; the stamp then has its usual name.
    """
    rows = conform(bronze, spec.column_mappings, spec.transformations)
    name = PROCESSED_AT if spec.sequence_by_column in rows.columns else spec.sequence_by_column
    return conform(rows, stamp_column=name, clock=clock)


def staged_now(wh: Warehouse, spec: SilverSpec, bronze_path: str, bronze_schema) -> DataFrame:
    """Every stored bronze row as the spec stages it, before any rule."""
    return staging_frame(stored_bronze(wh, bronze_path, bronze_schema), spec)


def quarantine_name(spec: SilverSpec) -> str:
    return f"{spec.staging_table_name}_quarantine"


def run_staging(wh: Warehouse, spec: SilverSpec, bronze_path: str, bronze_schema, enforce_rules: bool = False) -> int:
    """Append the bronze rows not staged yet to the staging log; returns rows appended.

    With ``enforce_rules``, rows that violate a DROP rule go to the quarantine table
    instead, and a violated FAIL rule raises before anything is appended.
    """
    spark = wh.spark
    if not path_exists(spark, bronze_path):
        return 0
    stored = bronze_schema
    if not path_exists(spark, f"{bronze_path}/_spark_metadata"):
        stored = T.StructType([*bronze_schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])  # a folder per batch of real files
    # Partition columns come back last from a partitioned folder; keep the bronze order.
    stream = spark.readStream.schema(stored).parquet(bronze_path).select(*[f.name for f in bronze_schema.fields])
    keep_all_progress(spark)
    staged = staging_frame(stream, spec)
    if enforce_rules and spec.rules:
        if fatal := [r for r in spec.rules if r.effective_action == FAIL]:
            CheckedFrame(staged_now(wh, spec, bronze_path, bronze_schema), fatal)
        name = quarantine_name(spec)
        (quarantined(staged, spec.rules).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", wh.checkpoint(name)).option("path", wh.path(name))
         .trigger(availableNow=True).start().awaitTermination())
        staged = passing(staged, spec.rules)
    staged = staged.observe(f"staging_{spec.config_id}", F.count(F.lit(1)).alias("rows"))
    query = (staged.writeStream.format("parquet").options(**ROW_GROUPS).outputMode("append")
             .option("checkpointLocation", wh.checkpoint(spec.staging_table_name))
             .option("path", wh.path(spec.staging_table_name))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    total = 0
    for p in query.recentProgress:
        m = (p.observedMetrics or {}).get(f"staging_{spec.config_id}")
        if m is not None:
            total += int(m["rows"] or 0)
    return total


@dataclass
class FoldPlan:
    """How a staging log folds into its target."""

    keys: list[str]
    sequence: str
    business: list[str]
    scd_type: int
    drop: list[str]
    # Columns that settle which change of one sequence value counts, before the business columns.
    ties: list[str] = field(default_factory=list)
    # SQL that marks delete events; a key whose latest change is one has no row in an SCD 1 target.
    deleted: str | None = None


def fold_plan(staging_columns: list[str], spec: SilverSpec) -> FoldPlan:
    """Keys after renaming; business columns are all but lineage and stamp.

    File time orders changes, unless the spec names a business column for that.
    """
    if spec.scd_type not in (1, 2):
        raise ValueError(f"{spec.target_silver_table}: scd_type must be 1 or 2, not {spec.scd_type}")
    keys = spec.resolved_keys(staging_columns)
    hidden = set(SYSTEM_COLUMNS) | {spec.sequence_by_column, PROCESSED_AT}
    business = [c for c in staging_columns if c not in hidden and c not in keys]
    if spec.sequence_by_column != PROCESSED_AT and PROCESSED_AT in staging_columns:
        return FoldPlan(keys, spec.sequence_by_column, business, spec.scd_type, [METADATA_TIME, PROCESSED_AT], [METADATA_TIME])
    return FoldPlan(keys, METADATA_TIME, business, spec.scd_type, [METADATA_TIME, spec.sequence_by_column])


def fold(log: DataFrame, plan: FoldPlan) -> DataFrame:
    """The keyed target of a change log."""
    if plan.scd_type == 2:
        out = cdc.scd2(log, plan.keys, plan.sequence, [*plan.ties, *plan.business], track=plan.business, deleted=plan.deleted)
    else:
        out = cdc.scd1(log, plan.keys, plan.sequence, [*plan.ties, *plan.business], deleted=plan.deleted)
    return out.drop(*[c for c in plan.drop if c in out.columns])


def target_comment(spec: SilverSpec) -> str:
    return f"Folded from its change log by key, as SCD type {spec.scd_type}"


TARGET_PROPERTIES = {"quality": "silver", "layer": "silver"}


def apply_changes(wh: Warehouse, spec: SilverSpec, log: DataFrame | None = None) -> DataFrame:
    """Recompute the target from the whole staging log and publish it."""
    log = log if log is not None else wh.read(spec.staging_table_name)
    target = fold(log, fold_plan(log.columns, spec))
    return wh.refresh(target, spec.target_silver_table, comment=target_comment(spec), properties=TARGET_PROPERTIES)


def out_of_date(wh: Warehouse, spec: SilverSpec) -> bool:
    """Whether rows were staged since the target was published, or it never was."""
    target = wh.current_path(spec.target_silver_table)
    return target is None or (last_change(wh.spark, f"{wh.path(spec.staging_table_name)}/_spark_metadata")
                              >= last_change(wh.spark, f"{target}/{SUCCESS_MARKER}"))


def key_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Equal keys, NULLs included; ``right`` has them as ``__touched_<key>``."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[f"__touched_{k}"])
        cond = c if cond is None else cond & c
    return cond


def apply_touched(
    wh: Warehouse, name: str, log: DataFrame, touched: DataFrame, plan: FoldPlan,
    comment: str | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Recompute only the touched keys from the log, keep all other target rows, publish.

    ``touched`` holds the distinct keys of a batch. Returns the new target and
    the previous rows of the touched keys (None on the first publish).
    """
    t = touched.select(*[F.col(k).alias(f"__touched_{k}") for k in plan.keys]).distinct()
    recomputed = fold(log.join(t, key_match(log, t, plan.keys), "left_semi"), plan)
    if wh.exists(name):
        old = wh.read(name)
        kept = old.join(t, key_match(old, t, plan.keys), "left_anti")
        previous = old.join(t, key_match(old, t, plan.keys), "left_semi")
        new = kept.unionByName(recomputed)
    else:
        previous, new = None, recomputed
    stored = wh.refresh(new, name, comment=comment)
    return stored, previous
