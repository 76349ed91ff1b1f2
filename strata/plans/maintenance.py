"""Table maintenance and control-table jobs.

Row-level changes (append with defaults and identity, update, delete) work on
any published table by writing a new version; Parquet has no in-place
``UPDATE`` or ``MERGE``, and a table is never overwritten while it is read.
Compaction rewrites a published table into fewer, larger files; stream
tables (bronze, staging) are never compacted, because rewritten files would
look like new data to the streams reading them.
"""

from __future__ import annotations

import json
import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.quality import ExpectationFailed, Rule, rule_counts_frame
from strata.plans import gold as G
from strata.plans import specs as S
from strata.plans.warehouse import Pipeline, pipeline_for
from strata.sources.landing import LandingZone
from strata.sources.tables import Warehouse, append_rows, count_data_files, delete_rows, hadoop_fs, path_exists, update_rows
from strata.streaming import bronze as B
from strata.streaming import silver as SV

TARGET_FILE_BYTES = 128 * 1024 * 1024


# -- control tables --------------------------------------------------------------------


def control_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a silver_config row, filling column defaults and the identity column."""
    zone, wh = LandingZone(spark, data_dir), G.warehouse_for(spark, "control_table_append")
    config = zone.table("silver_config")
    row = spark.createDataFrame(
        [("dw.bronze.products", "dw.silver.products_history", "products_history_staging", ["product_id"], 2,
          "silver_processed_timestamp")],
        "source_bronze_table STRING, target_silver_table STRING, staging_table_name STRING, "
        "cdc_keys ARRAY<STRING>, scd_type INT, sequence_by_column STRING",
    )
    defaults = {"is_active": F.lit(True), "layer": F.lit("silver"), "scd_type": F.lit(1),
                "created_date": F.current_timestamp(), "updated_date": F.current_timestamp()}
    stored = wh.refresh(append_rows(config, row, defaults=defaults, identity="config_id"), "ctrl.silver_config")
    return stored.select("config_id", "target_silver_table", "scd_type", "is_active", "layer")


def control_table_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deactivate the active SCD 2 rows of silver_config; other rows are unchanged."""
    zone, wh = LandingZone(spark, data_dir), G.warehouse_for(spark, "control_table_update")
    updated = update_rows(zone.table("silver_config"), "scd_type = 2 AND is_active",
                          {"is_active": F.lit(False), "updated_date": F.current_timestamp()}, flag="changed")
    stored = wh.refresh(updated, "ctrl.silver_config")
    return stored.select("config_id", "scd_type", "is_active", "changed")


def control_table_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the inactive gold_config rows; rows whose predicate is NULL stay."""
    zone, wh = LandingZone(spark, data_dir), G.warehouse_for(spark, "control_table_delete")
    stored = wh.refresh(delete_rows(zone.table("gold_config"), "is_active = false"), "ctrl.gold_config")
    return stored.select("config_id", "target_gold_table", "table_type")


# -- compaction ------------------------------------------------------------------------


def _bytes(spark: SparkSession, path: str) -> int:
    fs, p = hadoop_fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def compact(wh: Warehouse, name: str, target_file_bytes: int = TARGET_FILE_BYTES) -> tuple[DataFrame, DataFrame]:
    """Rewrite a published table into files of about ``target_file_bytes``, never into more than it has; returns (before, after)."""
    current = wh.current_path(name)
    if current is None:
        raise ValueError(f"{name} is not a published table; stream tables are never compacted")
    before = wh.spark.read.parquet(current)
    files = max(1, min(count_data_files(wh.spark, current), math.ceil(_bytes(wh.spark, current) / target_file_bytes)))
    # Files are joined as they are read: no row moves to another task first.
    after = wh.refresh(before.coalesce(files), name)
    return before, after


def _leaves(schema: T.StructType, parent: Column | None = None) -> list[Column]:
    """A table's columns, those inside structs one by one."""
    out = []
    for field in schema.fields:
        column = F.col(f"`{field.name}`") if parent is None else parent[field.name]
        out += [column.isNull(), *(_leaves(field.dataType, column) if isinstance(field.dataType, T.StructType) else [column])]
    return out


def row_digest(df: DataFrame) -> Row:
    """The number of rows, and sums of two 64-bit hashes over them: equal for equal rows in any order, each copy counted.

    One pass without a shuffle of rows. Other rows give the same digest by a chance of about 1 in 2**128.
    """
    sums = [F.sum(F.xxhash64(F.lit(seed), *_leaves(df.schema)).cast("decimal(20,0)")) for seed in (1, 2)]
    return df.agg(F.count(F.lit(1)).alias("rows"), *sums).first()


def table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver targets rewritten into fewer, larger files without changing a row."""
    p = pipeline_for(spark, data_dir, "table_compaction")
    p.run_bronze()
    p.run_staging()
    p.apply_silver()
    rows = []
    for s in p.silver_specs:
        before, after = compact(p.wh, s.target_silver_table)
        was, now = row_digest(before), row_digest(after)
        rows.append((s.target_silver_table, was["rows"], now["rows"], was == now,
                     count_data_files(spark, p.wh.current_path(s.target_silver_table))))
    return spark.createDataFrame(rows, "table_name STRING, rows_before BIGINT, rows_after BIGINT, "
                                       "same_rows BOOLEAN, files_after BIGINT")


# -- validation ------------------------------------------------------------------------

_OBJECT_FIELDS = {"silver_config": ["column_mappings", "transformations"],
                  "gold_config": ["column_selections", "join_config"]}
_ARRAY_FIELDS = {"silver_config": ["data_quality_checks"],
                 "gold_config": ["source_tables", "filters", "data_quality_checks"]}


def _shape_problem(text, want: type) -> str | None:
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError as err:
        return f"does not parse as JSON: {err}"
    if not isinstance(value, want):
        return f"must be a JSON {'object' if want is dict else 'array'}"
    return None


def validate_config(bronze: list[dict], silver: list[dict], gold: list[dict]) -> list[tuple[str, str, str, str]]:
    """Problems that would make a layer fail or silently do nothing: (table, row key, field, problem)."""
    out = []
    for table, rows, key in [("silver_config", silver, "config_id"), ("gold_config", gold, "config_id")]:
        for r in rows:
            rk = str(r[key])
            for f_ in _OBJECT_FIELDS[table]:
                if (msg := _shape_problem(r.get(f_), dict)) is not None:
                    out.append((table, rk, f_, msg))
            for f_ in _ARRAY_FIELDS[table]:
                if (msg := _shape_problem(r.get(f_), list)) is not None:
                    out.append((table, rk, f_, msg))
    active_bronze = [r for r in bronze if r.get("is_active")]
    bronze_names = {r["table_name"] for r in active_bronze}
    for field_, rows, table in [("table_name", active_bronze, "bronze_config")]:
        seen = {}
        for r in rows:
            seen.setdefault(r[field_], []).append(r)
        for name, group in seen.items():
            if len(group) > 1:
                out.append((table, name, field_, "two active rows name the same table"))
    active_silver = [r for r in silver if r.get("is_active")]
    targets: dict[str, int] = {}
    for r in active_silver:
        rk = str(r["config_id"])
        if r.get("scd_type") not in (1, 2):
            out.append(("silver_config", rk, "scd_type", f"scd_type must be 1 or 2, not {r.get('scd_type')}"))
        if not r.get("cdc_keys"):
            out.append(("silver_config", rk, "cdc_keys", "no change keys"))
        src = (r.get("source_bronze_table") or "").split(".")[-1]
        if src not in bronze_names:
            out.append(("silver_config", rk, "source_bronze_table", f"{src} is no active bronze table"))
        targets[r.get("target_silver_table")] = targets.get(r.get("target_silver_table"), 0) + 1
    for r in active_silver:
        if targets.get(r.get("target_silver_table"), 0) > 1:
            out.append(("silver_config", str(r["config_id"]), "target_silver_table", "two active rows share a target"))
    active_gold = [r for r in gold if r.get("is_active")]
    gold_targets: dict[str, int] = {}
    for r in active_gold:
        rk = str(r["config_id"])
        gold_targets[r.get("target_gold_table")] = gold_targets.get(r.get("target_gold_table"), 0) + 1
        ttype = r.get("table_type")
        if ttype not in (None, "MATERIALIZED_VIEW"):
            out.append(("gold_config", rk, "table_type", f"unsupported table type {ttype}"))
        try:
            sources = json.loads(r.get("source_tables") or "[]")
            join = json.loads(r.get("join_config") or "{}")
        except ValueError:
            continue
        if isinstance(sources, list) and len(sources) >= 2:
            cond = join.get("condition") if isinstance(join, dict) else None
            if not cond:
                out.append(("gold_config", rk, "join_config", "two or more sources but no join condition"))
    for r in active_gold:
        if gold_targets.get(r.get("target_gold_table"), 0) > 1:
            out.append(("gold_config", str(r["config_id"]), "target_gold_table", "two active rows share a target"))
    # One problem per field: what comes first, its shape, explains the others.
    first = {}
    for table, row_key, field_, problem in out:
        first.setdefault((table, row_key, field_), problem)
    return [(*place, problem) for place, problem in first.items()]


def config_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each control-table row and field that would make a layer fail or silently do nothing."""
    zone = LandingZone(spark, data_dir)
    rows = {t: [r.asDict() for r in zone.table(t).collect()] for t in ["bronze_config", "silver_config", "gold_config"]}
    problems = validate_config(rows["bronze_config"], rows["silver_config"], rows["gold_config"])
    return spark.createDataFrame(problems, "config_table STRING, row_key STRING, field STRING, problem STRING")


# -- rules around publishing ---------------------------------------------------------------

NO_FUTURE_BIRTH = Rule("no_future_birth", "birth_date <= DATE'2026-06-30'", "FAIL")


def gold_fail_rule_keeps_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A refresh with a violated FAIL rule aborts, naming the rule and count; readers keep the first build."""
    zone, wh = LandingZone(spark, data_dir), G.warehouse_for(spark, "gold_fail_rule_keeps_table")
    G.build_dim_customers(zone, wh)
    try:
        G.build_dim_customers(zone, wh, rules=G.DIM_CUSTOMERS.rules + [NO_FUTURE_BIRTH])
    except ExpectationFailed as err:
        wh.record_rule_counts(G.DIM_CUSTOMERS.target, err.counts)
    else:
        raise RuntimeError("the refresh with no_future_birth was expected to fail")
    return wh.read(G.DIM_CUSTOMERS.target)


def silver_rule_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """silver_config rules applied before staging: quarantine dropped rows, count passed and failed per rule."""
    p = pipeline_for(spark, data_dir, "silver_rule_quarantine", enforce_rules=True)
    p.run_bronze()
    p.run_staging()
    p.apply_silver()
    counts = spark.createDataFrame([], "config_id BIGINT, rule_name STRING, action STRING, passed BIGINT, failed BIGINT")
    for s in p.silver_specs:
        if s.rules:
            per_rule = rule_counts_frame(SV.staged_now(p.wh, s, *p.bronze_source(s)), s.rules)
            counts = counts.unionByName(per_rule.withColumn("config_id", F.lit(s.config_id).cast("bigint")))
    return counts


def replay_config_change(p: Pipeline, new: S.SilverSpec) -> DataFrame:
    """Bring an existing target in line with changed transformations, for good.

    The staging log begins anew: all bronze rows are staged by the changed spec,
    later runs append to the same log, and the target is folded from it. Where
    retention has removed bronze data, part of the history would be lost, so
    the replay is refused and everything stays as it is.
    """
    bronze = p.bronze_spec(new.bronze_table_name)
    if path_exists(p.spark, B.expired_path(p.wh, bronze.target)):
        raise RuntimeError(f"{bronze.target} has expired files; a replay from it would cut the history of {new.target_silver_table}")
    for name in [new.staging_table_name, SV.quarantine_name(new)]:
        p.wh.restart_stream(name)
    p.silver_specs = [new if s.config_id == new.config_id else s for s in p.silver_specs]
    SV.run_staging(p.wh, new, *p.bronze_source(new), enforce_rules=p.enforce_rules)
    return SV.apply_changes(p.wh, new)


REPLAY_AFTER = "2025-07-01 00:00:00"


def silver_config_change_replay(spark: SparkSession, data_dir: str, changed_at: str = REPLAY_AFTER) -> DataFrame:
    """An SCD 2 target kept in line with a silver_config transformation that changes between two runs.

    The change makes first names title-case, once the files landed before ``changed_at``
    are in. Returns, per target, row and current-row counts before and after the
    replay, the current rows whose first name changed, the rows after the next run
    with all other files, and those of them that do not follow the new rule.
    """
    p = pipeline_for(spark, data_dir, "silver_config_change_replay")
    p.run_bronze(before=changed_at)
    p.run_staging()
    rule = "initcap(trim(cst_firstname))"
    replayed = []
    for old in [s for s in p.silver_specs if s.scd_type == 2 and "cst_firstname" in s.transformations]:
        before = SV.apply_changes(p.wh, old)
        after = replay_config_change(p, replace(old, transformations=old.transformations | {"cst_firstname": rule}))
        keys = old.resolved_keys(after.columns)
        cur_b = before.filter("__END_AT IS NULL").select(*keys, F.col("cst_firstname").alias("fb"))
        cur_a = after.filter("__END_AT IS NULL").select(*keys, F.col("cst_firstname").alias("fa"))
        diff = cur_b.join(cur_a, keys, "inner").filter(~F.col("fb").eqNullSafe(F.col("fa"))).count()
        replayed.append((old.target_silver_table, before.count(), after.count(), cur_b.count(), cur_a.count(), diff))
    p.run_bronze()
    p.run_staging()
    targets = p.apply_silver()
    rows = []
    for name, *counts in replayed:
        outdated = F.count_if(~F.col("cst_firstname").eqNullSafe(F.expr(rule)))
        rows.append((name, *counts, *targets[name].agg(F.count(F.lit(1)), outdated).first()))
    return spark.createDataFrame(
        rows, "target_silver_table STRING, rows_before BIGINT, rows_after BIGINT, current_before BIGINT, "
              "current_after BIGINT, changed_current_rows BIGINT, rows_after_next_run BIGINT, outdated_rows BIGINT")
