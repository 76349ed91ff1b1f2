"""Silver rules that act before staging, and transformations that change between runs."""

from __future__ import annotations

import os
from dataclasses import replace

from strata.operators import cdc
from strata.operators.quality import Rule
from strata.plans.maintenance import silver_config_change_replay
from strata.plans.warehouse import Pipeline
from strata.sources.landing import LandingZone
from strata.sources.tables import Warehouse
from strata.streaming.silver import quarantine_name


def test_dropped_rows_are_only_in_quarantine_and_failures_change_nothing(spark, tmp_path):
    zone = LandingZone(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    p = Pipeline(zone, Warehouse(spark, str(tmp_path)), enforce_rules=True)
    p.bronze_specs = [s for s in p.bronze_specs if s.table_name == "crm_customer"]
    crm = next(s for s in p.silver_specs if s.bronze_table_name == "crm_customer")
    p.silver_specs = [crm]
    p.run_bronze(before="2025-07-01 00:00:00")
    p.run_staging()
    target = p.apply_silver()[crm.target_silver_table].count()
    staged = p.wh.read(crm.staging_table_name)
    kept = staged.count()
    assert kept and staged.where("cst_id IS NULL").count() == 0
    dropped = p.wh.read(quarantine_name(crm))
    assert dropped.count() and dropped.where("cst_id IS NOT NULL OR rule_name != 'valid_id'").count() == 0

    p.silver_specs = [replace(crm, rules=[Rule("no_one_is_single", "cst_marital_status != 'Single'", "FAIL")])]
    p.run_bronze()
    p.run_staging()
    assert list(p.failed_staging) == [crm.staging_table_name]
    assert p.wh.read(crm.staging_table_name).count() == kept
    assert p.apply_silver()[crm.target_silver_table].count() == target


def test_changed_transformation_holds_for_past_and_future_rows(spark, small_dir):
    row = silver_config_change_replay(spark, small_dir).first()
    assert row.rows_after_next_run > row.rows_after > 0 and row.outdated_rows == 0


def test_delete_closes_a_version_and_a_later_change_reopens_the_key(spark):
    # A made-up change log: (key, value, sequence, operation).
    rows = [(1, "a", 1, "I"), (1, "a", 2, "U"), (1, "a", 3, " d"), (1, "a", 4, "D"), (1, "a", 5, None), (1, "b", 6, "U"),
            (2, "x", 1, "D"), (3, None, 1, "I"), (3, None, 4, "D")]
    log = spark.createDataFrame(rows, "k INT, v STRING, seq INT, op STRING")
    history = cdc.scd2(log, ["k"], "seq", ["v", "op"], track=["v"], deleted="upper(trim(op)) = 'D'")
    assert sorted((r.k, r["__START_AT"], r.v, r["__END_AT"]) for r in history.collect()) == [
        (1, 1, "a", 3), (1, 5, "a", 6), (1, 6, "b", None), (3, 1, None, 4)]
