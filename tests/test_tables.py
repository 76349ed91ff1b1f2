"""Published tables: atomic versions, appends with defaults and identity, updates, deletes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.sources.tables import Warehouse, append_rows, delete_rows, update_rows


def test_failed_publish_keeps_previous_version(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.publish(spark.range(3), "t")
    failing = spark.range(5).select(F.assert_true(F.col("id") < 2).alias("x"), "id")
    with pytest.raises(Exception):
        wh.publish(failing, "t")
    assert wh.read("t").count() == 3


def test_append_defaults_and_identity(spark):
    existing = spark.createDataFrame([(1, "a", True), (4, "b", False)], "id BIGINT, name STRING, active BOOLEAN")
    new = spark.createDataFrame([("c",), ("d",)], "name STRING").repartition(2)
    out = append_rows(existing, new, defaults={"active": F.lit(True)}, identity="id")
    got = sorted((r.id, r.name, r.active) for r in out.collect())
    assert [g[0] for g in got] == [1, 4, 5, 6] and all(a for i, _, a in got if i > 4)


def test_update_and_delete_treat_null_predicates_as_false(spark):
    df = spark.createDataFrame([(1, True), (2, None), (3, False)], "id INT, active BOOLEAN")
    upd = update_rows(df, "active", {"active": F.lit(False)}, flag="changed")
    assert sorted((r.id, r.active, r.changed) for r in upd.collect()) == [(1, False, True), (2, None, False), (3, False, False)]
    assert sorted(r.id for r in delete_rows(df, "active = false").collect()) == [1, 2]


def test_properties_travel_with_the_version(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.publish(spark.range(2), "s.t", comment="Numbers, kept as SCD type 2", properties={"layer": "silver"})
    assert wh.table_properties("s.t") == {"comment": "Numbers, kept as SCD type 2", "properties": {"layer": "silver"}}
    assert wh.read("s.t").count() == 2


def test_rule_counts_recorded_concurrently(spark, tmp_path):
    from strata.plans.warehouse import in_parallel

    wh = Warehouse(spark, str(tmp_path))
    in_parallel(lambda i: wh.record_rule_counts(f"t{i}", [("r", "DROP", i, 1)]), range(4))
    assert sorted(r.table_name for r in wh.recorded_rule_counts().collect()) == ["t0", "t1", "t2", "t3"]
