"""Gold building: filters before joins, join folds, ordered outputs, config errors."""

from __future__ import annotations

import pytest

from strata.operators.marts import (
    ConfigError, GoldSpec, JoinStep, build_mart, filter_where_resolvable, select_outputs, spec_from_config,
)


def crm_erp(spark):
    crm = spark.createDataFrame([(1, "K1", None), (2, "K2", None)], "cst_id INT, cst_key STRING, __END_AT INT")
    # Customer K2's only ERP row is closed.
    erp = spark.createDataFrame([("K1", "Male", None), ("K2", "Female", 5)], "cid STRING, gender STRING, __END_AT INT")
    return crm, erp


def test_left_join_keeps_customer_whose_erp_rows_are_closed(spark):
    crm, erp = crm_erp(spark)
    spec = GoldSpec("t", ["crm", "erp"], [JoinStep("left", "c", "e", "e.cid = c.cst_key")],
                    {"id": "cst_id", "g": "gender"}, ["__END_AT IS NULL"])
    got = sorted((r.id, r.g) for r in build_mart(spec, [crm, erp]).collect())
    assert got == [(1, "Male"), (2, None)]


def test_filter_resolving_on_one_source_or_none(spark):
    crm, erp = crm_erp(spark)
    left, right = filter_where_resolvable([crm, erp], ["cst_id = 1"])
    assert left.count() == 1 and right.count() == 2
    with pytest.raises(ConfigError):
        filter_where_resolvable([crm, erp], ["no_such_column = 1"])


def test_qualified_output_on_shared_name(spark):
    a = spark.createDataFrame([(1, "x")], "id INT, v STRING")
    b = spark.createDataFrame([(1, "y")], "id INT, w STRING")
    spec = GoldSpec("t", ["a", "b"], [JoinStep("inner", "l", "r", "l.id = r.id")], {"id": "l.id", "w": "w"})
    row = build_mart(spec, [a, b]).first()
    assert (row.id, row.w) == (1, "y")


def test_outputs_are_evaluated_in_order(spark):
    df = spark.createDataFrame([("ABC", 7)], "k STRING, n INT")
    out = select_outputs(df, {"k": "lower(k)", "copy": "k"})
    assert out.columns == ["k", "copy", "gold_processed_timestamp"]
    assert (out.first().k, out.first().copy) == ("abc", "abc")


def test_config_errors(spark):
    crm, erp = crm_erp(spark)
    with pytest.raises(ConfigError):
        build_mart(GoldSpec("t", ["a", "b"]), [crm, erp])
    with pytest.raises(ConfigError):
        build_mart(GoldSpec("t", ["a"], table_type="STREAMING_TABLE"), [crm])
    with pytest.raises(ConfigError):
        build_mart(GoldSpec("t", []), [])


def test_spec_from_config_defaults():
    spec = spec_from_config({"target_gold_table": "g", "table_type": None, "source_tables": '["a"]',
                             "join_config": None, "column_selections": None, "filters": None,
                             "data_quality_checks": '[{"condition": "x > 0", "action": "drop"}]'})
    assert spec.table_type == "MATERIALIZED_VIEW" and spec.rules[0].action == "DROP" and spec.joins == []
