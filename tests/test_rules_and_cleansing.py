"""Rules, code decoding, strict parsing, source precedence and ordered derivations."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.operators.conform import conform, rename_columns
from strata.operators.quality import CheckedFrame, ExpectationFailed, Rule, parse_rules, rule_counts
from strata.sources.tables import Warehouse


def values(spark, sql: str, inputs: list, schema: str = "x STRING"):
    df = spark.createDataFrame([(v,) for v in inputs], schema)
    return [r[0] for r in df.select(F.expr(sql)).collect()]


def test_rule_counts_null_is_violation(spark):
    df = spark.createDataFrame([(1,), (0,), (None,)], "x INT")
    assert rule_counts(df, [Rule("positive", "x > 0")]) == [("positive", "DROP", 1, 2)]


def test_drop_warn_fail(spark, tmp_path):
    df = spark.createDataFrame([(1,), (0,), (None,)], "x INT")
    drop = CheckedFrame(df, [Rule("positive", "x > 0", "DROP")])
    assert drop.frame.count() == 1 and drop.counts() == [("positive", "DROP", 1, 2)]
    warn = CheckedFrame(df, [Rule("positive", "x > 0", "WARN")])
    assert warn.frame.count() == 3 and warn.counts()[0][3] == 2
    wh = Warehouse(spark, str(tmp_path))
    with pytest.raises(ExpectationFailed) as err:
        wh.publish(CheckedFrame(df, [Rule("positive", "x > 0", "FAIL")]).frame, "t")
    assert err.value.rule == "positive" and err.value.failed == 2
    assert not wh.exists("t")


def test_parse_rules_defaults():
    rules = parse_rules('[{"condition": "a > 1"}, {"name": "r", "condition": "b", "action": "warn"}, '
                        '{"name": "q", "condition": "c", "action": "no such action"}]')
    assert [(r.name, r.action, r.effective_action) for r in rules] == [
        ("quality_check", "DROP", "DROP"), ("r", "WARN", "WARN"), ("q", "NO SUCH ACTION", "WARN")]


def test_decode_marital_status(spark):
    # Made-up codes, including a tab, which is not a space.
    got = values(spark, C.decode("x", C.MARITAL_STATUS_LABELS, C.MARITAL_STATUS_DEFAULT), ["M", " s ", "x", None, "\tM"])
    assert got == ["Married", "Single", "Other", "Other", "Other"]


def test_strict_us_dates(spark):
    got = values(spark, C.strict_date("trim(x)", "M/d/yyyy"), ["3/7/2025", "2/30/2025", "2025-03-07", " 12/31/2024 ", "3/7/25"])
    assert got == [dt.date(2025, 3, 7), None, None, dt.date(2024, 12, 31), None]


def test_strict_iso_dates(spark):
    got = values(spark, C.strict_date("x", "yyyy-MM-dd"), ["2025-03-07", "20250307", "0", "2025-3-7", "1900-01-01"])
    assert got == [dt.date(2025, 3, 7), None, None, None, dt.date(1900, 1, 1)]


def test_strict_integers(spark):
    assert values(spark, C.trimmed_int("x"), [" 12 ", "123x", "+5", "12.5", "99999999999", "-3", None, "12\n"]) == [
        12, None, None, None, None, -3, None, None]


def test_money(spark):
    got = values(spark, C.money("x"), ["12.50", "N/A", "-3.1", "123456789012.00", None])
    assert [None if v is None else str(v) for v in got] == ["12.50", None, "-3.10", None, None]


def test_source_precedence(spark):
    df = spark.createDataFrame([("F", "Male"), ("n/a", "Male"), (None, "Female"), ("n/a", None)], "a STRING, b STRING")
    got = [r[0] for r in df.select(F.expr(C.source_precedence("a", "b", "n/a", "n/a"))).collect()]
    assert got == ["F", "Male", "Female", "n/a"]


def test_ordered_derivations_see_earlier_results(spark):
    df = spark.createDataFrame([(1,)], "a INT")
    out = conform(df, derive={"a": "a + 10", "b": "a"})
    assert out.first().asDict() == {"a": 11, "b": 11}


def test_renames_chain_ignore_case_and_skip_absent(spark):
    df = spark.createDataFrame([("o", "1", "x")], "sls_ord_num STRING, sls_line_item_id STRING, other STRING")
    out = rename_columns(df, {"SLS_ORD_NUM": "order_id", "sls_discount": "discount", "order_id": "sale_ref"})
    assert out.columns == ["sale_ref", "sls_line_item_id", "other"]


def test_birthday_supersedes_bdate(spark):
    df = spark.createDataFrame([("x", "2000-01-02")], "cid STRING, bdate STRING")
    out = conform(df, derive={"birthday": C.strict_date("bdate", "yyyy-MM-dd")})
    assert out.columns == ["cid", "birthday"]
