"""Physical plans: pushdown, pruning, map-side reduction, shuffle counts, no Python UDFs."""

from __future__ import annotations

from strata.operators import cdc
from strata.plans import gold as G
from strata.plans import models as M
from strata.plans import reports
from strata.sources.landing import LandingZone


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_landing_scan_pushes_feed_filter_and_prunes_columns(spark, medium_dir):
    zone = LandingZone(spark, medium_dir)
    p = plan(M.crm_history(zone))
    assert "EqualTo(feed,crm_customer)" in p
    # The drifted e-mail column is neither rescued nor selected, so it is never read.
    assert "cst_email" not in p


def test_scd1_limits_groups_before_the_shuffle(spark, medium_dir):
    p = plan(M.sales_latest(LandingZone(spark, medium_dir)))
    limit_at = p.find("WindowGroupLimit")
    exchange_at = p.find("Exchange hashpartitioning")
    assert limit_at != -1 and p.count("WindowGroupLimit") == 2 and exchange_at < p.rfind("WindowGroupLimit")


def test_scd2_versioning_shares_one_exchange(spark):
    df = spark.createDataFrame([(1, "a", 1)], "k INT, v STRING, seq INT")
    one = plan(cdc.scd2(df, ["k"], "seq", ["v"], precombine=False))
    assert one.count("Exchange hashpartitioning") == 1
    two = plan(cdc.scd2(df, ["k"], "seq", ["v"]))
    assert two.count("Exchange hashpartitioning") == 2 and "WindowGroupLimit" in two


def test_no_python_udfs_in_gold_or_reports(spark, medium_dir):
    zone = LandingZone(spark, medium_dir)
    for df in [G.dim_customers_unchecked(zone), M.sales_latest(zone), reports.late_files(zone.files())]:
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_small_landing_log_is_broadcast(spark, medium_dir):
    p = plan(M.sales_log(LandingZone(spark, medium_dir)))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
