"""Approximate reports against brute-force exact answers, within their stated error."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from strata.plans import reports
from strata.plans import models as M
from strata.sources.landing import LandingZone


def test_monthly_customers_within_five_percent(spark, medium_dir):
    approx = {r.order_month: (r.customers_estimate, r.lines) for r in reports.monthly_customers_approx(spark, medium_dir).collect()}
    lines = M.sales_latest(LandingZone(spark, medium_dir)).filter("order_date IS NOT NULL AND customer_id IS NOT NULL")
    exact = {r.m: (r.n, r.lines) for r in lines.groupBy(F.trunc("order_date", "month").alias("m")).agg(
        F.countDistinct("customer_id").alias("n"), F.count(F.lit(1)).alias("lines")).collect()}
    assert set(approx) == set(exact)
    for month, (estimate, n_lines) in approx.items():
        n, exact_lines = exact[month]
        assert abs(estimate - n) <= 0.05 * n and n_lines == exact_lines


def test_amount_quantiles_within_stated_error(spark, medium_dir):
    got = {r.category: r for r in reports.amount_quantiles_approx(spark, medium_dir).collect()}
    fact = reports._fact_two_dims(spark, medium_dir, "quantile_check").filter("amount IS NOT NULL")
    groups: dict = {}
    for r in fact.select("category", "amount").collect():
        groups.setdefault(r.category, []).append(float(r.amount))
    assert set(got) == set(groups)
    for category, values in groups.items():
        values.sort()
        n = len(values)
        assert got[category].n == n
        for q, field in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            exact_rank = max(1, math.ceil(q * n))
            exact = values[exact_rank - 1]
            value = getattr(got[category], field)
            close = abs(value - exact) <= 0.05 * abs(exact)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            near = any(abs(r - exact_rank) <= 0.01 * n for r in ranks)
            assert close or near, (category, field, value, exact)
