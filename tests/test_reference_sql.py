"""Each job against its reference SQL, row for row (order-insensitive)."""

from __future__ import annotations

import pytest

from strata.plans import gold, maintenance, silver
from strata.plans import reference_sql as R
from tests.compare import assert_same_rows

STAMPED = {
    "dim_customers": gold.dim_customers,
    "fact_sales": gold.fact_sales,
    "dim_products": gold.dim_products,
    "fact_sales_two_dims": gold.fact_sales_two_dims,
    "enriched_sales": gold.enriched_sales,
    "sales_summary": gold.sales_summary,
    "current_customers": gold.current_customers,
    "gold_fail_rule_keeps_table": maintenance.gold_fail_rule_keeps_table,
    "select_list": silver.select_list,
}


@pytest.mark.parametrize("name", sorted(STAMPED))
def test_gold_matches_reference(spark, medium_dir, name):
    assert_same_rows(STAMPED[name](spark, medium_dir), medium_dir, R.WITHOUT_STAMP[name],
                     drop=("gold_processed_timestamp",))
