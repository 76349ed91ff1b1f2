"""The warehouse's gold tables: customer and product dimensions and the sales facts.

Each table is a ``GoldSpec`` of the same shape as a ``gold_config`` row:
ordered sources (filtered where a predicate resolves, then joined in order),
an ordered select list, the build stamp, and named rules. Tables are
published atomically; the rule counts of each publish are recorded next to
the tables.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.operators.marts import STAMP_COLUMN, GoldSpec, JoinStep, build_mart, spec_from_config
from strata.operators.quality import CheckedFrame, Rule, passing
from strata.plans import models as M
from strata.session import new_run_root
from strata.sources.landing import LandingZone
from strata.sources.tables import Warehouse, append_rows

DIM_CUSTOMERS = GoldSpec(
    target="gold_dim_customers",
    description="Customer dimension, CRM first, ERP fallback",
    sources=["silver.crm_customer", "silver.erp_customers"],
    joins=[JoinStep("left", "crm", "erp_cust", "erp_cust.cid == crm.cst_key")],
    filters=["__END_AT IS NULL"],
    selections={
        "customer_id": "cst_id",
        "customer_number": "cst_key",
        "first_name": "cst_firstname",
        "last_name": "cst_lastname",
        "marital_status": "cst_marital_status",
        "gender": C.source_precedence("cst_gndr", "gender", "n/a", "n/a"),
        "birth_date": "birthday",
        "created_date": "cst_create_date",
    },
    rules=[Rule("valid_customer_id", "customer_id IS NOT NULL", "DROP")],
)

FACT_SALES = GoldSpec(
    target="gold_fact_sales",
    description="Sales fact on the customer dimension",
    sources=["silver.sales_lines", "gold_dim_customers"],
    joins=[JoinStep("inner", "sales", "customers", "sales.customer_id == customers.customer_id")],
    selections={
        "sale_id": "order_id",
        "line_item_id": "line_item_id",
        "customer_id": "sales.customer_id",
        "customer_name": C.join_names("first_name", "last_name"),
        "order_date": "order_date",
        "amount": "amount",
        "quantity": "quantity",
    },
    rules=[Rule("valid_sale_id", "sale_id IS NOT NULL", "DROP")],
)

ENRICHED_SALES = GoldSpec(
    target="gold_enriched_sales",
    description="Sales with customer names, positive amounts",
    sources=["silver.sales_lines", "gold_dim_customers"],
    joins=[JoinStep("inner", "sales", "cust", "sales.customer_id == cust.customer_id")],
    selections={"sale_id": "order_id", "customer_name": C.join_names("first_name", "last_name"), "amount": "amount"},
    rules=[Rule("valid_amount", "amount > 0", "DROP")],
)

SALES_SUMMARY = GoldSpec(
    target="gold_sales_summary",
    description="Dated sales projection",
    sources=["silver.sales_lines"],
    filters=["order_date >= DATE'2025-01-01'"],
    selections={"order_date": "order_date", "total_sales": "amount", "quantity": "quantity"},
)

CURRENT_CUSTOMERS = GoldSpec(
    target="gold_current_customers",
    description="Current customers with a full name",
    sources=["silver.crm_customer"],
    filters=["__END_AT IS NULL"],
    selections={"customer_id": "cst_id", "full_name": C.join_names("cst_firstname", "cst_lastname")},
    rules=[Rule("has_name", "full_name IS NOT NULL", "WARN")],
)

DIM_PRODUCTS = GoldSpec(
    target="gold_dim_products",
    description="Product dimension, latest delivery per product",
    sources=["silver.products"],
    selections={
        "product_id": C.trimmed_int("product_id"),
        "product_key": "product_key",
        "product_name": "trim(product_name)",
        "category": "category",
        "product_line": "nullif(trim(product_line), '')",
        "unit_cost": C.money("unit_cost"),
        "start_date": C.strict_date("start_date", "yyyy-MM-dd"),
    },
    rules=[Rule("valid_product_id", "product_id IS NOT NULL", "DROP")],
)

FACT_SALES_TWO_DIMS = GoldSpec(
    target="gold_fact_sales_products",
    description="Sales fact on the customer and product dimensions",
    sources=["silver.sales_lines", "gold_dim_customers", "gold_dim_products"],
    joins=[
        JoinStep("inner", "sales", "customers", "sales.customer_id == customers.customer_id"),
        JoinStep("left", "sales", "products", "sales.product_key == products.product_key"),
    ],
    selections={
        "sale_id": "order_id",
        "line_item_id": "line_item_id",
        "customer_id": "sales.customer_id",
        "product_key": "sales.product_key",
        "category": "products.category",
        "unit_cost": "products.unit_cost",
        "order_date": "order_date",
        "quantity": "quantity",
        "amount": "amount",
    },
    rules=[Rule("valid_sale_id", "sale_id IS NOT NULL", "DROP")],
)


def warehouse_for(spark: SparkSession, name: str) -> Warehouse:
    """A fresh warehouse below the shared root for one run."""
    return Warehouse(spark, new_run_root(spark, name))


def publish_gold(wh: Warehouse, spec: GoldSpec, sources: list[DataFrame], rules: list[Rule] | None = None) -> DataFrame:
    """Build, check and atomically publish a gold table; returns the stored rows."""
    rows = build_mart(spec, sources)
    checked = CheckedFrame(rows, spec.rules if rules is None else rules, name=spec.target)
    stored = wh.refresh(checked.frame, spec.target, comment=spec.description)
    wh.record_rule_counts(spec.target, checked.counts())
    return stored


def gold_rows(spec: GoldSpec, sources: list[DataFrame]) -> DataFrame:
    """The rows that a gold table would hold, unstored, so that a report reads only the columns it needs."""
    return passing(build_mart(spec, sources), spec.rules)


# -- builders over a landing zone ------------------------------------------------


def build_dim_customers(zone: LandingZone, wh: Warehouse, rules: list[Rule] | None = None) -> DataFrame:
    crm = M.crm_history(zone, keep_null_ids=True)
    erp = M.erp_history(zone)
    return publish_gold(wh, DIM_CUSTOMERS, [crm, erp], rules)


def dim_customers_unchecked(zone: LandingZone) -> DataFrame:
    """The customer dimension's rows before its rule (the NULL-id row included)."""
    return build_mart(DIM_CUSTOMERS, [M.crm_history(zone, keep_null_ids=True), M.erp_history(zone)])


def build_fact_sales(zone: LandingZone, wh: Warehouse, dim: DataFrame | None = None) -> DataFrame:
    dim = dim if dim is not None else build_dim_customers(zone, wh)
    return publish_gold(wh, FACT_SALES, [M.sales_latest(zone), dim])


def build_dim_products(zone: LandingZone, wh: Warehouse) -> DataFrame:
    return publish_gold(wh, DIM_PRODUCTS, [M.products_latest(zone)])


def two_dims_sources(zone: LandingZone, wh: Warehouse) -> list[DataFrame]:
    """Sales lines and the stored customer and product dimensions."""
    dim = build_dim_customers(zone, wh)
    # Several products may carry one key; the one with the smallest id stands for it.
    by_key = Window.partitionBy("product_key").orderBy("product_id")
    products = build_dim_products(zone, wh).withColumn("_place", F.row_number().over(by_key)).where("_place = 1").drop("_place")
    return [M.sales_latest(zone), dim, products]


def build_fact_sales_two_dims(zone: LandingZone, wh: Warehouse) -> DataFrame:
    return publish_gold(wh, FACT_SALES_TWO_DIMS, two_dims_sources(zone, wh))


# -- registered jobs: (spark, data_dir) -> DataFrame --------------------------------


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension: current CRM customers left-joined to current ERP rows.

    CRM gender wins unless it is ``n/a``, then ERP gender, then ``n/a``; the
    row of customers without a usable id is dropped by ``valid_customer_id``.
    """
    return build_dim_customers(LandingZone(spark, data_dir), warehouse_for(spark, "dim_customers"))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each order line inner-joined to the customer dimension."""
    return build_fact_sales(LandingZone(spark, data_dir), warehouse_for(spark, "fact_sales"))


def enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines with the customer's name, keeping positive amounts only."""
    zone, wh = LandingZone(spark, data_dir), warehouse_for(spark, "enriched_sales")
    dim = build_dim_customers(zone, wh)
    return publish_gold(wh, ENRICHED_SALES, [M.sales_latest(zone), dim])


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated projection of order lines from 2025 on (no aggregation)."""
    zone, wh = LandingZone(spark, data_dir), warehouse_for(spark, "sales_summary")
    return publish_gold(wh, SALES_SUMMARY, [M.sales_latest(zone)])


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current CRM customers with a full name; ``has_name`` only counts violations."""
    zone, wh = LandingZone(spark, data_dir), warehouse_for(spark, "current_customers")
    return publish_gold(wh, CURRENT_CUSTOMERS, [M.crm_history(zone, keep_null_ids=True)])


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension: latest delivered row per product, typed and trimmed."""
    return build_dim_products(LandingZone(spark, data_dir), warehouse_for(spark, "dim_products"))


def fact_sales_two_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact joined in order to the customer and the product dimensions."""
    return build_fact_sales_two_dims(LandingZone(spark, data_dir), warehouse_for(spark, "fact_sales_two_dims"))


BIRTHDAY_LIST = {
    "cid": "cid",
    "card_number": "replace(cid, 'EX-', '')",
    "customer_id": "cst_id",
    "full_name": "concat(cst_firstname, ' ', cst_lastname)",
    "birthday_text": "date_format(birthday, 'yyyy-MM-dd')",
    "birth_year": "year(birthday)",
    "birth_month": "month(birthday)",
    "birth_day": "day(birthday)",
    "age_years": "2026 - year(birthday)",
}


def customer_birthday_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current ERP customer with birthday and age, and the name if the CRM knows the customer.

    The list is one more row of gold_config, with a right join.
    """
    zone, wh = LandingZone(spark, data_dir), warehouse_for(spark, "customer_birthday_list")
    join = {"type": "right", "left_table": "crm", "right_table": "erp", "condition": "erp.cid = crm.cst_key"}
    row = spark.createDataFrame(
        [("gold_birthday_list", json.dumps(["silver.crm_customer", "silver.erp_customers"]), json.dumps(join),
          json.dumps(BIRTHDAY_LIST), json.dumps(["__END_AT IS NULL"]), True)],
        "target_gold_table STRING, source_tables STRING, join_config STRING, column_selections STRING, filters STRING, "
        "is_active BOOLEAN")
    config = wh.refresh(append_rows(zone.table("gold_config"), row, identity="config_id"), "ctrl.gold_config")
    spec = spec_from_config(config.where("target_gold_table = 'gold_birthday_list'").first().asDict())
    return publish_gold(wh, spec, [M.crm_history(zone, keep_null_ids=True), M.erp_history(zone)]).drop(STAMP_COLUMN)


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any ten rows of the customer dimension, for a quick look."""
    return dim_customers(spark, data_dir).limit(10)
