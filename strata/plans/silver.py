"""Silver jobs over the feed models: histories, latest rows, and the change operators.

Each job takes ``(spark, data_dir)``: the folder holding the landing zone's
tables. Jobs that must keep their output store it in a fresh warehouse below
the session's shared root.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.operators import cdc
from strata.operators.conform import conform, rename_columns
from strata.operators.marts import JoinStep, filter_where_resolvable, join_sources, select_outputs
from strata.operators.quality import CheckedFrame, Rule
from strata.plans import models as M
from strata.plans.gold import warehouse_for
from strata.plans.specs import silver_specs
from strata.sources.landing import LandingZone
from strata.streaming import silver as SV

CRM_RULES = [
    Rule("valid_id", "cst_id IS NOT NULL", "DROP"),
    Rule("valid_date", "cst_create_date >= DATE'2025-01-01'", "WARN"),
]


def crm_customers_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM change history as SCD 2 by customer id, ordered by file time.

    Lines without a usable id are dropped (and counted) by ``valid_id``;
    ``valid_date`` only counts creation dates before 2025. The staging log and
    the history are both stored.
    """
    zone, wh = LandingZone(spark, data_dir), warehouse_for(spark, "crm_customers_scd2")
    checked = CheckedFrame(M.staged(zone, M.CRM), CRM_RULES, name="crm_staging")
    staging = wh.refresh(checked.frame, "crm_customer_silver_staging")
    wh.record_rule_counts("crm_customer_silver_staging", checked.counts())
    rows = staging.select(*M.CRM_COLUMNS, M.SEQUENCE)
    hist = cdc.scd2(rows, M.CRM.keys, M.SEQUENCE, M.CRM.business).select(*M.CRM_COLUMNS, cdc.START_AT, cdc.END_AT)
    return wh.refresh(hist, "silver.crm_customer_history", comment="Change history of each customer, kept as SCD type 2")


def crm_customers_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest cleansed CRM row per customer id, with business names, full name and married flag."""
    latest = M.crm_latest(LandingZone(spark, data_dir))
    return latest.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_key"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"),
        F.col("cst_gndr").alias("gender"),
        F.col("cst_create_date").alias("create_date"),
        F.expr(C.join_names("cst_firstname", "cst_lastname")).alias("full_name"),
        F.coalesce(F.col("cst_marital_status") == "Married", F.lit(False)).alias("is_married"),
    )


def erp_customers_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """ERP change history as SCD 2 by normalised customer id, with birthday and prefix-free id."""
    return M.erp_history(LandingZone(spark, data_dir))


def sales_lines_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest cleansed version of each order line; delete events stay visible as ``op``."""
    return M.sales_latest(LandingZone(spark, data_dir))


def products_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass-through upsert of the product list: the latest delivered row per product id."""
    return M.products_latest(LandingZone(spark, data_dir))


def product_cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost validity ranges per product key, for date-ranged lookups."""
    return M.product_costs(LandingZone(spark, data_dir))


def sales_cdc_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with delete events applied: a line whose latest change is a delete disappears."""
    return M.sales_latest(LandingZone(spark, data_dir), apply_deletes=True)


def sales_lines_scd2_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full history of each order line; a delete event closes its open version."""
    values = [c for c in M.SALES.business if c != "op"]
    hist = cdc.scd2(M.sales_log(LandingZone(spark, data_dir)), M.SALES.keys, "sequence_time", M.SALES.business,
                    track=values, deleted=M.DELETE_EVENT)
    return hist.select(*M.SALES.keys, *values, cdc.START_AT, cdc.END_AT)


def product_history_by_start_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product history ordered by start date, so that a late delivery takes its place in the past.

    Runs the products row of silver_config as SCD 2 with ``start_date`` as its sequence.
    Lines without a valid start date are left out and counted.
    """
    zone, wh = LandingZone(spark, data_dir), warehouse_for(spark, "product_history_by_start_date")
    products = next(s for s in silver_specs(zone.table("silver_config")) if s.bronze_table_name == M.PRODUCTS.feed)
    spec = replace(products, scd_type=2, sequence_by_column="start_date",
                   transformations=products.transformations | {"start_date": C.strict_date("start_date", "yyyy-MM-dd")},
                   rules=[Rule("valid_start_date", "start_date IS NOT NULL", "DROP")])
    checked = CheckedFrame(SV.staging_frame(M.staged(zone, M.PRODUCTS), spec), spec.rules, name="product_starts")
    log = wh.refresh(checked.frame, spec.staging_table_name)
    wh.record_rule_counts(spec.staging_table_name, checked.counts())
    return SV.apply_changes(wh, spec, log=log).select("product_id", *M.PRODUCTS.business, cdc.START_AT, cdc.END_AT)


def cdc_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sales change per order line and file time, counting the copies merged."""
    return M.sales_dedup(LandingZone(spark, data_dir))


def scd2_tracked_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM history versioned on marital status and last name only; other columns update in place."""
    return M.crm_tracked_history(LandingZone(spark, data_dir), ["cst_marital_status", "cst_lastname"])


def scd2_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of each customer in the CRM history."""
    hist = M.crm_history(LandingZone(spark, data_dir))
    return cdc.current_versions(hist).drop(cdc.END_AT)


def scd2_audit_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's versions with valid-from, valid-to and a current flag."""
    hist = M.crm_history(LandingZone(spark, data_dir))
    return hist.select(
        "cst_id", "cst_key", "cst_marital_status", "cst_lastname",
        F.col(cdc.START_AT).alias("valid_from"),
        F.col(cdc.END_AT).alias("valid_to"),
        F.col(cdc.END_AT).isNull().alias("is_current"),
    )


AS_OF_INSTANT = "2025-06-30 23:59:59"


def customers_as_of(spark: SparkSession, data_dir: str, instant: str = AS_OF_INSTANT) -> DataFrame:
    """The CRM customer table as it stood at a past instant, from the SCD 2 history."""
    hist = M.crm_history(LandingZone(spark, data_dir))
    return cdc.as_of(hist, F.to_timestamp(F.lit(instant))).select(*M.CRM_COLUMNS)


LATE_CUTOFF = "2026-06-01 00:00:00"


def cdc_late_data(spark: SparkSession, data_dir: str, cutoff: str = LATE_CUTOFF) -> DataFrame:
    """How files landing after a cut-off rewrite CRM history, per customer.

    Both histories order changes by file time; only the set of files differs.
    Version sets are compared exactly with multiset differences.
    """
    zone, wh = LandingZone(spark, data_dir), warehouse_for(spark, "cdc_late_data")
    files = zone.files()
    # Each history is compared and summarised several times, so it is stored once.
    early = files.filter(F.col("landed_at") < F.to_timestamp(F.lit(cutoff)))
    before = wh.refresh(M.crm_history(zone, files=early), "crm_history_before")
    after = wh.refresh(M.crm_history(zone, files=files), "crm_history_after")
    changed = before.exceptAll(after).unionByName(after.exceptAll(before)).select("cst_id").distinct()

    def summary(h: DataFrame, tag: str) -> DataFrame:
        return h.groupBy("cst_id").agg(
            F.count(F.lit(1)).alias(f"versions_{tag}"),
            F.min(cdc.START_AT).alias(f"first_start_{tag}"),
            F.max(cdc.START_AT).alias(f"last_start_{tag}"),
        )

    b, a = summary(before, "before"), summary(after, "after")
    earliest_new = (
        after.join(b.select("cst_id", "last_start_before"), "cst_id", "left")
        .groupBy("cst_id")
        .agg(F.max(F.coalesce(F.col(cdc.START_AT) < F.col("last_start_before"), F.lit(False))).alias("rewritten"))
    )
    out = changed.join(b, "cst_id", "left").join(a, "cst_id", "left").join(earliest_new, "cst_id", "left")
    return out.select(
        "cst_id",
        F.coalesce("versions_before", F.lit(0)).cast("bigint").alias("versions_before"),
        F.coalesce("versions_after", F.lit(0)).cast("bigint").alias("versions_after"),
        "first_start_before",
        "first_start_after",
        F.coalesce("rewritten", F.lit(False)).alias("rewritten"),
    )


def change_feed(spark: SparkSession, data_dir: str, cutoff: str = LATE_CUTOFF) -> DataFrame:
    """Row changes of the sales target between two refreshes: insert, update or delete per order line."""
    zone = LandingZone(spark, data_dir)
    files = zone.files()
    before = M.sales_latest(zone, files=files.filter(F.col("landed_at") < F.to_timestamp(F.lit(cutoff))), apply_deletes=True)
    after = M.sales_latest(zone, files=files, apply_deletes=True)
    d = cdc.diff(before, after, M.SALES.keys)
    return d.select("order_id", "line_item_id", "change_type", "amount_before", "amount_after",
                    "quantity_before", "quantity_after")


def customer_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by number of history versions, and how many of them changed marital status."""
    hist = M.crm_history(LandingZone(spark, data_dir))
    per_key = hist.groupBy("cst_id").agg(
        F.count(F.lit(1)).alias("versions"),
        (
            (F.min("cst_marital_status") != F.max("cst_marital_status"))
            | ((F.count_if(F.col("cst_marital_status").isNull()) > 0) & (F.count("cst_marital_status") > 0))
        ).alias("changed"),
    )
    return per_key.groupBy("versions").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.coalesce("changed", F.lit(False))).cast("bigint").alias("with_status_change"),
    ).select(F.col("versions").cast("bigint"), "customers", "with_status_change")


# -- staging operators on raw feeds ------------------------------------------------

SALES_RENAMES = {
    "SLS_ORD_NUM": "order_id",
    "sls_line_item_id": "line_item_id",
    "sls_discount": "discount",
    "order_id": "sale_ref",
}


def rename_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines renamed by an ordered mapping (case-insensitive, absent names skipped, chained)."""
    return rename_columns(LandingZone(spark, data_dir).lines("sales"), SALES_RENAMES)


def derive_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ERP lines with ordered derivations; the superseded birth date column is dropped."""
    lines = LandingZone(spark, data_dir).lines("erp_customer")
    return conform(lines, M.ERP.renames, M.ERP.derive)


def select_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """An ordered output list where a replaced input feeds a later output, plus the stamp."""
    current = scd2_current(spark, data_dir)
    outputs = {
        "cst_key": "lower(cst_key)",
        "key_copy": "cst_key",
        "customer_id": "cst_id",
        "initials": "concat(substring(cst_firstname, 1, 1), substring(cst_lastname, 1, 1))",
    }
    return select_outputs(current, outputs)


def filter_where_resolvable_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filters applied before a left join to each input on which they resolve."""
    zone = LandingZone(spark, data_dir)
    crm, erp = M.crm_history(zone, keep_null_ids=True), M.erp_history(zone)
    filtered = filter_where_resolvable([crm, erp], ["__END_AT IS NULL", "cst_marital_status = 'Married'"])
    joined = join_sources(filtered, [JoinStep("left", "crm", "erp", "erp.cid = crm.cst_key")])
    return joined.select("cst_id", "cst_key", "erp.birthday", "erp.gender")


# -- change histories of the generic tables --------------------------------------------


def events_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-type history per user: SCD 2 over the events table, ordered by event time.

    Within one instant the greatest event id wins; a version opens when the
    event type changes. Events without a time cannot be placed in the history
    and are left out.
    """
    events = (LandingZone(spark, data_dir).table("events").select("user_id", "ts", "event_id", "event_type")
              .filter(F.col("ts").isNotNull()))
    hist = cdc.scd2(events, ["user_id"], "ts", ["event_id", "event_type"], track=["event_type"])
    return hist.select("user_id", "event_type", "event_id", cdc.START_AT, cdc.END_AT)


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-status history per customer: SCD 2 over the orders table, ordered by order date.

    Orders without a date cannot be placed in the history and are left out.
    """
    orders = (LandingZone(spark, data_dir).table("orders").select("o_custkey", "o_orderdate", "o_orderkey", "o_orderstatus")
              .filter(F.col("o_orderdate").isNotNull()))
    hist = cdc.scd2(orders, ["o_custkey"], "o_orderdate", ["o_orderkey", "o_orderstatus"], track=["o_orderstatus"])
    return hist.select("o_custkey", "o_orderstatus", "o_orderkey", cdc.START_AT, cdc.END_AT)
