"""The warehouse's own models of its four feeds.

Each feed model states how landed lines are cleansed (renames, then ordered
Spark SQL derivations), how changes are keyed and ordered, and which columns
decide that a row changed. The same shape is what a ``silver_config`` row
describes, so these models run through the same operators as config-driven
tables.

A line's sequence is its file's modification time (``_metadata_time``): a file
written later wins even when it landed earlier, and a file landing late
rewrites the history it precedes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.operators import cdc
from strata.operators.conform import conform
from strata.sources.landing import METADATA_TIME, LandingZone, bronze_rows

SEQUENCE = METADATA_TIME


@dataclass(frozen=True)
class FeedModel:
    feed: str
    keys: list[str]
    renames: dict[str, str] = field(default_factory=dict)
    derive: dict[str, str] = field(default_factory=dict)
    # Business columns, in order: they break ties within one sequence value
    # (greatest wins) and, for SCD 2, decide when a new version opens.
    business: list[str] = field(default_factory=list)


CRM = FeedModel(
    feed="crm_customer",
    keys=["cst_id"],
    derive={
        "cst_id": C.trimmed_int("cst_id"),
        "cst_firstname": "trim(cst_firstname)",
        "cst_lastname": "trim(cst_lastname)",
        "cst_marital_status": C.decode("cst_marital_status", C.MARITAL_STATUS_LABELS, C.MARITAL_STATUS_DEFAULT),
        "cst_gndr": C.decode("cst_gndr", C.CRM_GENDER_LABELS, C.CRM_GENDER_DEFAULT),
        "cst_create_date": C.strict_date("trim(cst_create_date)", "M/d/yyyy"),
    },
    business=["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date"],
)

ERP = FeedModel(
    feed="erp_customer",
    keys=["cid"],
    renames={"CID": "cid", "GEN": "gender"},
    derive={
        "cid": "upper(trim(cid))",
        "birthday": C.strict_date("BDATE", "yyyy-MM-dd"),
        "cid_no": C.tail_from("cid", 4),
        "gender": C.decode("gender", C.ERP_GENDER_LABELS, None),
    },
    business=["birthday", "gender"],
)

SALES = FeedModel(
    feed="sales",
    keys=["order_id", "line_item_id"],
    renames={
        "sls_ord_num": "order_id",
        "sls_line_item_id": "line_item_id",
        "sls_prd_key": "product_key",
        "sls_cust_id": "customer_id",
        "sls_order_dt": "order_date",
        "sls_ship_dt": "ship_date",
        "sls_quantity": "quantity",
        "sls_price": "price",
        "sls_sales": "amount",
        "sls_op": "op",
    },
    derive={
        "line_item_id": C.strict_int("line_item_id"),
        "customer_id": C.trimmed_int("customer_id"),
        "order_date": C.strict_date("order_date", "yyyy-MM-dd"),
        "ship_date": C.strict_date("ship_date", "yyyy-MM-dd"),
        "quantity": C.strict_int("quantity"),
        "price": C.money("price"),
        "amount": C.money("amount"),
    },
    business=["product_key", "customer_id", "order_date", "ship_date", "quantity", "price", "amount", "op"],
)

PRODUCTS = FeedModel(
    feed="products",
    keys=["product_id"],
    business=["product_key", "product_name", "category", "product_line", "unit_cost", "start_date"],
)

SALES_COLUMNS = ["order_id", "line_item_id", "product_key", "customer_id", "order_date", "ship_date",
                 "quantity", "price", "amount", "op"]
CRM_COLUMNS = ["cst_id", *CRM.business]
DELETE_EVENT = "upper(trim(op)) = 'D'"


def staged(zone: LandingZone, model: FeedModel, files: DataFrame | None = None) -> DataFrame:
    """Cleansed change rows of a feed: every landed line, with its lineage.

    ``files`` restricts the landing log (for example to files landed before
    an instant); by default every landed file of the feed counts.
    """
    frozen = zone.frozen_columns(model.feed, files)
    files = (files if files is not None else zone.files()).filter(F.col("feed") == model.feed)
    rows = bronze_rows(zone.lines(model.feed), files, frozen)
    return conform(rows, model.renames, model.derive)


def crm_history(zone: LandingZone, keep_null_ids: bool = False, files: DataFrame | None = None) -> DataFrame:
    """CRM customers as SCD 2 by ``cst_id``; NULL ids dropped unless kept as one key."""
    rows = staged(zone, CRM, files).select(*CRM_COLUMNS, SEQUENCE)
    if not keep_null_ids:
        rows = rows.filter(F.col("cst_id").isNotNull())
    hist = cdc.scd2(rows, CRM.keys, SEQUENCE, CRM.business)
    return hist.select(*CRM_COLUMNS, cdc.START_AT, cdc.END_AT)


def crm_tracked_history(zone: LandingZone, track: list[str]) -> DataFrame:
    """CRM history opening versions only on changes of ``track``; other columns update in place."""
    rows = staged(zone, CRM).select(*CRM_COLUMNS, SEQUENCE).filter(F.col("cst_id").isNotNull())
    hist = cdc.scd2(rows, CRM.keys, SEQUENCE, CRM.business, track=track, update_in_place=True)
    return hist.select(*CRM_COLUMNS, cdc.START_AT, cdc.END_AT)


def crm_latest(zone: LandingZone) -> DataFrame:
    """CRM customers as SCD 1: the latest cleansed row per ``cst_id`` (NULL one key)."""
    return cdc.scd1(staged(zone, CRM), CRM.keys, SEQUENCE, CRM.business).select(*CRM_COLUMNS)


def erp_history(zone: LandingZone, files: DataFrame | None = None) -> DataFrame:
    """ERP customers as SCD 2 by normalised ``cid`` (NULL one key)."""
    rows = staged(zone, ERP, files).select("cid", "cid_no", *ERP.business, SEQUENCE)
    hist = cdc.scd2(rows, ERP.keys, SEQUENCE, ERP.business)
    return hist.select("cid", "cid_no", "birthday", "gender", cdc.START_AT, cdc.END_AT)


def sales_log(zone: LandingZone, files: DataFrame | None = None) -> DataFrame:
    """Every cleansed sales line with its sequence as ``sequence_time``."""
    rows = staged(zone, SALES, files)
    return rows.select(*SALES_COLUMNS, F.col(SEQUENCE).alias("sequence_time"))


def sales_latest(zone: LandingZone, files: DataFrame | None = None, apply_deletes: bool = False) -> DataFrame:
    """Order lines as SCD 1 by (order, line); delete events kept unless applied."""
    out = cdc.scd1(
        sales_log(zone, files), SALES.keys, "sequence_time", SALES.business,
        deleted=DELETE_EVENT if apply_deletes else None,
    )
    cols = [c for c in SALES_COLUMNS if not (apply_deletes and c == "op")]
    return out.select(*cols, "sequence_time")


def sales_dedup(zone: LandingZone) -> DataFrame:
    """One sales change per order line and sequence value, with the number of copies merged."""
    out = cdc.dedup_changes(sales_log(zone), SALES.keys, "sequence_time", SALES.business, copies="copies")
    return out.select("order_id", "line_item_id", "sequence_time", "product_key", "customer_id", "order_date",
                      "quantity", "amount", "op", F.col("copies").cast("bigint").alias("copies"))


def products_latest(zone: LandingZone) -> DataFrame:
    """Products as SCD 1 by ``product_id``, values exactly as landed."""
    out = cdc.scd1(staged(zone, PRODUCTS), PRODUCTS.keys, SEQUENCE, PRODUCTS.business)
    return out.select("product_id", *PRODUCTS.business)


def product_costs(zone: LandingZone) -> DataFrame:
    """Cost validity ranges per product key: one row per start date, half-open."""
    rows = conform(
        staged(zone, PRODUCTS),
        derive={
            "product_name": "trim(product_name)",
            "unit_cost": C.money("unit_cost"),
            "valid_from": C.strict_date("start_date", "yyyy-MM-dd"),
        },
    ).filter(F.col("product_key").isNotNull() & F.col("valid_from").isNotNull())
    latest = cdc.latest_per_key(rows, ["product_key", "valid_from"], SEQUENCE, ["unit_cost", "product_name", "category"])
    nxt = F.lead("valid_from").over(Window.partitionBy("product_key").orderBy("valid_from"))
    return latest.select("product_key", "valid_from", nxt.alias("valid_to"), "unit_cost", "product_name", "category")
