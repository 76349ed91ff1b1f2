"""Which landed files the rows of the sales fact came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import cdc
from strata.plans import models as M
from strata.sources.landing import SOURCE_METADATA, LandingZone

SOURCE_FILE = "__source_file"


def changes_with_source(zone: LandingZone, model: M.FeedModel) -> DataFrame:
    """A feed's cleansed changes, each once, with the least path of the files that delivered it."""
    columns = [*model.keys, *model.business, M.SEQUENCE]
    return M.staged(zone, model).groupBy(*columns).agg(F.min(f"{SOURCE_METADATA}.file_path").alias(SOURCE_FILE))


def current_with_source(zone: LandingZone, model: M.FeedModel) -> DataFrame:
    """A feed's current versions, each with the file that opened it; files that only repeat known values open none."""
    return cdc.current_versions(cdc.scd2(changes_with_source(zone, model), model.keys, M.SEQUENCE, model.business))


def gold_row_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales, CRM and ERP file behind each row of the sales fact, to find what a bad delivery touched."""
    zone = LandingZone(spark, data_dir)
    sales = cdc.scd1(changes_with_source(zone, M.SALES), M.SALES.keys, M.SEQUENCE, M.SALES.business)
    crm = current_with_source(zone, M.CRM).select("cst_id", "cst_key", F.col(SOURCE_FILE).alias("crm_file"))
    erp = current_with_source(zone, M.ERP).select("cid", F.col(SOURCE_FILE).alias("erp_file"))
    customers = crm.join(erp, crm["cst_key"] == erp["cid"], "left")
    return sales.filter("order_id IS NOT NULL").join(customers, sales["customer_id"] == customers["cst_id"]).select(
        F.col("order_id").alias("sale_id"), "line_item_id", F.col(SOURCE_FILE).alias("sales_file"), "crm_file", "erp_file")
