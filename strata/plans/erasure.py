"""Erasing customers: no stored layer keeps their lines, and no reload brings them back.

A request is first added to the warehouse's list of erased values, which every
ingestion obeys. Then the feeds that hold such lines are loaded anew from the
landing zone, and silver and gold follow; the other feeds' bronze and staging
tables stay as they are. Only when the new tables stand are the old ones
removed, so readers always have a whole table and a run that stops half-way
can simply be repeated. Erasing costs a reload of the customer feeds, however
few lines it removes, so requests are best collected and erased together.
Bronze rows that retention had removed come back with the reload, as long as
the landing zone has them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import models as M
from strata.plans.warehouse import Pipeline, pipeline_for
from strata.sources.landing import bronze_rows
from strata.streaming import silver as SV
from strata.streaming.erased import remember_erased

ERASED_CUSTOMERS = (17, 42, 156)


def erased_values(p: Pipeline, customer_ids: Sequence[int]) -> DataFrame:
    """What identifies some customers in the feeds: their ids in CRM lines, and their keys, as landed there, in ERP lines."""
    crm_id, erp_key = M.CRM.derive["cst_id"], M.ERP.derive["cid"]
    ids = p.spark.createDataFrame([(int(number),) for number in customer_ids], "id INT")
    lines = bronze_rows(p.zone.lines(M.CRM.feed), p.zone.files(M.CRM.feed), p.zone.frozen_columns(M.CRM.feed))
    keys = lines.join(ids, F.expr(crm_id) == F.col("id"), "left_semi").filter("cst_key IS NOT NULL").select("cst_key").distinct()
    entries = ids.select(F.lit(M.CRM.feed).alias("feed"), F.lit(crm_id).alias("identifier"), F.col("id").cast("string").alias("value"))
    for identifier in [erp_key, M.ERP.derive["cid_no"].replace("(cid)", f"({erp_key})")]:
        entries = entries.unionByName(keys.select(F.lit(M.ERP.feed).alias("feed"), F.lit(identifier).alias("identifier"),
                                                  F.col("cst_key").alias("value")))
    return entries


def load_anew(p: Pipeline, feeds: set[str]) -> list[str]:
    """Load some feeds again from the landing zone, rebuild their silver and all gold, and only then remove the old rows.

    Returns the folders that still hold old rows because an earlier session wrote
    them: only folders made by this run are removed, the others are their owner's to remove.
    """
    streams = [spec.target for spec in p.bronze_specs if spec.table_name in feeds]
    for spec in p.silver_specs:
        if spec.bronze_table_name in feeds:
            streams += [spec.staging_table_name, SV.quarantine_name(spec)]
    for name in streams:
        p.wh.restart_stream(name)
    report = p.refresh(feeds=feeds)
    if report.failed:
        raise RuntimeError(f"old rows are kept, as these tables could not be built anew: {report.failed}")
    published = [spec.target_silver_table for spec in p.silver_specs] + [spec.target for spec in p.gold_specs]
    return p.wh.remove_folders([folder for name in streams + published for folder in p.wh.old_versions(name)])


def erase_from_layers(p: Pipeline, customer_ids: Sequence[int]) -> list[str]:
    """Erase customers from bronze, staging, silver and gold, now and for later loads.

    Ids that never landed erase nothing, and repeating a request changes nothing more.
    Returns the folders with old rows that are left to their owner, as ``load_anew`` does.
    """
    if p.from_files or p.target_buckets:
        raise ValueError("erasing needs a landing zone of tables and silver targets that are stored whole")
    remember_erased(p.wh, erased_values(p, customer_ids))
    return load_anew(p, {M.CRM.feed, M.ERP.feed})


def erase_customers(spark: SparkSession, data_dir: str, customer_ids: Sequence[int] = ERASED_CUSTOMERS) -> DataFrame:
    """Customers erased from a loaded warehouse; rows of every stored table before and after."""
    p = pipeline_for(spark, data_dir, "erase_customers")
    p.refresh()
    before = {(layer, name): rows for layer, name, rows in p.table_counts()}
    erase_from_layers(p, customer_ids)
    rows = [(layer, name, before.get((layer, name), 0), count) for layer, name, count in p.table_counts()]
    return spark.createDataFrame(rows, "layer STRING, table_name STRING, rows_before BIGINT, rows_after BIGINT")
