"""Erased customers leave every layer, as if their lines had never landed."""

from __future__ import annotations

import os

import duckdb
import pytest

from strata.plans.erasure import erase_from_layers
from strata.plans.warehouse import Pipeline, pipeline_for
from strata.session import new_run_root
from strata.sources.landing import LandingZone
from strata.sources.tables import Warehouse, list_dirs
from strata.streaming import bronze as B

IDS = [17, 42, 156]
CLEANED = """TRY_CAST(CASE WHEN regexp_full_match(trim(cst_id, ' '), '-?[0-9]+') THEN trim(cst_id, ' ') END AS INTEGER)"""


@pytest.fixture(scope="module")
def without_customers(small_dir, tmp_path_factory):
    """The landing zone as it would be had the customers' lines never landed."""
    folder = str(tmp_path_factory.mktemp("never-landed"))
    for name in os.listdir(small_dir):
        if not name.startswith(("crm_customer_feed", "erp_customer_feed")):
            os.symlink(os.path.join(small_dir, name), os.path.join(folder, name))
    crm, erp = (f"read_parquet('{small_dir}/{feed}_customer_feed.parquet')" for feed in ["crm", "erp"])
    hit = f"coalesce({CLEANED} IN ({', '.join(map(str, IDS))}), false)"
    keys = f"(SELECT cst_key FROM {crm} WHERE {hit} AND cst_key IS NOT NULL)"
    cid = "upper(trim(CID, ' '))"
    duckdb.sql(f"COPY (SELECT * FROM {crm} WHERE NOT {hit}) TO '{folder}/crm_customer_feed.parquet'")
    duckdb.sql(f"""COPY (SELECT * FROM {erp} WHERE NOT coalesce({cid} IN {keys} OR substring({cid}, 4) IN {keys}, false))
                   TO '{folder}/erp_customer_feed.parquet'""")
    return folder


def stored_rows(p):
    """Every row of every silver and gold table, without the stamps of the run."""
    tables = [s.target_silver_table for s in p.silver_specs] + [g.target for g in p.gold_specs]
    stamps = ["ingest_timestamp", "silver_processed_timestamp", "gold_processed_timestamp"]
    return {name: sorted(map(str, p.wh.read(name).drop(*stamps).collect())) for name in tables}


def test_layers_equal_a_load_without_the_customers(spark, small_dir, without_customers):
    expected = Pipeline(LandingZone(spark, without_customers), Warehouse(spark, new_run_root(spark, "never-landed")))
    expected.refresh()
    p = Pipeline(LandingZone(spark, small_dir), Warehouse(spark, new_run_root(spark, "erasure-test")))
    p.refresh()
    loaded = p.table_counts()
    assert erase_from_layers(p, []) == [] and p.table_counts() == loaded

    assert erase_from_layers(p, IDS) == []
    assert p.table_counts() == expected.table_counts() != loaded
    assert stored_rows(p) == stored_rows(expected)

    # No stored file below the warehouse holds a line of theirs, in whatever version.
    for name in ["dw.silver.crm_customer", "gold_dim_customers"]:
        assert len(list_dirs(spark, p.wh.path(name))) == 1
    files = spark.read.option("recursiveFileLookup", "true").parquet(f"{p.wh.root}/tables/dw/silver/crm_customer")
    assert files.filter(f"cst_id IN ({', '.join(map(str, IDS))})").count() == 0
    assert len([d for d in list_dirs(spark, f"{p.wh.root}/tables") if d.startswith("crm_customer_silver_staging")]) == 1

    # A reload from the landing zone leaves them out as well.
    for spec in p.bronze_specs:
        p.wh.restart_stream(spec.target)
    for spec in p.silver_specs:
        p.wh.restart_stream(spec.staging_table_name)
    p.refresh()
    assert p.table_counts() == expected.table_counts()


def test_a_reload_folds_only_the_targets_whose_logs_have_changed(spark, small_dir):
    p = pipeline_for(spark, small_dir, "reload_of_one_feed")
    p.run_bronze(before="2025-07-01 00:00:00")
    p.run_staging()
    p.apply_silver()
    folded = lambda: {s.bronze_table_name: p.wh.current_path(s.target_silver_table) for s in p.silver_specs}
    first = folded()
    p.apply_silver({"crm_customer"})
    second = folded()
    assert {feed for feed in first if first[feed] != second[feed]} == {"crm_customer"}
    B.ingest(p.zone, p.wh, p.bronze_spec("sales"))
    p.run_staging()
    p.apply_silver({"crm_customer"})
    assert {feed for feed, path in folded().items() if path != second[feed]} == {"crm_customer", "sales"}
