"""Taking back files that should never have been loaded.

The files are first put on the warehouse's list of withdrawn files, which every
ingestion obeys. Their feed is then loaded anew without them, under the schema frozen
before, and silver and gold follow; other feeds keep their bronze and staging tables.
The current order lines are a function of all changes, so only the keys that the
withdrawn files name are folded again from what remains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import cdc
from strata.operators.conform import conform
from strata.plans import models as M
from strata.plans.erasure import load_anew
from strata.plans.warehouse import Pipeline, pipeline_for
from strata.sources.landing import bronze_rows
from strata.streaming import silver as SV
from strata.streaming.withdrawn import remember_withdrawn, without_withdrawn

ORDER_LINES = "silver.current_order_lines"
EFFECTS = "ctrl.withdrawal_effects"
PLAN = SV.FoldPlan(M.SALES.keys, "sequence_time", M.SALES.business, 1, ["op"], deleted=M.DELETE_EVENT)
FAULTY_FROM, FAULTY_BEFORE = "2025-11-01 00:00:00", "2026-01-01 00:00:00"


def order_changes(p: Pipeline, files: DataFrame) -> DataFrame:
    """The cleansed changes that some sales files hold, under the feed's own frozen schema."""
    rows = bronze_rows(p.zone.lines(M.SALES.feed), files, p.zone.frozen_columns(M.SALES.feed))
    return conform(rows, M.SALES.renames, M.SALES.derive).select(*M.SALES_COLUMNS, F.col(M.SEQUENCE).alias("sequence_time"))


def store_order_lines(p: Pipeline) -> DataFrame:
    """Store the current order lines, delete events applied, of all files that are not withdrawn."""
    return p.wh.refresh(SV.fold(order_changes(p, without_withdrawn(p.wh, p.zone.files(M.SALES.feed))), PLAN), ORDER_LINES)


def withdraw_sales_files(p: Pipeline, files: DataFrame) -> tuple[DataFrame, list[str]]:
    """Withdraw sales files from every layer; returns the order lines this changed, and folders left to their owner.

    A line is ``removed``, ``restored`` (a withdrawn delete had hidden it) or ``reverted``
    to other values. Lines that a kept file delivers alike do not change. Withdrawing
    files again changes nothing more; a run that stopped half-way is finished that way.
    """
    if p.from_files or p.target_buckets:
        raise ValueError("withdrawing needs a landing zone of tables and silver targets that are stored whole")
    remember_withdrawn(p.wh, files)
    left = load_anew(p, {M.SALES.feed})
    touched = order_changes(p, files).select(*PLAN.keys).distinct()
    kept = order_changes(p, without_withdrawn(p.wh, p.zone.files(M.SALES.feed)))
    stored, before = SV.apply_touched(p.wh, ORDER_LINES, kept, touched, PLAN)
    named = touched.select(*[F.col(key).alias(f"__touched_{key}") for key in PLAN.keys])
    after = stored.join(named, SV.key_match(stored, named, PLAN.keys), "left_semi")
    changes = cdc.diff(before, after, PLAN.keys, [column for column in M.SALES.business if column != "op"])
    effect = F.when(F.col("change_type") == "delete", "removed").when(F.col("change_type") == "insert", "restored").otherwise("reverted")
    # Stored before the old order lines go, as it compares with them.
    effects = p.wh.refresh(changes.select(*PLAN.keys, effect.alias("effect"), "amount_before", "amount_after",
                                          "quantity_before", "quantity_after"), EFFECTS)
    return effects, left + p.wh.remove_folders(p.wh.old_versions(ORDER_LINES))


def withdraw_bad_delivery(spark: SparkSession, data_dir: str, since: str = FAULTY_FROM, before: str = FAULTY_BEFORE) -> DataFrame:
    """The order lines that change when the sales files landed in a period are withdrawn from a loaded warehouse."""
    p = pipeline_for(spark, data_dir, "withdraw_bad_delivery")
    p.refresh()
    store_order_lines(p)
    faulty = p.zone.files(M.SALES.feed).filter((F.col("landed_at") >= F.to_timestamp(F.lit(since))) & (F.col("landed_at") < F.to_timestamp(F.lit(before))))
    return withdraw_sales_files(p, faulty)[0]
