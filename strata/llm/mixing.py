"""Mix sources to target weights by weighted fair queueing.

Each document, in a repeatable shuffled order within its source, gets a virtual
finish time: the source's words up to and including it, divided by the source's
target. All documents queue by that time, and the mix is the front of the queue
up to the total budget, so at any moment every source has had its share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import WORD, documents, running_total, shuffled_position, stored


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: int) -> DataFrame:
    """One row per source: ``source``, ``source_no``, ``source_size`` and its ``target`` in words.

    Sources sorted by code point, NULL last, take the weights in turn. Targets
    are proportional to the weights and sum to ``share`` of all words, except
    that none exceeds ``max_epochs`` times its source: the rest goes to the other
    sources by weight. The frame grows with the number of sources only.
    """
    everything = Window.partitionBy()
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("source_no") % len(weights) + 1).cast("int"))
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    earlier = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / F.sum("weight").over(onward)
    return (
        totals
        .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * float(max_epochs))
        .withColumn("budget", F.sum("source_size").over(everything) * share)
        # Filling sources in the order in which they reach their limit: the first
        # one whose limit lies above the common level fixes that level for the rest.
        .withColumn("level", level)
        .withColumn("fill_no", F.row_number().over(by_fill))
        .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("fill_no", "level")))
                    .over(everything)["level"])
        .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
        .select("source", "source_no", "source_size", "target")
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                max_epochs: int = 2, seed: int = 17) -> DataFrame:
    """Choose how often each document enters the mix.

    Returns every row of ``docs`` once: ``doc_id``, ``source``, ``size`` (words;
    NULL and empty texts have 0), ``source_size``, ``target`` and ``copies``, from
    0 to ``max_epochs``. A source whose target exceeds it starts a further epoch in
    the same order. Runs over the same documents agree, however they are split. Repeated rows count as
    documents of their own; an empty table gives an empty result.
    """
    sizes = stored(
        docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                    F.xxhash64("text").alias("digest"))
        .withColumn("row_no", F.monotonically_increasing_id()),
        "mix-sizes",
    )
    # Row numbers follow the files' splits, so they only part rows that are alike.
    in_order = ["doc_id", "digest", "row_no"]
    rows = sizes.count()
    targets = source_targets(sizes, weights, share, max_epochs)
    budget = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)) * share).first()[0]

    queued = running_total(
        sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
        .withColumn("position", shuffled_position("doc_id", "digest", seed=seed)),
        ["source_no"], "position", in_order, "size", "words_before", rows,
    )
    # A share of the target is also a share of the whole queue, so it spreads evenly.
    copies = (
        queued.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn("finish", (F.col("words_before") + F.col("epoch") * F.col("source_size")) / F.col("target"))
        .where("size > 0 AND finish <= 1.5")
        .withColumn("queue", F.col("finish") / 2)
    )
    taken = (
        running_total(copies, [], "queue", ["source_no", *in_order, "epoch"], "size", "total", rows)
        .where(F.col("total") <= F.lit(budget))
        .groupBy("row_no").agg(F.count("*").alias("copies"))
    )
    return (
        queued.join(taken, "row_no", "left")
        .select("doc_id", "source", "size", "source_size", "target", F.coalesce("copies", F.lit(0)).alias("copies"))
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of all documents takes from each, beside its source's target."""
    mixed = mix_sources(documents(spark, data_dir))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        "source", "copies")
