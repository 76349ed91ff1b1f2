"""Connected components of a large graph by repeated grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import stored


def connected_components(edges: DataFrame, name: str) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id on an edge (``a``, ``b``).

    Each round hangs the larger neighbours of every node, then the smaller ones,
    below its smallest neighbour, until each component is one star. A round's edges
    are written out, so a lost executor repeats no earlier round. A node's
    neighbours are read by windowless joins on its id, which adaptive execution can
    split if one node has very many.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a")
        stars = stored(
            smaller.select("a", F.col("root").alias("b"))
            .union(smaller.where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b")))
            .distinct(),
            name,
        )
        # Done once every node hangs below one root, and no root hangs below another.
        roots = stars.select(F.col("b").alias("a")).distinct()
        if not stars.groupBy("a").count().where("count > 1").take(1) and not stars.join(roots, "a", "left_semi").take(1):
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                roots.select(F.col("a").alias("id"), F.col("a").alias("component")))
        edges = stars
