"""Quality rules: fixed limits first, then boosted trees over document statistics.

The trees learn from labelled documents. Their constraints state what a reader
would expect: more symbols, repeated words or repeated lines never make a
document better.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.boosting import TreeEnsemble, fit_trees
from strata.llm.doc_stats import COUNTS, SHARES, STATISTICS, labelled_statistics, text_statistics
from strata.llm.tables import documents

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
# Labelled documents used for fitting at most.
TRAINING_ROWS = 20_000
# A document goes only if the trees give it less than this chance of being good.
LEAST_CHANCE = 0.2
NEVER_BETTER = ["symbols_per_word", "dup_line_share", "repeat_word_share", "same_as_last"]

_FEATURES = [STATISTICS.index(name) for name in SHARES]


def fit_quality_trees(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> TreeEnsemble | None:
    """Trees for the chance that a document is good; None if the labels show only one kind."""
    statistics, good = labelled_statistics(docs, labels, "quality", rows)
    if len(set(good.tolist())) < 2:
        return None
    return fit_trees(statistics[:, _FEATURES], good, {SHARES.index(name): -1 for name in NEVER_BETTER})


def verdicts(statistics: np.ndarray, trees: TreeEnsemble | None, least_chance: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text: whether it fails the fixed limits, its chance of being good, and whether it stays."""
    words, repeated_words = statistics[:, COUNTS.index("n_words")], statistics[:, COUNTS.index("n_repeat_words")]
    failed = (words < LEAST_WORDS) | (100 * repeated_words > MOST_REPEATED_PERCENT * words)
    chance = trees.score(statistics[:, _FEATURES]) if trees else np.ones(len(failed))
    return failed, chance, ~failed & (chance >= least_chance)


def keep_good(docs: DataFrame, trees: TreeEnsemble | None, least_chance: float = LEAST_CHANCE) -> DataFrame:
    """The documents that stay, with all their columns and without moving any of them."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(verdicts(text_statistics(batch.column("text")), trees, least_chance)[2]))

    return docs.mapInArrow(keep, docs.schema)


def judge_quality(docs: DataFrame, trees: TreeEnsemble | None, least_chance: float = LEAST_CHANCE) -> DataFrame:
    """Statistics and verdict of every document.

    Returns ``doc_id``, the counts ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``, ``base_failed`` for fewer than 20 words
    or over 30 % of words in repeated passages, ``chance`` of being good by the
    trees (1 without any) and ``kept``. NULL and empty texts have no words and fail.
    """
    kinds = [pa.int64()] * len(COUNTS) + [pa.bool_(), pa.float64(), pa.bool_()]
    names = [*COUNTS, "base_failed", "chance", "kept"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            statistics = text_statistics(batch.column("text"))
            values = [*statistics[:, : len(COUNTS)].astype(np.int64).T, *verdicts(statistics, trees, least_chance)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(value, kind) for value, kind in zip(values, kinds)]], names=["doc_id", *names])

    schema = "doc_id long, " + ", ".join(f"{name} long" for name in COUNTS) + ", base_failed boolean, chance double, kept boolean"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(judge, schema)


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the quality rules on every document, learnt from the labelled ones."""
    docs = documents(spark, data_dir)
    trees = fit_quality_trees(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judge_quality(docs, trees)
