"""Small invented corpora for the text operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, count: int) -> list[str]:
    """Made-up words, the same for the same seed."""
    rng = random.Random(seed)
    return ["".join(rng.choice("aeioubcdfglmnrst") for _ in range(rng.randint(2, 9))) for _ in range(count)]


def corpus(spark: SparkSession, texts: list[str | None], sources: list[str | None] | None = None) -> DataFrame:
    """Documents numbered from 0, with a further column whose names operators use themselves."""
    rows = [(i, text, None, sources[i] if sources else "a", len(text or "")) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS size", "'x' AS digest", "0 AS row_no", "0 AS score")


# No text, no words, one word, blanks of all kinds, letters of several bytes.
ODD = [None, "", " \n\t", "word", "  éé  ß x ", "\x00\x01"]
