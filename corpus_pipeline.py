"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept, and the data
folder. All stages but the last return documents with their original columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.mixing import mix_sources
from strata.llm.near_duplicates import near_duplicate_groups
from strata.llm.packing import pack_documents
from strata.llm.quality_rules import fit_quality_trees, keep_good
from strata.llm.repeats import without_repeats
from strata.llm.tables import documents, split_among, stored

# Documents that share this much of their joint word shingles are copies of each other.
NEAR_DUPLICATE_PERCENT = 80
# Passages of some fifty words that recur are cut; in bytes, as languages differ in the length of their words.
REPEATED_BYTES = 256


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the fixed limits or that the trees, fitted on the labels, reject."""
    return keep_good(docs, fit_quality_trees(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and one of repeated rows.

    Rows without an id belong to no group and stay, one for each text.
    """
    groups = stored(near_duplicate_groups(docs, NEAR_DUPLICATE_PERCENT).select("doc_id", "component_id"), "pipeline-groups")
    leaving = groups.where("doc_id <> component_id").select("doc_id")
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    affected, others = split_among(docs, "doc_id", leaving.union(repeated))
    return affected.join(leaving, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns).union(others)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut strings of ``REPEATED_BYTES`` and more that occur elsewhere too out of the texts."""
    cut = stored(without_repeats(docs, REPEATED_BYTES).select(F.col("doc_id").alias("_id"), "digest", F.col("text").alias("_rest")), "pipeline-cut")
    affected, others = split_among(docs, "doc_id", cut.select(F.col("_id").alias("doc_id")))
    same = (F.col("_row.doc_id") == F.col("_id")) & (F.unhex(F.sha2("_row.text", 256)) == F.col("digest"))
    row = F.col("_row").withField("text", F.coalesce("_rest", "_row.text"))
    if "n_chars" in docs.columns:
        length = F.char_length("_rest").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "_row.n_chars"))
    return affected.select(F.struct("*").alias("_row")).join(cut, same, "left").select(row.alias("_row")).select("_row.*").union(others)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as its source's share of the mix asks for, from 0 to 2 times.

    Rows that repeat an id are all taken as often as the one taken most.
    """
    copies = mix_sources(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").cast("int").alias("_copies")).where("_copies > 0")
    return (
        docs.select(F.struct("*").alias("_row")).join(copies, F.col("_row.doc_id").eqNullSafe(F.col("_id")))
        .select("_row", F.explode(F.sequence(F.lit(1), "_copies"))).select("_row.*")
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 1024 tokens."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", cut_repeated_strings),
    ("source_mix", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, storing what each one returns."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
