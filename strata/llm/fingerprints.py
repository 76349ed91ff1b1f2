"""Document fingerprints that stay close when a text is edited.

A fingerprint counts hashed byte triplets in buckets, keeps for each bucket only
the quartile of its count among all buckets, and adds the text's length on a
logarithmic scale. Two fingerprints differ by the sum of their quartile steps
and of their length steps, which is bounded.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import documents
from strata.llm.textarrays import binary_values, mix

BUCKETS = 256
# Where a triplet's second and third byte lie after its first. Spaced triplets say
# more about a text than its language's common letter groups do.
TRIPLETS = ((4, 8), (5, 9))
LENGTH_STEP = 1.3
# The mean quartile difference of unrelated texts, and what a length step adds to it.
UNRELATED = 1.1
LENGTH_WEIGHT = 0.01


def fingerprint(text: bytes) -> str:
    """The hexadecimal fingerprint of a text: two digits of length, then two bits per bucket.

    A text too short for a triplet has quartiles drawn from a hash of its bytes, so
    equal texts always have equal fingerprints.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for kind, (second, third) in enumerate(TRIPLETS):
        size = len(data) - third
        if size > 0:
            keys = (data[:size].astype(np.uint32) * np.uint32(0x01000193) ^ data[second : second + size]) * np.uint32(0x01000193)
            keys = ((keys ^ data[third:]) + np.uint32(kind)) * np.uint32(0x9E3779B1)
            counts += np.bincount(keys >> np.uint32(24), minlength=BUCKETS)
    ordered = np.sort(counts)
    bounds = ordered[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quartiles = (counts[:, None] > bounds).sum(axis=1).astype(np.uint8)
    if not counts.any():
        seed = int.from_bytes(hashlib.sha256(text).digest()[:8], "little")
        quartiles = (mix(np.arange(BUCKETS, dtype=np.uint64) + np.uint64(seed)) & np.uint64(3)).astype(np.uint8)
    packed = quartiles[0::4] | quartiles[1::4] << 2 | quartiles[2::4] << 4 | quartiles[3::4] << 6
    length = min(255, int(np.log(len(data) + 1) / np.log(LENGTH_STEP)))
    return f"{length:02x}{packed.tobytes().hex()}"


def likeness(one: str, other: str) -> float:
    """How alike two fingerprints are: 1 for equal ones, 0 for those of unrelated texts."""
    steps = _quartiles(one) - _quartiles(other)
    apart = np.abs(steps).mean() + LENGTH_WEIGHT * abs(int(one[:2], 16) - int(other[:2], 16))
    return float(max(0.0, 1.0 - apart / UNRELATED))


def _quartiles(value: str) -> np.ndarray:
    packed = np.frombuffer(bytes.fromhex(value[2:]), dtype=np.uint8)
    return np.stack([packed & 3, packed >> 2 & 3, packed >> 4 & 3, packed >> 6], axis=1).astype(np.int8)


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row; NULL counts as the empty text."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = binary_values(batch.column("text"))
            prints = [fingerprint(data[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.string())], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(add, "doc_id long, fingerprint string")


def with_borrowed_neighbours(docs: DataFrame) -> DataFrame:
    """Documents in ranges of descending ``doc_id``, each closed by the first one of the next range.

    Adds ``range_no`` and ``borrowed``, true for those closing rows; the last range
    borrows the very first document. The number of ranges follows the shuffle
    partitions, and only one id per range reaches the driver.
    """
    spark = docs.sparkSession
    count = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / count for i in range(1, count)]
    bounds = docs.agg(F.percentile_approx("doc_id", shares, 100 * count)).first()[0] or []
    splits = [float("-inf"), *sorted({float(bound) for bound in bounds}), float("inf")]
    # The buckets are those of the ids as doubles, which keep the order of the ids.
    numbered = docs.withColumn("range_no", F.lit(0))
    if len(splits) > 2:
        numbered = Bucketizer(splits=splits, inputCol="_id", outputCol="range_no").transform(
            docs.withColumn("_id", F.col("doc_id").cast("double"))).drop("_id")
    numbered = numbered.withColumn("range_no", F.col("range_no").cast("int"))
    heads = numbered.groupBy("range_no").agg(F.max("doc_id").alias("doc_id")).orderBy("range_no").collect()
    lenders = [heads[at - 1] for at in range(len(heads))]
    lent = spark.createDataFrame(
        [(head["doc_id"], borrower["range_no"]) for head, borrower in zip(lenders, heads)], "doc_id long, range_no int")
    borrowed = docs.join(F.broadcast(lent), "doc_id").dropDuplicates(["doc_id", "range_no"]) if heads else numbered.limit(0)
    return (
        numbered.withColumn("borrowed", F.lit(False))
        .unionByName(borrowed.withColumn("borrowed", F.lit(True)))
        .repartition("range_no")
        .sortWithinPartitions("range_no", "borrowed", F.desc("doc_id"))
    )


EDITS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
         "near_edited double, near_next double")


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well fingerprints survive an edit, for every document.

    The edit replaces the last third of a text by the beginning of the next
    document. ``near_edited`` is the likeness to the edited text and ``near_next``,
    for comparison, the likeness to the next document.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            rows = []
            for doc_id, text, range_no, borrowed in zip(*(column.to_pylist() for column in batch.columns)):
                text = text or ""
                own = fingerprint(text.encode())
                if before and before[0] == range_no:
                    _, earlier_id, earlier, earlier_print = before
                    replaced = len(earlier) // 3
                    edited = (earlier[: len(earlier) - replaced] + text[:replaced]).encode()
                    edited_print = fingerprint(edited)
                    rows.append((earlier_id, len(earlier), hashlib.sha256(edited).hexdigest(), earlier_print, edited_print,
                                 likeness(earlier_print, edited_print), likeness(earlier_print, own)))
                before = None if borrowed else (range_no, doc_id, text, own)
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds)],
                                                 names=[field.split()[0] for field in EDITS.split(", ")])

    docs = documents(spark, data_dir).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return with_borrowed_neighbours(docs).select("doc_id", "text", "range_no", "borrowed").mapInArrow(compare, EDITS)
