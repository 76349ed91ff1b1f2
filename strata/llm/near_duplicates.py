"""Near-duplicate documents by MinHash, with sequential Bayesian verification.

1. Documents with the same set of word shingles collapse to one of them.
2. Bands of MinHash values bring documents together that may be similar.
3. Within a band's bucket, signatures are compared a batch at a time. A pair is
   dropped as soon as its similarity can hardly reach the threshold any more.
4. The remaining pairs join documents into clusters, small groups outside of which
   no document has a link. Within a cluster, full shingle sets settle every link
   that could still connect two parts of it.

Large buckets and clusters are cut into blocks that are compared two by two, so no
task holds a whole group, and only one link per connected document leaves a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.tables import documents, possibly_among, stored
from strata.llm.textarrays import blocks, mix, word_windows

SHINGLE_WORDS = 5
LEAST_PERCENT = 85
BAND_ROWS = 4
# The chance at which a pair at the threshold shares none of the bands.
UNSEEN_CHANCE = 2e-6
SIGNATURE_BYTES, BATCH_BYTES = 128, 32
# The chance at which a pair that still looks possible is dropped.
MISS_CHANCE = 1e-6
BUCKET_BLOCK = 512
CLUSTER_BLOCK_BYTES = 4_000_000
PAIRS_AT_ONCE = 1 << 18


def _seeds(first: int, count: int) -> np.ndarray:
    return mix(np.arange(first, first + count, dtype=np.uint64)) | np.uint64(1)


_SIGNATURE_SEEDS = _seeds(1, SIGNATURE_BYTES)


def bands_needed(least_percent: int) -> int:
    """How many bands bring pairs at the threshold together; the lower it is, the more."""
    if least_percent >= 100:
        return 1
    return math.ceil(math.log(UNSEEN_CHANCE) / math.log(1 - (least_percent / 100) ** BAND_ROWS))


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each block of texts: its first text's number, all sets' hashes in a row, and their n + 1 bounds.

    A text's set holds the hashes of its distinct five-word shingles, ascending; a
    shorter text is one shingle, a text without words has none. A-Z count as a-z.
    """
    for first, last, block in blocks(texts):
        starts, ends, owner = block.words()
        hashes = block.hasher(fold_case=True)(starts, ends)
        shingles, places = word_windows(hashes, owner, SHINGLE_WORDS)
        counts = np.bincount(owner, minlength=len(block))
        owners, values = [owner[places]], [shingles]
        for size in range(1, SHINGLE_WORDS):
            whole, at = word_windows(hashes, owner, size)
            short = counts[owner[at]] == size
            owners.append(owner[at][short])
            values.append(mix(whole[short] + np.uint64(size)))
        owners, values = np.concatenate(owners), np.concatenate(values)
        order = np.lexsort((values, owners))
        owners, values = owners[order], values[order]
        new = np.ones(len(values), dtype=bool)
        new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
        yield first, values[new], np.searchsorted(owners[new], np.arange(last - first + 1))


def least_hashes(values: np.ndarray, bounds: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """MinHash values (sets x seeds) of sets that lie in a row; every set must have a member."""
    result = np.empty((len(bounds) - 1, len(seeds)), dtype=np.uint64)
    for column, seed in enumerate(seeds):
        mixed = values * seed
        mixed ^= mixed >> np.uint64(32)
        mixed *= seed
        result[:, column] = np.minimum.reduceat(mixed, bounds[:-1])
    return result


def describe_sets(docs: DataFrame, n_bands: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` of the whole set and ``bands``, one key for each band."""
    seeds = _seeds(SIGNATURE_BYTES + 1, n_bands * BAND_ROWS)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, bounds in shingle_sets(batch.column("text")):
                sizes = np.diff(bounds)
                filled = np.flatnonzero(sizes)
                digests = np.zeros((len(sizes), 2), dtype=np.uint64)
                bands = np.zeros((len(sizes), n_bands), dtype=np.uint64)
                if len(filled):
                    inner = np.append(bounds[:-1][filled], bounds[-1])
                    digests[filled, 0] = np.add.reduceat(mix(values), inner[:-1])
                    digests[filled, 1] = np.bitwise_xor.reduceat(mix(values + np.uint64(1)), inner[:-1])
                    least = least_hashes(values, inner, seeds)
                    keys = np.zeros((len(filled), n_bands), dtype=np.uint64)
                    for row in range(BAND_ROWS):
                        keys = mix(keys + least[:, row::BAND_ROWS])
                    bands[filled] = mix(keys + np.arange(n_bands, dtype=np.uint64))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(sizes)),
                    pa.array(sizes),
                    pa.array([digest.tobytes() for digest in digests], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * n_bands, pa.int32()), pa.array(bands.view(np.int64).ravel())),
                ], names=["doc_id", "n_shingles", "digest", "bands"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, digest binary, bands array<long>")


def add_signatures(docs: DataFrame) -> DataFrame:
    """Add ``signature``, one byte of each of 128 further MinHash values, to ``doc_id`` and ``text``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = []
            for _, values, bounds in shingle_sets(batch.column("text")):
                least = least_hashes(values, bounds, _SIGNATURE_SEEDS)
                signatures += [row.tobytes() for row in (least >> np.uint64(24)).astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(signatures, pa.binary())], names=["doc_id", "text", "signature"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, text string, signature binary")


def least_matches(compared: int, threshold: float, miss: float) -> int:
    """The fewest equal signature bytes of ``compared`` at which a pair stays possible.

    With no prior belief about similarity, the chance that it reaches the threshold
    after m matches of n is that of at most m successes in n + 1 trials at the threshold.
    """
    likely = threshold + (1 - threshold) / 256
    below = 0.0
    for matches in range(compared + 1):
        below += math.comb(compared + 1, matches) * likely**matches * (1 - likely) ** (compared + 1 - matches)
        if below >= miss:
            return matches
    return compared


@cache
def batch_limits(least_percent: int) -> list[tuple[int, int]]:
    """Where each batch of signature bytes ends, and the fewest equal bytes up to there."""
    return [(end, least_matches(end, least_percent / 100, MISS_CHANCE))
            for end in range(BATCH_BYTES, SIGNATURE_BYTES + 1, BATCH_BYTES)]


def possible_pairs(signatures: np.ndarray, sizes: np.ndarray, one: np.ndarray, other: np.ndarray,
                   least_percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs that may reach the threshold, with their equal signature bytes, compared batch by batch."""
    smaller, larger = np.minimum(sizes[one], sizes[other]), np.maximum(sizes[one], sizes[other])
    keep = 100 * smaller >= least_percent * larger
    one, other = one[keep], other[keep]
    matches, begin = np.zeros(len(one), dtype=np.int64), 0
    for end, least in batch_limits(least_percent):
        matches += (signatures[one, begin:end] == signatures[other, begin:end]).sum(axis=1)
        keep = matches >= least
        one, other, matches, begin = one[keep], other[keep], matches[keep], end
    return one, other, matches


def cell_pairs(side: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of a cell's members in chunks: within one block, or between its two blocks.

    ``side`` is 0 for all members of a cell with one block, else 1 and 2.
    """
    if not len(side) or side[0] == 0:
        left = right = np.arange(len(side))
    else:
        left, right = np.flatnonzero(side == 1), np.flatnonzero(side == 2)
    step = max(1, PAIRS_AT_ONCE // max(len(right), 1))
    for begin in range(0, len(left), step):
        one = np.repeat(left[begin : begin + step], len(right))
        other = np.tile(right, len(left[begin : begin + step]))
        if left is right:
            ordered = one < other
            one, other = one[ordered], other[ordered]
        yield one, other


class Groups:
    """Union-find over the members of one cell."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def root(self, member: int) -> int:
        while self.parent[member] != member:
            self.parent[member] = self.parent[self.parent[member]]
            member = self.parent[member]
        return member

    def join(self, one: int, other: int) -> None:
        one, other = self.root(one), self.root(other)
        self.parent[max(one, other)] = min(one, other)

    def links(self, ids: np.ndarray) -> list[tuple[int, int]]:
        return [(int(ids[member]), int(ids[root])) for member in range(len(ids)) if (root := self.root(member)) != member]


def signature_links(cell: pa.Table, least_percent: int) -> list[tuple[int, int]]:
    ids = cell.column("doc_id").to_numpy()
    signatures = np.frombuffer(b"".join(cell.column("signature").to_pylist()), dtype=np.uint8).reshape(len(ids), SIGNATURE_BYTES)
    sizes, groups = cell.column("n_shingles").to_numpy(), Groups(len(ids))
    for one, other in cell_pairs(cell.column("side").to_numpy()):
        for a, b in zip(*(part.tolist() for part in possible_pairs(signatures, sizes, one, other, least_percent)[:2])):
            groups.join(a, b)
    return groups.links(ids)


def exact_links(cell: pa.Table, least_percent: int) -> list[tuple[int, int]]:
    ids, sizes = cell.column("doc_id").to_numpy(), cell.column("n_shingles").to_numpy()
    signatures = np.frombuffer(b"".join(cell.column("signature").to_pylist()), dtype=np.uint8).reshape(len(ids), SIGNATURE_BYTES)
    sets = [values[a:b] for _, values, bounds in shingle_sets(cell.column("text").combine_chunks()) for a, b in zip(bounds[:-1], bounds[1:])]
    groups = Groups(len(ids))
    for one, other in cell_pairs(cell.column("side").to_numpy()):
        one, other, matches = possible_pairs(signatures, sizes, one, other, least_percent)
        # The most similar first: they soon connect most members, and connected pairs need no look.
        for at in np.argsort(-matches, kind="stable").tolist():
            a, b = int(one[at]), int(other[at])
            if groups.root(a) != groups.root(b):
                shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if 100 * shared >= least_percent * (len(sets[a]) + len(sets[b]) - shared):
                    groups.join(a, b)
    return groups.links(ids)


def cells(members: DataFrame, key: str, blocks_of_key: Column) -> DataFrame:
    """Deal each key's members into blocks and bring every two blocks together in a cell.

    Needs ``doc_id``; adds ``first_block``, ``second_block`` and ``side``. A key of
    one block has one cell.
    """
    block = F.pmod(F.xxhash64("doc_id"), F.col("_blocks")).cast("int")
    low, high = F.least("_block", "_partner"), F.greatest("_block", "_partner")
    return (
        members.withColumn("_blocks", blocks_of_key.cast("int")).withColumn("_block", block)
        .withColumn("_partner", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("first_block", low).withColumn("second_block", high)
        .withColumn("side", F.when(low == high, 0).when(F.col("_block") == low, 1).otherwise(2))
        .drop("_blocks", "_block", "_partner")
    )


def linked_in_cells(members: DataFrame, key: str, find: Callable[[pa.Table], list[tuple[int, int]]]) -> DataFrame:
    """Run ``find`` on each cell; a link joins a document to the first one of its group there."""
    parts = [key, "first_block", "second_block"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in _closed_by_none(batches):
            if batch is not None:
                held.append(batch)
                if _cell_of(held[0], 0, parts) == _cell_of(batch, batch.num_rows - 1, parts):
                    continue
            if not held:
                return
            table = pa.Table.from_batches(held)
            codes = np.stack([table.column(part).to_numpy() for part in parts], axis=1)
            edges = np.flatnonzero((codes[1:] != codes[:-1]).any(axis=1)) + 1
            bounds = [0, *edges.tolist(), table.num_rows]
            complete = len(bounds) - 1 if batch is None else len(bounds) - 2
            links = [link for a, b in zip(bounds[:complete], bounds[1 : complete + 1]) if b - a > 1 for link in find(table.slice(a, b - a))]
            held = table.slice(bounds[complete]).combine_chunks().to_batches()
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return members.repartition(*parts).sortWithinPartitions(*parts, "doc_id").mapInArrow(search, "a long, b long")


def _closed_by_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (batch for batch in batches if batch.num_rows)
    yield None


def _cell_of(batch: pa.RecordBatch, row: int, parts: list[str]) -> tuple:
    return tuple(batch.column(part)[row].as_py() for part in parts)


def near_duplicate_groups(docs: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Two documents are linked if they share at least ``least_percent`` of their joint
    five-word shingles. Texts that are NULL or have no words are linked with nothing. Rows that
    repeat a ``doc_id`` are one document if their texts agree; if not, all take the
    smallest of their groups. Rows without an id are in no group.
    """
    described = stored(describe_sets(docs, bands_needed(least_percent)), "near-sets")
    filled = described.where("n_shingles > 0")
    same = filled.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    copies = filled.select("doc_id", "digest").join(same, "digest").select("doc_id", "first_id")
    firsts = copies.where("doc_id = first_id").select("doc_id").distinct()

    keyed = filled.select("doc_id", "n_shingles", F.explode("bands").alias("bucket")).join(firsts, "doc_id", "left_semi")
    keyed = stored(keyed.distinct(), "near-bands")
    shared = keyed.groupBy("bucket").count().where("count > 1")
    candidates = stored(keyed.join(shared, "bucket"), "near-buckets")

    suspects = candidates.select("doc_id", "n_shingles").distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = possibly_among(texts, "doc_id", suspects).join(suspects.select("doc_id"), "doc_id", "left_semi")
    signed = stored(add_signatures(texts.where("text IS NOT NULL").dropDuplicates(["doc_id"])), "near-signatures")

    members = candidates.join(signed.select("doc_id", "signature"), "doc_id")
    possible = linked_in_cells(cells(members, "bucket", F.ceil(F.col("count") / BUCKET_BLOCK)), "bucket",
                               partial(signature_links, least_percent=least_percent))
    clusters = stored(connected_components(possible, "near-clusters"), "near-clusters")

    held = clusters.withColumnRenamed("id", "doc_id").join(suspects, "doc_id")
    weights = held.groupBy("component").agg(F.sum("n_shingles").alias("weight"))
    whole = held.join(weights, "component").join(signed, "doc_id")
    exact = linked_in_cells(cells(whole, "component", F.ceil(F.col("weight") * 8 / CLUSTER_BLOCK_BYTES)), "component",
                            partial(exact_links, least_percent=least_percent))
    groups = connected_components(exact, "near-groups").withColumnRenamed("id", "first_id")

    joined = copies.join(groups, "first_id", "left").groupBy("doc_id").agg(F.min(F.coalesce("component", "first_id")).alias("component_id"))
    return described.select("doc_id", "n_shingles").join(joined, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document; the first document of each stays."""
    return near_duplicate_groups(documents(spark, data_dir)).withColumn("kept", F.col("doc_id") == F.col("component_id"))
