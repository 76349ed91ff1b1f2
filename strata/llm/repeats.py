"""Long strings that occur more than once in a corpus, found exactly and cut out.

Positions are sampled by content: in every window of the least length, 400 bytes by
default, the place of its least hash of a much shorter string (58 bytes then). Equal windows choose equal places, so two windows
can only be equal if they lie alike around two sampled places with equal text, and
all windows around a place are settled together:

* the text that all of them cover must occur again, else none of them is repeated;
* if the text that they cover in total occurs again, all of them are repeated;
* otherwise they are split into narrower groups (seven), down to single windows.

Only groups that the edge of a repeated passage runs through are ever split, so the
rows follow the number of such edges, not the number of bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import documents, possibly_among, stored
from strata.llm.textarrays import Block, binary_values, blocks, mix

LEAST_BYTES = 400
# Shorter samples recur by chance in many texts that have nothing else in common.
LEAST_SAMPLE = 41
_PLACE_MASK = np.uint64((1 << 31) - 1)


@dataclass(frozen=True)
class Lengths:
    """What a search for strings of ``least`` bytes and more works with.

    Up to ``windows`` windows share a sampled place of ``sample`` bytes; three splits
    into ``split`` groups each lead down to single ones.
    """

    least: int = LEAST_BYTES

    @property
    def split(self) -> int:
        return max(n for n in range(2, 8) if n**3 <= self.least - LEAST_SAMPLE + 1)

    @property
    def windows(self) -> int:
        return self.split**3

    @property
    def sample(self) -> int:
        return self.least - self.windows + 1


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every ``width`` consecutive ones, in one pass each way."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    parts = padded.reshape(-1, width)
    onward = np.minimum.accumulate(parts, axis=1).ravel()
    backward = np.minimum.accumulate(parts[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[: len(values) - width + 1], onward[width - 1 : len(values)])


def sampled_places(block: Block, lengths: Lengths) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sampled places of a block's texts: text number, place, and the first and last window that chose it."""
    size, sample = len(block.data), lengths.sample
    if size < lengths.least:
        return (np.zeros(0, dtype=np.int64),) * 4
    starts = np.arange(size - sample + 1)
    hashes = block.hasher()(starts, starts + sample)
    # Hash first, place second: of equal hashes the leftmost wins, in every copy alike.
    chosen = (window_minima(hashes & ~_PLACE_MASK | starts.astype(np.uint64), lengths.windows) & _PLACE_MASK).astype(np.int64)
    owner = np.repeat(np.arange(len(block)), block.ends - block.starts)[: len(chosen)]
    inside = np.arange(len(chosen)) + lengths.least <= block.ends[owner]
    windows = np.flatnonzero(inside)
    if not len(windows):
        return (np.zeros(0, dtype=np.int64),) * 4
    chosen, owner = chosen[windows], owner[windows]
    new = np.flatnonzero(np.concatenate(([True], (chosen[1:] != chosen[:-1]) | (owner[1:] != owner[:-1]))))
    last = np.append(new[1:], len(windows)) - 1
    owner, begin = owner[new], block.starts[owner[new]]
    return owner, chosen[new] - begin, windows[new] - begin, windows[last] - begin


NODES = "array<struct<core: long, whole: long, place: int, least: int, most: int, part: int>>"
NODE_FIELDS = [("core", pa.int64()), ("whole", pa.int64()), ("place", pa.int32()), ("least", pa.int32()),
               ("most", pa.int32()), ("part", pa.int32())]


def group_keys(block: Block, owner: np.ndarray, place: np.ndarray, part: np.ndarray, width: int,
               lengths: Lengths) -> tuple[np.ndarray, np.ndarray]:
    """For groups of ``width`` windows around places: hashes of what all cover and of what they cover in total.

    A group that reaches beyond its text can only recur whole in a copy of that text, so
    its value for the latter is the text's own.
    """
    begin, end = block.starts[owner], block.ends[owner]
    at, hasher = begin + place, block.hasher()
    left, right = at - (part + 1) * width + 1, at - part * width + lengths.least
    core = mix(hasher(at - part * width, left + lengths.least) + part.astype(np.uint64))
    complete = (left >= begin) & (right <= end)
    whole = mix(hasher(begin, end) + mix(place.astype(np.uint64) * np.uint64(lengths.windows) + part.astype(np.uint64)))
    whole[complete] = hasher(left[complete], right[complete])
    return core.view(np.int64), whole.view(np.int64)


def node_lists(owner: np.ndarray, texts: int, values: list[np.ndarray]) -> pa.ListArray:
    bounds = np.searchsorted(owner, np.arange(texts + 1))
    columns = [pa.array(np.asarray(value), kind) for value, (_, kind) in zip(values, NODE_FIELDS)]
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(columns, [name for name, _ in NODE_FIELDS]))


def sample_documents(docs: DataFrame, lengths: Lengths) -> DataFrame:
    """``doc_id``, ``digest`` (SHA-256 of the bytes), ``n_bytes`` and the sampled places of every text.

    A place holds the least and largest distance from a window that chose it.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, block in blocks(batch.column("text")):
                owner, places, earliest, latest = sampled_places(block, lengths)
                part = np.zeros(len(places), dtype=np.int64)
                values = [*group_keys(block, owner, places, part, lengths.windows, lengths), places,
                          np.maximum(places - latest, 0), places - earliest, part]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, last - first),
                    pa.array([hashlib.sha256(block.data[a:b]).digest() for a, b in zip(block.starts, block.ends)], pa.binary()),
                    pa.array(block.ends - block.starts),
                    node_lists(owner, last - first, values),
                ], names=["doc_id", "digest", "n_bytes", "nodes"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sample, f"doc_id long, digest binary, n_bytes long, nodes {NODES}")


def narrower_groups(texts: DataFrame, width: int, lengths: Lengths) -> DataFrame:
    """Fill in the hashes of each text's ``nodes`` for groups of ``width`` windows."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("nodes")
            bounds = lists.offsets.to_numpy().astype(np.int64)
            bounds = bounds - bounds[0]
            place, least, most, part = (column.to_numpy().astype(np.int64) for column in lists.flatten().flatten())
            for first, last, block in blocks(batch.column("text")):
                own = slice(bounds[first], bounds[last])
                owner = np.repeat(np.arange(last - first), np.diff(bounds[first : last + 1]))
                keys = group_keys(block, owner, place[own], part[own], width, lengths)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, last - first), batch.column("digest").slice(first, last - first),
                    node_lists(owner, last - first, [*keys, place[own], least[own], most[own], part[own]]),
                ], names=["doc_id", "digest", "nodes"])

    return texts.select("doc_id", "digest", "text", "nodes").mapInArrow(fill, f"doc_id long, digest binary, nodes {NODES}")


def repeated_spans(docs: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Every byte range covered by a string of ``least_bytes`` that also starts elsewhere in the corpus.

    Returns one row per row of ``docs``: ``doc_id``, ``digest``, ``n_bytes``, ``spans``
    (start, end), which may overlap and reach beyond the text, and ``text`` where there are any. Texts are UTF-8
    bytes; matches never cross documents but may lie in the same one. NULL and empty
    texts have no spans.
    """
    key, lengths = ["doc_id", "digest"], Lengths(least_bytes)
    sampled = stored(sample_documents(docs, lengths), "repeat-samples")
    groups, width, found, texts = sampled.select(*key, F.inline("nodes")), lengths.windows, [], None
    while True:
        # Stored apart from its own grouping, so that the join can split a core that very many places share.
        again = stored(groups.groupBy("core").count().where("count > 1").select("core"), "repeat-cores")
        groups = stored(groups.join(again, "core", "left_semi"), "repeat-groups")
        if texts is None:
            # Only these documents can hold a repeated string; their texts stay at hand.
            suspects = groups.select(*key).distinct()
            near = possibly_among(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "doc_id", suspects)
            hashed = near.withColumn("digest", F.unhex(F.sha2("text", 256)))
            texts = stored(hashed.join(suspects, key, "left_semi").dropDuplicates(key), "repeat-texts")

        wholes = groups.groupBy("core", "whole").agg(
            F.count("*").alias("rows"), F.min(F.struct(*key, "place", "least", "most", "part")).alias("one"))
        repeated = groups.join(wholes.where("rows > 1").select("core", "whole"), ["core", "whole"], "left_semi")
        found.append(repeated.select(*key, (F.col("place") - (F.col("part") + 1) * width + 1).alias("start"),
                                     (F.col("place") - F.col("part") * width + least_bytes).alias("end")))
        if width == 1:
            break
        # Where groups share their common text but not all of it, one of each kind is split.
        undecided = (
            wholes.groupBy("core").agg(F.count("*").alias("kinds"), F.min("rows").alias("fewest"))
            .where("kinds > 1 AND fewest = 1").select("core")
        )
        split = lengths.split
        width //= split
        nodes = (
            wholes.join(undecided, "core").select("one.*")
            .withColumn("part", F.explode(F.sequence(F.col("part") * split, F.col("part") * split + split - 1)))
            .where((F.col("part") * width <= F.col("most")) & ((F.col("part") + 1) * width > F.col("least")))
            .groupBy(*key).agg(F.collect_list(F.struct("place", "least", "most", "part")).alias("nodes"))
        )
        groups = narrower_groups(texts.join(nodes, key), width, lengths).select(*key, F.inline("nodes"))

    spans = found[0]
    for more in found[1:]:
        spans = spans.union(more)
    cut = spans.groupBy(*key).agg(F.collect_set(F.struct("start", "end")).alias("spans")).join(texts, key)
    return sampled.select(*key, "n_bytes").join(cut, key, "left")


def merged_spans(spans: np.ndarray, size: int) -> np.ndarray:
    """Sorted, disjoint ranges that cover the same bytes of a text of ``size``; touching ones become one."""
    if not len(spans):
        return np.zeros((0, 2), dtype=np.int64)
    spans = np.clip(spans[np.argsort(spans[:, 0], kind="stable")], 0, size)
    reach = np.maximum.accumulate(spans[:, 1])
    first = np.flatnonzero(np.concatenate(([True], spans[1:, 0] > reach[:-1])))
    return np.stack([spans[first, 0], reach[np.append(first[1:], len(spans)) - 1]], axis=1)


def _texts_with_spans(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes and the merged spans of every text of a batch."""
    data, ends = binary_values(batch.column("text"))
    lists = batch.column("spans")
    bounds = lists.offsets.to_numpy()
    spans = np.stack([values.to_numpy().astype(np.int64) for values in lists.flatten().flatten()], axis=1)
    for row in range(batch.num_rows):
        own = spans[bounds[row] - bounds[0] : bounds[row + 1] - bounds[0]]
        text = data[ends[row] : ends[row + 1]]
        yield text, merged_spans(own, len(text))


def without_repeats(docs: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """What is left of each text that holds a repeated string of ``least_bytes`` or more: ``doc_id``, ``digest`` and ``text``.

    ``digest`` is the SHA-256 of the text as it was, for ids that stand for several
    texts. Characters that a cut would split stay whole. Documents without repeats or
    without an id are not returned, as they stay as they are.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for data, spans in _texts_with_spans(batch):
                begins = np.append(data & 0xC0 != 0x80, True)
                keep = np.ones(len(data), dtype=bool)
                for start, end in spans.tolist():
                    while not begins[start]:
                        start += 1
                    while not begins[end]:
                        end -= 1
                    keep[start:end] = False
                texts.append(data[keep].tobytes().decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("digest"), pa.array(texts, pa.string())], names=["doc_id", "digest", "text"])

    held = repeated_spans(docs, least_bytes).where("spans IS NOT NULL").dropDuplicates(["doc_id", "digest"])
    return held.select("doc_id", "digest", "text", "spans").mapInArrow(cut, "doc_id long, digest binary, text string")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the bytes that stay."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for data, spans in _texts_with_spans(batch):
                rest, at = hashlib.sha256(), 0
                for start, end in spans.tolist():
                    rest.update(data[at:start])
                    at = end
                rest.update(data[at:])
                rows.append((int((spans[:, 1] - spans[:, 0]).sum()), len(spans), rest.hexdigest()))
            removed, count, digest = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(removed, pa.int64()), pa.array(count, pa.int64()), pa.array(digest, pa.string())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    spans = stored(repeated_spans(documents(spark, data_dir)), "repeat-spans")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    cut = spans.where("spans IS NOT NULL").select("doc_id", "n_bytes", "text", "spans").mapInArrow(measure, schema)
    whole = spans.where("spans IS NULL").select(
        "doc_id", "n_bytes", F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"),
        F.lower(F.hex("digest")).alias("kept_sha256"))
    return cut.union(whole)
