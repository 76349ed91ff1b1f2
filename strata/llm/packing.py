"""Pack tokenised documents into fixed-length sequences by planning over lengths.

Only the histogram of piece lengths reaches the planner: best-fit decreasing
runs over counts, never over documents, and yields slot ranges such as "pieces
0 to 999 of length 300 open sequences 5000 to 5999". Each piece then finds its
slot by its rank within its length.
"""

from __future__ import annotations

import base64
import bisect
import json
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import documents, running_total, shuffled_position, stored

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

# How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, row_no long, piece int, start long, length long, ids binary"
TEXTS_PER_CALL = 64


class ByteTokenizer:
    """Token ids of the byte-level vocabulary in ``folder``, as byte_bpe_50k.json gives them.

    The rank file beside it holds the same vocabulary for a faster encoder, without the
    tokens added to it, which stand for themselves wherever a text has them. Texts that
    this encoder refuses, such as endless runs of blanks, go to the slower one.
    """

    def __init__(self, folder: str):
        import tiktoken

        self._folder = folder
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}
        with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        self._fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self._exact = None

    def __call__(self, text: str) -> list[int]:
        try:
            return self._fast.encode(text, allowed_special="all")
        except (ValueError, RuntimeError):
            return self._slow(text, added_as_text=False)

    def plain(self, text: str) -> list[int]:
        """Token ids of a text in which added tokens are ordinary text."""
        try:
            return self._fast.encode_ordinary(text)
        except (ValueError, RuntimeError):
            return self._slow(text, added_as_text=True)

    def token_bytes(self) -> list[bytes]:
        """What each token id stands for."""
        return [self._fast.decode_single_token_bytes(token) for token in range(self._fast.n_vocab)]

    def _slow(self, text: str, added_as_text: bool) -> list[int]:
        if self._exact is None:
            from tokenizers import Tokenizer

            self._exact = Tokenizer.from_file(os.path.join(self._folder, "byte_bpe_50k.json"))
        self._exact.encode_special_tokens = added_as_text
        return self._exact.encode(text, add_special_tokens=False).ids


def tokenized_pieces(docs: DataFrame, tokenizer_dir: str, sequence_tokens: int = SEQUENCE_TOKENS,
                     end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Token ids of every document, closed by ``end_id``, in pieces no longer than a sequence.

    Only a document longer than a sequence is cut: its first piece takes what is
    left over, all others are full. ``ids`` holds unsigned 32-bit little-endian
    token ids; ``row_no`` tells repeated rows apart. NULL and empty texts have the
    closing id alone.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        tokenizer = ByteTokenizer(tokenizer_dir)
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_PER_CALL):
                part = batch.slice(first, TEXTS_PER_CALL)
                rows = []
                for doc_id, row_no, text in zip(*(column.to_pylist() for column in part.columns)):
                    ids = np.array([*tokenizer(text or ""), end_id], dtype="<u4")
                    cut = len(ids) % sequence_tokens or min(len(ids), sequence_tokens)
                    for piece, start in enumerate([0, *range(cut, len(ids), sequence_tokens)]):
                        own = ids[start : start + sequence_tokens] if piece else ids[:cut]
                        rows.append((doc_id, row_no, piece, start, len(own), own.tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in
                     zip(zip(*rows), [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()])],
                    names=["doc_id", "row_no", "piece", "start", "length", "ids"],
                )

    numbered = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                           F.monotonically_increasing_id().alias("row_no"), "text")
    return numbered.mapInArrow(encode, PIECES)


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over length counts.

    Returns ranges (length, first rank, end rank, first sequence, offset): the
    pieces of that length with those ranks go, one each, to consecutive sequences
    at that offset. The number of ranges depends on the capacity, not on the counts.
    """
    slots = []
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> (first sequence, sequences)
    sizes: list[int] = []  # the free amounts in use, ascending
    sequences = 0

    def leave(free: int, first: int, count: int) -> None:
        if free and count:
            if free not in room:
                room[free] = []
                bisect.insort(sizes, free)
            room[free].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                free = sizes[at]
                first, count = room[free].pop()
                if not room[free]:
                    del room[free], sizes[at]
                used = min(left, count)
                leave(free, first + used, count - used)
                slots.append((length, rank, rank + used, first, capacity - free))
                leave(free - length, first, used)
                rank, left = rank + used, left - used
                continue
            # Nothing open fits: each new sequence takes as many of this length as it holds.
            each = min(capacity // length, left)
            opened = left // each
            for place in range(each):
                slots.append((length, rank, rank + opened, sequences, place * length))
                rank += opened
            left -= each * opened
            leave(capacity - each * length, sequences, opened)
            sequences += opened
    return slots


def place_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces; other columns travel along.

    Needs ``row_no``, ``piece`` and ``length``. A sequence's pieces lie gapless
    from offset 0.
    """
    spark = pieces.sparkSession
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots = plan_slots(histogram, sequence_tokens)
    planned = spark.createDataFrame(slots, "slot_length long, first_rank long, end_rank long, first_sequence long, offset long")
    ranked = running_total(
        pieces.withColumn("_position", shuffled_position("row_no", "piece")).withColumn("_one", F.lit(1)),
        ["length"], "_position", ["row_no", "piece"], "_one", "_rank", sum(histogram.values()),
    )
    rank = F.col("_rank") - 1
    return (
        ranked.join(planned, (F.col("length") == F.col("slot_length")) & (rank >= F.col("first_rank")) & (rank < F.col("end_rank")))
        .withColumn("sequence_id", F.col("first_sequence") + rank - F.col("first_rank"))
        .drop("_position", "_one", "_rank", "slot_length", "first_rank", "end_rank", "first_sequence")
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Packed pieces with their token ids, ready to be written as training sequences.

    One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``,
    ``sequence_id``, ``offset``. An empty table gives an empty result.
    """
    pieces = stored(tokenized_pieces(docs, tokenizer_dir, sequence_tokens), "pack-pieces")
    return place_pieces(pieces, sequence_tokens).drop("row_no")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1024 tokens, with a checksum of its ids."""
    pieces = tokenized_pieces(documents(spark, data_dir), os.environ["TOKENIZER_DIR"])
    checked = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pack-checksums")
    return place_pieces(checked).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
