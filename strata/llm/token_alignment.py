"""Align the tokens of two tokenizers over the same texts, and count which go together.

Neither tokenizer joins bytes across the blank before a word, so each text is cut there, and
a word's tokens and their alignment depend on the word alone. They are worked out once, for
all new words of some texts together, and remembered. Within a word, every place where two
tokens end together closes a group, and all tokens of a group are linked across the tokenizers.

How many documents link two token ids is counted over the whole corpus. For looking the
counts up again, a fixed number of the most frequent pairs goes to every task; the others,
each of them rare and so no hot key, are joined.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.packing import ByteTokenizer
from strata.llm.tables import documents, stored
from strata.llm.textarrays import blocks

# Pairs whose counts every task holds, at 16 bytes each.
PAIRS_AT_HAND = 1 << 18
REMEMBERED_WORDS, REMEMBERED_PAIRS = 1 << 18, 1 << 22
# A group with more links than this is stored as its distinct pairs.
PLAIN_LINKS = 1 << 8
# The blank before a word. Of several blanks in a row, none is one: a tokenizer may join them.
WORD_START = re.compile(r" (?<=[^ ] )(?=\S)")
LOST = -1


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of every range, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Words:
    """Alignments of the words seen so far.

    Word n has its groups as text at place n of ``texts``, and their number, its links and its
    tokens of either kind from place 4n of ``sums``. Its linked pairs, and how often each is
    linked, lie from ``bounds[n]`` on in ``pairs`` and ``times``.
    """

    def __init__(self) -> None:
        self.numbers: dict[str, int] = {}
        self.texts: list[str] = []
        self.sums, self.bounds, self.pairs, self.times = array("q"), array("q", [0]), array("q"), array("q")

    def full(self) -> bool:
        return len(self.texts) > REMEMBERED_WORDS or len(self.pairs) > REMEMBERED_PAIRS

    def linked(self, numbers: np.ndarray, repeats: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The sums of some words, each found ``repeats`` often; their distinct pairs, and how often each is linked."""
        sums, bounds, all_pairs, all_times = (np.frombuffer(values, np.int64) for values in (self.sums, self.bounds, self.pairs, self.times))
        sizes = bounds[numbers + 1] - bounds[numbers]
        places = spread(bounds[numbers], sizes)
        pairs, times = all_pairs[places], all_times[places] * np.repeat(repeats, sizes)
        order = np.argsort(pairs)
        pairs = pairs[order]
        first = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1])))
        return repeats @ sums.reshape(-1, 4)[numbers], pairs[first], np.add.reduceat(times[order], first)


class Aligner:
    """Tokenises with the byte-level and the piece vocabulary in ``folder`` and aligns the results."""

    def __init__(self, folder: str):
        import sentencepiece

        self._byte_tokenizer = ByteTokenizer(folder)
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        self.first_bytes = self._byte_tokenizer.token_bytes()
        self.second_bytes = [self._piece_bytes(token) for token in range(self._pieces.get_piece_size())]
        self._sizes = [np.array([len(token) for token in table]) for table in (self.first_bytes, self.second_bytes)]
        # Each token id as text, followed by what stands between tokens of a group, and at their end.
        self._names = [[np.array([f"{token}{mark}" for token in range(len(table))], object) for mark in (",", end)]
                       for table, end in ((self.first_bytes, "|"), (self.second_bytes, ";"))]
        self._words = Words()

    def _piece_bytes(self, token: int) -> bytes:
        piece = self._pieces.id_to_piece(token)
        return bytes([int(piece[3:5], 16)]) if self._pieces.is_byte(token) else piece.replace("▁", " ").encode()

    def tokens(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of a blank and the text by both tokenizers; none where either loses a byte of it."""
        spaced = " " + text
        data, second = spaced.encode(), self._pieces.encode(text)
        if b"".join([self.second_bytes[token] for token in second]) != data:
            return [], []
        first = self._byte_tokenizer.plain(spaced)
        return (first, second) if b"".join([self.first_bytes[token] for token in first]) == data else ([], [])

    def _learn(self, words: list[str]) -> None:
        """Align words not seen before, all at once where their tokens can be told apart."""
        together = [word for word in words if word and word == word.strip()]
        apart = [[word] for word in words if not word or word != word.strip()]
        for some in [together, *apart] if together else apart:
            first, second = self.tokens(" ".join(some))
            if first:
                self._add(some, np.array(first), np.array(second))
            elif len(some) > 1:
                self._learn(some[: len(some) // 2])
                self._learn(some[len(some) // 2 :])
            else:
                self._words.numbers[some[0]] = LOST

    def _add(self, words: list[str], *ids: np.ndarray) -> None:
        known = self._words
        ends = [np.cumsum(sizes[own]) for sizes, own in zip(self._sizes, ids)]
        # Groups: the byte at which each ends, its first token and its number of tokens, of either kind.
        closed, *last = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        starts = [np.concatenate(([0], own[:-1] + 1)) for own in last]
        sizes = [own + 1 - start for own, start in zip(last, starts)]
        links = sizes[0] * sizes[1]
        # The number of groups up to each word's end.
        word_ends = np.searchsorted(closed, np.cumsum([len(word.encode()) + 1 for word in words]), side="right")
        group_from = np.concatenate(([0], word_ends[:-1]))

        plain = links <= PLAIN_LINKS
        stored_links = np.where(plain, links, 0)
        rows = np.where(plain, sizes[0], 0)
        first = spread(starts[0], rows)
        second = spread(np.repeat(starts[1], rows), np.repeat(sizes[1], rows))
        pairs = np.repeat(ids[0][first], np.repeat(sizes[1], rows)) * len(self.second_bytes) + ids[1][second]
        times = np.ones(len(pairs), np.int64)
        if not plain.all():
            bounds, parts, done = np.concatenate(([0], np.cumsum(stored_links))), [], 0
            for group in np.flatnonzero(~plain):
                own = [np.unique(of[start[group] : start[group] + size[group]], return_counts=True) for of, start, size in zip(ids, starts, sizes)]
                parts += [(pairs[done : bounds[group]], times[done : bounds[group]]),
                          (np.add.outer(own[0][0] * len(self.second_bytes), own[1][0]).ravel(), np.outer(own[0][1], own[1][1]).ravel())]
                stored_links[group], done = len(parts[-1][0]), bounds[group]
            pairs, times = map(np.concatenate, zip(*parts, (pairs[done:], times[done:])))

        # A group's text: its tokens of the first kind, then those of the second.
        names = np.empty(len(ids[0]) + len(ids[1]), object)
        for of, own, (between, at_end), before in zip(ids, last, self._names, (starts[1], last[0] + 1)):
            places = np.arange(len(of)) + np.repeat(before, np.diff(own, prepend=-1))
            names[places] = between[of]
            names[places[own]] = at_end[of[own]]
        names = names.tolist()
        name_ends = (last[0] + last[1] + 2)[word_ends - 1].tolist()

        def sums(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, group_from)

        number = len(known.texts)
        known.texts.extend(["".join(names[start:end]) for start, end in zip([0, *name_ends], name_ends)])
        known.sums.frombytes(np.stack([word_ends - group_from, sums(links), *map(sums, sizes)], axis=1).astype(np.int64).tobytes())
        known.bounds.frombytes((len(known.pairs) + np.cumsum(sums(stored_links))).astype(np.int64).tobytes())
        known.pairs.frombytes(pairs.astype(np.int64).tobytes())
        known.times.frombytes(times.astype(np.int64).tobytes())
        known.numbers.update(zip(words, range(number, number + len(words))))

    def __call__(self, texts: Sequence[str | None]) -> Iterator[tuple[int, int, int, int, str, np.ndarray, np.ndarray]]:
        """Per text: tokens of either kind, groups, links, a digest of the groups, the linked pairs and how often each is linked.

        A pair is one number: the first id times the second vocabulary's size, plus the second id.
        """
        if self._words.full():
            self._words = Words()
        known, split = self._words, [WORD_START.split(text) if text else [] for text in texts]
        new = {word for words in split for word in words if word not in known.numbers}
        self._learn(sorted(new))
        for words in split:
            numbers = list(map(known.numbers.__getitem__, words))
            if not numbers or LOST in numbers:
                yield 0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)
                continue
            digest = hashlib.sha256("".join(map(known.texts.__getitem__, numbers))[:-1].encode()).hexdigest()
            (groups, links, first, second), pairs, times = known.linked(np.array(numbers), np.ones(len(numbers), np.int64))
            yield int(first), int(second), int(groups), int(links), digest, pairs, times


@functools.lru_cache(maxsize=1)
def aligner(folder: str) -> Aligner:
    """One aligner per worker process; its words stay remembered from task to task."""
    return Aligner(folder)


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"


def aligned_texts(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Each document's alignment: the counts of ``Aligner`` with its linked ``pairs``, and the ``times`` of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(tokenizer_dir)
        for batch in batches:
            for start, end, _ in blocks(batch.column("text")):
                part = batch.slice(start, end - start)
                *counts, digests, pairs, times = zip(*own(part.column("text").to_pylist()))
                bounds = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(values))) for values in (pairs, times)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *[pa.array(column, pa.int64()) for column in counts], pa.array(digests, pa.string()), *lists],
                    names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, ALIGNED)


def weighed_links(aligned: DataFrame, second_size: int, pairs_at_hand: int = PAIRS_AT_HAND) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to aligned documents.

    A pair's count is the number of rows that link it. ``count_sum`` adds it up over a row's
    links; ``n_best`` are the links whose pair has the highest count of its first token.
    ``second_size`` is the size of the second vocabulary.
    """
    aligned = stored(aligned.withColumn("row_no", F.monotonically_increasing_id()), "aligned-texts")
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("count")), "pair-counts")
    token = F.floor(F.col("pair") / second_size)
    highest = counts.groupBy(token.alias("token")).agg(F.max("count").alias("count")).toPandas()  # a row per token of the vocabulary
    top = np.zeros(int(highest["token"].max()) + 1 if len(highest) else 1, dtype=np.int64)
    top[highest["token"].to_numpy(np.int64)] = highest["count"]
    frequent = counts.orderBy(F.desc("count"), "pair").limit(pairs_at_hand).toPandas().sort_values("pair")
    known, known_counts = frequent["pair"].to_numpy(np.int64), frequent["count"].to_numpy(np.int64)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times = (batch.column(name).flatten().to_numpy() for name in ("pairs", "times"))
            bounds = batch.column("pairs").offsets.to_numpy().astype(np.int64)
            bounds = bounds - bounds[0]
            place = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            found = known[place] == pairs if len(known) else np.zeros(len(pairs), dtype=bool)
            count = np.where(found, known_counts[place], 0) if len(known) else np.zeros(len(pairs), dtype=np.int64)
            best = np.where(found & (count == top[pairs // second_size]), times, 0)

            def total(values: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate(([0], np.cumsum(values)))[bounds])

            left = np.concatenate(([0], np.cumsum(~found)))[bounds]
            rest = [pa.ListArray.from_arrays(pa.array(left, pa.int32()), pa.array(values[~found]))
                    for values in (pairs, times, top[pairs // second_size])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_no"), pa.array(total(best)), pa.array(total(count * times)), *rest],
                names=["row_no", "n_best", "count_sum", "pairs", "times", "highest"])

    sums = stored(aligned.select("row_no", "pairs", "times").mapInArrow(
        look_up, "row_no long, n_best long, count_sum long, pairs array<long>, times array<long>, highest array<long>"), "link-sums")
    rare = sums.where(F.size("pairs") > 0).select("row_no", F.inline(F.arrays_zip("pairs", "times", "highest"))).join(
        counts, F.col("pairs") == F.col("pair")).select(
        "row_no", F.when(F.col("count") == F.col("highest"), F.col("times")).otherwise(0).alias("n_best"),
        (F.col("count") * F.col("times")).alias("count_sum"))
    both = sums.select("row_no", "n_best", "count_sum").union(rare).groupBy("row_no").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("pairs", "times").join(both, "row_no").drop("row_no")


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two tokenizers' tokens line up in every document, weighed by the whole corpus.

    NULL and empty texts, and those that a tokenizer changes, have no tokens: their counts
    are 0 and their digest is empty. Repeated rows count as documents of their own.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    weighed = weighed_links(aligned_texts(documents(spark, data_dir), folder), len(aligner(folder).second_bytes))
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
