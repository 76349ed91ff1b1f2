"""Statistics of whole texts, computed a block at a time over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.textarrays import Block, blocks, repeated, word_windows

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = [
    "log_words", "mean_word", "symbols_per_word", "dup_line_share", "repeat_word_share", "distinct_words", "same_as_last",
    "upper_share", "digit_share", "punctuation_share", "long_words", "words_per_line", "capital_starts", "repeat_pairs",
]
STATISTICS = [*COUNTS, *SHARES]


def _marks(characters: bytes) -> np.ndarray:
    marked = np.zeros(256, dtype=bool)
    marked[list(characters)] = True
    return marked


_SYMBOL = _marks(SYMBOLS)
_UPPER = _marks(bytes(range(65, 91)))
_DIGIT = _marks(bytes(range(48, 58)))
_PUNCTUATION = _marks(b".,;:!?'\"()-")


def _cover(starts: np.ndarray, width: int, count: int) -> np.ndarray:
    """Which of ``count`` places lie in any window of ``width`` from ``starts``."""
    edges = np.zeros(count + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return np.cumsum(edges[:-1]) > 0


def block_statistics(block: Block) -> np.ndarray:
    """One row per text with the columns of ``STATISTICS``.

    Words are runs of characters other than space and 0x09-0x0D; characters are
    code points. ``n_dup_lines`` counts lines with a word that equal an earlier
    line, ``n_repeat_words`` the words in windows of eight that stand in the text
    more than once. A text without words has zeros.
    """
    size = len(block)
    starts, ends, owner = block.words()
    hashes = block.hasher()(starts, ends)

    def per_text(values: np.ndarray, owners: np.ndarray = owner) -> np.ndarray:
        return np.bincount(owners[values], minlength=size)

    words = np.bincount(owner, minlength=size)
    characters = block.totals(block.in_word & (block.data & 0xC0 != 0x80))
    symbols = block.totals(_SYMBOL[block.data])

    line_starts, line_ends, line_owner = block.lines()
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(ends, line_starts, side="right")
    line_starts, line_ends, line_owner = line_starts[filled], line_ends[filled], line_owner[filled]
    _, later_lines = repeated(block.hasher()(line_starts, line_ends), line_owner)
    lines = np.bincount(line_owner, minlength=size)
    duplicate_lines = per_text(later_lines, line_owner)

    windows, window_starts = word_windows(hashes, owner, REPEAT_WINDOW)
    again, _ = repeated(windows, owner[window_starts])
    repeat_words = per_text(_cover(window_starts[again], REPEAT_WINDOW, len(starts)))

    _, known = repeated(hashes, owner)
    same = np.zeros(len(starts), dtype=bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    pairs, pair_starts = word_windows(hashes, owner, 2)
    _, known_pairs = repeated(pairs, owner[pair_starts])

    per_word = np.maximum(words, 1)
    per_character = np.maximum(characters, 1)
    columns = [
        words, characters, symbols, duplicate_lines, repeat_words,
        np.log1p(words),
        characters / per_word,
        symbols / per_word,
        duplicate_lines / np.maximum(lines, 1),
        repeat_words / per_word,
        1 - per_text(known) / per_word,
        per_text(same) / per_word,
        block.totals(_UPPER[block.data]) / per_character,
        block.totals(_DIGIT[block.data]) / per_character,
        block.totals(_PUNCTUATION[block.data]) / per_character,
        per_text(ends - starts > 15) / per_word,
        np.log1p(words / np.maximum(lines, 1)),
        per_text(_UPPER[block.data[starts]]) / per_word,
        per_text(known_pairs, owner[pair_starts]) / per_word,
    ]
    return np.stack([column.astype(np.float64) for column in columns], axis=1) if size else np.zeros((0, len(STATISTICS)))


def text_statistics(texts: pa.Array) -> np.ndarray:
    """``STATISTICS`` of every text of an Arrow column; NULL counts as empty."""
    return np.concatenate([np.zeros((0, len(STATISTICS))), *[block_statistics(block) for _, _, block in blocks(texts)]])


def labelled_statistics(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Statistics and labels of labelled documents, for fitting a small model on the driver.

    ``labels`` holds ``doc_id`` and the 0/1 column ``label``; rows without a label
    are left out. At most ``rows`` labelled documents are used, chosen by a hash of
    their id, so that what reaches the driver does not grow with the corpus.
    """
    names = [f"s{i}" for i in range(len(STATISTICS))]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = text_statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), *[pa.array(values[:, i]) for i in range(len(names))]], names=["label", *names])

    chosen = (
        labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    measured = (
        # The chosen labels take 12 bytes a row, so every task can hold them.
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
        .mapInArrow(measure, "label int, " + ", ".join(f"{name} double" for name in names))
        .toPandas()
    )
    return measured[names].to_numpy(np.float64), measured["label"].to_numpy(np.int64)
