"""Stages of the corpus pipeline on rows that repeat, lack an id or have no text."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline as pipeline
from tests.llm.texts import SCHEMA, words


def frame(spark, rows):
    """Invented documents from (id, text, source), with extra columns that operators also use as names."""
    full = [(doc_id, text, None, source, len(text or "")) for doc_id, text, source in rows]
    return spark.createDataFrame(full, SCHEMA).selectExpr("*", "1 AS size", "'x' AS digest", "0 AS row_no", "0 AS copies")


def test_one_document_of_each_group_stays(spark):
    one, other, third = (" ".join(words(seed, 90)) for seed in (1, 2, 3))
    docs = frame(spark, [(5, one, "a"), (5, one, "a"), (7, one + " more", "a"), (8, other, "b"), (9, None, None), (10, None, "a"),
                         (11, "", "a"), (None, third, "a"), (None, third, "a")])
    kept = pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((row.doc_id, row.text) for row in kept.collect()) == Counter(
        [(5, one), (8, other), (9, None), (10, None), (11, ""), (None, third)])


def test_documents_four_fifths_alike_are_near_duplicates(spark):
    base = words(1, 204)
    changed = [f"new{at}" if at in (20, 60, 100, 140) else word for at, word in enumerate(base)]  # 180 of 220 shingles are shared
    docs = frame(spark, [(1, " ".join(base), "a"), (2, " ".join(changed), "a")])
    assert [row.doc_id for row in pipeline.drop_near_duplicates(spark, docs, "").collect()] == [1]


def test_repeated_strings_are_cut_from_their_own_text(spark):
    passage = "|" + " ".join(words(1, 130)) + "|"
    own = [" ".join(words(seed, 50)) for seed in range(2, 7)]
    docs = frame(spark, [(1, own[0] + passage, "a"), (2, passage + own[1], "a"), (2, own[2], "a"), (3, own[3], None), (4, None, "a"),
                         (None, own[4], "a")])
    cut = pipeline.cut_repeated_strings(spark, docs, "")
    assert cut.columns == docs.columns
    rows = {(row.doc_id, row.text, row.n_chars) for row in cut.collect()}
    assert rows == {(1, own[0], len(own[0])), (2, own[1], len(own[1])), (2, own[2], len(own[2])), (3, own[3], len(own[3])),
                    (4, None, 0), (None, own[4], len(own[4]))}


def test_a_passage_of_just_over_fifty_words_is_cut(spark):
    passage = "|" + " ".join(words(1, 52)) + "|"
    assert 256 <= len(passage) < 400
    own = [" ".join(words(seed, 60)) for seed in range(2, 5)]
    docs = frame(spark, [(1, own[0] + passage, "a"), (2, passage + own[1], "a"), (3, own[2], "a")])
    assert {(row.doc_id, row.text) for row in pipeline.cut_repeated_strings(spark, docs, "").collect()} == set(enumerate(own, 1))


def test_mix_takes_whole_rows(spark):
    rows = [(i, " ".join(words(i, 30)), "ab"[i % 2]) for i in range(40)] + [(None, "no id here", None), (3, " ".join(words(3, 30)), "b")]
    docs = frame(spark, rows)
    mixed = pipeline.mix_to_weights(spark, docs, "")
    assert mixed.columns == docs.columns
    taken, given = Counter(mixed.collect()), Counter(docs.collect())
    assert taken and all(0 < count <= 2 * given[row] for row, count in taken.items())


def test_stages_accept_an_empty_table(spark):
    empty = frame(spark, [])
    for stage in (pipeline.drop_near_duplicates, pipeline.cut_repeated_strings, pipeline.mix_to_weights):
        assert stage(spark, empty, "").count() == 0


def test_packed_sequences_are_gapless(spark, small_dir):
    packed = pipeline.run(spark, small_dir)
    sequences = {}
    for row in packed.select("sequence_id", "offset", "length").collect():
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert sequences
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024
