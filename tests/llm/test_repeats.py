"""Repeated strings against looking up every 400-byte string."""

from __future__ import annotations

from collections import Counter

import pytest

from strata.llm.repeats import LEAST_BYTES, merged_spans, repeated_spans, without_repeats
from tests.llm.texts import ODD, corpus, words


def covered(texts: list[str | None], least: int) -> list[set[int]]:
    data = [(text or "").encode() for text in texts]
    count = Counter(one[i : i + least] for one in data for i in range(len(one) - least + 1))
    return [{at for i in range(len(one) - least + 1) if count[one[i : i + least]] > 1 for at in range(i, i + least)}
            for one in data]


def sample_texts(least: int = LEAST_BYTES) -> list[str | None]:
    passage = " ".join(words(1, 130))
    exact = passage.encode()[:least].decode()
    alone = [" ".join(words(seed, 80)) for seed in range(2, 12)]
    return [
        alone[0] + passage + alone[1], alone[2] + passage, passage[:500] + alone[3], passage,
        alone[4] + exact, exact[:-1] + alone[5],  # one byte short of a repeat on the right
        "ab" * 350, "ä" * 450 + alone[6], "x" + "ä" * 230, alone[7] * 3, alone[8], alone[8], *ODD,
    ]


@pytest.mark.parametrize("least", [LEAST_BYTES, 256])
def test_spans_equal_brute_force(spark, least):
    import numpy as np

    texts = sample_texts(least)
    expected = covered(texts, least)
    for row in repeated_spans(corpus(spark, texts), least).select("doc_id", "n_bytes", "spans").collect():
        spans = merged_spans(np.array([(s.start, s.end) for s in row.spans or []], dtype=np.int64).reshape(-1, 2), row.n_bytes)
        assert {at for start, end in spans.tolist() for at in range(start, end)} == expected[row.doc_id], row.doc_id


def test_cut_texts_keep_whole_characters(spark):
    texts = sample_texts()
    rest = {row.doc_id: row.text for row in without_repeats(corpus(spark, texts)).collect()}
    assert rest[3] == "" and 10 not in ODD and 4 in rest
    assert all(text in (texts[i] or "") or i in (0, 7, 9) for i, text in rest.items())


def test_no_documents(spark):
    assert repeated_spans(corpus(spark, [])).count() == 0
