"""Packing: the plan on its own, then whole documents."""

from __future__ import annotations

import os
from collections import defaultdict

from hypothesis import example, given, settings
from hypothesis import strategies as st

from strata.llm.packing import ByteTokenizer, pack_documents
from tests.llm.texts import ODD, corpus, words


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text(max_size=30) | st.just("<|endoftext|>"), max_size=5).map("".join))
@example("a<|endoftext|>b")
@example("a  <|endoftext|>  <|endoftext|")
def test_fast_ids_equal_the_tokenizers_own(text):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert ByteTokenizer(os.environ["TOKENIZER_DIR"])(text) == own.encode(text, add_special_tokens=False).ids


def test_documents_come_back_from_their_pieces(spark):
    texts = [" ".join(words(seed, 30 * seed + 1)) for seed in range(40)] + ODD + ["word", "word"]
    tokenizer = ByteTokenizer(os.environ["TOKENIZER_DIR"])
    pieces = pack_documents(corpus(spark, texts), os.environ["TOKENIZER_DIR"], 256).collect()
    documents, sequences = defaultdict(dict), defaultdict(list)
    for row in pieces:
        assert len(row.ids) == 4 * row.length <= 4 * 256
        documents[row.doc_id][row.start] = row.ids
        sequences[row.sequence_id].append((row.offset, row.length))
    for number, text in enumerate(texts):
        ids = b"".join(documents[number][start] for start in sorted(documents[number]))
        assert list(memoryview(bytes(ids)).cast("I")) == [*tokenizer(text or ""), 2]
    for places in sequences.values():
        ends = [0, *[offset + length for offset, length in sorted(places)]]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256
    assert pack_documents(corpus(spark, []), os.environ["TOKENIZER_DIR"]).count() == 0
