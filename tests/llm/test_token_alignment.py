"""Token alignment against a plain search for common token ends."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from strata.llm.token_alignment import Aligner, aligned_documents, aligned_texts, aligner, weighed_links
from tests.llm.texts import ODD, corpus, words


def byte_level() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(others)}


def plain_groups(text: str | None, folder: str) -> list[tuple[list[int], list[int]]]:
    if not text:
        return []
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    table, sides = byte_level(), []
    a = first.encode(" " + text, add_special_tokens=False).ids
    sides.append([(token, bytes(table[c] for c in first.id_to_token(token))) for token in a])
    pieces = [(token, second.id_to_piece(token)) for token in second.encode(text)]
    sides.append([(token, bytes([int(p[3:5], 16)]) if second.is_byte(token) else p.replace("▁", " ").encode()) for token, p in pieces])
    if any(b"".join(data for _, data in side) != (" " + text).encode() for side in sides):
        return []
    ends = []
    for side in sides:
        at, own = 0, {}
        for number, (_, data) in enumerate(side):
            at += len(data)
            own[at] = number + 1
        ends.append(own)
    groups, last = [], (0, 0)
    for end in sorted(ends[0].keys() & ends[1].keys()):
        now = ends[0][end], ends[1][end]
        groups.append(([t for t, _ in sides[0][last[0]:now[0]]], [t for t, _ in sides[1][last[1]:now[1]]]))
        last = now
    return groups


def test_links_and_counts_equal_a_plain_search(spark, tmp_path):
    folder = os.environ["TOKENIZER_DIR"]
    texts = [" ".join(words(i % 9, 40)) for i in range(30)] + ODD + [
        "a<|endoftext|>b </s> <0x41>", "x" * 3000, " " * 700 + "end", "▁ mark", "日本語のテキスト と emoji 🙂🙂", "Tabs\tand\n\nlines  twice", "  　wide ﬁ"]
    groups = [plain_groups(text, folder) for text in texts]
    links = [Counter((a, b) for first, second in own for a in first for b in second) for own in groups]
    count = Counter(pair for own in links for pair in own)
    highest = defaultdict(int)
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    expected = {}
    for number, own in enumerate(groups):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)
        expected[number] = (
            sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), sum(links[number].values()),
            sum(n for pair, n in links[number].items() if count[pair] == highest[pair[0]]),
            sum(n * count[pair] for pair, n in links[number].items()),
            hashlib.sha256(text.encode()).hexdigest() if own else "")
    docs = corpus(spark, texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert {row.doc_id: tuple(row[1:]) for row in aligned_documents(spark, str(tmp_path)).collect()} == expected
    # With few pairs at hand, the others are joined, to the same result.
    weighed = weighed_links(aligned_texts(docs, folder), len(aligner(folder).second_bytes), pairs_at_hand=20)
    assert {row.doc_id: (row.n_best, row.count_sum) for row in weighed.collect()} == {i: row[4:6] for i, row in expected.items()}
    assert weighed_links(aligned_texts(corpus(spark, []), folder), 32000).count() == 0


def test_a_word_is_tokenised_once(monkeypatch):
    own, seen = Aligner(os.environ["TOKENIZER_DIR"]), []
    tokens = own.tokens
    monkeypatch.setattr(own, "tokens", lambda text: seen.append(text) or tokens(text))
    texts = ["one two three two", "three two  one", "two one one", None, ""]
    together = [row[:5] for row in own(texts)]
    assert together == [row[:5] for text in texts for row in own([text])]
    assert sorted(" ".join(seen).split()) == ["one", "one", "three", "two", "two"]  # "two  one" is one word of its own
