"""Line deduplication against a plain Python version."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from strata.llm.line_dedup import common_lines_dropped, keep_bitmaps, without_common_lines
from tests.llm.texts import ODD, corpus, words

UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def expected(texts: list[str | None], least: int, keep_first: bool) -> list[tuple[int, int, str]]:
    lines = [(text or "").split("\n") for text in texts]
    places = defaultdict(list)
    for number, own in enumerate(lines):
        for at, line in enumerate(own):
            places[line.strip(" \t\n\x0b\f\r").translate(UPPER)].append((number, at))
    gone = set()
    for key, found in places.items():
        if key and len({number for number, _ in found}) >= least:
            gone |= set(found[1:] if keep_first else found)
    out = []
    for number, own in enumerate(lines):
        stay = [line for at, line in enumerate(own) if (number, at) not in gone]
        out.append((len(own), len(own) - len(stay), "\n".join(stay)))
    return out


def test_lines_go_as_in_a_plain_search(spark, tmp_path):
    rng = random.Random(5)
    pool = words(1, 60) + ["Éa", "éa", "Menu ", "\tMENU", "", " ", "menu\r"]
    texts = ["\n".join(rng.choice(pool) for _ in range(rng.randint(0, 300))) for _ in range(40)]
    texts += ODD + ["menu"] * 60 + ["\n".join(words(i, 200)) + "\nmenu\n" for i in range(100, 110)]
    docs = corpus(spark, texts)
    for least, keep_first in [(2, True), (10, False), (45, True)]:
        rows = sorted(without_common_lines(docs, least, keep_first).collect())
        assert [tuple(row[1:]) for row in rows] == expected(texts, least, keep_first)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for row in common_lines_dropped(spark, str(tmp_path)).collect():
        n_lines, n_dropped, text = expected(texts, 10, False)[row.doc_id]
        assert row[1:] == (n_lines, n_dropped, hashlib.sha256(text.encode()).hexdigest())


def test_repeated_rows_are_one_document_and_missing_ids_do_not_mix(spark):
    rows = [(None, "a\nb"), (None, "a\nc"), (1, "d"), (1, "d"), (2, "e"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = sorted(without_common_lines(docs, 2, False).select("text").collect())
    assert [row.text for row in left] == ["", "b", "c", "d", "d", "e"]
    assert keep_bitmaps(docs.limit(0)).count() == 0 and without_common_lines(docs.limit(0)).count() == 0
