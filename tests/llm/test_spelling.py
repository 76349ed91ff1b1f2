"""Spelling variants against a comparison of all words with all words."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from strata.llm.spelling import document_words, spelling_variants
from tests.llm.texts import ODD, corpus


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def expected(counts: dict[str, int], times: int) -> dict[str, tuple]:
    form, near = {}, {}
    for word, n in counts.items():
        near[word] = [other for other in counts if one_edit_apart(word, other)]
        best = min(near[word], key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best is not None and counts[best] >= times * n else None
    out = {}
    for word, n in counts.items():
        root = word
        while form[root] is not None:
            root = form[root]
        out[word] = (form[word], root, n, len(near[word]), counts.get(form[word]))
    return out


def test_variants_equal_a_full_comparison(spark):
    import random

    rng = random.Random(3)
    counts = Counter()
    for stem in ["banana", "aaaaaa", "éclairs", "letters", "zzzzzzzz", "ab" * 40]:
        for _ in range(60):
            letters = list(stem)
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(letters))
                letters[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "é", "z", "n"])
            counts["".join(letters)] += rng.choice([1, 4, 30, 200])
    table = spark.createDataFrame(list(counts.items()), "word string, n int")
    words = table.select("word", F.explode(F.expr("sequence(1, n)")).alias("n")).union(spark.createDataFrame([(None, 1)] * 9, "word string, n int"))
    frequent = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    rows = spelling_variants(words.repartition(7)).collect()
    assert {row.word: tuple(row[1:]) for row in rows} == expected(frequent, 5) and len(rows) == len(frequent)
    assert sum(row.form is not None and row.form != row.root for row in rows) > 0


def test_words_of_odd_texts(spark):
    docs = corpus(spark, [*ODD, "It's ÀÉ-x2y Word"])
    assert Counter(row.word for row in document_words(docs).collect()) == Counter(["word", "éé", "ß", "x", "it", "s", "ÀÉ", "x", "y", "word"])
    assert spelling_variants(document_words(docs)).count() == 0
