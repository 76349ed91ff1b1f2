"""Document statistics by hand, constrained trees, and held-out accuracy on invented documents."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from strata.llm import toxicity
from strata.llm.boosting import fit_trees
from strata.llm.doc_stats import COUNTS, text_statistics
from strata.llm.quality_model import quality_scores
from strata.llm.quality_rules import judged_documents
from strata.llm.textarrays import blocks
from strata.llm.toxicity import Lexicon, hashed_terms, read_texts, toxicity_scores
from tests.llm.texts import ODD, corpus, words


def test_counts_by_hand():
    passage = "a b c d e f g h"
    texts = [None, "", "é  b#", "x\nx\n \n \nx y\nx", f"{passage} i {passage}", " ".join(["w"] * 10), f"{passage} {passage[:-1]}z"]
    found = text_statistics(pa.array(texts))[:, : len(COUNTS)].astype(int).tolist()
    assert found == [[0, 0, 0, 0, 0], [0, 0, 0, 0, 0], [2, 3, 1, 0, 0], [5, 5, 0, 2, 0], [17, 17, 0, 0, 16], [10, 10, 0, 0, 10], [16, 16, 0, 0, 0]]


def test_trees_keep_their_constraint():
    rng = np.random.default_rng(1)
    rows = rng.random((2000, 3))
    labels = ((rows[:, 0] + 0.3 * np.sin(12 * rows[:, 1]) + 0.2 * rng.random(2000)) < 0.6).astype(int)
    trees = fit_trees(rows, labels, {0: -1})
    assert ((trees.score(rows) > 0.5) == labels).mean() > 0.9
    for _ in range(20):
        line = np.repeat(rng.random((1, 3)), 200, axis=0)
        line[:, 0] = np.linspace(0, 1, 200)
        assert (np.diff(trees.score(line)) <= 1e-12).all()


def test_long_texts_hold_no_lexicon_terms_by_chance():
    """Made-up terms of digits, none of which occurs in the long text."""
    block = next(blocks(pa.array([" ".join(f"{number:03}" for number in range(400))])))[2]
    terms = np.unique(hashed_terms(block)[0])
    lexicon = Lexicon(terms, np.zeros(len(terms), dtype=np.int64))
    long = " ".join(f"w{number}" for number in range(100_000))
    owners, numbers, votes = read_texts(pa.array([long, "007 0070 x"]), lexicon, lexicon.table())
    assert owners.tolist() == [1] and len(numbers) == 1 and votes[:, 0].tolist() == [0, 1]


def test_classifier_learns_the_chances_of_the_label_model(spark, monkeypatch):
    """Invented texts, of which some with a made-up toxic word are labelled clean."""
    models, fits, fit_model, fit_classifier = [], [], toxicity.fit_label_model, toxicity.fit_linear
    monkeypatch.setattr(toxicity, "fit_label_model", lambda *given: models.append(fit_model(*given)) or models[-1])
    monkeypatch.setattr(toxicity, "fit_linear", lambda *given: fits.append(given) or fit_classifier(*given))
    texts = [" ".join([*words(number, 20), *["zorgun"] * (number % 4 == 0)]) for number in range(200)]
    labels = spark.createDataFrame([(number, int(number % 4 == 0 and number % 20 > 0)) for number in range(200)], "doc_id long, toxic int")
    toxicity.fit_toxicity(corpus(spark, texts), labels)
    features, chances = fits[0]
    assert np.allclose(chances, models[0].chance(features[:, -toxicity.VOTERS:]), atol=1e-6)


def test_scores_of_held_out_documents(spark, tmp_path):
    """Invented texts: junk ones are full of signs, toxic ones hold made-up stems with varying ends."""
    rng, texts, labels = random.Random(4), [], []
    for number in range(900):
        body, junk, toxic = words(number, 80), number % 4 == 0, number % 5 == 1
        if junk:
            body = [word + rng.choice(["***", "###", "$$$"]) for word in body]
        if toxic:
            body[rng.randrange(80)] = rng.choice(["zorgu", "blukka"]) + rng.choice(["n", "la", "st", "mi"])
        texts.append(" ".join(body))
        labels.append((number, int(not junk), int(toxic)))
    corpus(spark, texts + ODD).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([*labels, (900, None, None)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for scores, column in ((toxicity_scores, 2), (quality_scores, 1)):
        rows = scores(spark, str(tmp_path)).collect()
        assert len(rows) == len(texts) + len(ODD) and all(0 <= row.score <= 1 for row in rows)
        held_out = [row for row in rows if row.held_out and row.doc_id < 900]
        assert np.mean([row.predicted == labels[row.doc_id][column] for row in held_out]) > 0.95
    kept = {row.doc_id: row.kept for row in judged_documents(spark, str(tmp_path)).collect()}
    assert np.mean([kept[number] == bool(good) for number, good, _ in labels]) > 0.97
    assert not any(kept[900 + i] for i in range(len(ODD)))


def test_without_labels_or_documents(spark, tmp_path):
    corpus(spark, ["some words"]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert [row.score for row in toxicity_scores(spark, str(tmp_path)).collect()] == [0.0]
    assert [row.score for row in quality_scores(spark, str(tmp_path)).collect()] == [0.5]
