"""Toxicity scores from weak supervision.

Many weak voters look at each document: word lists mined from labelled documents,
a short list of insults, and patterns such as shouting. A generative label model
estimates from the votes of all documents how accurate each voter is and which
voters repeat each other, and turns votes into a chance of being toxic. A linear
classifier over the mined words learns those chances and scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import documents, possibly_among, stored
from strata.llm.textarrays import Block, blocks

# Labelled documents used for fitting at most.
TRAINING_ROWS = 20_000
LEXICON_SIZE = 400
# Words are also known by their first letters, which survive inflection.
STEM_BYTES = (4, 5, 6)
SLOTS = 1 << 20
KINDS = np.uint64(7)
INSULTS = ["idiot", "moron", "scum", "stupid", "loser", "pathetic", "worthless", "disgusting", "trash", "vermin", "imbecile"]

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True

PATTERN_VOTERS = 2
LEXICON_VOTERS = 2 * (1 + len(STEM_BYTES)) + 1
VOTERS = LEXICON_VOTERS + PATTERN_VOTERS


def hashed_terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The terms of each text and their text numbers.

    A term is a hash whose last three bits give its kind: 0 for whole words, then
    stems by length.
    """
    starts, ends, owner = block.spans(_LETTER[block.data])
    hasher = block.hasher(fold_case=True)
    terms, owners = [hasher(starts, ends) & ~KINDS], [owner]
    for kind, size in enumerate(STEM_BYTES, 1):
        long = ends - starts >= size
        terms.append(hasher(starts[long], starts[long] + size) & ~KINDS | np.uint64(kind))
        owners.append(owner[long])
    return np.concatenate(terms), np.concatenate(owners)


def slots_of(terms: np.ndarray) -> np.ndarray:
    return terms >> np.uint64(3) & np.uint64(SLOTS - 1)


@dataclass(frozen=True)
class Lexicon:
    """Mined terms, ascending, and for each the voter that it belongs to."""

    terms: np.ndarray
    voters: np.ndarray

    def table(self) -> np.ndarray:
        """Marks of the slots that hold a term; they rule out most words of a text at once."""
        marks = np.zeros(SLOTS, dtype=bool)
        marks[slots_of(self.terms)] = True
        return marks

    def find(self, terms: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``terms`` are in the lexicon, and their numbers there."""
        likely = np.flatnonzero(table[slots_of(terms)])
        numbers = np.searchsorted(self.terms, terms[likely])
        numbers[numbers == len(self.terms)] = 0
        same = self.terms[numbers] == terms[likely]
        return likely[same], numbers[same]


def read_texts(texts: pa.Array, lexicon: Lexicon, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct lexicon terms (text number, term number) and the 0/1 votes of every text."""
    found, votes = [np.zeros((0, 2), dtype=np.int64)], np.zeros((len(texts), VOTERS), dtype=np.int8)
    for first, last, block in blocks(texts):
        terms, owners = hashed_terms(block)
        hit, numbers = lexicon.find(terms, table)
        pairs = np.unique(owners[hit] * len(lexicon.terms) + numbers)
        owner, term = np.divmod(pairs, len(lexicon.terms))
        votes[first + owner, lexicon.voters[term]] = 1
        found.append(np.stack([first + owner, term], axis=1))
        letters = np.maximum(block.totals(_LETTER[block.data]), 1)
        votes[first:last, LEXICON_VOTERS] = block.totals(_UPPER[block.data]) > 0.5 * letters
        votes[first:last, LEXICON_VOTERS + 1] = block.totals(block.data == 0x21) > 0.02 * letters
    pairs = np.concatenate(found)
    return pairs[:, 0], pairs[:, 1], votes


def mine_lexicon(training: DataFrame, size: int = LEXICON_SIZE) -> Lexicon:
    """The terms that speak most clearly for toxic documents, at most ``size``, and the insults."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("label").to_numpy(zero_copy_only=False)
            for first, last, block in blocks(batch.column("text")):
                terms, owners = hashed_terms(block)
                terms, numbers = np.unique(terms, return_inverse=True)
                owners, groups = np.divmod(np.unique(owners * max(len(terms), 1) + numbers), max(len(terms), 1))
                ones = np.bincount(groups, toxic[first:last][owners], len(terms)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms.view(np.int64)), pa.array(ones), pa.array(np.bincount(groups, minlength=len(terms)) - ones)],
                    names=["term", "toxic", "clean"])

    totals = {row["label"]: row["count"] for row in training.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    mined = (
        training.select("text", "label").mapInArrow(count, "term long, toxic long, clean long")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") >= max(3, toxic // 200))
        .withColumn("odds", odds).where("odds > 2")
        .orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "term").limit(size).collect()
    )
    # Terms of one kind vote in two groups, the stronger half apart from the rest.
    voters = {}
    for place, row in enumerate(mined):
        voters[row["term"] % (1 << 64)] = 2 * (row["term"] & int(KINDS)) + (place >= len(mined) // 2)
    bounds = np.cumsum([0, *[len(word) for word in INSULTS]])
    insults = Block(np.frombuffer("".join(INSULTS).encode(), dtype=np.uint8), bounds[:-1], bounds[1:])
    terms, _ = hashed_terms(insults)
    for term in terms[terms & KINDS == 0].tolist():
        voters.setdefault(term, LEXICON_VOTERS - 1)
    ordered = sorted(voters)
    return Lexicon(np.array(ordered, dtype=np.uint64), np.array([voters[term] for term in ordered], dtype=np.int64))


@dataclass(frozen=True)
class LabelModel:
    """What each vote adds to the log-odds of the toxic class."""

    prior: float
    weights: np.ndarray

    def chance(self, votes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.prior + votes @ self.weights, -30, 30)))


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, known: np.ndarray, pairs: int = 12, rounds: int = 40) -> LabelModel:
    """Fit a log-linear model of class and votes to the votes of all documents.

    ``patterns`` are distinct vote rows, ``counts`` the documents that voted so, and
    ``known`` (patterns x 2) those of them whose class is known. The model has a
    term for each voter, for its agreement with the class, and for the ``pairs`` of
    voters that go together most within a class; ignoring these would count one
    piece of evidence twice. Classes that aren't known are inferred in turns with
    the terms (expectation maximisation).
    """
    voters = patterns.shape[1]
    used = [i for i in range(voters) if 0 < counts[patterns[:, i] == 1].sum() < counts.sum()]
    weights = np.zeros(voters)
    known_total = known.sum(axis=0)
    prior = np.log((known_total[1] + 1) / (known_total[0] + 9))
    if not used:
        return LabelModel(float(prior), weights)
    votes = patterns[:, used].astype(np.float64)
    free = np.maximum(counts - known.sum(axis=1), 0)
    free = free * min(1.0, known.sum() / max(free.sum(), 1))
    # The first guess: documents with a known class like theirs, else the share of voters that fired.
    chance = (known[:, 1] + 2 * votes.mean(axis=1)) / (known.sum(axis=1) + 2)

    def class_counts(chance: np.ndarray) -> np.ndarray:
        return np.stack([known[:, 0] + free * (1 - chance), known[:, 1] + free * chance], axis=1)

    split = class_counts(chance)
    together = np.zeros((len(used), len(used)))
    for own in split.T:
        mean = own @ votes / max(own.sum(), 1)
        together += (votes - mean).T @ ((votes - mean) * own[:, None])
    rows, columns = np.triu_indices(len(used), 1)
    strongest = np.argsort(-np.abs(together[rows, columns]))[:pairs]
    rows, columns = rows[strongest], columns[strongest]

    # Every combination of votes, so that the model's own averages are exact.
    states = (np.arange(1 << len(used))[:, None] >> np.arange(len(used)) & 1).astype(np.float64)

    def terms(of: np.ndarray, label: float) -> np.ndarray:
        return np.concatenate([np.full((len(of), 1), label), of, label * of, of[:, rows] * of[:, columns]], axis=1)

    space = np.concatenate([terms(states, 0.0), terms(states, 1.0)])
    seen = [terms(votes, 0.0), terms(votes, 1.0)]
    theta = np.zeros(space.shape[1])
    theta[0] = prior
    for _ in range(rounds):
        split = class_counts(chance)
        observed = (split[:, 0] @ seen[0] + split[:, 1] @ seen[1]) / split.sum()
        for _ in range(3):
            energy = space @ theta
            density = np.exp(energy - energy.max())
            density /= density.sum()
            expected = density @ space
            curve = (space * density[:, None]).T @ space - np.outer(expected, expected) + 1e-3 * np.eye(len(theta))
            theta += np.clip(np.linalg.solve(curve, observed - expected - 1e-3 * theta), -1, 1)
        weights[used] = theta[1 + len(used) : 1 + 2 * len(used)]
        model = LabelModel(float(theta[0]), weights)
        moved, chance = chance, model.chance(patterns)
        if np.abs(moved - chance).max() < 1e-4:
            break
    return model


def fit_linear(features: np.ndarray, chances: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> np.ndarray:
    """Logistic regression on soft labels by accelerated gradient steps; the last weight is the constant."""
    inputs = np.concatenate([features, np.ones((len(features), 1), dtype=np.float32)], axis=1)
    weights = momentum = np.zeros(inputs.shape[1], dtype=np.float32)
    rate = 4 / max(float((inputs**2).sum(axis=1).mean()), 1.0)
    for step in range(steps):
        error = 1 / (1 + np.exp(-np.clip(inputs @ momentum, -30, 30))) - chances
        following = momentum - rate * (inputs.T @ error / len(inputs) + penalty * momentum)
        momentum = following + step / (step + 3) * (following - weights)
        weights = following
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray

    def score(self, texts: pa.Array, table: np.ndarray) -> np.ndarray:
        owners, terms, votes = read_texts(texts, self.lexicon, table)
        size = len(self.lexicon.terms)
        margin = np.bincount(owners, self.weights[:size][terms], len(texts)) + votes @ self.weights[size:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel | None:
    """Mine the lexicon, fit the label model on all votes, and train the classifier on its chances.

    Classes are learnt from ``labels`` (``doc_id``, ``toxic``) alone, at most ``rows``
    of them chosen by a hash of the id. Returns None if they show only one class.
    """
    chosen = stored(
        labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows),
        "toxicity-labels",
    )
    labelled = possibly_among(docs.select("doc_id", "text"), "doc_id", chosen).join(chosen, "doc_id")
    training = stored(labelled.select("text", "label"), "toxicity-training")
    if training.select("label").distinct().count() < 2:
        return None
    lexicon = mine_lexicon(training)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = lexicon.table()
        for batch in batches:
            codes = read_texts(batch.column("text"), lexicon, table)[2] @ (1 << np.arange(VOTERS))
            patterns, counts = np.unique(codes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(patterns), pa.array(counts)], names=["pattern", "count"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = lexicon.table()
        for batch in batches:
            owners, terms, votes = read_texts(batch.column("text"), lexicon, table)
            ends = np.searchsorted(owners, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(votes @ (1 << np.arange(VOTERS))),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(terms))], names=["label", "pattern", "terms"])

    polled = (docs.select("text").mapInArrow(vote, "pattern long, count long")
              .groupBy("pattern").agg(F.sum("count").alias("count")).toPandas())
    described = training.mapInArrow(describe, "label int, pattern long, terms array<long>").toPandas()

    codes = polled["pattern"].to_numpy(np.int64)
    known = np.zeros((len(codes), 2))
    place = {code: at for at, code in enumerate(codes.tolist())}
    own_codes = described["pattern"].to_numpy(np.int64)
    np.add.at(known, ([place[code] for code in own_codes.tolist()], described["label"].to_numpy(np.int64)), 1)
    bits = np.arange(VOTERS)
    model = fit_label_model(codes[:, None] >> bits & 1, polled["count"].to_numpy(np.float64), known)

    votes = own_codes[:, None] >> bits & 1
    chances = model.chance(votes).astype(np.float32)
    features = np.zeros((len(described), len(lexicon.terms) + VOTERS), dtype=np.float32)
    for at, terms in enumerate(described["terms"]):
        features[at, terms] = 1
    features[:, len(lexicon.terms):] = votes
    return ToxicityModel(lexicon, fit_linear(features, chances))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id`` and ``score``, the chance that the document is toxic; 0 without a model.

    NULL and empty texts score as texts without any of the lexicon's words.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.lexicon.table() if model else None
        for batch in batches:
            scores = model.score(batch.column("text"), table) if model else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of the fit."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = documents(spark, data_dir)
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
